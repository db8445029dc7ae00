"""Expected final result of the only ``streams`` job with no batch equivalent, in DuckDB SQL."""

from tallyloom.plans.reports_sql import KPI_COLUMNS, SALES

YEARLY_KPIS = f"SELECT cal_year, {KPI_COLUMNS}, max(created_at) AS last_created_at FROM {SALES} GROUP BY cal_year"
