"""DuckDB SQL equivalent of ``forecast_request_status``, the only job in ``forecasts`` that needs no model."""

from tallyloom.plans.reports_sql import SALES

FORECAST_REQUEST_STATUS = f"""
    SELECT r.*, count(DISTINCT cal_date) AS history_days,
           CASE WHEN metric_name NOT IN ('daily_revenue', 'daily_quantity', 'nr_orders') THEN 'unknown_metric'
                WHEN forecast_days NOT BETWEEN 7 AND 90 THEN 'days_out_of_range'
                WHEN history_days = 0 THEN 'no_sales'
                WHEN history_days < 10 THEN 'short'
                ELSE 'ok' END AS status
    FROM (SELECT request_id, coalesce(metric_name, 'daily_revenue') AS metric_name,
                 coalesce(region_name, '') AS region_name, coalesce(category, '') AS category,
                 coalesce(forecast_days, 30) AS forecast_days
          FROM forecast_requests) AS r
    LEFT JOIN {SALES} AS s ON r.region_name IN ('', s.region_name) AND r.category IN ('', s.category)
    GROUP BY request_id, metric_name, r.region_name, r.category, forecast_days"""
