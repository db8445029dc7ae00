from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallyloom.sources.warehouse import Warehouse
from tallyloom.storage import Workspace, get_checkpoint_root, exists
from tallyloom.tables import FACT_SALES, STAR_TABLES


def test_workspace_is_under_checkpoint_root_and_removes_only_its_own_directory(spark):
    with Workspace(spark, "test") as other_workspace:
        other_df = other_workspace.materialize(spark.range(3), "rows")
        with Workspace(spark, "test") as workspace:
            workspace.materialize(spark.range(3), "rows")
            assert workspace.location.startswith(f"{get_checkpoint_root(spark)}/")
        assert not exists(spark, workspace.location)
        assert other_df.count() == 3


@pytest.mark.parametrize("has_statistics", [True, False])
def test_highest_id_uses_parquet_footer_statistics_when_available(
    spark, tmp_path, has_statistics
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create_missing_tables()
    assert warehouse.highest_id(FACT_SALES) == 0
    path = Path(FACT_SALES.path(tmp_path), "foreign.parquet")
    pq.write_table(pa.table({"id": range(1000)}), path, write_statistics=has_statistics)
    if has_statistics:
        # Corrupt the data pages so the maximum ID can only come from the footer statistics.
        path.write_bytes(b"PAR1" + bytes(200) + path.read_bytes()[204:])
    assert warehouse.highest_id(FACT_SALES) == 999
