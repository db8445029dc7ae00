from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, count, expr, spark_partition_id

from tallyloom.models import scaling
from tallyloom.operators import features, gaps, splits
from tallyloom.operators.lookup import Lookup, join_lookups
from tallyloom.operators.ordering import first_per_key, assign_sequential_ids
from tallyloom.operators.series import SeriesSpec
from tallyloom.plans import series
from tallyloom.storage import Workspace
from tests.plain_models import NAMED_SERIES_SPEC, create_named_series_df
from tests.support import assert_same_rows


def collect_column(df, column: str) -> list:
    return [row[column] for row in df.orderBy("cal_date").collect()]


@pytest.fixture
def skewed_rows(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("null_matches", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_matches_unsalted_join(
    spark, no_broadcasts, skewed_rows, how, null_matches
):
    lookup_df = spark.range(20_000).selectExpr("nullif(id, 0) AS key", "-id AS value")
    condition = expr(f"key {'<=>' if null_matches else '='} other")
    expected_df = skewed_rows.join(
        lookup_df.withColumnRenamed("key", "other"), condition, how
    ).drop("other")
    salted_df = join_lookups(
        skewed_rows,
        Lookup(lookup_df, ["key"], null_matches),
        how=how,
        unique_column="id",
    )
    assert sorted(salted_df.select(expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )


def test_salting_spreads_hot_key_across_partitions(
    spark, configure, no_broadcasts, skewed_rows
):
    configure("spark.sql.adaptive.enabled", False)
    lookup_df = spark.range(20_000).selectExpr("id AS key")
    joined_df = join_lookups(
        skewed_rows, Lookup(lookup_df, ["key"]), how="left", unique_column="id"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_small_input_prefilters_large_lookup_with_semi_join(spark, capsys):
    df = spark.range(3).selectExpr("id", "id * 4000000 AS key")
    lookup_df = spark.range(5_000_000).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookups(
        df, Lookup(lookup_df, ["key"]), how="left", unique_column="id"
    )
    assert {row.id: row.value for row in joined_df.collect()} == {
        0: 0,
        1: -4_000_000,
        2: None,
    }
    joined_df.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out


def test_first_per_key_preserves_null_keys_and_values(spark):
    df = spark.createDataFrame(
        [(None, 5, "a"), (None, -2, None), ("k", 9, "b")],
        "key string, seq int, text string",
    )
    deduplicated_df = first_per_key(df, ["key"], "seq", ["text"], size=count("*"))
    assert set(map(tuple, deduplicated_df.collect())) == {
        (None, -2, None, 2),
        ("k", 9, "b", 1),
    }


def test_sequential_ids_are_contiguous_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(5000).selectExpr("xxhash64(id) AS seq")
    with Workspace(spark, "test") as workspace:
        result = assign_sequential_ids(df, ["seq"], workspace, "rows", after=-3)
        assert len(result.rows.inputFiles()) == 8
        assert [row.id for row in result.rows.orderBy("seq").collect()] == list(
            range(-2, 4998)
        )
        assert result.row_count == 5000


def test_ewma_matches_pandas_on_long_series(spark):
    values = np.random.default_rng(5).lognormal(10, 3, 7000)
    ewma_df = features.with_weighted_means(
        create_named_series_df(spark, {"long": values}), NAMED_SERIES_SPEC
    )
    for span in features.EWMA_SPANS:
        expected = pd.Series(values).ewm(span=span).mean().tolist()
        assert collect_column(ewma_df, f"ewma_{span}") == pytest.approx(
            expected, rel=1e-12
        )


def test_features_use_row_based_windows_and_zero_fill_warmup(spark):
    features_df = features.build_feature_matrix(
        create_named_series_df(spark, {"a": [10, 20, 0, 40, 50, 60, 70, 80, 90, 100]}),
        NAMED_SERIES_SPEC,
    )
    actual = features_df.orderBy("cal_date").toPandas()
    assert actual.lag_7.tolist() == [0] * 7 + [10, 20, 0]
    assert actual.roc_7.tolist() == [0] * 7 + [7, 3.5, 0]
    assert actual.ma_7.tolist() == pytest.approx(
        [0] * 6 + [35.7143, 45.7143, 55.7143, 70], abs=1e-4
    )
    assert actual.std_7.tolist() == pytest.approx(
        [0] * 6 + [26.3674, 28.2, 29.9205, 21.6025], abs=1e-4
    )


def test_missing_values_are_profiled_interpolated_and_imputed(spark):
    df = create_named_series_df(spark, {"a": [0, 2, 0, 0, 8, 0]}).selectExpr(
        "*", "nullif(daily_revenue, 0) AS x"
    )
    assert tuple(gaps.profile_missing_values(df, NAMED_SERIES_SPEC, ["x"]).first()) == (
        "a",
        "x",
        6,
        4,
        2,
    )
    assert collect_column(
        gaps.interpolate_linear(df, NAMED_SERIES_SPEC, ["x"]), "x"
    ) == [2, 2, 4, 6, 8, 8]
    assert collect_column(gaps.impute_median(df, NAMED_SERIES_SPEC, ["x"]), "x") == [
        5,
        2,
        5,
        5,
        8,
        5,
    ]
    with pytest.raises(SparkRuntimeException, match="missing or infinite"):
        gaps.profile_missing_values(
            df, NAMED_SERIES_SPEC, ["x"], must_be_finite=["x"]
        ).collect()


def test_chronological_split_and_expanding_folds(spark):
    spec = SeriesSpec.of(keys=NAMED_SERIES_SPEC.keys, test_share=0.3)
    split_df = splits.chronological_split(
        create_named_series_df(spark, {"a": range(10)}), spec
    )
    assert collect_column(split_df, "split_name") == ["train"] * 7 + ["test"] * 3
    folds_df = splits.expanding_folds(split_df)
    assert (
        collect_column(folds_df.where("fold = 0"), "split_name")
        == ["train"] * 4 + ["test"] * 2 + [None] * 4
    )
    assert (
        collect_column(folds_df.where("fold = 2"), "split_name")
        == ["train"] * 8 + ["test"] * 2
    )


def test_saved_scalers_reproduce_standardization_on_row_subset(
    spark, odd_dir, tmp_path
):
    scalers_dir = str(tmp_path / "scalers")
    is_recent = col("cal_date") > date(2025, 2, 20)
    standardized_df = series.standardize_features(
        spark, odd_dir, scalers_dir=scalers_dir
    )
    recent_df = series.feature_matrix(spark, odd_dir).where(is_recent)
    scaled_df = scaling.apply_scalers(
        recent_df, spark.read.parquet(scalers_dir), SeriesSpec()
    )
    assert_same_rows(scaled_df, standardized_df.where(is_recent))
