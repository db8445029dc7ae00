"""Chronological train/test splits for time series. Training rows always precede test rows."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tallyloom.operators.series import SeriesSpec

MIN_TRAINING_ROWS = 10
FOLDS = 3

# Minimum number of rows in the training split, regardless of the test fraction.
MIN_FITTED_ROWS = 5


def with_positions(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add a 0-based ``row_no`` in date order and the ``row_count`` of each series."""
    return series.selectExpr(
        "*",
        f"row_number() {spec.over()} - 1 AS row_no",
        f"count(*) {spec.over_all_rows} AS row_count",
    )


def chronological_split(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add row positions and ``split_name``: ``test`` for the last ``spec.test_share`` of a series, else ``train``."""
    split_name = expr(
        f"if(row_no < {_training_size(spec.test_share)}, 'train', 'test')"
    )
    return with_positions(series, spec).withColumn("split_name", split_name)


def split_trainable_series(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Apply ``chronological_split`` and drop series that are too short to train on."""
    return chronological_split(series, spec).where(_is_trainable(spec))


def series_sizes(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return the split sizes and status of each series: ``ok``, or ``short`` if it has too few rows to train on."""
    return (
        series.groupBy(*spec.keys)
        .agg(count("*").alias("row_count"))
        .selectExpr(
            *spec.keys,
            f"if({_is_trainable(spec)}, 'ok', 'short') AS status",
            "row_count AS dataset_size",
            f"{_training_size(spec.test_share)} AS train_size",
            f"row_count - {_training_size(spec.test_share)} AS test_size",
        )
    )


def expanding_folds(
    indexed_series: DataFrame, num_folds: int = FOLDS, *, keep_holdout: bool = False
) -> DataFrame:
    """Explode each series into expanding-window cross-validation folds.

    Each row appears once per ``fold``, with a null ``split_name`` if that fold does not use it. The end
    of a series is divided into ``num_folds`` equal test windows, and each fold trains on all rows before
    its window. A series too short to divide is unused in every fold. With ``keep_holdout``, each row
    also appears once with a null ``fold`` and its original ``split_name``.
    """
    test_size = f"(row_count div {num_folds + 1})"
    test_start = f"row_count - ({num_folds} - fold) * {test_size}"
    fold_ids = [str(fold) for fold in range(num_folds)]
    split_name = f"""CASE WHEN {test_size} = 0 THEN NULL
                          WHEN row_no < {test_start} THEN 'train'
                          WHEN row_no < {test_start} + {test_size} THEN 'test' END"""
    if keep_holdout:
        fold_ids.append("NULL")
        split_name = f"if(fold IS NULL, split_name, {split_name})"
    exploded = indexed_series.withColumn(
        "fold", expr(f"explode(array({', '.join(fold_ids)}))")
    )
    return exploded.withColumn("split_name", expr(split_name))


def _is_trainable(spec: SeriesSpec) -> str:
    return f"row_count >= {MIN_TRAINING_ROWS} AND {_training_size(spec.test_share)} >= {MIN_FITTED_ROWS}"


def _training_size(test_fraction: Fraction) -> str:
    """Return SQL for the training row count, using integer arithmetic to avoid off-by-one rounding errors."""
    train_fraction = 1 - test_fraction
    return f"(row_count * {train_fraction.numerator} div {train_fraction.denominator})"
