from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyloom.models import forecasting, regression, scaling
from tallyloom.operators.features import build_feature_matrix
from tallyloom.operators.series import METRICS
from tallyloom.operators.splits import split_trainable_series
from tallyloom.plans import forecasts, series, streams, training
from tallyloom.plans.reports_sql import SALES
from tallyloom.plans.series_sql import DAILY_SERIES_BY_REQUEST
from tallyloom.storage import Workspace
from tallyloom.tables import (
    DIMENSION_TABLES,
    FACT_SALES,
    FORECAST_REQUESTS,
    STAR_TABLES,
)
from tests import plain_models as plain
from tests.support import (
    add_file,
    assert_same_rows,
    copy_tables,
    query_duckdb,
    collect_rows,
    read_table_rows,
)


def get_forecast_dates(days: pd.DataFrame, count: int = 30) -> list[date]:
    return [days.cal_date.max() + timedelta(n) for n in range(1, count + 1)]


@pytest.fixture(scope="module")
def ensemble(spark, odd_dir) -> pd.DataFrame:
    return forecasts.ensemble_forecast(spark, odd_dir).toPandas()


def test_ridge_forecasts_of_all_metrics(spark, data_dir):
    expected = []
    for keys, days in plain.iter_series(data_dir):
        for metric in METRICS:
            level = keys | {"metric_name": metric} | plain.ridge_forecast(days, metric)
            expected += [level | {"cal_date": day} for day in get_forecast_dates(days)]
    assert_same_rows(forecasts.ridge_forecast(spark, data_dir), expected)


def test_each_product_gets_its_own_model(spark, data_dir):
    sql = f"""SELECT product_id, cal_date, coalesce(sum(revenue), 0)::DOUBLE AS daily_revenue,
                     coalesce(sum(quantity), 0) AS daily_quantity, count(*) AS nr_orders
              FROM {SALES} WHERE cal_date IS NOT NULL GROUP BY ALL ORDER BY cal_date"""
    expected = []
    for product_id, days in pd.DataFrame(query_duckdb(data_dir, sql)).groupby(
        "product_id"
    ):
        if len(days) >= 10:
            first_date, *_, last_date = get_forecast_dates(days)
            level = plain.ridge_forecast(days, "daily_quantity") | {
                "first_date": first_date,
                "last_date": last_date,
            }
            del level["lr_raw"]
            expected.append(
                level | {"product_id": product_id, "history_days": len(days)}
            )
    assert_same_rows(forecasts.product_demand_forecast(spark, data_dir), expected)


def test_the_ensemble_blends_ridge_with_the_trees_last_prediction(
    spark, odd_dir, ensemble
):
    trees = (
        training.fit_gradient_boosting(spark, odd_dir)
        .toPandas()
        .set_index(["region_name", "category", "cal_date"])
    )
    expected = []
    for keys, days in plain.iter_series(odd_dir):
        level, gb_raw = (
            plain.ridge_forecast(days),
            trees.prediction[*keys.values(), days.cal_date.max()],
        )
        bounds = level["lower_bound"], level["upper_bound"]
        blend = np.clip((gb_raw + level["lr_raw"]) / 2, *bounds)
        level |= {
            "gb_raw": gb_raw,
            "gb_forecast": np.clip(gb_raw, *bounds),
            "forecast": blend,
        }
        expected += [
            keys | level | {"cal_date": day} for day in get_forecast_dates(days)
        ]
    assert_same_rows(ensemble.to_dict("records"), expected)


def test_forecasts_do_not_depend_on_partitioning(
    spark, odd_dir, ensemble, configure, no_broadcasts
):
    configure("spark.sql.shuffle.partitions", 13)
    again = forecasts.ensemble_forecast(spark, odd_dir).collect()
    assert sorted(map(tuple, again)) == sorted(
        ensemble.itertuples(index=False, name=None)
    )


def test_clipping_comes_after_averaging(spark):
    schema = "row_no int, row_count int, hist_mean double, hist_deviation double, lr_raw double, gb_raw double"
    level = forecasting.compute_levels(
        spark.createDataFrame([(9, 10, 0.0, 1.0, -7.0, 2.0)], schema), ["lr", "gb"]
    ).first()
    assert (level.lr_forecast, level.gb_forecast, level.forecast) == (-3, 2, -2.5)


def test_the_summary_compares_the_forecast_with_the_history(spark, odd_dir, ensemble):
    levels = ensemble.groupby(["region_name", "category"]).forecast.first()
    expected = []
    for keys, days in plain.iter_series(odd_dir):
        level, mean, (first, *_, last) = (
            levels[*keys.values()],
            days.daily_revenue.mean(),
            get_forecast_dates(days),
        )
        figures = dict.fromkeys(
            ["forecast_mean", "forecast_min", "forecast_max"], level
        )
        figures |= {
            "first_date": first,
            "last_date": last,
            "hist_mean": mean,
            "change_pct": 100 * (level / mean - 1),
        }
        expected.append(keys | figures)
    assert_same_rows(forecasts.forecast_summary(spark, odd_dir), expected)


def test_the_export_table_shows_currency_text(spark, odd_dir, ensemble):
    texts = {
        "forecast_text": "forecast",
        "gb_text": "gb_forecast",
        "lr_text": "lr_forecast",
    }
    expected = ensemble[["region_name", "category"]].assign(
        date_text=ensemble.cal_date.map(str),
        **{
            name: ensemble[column].map("${:,.2f}".format)
            for name, column in texts.items()
        },
    )
    assert_same_rows(
        forecasts.forecast_table(spark, odd_dir), expected.to_dict("records")
    )

    row = {
        "name": "a",
        "cal_date": date(2026, 1, 2),
        "forecast": -0.004,
        "gb_forecast": -0.0,
        "lr_forecast": -1234.5,
    }
    shown = forecasting.format_for_export(
        spark.createDataFrame([row]), plain.NAMED_SERIES_SPEC
    ).first()
    assert tuple(shown) == ("a", "2026-01-02", "$0.00", "$0.00", "$-1,234.50")


def test_history_and_forecast_lines_share_one_table(spark, odd_dir, ensemble):
    history = pd.concat(days for _, days in plain.iter_series(odd_dir, min_rows=1))
    names = {
        "forecast": "ensemble",
        "gb_forecast": "gradient_boosting",
        "lr_forecast": "ridge",
    }
    lines = [history.assign(line_name="history", amount=history.daily_revenue)]
    lines += [
        ensemble.assign(line_name=name, amount=ensemble[column])
        for column, name in names.items()
    ]
    found = forecasts.history_with_forecast(spark, odd_dir)
    assert_same_rows(found, pd.concat(lines)[found.columns].to_dict("records"))


def test_each_valid_request_is_forecast_and_the_others_are_reported(
    spark, data_dir, caplog, tmp_path
):
    history = pd.DataFrame(query_duckdb(data_dir, DAILY_SERIES_BY_REQUEST)).sort_values(
        "cal_date"
    )
    expected, refused = [], 0
    for request in read_table_rows(data_dir, FORECAST_REQUESTS):
        days, horizon = (
            history[history.request_id == request["request_id"]],
            request["forecast_days"] or 30,
        )
        if len(days) < 10 or not 7 <= horizon <= 90:
            refused += 1
            continue
        metric = days.metric_name.iloc[0]
        level = plain.ridge_forecast(days, metric)
        figures = {
            "request_id": request["request_id"],
            "metric_name": metric,
            "hist_mean": days[metric].mean(),
        }
        figures |= {"lr_raw": level["lr_raw"], "lr_forecast": level["lr_forecast"]}
        expected += [
            figures | {"cal_date": day} for day in get_forecast_dates(days, horizon)
        ]

    report = forecasts.sales_forecast_report(
        spark, data_dir, scores_dir=str(tmp_path / "scores")
    )
    assert_same_rows(report.select(*expected[0]), expected)
    assert report.where(
        "abs(hist_mean * (1 + change_pct / 100) - forecast) < 1e-6"
    ).count() == len(expected)
    assert f"cannot be served: {refused}," in caplog.text
    assert (
        pd.read_parquet(tmp_path / "scores")[["lr_test_r2", "gb_test_r2"]]
        .le(1)
        .all(axis=None)
    )


def test_a_single_request_gives_the_forecast_of_its_series(spark, odd_dir, ensemble):
    found = collect_rows(
        forecasts.single_forecast(spark, odd_dir, region="East", days=7)
    )
    level = ensemble.query("region_name == 'East' and category == 'ALL'").forecast.iloc[
        0
    ]
    assert [row["forecast"] for row in found] == [level] * 7


def test_the_whole_flow_gives_the_same_on_trial_for_real_and_when_repeated(
    spark, odd_dir, ensemble, tmp_path
):
    on_trial = collect_rows(forecasts.extracts_to_forecast(spark, odd_dir))
    assert max(row["cal_date"] for row in on_trial) > ensemble.cal_date.max()
    location = copy_tables(odd_dir, tmp_path, *STAR_TABLES)
    for _ in range(2):
        assert_same_rows(
            forecasts.extracts_to_forecast(spark, odd_dir, warehouse_dir=location),
            on_trial,
        )
    assert_same_rows(forecasts.ensemble_forecast(spark, location), on_trial)


def test_a_failed_fit_is_reported_and_changes_no_other_series(
    spark, monkeypatch, caplog
):
    rows = split_trainable_series(
        plain.create_named_series_df(spark, {"fine": range(20), "doomed": range(13)}),
        plain.NAMED_SERIES_SPEC,
    )
    expected = collect_rows(
        forecasting.forecast_ensemble(
            rows, plain.NAMED_SERIES_SPEC, Workspace(spark, "test")
        ).where("name = 'fine'")
    )
    quartile = scaling._quartile

    def failing(ordered: np.ndarray, quarters: int) -> np.ndarray:
        return 1 / 0 if len(ordered) == 13 else quartile(ordered, quarters)

    failing.__module__ = scaling.__name__
    monkeypatch.setattr(scaling, "_quartile", failing)
    assert_same_rows(
        forecasting.forecast_ensemble(
            rows, plain.NAMED_SERIES_SPEC, Workspace(spark, "test")
        ),
        expected,
    )
    description, count, location = caplog.records[-1].args
    assert (description, count, spark.read.parquet(location).first().name) == (
        forecasting.FAILED_SERIES_MESSAGE,
        1,
        "doomed",
    )

    matrix = build_feature_matrix(rows, plain.NAMED_SERIES_SPEC)
    for job, column in (
        (regression.feature_importance, "importance"),
        (scaling.clip_inputs, "ma_7"),
    ):
        results = job(matrix, plain.NAMED_SERIES_SPEC).collect()
        assert {(row.name, row[column] is None) for row in results} == {
            ("fine", False),
            ("doomed", True),
        }


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (series.clip_outliers_iqr, "ma_7"),
        (training.fit_ridge, "prediction"),
        (forecasts.product_demand_forecast, "lr_forecast"),
        (forecasts.sales_forecast_report, "lr_raw"),
        (streams.stream_forecast_refresh, "lr_raw"),
    ],
)
def test_a_lower_input_cap_takes_effect_and_is_reported(
    spark, odd_dir, caplog, job, column
):
    uncapped = sorted(
        row[column] for row in job(spark, odd_dir, input_cap=float("inf")).collect()
    )
    assert scaling.CAPPED_SERIES_MESSAGE not in caplog.text
    assert sorted(
        row[column] for row in job(spark, odd_dir, input_cap=5).collect()
    ) != pytest.approx(uncapped)
    assert scaling.CAPPED_SERIES_MESSAGE in caplog.text


def test_a_replay_sees_only_earlier_days_and_is_scored_on_later_ones(spark, odd_dir):
    latest = max(
        days.cal_date.max() for _, days in plain.iter_series(odd_dir, min_rows=1)
    )
    expected = []
    for keys, days in plain.iter_series(odd_dir):
        for cutoff in (latest - timedelta(back) for back in (30, 60, 90)):
            if len(history := days[days.cal_date <= cutoff]) >= 10:
                level = plain.ridge_forecast(history)["lr_forecast"]
                mean = history.daily_revenue.mean()
                actual = days.daily_revenue[
                    days.cal_date.isin(get_forecast_dates(history))
                ]
                errors = {
                    "actual_mean": actual,
                    "lr_mae": abs(actual - level),
                    "baseline_mae": abs(actual - mean),
                }
                made = {
                    "cutoff_date": cutoff,
                    "history_rows": len(history),
                    "hist_mean": mean,
                    "lr_forecast": level,
                }
                scored = {
                    name: values.mean() if len(values) else None
                    for name, values in errors.items()
                }
                expected.append(keys | made | scored | {"scored_days": len(actual)})
    assert_same_rows(
        forecasts.forecast_accuracy_report(spark, odd_dir).select(*expected[0]),
        expected,
    )


def test_a_replay_from_the_end_is_the_ensemble_and_has_no_errors(
    spark, odd_dir, ensemble
):
    replayed = forecasts.forecast_accuracy_report(
        spark, odd_dir, cutoff_dates=["2999-01-01"]
    )
    columns = ["region_name", "category", "lr_forecast", "gb_forecast", "forecast"]
    unscored = replayed.where(
        "scored_days = 0 AND coalesce(forecast_mae, forecast_mape) IS NULL"
    ).select(columns)
    assert_same_rows(unscored, ensemble[columns].drop_duplicates().to_dict("records"))


def test_models_that_saw_all_facts_give_the_ensemble_once_read_back(
    spark, odd_dir, ensemble
):
    saved = forecasts.forecast_from_saved_models(spark, odd_dir, as_of="2999-01-01")
    assert_same_rows(saved.drop("trained_rows"), ensemble.to_dict("records"))


def test_older_models_score_the_present_last_row(spark, odd_dir, tmp_path, caplog):
    facts = read_table_rows(odd_dir, FACT_SALES)
    as_of = sorted(fact["created_at"] for fact in facts if fact["created_at"])[
        len(facts) // 2
    ]
    earlier = copy_tables(odd_dir, tmp_path / "earlier", *DIMENSION_TABLES)
    add_file(
        earlier,
        FACT_SALES,
        [
            fact
            for fact in facts
            if not fact["created_at"] or fact["created_at"] < as_of
        ],
    )
    present = {tuple(keys.values()): days for keys, days in plain.iter_series(odd_dir)}
    expected = []
    for keys, days in plain.iter_series(earlier):
        now = present[tuple(keys.values())]
        old_inputs, new_inputs = (
            plain.build_features(each, "daily_quantity", lags=(1, 3))
            for each in (days, now)
        )
        inputs = plain.preprocess_features(
            np.vstack([old_inputs, new_inputs[-1]]), fit_rows=len(days)
        )
        raw = plain.fit_ridge(inputs, days.daily_quantity[: plain.training_size(days)])[
            -1
        ]
        expected += [
            keys | {"cal_date": day, "trained_rows": len(days), "lr_raw": raw}
            for day in get_forecast_dates(now)
        ]

    models_dir = str(tmp_path / "models")
    settings = {"metric": "daily_quantity", "lags": (1, 3)}
    forecasts.train_models(
        spark, odd_dir, models_dir=models_dir, as_of=str(as_of), **settings
    )
    found = forecasts.forecast_with_models(spark, odd_dir, models_dir=models_dir)
    assert_same_rows(found.select(*expected[0]), expected)
    assert "Series without a stored model" in caplog.text
