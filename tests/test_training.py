from itertools import product
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import desc, lit

from tallyloom.models import arima, evaluation, holt, regression, stationarity
from tallyloom.models.arima_fallback import fit_fallback
from tallyloom.models.boosting import fit_predict_trees
from tallyloom.models.per_series import map_series
from tallyloom.models.scaling import Scaler
from tallyloom.operators.features import build_feature_matrix
from tallyloom.operators.series import METRICS
from tallyloom.operators.splits import chronological_split, split_trainable_series
from tallyloom.plans import training
from tests import plain_models as plain
from tests.plain_models import NAMED_SERIES_SPEC, create_named_series_df
from tests.support import assert_same_rows, collect_rows

SERIES_KEYS = ["region_name", "category"]


def collect_by_name(df) -> dict:
    return {row.name: row for row in df.collect()}


def filter_series_rows(rows: list[dict], keys: dict) -> list[dict]:
    return [row for row in rows if keys.items() <= row.items()]


def simulate_arma(
    size: int, ar: tuple = (), ma: tuple = (), seed: int = 1
) -> np.ndarray:
    values = np.convolve(np.random.default_rng(seed).normal(size=size), [1, *ma])[:size]
    for t in range(len(ar), size):
        values[t] += sum(coef * values[t - lag] for lag, coef in enumerate(ar, start=1))
    return values


def test_map_series_passes_complete_ordered_series_across_arrow_batches(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    revenues = {f"{length} rows": range(length) for length in (1, 2, 6, 7, 8, 30)} | {
        None: [5, 6]
    }
    result_df = map_series(
        create_named_series_df(spark, revenues).orderBy(desc("cal_date")),
        NAMED_SERIES_SPEC,
        lambda values: {"running": values.cumsum(), "length": len(values)},
        {"values": "daily_revenue"},
        "running double, length int, omitted string",
    )
    expected = [
        {"name": name, "running": float(total), "length": len(values), "omitted": None}
        for name, values in revenues.items()
        for total in np.cumsum(values)
    ]
    assert_same_rows(result_df.orderBy("cal_date").drop("cal_date"), expected)


def test_map_series_isolates_numerical_failures_per_series(spark):
    def invert(values: np.ndarray) -> dict:
        return {"status": "ok", "inverse": np.linalg.inv(np.diag(values)).diagonal()}

    series_df = create_named_series_df(
        spark, {"fine": [2, 4], "singular": [0]}
    ).coalesce(1)
    result_df = map_series(
        series_df,
        NAMED_SERIES_SPEC,
        invert,
        {"values": "daily_revenue"},
        "status string, inverse double",
    )
    assert {(row.status, row.inverse) for row in result_df.collect()} == {
        ("ok", 0.5),
        ("ok", 0.25),
        ("failed", None),
    }


def test_scaler_clips_outliers_and_swaps_bounds_beyond_cap():
    features = np.array([[1, 2, 3, 4, 5, 100], [0.1] * 6, 5e6 + np.arange(6)]).T
    scaler = Scaler.fit(features, NAMED_SERIES_SPEC.input_cap)
    assert scaler.clip(features)[-1].tolist() == [12.25, 0.1, 5e6 + 1.25 - 7.5]
    assert not scaler.standardize(features)[:, 1:].any()
    assert Scaler.fit(features, cap=np.inf).clip(features)[-1, 2] == 5e6 + 5


@pytest.mark.parametrize("value", [None, float("inf")])
def test_training_fails_on_null_or_infinite_feature(spark, value):
    features_df = build_feature_matrix(
        split_trainable_series(
            create_named_series_df(spark, {"a": range(12)}), NAMED_SERIES_SPEC
        ),
        NAMED_SERIES_SPEC,
    )
    with pytest.raises(PythonException, match="missing or infinite"):
        regression.predict(
            features_df.withColumn("ma_7", lit(value).cast("double")),
            NAMED_SERIES_SPEC,
            ["lr"],
        ).collect()


def test_ridge_predictions_and_metrics_match_least_squares(spark, data_dir, caplog):
    expected_predictions, expected_metrics = [], []
    for keys, daily_pdf in plain.iter_series(data_dir):
        train_size = plain.training_size(daily_pdf)
        predictions_pdf = daily_pdf.assign(
            split_name=np.where(daily_pdf.index < train_size, "train", "test"),
            actual=daily_pdf.daily_revenue,
            prediction=plain.fit_ridge(
                plain.preprocess_features(plain.build_features(daily_pdf)),
                daily_pdf.daily_revenue[:train_size],
            )[:-1],
        )
        expected_predictions += predictions_pdf[
            [*keys, "cal_date", "split_name", "actual", "prediction"]
        ].to_dict("records")
        for name, split_pdf in predictions_pdf.groupby("split_name"):
            split_summary = {"split_name": name, "row_count": len(split_pdf)}
            expected_metrics.append(
                keys
                | split_summary
                | plain.compute_metrics(split_pdf.actual, split_pdf.prediction)
            )
    assert_same_rows(training.fit_ridge(spark, data_dir), expected_predictions)
    assert_same_rows(training.regression_metrics(spark, data_dir), expected_metrics)

    short_series_count = sum(
        len(daily_pdf) < 10 for _, daily_pdf in plain.iter_series(data_dir, min_rows=1)
    )
    assert f"Series too short to train on: {short_series_count}," in caplog.text


def test_causal_backtest_uses_only_earlier_rows(spark, data_dir):
    expected = []
    for keys, daily_pdf in plain.iter_series(data_dir):
        train_size = plain.training_size(daily_pdf)
        features = plain.build_features(daily_pdf)
        features[:, :17] = np.vstack([np.zeros(17), features[:-1, :17]])
        prediction = plain.fit_ridge(
            plain.preprocess_features(features, train_size),
            daily_pdf.daily_revenue[:train_size],
        )[:-1]
        test_pdf = daily_pdf.assign(
            actual=daily_pdf.daily_revenue, prediction=prediction
        )[train_size:]
        expected += test_pdf[[*keys, "cal_date", "actual", "prediction"]].to_dict(
            "records"
        )
    assert_same_rows(training.causal_ridge_backtest(spark, data_dir), expected)


@pytest.mark.parametrize(("rows", "distinct_values"), [(60, 12), (150, 10_000)])
def test_boosted_trees_match_exhaustive_split_search(rows, distinct_values):
    rng = np.random.default_rng(3)
    features = rng.integers(0, distinct_values, (rows, 3)).astype(float)
    target = features[:, 0] * features[:, 1] + rng.normal(size=rows)
    assert fit_predict_trees(features, target)[0] == pytest.approx(
        plain.fit_predict_boosted_trees(features, target)
    )


def test_boosted_trees_identify_informative_feature_and_handle_constant_target():
    features = np.random.default_rng(4).uniform(-3, 3, (1000, 3)) * [1, 1, 0]
    target = np.sin(features[:, 1])
    predictions, importances = fit_predict_trees(features, target[:800])
    assert plain.compute_metrics(target[800:], predictions[800:])["r2"] > 0.99
    assert importances[1] > 0.99 and importances[2] == 0

    predictions, importances = fit_predict_trees(features, np.full(30, 0.1))
    assert predictions == pytest.approx(0.1) and not importances.any()


def test_boosted_trees_outperform_training_mean_on_held_out_sales(spark, sample_dir):
    train_r2, beats_baseline = [], []
    for _, series_pdf in (
        training.fit_gradient_boosting(spark, sample_dir)
        .toPandas()
        .groupby(SERIES_KEYS)
    ):
        train, test = (
            series_pdf[series_pdf.split_name == split] for split in ("train", "test")
        )
        if len(series_pdf) >= 100:
            train_r2.append(plain.compute_metrics(train.actual, train.prediction)["r2"])
            beats_baseline.append(
                ((test.actual - test.prediction) ** 2).sum()
                < ((test.actual - train.actual.mean()) ** 2).sum()
            )
    assert np.median(train_r2) > 0.9
    assert np.mean(beats_baseline) > 0.9


def test_feature_importances_are_normalized_and_ranked(spark, odd_dir):
    importances = (
        training.feature_importance(spark, odd_dir)
        .toPandas()
        .sort_values("rank_no")
        .groupby(SERIES_KEYS)
    )
    assert importances.ngroups == len(list(plain.iter_series(odd_dir)))
    for keys, daily_pdf in plain.iter_series(odd_dir):
        ranked_pdf = importances.get_group(tuple(keys.values()))
        assert ranked_pdf.rank_no.tolist() == list(range(1, 25))
        assert ranked_pdf.importance.sum() == pytest.approx(
            1 if plain.training_size(daily_pdf) >= 10 else 0
        )
        assert ranked_pdf.equals(
            ranked_pdf.sort_values(["importance", "feature"], ascending=[False, True])
        )
        assert (
            len(daily_pdf) > 90
            or ranked_pdf.set_index("feature").importance["lag_90"] == 0
        )


def test_cross_validation_refits_on_each_fold(spark, odd_dir):
    expected = []
    for keys, daily_pdf in plain.iter_series(odd_dir):
        features, x, test_size = (
            plain.preprocess_features(plain.build_features(daily_pdf)),
            daily_pdf.daily_revenue.to_numpy(),
            len(daily_pdf) // 4,
        )
        train_sizes = [len(x) - (3 - fold) * test_size for fold in range(3)]
        r2 = [
            plain.compute_metrics(
                x[n : n + test_size],
                plain.fit_ridge(features, x[:n])[n : n + test_size],
            )["r2"]
            for n in train_sizes
        ]
        summary = {
            "test_size": test_size,
            "lr_cv_mean": np.mean(r2),
            "lr_cv_std": np.std(r2),
        }
        expected += [
            keys
            | summary
            | {"fold": fold, "train_size": train_sizes[fold], "lr_r2": r2[fold]}
            for fold in range(3)
        ]
    folds_df = training.cross_validate_models(spark, odd_dir)
    assert_same_rows(
        folds_df.where("gb_r2 <= 1").drop("gb_r2", "gb_cv_mean", "gb_cv_std"), expected
    )


def test_boosted_trees_have_positive_median_cv_r2_on_long_series(spark, sample_dir):
    folds_pdf = (
        training.cross_validate_models(spark, sample_dir)
        .where("test_size >= 25")
        .toPandas()
    )
    assert folds_pdf.gb_r2.median() > 0


def test_ridge_matches_least_squares_across_targets_lags_and_split_ratios(
    spark, odd_dir
):
    settings = {
        1: ((7, 14, 30, 60, 90), 80),
        2: ((1, 2, 7, 28), 80),
        3: ((1, 2, 7, 28), 75),
    }
    expected = []
    for (keys, daily_pdf), metric, setting_no in product(
        plain.iter_series(odd_dir), METRICS, settings
    ):
        lags, train_percent = settings[setting_no]
        x, train_size = (
            daily_pdf[metric].to_numpy(float),
            len(daily_pdf) * train_percent // 100,
        )
        fitted = plain.fit_ridge(
            plain.preprocess_features(plain.build_features(daily_pdf, metric, lags)),
            x[:train_size],
        )[:-1]
        scores = {
            f"lr_test_{name}": score
            for name, score in plain.compute_metrics(
                x[train_size:], fitted[train_size:]
            ).items()
        }
        scores["lr_train_r2"] = plain.compute_metrics(
            x[:train_size], fitted[:train_size]
        )["r2"]
        split_sizes = {"train_size": train_size, "test_size": len(x) - train_size}
        expected.append(
            keys
            | {"metric_name": metric, "setting_no": setting_no}
            | split_sizes
            | scores
        )
    actual = collect_rows(training.compare_training_settings(spark, odd_dir))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert (
        np.median([row["gb_train_r2"] for row in actual if row["train_size"] >= 60])
        > 0.8
    )


def test_adf_matches_reference_regressions(spark, odd_dir):
    short_series_result = {"status": "short", "used_lag": None, "adf_statistic": None}
    expected = [
        keys
        | (
            short_series_result
            if len(daily_pdf) < 10
            else {"status": "ok"}
            | plain.dickey_fuller(daily_pdf.daily_revenue.to_numpy())
        )
        for keys, daily_pdf in plain.iter_series(odd_dir, min_rows=1)
    ]
    assert_same_rows(
        training.stationarity_test(spark, odd_dir).select(
            *SERIES_KEYS, *short_series_result
        ),
        expected,
    )


def test_adf_distinguishes_white_noise_from_random_walk(spark):
    noise = simulate_arma(501)
    revenues = {
        "noise": noise,
        "walk": noise.cumsum(),
        "flat": [3] * 40,
        "line": range(40),
        "zigzag": [1, 2] * 20,
    }
    revenues |= {"long noise": simulate_arma(5000), "drift": (noise + 0.3).cumsum()}
    results = collect_by_name(
        stationarity.run_adf_test(
            create_named_series_df(spark, revenues), NAMED_SERIES_SPEC
        )
    )
    t = results["noise"].adf_statistic
    assert NormalDist().inv_cdf(results["noise"].p_value) == pytest.approx(
        2.1659 + 1.4412 * t + 0.038269 * t**2
    )
    assert (results["long noise"].is_stationary, results["long noise"].p_value) == (
        True,
        0,
    )
    t = results["drift"].adf_statistic
    expected = NormalDist().cdf(1.7339 + 0.93202 * t - 0.12745 * t**2 - 0.010368 * t**3)
    assert t > -1.61 and results["drift"].p_value == pytest.approx(expected)
    walk = results["walk"]
    assert not walk.is_stationary and walk.adf_statistic > walk.critical_5
    assert (walk.critical_1, walk.critical_5, walk.critical_10) == pytest.approx(
        (-3.44, -2.87, -2.57), abs=0.005
    )
    assert {
        (results[name].status, results[name].p_value)
        for name in ("flat", "line", "zigzag")
    } == {("failed", None)}


def test_holt_is_no_worse_than_grid_search_and_metrics_match_fitted_parameters(
    spark, data_dir
):
    results = collect_rows(training.holt_smoothing(spark, data_dir))
    assert len(results) == len(list(plain.iter_series(data_dir)))
    for keys, daily_pdf in plain.iter_series(data_dir):
        (result,), x, train_size = (
            filter_series_rows(results, keys),
            daily_pdf.daily_revenue.tolist(),
            plain.training_size(daily_pdf),
        )
        fitted = plain.holt_fitted_values(
            x,
            result["alpha"],
            result["beta"],
            result["start_level"],
            result["start_slope"],
        )
        test_metrics = plain.compute_metrics(x[train_size:], fitted[train_size:])
        grid_fits = [
            plain.holt_fitted_values(x, a / 10, b / 10, x[0], 0)
            for a in range(1, 10)
            for b in range(1, a + 1)
        ]
        assert 0 <= result["beta"] <= result["alpha"] <= 1
        assert result["sse"] == pytest.approx(((x - fitted) ** 2).sum())
        assert result["sse"] <= min(
            ((x - candidate) ** 2).sum() for candidate in grid_fits
        )
        assert (result["test_r2"], result["test_mape"]) == pytest.approx(
            (test_metrics["r2"], test_metrics["mape"])
        )


def test_holt_fit_on_training_rows_ignores_test_rows(spark):
    train_values = [*simulate_arma(40)]
    split_df = split_trainable_series(
        create_named_series_df(
            spark,
            {
                "a": train_values + [0] * 10,
                "b": train_values + [99] * 10,
                "c": [0.1] * 20,
            },
        ),
        NAMED_SERIES_SPEC,
    )
    results = collect_by_name(
        evaluation.holt_scores(split_df, NAMED_SERIES_SPEC, fit_on_training_rows=True)
    )
    assert (results["a"].alpha, results["a"].start_level) == (
        results["b"].alpha,
        results["b"].start_level,
    )
    assert (results["c"].sse, results["c"].test_r2) == (0, None)


def test_holt_backtest_scores_test_rows_with_parameters_fitted_on_training_rows(
    spark, odd_dir
):
    backtests, in_sample = (
        collect_rows(job(spark, odd_dir))
        for job in (training.holt_backtest, training.holt_smoothing)
    )
    for keys, daily_pdf in plain.iter_series(odd_dir):
        x, train_size = daily_pdf.daily_revenue.to_numpy(), plain.training_size(
            daily_pdf
        )
        (backtest_row,), (in_sample_row,) = filter_series_rows(
            backtests, keys
        ), filter_series_rows(in_sample, keys)
        backtest_fitted, in_sample_fitted = (
            plain.holt_fitted_values(x, *(row[name] for name in holt.PARAMETERS))
            for row in (backtest_row, in_sample_row)
        )
        assert ((x - backtest_fitted)[:train_size] ** 2).sum() <= (
            (x - in_sample_fitted)[:train_size] ** 2
        ).sum()
        assert backtest_row["test_r2"] == pytest.approx(
            plain.compute_metrics(x[train_size:], backtest_fitted[train_size:])["r2"]
        )


def test_fallback_arima_maximizes_likelihood_and_forecasts_conditional_mean(
    spark, odd_dir
):
    results = collect_rows(
        training.arima_fallback_backtest(spark, odd_dir).orderBy("cal_date")
    )
    for keys, daily_pdf in plain.iter_series(odd_dir):
        series_rows, x, train_size = (
            filter_series_rows(results, keys),
            daily_pdf.daily_revenue.to_numpy(),
            plain.training_size(daily_pdf),
        )
        ((phi, theta),) = {(row["phi"], row["theta"]) for row in series_rows}
        diffs, coef_grid = np.diff(x[:train_size]), np.arange(-9, 10) / 10
        best_grid_loglik = max(
            plain.arma_log_likelihood(diffs, *coefs)
            for coefs in product(coef_grid, coef_grid)
        )
        assert plain.arma_log_likelihood(diffs, phi, theta) >= best_grid_loglik - 1e-9

        train_cov, cross_cov = np.vsplit(
            plain.arma_covariance(len(x) - 1, phi, theta)[:, : train_size - 1],
            [train_size - 1],
        )
        expected = (
            x[train_size - 1] + (cross_cov @ np.linalg.solve(train_cov, diffs)).cumsum()
        )
        assert [row["prediction"] for row in series_rows] == pytest.approx(expected)
        assert [row["actual"] for row in series_rows] == x[train_size:].tolist()


def test_fallback_arima_forecasts_constant_for_constant_training_data():
    result = fit_fallback(np.array([4.0] * 8 + [1, 2]), np.arange(10) < 8)
    assert (result["phi"], result["theta"], *result["prediction"][8:]) == (0, 0, 4, 4)


def test_arima_order_selection_recovers_known_processes(spark):
    revenues = {
        "ar": 50 + simulate_arma(1500, ar=(0.5, -0.4)),
        "integrated ma": simulate_arma(1500, ma=(0.6,)).cumsum(),
        "twice integrated": simulate_arma(1500).cumsum().cumsum(),
        "flat": [0.1] * 30,
        "short": range(5),
    }
    results = collect_by_name(
        arima.select_orders(create_named_series_df(spark, revenues), NAMED_SERIES_SPEC)
    )
    orders = {name: (row.p, row.d, row.q) for name, row in results.items()}
    # AIC selection may add a term or two that fit the noise, but must not omit a true term.
    assert orders["ar"][0] >= 2 and orders["integrated ma"][2] >= 1
    assert [
        orders[name][1] for name in ("ar", "integrated ma", "twice integrated")
    ] == [0, 1, 2]
    assert all(p + q <= 6 for p, _, q in orders.values())
    assert (orders["flat"], orders["short"], results["short"].status) == (
        (0, 0, 0),
        (1, 1, 1),
        "fallback",
    )


def test_arima_fits_near_unit_roots_and_reports_non_convergence(monkeypatch):
    near_unit_root_series = simulate_arma(3000, ar=(-0.997,))
    assert arima._fit_arma(near_unit_root_series, 1, 0).ar[0] == pytest.approx(
        -0.997, abs=0.003
    )
    shocks = simulate_arma(3000)
    ma = np.array([0.001, -0.9985])
    assert arima._invert_ma(np.convolve(shocks, [1, *ma])[:3000], ma) == pytest.approx(
        shocks
    )

    values = simulate_arma(500, ma=(0.9,))
    assert arima._select_order(values)["status"] == "ok"
    monkeypatch.setattr(arima, "MAX_STEPS", 1)
    assert arima._select_order(values)["status"] == "unconverged"


def test_selected_arima_order_aic_is_no_worse_than_white_noise_or_ar1(spark, odd_dir):
    orders = collect_rows(training.select_arima_order(spark, odd_dir))
    for keys, daily_pdf in plain.iter_series(odd_dir, min_rows=1):
        (result,), x = (
            filter_series_rows(orders, keys),
            daily_pdf.daily_revenue.to_numpy(),
        )
        if len(x) < 10:
            assert (result["status"], result["p"], result["d"], result["q"]) == (
                "fallback",
                1,
                1,
                1,
            )
            continue
        y = np.diff(x, result["d"]) if result["d"] else x - x.mean()
        lagged = np.append(0, y[:-1])
        baseline_residuals = [y, y - lagged * (lagged @ y) / (lagged @ lagged)]
        baseline_aics = [
            len(y) * (np.log(2 * np.pi * np.mean(e**2)) + 1) + 2 * (n_terms + 1)
            for n_terms, e in enumerate(baseline_residuals)
        ]
        assert result["status"] == "ok" and result["aic"] <= min(baseline_aics) + 1e-3
        assert 3 * (result["p"] + result["q"]) <= len(y)


def test_arima_forecasts_match_generating_process_and_ignore_test_rows(spark):
    cycle = simulate_arma(2000, ar=(1.6, -0.9))
    quadratic = np.arange(100.0) ** 2
    revenues = {
        "cycle": cycle,
        "other ending": [*cycle[:1600], *range(400)],
        "curve": quadratic,
    }
    backtest_pdf = arima.backtest(
        chronological_split(create_named_series_df(spark, revenues), NAMED_SERIES_SPEC),
        NAMED_SERIES_SPEC,
    ).toPandas()
    predictions = {
        name: series_pdf.prediction.to_numpy()
        for name, series_pdf in backtest_pdf.sort_values("cal_date").groupby("name")
    }

    expected = list(cycle[1598:1600])
    for _ in range(10):
        expected.append(1.6 * expected[-1] - 0.9 * expected[-2])
    assert np.std(cycle[:1600] - predictions["cycle"][:1600]) == pytest.approx(
        1, abs=0.05
    )
    assert predictions["cycle"][1600:1610] == pytest.approx(
        expected[2:], abs=0.15 * cycle.std()
    )
    assert predictions["other ending"].tolist() == predictions["cycle"].tolist()
    assert predictions["curve"][80:] == pytest.approx(quadratic[80:], rel=0.01)


def test_model_scoreboard_matches_metrics_from_individual_jobs(spark, odd_dir):
    (
        scoreboard,
        gb_predictions,
        ridge_predictions,
        folds,
        arima_results,
        holt_results,
    ) = (
        collect_rows(job(spark, odd_dir))
        for job in (
            training.model_scoreboard,
            training.fit_gradient_boosting,
            training.fit_ridge,
            training.cross_validate_models,
            training.arima_backtest,
            training.holt_smoothing,
        )
    )
    expected = []
    for keys, daily_pdf in plain.iter_series(odd_dir, min_rows=1):
        train_size = plain.training_size(daily_pdf)
        row = keys | {
            "status": "short",
            "dataset_size": len(daily_pdf),
            "train_size": train_size,
            "test_size": len(daily_pdf) - train_size,
        }
        if len(daily_pdf) >= 10:
            for (model, predictions), split in product(
                (("gb", gb_predictions), ("lr", ridge_predictions)), ("train", "test")
            ):
                split_pdf = pd.DataFrame(
                    filter_series_rows(predictions, keys | {"split_name": split})
                )
                scores = plain.compute_metrics(split_pdf.actual, split_pdf.prediction)
                row |= {
                    f"{model}_{split}_{name}": score for name, score in scores.items()
                }
            row |= {
                name: score
                for name, score in filter_series_rows(folds, keys)[0].items()
                if "_cv_" in name
            }
            row |= {
                f"arima_{name}": score
                for name, score in filter_series_rows(arima_results, keys)[0].items()
            }
            row |= {
                f"holt_{name}": score
                for name, score in filter_series_rows(holt_results, keys)[0].items()
            }
            row |= {
                "status": "ok",
                "best_overall_r2": max(
                    row[f"{model}_test_r2"] for model in ("gb", "lr", "arima")
                ),
            }
        expected.append({name: row.get(name) for name in scoreboard[0]})
    assert_same_rows(scoreboard, expected)
    assert (
        len(arima_results)
        == len(scoreboard)
        == training.select_arima_order(spark, odd_dir).count()
    )
