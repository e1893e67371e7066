"""Test the statistical models on realistic data and on synthetic series with known patterns and injected anomalies."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetmeter.config import SeasonalModel
from fleetmeter.jobs.learning import score_idle_risk, train_idle_risk
from fleetmeter.models import (
    arima,
    energy,
    evaluation,
    online,
    power,
    refitted,
    regimes,
    seasonal,
    stl,
)
from fleetmeter.operators.rules import build_efficiency_alerts
from fleetmeter.operators.windows import (
    compute_efficiency_windows,
    compute_utilization_windows,
)
from fleetmeter.plans import models
from fleetmeter.plans.windows_sql import WINDOW_EFFICIENCY
from fleetmeter.sources.files import load_table
from tests.support.builders import (
    log,
    timestamp_at,
    record,
    make_window_series,
    settings,
)
from tests.support.compare import as_arrow, assert_same_rows, collect_rows, run_sql

WINDOW_KEY = ["deployment_id", "window_start"]


def to_sorted_pandas(data) -> pd.DataFrame:
    return as_arrow(data).to_pandas().sort_values(WINDOW_KEY, ignore_index=True)


def make_cyclic_series(
    length: int, noise: float = 2.0, period: int = 12, seed: int = 1
) -> np.ndarray:
    wave = 55 + 35 * np.sin(2 * np.pi * np.arange(length) / period)
    return wave + np.random.default_rng(seed).normal(0, noise, length)


@pytest.fixture(scope="module")
def windows(data_dir) -> pd.DataFrame:
    return to_sorted_pandas(run_sql(data_dir, WINDOW_EFFICIENCY))


@pytest.fixture(scope="module")
def utilization(spark, data_dir):
    return compute_utilization_windows(load_table(spark, data_dir, "gpu_telemetry"))


class TestSeasonalModel:
    def test_bands_and_forecasts_are_accurate_on_realistic_data(self, utilization):
        forecast = F.get("fc", 0)
        next_cols = (
            forecast[name].alias(f"next_{name}")
            for name in ("forecast_value", "lower_bound", "upper_bound")
        )
        pdf = to_sorted_pandas(
            seasonal.score_windows(utilization).select(
                *WINDOW_KEY, "avg_gpu_util", "anomaly.*", *next_cols
            )
        )
        util = pdf.groupby("deployment_id")["avg_gpu_util"]
        pdf["next_util"], pdf["mean_so_far"] = util.shift(-1), util.cumsum() / (
            util.cumcount() + 1
        )
        assert (pdf["is_anomaly"].isna() == (util.cumcount() < 30)).all()
        assert (pdf["next_forecast_value"].isna() == (util.cumcount() < 35)).all()
        assert 0.01 <= pdf["is_anomaly"].dropna().mean() <= 0.2

        pdf = pdf.dropna()
        actual = pdf["next_util"]
        predicted = pdf["next_forecast_value"]
        assert (
            0.8
            <= actual.between(pdf["next_lower_bound"], pdf["next_upper_bound"]).mean()
            <= 0.99
        )
        assert (actual - predicted).abs().mean() < (
            actual - pdf["mean_so_far"]
        ).abs().mean()
        assert (actual[predicted < 20] < 20).mean() >= 1 / 2
        assert (predicted[actual < 20] < 20).mean() >= 1 / 3

    def test_flags_injected_anomalies_with_few_false_positives(self, spark):
        steady = make_cyclic_series(1_500)
        anomalous = make_cyclic_series(200, seed=2)
        anomalous[[123, 177]] += [-40, 40]
        scored_df = seasonal.score_windows(
            make_window_series(spark, steady=steady, planted=anomalous, flat=[7.3] * 60)
        )
        flags = to_sorted_pandas(
            scored_df.select(*WINDOW_KEY, "anomaly.is_anomaly")
        ).groupby("deployment_id")["is_anomaly"]
        assert flags.get_group("planted").iloc[[123, 177]].all()
        assert flags.get_group("steady").iloc[300:].mean() == pytest.approx(
            0.05, abs=0.02
        )
        assert not flags.get_group("flat").any()

    def test_scores_are_independent_of_future_windows_and_other_series(self, spark):
        values = make_cyclic_series(90)
        columns = [
            *WINDOW_KEY,
            "anomaly.*",
            F.get("fc", 0)["forecast_value"].alias("next"),
        ]
        prefix_df = seasonal.score_windows(make_window_series(spark, a=values[:50]))
        full_df = seasonal.score_windows(
            make_window_series(spark, a=values, b=values[::-1])
        )
        assert_same_rows(
            full_df.where("deployment_id = 'a' AND window_no <= 50").select(columns),
            prefix_df.select(columns),
        )

    @pytest.mark.parametrize(
        "model",
        [
            SeasonalModel(),
            SeasonalModel(period=5, horizon=8),
            SeasonalModel(seasonal=False, horizon=2),
        ],
    )
    def test_online_fits_match_window_function_fits(self, spark, model):
        values = make_cyclic_series(70)
        fits = [
            row.fit
            for row in seasonal.with_fits(make_window_series(spark, a=values), model)
            .orderBy(WINDOW_KEY)
            .collect()
        ]
        running_fit = online.RunningFit()
        for value, fit in zip(values, fits, strict=True):
            running_fit.add(value, model)
            assert running_fit.pairs == fit.pairs
            assert not fit.pairs or running_fit.fit(model) == pytest.approx(
                list(fit), abs=1e-9
            )


class TestEvaluation:
    def test_holdout_forecast_outperforms_naive_baseline(
        self, spark, data_dir, windows
    ):
        pdf = to_sorted_pandas(models.forecast_multi_step(spark, data_dir))
        long_series = (
            windows.groupby("deployment_id")
            .filter(lambda group: len(group) >= 48)
            .groupby("deployment_id")
        )
        holdout = long_series.tail(12)
        assert (
            pdf[[*WINDOW_KEY, "actual_util"]].values.tolist()
            == holdout[[*WINDOW_KEY, "avg_gpu_util"]].values.tolist()
        )
        assert pdf["horizon"].tolist() == list(range(1, 13)) * long_series.ngroups

        margin = pdf["upper_bound"] - pdf["forecast_value"]
        np.testing.assert_allclose(
            margin, pdf["forecast_value"] - pdf["lower_bound"], atol=1e-9
        )
        assert (margin.groupby(pdf["deployment_id"]).diff().dropna() >= -1e-12).all()
        assert (
            pdf["actual_util"].between(pdf["lower_bound"], pdf["upper_bound"]).mean()
            >= 0.75
        )
        naive_forecast = long_series["avg_gpu_util"].nth(-13).repeat(12).to_numpy()
        errors = [
            (pdf["actual_util"] - forecast).abs().mean()
            for forecast in (pdf["forecast_value"], naive_forecast)
        ]
        assert errors[0] < errors[1]

    def test_estimates_season_length_per_series(self, spark):
        df = make_window_series(
            spark,
            a=make_cyclic_series(100, period=9),
            b=make_cyclic_series(160, period=20),
            short=make_cyclic_series(47),
            flat=[5] * 60,
        )
        periods_df = evaluation.estimate_season_lengths(df).select(
            "deployment_id", "period_windows"
        )
        assert dict(periods_df.collect()) == {"a": 9, "b": 20}


class TestStl:
    def test_components_sum_to_observed_value_for_every_window(
        self, spark, data_dir, windows
    ):
        pdf = to_sorted_pandas(models.stl_decompose(spark, data_dir))
        assert pdf[WINDOW_KEY].equals(windows[WINDOW_KEY])
        reconstructed = pdf["trend"] + pdf["seasonal"] + pdf["remainder"]
        np.testing.assert_allclose(reconstructed, windows["avg_gpu_util"], atol=1e-9)
        assert pdf["robustness_weight"].between(0, 1).all()
        assert pdf["remainder"].abs().median() < 0.1 * windows["avg_gpu_util"].std()

    def test_recovers_drifting_seasonality_and_leaves_outliers_in_remainder(self):
        time = np.arange(360)
        trend = 40 + time / 20
        seasonality = (10 + time / 30) * np.sin(2 * np.pi * time / 12)
        values = (
            trend + seasonality + np.random.default_rng(3).normal(0, 0.5, time.size)
        )
        values[[100, 101, 250]] += 60
        components = stl.stl(values, 12)
        assert np.abs(components.trend - trend).mean() < 0.3
        assert np.abs(components.seasonal - seasonality).mean() < 0.3
        assert components.remainder[[100, 101, 250]] == pytest.approx([60] * 3, abs=2)
        assert not components.robustness_weight[[100, 101, 250]].any()

    @pytest.mark.parametrize("length", [1, 2, 23, 24])
    def test_trend_equals_input_for_constant_series(self, length):
        assert stl.stl(np.full(length, 42.0), 12).trend == pytest.approx([42] * length)

    def test_chunked_matches_unchunked_when_noise_variance_changes(self, spark):
        values = np.concatenate(
            [make_cyclic_series(3_000, noise=0.5), make_cyclic_series(3_000, noise=8.0)]
        )
        chunked_pdf = to_sorted_pandas(
            stl.stl_decompose(make_window_series(spark, a=values), chunk_windows=700)
        )
        np.testing.assert_allclose(
            chunked_pdf[list(stl.Components._fields)].T, stl.stl(values, 12), atol=1e-9
        )


class TestRefittedModel:
    def test_bands_are_accurate_on_realistic_data(self, spark, data_dir, windows):
        pdf = to_sorted_pandas(models.stl_arma_bands(spark, data_dir))
        actual = pdf["avg_gpu_util"]
        util = pdf.groupby("deployment_id")["avg_gpu_util"]
        assert pdf[WINDOW_KEY].equals(windows[WINDOW_KEY])
        is_scored = pdf["is_anomaly"].notna()
        assert (is_scored == (util.cumcount() >= 30)).all()
        assert 0.01 <= pdf["is_anomaly"][is_scored].mean() <= 0.2
        historical_mean = (util.cumsum() - actual) / util.cumcount()
        assert (actual - pdf["expected_util"]).abs().mean() < (
            actual - historical_mean
        )[is_scored].abs().mean()

    def test_bands_are_independent_of_chunking_and_future_windows(self, spark):
        values = make_cyclic_series(300)
        columns = [*WINDOW_KEY, "anomaly.*", "fc"]
        model = SeasonalModel(history_cycles=4)
        unchunked_df = refitted.RefittedScorer(model).score(
            make_window_series(spark, a=values[:250])
        )
        chunked_df = refitted.RefittedScorer(model, chunk_windows=31).score(
            make_window_series(spark, a=values)
        )
        assert_same_rows(
            chunked_df.select(columns).orderBy(WINDOW_KEY).limit(250),
            unchunked_df.select(columns),
        )

    def test_expected_values_stay_in_range_for_burst_after_near_constant_history(self):
        values = np.concatenate(
            [5 + 1e-4 * 1.15 ** np.arange(42), [100, 0, 100, 0, 100, 100]]
        )
        expected_util = refitted.RefittedScorer().step((), values)[1][1][30:]
        assert ((expected_util >= 0) & (expected_util <= 100)).all()

    def test_adapts_to_seasonality_change_and_triggers_idle_alert(self, spark):
        values = np.concatenate(
            [make_cyclic_series(240), 110 - make_cyclic_series(240, seed=2)]
        )
        values[470] -= 20
        alerts = build_efficiency_alerts(
            refitted.RefittedScorer().score(
                make_window_series(spark, a=values, flat=[7.3] * 60)
            )
        )
        flags = {
            (row["deployment_id"], row["window_start"]): row["efficiency_flag"]
            for row in collect_rows(alerts)
        }
        assert flags["a", timestamp_at(470 * 15)] == "IDLE_WASTE"
        assert {name for name, _ in flags} == {"a"} and len(flags) < 0.12 * len(values)


class TestArima:
    @staticmethod
    def criteria(
        values: np.ndarray, coefficients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ar1, ma1, ma12 = coefficients.T
        differences = np.concatenate([np.zeros(12), values[12:] - values[:-12]])
        residuals = [np.zeros(len(coefficients))] * 12
        for previous, difference in itertools.pairwise(differences[11:]):
            residuals.append(
                difference
                - ar1 * previous
                - ma1 * residuals[-1]
                - ma12 * residuals[-12]
            )
        count = len(residuals) - 12
        mse = sum(residual**2 for residual in residuals) / count
        return np.sqrt(mse), count * np.log(mse) + 2 * (
            np.count_nonzero(coefficients, axis=1) + 1
        )

    def test_selected_model_matches_exhaustive_grid_search(
        self, spark, data_dir, windows
    ):
        fits = (
            models.arima_order_selection(spark, data_dir)
            .toPandas()
            .set_index("deployment_id")
        )
        values = {
            name: series.to_numpy()
            for name, series in windows.groupby("deployment_id")["avg_gpu_util"]
        }
        assert set(fits.index) == {
            name for name, series in values.items() if len(series) >= 36
        }
        grid = np.array(list(itertools.product(np.arange(-19, 20) / 20, repeat=3)))
        for name, fit in fits.iterrows():
            coefficients = fit[["ar1", "ma1", "ma12"]].to_numpy(float)
            rmse, aic = self.criteria(values[name], np.vstack([coefficients, grid]))
            assert (fit["n"], fit["terms"]) == (
                len(values[name]) - 12,
                np.count_nonzero(coefficients),
            )
            assert (fit["rmse"], fit["aic"], fit["aic"]) == pytest.approx(
                (rmse[0], aic[0], aic.min())
            )

    def test_handles_series_spanning_arrow_batches_and_skips_unfittable_series(
        self, spark
    ):
        df = make_window_series(
            spark,
            a=make_cyclic_series(80),
            b=make_cyclic_series(36, seed=5),
            short=make_cyclic_series(35),
            periodic=list(range(12)) * 5,
        )
        expected = arima.select_arima(df).toArrow()
        with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "100"}):
            assert_same_rows(arima.select_arima(df), expected)
        assert sorted(expected["deployment_id"].to_pylist()) == ["a", "b"]


class TestEnergyAnomalies:
    def test_scores_every_non_null_kpi_after_warm_up(self, spark, data_dir, windows):
        pdf = to_sorted_pandas(models.energy_kpi_anomalies(spark, data_dir))
        kpi = pdf["joules_per_1k_tokens"]
        np.testing.assert_allclose(kpi, windows["joules_per_1k_tokens"])
        is_scorable = kpi.notna() & (
            kpi.notna().groupby(pdf["deployment_id"]).cumsum() > 30
        )
        scores = pdf[["expected_value", "lower_bound", "upper_bound", "is_anomaly"]]
        assert scores.notna().eq(is_scorable, axis=0).all(axis=None)

        pdf = pdf[is_scorable]
        assert (
            pdf["expected_value"].between(pdf["lower_bound"], pdf["upper_bound"]).all()
        )
        assert (
            pdf["is_anomaly"]
            != kpi[is_scorable].between(pdf["lower_bound"], pdf["upper_bound"])
        ).all()
        assert 0.01 <= pdf["is_anomaly"].mean() <= 0.2

    def test_extreme_outlier_does_not_mask_next_regression(self, spark):
        values = np.random.default_rng(4).normal(200, 5, 80)
        values[[50, 55]] = 1e9, 300
        df = make_window_series(spark, a=values).withColumnRenamed(
            "avg_gpu_util", "joules_per_1k_tokens"
        )
        assert (
            to_sorted_pandas(energy.detect_energy_anomalies(df))["is_anomaly"]
            .iloc[[50, 55]]
            .all()
        )


def test_idle_probabilities_are_calibrated_and_model_is_saved(
    utilization, windows, tmp_path
):
    pdf = to_sorted_pandas(train_idle_risk(utilization, str(tmp_path)))
    util = windows.groupby("deployment_id")["avg_gpu_util"]
    labelled_pdf = windows.assign(next_idle=util.shift(-1) < 20)[util.shift(-1).notna()]
    is_training = (util.cumcount() < 7 * util.transform("size") // 10)[
        labelled_pdf.index
    ]
    columns = [*WINDOW_KEY, "next_idle"]
    assert (
        pdf[columns].values.tolist()
        == labelled_pdf[~is_training][columns].values.tolist()
    )

    probability = pdf["idle_probability"]
    label = pdf["next_idle"].astype(float)
    assert probability.between(0, 1).all()
    assert probability.mean() == pytest.approx(label.mean(), abs=0.05)
    base_rate = labelled_pdf[is_training]["next_idle"].mean()
    assert ((probability - label) ** 2).mean() <= 0.7 * (
        (base_rate - label) ** 2
    ).mean()

    rescored_pdf = pdf[WINDOW_KEY].merge(
        to_sorted_pandas(score_idle_risk(utilization, str(tmp_path)))
    )
    np.testing.assert_allclose(rescored_pdf["idle_probability"], probability)


def test_idle_model_handles_no_history_and_no_idle_windows(spark, tmp_path):
    assert train_idle_risk(make_window_series(spark, new=[3]), str(tmp_path)).isEmpty()
    scored_df = train_idle_risk(
        make_window_series(spark, busy=[80] * 10), str(tmp_path)
    )
    assert scored_df.select("next_idle", "idle_probability").collect() == [
        (False, 0),
        (False, 0),
    ]


class TestPowerModel:
    @staticmethod
    def assert_minimal(fit, readings: pd.DataFrame) -> None:
        """Assert that the fit minimises the Huber loss. It is convex, so a zero gradient is necessary and sufficient."""
        util = readings["gpu_util_pct"]
        residual = readings["power_watts"] - fit.idle_watts - fit.watts_per_pct * util
        clipped_residual = residual.clip(-5, 5)
        abs_error = residual.abs()
        assert (
            clipped_residual.mean(),
            (clipped_residual * util / 100).mean(),
        ) == pytest.approx((0, 0), abs=1e-6)
        assert fit.mean_loss == pytest.approx(
            np.where(abs_error <= 5, abs_error**2 / 2, 5 * (abs_error - 2.5)).mean(),
            abs=1e-9,
        )
        assert fit.samples == len(readings)
        assert fit.full_load_watts == pytest.approx(
            fit.idle_watts + 100 * fit.watts_per_pct
        )

    def test_minimises_huber_loss_on_realistic_data(self, spark, data_dir):
        valid_sql = "FROM gpu_telemetry WHERE gpu_util_pct BETWEEN 0 AND 100 AND isfinite(power_watts) AND power_watts > 0"
        readings = run_sql(data_dir, valid_sql).to_pandas().groupby("gpu_model")
        fits = models.power_model_robust(spark, data_dir).collect()
        assert len(fits) == readings.ngroups
        for fit in fits:
            self.assert_minimal(fit, readings.get_group(fit.gpu_model))

    def test_handles_outliers_high_variance_and_too_few_points(self, spark):
        points = {
            "spiky": [
                (util, 30 + util / 2 + 1e6 * (util % 10 == 0)) for util in range(101)
            ],
            "scattered": [
                (0, 10),
                (0, 400),
                (50, 90),
                (50, 700),
                (100, 250),
                (100, 900),
                (70, 333),
            ],
            "two points": [(10, 40), (20, 45)],
            "one level": [(50, 60), (50, 70)],
        }
        records = [
            record(gpu_model=name, gpu_util_pct=float(util), power_watts=float(watts))
            for name, model_points in points.items()
            for util, watts in model_points
        ]
        fits = {
            fit.gpu_model: fit
            for fit in power.fit_power_models(log(spark, records)).collect()
        }
        assert set(fits) == {"spiky", "scattered", "two points"}
        assert (
            fits["spiky"].idle_watts,
            fits["spiky"].full_load_watts,
        ) == pytest.approx((30, 80), abs=1)
        for name, fit in fits.items():
            self.assert_minimal(
                fit, pd.DataFrame(points[name], columns=["gpu_util_pct", "power_watts"])
            )


class TestRegimes:
    def test_clusters_are_compact_converged_and_ordered_by_volume(
        self, spark, data_dir, windows
    ):
        pdf = to_sorted_pandas(models.operating_regime_clusters(spark, data_dir))
        total_tokens = windows["gen_tokens_win"] + windows["prompt_tokens_win"]
        features = pdf[list(regimes.FEATURES)]
        np.testing.assert_allclose(features["busy"], windows["avg_gpu_util"] / 100)
        np.testing.assert_allclose(
            features["volume"], np.log10(1 + total_tokens.clip(upper=100_000)) / 5
        )
        np.testing.assert_allclose(
            features["gen_share"], (windows["gen_tokens_win"] / total_tokens).fillna(0)
        )

        centroids = features.groupby(pdf["regime"]).mean()
        assert centroids.index.tolist() == [0, 1, 2, 3]
        assert centroids["volume"].is_monotonic_increasing
        squared_distances = (
            (features.to_numpy()[:, np.newaxis] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == pdf["regime"]).mean() >= 0.99
        assert (
            squared_distances[pdf.index, pdf["regime"]].mean()
            <= 0.35 * features.var(ddof=0).sum()
        )

    def test_regime_count_is_capped_by_distinct_feature_vectors(self, spark):
        records = [
            record(15 * index, gpu_util_pct=5.0 + 90 * (index % 2))
            for index in range(6)
        ]
        clustered_df = regimes.cluster_regimes(
            compute_efficiency_windows(log(spark, records))
        )
        assert sorted(clustered_df.groupBy("regime").count().collect()) == [
            (0, 3),
            (1, 3),
        ]

    def test_raises_when_clustering_does_not_converge(self, spark):
        with pytest.raises(RuntimeError, match="not settled"):
            regimes.cluster_regimes(
                compute_efficiency_windows(log(spark, [record()])), max_passes=1
            )
