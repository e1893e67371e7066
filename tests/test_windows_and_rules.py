"""Boundary tests for window aggregations and governance rules, using hand-computed expected values."""

import math

import pytest

from fleetmeter.config import Policy, SeasonalModel, SweepProtocol
from fleetmeter.operators import counters, rules, waste
from fleetmeter.operators.selection import select_deployments
from fleetmeter.operators.windows import compute_efficiency_windows
from tests.support.builders import log, timestamp_at, record, make_window_series, table
from tests.support.compare import collect_rows

KEY_SCHEMA = "deployment_id string, window_start timestamp"


def collect_by_deployment(df, *columns):
    return {
        row["deployment_id"]: tuple(row[name] for name in columns)
        for row in collect_rows(df)
    }


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    windows = compute_efficiency_windows(
        log(spark, [record(0), record(14.999), record(15), record(ts=-1)])
    )
    samples_by_window = {
        row["window_start"].isoformat(): row["samples"] for row in collect_rows(windows)
    }
    assert samples_by_window == {
        timestamp_at(0).isoformat(): 2,
        timestamp_at(15).isoformat(): 1,
        "1969-12-31T23:59:45": 1,
    }


def test_counter_deltas(spark):
    steady = [
        record(
            n,
            generation_tokens_total=800 * n,
            prompt_tokens_total=1_200 * n,
            energy_mj=4_200 * n,
        )
        for n in range(15)
    ]
    restarted = [
        record(deployment_id="restarted", generation_tokens_total=n)
        for n in (1_000, 1_010, 5)
    ]
    two_gpus = [
        record(
            deployment_id="two", gpu_uuid=gpu, generation_tokens_total=base + increment
        )
        for gpu, base in (("GPU-1", 0), ("GPU-2", 10**12))
        for increment in (0, 10)
    ]
    one_valid_sample = [
        record(deployment_id="single"),
        record(deployment_id="single", gpu_util_pct=math.nan, energy_mj=9),
    ]
    windows = compute_efficiency_windows(
        log(spark, steady + restarted + two_gpus + one_valid_sample)
    )
    metric_columns = (
        "gen_tokens_win",
        "prompt_tokens_win",
        "energy_joules_win",
        "joules_per_1k_tokens",
    )
    assert collect_by_deployment(windows, *metric_columns) == {
        "chat": (11_200, 16_800, 58.8, 5.25),
        "restarted": (1_005, 0, 0, 0),
        "two": (20, 0, 0, 0),
        "single": (0, 0, 0, None),
    }


def test_counter_increases_handle_zero_readings_resets_and_window_boundaries(spark):
    readings = {0: 0, 5: 100, 10: 130, 20: 0, 25: 150, 35: 20, 40: 25}
    records = [
        record(second, generation_tokens_total=reading)
        for second, reading in readings.items()
    ]
    duplicate_poll_record = record(10, generation_tokens_total=9_999)
    windows = counters.compute_reset_aware_windows(
        log(spark, [*records, duplicate_poll_record])
    )
    assert [row.gen_tokens for row in windows.orderBy("window_start").collect()] == [
        30,
        20,
        25,
    ]


def test_deployments_are_selected_by_exact_name(spark):
    telemetry = log(
        spark, [record(deployment_id=name) for name in ("a", "A", "a ", "b")]
    )
    assert collect_by_deployment(select_deployments(telemetry, ["a", "c"])) == {"a": ()}
    assert select_deployments(telemetry, []).isEmpty()
    with pytest.raises(TypeError):
        select_deployments(telemetry, "a")


def test_alerts(spark):
    cases = {
        "dip": (7.33, (True, 51.2, 12.96, 89.47)),
        "spike": (71.96, (True, 15.05, -16.26, 46.36)),
        "on the bound": (40.0, (True, 50.0, 40.0, 60.0)),
        "normal": (50.0, (False, 50.0, 40.0, 60.0)),
        "warming up": (0.0, None),
    }
    anomaly_schema = "struct<is_anomaly boolean, forecast_value double, lower_bound double, upper_bound double>"
    rows = [(name, timestamp_at(0), *case) for name, case in cases.items()]
    alerts = rules.build_efficiency_alerts(
        table(
            spark, rows, f"{KEY_SCHEMA}, avg_gpu_util double, anomaly {anomaly_schema}"
        )
    )
    assert collect_by_deployment(alerts, "efficiency_flag", "expected_util") == {
        "dip": ("IDLE_WASTE", 51.2),
        "spike": ("SATURATION", 15.05),
        "on the bound": ("OK", 50.0),
    }


def test_capacity_risk_uses_first_forecast(spark):
    cases = {
        "low": [(14.04,), (90.0,)],
        "low later": [(90.0,), (1.0,)],
        "exact": [(20.0,)],
        "empty": [],
        "null": None,
    }
    rows = [(name, timestamp_at(0), forecasts) for name, forecasts in cases.items()]
    risks = rules.capacity_risk(
        table(spark, rows, f"{KEY_SCHEMA}, fc array<struct<forecast_value double>>")
    )
    assert collect_by_deployment(risks, "predicted_util", "risk_flag") == {
        "low": (14.04, "PREDICTED_IDLE")
    }


def test_high_util_waste_thresholds_and_exclusions(spark):
    cases = {
        "on every limit": (90.0, 700, 300),
        "no tokens": (95.0, 0, 0),
        "not busy": (89.99, 700, 300),
        "enough work": (90.0, 700, 301),
        "reading prompts": (90.0, 701, 299),
    }
    schema = f"{KEY_SCHEMA}, avg_gpu_util double, prompt_tokens_win bigint, gen_tokens_win bigint"
    windows = table(
        spark, [(name, timestamp_at(0), *case) for name, case in cases.items()], schema
    )
    flagged = collect_by_deployment(
        rules.find_high_util_waste(windows), "useful_tokens_per_sec"
    )
    assert flagged == {"on every limit": (1_000 / 15,), "no tokens": (0,)}
    assert collect_by_deployment(
        rules.find_high_util_waste(windows, Policy(busy_util=92))
    ) == {"no tokens": ()}


def test_remediation(spark):
    flags = [
        (flag, flag)
        for flag in ("IDLE_WASTE", "SATURATION", "WASTE_HIGH_UTIL", "OK", None)
    ]
    actions = rules.with_remediation(
        table(spark, flags, "deployment_id string, condition_flag string")
    )
    actions_by_flag = collect_by_deployment(
        actions, "recommended_action", "est_reclaimable_usd_per_mo"
    )
    assert [actions_by_flag[flag][1] for flag, _ in flags] == [248.4, 0, 155.25, 0, 0]
    assert actions_by_flag["OK"][0] == actions_by_flag[None][0] == "Review deployment"


def test_idle_events_and_episodes(spark):
    windows = make_window_series(spark, **{"a%s": [24.5, 10, 25, 3, 3, 3]}).where(
        "unix_seconds(window_start) % 3600 != 60"
    )
    assert rules.build_idle_events(windows).orderBy("window_start").first().summary == (
        "GPU efficiency event: deployment=a%s avg_util=24.5000 window=2027-01-15 08:00:00"
        " -- idle-but-allocated GPU; recommend a remediation."
    )
    episodes = collect_rows(waste.find_idle_episodes(windows).orderBy("episode_start"))
    assert [tuple(row.values())[1:] for row in episodes] == [
        (timestamp_at(0), timestamp_at(30), 2, 17.25, False),
        (timestamp_at(45), timestamp_at(60), 1, 3, False),
        (timestamp_at(75), timestamp_at(90), 1, 3, True),
    ]


@pytest.mark.parametrize(
    ("settings_type", "values"),
    [
        (Policy, {"window_ms": 0}),
        (SeasonalModel, {"period": 1}),
        (SeasonalModel, {"confidence_pct": 100}),
        (SweepProtocol, {"levels": (2, 1)}),
    ],
)
def test_invalid_settings_are_rejected(settings_type, values):
    with pytest.raises(ValueError):
        settings_type(**values)
