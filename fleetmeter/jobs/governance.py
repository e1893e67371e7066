"""The six governance tables and three lakes, and the batch job that backfills the tables from the archive."""

import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.config import DEFAULT_MODEL, DEFAULT_POLICY, Policy, SeasonalModel
from fleetmeter.functions.clock import hour_start
from fleetmeter.models.folds import STATE_SCHEMA, State, fold_windows, split_fold_result
from fleetmeter.models.scoring import Scorer, create_scorer
from fleetmeter.operators import rules, windows
from fleetmeter.operators.clocks import (
    WATERMARK_SCHEMA,
    OPEN,
    advance_watermarks,
    with_window_status,
)
from fleetmeter.operators.windows import WINDOW_METRICS, WINDOW_KEY
from fleetmeter.runtime import truncate_lineage, run_together
from fleetmeter.sources.files import create_empty_df
from fleetmeter.sources.folders import (
    exists,
    is_same_path,
    make_folder,
    list_numeric_suffixes,
    subfolder,
    touch,
)
from fleetmeter.sources.job_folder import (
    CLOCKS,
    OPEN_WINDOWS,
    SERIES_STATES,
    WINDOWS_QUERY,
    JobFolder,
)
from fleetmeter.sources.lake import HourlyLake, get_raw_archive
from fleetmeter.sources.tables import BucketedTable

_KEY_SCHEMA = "deployment_id string, window_start timestamp"
_BAND_SCHEMA = "lower_bound double, upper_bound double"
_TOKENS_SCHEMA = "gen_tokens_win bigint, prompt_tokens_win bigint"

TABLES = {
    "anomalies": (
        f"{_KEY_SCHEMA}, samples bigint, avg_gpu_util double, {_TOKENS_SCHEMA}, joules_per_1k_tokens double, "
        f"anomaly struct<is_anomaly boolean, forecast_value double, {_BAND_SCHEMA}>"
    ),
    "alerts": (
        f"{_KEY_SCHEMA}, avg_gpu_util double, is_anomaly boolean, expected_util double, {_BAND_SCHEMA}, "
        "efficiency_flag string"
    ),
    "forecasts": (
        f"{_KEY_SCHEMA}, avg_gpu_util double, "
        f"fc array<struct<forecast_value double, {_BAND_SCHEMA}, actual_value double, rmse double, aic double>>"
    ),
    "capacity_risk": f"{_KEY_SCHEMA}, predicted_util double, risk_flag string",
    "waste": (
        f"{_KEY_SCHEMA}, avg_gpu_util double, {_TOKENS_SCHEMA}, useful_tokens_win bigint, useful_tokens_per_sec double, "
        "waste_flag string"
    ),
    "remediation": f"{_KEY_SCHEMA}, condition_flag string, recommended_action string, est_reclaimable_usd_per_mo double",
}
RAW_LAKE = "telemetry"
LAKES = (RAW_LAKE, "alerts", "capacity_risk")


def compute_window_metrics(partials: DataFrame) -> DataFrame:
    """Roll up merged per-GPU partial aggregates into the window metrics used by rules and models."""
    return windows.roll_up(partials, *WINDOW_KEY).select(
        *WINDOW_KEY, "samples", *WINDOW_METRICS
    )


def derive_table(
    name: str, scored: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Derive the rows for one of the ``TABLES`` from scored windows."""
    match name:
        case "anomalies":
            return scored.select(*WINDOW_KEY, "samples", *WINDOW_METRICS, "anomaly")
        case "alerts":
            return rules.build_efficiency_alerts(scored)
        case "forecasts":
            return scored.select(*WINDOW_KEY, "avg_gpu_util", "fc")
        case "capacity_risk":
            return rules.capacity_risk(scored, policy)
        case "waste":
            return rules.find_high_util_waste(scored, policy)
        case "remediation":
            alerts = rules.build_efficiency_alerts(scored)
            waste = rules.find_high_util_waste(scored, policy)
            return rules.with_remediation(rules.union_conditions(alerts, waste), policy)
    raise ValueError(f"There is no governance table named {name}")


def _hash_settings(policy: Policy, model: SeasonalModel) -> int:
    """Return a checksum of the settings that open windows and model states depend on."""
    settings = (
        policy.window_ms,
        model.method,
        model.period,
        model.seasonal,
        model.history_cycles,
    )
    return zlib.crc32(repr(settings).encode())


@dataclass(frozen=True)
class GovernanceStore(JobFolder):
    """An output folder with the layout shared by the streaming job and the backfill."""

    records_per_file: int = HourlyLake.records_per_file

    def cells(self, name: str) -> BucketedTable:
        """Return a handle to one of the ``TABLES``, partitioned by hour and bucketed by deployment."""
        return BucketedTable(
            self.spark, subfolder(self.folder, "tables", name), TABLES[name]
        )

    def table(
        self,
        name: str,
        start_ms: int | None = None,
        end_ms: int | None = None,
        deployment: str | None = None,
    ) -> DataFrame:
        """Read one of the ``TABLES``, optionally filtered by time range or deployment, with partition pruning."""
        return self.cells(name).read(start_ms, end_ms, deployment)

    def compact(self) -> None:
        """Compact to one file per hour and bucket. A running job does this itself for hours it has moved past."""
        last_batch = self.last_batch(WINDOWS_QUERY)
        run_together(
            self.spark,
            [partial(self.cells(name).compact, last_batch) for name in TABLES],
        )

    @contextmanager
    def new_history(self, policy: Policy, model: SeasonalModel) -> Iterator[None]:
        """Mark the start of a rebuild of the tables and persisted state, and record its settings on success."""
        history_path = subfolder(self.folder, "histories", str(len(self._histories())))
        make_folder(self.spark, history_path)
        yield
        touch(
            self.spark,
            subfolder(history_path, f"settings-{_hash_settings(policy, model)}"),
        )

    def continue_history(self, policy: Policy, model: SeasonalModel) -> None:
        """Validate that a job with these settings can resume from the stored state. Record them on the first run."""
        if not self._histories():
            touch(
                self.spark,
                subfolder(
                    self.folder,
                    "histories",
                    "0",
                    f"settings-{_hash_settings(policy, model)}",
                ),
            )
        hashes = list_numeric_suffixes(
            self.spark,
            subfolder(self.folder, "histories", str(self._histories()[-1])),
            "settings-",
        )
        if not hashes:
            raise RuntimeError(
                f"A backfill of {self.folder} has not finished; run it again first"
            )
        if hashes != [_hash_settings(policy, model)]:
            raise RuntimeError(
                f"{self.folder} was made with another window length or model; backfill it first"
            )

    def _histories(self) -> list[int]:
        return list_numeric_suffixes(self.spark, subfolder(self.folder, "histories"))

    def lake(self, name: str) -> HourlyLake:
        """Return a handle to one of the ``LAKES``."""
        path = subfolder(self.folder, "lakes", name)
        if name == RAW_LAKE:
            return get_raw_archive(path, self.records_per_file)
        return HourlyLake(
            path, TABLES[name], "window_start", self.records_per_file, is_sparse=True
        )

    def overview(self) -> DataFrame:
        """Combine all six tables into one row per window, using a single shuffle."""
        unioned = self._stacked()
        value_columns = [
            name
            for name in unioned.columns
            if name not in (*WINDOW_KEY, "condition_flag")
        ]
        return unioned.groupBy(*WINDOW_KEY).agg(
            *(F.max(name).alias(name) for name in value_columns),
            F.count("condition_flag").alias("actions"),
        )

    def hourly_counts(self) -> DataFrame:
        """Count windows, alerts and actions by type, per deployment and UTC hour."""
        grouped = self._stacked().groupBy(
            "deployment_id", hour_start(F.unix_millis("window_start"))
        )
        return grouped.agg(
            F.count("avg_gpu_util").alias("windows"),
            F.count("lower_bound").alias("scored_windows"),
            F.count("predicted_util").alias("forecast_windows"),
            F.count("waste_flag").alias("waste_windows"),
            F.count_if(F.col("efficiency_flag") == rules.IDLE_WASTE).alias(
                "idle_alerts"
            ),
            F.count_if(F.col("efficiency_flag") == rules.SATURATION).alias(
                "saturation_alerts"
            ),
            F.count("risk_flag").alias("risk_windows"),
            F.count("condition_flag").alias("actions"),
        )

    def _stacked(self) -> DataFrame:
        """Union all six tables. Each populates the window key and its own columns, leaving the rest null."""
        columns_by_table = {
            "anomalies": [
                "samples",
                *WINDOW_METRICS,
                "anomaly.lower_bound",
                "anomaly.upper_bound",
            ],
            "forecasts": [
                rules.next_forecast()["forecast_value"].alias("predicted_util")
            ],
            "alerts": ["efficiency_flag"],
            "capacity_risk": ["risk_flag"],
            "waste": ["waste_flag"],
            "remediation": ["condition_flag"],
        }
        tables = (
            self.table(name).select(*WINDOW_KEY, *columns)
            for name, columns in columns_by_table.items()
        )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tables,
        )


def _compute_model_states(scored: DataFrame, scorer: Scorer) -> DataFrame:
    def update_state(
        state: State, values: np.ndarray
    ) -> tuple[State, list[np.ndarray]]:
        return scorer.remember(state, values), []

    series = scored.select(*WINDOW_KEY, "avg_gpu_util")
    initial_states = create_empty_df(scored.sparkSession, STATE_SCHEMA)
    return split_fold_result(
        fold_windows(series, initial_states, update_state, outputs=[])
    )[1]


def backfill(
    spark: SparkSession,
    archive: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    model: SeasonalModel = DEFAULT_MODEL,
) -> GovernanceStore:
    """Rebuild the six tables from the raw archive, overwriting the output of any previous or failed run.

    The archive is read, windowed and scored once, including all late-arriving rows. Watermarks and model states are
    also rebuilt, so a streaming job can resume from the result. When backfilling a stopped job's folder, open
    windows stay open, and any uncommitted batch is left for the job to replay.
    The alert and risk lakes are not modified: they record what was originally emitted.
    """
    store = GovernanceStore(spark, output)
    scorer = create_scorer(model)
    last_batch = store.last_batch(WINDOWS_QUERY)
    has_checkpoint = exists(spark, store.checkpoint(WINDOWS_QUERY))
    is_own_archive = has_checkpoint and is_same_path(
        spark, archive, store.lake(RAW_LAKE).path
    )
    records = get_raw_archive(archive).read(
        spark, last_batch if is_own_archive else None
    )

    group_keys = (
        "deployment_id",
        windows.window_start(policy),
        windows.is_measurable().alias("counts"),
    )
    partials = truncate_lineage(
        windows.compute_gpu_partials(
            records, *group_keys, also=[F.max("ts").alias("newest")]
        )
    )
    prev_watermarks = (
        store.carried(CLOCKS, WATERMARK_SCHEMA, last_batch)
        if has_checkpoint
        else create_empty_df(spark, WATERMARK_SCHEMA)
    )
    watermarks = truncate_lineage(
        advance_watermarks(partials, prev_watermarks, policy, drain=not has_checkpoint)
    )
    classified = with_window_status(
        partials.where("counts").drop("counts", "newest"), watermarks
    )
    scored = truncate_lineage(
        scorer.score(compute_window_metrics(classified.where(F.col("fate") != OPEN)))
    )

    writes = [
        partial(store.cells(name).overwrite, derive_table(name, scored, policy))
        for name in TABLES
    ]
    writes += [
        partial(store.carry, CLOCKS, watermarks, last_batch),
        partial(
            store.carry,
            OPEN_WINDOWS,
            classified.where(F.col("fate") == OPEN).drop("fate"),
            last_batch,
        ),
        partial(
            store.carry,
            SERIES_STATES,
            _compute_model_states(scored, scorer),
            last_batch,
        ),
        partial(
            store.late_records.overwrite,
            create_empty_df(spark, store.late_records.schema),
        ),
    ]
    with store.new_history(policy, model):
        run_together(spark, writes)
    return store
