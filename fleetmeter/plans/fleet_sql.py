"""DuckDB SQL equivalents of the exact queries in ``plans.fleet``."""

from fleetmeter.plans.sweeps_sql import PHASES
from fleetmeter.plans.windows_sql import WINDOW_MS

_POLLS = """
SELECT * FROM gpu_telemetry WHERE gpu_uuid <> 'GPU-unknown'
QUALIFY row_number() OVER (PARTITION BY deployment_id, gpu_uuid, ts ORDER BY record_id) = 1
"""

# One row per poll and counter.
_COUNTER_READINGS = f"""
SELECT record_id, counter_name, deployment_id, gpu_uuid, ts,
    last_value(nullif(reading, 0) IGNORE NULLS) OVER (
        PARTITION BY deployment_id, gpu_uuid, counter_name ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_reading, reading
FROM ({_POLLS}) UNPIVOT (reading FOR counter_name IN (energy_mj, prompt_tokens_total, generation_tokens_total))
"""

_COUNTER_DELTAS = f"""
WITH steps AS (
    SELECT record_id, counter_name, CASE
        WHEN previous_reading IS NULL OR reading = 0 THEN 0
        WHEN reading < previous_reading THEN reading
        ELSE reading - previous_reading END AS increase
    FROM ({_COUNTER_READINGS})
), added AS (
    SELECT record_id, sum(increase) FILTER (counter_name = 'energy_mj') AS energy,
        sum(increase) FILTER (counter_name = 'prompt_tokens_total') AS prompt,
        sum(increase) FILTER (counter_name = 'generation_tokens_total') AS gen, prompt + gen AS useful
    FROM steps GROUP BY record_id
)
SELECT * EXCLUDE (energy_mj), ts - lag(ts) OVER (PARTITION BY deployment_id, gpu_uuid ORDER BY ts) AS duration
FROM ({_POLLS}) JOIN added USING (record_id)
"""

COUNTER_RESETS = f"""
SELECT *, CASE WHEN reading = 0 THEN 'zero' ELSE 'restart' END AS kind
FROM ({_COUNTER_READINGS}) WHERE reading < previous_reading
"""

RESET_AWARE_WINDOWS = f"""
SELECT deployment_id, epoch_ms({WINDOW_MS}) AS window_start, sum(gen)::BIGINT AS gen_tokens,
    sum(prompt)::BIGINT AS prompt_tokens, sum(energy)::BIGINT AS energy_mj,
    energy_mj / nullif(gen_tokens, 0) AS joules_per_1k_tokens
FROM ({_COUNTER_DELTAS}) GROUP BY 1, 2
"""

HOURLY_EFFICIENCY_TREND = f"""
WITH hourly AS (
    SELECT deployment_id, date_trunc('hour', epoch_ms(ts)) AS hour_start, sum(useful)::BIGINT AS useful_tokens,
        sum(energy)::BIGINT AS energy_mj, energy_mj / nullif(useful_tokens, 0) AS j_per_1k
    FROM ({_COUNTER_DELTAS}) GROUP BY 1, 2
)
SELECT h.*, p.j_per_1k AS previous_j_per_1k,
    100 * (h.j_per_1k - p.j_per_1k) / nullif(p.j_per_1k, 0) AS change_pct
FROM hourly h
LEFT JOIN hourly p ON p.deployment_id = h.deployment_id AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
"""

PRODUCTION_FRONTIER = f"""
SELECT model_id, gpu_model,
    list_max([level FOR level IN [0, 1, 2, 4, 8, 16, 32] IF level <= greatest(num_requests_running, 0)])
        AS concurrency,
    sum(duration)::DOUBLE / 1000 AS gpu_seconds, sum(useful)::BIGINT AS useful_tokens,
    useful_tokens / gpu_seconds AS useful_tps, sum(energy)::DOUBLE / nullif(useful_tokens, 0) AS j_per_1k
FROM ({_COUNTER_DELTAS}) WHERE duration <= 15000 GROUP BY 1, 2, 3
"""

FRONTIER_GAP = f"""
WITH live AS (
    SELECT deployment_id, model_id, gpu_model, sum(gen)::BIGINT AS gen_tokens,
        sum(energy)::DOUBLE / nullif(gen_tokens, 0) AS live_j_per_1k
    FROM ({_COUNTER_DELTAS}) GROUP BY 1, 2, 3
), best AS (
    SELECT model_id, gpu_model, concurrency AS best_concurrency, median(j_per_1k_gen_only) AS best_j_per_1k
    FROM ({PHASES}) JOIN sweep_runs USING (run_id) WHERE gen_tps > 0 GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY model_id, gpu_model ORDER BY best_j_per_1k, concurrency) = 1
)
SELECT *, live_j_per_1k / nullif(best_j_per_1k, 0) AS gap_factor
FROM live LEFT JOIN best USING (model_id, gpu_model)
"""

FLEET_COST_ROLLUP = f"""
SELECT CASE grouping(gpu_model, model_id) WHEN 0 THEN 'model' WHEN 1 THEN 'gpu' ELSE 'fleet' END AS grain,
    gpu_model, model_id, sum(coalesce(duration, 0))::DOUBLE / 3600000 AS gpu_hours,
    sum(useful)::BIGINT AS useful_tokens, sum(energy)::DOUBLE / 3.6e9 AS kwh,
    sum(coalesce(duration, 0) / 3600000 * hourly_usd) AS rent_usd,
    1000000 * rent_usd / nullif(sum(useful) FILTER (hourly_usd IS NOT NULL), 0) AS usd_per_1m_tokens
FROM ({_COUNTER_DELTAS}) LEFT JOIN device_specs USING (gpu_model) GROUP BY ROLLUP (gpu_model, model_id)
"""

ENERGY_BY_UTILIZATION = f"""
WITH gpu_windows AS (
    SELECT gpu_model, least(90, greatest(0, floor(avg(gpu_util_pct) / 10) * 10))::INT AS util_band,
        (max(energy_mj) - min(energy_mj))
            / nullif(max(generation_tokens_total) - min(generation_tokens_total), 0) AS figure
    FROM gpu_telemetry WHERE isfinite(gpu_util_pct) GROUP BY deployment_id, gpu_uuid, gpu_model, {WINDOW_MS}
)
SELECT gpu_model, util_band, count(*) AS windows, count(*) - count(figure) AS tokenless_windows,
    quantile_cont(figure, 0.05) AS p05_j_per_1k, quantile_cont(figure, 0.5) AS p50_j_per_1k,
    quantile_cont(figure, 0.95) AS p95_j_per_1k
FROM gpu_windows GROUP BY 1, 2
"""
