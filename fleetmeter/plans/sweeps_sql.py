"""DuckDB SQL equivalents of the ``plans.sweeps`` queries."""

from fleetmeter.plans.windows_sql import WINDOW_MS

_LABELLED_SAMPLES = """
WITH phased AS (
    SELECT *, prompt_tokens_total + generation_tokens_total AS useful_total,
        max(num_requests_running) FILTER (num_requests_running IN (1, 2, 4, 8, 16, 32))
            OVER (PARTITION BY run_id ORDER BY ts, line_no) AS concurrency
    FROM sweep_samples WHERE isfinite(power_watts) QUALIFY concurrency IS NOT NULL
), placed AS (
    SELECT *, ts BETWEEN min(ts) OVER phase + 15000 AND max(ts) OVER phase - 15000 AS is_inner
    FROM phased WINDOW phase AS (PARTITION BY run_id, concurrency)
)
SELECT *, is_inner OR NOT bool_or(is_inner) OVER (PARTITION BY run_id, concurrency) AS kept FROM placed
"""

_STEADY_STATE_SAMPLES = f"""
SELECT *, row_number() OVER phase AS n, lag(energy_mj) OVER phase AS energy_before,
    lag(useful_total) OVER phase AS useful_before, energy_mj <> lag(energy_mj) OVER phase AS is_step
FROM ({_LABELLED_SAMPLES}) WHERE kept
WINDOW phase AS (PARTITION BY run_id, concurrency ORDER BY ts, line_no)
"""

PHASES = f"""
WITH reduced AS (
    SELECT run_id, concurrency, count(*) AS samples, min(ts) AS first_ts, max(ts) AS last_ts,
        (max(ts) - min(ts)) / 1000 AS seconds, avg(power_watts) AS power_w,
        arg_max(generation_tokens_total, n) - arg_min(generation_tokens_total, n) AS gen,
        arg_max(useful_total, n) - arg_min(useful_total, n) AS useful,
        avg(gpu_util_pct) FILTER (isfinite(gpu_util_pct)) AS util_pct,
        count(*) FILTER (is_step) AS steps,
        arg_max(energy_mj, n) FILTER (is_step) - arg_min(energy_before, n) FILTER (is_step) AS step_energy,
        arg_max(useful_total, n) FILTER (is_step) - arg_min(useful_before, n) FILTER (is_step) AS step_useful,
        quantile_cont(ttft_seconds, 0.95) FILTER (isfinite(ttft_seconds) AND ttft_seconds > 0) AS ttft_p95_s,
        avg((ttft_seconds <= 1)::INT) FILTER (isfinite(ttft_seconds) AND ttft_seconds > 0) AS goal_share
    FROM ({_STEADY_STATE_SAMPLES}) GROUP BY run_id, concurrency
)
SELECT *, gen / nullif(seconds, 0) AS gen_tps, useful / nullif(seconds, 0) AS useful_tps,
    1000 * power_w / nullif(useful_tps, 0) AS j_per_1k, 1000 * power_w / nullif(gen_tps, 0) AS j_per_1k_gen_only,
    CASE WHEN steps >= 4 THEN nullif(step_energy, 0) / nullif(step_useful, 0) END AS j_per_1k_counter
FROM reduced
"""

_PRODUCTIVE_PHASES = f"""
SELECT * FROM ({PHASES}) JOIN sweep_runs USING (run_id) WHERE useful_tps > 0 AND gen_tps > 0
"""

FRONTIER = f"""
SELECT run_id, concurrency, round_even(power_w * 10, 0) / 10 AS power_w,
    round_even(useful_tps * 10, 0) / 10 AS useful_tok_s, round_even(gen_tps * 10, 0) / 10 AS gen_tok_s,
    round_even(j_per_1k, 0)::BIGINT AS j_per_1k, round_even(j_per_1k_gen_only, 0)::BIGINT AS j_per_1k_gen_only,
    round_even(j_per_1k_counter, 0)::BIGINT AS j_per_1k_counter
FROM ({PHASES})
"""

PHASE_COSTS = f"""
SELECT run_id, concurrency, util_pct, useful_tok_s, f.j_per_1k, f.j_per_1k_counter,
    100 * (f.j_per_1k_counter - f.j_per_1k) / nullif(f.j_per_1k, 0) AS offset_pct,
    hourly_usd / nullif(useful_tok_s * 3600, 0) * 1000000 AS usd_per_1m_tokens
FROM ({FRONTIER}) f JOIN ({PHASES}) USING (run_id, concurrency)
LEFT JOIN sweep_runs USING (run_id) LEFT JOIN device_specs USING (gpu_model)
"""

SERVING_METRICS = f"""
SELECT run_id, concurrency, useful_tps, gen_tps, j_per_1k, power_w / nullif(useful_tps, 0) AS j_per_token,
    100 * 2 * n_params * useful_tps / nullif(peak_flops, 0) AS mfu_pct,
    100 * bytes_per_param * n_params * gen_tps / nullif(concurrency * peak_bytes_s, 0) AS mbu_pct,
    ttft_p95_s, useful_tps * goal_share AS goodput_tps
FROM ({PHASES}) LEFT JOIN sweep_runs USING (run_id)
LEFT JOIN model_specs USING (model_id) LEFT JOIN device_specs USING (gpu_model)
"""

FRONTIER_COMPARISON = f"""
WITH frontier AS ({FRONTIER})
SELECT r.run_id, r.baseline_run_id, own.concurrency, base.useful_tok_s AS base_useful_tok_s,
    base.j_per_1k AS base_j_per_1k, own.useful_tok_s, own.j_per_1k,
    100 * (own.j_per_1k - base.j_per_1k) / nullif(base.j_per_1k, 0) AS delta_pct
FROM sweep_runs r JOIN frontier own ON own.run_id = r.run_id
JOIN frontier base ON base.run_id = r.baseline_run_id AND base.concurrency = own.concurrency
"""

TIMELINE = """
SELECT run_id, line_no, row_number() OVER (PARTITION BY run_id ORDER BY ts, line_no) AS sample_no,
    (ts - min(ts) OVER (PARTITION BY run_id)) / 60000 AS minutes, power_watts, gpu_util_pct
FROM sweep_samples
"""

RUN_SUMMARY = f"""
WITH sizes AS (
    SELECT run_id, count(*) AS records, (max(ts) - min(ts)) / 1000 AS span_s FROM sweep_samples GROUP BY run_id
), reached AS (
    SELECT DISTINCT run_id, concurrency, true AS is_reached FROM ({_LABELLED_SAMPLES})
), levels AS (
    SELECT run_id, count(is_reached) AS phases,
        string_agg(concurrency::VARCHAR, ',' ORDER BY concurrency) FILTER (is_reached IS NULL) AS missed
    FROM (SELECT run_id, unnest([1, 2, 4, 8, 16, 32]) AS concurrency FROM sweep_runs)
    LEFT JOIN reached USING (run_id, concurrency) GROUP BY run_id
)
SELECT run_id, coalesce(records, 0) AS records, span_s, phases, coalesce(missed, '') AS missing_levels
FROM levels LEFT JOIN sizes USING (run_id)
"""

PHASE_ASSIGNMENT = (
    f"SELECT run_id, line_no, concurrency, kept FROM ({_LABELLED_SAMPLES})"
)

COUNTER_STEPS = f"""
SELECT run_id, line_no, concurrency, row_number() OVER steps AS step_no, energy_mj - energy_before AS step_mj,
    (ts - lag(ts) OVER steps) / 1000 AS interval_s, step_mj / 1000 / nullif(interval_s, 0) AS implied_watts
FROM ({_STEADY_STATE_SAMPLES}) WHERE is_step
WINDOW steps AS (PARTITION BY run_id, concurrency ORDER BY n)
"""

PHASE_THROUGHPUT = f"""
SELECT run_id, concurrency, samples, seconds, gen_tps, useful_tps, power_w, j_per_1k, j_per_1k_gen_only
FROM ({PHASES})
"""

BATCHING_SPAN = f"""
SELECT run_id, min(concurrency) AS low_concurrency, max(concurrency) AS high_concurrency,
    first(j_per_1k ORDER BY concurrency) AS low_j_per_1k, last(j_per_1k ORDER BY concurrency) AS high_j_per_1k,
    low_j_per_1k / nullif(high_j_per_1k, 0) AS span
FROM ({FRONTIER}) GROUP BY run_id
"""

UTILIZATION_RANGES = f"""
SELECT run_id, count(*) AS phases, min(mfu_pct) AS min_mfu_pct, max(mfu_pct) AS max_mfu_pct,
    min(mbu_pct) AS min_mbu_pct, max(mbu_pct) AS max_mbu_pct
FROM ({SERVING_METRICS}) GROUP BY run_id
"""

METHOD_OFFSETS = f"""
SELECT run_id, count(*) AS phases, min(offset_pct) AS min_offset_pct, median(offset_pct) AS median_offset_pct,
    max(offset_pct) AS max_offset_pct
FROM ({PHASE_COSTS}) WHERE offset_pct IS NOT NULL GROUP BY run_id
"""

FRONTIER_CURVE = f"""
SELECT run_id, concurrency, model_id, gpu_model,
    (row_number() OVER (PARTITION BY run_id ORDER BY useful_tok_s, concurrency))::INT AS point_no,
    useful_tok_s, j_per_1k
FROM ({FRONTIER}) LEFT JOIN sweep_runs USING (run_id) WHERE useful_tok_s IS NOT NULL AND j_per_1k IS NOT NULL
"""

FRONTIER_SANITY = f"""
WITH judged AS (SELECT *, useful_tps IS NULL OR useful_tps <= 0 AS no_useful_work FROM ({PHASES}))
SELECT run_id, concurrency, power_w, j_per_1k, power_w > tdp_w AS over_envelope, no_useful_work, coalesce(
    NOT no_useful_work AND NOT lag(no_useful_work) OVER run AND j_per_1k > lag(j_per_1k) OVER run, false
) AS energy_rises
FROM judged LEFT JOIN sweep_runs USING (run_id) LEFT JOIN device_specs USING (gpu_model)
WINDOW run AS (PARTITION BY run_id ORDER BY concurrency)
"""

PREFILL_EFFECT = f"""
SELECT run_id, concurrency, 100 * (useful - gen) / useful AS prompt_share_pct, j_per_1k, j_per_1k_gen_only,
    j_per_1k_gen_only - j_per_1k AS saved_j_per_1k
FROM ({PHASES}) WHERE seconds > 0 AND gen > 0 AND useful > 0
"""

IDLE_BASELINE = """
SELECT run_id, count(*) FILTER (num_requests_running = 0) AS idle_samples,
    avg(power_watts) FILTER (num_requests_running = 0) AS idle_power_w,
    avg(power_watts) FILTER (num_requests_running > 0) AS loaded_power_w,
    idle_power_w / nullif(loaded_power_w, 0) AS idle_power_ratio, NULL::DOUBLE AS j_per_1k
FROM sweep_samples WHERE isfinite(power_watts) GROUP BY run_id HAVING idle_samples > 0
"""

WINDOW_RECONCILIATION = f"""
WITH figures AS (
    SELECT run_id, {WINDOW_MS} AS start_ms, (max(energy_mj) - min(energy_mj))
        / nullif(max(generation_tokens_total) - min(generation_tokens_total), 0) AS figure
    FROM sweep_samples WHERE isfinite(gpu_util_pct) GROUP BY 1, 2
)
SELECT p.run_id, concurrency, count(figure) AS windows, j_per_1k_gen_only AS offline_j_per_1k,
    median(figure) AS windowed_j_per_1k,
    100 * (windowed_j_per_1k - offline_j_per_1k) / nullif(offline_j_per_1k, 0) AS gap_pct
FROM ({PHASES}) p
LEFT JOIN figures w ON w.run_id = p.run_id AND start_ms >= first_ts AND start_ms + 15000 <= last_ts
GROUP BY p.run_id, concurrency, j_per_1k_gen_only
"""

FLEET_MATRIX = f"""
WITH settings AS (
    SELECT model_id, gpu_model, concurrency, count(*) AS runs, median(useful_tps) AS useful_tps,
        median(j_per_1k) AS j_per_1k
    FROM ({_PRODUCTIVE_PHASES}) GROUP BY 1, 2, 3
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM settings o
    WHERE o.model_id = s.model_id AND o.useful_tps >= s.useful_tps AND o.j_per_1k <= s.j_per_1k
        AND (o.useful_tps > s.useful_tps OR o.j_per_1k < s.j_per_1k)
) AS is_pareto
FROM settings s
"""

REPRODUCIBILITY = f"""
SELECT run_id, concurrency, j_per_1k_gen_only, count(*) OVER other_runs AS peers,
    avg(j_per_1k_gen_only) OVER other_runs AS peer_mean,
    100 * (j_per_1k_gen_only - peer_mean) / nullif(peer_mean, 0) AS deviation_pct
FROM ({_PRODUCTIVE_PHASES})
WINDOW other_runs AS (
    PARTITION BY model_id, gpu_model, concurrency
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
"""

SCALING_FIT = f"""
SELECT model_id, gpu_model, count(*) AS points, regr_slope(useful_tps, concurrency) AS slope,
    regr_intercept(useful_tps, concurrency) AS intercept,
    CASE WHEN count(DISTINCT useful_tps) > 1 THEN pow(corr(useful_tps, concurrency), 2) END AS r_squared,
    min(power_w) AS min_power_w, max(power_w) AS max_power_w
FROM ({_PRODUCTIVE_PHASES}) GROUP BY 1, 2 HAVING count(DISTINCT concurrency) >= 2
"""

RIGHTSIZING_CHOICE = f"""
WITH settings AS (
    SELECT model_id, gpu_model, concurrency, median(useful_tps) AS useful_tps, median(ttft_p95_s) AS ttft_p95_s
    FROM ({PHASES}) JOIN sweep_runs USING (run_id)
    WHERE useful_tps > 0 AND ttft_p95_s IS NOT NULL GROUP BY 1, 2, 3
)
SELECT settings.*, hourly_usd / (useful_tps * 3600) * 1000000 AS usd_per_1m_tokens,
    count(*) OVER (PARTITION BY model_id) AS candidates
FROM settings JOIN device_specs USING (gpu_model) WHERE ttft_p95_s <= 1 AND hourly_usd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY usd_per_1m_tokens, concurrency, gpu_model) = 1
"""
