"""DuckDB SQL equivalents of ``plans.windows``, plus the window definitions shared with other queries."""

WINDOW_MS = "(ts - (ts % 15000 + 15000) % 15000)"

# Each log row with its watermark ("mark"): the deployment's maximum poll time over strictly earlier arrivals.
WATERMARKED_LOG = """
SELECT *, max(ts) OVER (
    PARTITION BY deployment_id ORDER BY epoch_us(appended_at)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) AS mark
FROM gpu_telemetry
"""

# Window aggregation over a relation named "counted", which the enclosing query must define.
_WINDOW_AGGREGATION = f"""
measurable AS (
    SELECT *, epoch_ms({WINDOW_MS}) AS window_start FROM counted WHERE isfinite(gpu_util_pct)
), gauges AS (
    SELECT deployment_id, window_start, count(*) AS samples, count(DISTINCT gpu_uuid) AS gpus,
        avg(gpu_util_pct) AS avg_gpu_util, avg(num_requests_running) AS avg_running
    FROM measurable GROUP BY ALL
), per_gpu AS (
    SELECT deployment_id, window_start, gpu_uuid,
        max(generation_tokens_total) - min(generation_tokens_total) AS gen,
        max(prompt_tokens_total) - min(prompt_tokens_total) AS prompt,
        max(energy_mj) - min(energy_mj) AS energy
    FROM measurable GROUP BY ALL
), counters AS (
    SELECT deployment_id, window_start, sum(gen)::BIGINT AS gen_tokens_win,
        sum(prompt)::BIGINT AS prompt_tokens_win, sum(energy)::DOUBLE / 1000 AS energy_joules_win,
        sum(energy)::DOUBLE / nullif(sum(gen), 0) AS joules_per_1k_tokens
    FROM per_gpu GROUP BY ALL
)
SELECT * FROM gauges JOIN counters USING (deployment_id, window_start)
"""

WINDOW_EFFICIENCY = (
    f"WITH counted AS (SELECT * FROM gpu_telemetry), {_WINDOW_AGGREGATION}"
)

ON_TIME_WINDOWS = f"""
SELECT * EXCLUDE (gpus, avg_running, energy_joules_win) FROM (
    WITH counted AS (
        SELECT * FROM ({WATERMARKED_LOG}) WHERE mark IS NULL OR mark < {WINDOW_MS} + 15000 + 5000
    ), {_WINDOW_AGGREGATION}
)
"""

MERGED_WINDOWS = f"""
WITH loads AS (
    SELECT deployment_id, epoch_ms({WINDOW_MS}) AS window_start,
        count(DISTINCT epoch_us(appended_at) // 3600000000) AS loads,
        epoch_ms(max(epoch_us(appended_at) // 3600000000) * 3600000) AS last_load
    FROM gpu_telemetry WHERE isfinite(gpu_util_pct) GROUP BY ALL
)
SELECT * EXCLUDE (gpus, avg_running, energy_joules_win)
FROM ({WINDOW_EFFICIENCY}) JOIN loads USING (deployment_id, window_start)
"""

LIVE_SERVING_METRICS = f"""
WITH rates AS (
    SELECT deployment_id, gpu_uuid, model_id, gpu_model, epoch_ms({WINDOW_MS}) AS window_start,
        nullif(max(ts) - min(ts), 0) / 1000 AS seconds,
        (max(generation_tokens_total) - min(generation_tokens_total)) / seconds AS gen_tps,
        (max(prompt_tokens_total) - min(prompt_tokens_total)) / seconds + gen_tps AS useful_tps,
        avg(num_requests_running) AS batch_size,
        avg((ttft_seconds <= 1)::INT) FILTER (isfinite(ttft_seconds) AND ttft_seconds > 0) AS goal_share
    FROM gpu_telemetry
    WHERE gpu_uuid <> 'GPU-unknown' AND generation_tokens_total <> 0
    GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT ts) >= 2
)
SELECT deployment_id, gpu_uuid, model_id, gpu_model, window_start, useful_tps,
    100 * 2 * n_params * useful_tps / nullif(peak_flops, 0) AS mfu_pct,
    100 * bytes_per_param * n_params * gen_tps / nullif(batch_size * peak_bytes_s, 0) AS mbu_pct,
    useful_tps * goal_share AS goodput_tps
FROM rates LEFT JOIN model_specs USING (model_id) LEFT JOIN device_specs USING (gpu_model)
"""
