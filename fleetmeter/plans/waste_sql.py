"""DuckDB SQL equivalents of the ``plans.waste`` queries."""

from fleetmeter.plans.windows_sql import WINDOW_EFFICIENCY, WINDOW_MS

CLASSIFIED_WINDOWS = f"""
SELECT *, prompt_tokens_win + gen_tokens_win AS useful, avg_gpu_util < 25 AS idle,
    avg_gpu_util >= 90 AND useful <= 1000 AND gen_tokens_win >= 0.3 * useful AS wasteful
FROM ({WINDOW_EFFICIENCY})
"""

WASTE_REMEDIATION = f"""
SELECT deployment_id, count(*) AS windows, count(*) FILTER (wasteful) AS waste_windows,
    min(window_start) FILTER (wasteful) AS first_window, max(window_start) FILTER (wasteful) AS last_window,
    avg(useful / 15) FILTER (wasteful) AS useful_tokens_per_sec,
    'Raise batch concurrency or right-size the model: high util, low useful throughput' AS recommended_action,
    155.25::DOUBLE AS est_reclaimable_usd_per_mo
FROM ({CLASSIFIED_WINDOWS}) GROUP BY deployment_id HAVING bool_or(wasteful)
"""

WASTE_FRACTION = f"""
SELECT deployment_id, count(*) AS windows, count(*) FILTER (idle) AS idle_windows,
    count(*) FILTER (wasteful) AS waste_windows, (idle_windows + waste_windows) / windows AS fraction,
    621 * fraction AS reclaimable_usd_per_gpu_mo
FROM ({CLASSIFIED_WINDOWS}) GROUP BY deployment_id
"""

RUNNING_WASTE_FRACTION = f"""
SELECT deployment_id, window_start,
    CASE WHEN idle THEN 'idle' WHEN wasteful THEN 'wasteful' ELSE 'ok' END AS verdict,
    count(*) OVER so_far AS windows_so_far,
    count(*) FILTER (idle OR wasteful) OVER so_far / count(*) OVER so_far AS fraction_so_far
FROM ({CLASSIFIED_WINDOWS})
WINDOW so_far AS (PARTITION BY deployment_id ORDER BY window_start)
"""

IDLE_EPISODES = f"""
WITH windows AS (
    SELECT *, max(window_start) OVER (PARTITION BY deployment_id) AS newest FROM ({CLASSIFIED_WINDOWS})
), openings AS (
    SELECT *, lag(window_start) OVER (PARTITION BY deployment_id ORDER BY window_start)
        IS DISTINCT FROM window_start - INTERVAL 15 SECOND AS opens
    FROM windows WHERE idle
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY deployment_id ORDER BY window_start) AS episode FROM openings
)
SELECT deployment_id, min(window_start) AS episode_start,
    max(window_start) + INTERVAL 15 SECOND AS episode_end, count(*) AS windows,
    avg(avg_gpu_util) AS avg_gpu_util, max(window_start) = max(newest) AS ongoing
FROM numbered GROUP BY deployment_id, episode
"""

PREFILL_GUARD_AUDIT = f"""
SELECT deployment_id, count(*) AS suspect_windows, count(*) FILTER (useful > 1000) AS spared_by_volume,
    count(*) FILTER (useful <= 1000 AND gen_tokens_win < 0.3 * useful) AS spared_by_guard,
    suspect_windows - spared_by_volume - spared_by_guard AS flagged
FROM ({CLASSIFIED_WINDOWS}) WHERE avg_gpu_util >= 90 AND gen_tokens_win <= 1000 GROUP BY deployment_id
"""

RECLAIM_RANKING = f"""
WITH held AS (
    SELECT DISTINCT deployment_id, epoch_ms({WINDOW_MS}) AS window_start, gpu_uuid, gpu_model
    FROM gpu_telemetry WHERE isfinite(gpu_util_pct) AND gpu_uuid <> 'GPU-unknown'
), spend AS (
    SELECT deployment_id, sum(hourly_usd / 240) AS wasted_usd
    FROM ({CLASSIFIED_WINDOWS}) JOIN held USING (deployment_id, window_start) JOIN device_specs USING (gpu_model)
    WHERE idle OR wasteful GROUP BY deployment_id
)
SELECT owner_team,
    (row_number() OVER (PARTITION BY owner_team ORDER BY round(wasted_usd, 9) DESC, deployment_id))::INT AS place,
    deployment_id, wasted_usd
FROM spend JOIN (SELECT DISTINCT * FROM watchlist WHERE owner_team IS NOT NULL) USING (deployment_id)
WHERE wasted_usd > 0 QUALIFY place <= 5
"""

RECLAIM_SCENARIOS = """
SELECT gpu_model, fraction_pct, hourly_usd * 730 * fraction_pct / 100 AS usd_per_gpu_mo,
    100 * usd_per_gpu_mo AS usd_per_100_gpus_mo, fleet_gpus, fleet_gpus * usd_per_gpu_mo AS usd_fleet_mo
FROM (
    SELECT gpu_model, hourly_usd, unnest([20, 30, 40, 50]) AS fraction_pct, (
        SELECT count(DISTINCT gpu_uuid) FROM gpu_telemetry t
        WHERE t.gpu_model = d.gpu_model AND gpu_uuid <> 'GPU-unknown'
    ) AS fleet_gpus
    FROM device_specs d WHERE hourly_usd IS NOT NULL
)
"""
