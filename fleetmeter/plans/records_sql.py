"""DuckDB SQL equivalents of the ``plans.records`` queries that do not require a decoder."""

from fleetmeter.plans.windows_sql import WATERMARKED_LOG, WINDOW_MS
from fleetmeter.schema import READING_FIELDS

DISTINCT_RECORDS = (
    "SELECT DISTINCT * EXCLUDE (record_id, appended_at) FROM gpu_telemetry"
)

SEQUENCED_RECORDS = """
SELECT record_id, row_number() OVER (PARTITION BY deployment_id ORDER BY appended_at, record_id) AS sequence_no,
    * EXCLUDE (record_id, appended_at)
FROM gpu_telemetry
"""

RANGE_SUMMARY = """
SELECT deployment_id, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
    avg(gpu_util_pct) FILTER (isfinite(gpu_util_pct)) AS avg_gpu_util,
    avg(power_watts) FILTER (isfinite(power_watts)) AS avg_power_watts
FROM gpu_telemetry
WHERE epoch_ms(ts) >= TIMESTAMP '2026-03-31 23:30:00' AND epoch_ms(ts) < TIMESTAMP '2026-04-01 01:15:00'
GROUP BY deployment_id
"""

DAILY_HISTORY = """
WITH polls AS (
    SELECT *, record_id = min(record_id) OVER (PARTITION BY deployment_id, gpu_uuid, ts) AS is_first
    FROM gpu_telemetry
)
SELECT deployment_id, epoch_ms(ts)::DATE AS event_date, count(*) FILTER (is_first) AS records,
    count(*) FILTER (NOT is_first) AS repeats_removed, count(DISTINCT gpu_uuid) AS gpus,
    avg(gpu_util_pct) FILTER (is_first AND isfinite(gpu_util_pct)) AS avg_gpu_util
FROM polls GROUP BY 1, 2
"""

WATCHED_TELEMETRY = """
SELECT record_id, deployment_id, gpu_uuid, epoch_ms(ts) AS event_time, gpu_util_pct
FROM gpu_telemetry WHERE deployment_id IN (SELECT deployment_id FROM watchlist)
"""

LATE_RECORDS = f"""
SELECT deployment_id, count(*) AS records, count(*) FILTER (mark > ts) AS out_of_order,
    count(*) FILTER (mark - ts > 5000) AS beyond_bound,
    count(*) FILTER (mark >= {WINDOW_MS} + 15000 + 5000) AS lost, greatest(max(mark - ts), 0) AS max_behind_ms,
    min(epoch_us(appended_at) // 1000 - ts) AS min_delay_ms,
    max(epoch_us(appended_at) // 1000 - ts) AS max_delay_ms
FROM ({WATERMARKED_LOG}) GROUP BY deployment_id
"""

RANGE_VIOLATIONS = f"""
WITH readings AS (
    SELECT record_id, deployment_id, tdp_w, unnest({list(READING_FIELDS)}) AS field_name,
        unnest([{", ".join(READING_FIELDS)}]::DOUBLE[]) AS amount
    FROM gpu_telemetry LEFT JOIN device_specs USING (gpu_model)
), judged AS (
    SELECT record_id, field_name, deployment_id, CASE
        WHEN NOT isfinite(amount) THEN 'non_finite'
        WHEN amount < 0 THEN 'negative'
        WHEN amount > CASE
            WHEN field_name = 'gpu_util_pct' THEN 100
            WHEN field_name LIKE '%active_ratio' OR field_name = 'kv_cache_usage_perc' THEN 1
            WHEN field_name = 'power_watts' THEN 1.25 * tdp_w END THEN 'too_high' END AS problem,
        CASE WHEN isfinite(amount) THEN amount END AS reading
    FROM readings
)
SELECT * FROM judged WHERE problem IS NOT NULL
"""

REPORTING_GAPS = """
SELECT deployment_id, gpu_uuid, ts AS last_ts,
    lead(ts) OVER (PARTITION BY deployment_id, gpu_uuid ORDER BY ts) AS next_ts,
    (next_ts - ts) / 1000 AS gap_s, next_ts // 15000 - ts // 15000 - 1 AS empty_windows
FROM (SELECT DISTINCT deployment_id, gpu_uuid, ts FROM gpu_telemetry WHERE gpu_uuid <> 'GPU-unknown')
QUALIFY next_ts - ts > 15000
"""
