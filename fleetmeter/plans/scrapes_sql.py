"""DuckDB SQL equivalents of the ``plans.scrapes`` queries that have exact results."""

from fleetmeter.operators.bridge import FIELD_SOURCES
from fleetmeter.schema import READING_FIELDS, RECORD_TYPES

_WHITESPACE_CHARS = "' ' || chr(9)"
_NUMBER_PATTERN = r"'[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))'"
_TICK_KEY = "node_id, deployment_id, model_id, gpu_model, ts"

SAMPLES = rf"""
WITH bodies AS (
    SELECT scrape_id, string_split_regex(body, '\r\n|\r|\n') AS texts FROM metric_scrapes
), numbered AS (
    SELECT scrape_id, generate_subscripts(texts, 1)::INT AS line_no, trim(unnest(texts), {_WHITESPACE_CHARS}) AS line
    FROM bodies
), braced AS (
    SELECT *, strpos(line, '{{') AS opening, substr(line, opening + 1) AS rest, strpos(rest, '}}') AS closing
    FROM numbered WHERE NOT starts_with(line, '#')
), parts AS (
    SELECT scrape_id, line_no, trim(substr(line, 1, opening - 1), {_WHITESPACE_CHARS}) AS metric,
        substr(rest, 1, closing - 1) AS label_text, regexp_extract(substr(rest, closing + 1), '[^ \t]+') AS word
    FROM braced WHERE opening > 0 AND closing > 0
    UNION ALL
    SELECT scrape_id, line_no, string_split_regex(line, '[ \t]+')[1], '', string_split_regex(line, '[ \t]+')[2]
    FROM braced WHERE opening = 0
)
SELECT scrape_id, line_no, metric, label_text, try_cast(word AS DOUBLE) AS value
FROM parts WHERE regexp_full_match(word, {_NUMBER_PATTERN})
"""

LABELS = f"""
WITH pieces AS (
    SELECT scrape_id, line_no, metric, generate_subscripts(found, 1) AS piece_no, unnest(found) AS piece
    FROM (SELECT *, regexp_extract_all(label_text, '("[^"]*"?|[^,"])+') AS found FROM ({SAMPLES}))
)
SELECT scrape_id, line_no, metric, trim(split_part(piece, '=', 1), {_WHITESPACE_CHARS}) AS label_name,
    arg_max(trim(trim(substr(piece, strpos(piece, '=') + 1), {_WHITESPACE_CHARS}), '"'), piece_no) AS label_value
FROM pieces WHERE contains(piece, '=') GROUP BY 1, 2, 3, 4
"""

METRIC_TOTALS = f"""
SELECT scrape_id, metric, count(*) AS samples, sum(value ORDER BY line_no) AS total,
    arg_min(value, line_no) AS first_reading
FROM ({SAMPLES}) GROUP BY 1, 2
"""

# Samples joined with their scrape metadata and the labels used by downstream queries.
_LABELLED_SAMPLES = f"""
WITH picked AS (
    SELECT scrape_id, line_no, max(label_value) FILTER (label_name = 'gpu') AS gpu_label,
        max(label_value) FILTER (label_name = 'le') AS le, coalesce(
            nullif(max(label_value) FILTER (label_name = 'UUID'), ''),
            nullif(max(label_value) FILTER (label_name = 'uuid'), '')
        ) AS id
    FROM ({LABELS}) GROUP BY 1, 2
)
SELECT * EXCLUDE (body), min(line_no) OVER (PARTITION BY scrape_id, metric) AS metric_line
FROM ({SAMPLES}) LEFT JOIN picked USING (scrape_id, line_no) JOIN metric_scrapes USING (scrape_id)
"""

DEVICE_IDENTITY = f"""
SELECT scrape_id,
    coalesce(first(id ORDER BY metric_line, line_no) FILTER (id IS NOT NULL), 'GPU-unknown') AS gpu_uuid,
    count(DISTINCT id) AS devices
FROM metric_scrapes s LEFT JOIN ({_LABELLED_SAMPLES}) USING (scrape_id)
WHERE s.exporter = 'gpu' GROUP BY scrape_id
"""

TICK_PAIRS = f"""
WITH usable AS (SELECT DISTINCT scrape_id FROM ({SAMPLES})), ticks AS (
    SELECT {_TICK_KEY}, max(scrape_id) FILTER (exporter = 'gpu') AS gpu_scrape_id,
        max(scrape_id) FILTER (exporter = 'serving') AS serving_scrape_id, count(*) AS fetches
    FROM metric_scrapes GROUP BY {_TICK_KEY}
)
SELECT ticks.*, CASE
    WHEN g.scrape_id IS NULL AND s.scrape_id IS NULL THEN 'neither'
    WHEN g.scrape_id IS NULL THEN 'serving_only'
    WHEN s.scrape_id IS NULL THEN 'gpu_only'
    ELSE 'both' END AS status
FROM ticks LEFT JOIN usable g ON g.scrape_id = gpu_scrape_id
LEFT JOIN usable s ON s.scrape_id = serving_scrape_id
"""

_SOURCE_LIST = [
    {
        "field_name": source.field,
        "exporter": source.exporter,
        "reduction": source.reduction,
        "main": source.metrics[0],
        "other": source.metrics[-1],
        "decimals": source.decimals,
    }
    for source in FIELD_SOURCES
]

# One row per tick and measured field.
_TICK_FIELDS = f"""
WITH totals AS ({METRIC_TOTALS}), wanted AS (
    SELECT *, CASE exporter WHEN 'gpu' THEN gpu_scrape_id ELSE serving_scrape_id END AS own_id
    FROM (SELECT *, unnest({_SOURCE_LIST}, recursive := true) FROM ({TICK_PAIRS}))
)
SELECT {_TICK_KEY}, gpu_scrape_id, field_name, decimals, CASE
    WHEN reduction = 'sum' THEN a.total
    WHEN field_name = 'kv_cache_usage_perc' THEN coalesce(a.first_reading, b.first_reading)
    WHEN reduction = 'first' THEN a.first_reading
    WHEN NOT isfinite(a.total) OR NOT isfinite(b.total) THEN 'nan'::DOUBLE
    WHEN b.total > 0 THEN a.total / b.total END AS amount,
    CASE WHEN reduction = 'mean' THEN a.total IS NULL OR b.total IS NULL ELSE amount IS NULL END AS is_missing
FROM wanted LEFT JOIN totals a ON a.scrape_id = own_id AND a.metric = main
LEFT JOIN totals b ON b.scrape_id = own_id AND b.metric = other
"""

_TYPED_FIELDS = ", ".join(
    f"try_cast(max({'rounded' if RECORD_TYPES[name] == 'double' else 'whole'}) "
    f"FILTER (field_name = '{name}') AS {RECORD_TYPES[name]}) AS {name}"
    for name in READING_FIELDS
)

TICK_RECORDS = f"""
WITH amounts AS (
    SELECT *, coalesce(amount, 0) AS filled, trunc(filled) AS whole, CASE WHEN abs(filled) > 1e16 THEN filled
        ELSE round_even(filled * pow(10, decimals), 0) / pow(10, decimals) END AS rounded
    FROM ({_TICK_FIELDS}) WHERE isfinite(filled)
), records AS (
    SELECT node_id, deployment_id, model_id, coalesce(max(gpu_uuid), 'GPU-unknown') AS gpu_uuid, gpu_model, ts,
        {_TYPED_FIELDS}
    FROM amounts LEFT JOIN ({DEVICE_IDENTITY}) ON scrape_id = gpu_scrape_id GROUP BY {_TICK_KEY}
)
SELECT * FROM records WHERE COLUMNS(*) IS NOT NULL
"""

MISSING_METRICS = f"""
SELECT deployment_id, field_name, count(*) AS ticks, count(*) FILTER (is_missing) AS missing_ticks,
    max(ts) FILTER (is_missing) AS last_missing_ts
FROM ({_TICK_FIELDS}) GROUP BY 1, 2 HAVING bool_or(is_missing)
"""

PER_GPU_READINGS = f"""
WITH firsts AS (
    SELECT *, CASE WHEN isfinite(value) AND line_no = min(line_no) OVER own_series THEN value END AS reading
    FROM ({_LABELLED_SAMPLES}) WHERE exporter = 'gpu' AND gpu_label IS NOT NULL
    WINDOW own_series AS (PARTITION BY scrape_id, gpu_label, metric)
)
SELECT scrape_id, gpu_label, arg_min(id, line_no) FILTER (id IS NOT NULL) AS gpu_uuid,
    max(reading) FILTER (metric = 'DCGM_FI_DEV_GPU_UTIL') AS gpu_util_pct,
    max(reading) FILTER (metric = 'DCGM_FI_DEV_POWER_USAGE') AS power_watts,
    max(reading) FILTER (metric = 'DCGM_FI_DEV_TOTAL_ENERGY_CONSUMPTION') AS energy_mj,
    max(reading) FILTER (metric = 'DCGM_FI_DEV_GPU_TEMP') AS temp_celsius
FROM firsts GROUP BY 1, 2
"""

LATENCY_MEANS = f"""
WITH newest AS (
    SELECT node_id, ts, max(scrape_id) AS scrape_id FROM metric_scrapes WHERE exporter = 'serving' GROUP BY 1, 2
), totals AS (
    SELECT node_id, ts, metric, sum(value ORDER BY line_no) AS total
    FROM newest JOIN ({SAMPLES}) USING (scrape_id) WHERE isfinite(value) GROUP BY 1, 2, 3
), histograms AS (
    SELECT s.node_id, s.ts, left(s.metric, -4) AS histogram, s.total AS seconds, c.total AS requests
    FROM totals s JOIN totals c
        ON c.node_id = s.node_id AND c.ts = s.ts AND c.metric = left(s.metric, -4) || '_count'
    WHERE ends_with(s.metric, '_sum')
), changes AS (
    SELECT *, seconds - lag(seconds) OVER polls AS more_seconds, requests - lag(requests) OVER polls AS more
    FROM histograms WINDOW polls AS (PARTITION BY node_id, histogram ORDER BY ts)
)
SELECT node_id, ts, histogram, CASE WHEN requests > 0 THEN seconds / requests ELSE 0 END AS lifetime_mean,
    CASE WHEN more_seconds >= 0 AND more >= 0 THEN more END AS new_count,
    more_seconds / nullif(new_count, 0) AS interval_mean
FROM changes
"""

HISTOGRAM_P95 = f"""
WITH buckets AS (
    SELECT model_id, node_id, ts, scrape_id, try_cast(le AS DOUBLE) AS bound, value
    FROM ({_LABELLED_SAMPLES})
    WHERE exporter = 'serving' AND metric = 'vllm:time_to_first_token_seconds_bucket' AND isfinite(value)
        AND regexp_full_match(le, {_NUMBER_PATTERN}) AND NOT isnan(bound)
), newest AS (
    SELECT last(scrape_id ORDER BY ts, scrape_id) AS scrape_id
    FROM buckets WHERE bound = 'inf'::DOUBLE GROUP BY model_id, node_id
), merged AS (
    SELECT model_id, bound, count(DISTINCT scrape_id) AS scrapes, sum(value) AS total
    FROM buckets JOIN newest USING (scrape_id) GROUP BY 1, 2
), steps AS (
    SELECT *, lag(bound) OVER rising AS low, lag(total, 1, 0) OVER rising AS low_total
    FROM merged WINDOW rising AS (PARTITION BY model_id ORDER BY bound)
)
SELECT model_id, top.scrapes AS nodes, top.total AS requests, CASE
    WHEN top.total = 0 THEN NULL
    WHEN s.bound = top.bound THEN low
    ELSE coalesce(low, 0) + (s.bound - coalesce(low, 0)) * (0.95 * top.total - low_total) / (s.total - low_total)
    END AS ttft_p95_s
FROM merged top JOIN steps s USING (model_id)
WHERE top.bound = 'inf'::DOUBLE AND s.total >= 0.95 * top.total
QUALIFY s.bound = min(s.bound) OVER (PARTITION BY model_id)
"""
