"""DuckDB SQL equivalents of ``plans.governance``: the expected streaming output once all windows have closed."""

from fleetmeter.plans.models_sql import (
    NEXT_WINDOW_FITS,
    SEASONAL_BANDS,
    SEASONAL_DECOMPOSITION,
)
from fleetmeter.plans.waste_sql import CLASSIFIED_WINDOWS
from fleetmeter.plans.windows_sql import WINDOW_EFFICIENCY, WINDOW_MS

ANOMALIES = f"""
SELECT deployment_id, window_start, w.avg_gpu_util, gen_tokens_win, prompt_tokens_win, joules_per_1k_tokens,
    expected_util, lower_bound, upper_bound, is_anomaly
FROM ({WINDOW_EFFICIENCY}) w JOIN ({SEASONAL_BANDS}) USING (deployment_id, window_start)
"""

ALERTS = f"""
SELECT deployment_id, window_start, avg_gpu_util, is_anomaly, expected_util, lower_bound, upper_bound,
    CASE WHEN avg_gpu_util < lower_bound THEN 'IDLE_WASTE' ELSE 'SATURATION' END AS efficiency_flag
FROM ({SEASONAL_BANDS}) WHERE is_anomaly
"""

FORECASTS = f"""
SELECT deployment_id, window_start, avg_gpu_util, expected AS forecast_value,
    expected - margin AS lower_bound, expected + margin AS upper_bound, sqrt(mse) AS rmse,
    q * ln(nullif(mse, 0)) + 6 AS aic
FROM ({SEASONAL_DECOMPOSITION})
LEFT JOIN (SELECT * FROM ({NEXT_WINDOW_FITS}) WHERE window_no >= 36) USING (deployment_id, window_no)
"""

CAPACITY_RISK = f"""
SELECT deployment_id, window_start, forecast_value AS predicted_util, 'PREDICTED_IDLE' AS risk_flag
FROM ({FORECASTS}) WHERE forecast_value < 20
"""

WASTE = f"""
SELECT deployment_id, window_start, avg_gpu_util, gen_tokens_win, prompt_tokens_win,
    useful AS useful_tokens_win, useful / 15 AS useful_tokens_per_sec, 'WASTE_HIGH_UTIL' AS waste_flag
FROM ({CLASSIFIED_WINDOWS}) WHERE wasteful
"""

REMEDIATION = f"""
WITH conditions AS (
    SELECT deployment_id, window_start, efficiency_flag AS condition_flag FROM ({ALERTS})
    UNION ALL
    SELECT deployment_id, window_start, waste_flag FROM ({WASTE})
), playbook (condition_flag, recommended_action, est_reclaimable_usd_per_mo) AS (
    VALUES ('IDLE_WASTE', 'Consolidate or scale down: GPU allocated but idle', 248.4::DOUBLE),
        ('SATURATION', 'Scale out or rate-limit: GPU saturated, latency at risk', 0),
        ('WASTE_HIGH_UTIL',
            'Raise batch concurrency or right-size the model: high util, low useful throughput', 155.25)
)
SELECT * FROM conditions JOIN playbook USING (condition_flag)
"""

GOVERNANCE_OVERVIEW = f"""
SELECT deployment_id, window_start, a.avg_gpu_util, a.gen_tokens_win, a.prompt_tokens_win,
    a.joules_per_1k_tokens, a.lower_bound, a.upper_bound, forecast_value AS predicted_util, efficiency_flag,
    CASE WHEN forecast_value < 20 THEN 'PREDICTED_IDLE' END AS risk_flag, waste_flag,
    (efficiency_flag IS NOT NULL)::BIGINT + (waste_flag IS NOT NULL)::BIGINT AS actions
FROM ({ANOMALIES}) a
JOIN ({FORECASTS}) USING (deployment_id, window_start)
LEFT JOIN ({ALERTS}) USING (deployment_id, window_start)
LEFT JOIN ({WASTE}) USING (deployment_id, window_start)
"""

HOURLY_GOVERNANCE_COUNTS = f"""
SELECT deployment_id, date_trunc('hour', window_start) AS hour_start, count(*) AS windows,
    count(lower_bound) AS scored_windows, count(predicted_util) AS forecast_windows,
    count(waste_flag) AS waste_windows, count(*) FILTER (efficiency_flag = 'IDLE_WASTE') AS idle_alerts,
    count(*) FILTER (efficiency_flag = 'SATURATION') AS saturation_alerts, count(risk_flag) AS risk_windows,
    sum(actions)::BIGINT AS actions
FROM ({GOVERNANCE_OVERVIEW}) GROUP BY 1, 2
"""

ARCHIVED_RECORDS = """
SELECT record_id, date_trunc('hour', epoch_ms(ts)) AS hour_start, * EXCLUDE (record_id, appended_at)
FROM gpu_telemetry
"""

IDLE_EVENTS = f"""
SELECT deployment_id, window_start, avg_gpu_util, 'IDLE_WINDOW' AS event_type, printf(
    'GPU efficiency event: deployment=%s avg_util=%.4f window=%s -- idle-but-allocated GPU; recommend a remediation.',
    deployment_id, round(avg_gpu_util, 4), strftime(window_start, '%Y-%m-%d %H:%M:%S')
) AS summary
FROM ({CLASSIFIED_WINDOWS}) WHERE idle
"""

# The telemetry log with an ``is_late`` flag, assuming one batch per UTC hour of arrival time.
HOURLY_LATENESS = f"""
SELECT *, coalesce({WINDOW_MS} + 20000 <= max(ts) OVER (
    PARTITION BY deployment_id ORDER BY epoch_ms(appended_at) // 3600000
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), false) AS is_late
FROM gpu_telemetry
"""


def build_overview_sql(source_sql: str) -> str:
    """Build the governance overview query over only the rows of ``source_sql``, with each window's ``samples``."""
    return f"""
    WITH counting AS ({source_sql})
    FROM (
        WITH gpu_telemetry AS (FROM counting)
        SELECT deployment_id, window_start, samples, o.* EXCLUDE (deployment_id, window_start)
        FROM ({WINDOW_EFFICIENCY}) JOIN ({GOVERNANCE_OVERVIEW}) o USING (deployment_id, window_start)
    )
    """


REPAIRED_OVERVIEW = build_overview_sql(
    f"FROM ({HOURLY_LATENESS}) WHERE NOT is_late OR epoch_ms(appended_at) < epoch_ms(TIMESTAMP '2026-04-01')"
)
