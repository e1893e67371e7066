"""DuckDB SQL equivalents of the ``plans.models`` queries that have a closed-form solution."""

from fleetmeter.plans.windows_sql import WINDOW_EFFICIENCY, WINDOW_MS

SEASONAL_DECOMPOSITION = f"""
WITH trended AS (
    SELECT deployment_id, window_start, row_number() OVER series AS window_no, avg_gpu_util,
        CASE WHEN row_number() OVER series >= 12 THEN avg(avg_gpu_util) OVER (series ROWS 11 PRECEDING) END
            AS trend
    FROM ({WINDOW_EFFICIENCY})
    WINDOW series AS (PARTITION BY deployment_id ORDER BY window_start)
), patterned AS (
    SELECT *, avg(avg_gpu_util - trend) OVER (PARTITION BY deployment_id, window_no % 12 ORDER BY window_no)
        AS seasonal
    FROM trended
)
SELECT *, avg_gpu_util - lag(seasonal, 12) OVER (PARTITION BY deployment_id ORDER BY window_no) AS adjusted
FROM patterned
"""

# One-step-ahead forecast per window, from a model fitted on the data up to and including that window.
NEXT_WINDOW_FITS = f"""
WITH paired AS (
    SELECT *, lag(adjusted) OVER series AS u, CASE WHEN window_no >= 25 THEN adjusted END AS v,
        lag(seasonal, 11) OVER series AS next_seasonal
    FROM ({SEASONAL_DECOMPOSITION})
    WINDOW series AS (PARTITION BY deployment_id ORDER BY window_no)
), moments AS (
    SELECT *, count(u) OVER series AS q, avg(u) OVER series AS mean_u, avg(v) OVER series AS mean_v,
        var_pop(u) OVER series AS var_u, var_pop(v) OVER series AS var_v, covar_pop(u, v) OVER series AS cov
    FROM paired
    WINDOW series AS (PARTITION BY deployment_id ORDER BY window_no)
)
SELECT deployment_id, window_no, q,
    CASE WHEN var_u > 1e-9 THEN least(0.99, greatest(-0.99, cov / var_u)) ELSE 0 END AS phi,
    next_seasonal + mean_v + phi * (adjusted - mean_u) AS expected,
    greatest(0, var_v - 2 * phi * cov + phi * phi * var_u) AS mse,
    1.959964 * greatest(1e-6, sqrt(mse * q / (q - 2))) AS margin
FROM moments WHERE q > 2
"""

SEASONAL_BANDS = f"""
SELECT w.deployment_id, window_start, avg_gpu_util, phi, expected AS expected_util,
    expected - margin AS lower_bound, expected + margin AS upper_bound,
    avg_gpu_util < lower_bound OR avg_gpu_util > upper_bound AS is_anomaly
FROM ({SEASONAL_DECOMPOSITION}) w LEFT JOIN (SELECT * FROM ({NEXT_WINDOW_FITS}) WHERE window_no >= 30) f
    ON f.deployment_id = w.deployment_id AND f.window_no = w.window_no - 1
"""

LATENCY_INCIDENTS = f"""
WITH breaches AS (
    SELECT deployment_id, {WINDOW_MS} AS start_ms, max(num_requests_waiting) AS waiting,
        avg(ttft_seconds) FILTER (isfinite(ttft_seconds) AND ttft_seconds > 0) AS ttft
    FROM gpu_telemetry WHERE isfinite(gpu_util_pct) GROUP BY ALL HAVING ttft > 1 + 1e-9
), runs AS (
    SELECT *, start_ms - 15000 * row_number() OVER (PARTITION BY deployment_id ORDER BY start_ms) AS run FROM breaches
), incidents AS (
    SELECT deployment_id, min(start_ms) AS from_ms, max(start_ms) + 15000 AS to_ms, count(*) AS windows,
        max(ttft) AS peak_ttft_s, max(waiting) AS max_waiting
    FROM runs GROUP BY deployment_id, run
), alerts AS (
    SELECT deployment_id, epoch_ms(window_start) AS at_ms FROM ({SEASONAL_BANDS}) WHERE avg_gpu_util > upper_bound
)
SELECT i.deployment_id, epoch_ms(from_ms) AS incident_start, epoch_ms(to_ms) AS incident_end, windows, peak_ttft_s,
    max_waiting, count(at_ms) AS alerts, max(from_ms - at_ms) // 1000 AS lead_s
FROM incidents i LEFT JOIN alerts a ON a.deployment_id = i.deployment_id AND at_ms >= from_ms - 60000 AND at_ms < to_ms
GROUP BY ALL
"""

FORECAST_BACKTEST = f"""
WITH compared AS (
    SELECT *, avg_gpu_util - expected_util AS miss, expected_util < 20 AS warned, avg_gpu_util < 20 AS idle,
        lag(avg_gpu_util) OVER series AS one_back, lag(avg_gpu_util, 12) OVER series AS cycle_back
    FROM ({SEASONAL_BANDS})
    WINDOW series AS (PARTITION BY deployment_id ORDER BY window_start)
    QUALIFY row_number() OVER series > 36
)
SELECT deployment_id, count(*) AS forecasts, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    avg(abs(avg_gpu_util - one_back)) AS naive_mae, avg(abs(avg_gpu_util - cycle_back)) AS seasonal_naive_mae,
    avg((NOT is_anomaly)::INT) AS coverage, count(*) FILTER (warned AND idle) AS hits,
    count(*) FILTER (warned AND NOT idle) AS false_alarms, count(*) FILTER (idle AND NOT warned) AS misses
FROM compared GROUP BY deployment_id
"""

SEASON_LENGTHS = f"""
WITH centred AS (
    SELECT deployment_id, epoch_ms(window_start) AS start_ms, count(*) OVER series AS windows,
        avg_gpu_util - avg(avg_gpu_util) OVER series AS d
    FROM ({WINDOW_EFFICIENCY})
    WINDOW series AS (PARTITION BY deployment_id)
    QUALIFY windows >= 48 AND min(avg_gpu_util) OVER series < max(avg_gpu_util) OVER series
), lags AS (
    SELECT a.deployment_id, a.windows, k::INT AS period_windows,
        coalesce(sum(a.d * b.d), 0) / sum(a.d * a.d) AS autocorrelation
    FROM (SELECT *, unnest(range(6, 25)) AS k FROM centred) a
    LEFT JOIN centred b ON b.deployment_id = a.deployment_id AND b.start_ms = a.start_ms + 15000 * k
    GROUP BY ALL
)
SELECT * FROM lags
QUALIFY row_number() OVER (PARTITION BY deployment_id ORDER BY autocorrelation DESC, period_windows) = 1
"""
