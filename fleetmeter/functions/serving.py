"""Standard efficiency and cost metrics for model serving.

The expressions read their constants from columns whose names match the model and device specification tables.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetmeter.functions.numeric import (
    ColumnOrName,
    as_column,
    positive_or_null,
    fraction_where,
)

# A forward pass takes one multiplication and one addition per parameter per token.
FLOPS_PER_PARAM = 2
HOURS_PER_MONTH = 730


def joules_per_1k(watts: ColumnOrName, tokens_per_s: ColumnOrName) -> Column:
    """Compute energy per thousand tokens from mean power draw divided by token throughput."""
    return F.try_divide(1000.0 * as_column(watts), tokens_per_s)


def mfu_pct(useful_tps: ColumnOrName) -> Column:
    """Compute model FLOPs utilisation (MFU): the percentage of peak GPU FLOPS spent on useful tokens."""
    return F.try_divide(
        100.0 * FLOPS_PER_PARAM * F.col("n_params") * as_column(useful_tps),
        "peak_flops",
    )


def mbu_pct(gen_tps: ColumnOrName, batch_size: ColumnOrName) -> Column:
    """Compute model bandwidth utilisation (MBU). Each decode step reads all weights once for the whole batch."""
    weight_bytes = F.col("bytes_per_param") * F.col("n_params")
    capacity = as_column(batch_size) * F.col("peak_bytes_s")
    return F.try_divide(100.0 * weight_bytes * as_column(gen_tps), capacity)


def usd_per_1m_tokens(tokens_per_s: ColumnOrName) -> Column:
    """Compute the GPU cost in USD of serving one million tokens at the given throughput."""
    return F.try_divide("hourly_usd", as_column(tokens_per_s) * 3600) * 1_000_000


def latency_slo_attainment(slo_s: float) -> Column:
    """Aggregate to the fraction of known first-token latencies that meet the SLO, or null if none are known."""
    return fraction_where(positive_or_null("ttft_seconds") <= slo_s)
