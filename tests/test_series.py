"""Check sliced series against plain window functions, and selection-based exact quantiles against NumPy."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetmeter.operators.quantiles import Quantile, compute_exact_quantiles, median_of
from fleetmeter.operators.series import (
    OrderedSeries,
    max_fold,
    last_fold,
    min_fold,
    sum_fold,
)
from tests.support.builders import table
from tests.support.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with two hot keys, one so sparse that its values must carry forward across several slices."""
    rng = Random(2)
    keys = (
        ["hot"] * 500
        + ["sparse"] * 400
        + [None] * 20
        + [f"key {index % 40}" for index in range(200)]
    )
    rows = [
        (key, rng.randrange(60), index, index % 3, rng.randrange(-50, 50))
        for index, key in enumerate(keys)
    ]
    rows = [
        (
            (*row[:4], None)
            if rng.random() < (0.99 if row[0] == "sparse" else 0.3)
            else row
        )
        for row in rows
    ]
    return table(spark, rows, "key string, ts int, id int, part int, amount bigint")


def apply_window_aggregates(df, expect_sliced):
    series = OrderedSeries.of(df, ["key"], ["ts", "id"])
    assert (series.sliced is not None) == expect_sliced
    return (
        series.with_earlier(
            previous=last_fold("amount"),
            peak=max_fold("amount"),
            spent=sum_fold("amount"),
        )
        .where(F.col("id") % 5 != 0)
        .with_overall(["part"], bottom=min_fold("amount"), final=last_fold("amount"))
        .with_row_number("place", ["part"])
        .to_frame()
    )


WINDOW_AGGREGATES_SQL = """
    SELECT *, min(amount) OVER whole AS bottom, last_value(amount IGNORE NULLS) OVER whole AS final,
        row_number() OVER whole AS place
    FROM (
        SELECT *, last_value(amount IGNORE NULLS) OVER earlier AS previous, max(amount) OVER earlier AS peak,
            (sum(amount) OVER earlier)::BIGINT AS spent
        FROM given
        WINDOW earlier AS (PARTITION BY key ORDER BY ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ) WHERE id % 5 <> 0
    WINDOW whole AS (
        PARTITION BY key, part ORDER BY ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
"""


def test_short_series_use_plain_windows(skewed, data_dir):
    assert_same_rows(
        apply_window_aggregates(skewed, expect_sliced=False),
        run_sql(data_dir, WINDOW_AGGREGATES_SQL, given=skewed),
    )


@pytest.mark.usefixtures("slicing")
def test_sliced_series_match_plain_windows(skewed, data_dir):
    assert_same_rows(
        apply_window_aggregates(skewed, expect_sliced=True),
        run_sql(data_dir, WINDOW_AGGREGATES_SQL, given=skewed),
    )


@pytest.mark.usefixtures("slicing")
def test_hot_key_with_identical_timestamps_is_split_across_slices(spark):
    df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", "7 AS ts", "id"
    )
    series = OrderedSeries.of(df, ["key"], ["ts", "id"])
    slices_df = series.sliced.drop("id")
    max_slice_rows = (
        slices_df.groupBy(*slices_df.columns).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 9_000 / 8


@pytest.mark.parametrize("max_group_rows", [None, 1_000])
def test_exact_quantiles(spark, max_group_rows):
    rng = np.random.default_rng(3)
    groups = {
        "wide": (rng.lognormal(0, 6, 700) * rng.choice([-1, 1], 700)).tolist(),
        "narrow": (1 + rng.random(300) * 1e-9).tolist(),
        "copies": [5.0] * 90 + [0.0, -0.0, 7.0, None],
        "single": [3.0],
        None: [1.0, 2.0, None],
        "undefined": [None, None],
    }
    df = table(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    quantiles = {
        "low": Quantile("x", 0.0),
        "p95": Quantile("x", 0.95),
        "negated": median_of("y"),
    }

    def build_expected_row(key, values):
        non_null = [value for value in values if value is not None]
        low, p95, median = (
            np.quantile(non_null, [0, 0.95, 0.5]).tolist() if non_null else [None] * 3
        )
        counts = {"group_rows": len(values), "defined_rows": len(non_null)}
        return {
            "key": key,
            **counts,
            "low": low,
            "p95": p95,
            "negated": median and -median,
        }

    actual = compute_exact_quantiles(
        df.withColumn("y", -F.col("x")), ["key"], quantiles, max_group_rows
    )
    assert_same_rows(
        actual,
        [build_expected_row(key, values) for key, values in groups.items()],
        tolerance=1e-13,
    )
