"""Test Prometheus exposition parsing and tick-to-record conversion. The malformed scrape bodies are synthetic."""

import math
from fleetmeter.operators import bridge, scrapes
from fleetmeter.schema import READING_FIELDS
from tests.support.builders import make_scrape, table
from tests.support.compare import collect_rows


def make_scrapes_df(spark, *rows):
    return table(
        spark,
        [{"scrape_id": scrape_id} | row for scrape_id, row in enumerate(rows)],
        "metric_scrapes",
    )


def test_parses_only_valid_sample_lines(spark):
    lines = [
        "# HELP m note",
        ' m {a="x,y"}1.5e3 99',
        "m",
        "m abc",
        'm{a="1"}',
        "m\t.5",
        "m 1d",
        "m 0x10",
        "m -INF",
        'm{a="}"} 1',
        "m{open 1",
        "m 1\u2028",
    ]
    body = "\r\n".join(lines[:6]) + "\r" + "\n".join(lines[6:])
    samples = scrapes.parse_scrape_samples(
        make_scrapes_df(spark, make_scrape("gpu", body), make_scrape("gpu", None))
    ).drop("scrape_id")
    assert samples.collect() == [
        (2, "m", 'a="x,y"', 1_500),
        (6, "m", "", 0.5),
        (9, "m", "", -math.inf),
    ]


def test_parses_quoted_duplicate_and_malformed_labels(spark):
    body = 'm{a="x,y",b="p=q", c = 3 ,junk,d="",e="1",e="2",f="open,g=1} 1'
    labels = scrapes.parse_sample_labels(
        scrapes.parse_scrape_samples(make_scrapes_df(spark, make_scrape("gpu", body)))
    )
    actual = dict(labels.select("label_name", "label_value").collect())
    assert actual == {
        "a": "x,y",
        "b": "p=q",
        "c": "3",
        "d": "",
        "e": "2",
        "f": "open,g=1",
    }


def test_long_bodies_and_lines_are_not_truncated(spark):
    long_line = "m{" + 'a="x"' * 20_000 + ',UUID="GPU-last"} 1'
    body = "\n".join(
        [*(f'm{{UUID="GPU-{index}"}} 1' for index in range(3_000)), long_line]
    )
    assert scrapes.extract_device_identity(
        make_scrapes_df(spark, make_scrape("gpu", body))
    ).collect() == [(0, "GPU-0", 3_001)]


def test_device_identity_uses_first_gpu_of_first_metric_with_uuid(spark):
    body = 'early 1\nlate{UUID="B"} 1\nearly{UUID="",uuid="A"} 1\nlate{Uuid="C"} 1'
    identities = scrapes.extract_device_identity(
        make_scrapes_df(spark, make_scrape("gpu", body), make_scrape("gpu", ""))
    )
    assert identities.collect() == [(0, "A", 2), (1, "GPU-unknown", 0)]


def test_telemetry_fields_use_first_series_sum_or_histogram_mean(spark):
    gpu_body = """
        DCGM_FI_DEV_GPU_UTIL{UUID="GPU-a"} 61.125
        DCGM_FI_DEV_GPU_UTIL{UUID="GPU-b"} 99
        DCGM_FI_DEV_TOTAL_ENERGY_CONSUMPTION 4.0000009e6
    """
    serving_body = """
        vllm:num_requests_running{engine="0"} 2.6
        vllm:num_requests_running{engine="1"} 3.3
        vllm:kv_cache_usage_perc 0.5
        vllm:gpu_cache_usage_perc 0
        vllm:time_to_first_token_seconds_sum 10
        vllm:time_to_first_token_seconds_count 30
        vllm:e2e_request_latency_seconds_sum 10
        vllm:e2e_request_latency_seconds_count 0
        DCGM_FI_DEV_GPU_TEMP 80
    """
    (actual,) = collect_rows(
        bridge.scrapes_to_telemetry(
            make_scrapes_df(
                spark,
                make_scrape("gpu", gpu_body),
                make_scrape("serving", serving_body),
            )
        )
    )
    assert (actual["gpu_uuid"], actual["problems"]) == ("GPU-a", "")
    assert {name: actual[name] for name in READING_FIELDS if actual[name] != 0} == {
        "gpu_util_pct": 61.12,
        "energy_mj": 4_000_000,
        "num_requests_running": 5,
        "ttft_seconds": 0.3333,
    }


def test_histogram_quantile(spark):
    def make_histogram_scrape(model_id, node_id, second, counts):
        lines = (
            f'{scrapes.TTFT_HISTOGRAM}_bucket{{le="{bound}"}} {count}'
            for bound, count in counts.items()
        )
        return make_scrape(
            "serving", "\n".join(lines), second, model_id=model_id, node_id=node_id
        )

    df = make_scrapes_df(
        spark,
        make_histogram_scrape("merged", 1, 0, {1: 1, 2: 1, "+Inf": 1}),
        make_histogram_scrape("merged", 1, 5, {1: 40, 2: 50, "+Inf": 50}),
        make_histogram_scrape("merged", 1, 9, {1: 999}),
        make_histogram_scrape("merged", 2, 0, {1: 40, 2: 50, "+Inf": 50}),
        make_histogram_scrape("slow", 1, 0, {1: 1, 2: 2, "+Inf": 100}),
        make_histogram_scrape("unused", 1, 0, {1: 0, "+Inf": 0}),
    )
    quantiles = scrapes.estimate_histogram_quantile(
        scrapes.merge_histogram_buckets(df), 0.95, "p95"
    ).orderBy("model_id")
    assert quantiles.collect() == [
        ("merged", 2, 100, 1.75),
        ("slow", 1, 100, 2),
        ("unused", 1, 0, None),
    ]
