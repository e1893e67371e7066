"""Synthetic input tables dominated by edge cases. Each large table has a hot key with at least a third of its rows."""

import math
from collections.abc import Iterator
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from fleetmeter.operators.bridge import FIELD_SOURCES
from fleetmeter.schema import UNKNOWN_GPU
from tests.support.builders import (
    Row,
    make_arrow_table,
    make_avro_schema,
    epoch_ms_at,
    timestamp_at,
    record,
)

_DEPLOYMENTS = ["pool", "Pool", "pool ", 'lab/x=1, "é推"', ""]
_MODELS = ["small", "closed", "unlisted"]
_DEVICES = ["Type A", "Type B", "Unpriced", "Unlisted"]
_EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, -3.0, 255.0, 0.0]
_COUNTERS = ["energy_mj", "prompt_tokens_total", "generation_tokens_total"]

# Synthetic, deliberately malformed fragments of Prometheus exposition text.
_EDGE_CASE_VALUES = [
    "NaN",
    "+Inf",
    "-nan",
    "1e19",
    "3000000000",
    "1d",
    "0x1p3",
    "1.",
    ".5",
    "-2.5E0",
    "",
]
_EDGE_CASE_LABELS = [
    'a="x,y",b="p=q"',
    'a="1",a="2"',
    "junk,=",
    'a="open,b=2',
    ' a = ""v"" ,',
    'a="}"',
]
_EDGE_CASE_LINES = [
    "",
    "  # note 1",
    "lonely",
    "m{open 1",
    "{a=1} 2",
    "m 1 {",
    "\tm\t2\t99",
    "a b{c=d}3",
    "<html>",
]


def _maybe_inject_edge_case(rng: Random, value: float) -> float:
    return rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < 0.04 else value


def _generate_polls(
    rng: Random, count: int, start: float, **key_fields: str
) -> Iterator[Row]:
    second = start
    totals = dict.fromkeys(_COUNTERS, 1_000)
    for _ in range(count):
        second += rng.choices([0, 1, 3, 5, 15, 16, 50], [6, 15, 40, 30, 3, 1, 1])[0]
        for name in _COUNTERS:
            totals[name] = (
                5
                if rng.random() < 0.01
                else totals[name] + rng.choice([0, 0, 30, 70, 400])
            )
        util = [8.0, 20.0, 25.0, 60.0, 90.0, 97.0][int(second // 30) % 6] + rng.choice(
            [0, 0, 0.5, -1.25]
        )
        yield record(
            second,
            **key_fields,
            **{
                name: 0 if rng.random() < 0.03 else total
                for name, total in totals.items()
            },
            gpu_util_pct=_maybe_inject_edge_case(rng, util),
            power_watts=_maybe_inject_edge_case(rng, 30 + util / 2 + rng.random()),
            ttft_seconds=_maybe_inject_edge_case(
                rng, rng.choices([0.0, 0.2, 1.0, 1.5], [3, 9, 3, 1])[0]
            ),
            kv_cache_usage_perc=_maybe_inject_edge_case(rng, 1.0),
            num_requests_running=rng.choice([-1, 0, 1, 3, 8, 40]),
        )


def _generate_telemetry(rng: Random) -> list[Row]:
    records = list(
        _generate_polls(rng, 1_100, -1_500, deployment_id="pool", gpu_uuid="GPU-hot")
    )
    for deployment in _DEPLOYMENTS:
        for gpu in ("GPU-1", "GPU-2", UNKNOWN_GPU):
            start = rng.choice([-7_300, -200, -180])
            records += _generate_polls(
                rng, 120, start, deployment_id=deployment, gpu_uuid=gpu
            )
    for row in rng.sample(records, 300):
        row.update(model_id=rng.choice(_MODELS), gpu_model=rng.choice(_DEVICES))
    records += rng.choices(records, k=150)
    rng.shuffle(records)

    def sample_arrival_time(row: Row) -> float:
        delay = rng.choices([-4, 1, 7, 22, 4_000], [5, 80, 8, 5, 2])[0]
        return ((row["ts"] - epoch_ms_at(0)) / 1000 + delay) // 5 * 5

    return [
        {"record_id": n, "appended_at": timestamp_at(sample_arrival_time(row))} | row
        for n, row in enumerate(records)
    ]


def _generate_sweep_samples(rng: Random) -> Iterator[Row]:
    for run_id in range(1, 25):
        num_samples = 1_200 if run_id == 1 else rng.choice([1, 12, 120, 120, 160])
        levels = [
            0,
            *(level for level in (1, 2, 3, 4, 8, 16, 32) if rng.random() < 0.85),
            0,
        ]
        line_numbers = rng.sample(range(num_samples), num_samples)
        for index, row in enumerate(_generate_polls(rng, num_samples, 0)):
            concurrency = levels[index * len(levels) // num_samples] - (
                rng.random() < 0.1
            )
            yield row | {
                "run_id": run_id,
                "line_no": line_numbers[index],
                "num_requests_running": concurrency,
            }


def _generate_scrape_body(rng: Random, exporter: str, poll: int) -> str | None:
    metrics = []
    for source in (source for source in FIELD_SOURCES if source.exporter == exporter):
        suffixes = ("_sum", "_count") if source.reduction == "mean" else ("",)
        metrics += [
            (name + suffix, "")
            for name in (source.metric, source.other_name)
            if name
            for suffix in suffixes
        ]
    if exporter == "serving":
        bounds = ("0.1", "0.50", ".5", "2", "+Inf", "soon")
        metrics += [
            ("vllm:time_to_first_token_seconds_bucket", f',le="{bound}"')
            for bound in bounds
        ]
    lines = rng.sample(_EDGE_CASE_LINES, 3)
    for metric_index, (metric, bucket_label) in enumerate(metrics):
        for device in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
            uuid_label = (
                rng.choice(
                    ['UUID="GPU-%d"', 'uuid="gpu-%d"', 'UUID="",uuid=G%d', 'Uuid="%d"']
                )
                % device
            )
            labels = (
                rng.choice(_EDGE_CASE_LABELS)
                if rng.random() < 0.1
                else f'gpu="{device}",{uuid_label}{bucket_label}'
            )
            value = (
                rng.choice(_EDGE_CASE_VALUES)
                if rng.random() < 0.04
                else poll * (metric_index + 1) + 0.125
            )
            lines.append(f"{metric}{{{labels}}} {value}")
    rng.shuffle(lines)
    text = rng.choice(["\n", "\r\n", "\r"]).join(lines)
    return rng.choices([text, text[:200], "", None], [17, 1, 1, 1])[0]


def _generate_scrapes(rng: Random) -> Iterator[Row]:
    scrape_keys = [
        (node, poll, exporter)
        for node in range(6)
        for poll in range(40 if node == 0 else 10)
        for exporter in ("gpu", "serving", "other")
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    rng.shuffle(scrape_keys)
    for scrape_id, (node, poll, exporter) in enumerate(scrape_keys):
        yield {
            "scrape_id": scrape_id,
            "node_id": node,
            "deployment_id": _DEPLOYMENTS[node % 4],
            "model_id": rng.choices(_MODELS, [18, 1, 1])[0],
            "gpu_model": "Type A",
            "ts": epoch_ms_at(200 * poll - 1_000),
            "exporter": exporter,
            "body": _generate_scrape_body(
                rng, "gpu" if exporter == "other" else exporter, poll
            ),
        }


def write_edge_case_tables(output_dir: Path) -> None:
    """Write the edge-case input tables for the queries that are checked against reference SQL."""
    rng = Random(7)
    tables = {
        "gpu_telemetry": _generate_telemetry(rng),
        "sweep_samples": _generate_sweep_samples(rng),
        "metric_scrapes": _generate_scrapes(rng),
        "sweep_runs": [
            (
                run,
                rng.choice([None, 1, 2, run, 99]),
                _MODELS[run % 7 // 3],
                _DEVICES[run % 6 % 4],
                None,
            )
            for run in range(23)
        ],
        "watchlist": [
            (name, team)
            for name in (*_DEPLOYMENTS, "pool", "gone", None)
            for team in ("a", None)
        ],
        "schema_versions": [(1, make_avro_schema())],
        "model_specs": [("small", 7e9, 2.0), ("closed", None, 1.0)],
        "device_specs": [
            ("Type A", 1e14, 3e11, 60.0, 0.85),
            ("Type B", 0.0, 0.0, 50.0, 2.5),
            ("Unpriced", 1e14, 3e11, 300.0, None),
        ],
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, name), output_dir / f"{name}.parquet")
