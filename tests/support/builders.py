"""Builders for small test input tables."""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmeter.schema import RECORD_TYPES, TABLE_SCHEMAS
from fleetmeter.sources.files import FileSource

Row = dict[str, Any]

# Origin for test timestamps, aligned to the start of a UTC hour.
ORIGIN_MS = 1_800_000_000_000

_DEFAULT_RECORD = {
    name: 0.0 if data_type == "double" else 0
    for name, data_type in RECORD_TYPES.items()
} | {
    "deployment_id": "chat",
    "model_id": "small",
    "gpu_uuid": "GPU-1",
    "gpu_model": "Type A",
    "gpu_util_pct": 50.0,
    "power_watts": 70.0,
}


def epoch_ms_at(seconds: float) -> int:
    """Return the time ``seconds`` after the origin, in epoch milliseconds."""
    return ORIGIN_MS + round(seconds * 1000)


def timestamp_at(seconds: float) -> datetime:
    """Return the time ``seconds`` after the origin, as a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms_at(seconds))


def record(second: float = 0, **fields: Any) -> Row:
    """Build a telemetry record timestamped ``second`` seconds after the origin."""
    return _DEFAULT_RECORD | {"ts": epoch_ms_at(second)} | fields


def make_scrape(
    exporter: str, body: str | None, second: float = 0, **fields: Any
) -> Row:
    """Build an exporter scrape row timestamped ``second`` seconds after the origin."""
    node = {
        "node_id": 1,
        "deployment_id": "chat",
        "model_id": "small",
        "gpu_model": "Type A",
    }
    return (
        node | {"ts": epoch_ms_at(second), "exporter": exporter, "body": body} | fields
    )


def as_log(records: Iterable[Row]) -> list[Row]:
    """Add sequential ``record_id`` and ``appended_at`` values in input order, keeping any already set."""
    return [
        {"record_id": index, "appended_at": timestamp_at(index)} | row
        for index, row in enumerate(records)
    ]


def make_avro_schema(*extra_fields: Row, without: Sequence[str] = ()) -> str:
    """Build the telemetry Avro schema, prepending ``extra_fields`` and dropping base fields named in ``without``."""
    fields = [
        {"name": name, "type": data_type.replace("bigint", "long")}
        for name, data_type in RECORD_TYPES.items()
    ]
    included_fields = [field for field in fields if field["name"] not in without]
    return json.dumps(
        {
            "type": "record",
            "name": "Telemetry",
            "fields": [*extra_fields, *included_fields],
        }
    )


def make_arrow_table(rows: Iterable[Row | Sequence[Any]], schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def table(
    spark: SparkSession, rows: Iterable[Row | Sequence[Any]], schema: str
) -> DataFrame:
    """Build a DataFrame from dicts or tuples. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def log(spark: SparkSession, records: Iterable[Row]) -> DataFrame:
    """Build a ``gpu_telemetry`` DataFrame from telemetry records."""
    return table(spark, as_log(records), "gpu_telemetry")


def make_window_series(
    spark: SparkSession, **utilizations: Sequence[float]
) -> DataFrame:
    """Build consecutive 15-second windows with the given mean utilizations. Each keyword is a deployment ID."""
    rows = [
        (deployment_id, timestamp_at(15 * index), float(util))
        for deployment_id, values in utilizations.items()
        for index, util in enumerate(values)
    ]
    return table(
        spark, rows, "deployment_id string, window_start timestamp, avg_gpu_util double"
    )


class FileStreamSource:
    """An input directory for a streaming job, to which tests add one file at a time."""

    def __init__(self, input_dir: Path, table_name: str = "gpu_telemetry") -> None:
        input_dir.mkdir()
        self._folder = input_dir
        self.source = FileSource(str(input_dir), TABLE_SCHEMAS[table_name])

    def deliver(self, rows: Iterable[Row]) -> None:
        """Atomically add the rows to the directory as a new Parquet file."""
        file_name = f"{uuid.uuid4().hex}.parquet"
        temp_path = self._folder / f".{file_name}"
        pq.write_table(make_arrow_table(rows, self.source.schema), temp_path)
        temp_path.rename(self._folder / file_name)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark session configs. Use only for unset keys, as previous values are not restored."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
