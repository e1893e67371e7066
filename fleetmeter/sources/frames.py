"""Decode telemetry topic messages using the writer schema version in each message's header.

The wire format is a zero magic byte, a four-byte big-endian schema version, and one binary Avro record.
Decoding needs no shuffle and never fails on a malformed message: errors are reported in the ``status`` column.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.schema import RECORD_FIELDS, RECORD_TYPES, to_ddl
from fleetmeter.sources.avro_binary import RecordCursor
from fleetmeter.sources.files import Source
from fleetmeter.sources.registry import SQL_TYPES, Field, RecordSchema, SchemaError

OK = "ok"

_HEADER_BYTES = 5
_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "bytes": pa.binary(),
    "string": pa.string(),
}
_AVRO_TYPES = {sql_type: avro_type for avro_type, sql_type in SQL_TYPES.items()}
_TELEMETRY_FIELDS = tuple(
    Field(name, _AVRO_TYPES[sql_type]) for name, sql_type in RECORD_TYPES.items()
)


def _decode_bodies(
    messages: pa.Array, writer_schema: RecordSchema | None, fields: Sequence[Field]
) -> list[pa.Array]:
    """Return a mask of the messages that hold exactly one valid record, followed by an array per requested field."""
    decoded_columns, is_valid = {}, np.zeros(len(messages), dtype=bool)
    if writer_schema is not None:
        messages = messages.cast(pa.large_binary())
        _, offsets, data = messages.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            messages.offset : messages.offset + len(messages) + 1
        ]
        cursor = RecordCursor(
            np.frombuffer(data, np.uint8), offsets[:-1] + _HEADER_BYTES, offsets[1:]
        )
        decoded_columns = {
            name: cursor.read(field) for name, field in writer_schema.fields.items()
        }
        is_valid = cursor.finish()

    def resolve_field(field: Field) -> pa.Array:
        if field.name in decoded_columns:
            return decoded_columns[field.name].cast(
                _ARROW_TYPES[field.type], safe=False
            )
        return pa.repeat(
            pa.scalar(field.default, _ARROW_TYPES[field.type]), len(messages)
        )

    return [pa.array(is_valid), *map(resolve_field, fields)]


def decode_frames(
    frames_df: DataFrame,
    registry: Mapping[int, RecordSchema],
    fields: Sequence[Field] = _TELEMETRY_FIELDS,
) -> DataFrame:
    """Add ``writer_version``, ``status`` and the given fields. The fields are null unless the status is ``ok``.

    The other statuses are ``no_value``, ``bad_header``, ``unknown_schema`` and ``bad_body``. Fields are resolved by
    name; a field missing from the writer schema takes its default.
    """
    added_types = {
        "is_record": "boolean",
        **{field.name: field.sql_type for field in fields},
    }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            versions = batch.column("writer_version")
            for version in versions.unique():
                group = batch.filter(
                    pc.equal(versions, version)
                    if version.is_valid
                    else versions.is_null()
                )
                arrays = _decode_bodies(
                    group.column("msg_value"), registry.get(version.as_py()), fields
                )
                yield pa.RecordBatch.from_arrays(
                    [*group.columns, *arrays], [*group.schema.names, *added_types]
                )

    message = F.col("msg_value")
    has_header = (F.length(message) >= _HEADER_BYTES) & (
        F.substring(message, 1, 1) == F.lit(b"\x00")
    )
    header_version = F.conv(
        F.hex(F.substring(message, 2, _HEADER_BYTES - 1)), 16, 10
    ).cast("bigint")
    versioned_df = frames_df.withColumn(
        "writer_version", F.when(has_header, header_version)
    )
    status = (
        F.when(message.isNull(), "no_value")
        .when(F.col("writer_version").isNull(), "bad_header")
        .when(~F.col("writer_version").isin(list(registry)), "unknown_schema")
        .when(~F.col("is_record"), "bad_body")
        .otherwise(OK)
    )
    field_exprs = (
        f"CASE WHEN is_record THEN {field.name} END AS {field.name}" for field in fields
    )
    decoded_df = versioned_df.mapInArrow(
        decode_batches, to_ddl({**dict(versioned_df.dtypes), **added_types})
    )
    return decoded_df.withColumn("status", status).selectExpr(
        *versioned_df.columns, "status", *field_exprs
    )


def get_latest_reader_schema(registry: Mapping[int, RecordSchema]) -> RecordSchema:
    """Return the latest schema after checking that it is backward compatible with every registered version."""
    if not registry:
        raise SchemaError("No schema is registered")
    reader_schema = registry[max(registry)]
    for writer_schema in registry.values():
        reader_schema.check_reads(writer_schema)
    return reader_schema


def decode_with_latest_schema(
    frames_df: DataFrame, registry: Mapping[int, RecordSchema]
) -> DataFrame:
    """Return the decodable frames as records in the latest schema, with ``frame_id`` and ``writer_version``."""
    fields = get_latest_reader_schema(registry).fields
    decoded_df = decode_frames(
        frames_df.select("frame_id", "msg_value"), registry, list(fields.values())
    )
    return decoded_df.where(F.col("status") == OK).select(
        "frame_id", "writer_version", *fields
    )


def dead_letters(decoded_df: DataFrame) -> DataFrame:
    """Return the raw frames that ``decode_frames`` could not decode, with their ``status``."""
    return decoded_df.where(F.col("status") != OK).select(
        "frame_id", "appended_at", "msg_key", "msg_value", "status"
    )


@dataclass(frozen=True)
class DecodedTopic:
    """A source that decodes frames into telemetry records, using ``frame_id`` as ``record_id``.

    Streaming jobs that read from it store undecodable frames as dead letters.
    """

    frames: Source
    registry: Mapping[int, RecordSchema]

    @property
    def is_paced(self) -> bool:
        """Whether a rate limit splits a backlog into multiple micro-batches."""
        return self.frames.is_paced

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available records as a batch."""
        return self._records(self.frames.read(spark))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and new records as a stream."""
        return self._records(self.frames.stream(spark))

    def undecodable(self, spark: SparkSession) -> DataFrame:
        """Return a stream of the frames that fail to decode."""
        return dead_letters(
            decode_frames(self.frames.stream(spark), self.registry, fields=())
        )

    def _records(self, frames_df: DataFrame) -> DataFrame:
        decoded_df = decode_frames(frames_df, self.registry).where(
            F.col("status") == OK
        )
        return decoded_df.select(
            F.col("frame_id").alias("record_id"), "appended_at", *RECORD_FIELDS
        )
