"""Read and write telemetry as Avro files using a registered schema."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.sources.files import AVRO_FORMAT, FileSource
from fleetmeter.sources.registry import RecordSchema, SchemaError


def with_envelope(schema: RecordSchema, field_names: Sequence[str]) -> RecordSchema:
    """Return the schema with the given metadata fields prepended, each of type long."""
    schema_dict = json.loads(schema.text)
    schema_dict["fields"] = [
        *({"name": name, "type": "long"} for name in field_names),
        *schema_dict["fields"],
    ]
    return RecordSchema.parse(json.dumps(schema_dict))


def validate_schema(df: DataFrame, schema: RecordSchema) -> None:
    """Raise ``SchemaError`` if a schema field is missing from the DataFrame or has a different type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} must be {field.sql_type} but is {actual_types.get(name, 'absent')}"
        for name, field in schema.fields.items()
        if actual_types.get(name) != field.sql_type
    ]
    if mismatches:
        raise SchemaError(
            "The rows do not fit the registered schema: " + "; ".join(mismatches)
        )


def write_avro(
    df: DataFrame, folder: str, schema: RecordSchema, mode: str = "errorifexists"
) -> None:
    """Write Avro files with the given schema, preserving row order. A null in a required field fails the job."""
    validate_schema(df, schema)
    df.select(*schema.fields).write.save(
        folder, AVRO_FORMAT, mode, avroSchema=schema.text
    )


def avro_source(folder: str, reader_schema: RecordSchema) -> FileSource:
    """Return a source that resolves older files to the reader schema, filling added fields with their defaults."""
    return FileSource(
        folder, reader_schema.sql_schema, "avro", {"avroSchema": reader_schema.text}
    )


def read_avro(
    spark: SparkSession, folder: str, reader_schema: RecordSchema
) -> DataFrame:
    """Read an ``avro_source`` as a batch DataFrame."""
    return avro_source(folder, reader_schema).read(spark)
