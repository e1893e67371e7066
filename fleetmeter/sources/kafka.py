"""Kafka source and serialization for telemetry. Reading needs Spark's Kafka package, and encoding its Avro package."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.avro.functions import to_avro

from fleetmeter.sources.avro_files import validate_schema
from fleetmeter.sources.registry import RecordSchema

# Number of low bits of frame_id that hold the Kafka offset. The high bits hold the partition.
_OFFSET_BITS = 48


def to_frames(messages_df: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the ``topic_frames`` schema."""
    frame_id = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return messages_df.select(
        frame_id.alias("frame_id"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka_messages(
    records_df: DataFrame,
    version: int,
    schema: RecordSchema,
    encode: Callable[[Column, str], Column] = to_avro,
) -> DataFrame:
    """Serialize records to the ``key`` and ``value`` columns expected by Spark's Kafka sink.

    Messages are keyed by deployment so that its records share a partition. The value's header holds the schema version.
    """
    validate_schema(records_df, schema)
    header = b"\x00" + version.to_bytes(4, "big")
    body = encode(F.struct(*schema.fields), schema.text)
    return records_df.select(
        F.col("deployment_id").alias("key"),
        F.concat(F.lit(header), body).alias("value"),
    )


@dataclass(frozen=True)
class KafkaSource:
    """A topic read from its earliest offset. ``options`` are passed to the connector, for security or rate limits."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_paced(self) -> bool:
        """Whether ``maxOffsetsPerTrigger`` limits the micro-batch size."""
        return any(name.lower() == "maxoffsetspertrigger" for name in self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all frames retained by the broker as a batch."""
        return to_frames(spark.read.load(format="kafka", **self._settings))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read retained and new frames as a stream."""
        return to_frames(spark.readStream.load(format="kafka", **self._settings))

    @property
    def _settings(self) -> dict[str, str]:
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
        }
        return {**connection_options, "startingOffsets": "earliest", **self.options}
