"""Tests for decoding JSON lines and Avro messages. All corrupted input is synthetic."""

import json
import math
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from fleetmeter.schema import RECORD_FIELDS, RECORD_SCHEMA
from fleetmeter.sources.frames import (
    decode_frames,
    decode_with_latest_schema,
    get_latest_reader_schema,
)
from fleetmeter.sources.kafka import KafkaSource, to_kafka_messages
from fleetmeter.sources.registry import RecordSchema, SchemaError
from tests.support.builders import make_avro_schema, timestamp_at, record, table
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.plain import decode_frame, encode_frame

SITE_FIELD = {"name": "site", "type": "string", "default": "unknown"}
PREEMPTIONS_FIELD = {
    "name": "preemptions_total",
    "type": ["null", "long"],
    "default": None,
}
SCHEMAS = {1: make_avro_schema(), 300: make_avro_schema(SITE_FIELD, PREEMPTIONS_FIELD)}


def make_registry(schemas):
    return {version: RecordSchema.parse(text) for version, text in schemas.items()}


def decode_with_reference(messages, schemas):
    results = {
        frame_id: decode_frame(message, schemas) for frame_id, message in messages
    }
    return [
        {
            "frame_id": frame_id,
            "status": status,
            **{name: values.get(name) for name in RECORD_FIELDS},
        }
        for frame_id, (status, values) in results.items()
    ]


def pairs(data_dir, sql):
    return [tuple(row.values()) for row in collect_rows(run_sql(data_dir, sql))]


class TestFrames:

    def test_matches_reference_on_truncated_padded_and_mutated_messages(self, spark):
        rng = Random(11)
        boundary_record = record(
            deployment_id="é推" * 40,
            energy_mj=2**63 - 1,
            ts=-(2**63),
            power_watts=math.nan,
        )
        valid_messages = [
            encode_frame(1, SCHEMAS[1], record(num_requests_running=-(2**31))),
            encode_frame(
                300,
                SCHEMAS[300],
                boundary_record
                | {"model_id": "", "site": "west", "preemptions_total": None},
            ),
            encode_frame(300, SCHEMAS[300], record(site="", preemptions_total=12)),
        ]
        messages = [
            None,
            b"{}",
            encode_frame(2**32 - 1, SCHEMAS[1], record()),
            *valid_messages,
        ]
        for message in valid_messages:
            messages += [
                message + b"\x00",
                *(message[:length] for length in range(len(message))),
            ]
            for _ in range(600):
                offset = rng.randrange(len(message))
                noise = rng.choice(
                    [b"\xff" * rng.randint(1, 11), rng.randbytes(1), b"\x01", b"\x80"]
                )
                messages.append(
                    message[:offset]
                    + noise
                    + message[offset + rng.choice([0, 1, len(noise)]) :]
                )
        rng.shuffle(messages)
        frames_df = table(
            spark, enumerate(messages), "frame_id bigint, msg_value binary"
        )
        decoded_df = decode_frames(frames_df, make_registry(SCHEMAS)).drop(
            "msg_value", "writer_version"
        )
        assert_same_rows(
            decoded_df, decode_with_reference(enumerate(messages), SCHEMAS), tolerance=0
        )

    def test_schema_evolution_promotes_types_and_fills_defaults(self, spark):
        def make_schema(**fields):
            avro_fields = [
                {"name": name, **attributes} for name, attributes in fields.items()
            ]
            return make_avro_schema(*avro_fields, without=RECORD_FIELDS)

        old_schema = make_schema(
            gone={"type": "bytes"}, count={"type": "int"}, load={"type": "float"}
        )
        new_schema = make_schema(
            load={"type": ["double", "null"]},
            count={"type": {"type": "long"}},
            spot={"type": "boolean", "default": True},
        )
        messages = [
            encode_frame(1, old_schema, {"gone": b"\xff", "count": -5, "load": 0.25}),
            encode_frame(2, new_schema, {"load": None, "count": 2**40, "spot": False}),
        ]
        frames_df = table(
            spark, enumerate(messages), "frame_id bigint, msg_value binary"
        )
        decoded_df = decode_with_latest_schema(
            frames_df, make_registry({1: old_schema, 2: new_schema})
        )
        assert sorted(decoded_df.collect()) == [
            (0, 1, 0.25, -5, True),
            (1, 2, None, 2**40, False),
        ]

    @pytest.mark.parametrize(
        ("field", "complaint"),
        [
            ({"name": "site", "type": "string"}, "without a default"),
            ({"name": "ts", "type": "int"}, "cannot read"),
            (
                {
                    "name": "tags",
                    "type": {"type": "array", "items": "string"},
                    "default": [],
                },
                "unsupported",
            ),
        ],
    )
    def test_rejects_backward_incompatible_reader_schema(self, field, complaint):
        with pytest.raises(SchemaError, match=complaint):
            get_latest_reader_schema(
                make_registry(
                    {
                        1: make_avro_schema(),
                        2: make_avro_schema(field, without=[field["name"]]),
                    }
                )
            )


class TestKafka:
    """Spark's Kafka connector and Avro encoder are optional packages, so these tests mock them."""

    def test_converts_kafka_messages_to_frames_with_unique_ids(self, spark):
        schema = "key binary, value binary, partition int, offset bigint, timestamp timestamp"
        mock_spark = Mock()
        mock_spark.read.load.return_value = table(
            spark,
            [(b"chat", b"", partition, 5, timestamp_at(0)) for partition in (0, 1)],
            schema,
        )
        frames_df = KafkaSource("broker.invalid:9092", "telemetry").read(mock_spark)
        assert mock_spark.read.load.call_args.kwargs["subscribe"] == "telemetry"
        assert frames_df.dtypes == table(spark, [], "topic_frames").dtypes
        assert frames_df.select("frame_id", "msg_key").collect() == [
            (5, "chat"),
            (2**48 + 5, "chat"),
        ]

    def test_published_messages_include_key_and_schema_version(self, spark):
        message = encode_frame(258, SCHEMAS[1], record())
        records_df = table(spark, [record()], RECORD_SCHEMA)
        messages_df = to_kafka_messages(
            records_df,
            258,
            RecordSchema.parse(SCHEMAS[1]),
            encode=lambda *_: F.lit(message[5:]),
        )
        assert messages_df.collect() == [("chat", message)]
