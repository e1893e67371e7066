"""Slow, row-at-a-time reference implementations of the decoders, used to verify the Spark jobs."""

import io
import json
import math
import struct
from collections.abc import Mapping
from typing import Any

from fleetmeter.schema import RECORD_FIELDS, RECORD_TYPES

NULL_RECORD = dict.fromkeys(RECORD_FIELDS)


def _encode(avro_type: Any, value: Any) -> bytes:
    if isinstance(avro_type, dict):
        return _encode(avro_type["type"], value)
    if isinstance(avro_type, list):
        branch = next(
            index
            for index, name in enumerate(avro_type)
            if (name == "null") == (value is None)
        )
        return _encode("long", branch) + _encode(avro_type[branch], value)
    if avro_type in ("string", "bytes"):
        data = value.encode() if isinstance(value, str) else value
        return _encode("long", len(data)) + data
    if avro_type in ("int", "long"):
        zigzag = 2 * value if value >= 0 else -2 * value - 1
        groups = [
            zigzag >> shift & 0x7F for shift in range(0, max(zigzag.bit_length(), 1), 7)
        ]
        return bytes([*(group | 0x80 for group in groups[:-1]), groups[-1]])
    return (
        b""
        if avro_type == "null"
        else struct.pack(
            {"double": "<d", "float": "<f", "boolean": "?"}[avro_type], value
        )
    )


def encode_frame(version: int, schema_text: str, values: Mapping[str, Any]) -> bytes:
    """Encode the values as an Avro message, prefixed with the magic byte and schema version."""
    body = b"".join(
        _encode(field["type"], values[field["name"]])
        for field in json.loads(schema_text)["fields"]
    )
    return b"\x00" + version.to_bytes(4, "big") + body


def _read_exact(stream: io.BytesIO, size: int) -> bytes:
    data = stream.read(max(size, 0))
    if len(data) != size:
        raise ValueError("cut short")
    return data


def _decode(avro_type: Any, stream: io.BytesIO) -> Any:
    if isinstance(avro_type, list):
        return _decode(dict(enumerate(avro_type))[_decode("long", stream)], stream)
    if avro_type == "string":
        return _read_exact(stream, _decode("long", stream)).decode()
    if avro_type in ("int", "long"):
        varint_bytes = _read_exact(stream, 1)
        while varint_bytes[-1] & 0x80:
            varint_bytes += _read_exact(stream, 1)
        zigzag = sum(
            (byte & 0x7F) << 7 * index for index, byte in enumerate(varint_bytes)
        )
        if len(varint_bytes) > 10 or zigzag >> (32 if avro_type == "int" else 64):
            raise ValueError("too large")
        return zigzag // 2 if zigzag % 2 == 0 else -(zigzag + 1) // 2
    return (
        None if avro_type == "null" else struct.unpack("<d", _read_exact(stream, 8))[0]
    )


def decode_frame(
    message: bytes | None, schemas: Mapping[int, str]
) -> tuple[str, dict[str, Any]]:
    """Decode a message, returning its status and, if ``ok``, its ``writer_version`` and fields."""
    if message is None:
        return "no_value", {}
    if len(message) < 5 or message[0]:
        return "bad_header", {}
    version = int.from_bytes(message[1:5], "big")
    stream = io.BytesIO(message[5:])
    if version not in schemas:
        return "unknown_schema", {}
    try:
        values = {
            field["name"]: _decode(field["type"], stream)
            for field in json.loads(schemas[version])["fields"]
        }
    except (ValueError, KeyError):
        return "bad_body", {}
    return (
        ("bad_body", {})
        if stream.read(1)
        else ("ok", {"writer_version": version, **values})
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _matches_type(value: Any, data_type: str) -> bool:
    if data_type == "string":
        return isinstance(value, str)
    if data_type == "double":
        return type(value) in (int, float) and math.isfinite(float(str(value)))
    limit = 2**31 if data_type == "int" else 2**63
    return type(value) is int and -limit <= value < limit


def validate_line(text: str | None) -> dict[str, Any]:
    """Validate a JSON line against the record schema, returning ``accepted``, ``problems`` and the record fields."""
    try:
        values = json.loads(text or "", parse_constant=_reject_json_constant)
    except ValueError:
        values = None
    if not isinstance(values, dict):
        return {"accepted": False, "problems": "malformed", **NULL_RECORD}
    problems = [
        f"{'missing' if values.get(name) is None else 'mistyped'}:{name}"
        for name, data_type in RECORD_TYPES.items()
        if not _matches_type(values.get(name), data_type)
    ]
    if problems:
        return {"accepted": False, "problems": ",".join(problems), **NULL_RECORD}
    typed_values = {
        name: float(values[name]) if data_type == "double" else values[name]
        for name, data_type in RECORD_TYPES.items()
    }
    return {"accepted": True, "problems": "", **typed_values}
