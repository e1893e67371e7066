"""Vectorized decoder for flat Avro records: NumPy reads one field at a time across all messages in a batch.

Spark's ``from_avro`` needs an extra package, supports only one writer schema, and accepts trailing bytes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetmeter.sources.registry import Field

_MAX_VARINT_BYTES = 10


class RecordCursor:
    """Tracks the read position of each message in a shared buffer.

    ``sound`` is the validity mask. It is set to False for malformed messages, whose decoded values are undefined.
    """

    def __init__(
        self, buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        self._buffer = buffer
        self._positions = starts.astype(np.int64)
        self._ends = ends
        self.sound = np.ones(len(starts), dtype=bool)

    def read(self, field: Field) -> pa.Array:
        """Decode the next field of every message."""
        has_value = self.sound.copy()
        if field.branches:
            branch_index = self._integers(has_value)
            self.sound &= (branch_index >= 0) & (branch_index < len(field.branches))
            has_value = self.sound & (branch_index == field.branches.index(field.type))
        if field.type in ("string", "bytes"):
            data = self._byte_strings(has_value)
            return self._as_text(data) if field.type == "string" else data
        return pa.array(self._numbers(field.type, has_value), mask=~has_value)

    def finish(self) -> np.ndarray:
        """Return a mask of the messages that held exactly one valid record, with no missing or trailing bytes."""
        return self.sound & (self._positions == self._ends)

    def _advance(self, active_mask: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Advance the active messages by ``sizes`` bytes and return the previous positions."""
        self.sound &= ~active_mask | (
            (sizes >= 0) & (sizes <= self._ends - self._positions)
        )
        starts = self._positions
        self._positions = starts + np.where(active_mask & self.sound, sizes, 0)
        return starts

    def _bytes_at(self, positions: np.ndarray) -> np.ndarray:
        return self._buffer.take(positions, mode="clip")

    def _integers(self, active_mask: np.ndarray) -> np.ndarray:
        """Decode zigzag varints: seven bits per byte, least significant group first."""
        bits = np.zeros(len(active_mask), dtype=np.uint64)
        for index in range(_MAX_VARINT_BYTES):
            byte = np.where(
                active_mask, self._bytes_at(self._advance(active_mask, 1)), 0
            ).astype(np.uint64)
            bits |= (byte & np.uint64(0x7F)) << np.uint64(7 * index)
            if index == _MAX_VARINT_BYTES - 1:
                self.sound &= byte <= 1
            active_mask = self.sound & (byte >= 0x80)
            if not active_mask.any():
                break
        return (bits >> np.uint64(1)).astype(np.int64) ^ -(bits & np.uint64(1)).astype(
            np.int64
        )

    def _numbers(self, avro_type: str, active_mask: np.ndarray) -> np.ndarray:
        if avro_type in ("float", "double"):
            dtype = np.dtype("<f4" if avro_type == "float" else "<f8")
            starts = self._advance(active_mask, dtype.itemsize)
            return (
                self._bytes_at(starts[:, np.newaxis] + np.arange(dtype.itemsize))
                .view(dtype)
                .ravel()
            )
        if avro_type == "boolean":
            byte = self._bytes_at(self._advance(active_mask, 1))
            self.sound &= ~active_mask | (byte <= 1)
            return byte == 1
        integers = self._integers(active_mask)
        narrowed = integers.astype(np.int32 if avro_type == "int" else np.int64)
        self.sound &= narrowed == integers
        return narrowed

    def _byte_strings(self, active_mask: np.ndarray) -> pa.Array:
        starts = self._advance(active_mask, self._integers(active_mask))
        # View the buffer as one binary array: even elements are the values, odd elements are the gaps between them.
        offsets = np.column_stack([starts, self._positions]).ravel()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._buffer)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return segments.take(pa.array(np.arange(0, len(offsets), 2), mask=~active_mask))

    def _as_text(self, data: pa.Array) -> pa.Array:
        try:
            return data.cast(pa.large_string())
        except pa.ArrowInvalid:
            # Fall back to per-value validation only when the batch contains invalid UTF-8.
            values = data.fill_null(b"").to_pylist()
            self.sound &= [
                value.decode(errors="ignore").encode() == value for value in values
            ]
            return pc.if_else(self.sound, data, None).cast(pa.large_string())
