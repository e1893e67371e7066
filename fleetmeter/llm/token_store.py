"""Store a corpus as a single token id stream, in Re-Pair-compressed shards that support random access.

A store is a folder with two Parquet tables. ``shards`` has one row per shard: document ids and lengths, grammar
rules, their expansion lengths and the compressed sequence. Each task writes one ``part`` of consecutive shards.
``parts`` holds each part's offset in the stream; it is written last, so it also serves as the commit marker.
Grammar arrays are little-endian 32-bit integers, split into four byte planes for better compression.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetmeter.llm.arrays import to_binary_array, lengths_to_offsets
from fleetmeter.llm.expressions import valid_utf8_or_empty
from fleetmeter.llm.grammar import Grammar, compress
from fleetmeter.llm.staging import limit_arrow_batches, cache_per_worker, write_table
from fleetmeter.llm.word_memo import CachedTokenizer
from fleetmeter.runtime import broadcast_if_small, get_fixed_partitions
from fleetmeter.sources.folders import subfolder

Document = tuple[int | None, np.ndarray]

_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "end_in_part": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "terminals": pa.int32(),
        "rules": pa.binary(),
        "expansion_lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)


def _to_byte_planes(values: np.ndarray) -> bytes:
    return values.astype("<i4").ravel().view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return (
        np.column_stack(np.frombuffer(planes, np.uint8).reshape(4, -1))
        .ravel()
        .view("<i4")
    )


def _group_into_shards(
    documents: Iterable[Document], shard_tokens: int
) -> Iterator[list[Document]]:
    """Group consecutive documents, closing a shard once it reaches ``shard_tokens``. Documents are never split."""
    shard, token_count = [], 0
    for document in documents:
        shard.append(document)
        token_count += len(document[1])
        if token_count >= shard_tokens:
            yield shard
            shard, token_count = [], 0
    if shard:
        yield shard


def _compress_part(
    partition_id: int, shards: Iterable[list[Document]]
) -> Iterator[pa.RecordBatch]:
    start = 0
    for shard in shards:
        doc_ids, tokens = zip(*shard, strict=True)
        grammar = compress(np.concatenate(tokens))
        lengths = list(map(len, tokens))
        row = {
            "part": partition_id,
            "start_in_part": start,
            "end_in_part": start + sum(lengths),
            "doc_ids": doc_ids,
            "doc_lengths": lengths,
            "terminals": grammar.terminals,
            "rules": _to_byte_planes(grammar.rules),
            "expansion_lengths": _to_byte_planes(grammar.expansion_lengths),
            "sequence": _to_byte_planes(grammar.sequence),
        }
        yield pa.RecordBatch.from_pylist([row], _SHARD_SCHEMA)
        start = row["end_in_part"]


def _deserialize_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    """Yield each shard row with its deserialized grammar."""
    for batch in batches:
        for shard in batch.to_pylist():
            rules = _from_byte_planes(shard["rules"]).reshape(-1, 2)
            lengths = _from_byte_planes(shard["expansion_lengths"])
            yield shard, Grammar(
                shard["terminals"], rules, lengths, _from_byte_planes(shard["sequence"])
            )


@dataclass(frozen=True)
class TokenStore:
    """A folder-backed token store. Read methods return ``tokens`` as little-endian unsigned 32-bit integers."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_token_id: int,
        shard_tokens: int = 1 << 20,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> None:
        """Tokenize full documents, append ``eos_token_id`` to each and write them in id order to a new folder.

        A null or empty text is stored as just the EOS token. Null ids sort first; rows with duplicate ids are all
        kept, ordered by text hash. A very long text produces an oversized shard. Empty input produces an empty
        store. Special token strings in the input are encoded as ordinary text.
        """
        limit_arrow_batches(self.spark)
        get_tokenizer = cache_per_worker(
            self.spark,
            CachedTokenizer,
            Path(tokenizer_path).read_text(encoding="utf-8"),
        )

        def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[Document]:
            for batch in batches:
                ids, offsets = get_tokenizer().encode(batch["text"])
                with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield from zip(
                    batch["id"].to_pylist(),
                    np.split(with_eos, (offsets + np.arange(len(offsets)))[1:-1]),
                )

        def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _compress_part(
                TaskContext.get().partitionId(),
                _group_into_shards(tokenize(batches), shard_tokens),
            )

        text = valid_utf8_or_empty(text_col)
        texts = docs.select(
            F.col(id_col).cast("long").alias("id"),
            F.xxhash64(text).alias("tie"),
            text.alias("text"),
        )
        ordered = texts.repartitionByRange(
            get_fixed_partitions(self.spark), "id", "tie"
        ).sortWithinPartitions("id", "tie")
        write_table(
            ordered.mapInArrow(build_shards, from_arrow_schema(_SHARD_SCHEMA)),
            subfolder(self.folder, "shards"),
        )

        sizes = self._shards().groupBy("part").agg(F.max("end_in_part").alias("size"))
        # An unpartitioned window is safe here: there is only one row per task that wrote shards.
        end = F.sum("size").over(Window.orderBy("part"))
        parts = sizes.select(
            "part", (end - F.col("size")).alias("part_start"), end.alias("part_end")
        )
        write_table(parts, subfolder(self.folder, "parts"))

    def documents(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``tokens``, including EOS."""

        def decompress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _deserialize_shards(batches):
                offsets = lengths_to_offsets(shard["doc_lengths"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                        "start": shard["part_start"]
                        + shard["start_in_part"]
                        + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "tokens": to_binary_array(
                            grammar.extract(0, len(grammar)), offsets
                        ),
                    }
                )

        limit_arrow_batches(self.spark)
        shards = self._shards().join(broadcast_if_small(self._parts()), "part")
        return shards.mapInArrow(
            decompress, "doc_id long, start long, n_tokens long, tokens binary"
        )

    def span(self, start: int, end: int) -> DataFrame:
        """Read the token range ``[start, end)`` as one row of ``start`` and ``tokens`` per overlapping shard.

        Other parts are pruned using Parquet statistics, and only the requested range is decompressed.
        """

        def extract_span(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _deserialize_shards(batches):
                offset = shard["part_start"] + shard["start_in_part"]
                lo = max(start - offset, 0)
                hi = min(end - offset, len(grammar))
                yield pa.record_batch(
                    {
                        "start": [offset + lo],
                        "tokens": [grammar.extract(lo, hi).tobytes()],
                    }
                )

        parts = self._parts().where(
            F.greatest("part_start", F.lit(start)) < F.least("part_end", F.lit(end))
        )
        min_part, max_part = parts.agg(F.min("part"), F.max("part")).first()
        shards = (
            self._shards()
            .where(F.col("part").between(min_part, max_part))
            .join(broadcast_if_small(parts), "part")
        )
        offset = F.col("part_start")
        overlapping = shards.where(
            (offset + F.col("start_in_part") < end)
            & (offset + F.col("end_in_part") > start)
        )
        return overlapping.mapInArrow(extract_span, "start long, tokens binary")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
            subfolder(self.folder, "shards")
        )

    def _parts(self) -> DataFrame:
        reader = self.spark.read.schema("part int, part_start long, part_end long")
        return reader.parquet(subfolder(self.folder, "parts"))
