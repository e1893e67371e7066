"""Test that shards are contiguous key ranges of roughly equal byte size, with consecutive slot numbers."""

import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetmeter.llm import queries
from fleetmeter.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def collect_and_check_order(sharded_df, num_shards):
    rows = sharded_df.orderBy("shard", "slot").collect()
    target_bytes = sum(row.size for row in rows) / num_shards
    assert {row.shard for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - target_bytes) <= max(
            target_bytes / 32, *(row.size for row in rows)
        )
    return rows


def test_query_balances_shards_on_realistic_corpus(spark, data_dir):
    texts = {
        doc.doc_id: doc.text.encode()
        for doc in queries.load_documents(spark, data_dir).collect()
    }
    expected_order = sorted(
        texts, key=lambda doc_id: (hashlib.sha256(texts[doc_id]).digest(), doc_id)
    )
    rows = collect_and_check_order(queries.balanced_shards(spark, data_dir), 16)
    assert [row[:4] for row in rows] == [
        (doc_id, len(texts[doc_id]) + 1, zlib.crc32(texts[doc_id]), "bytes")
        for doc_id in expected_order
    ]


def test_splits_only_large_duplicate_groups_across_shards(spark):
    texts = [
        "one text everywhere" if n % 3 == 0 else generate_text(1 + n // 6 % 9, n // 6)
        for n in range(12_000)
    ]
    rows = collect_and_check_order(assign_shards(make_documents(spark, texts), 5), 5)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert [text for text, num_shards in shards_per_text.items() if num_shards > 1] == [
        "one text everywhere"
    ]


def test_writes_shards_ordered_by_custom_key(spark, tmp_path):
    texts = [generate_text(5, seed) for seed in range(300)]
    write_shards(
        assign_shards(make_documents(spark, texts), 3, key=F.col("text")),
        str(tmp_path / "shards"),
    )
    assert [
        row.text
        for row in collect_and_check_order(
            spark.read.parquet(str(tmp_path / "shards")), 3
        )
    ] == sorted(texts)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = collect_and_check_order(assign_shards(make_edge_case_documents(spark), 4), 4)
    assert Counter(row[:4] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)
    assert_conflicting_columns_preserved(rows, but=["size"])
    assert assign_shards(make_documents(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(make_documents(spark, []), 0)
