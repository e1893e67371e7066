"""Pseudonymize text by replacing PII with realistic surrogate values.

Each entity maps to one surrogate across the corpus, regardless of formatting, and no two entities share a
surrogate. Surrogates never collide with real entities in the corpus, except for given names, which are permuted
among the listed names of the same script and gender. Surrogates are derived from a secret key; without it, an
attacker cannot verify guesses of the original values.

The original values are written to staging tables in the shared folder, and a hash of the key appears in query
plans. Apply the same access controls to that folder and the Spark event log as to the corpus itself.
"""

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.llm.entities import PiiDetector, normalize_entity
from fleetmeter.llm.expressions import eval_once, unpack_row, pack_row
from fleetmeter.llm.lookalikes import (
    generate_surrogate,
    build_name_mapping,
    match_mention_format,
)
from fleetmeter.llm.staging import materialize
from fleetmeter.runtime import truncate_lineage

_MAX_ATTEMPTS = 40


def _candidate_surrogate(key: str, attempt: int, detector: PiiDetector) -> Column:
    """Return an entity's candidate surrogate for the given attempt."""
    kind, value = F.col("kind"), F.col("value")
    key_hash = F.lit(hashlib.sha256(key.encode()).hexdigest())
    seed = F.sha2(
        F.concat(
            key_hash,
            F.sha2(F.concat_ws("|", key_hash, F.lit(str(attempt)), kind, value), 256),
        ),
        256,
    )
    name_mapping = build_name_mapping(detector.given_names.values(), key)
    name_lookup = F.str_to_map(
        F.lit(
            ",".join(f"{name}:{surrogate}" for name, surrogate in name_mapping.items())
        )
    )
    generated = eval_once(
        seed, lambda seed_col: generate_surrogate(kind, value, seed_col, attempt)
    )
    return F.when(kind == "given_name", name_lookup[value]).otherwise(generated)


def assign_surrogates(
    entities: DataFrame, key: str, detector: PiiDetector = PiiDetector()
) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``value``.

    A candidate is rejected if it collides with a real value, an assigned surrogate or the candidate of a value that
    sorts earlier. Rejected entities retry with a new candidate. Raises ``RuntimeError`` if collisions remain after
    the last attempt, which happens when a format runs out of unused values.
    """
    pending = materialize(entities.select("kind", "value").distinct(), "entities")
    real_values = pending.where(F.col("kind") != "given_name").toDF("kind", "surrogate")
    assigned = pending.withColumn("surrogate", F.col("value")).limit(0)
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", _candidate_surrogate(key, attempt, detector)
        )
        # Reserved surrogates get a null value in the union. Nulls sort first, so they outrank any candidate.
        reserved = real_values.union(assigned.drop("value"))
        rank = F.row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy("value")
        )
        ranked = candidates.unionByName(reserved, allowMissingColumns=True).withColumn(
            "granted", rank == 1
        )
        results = materialize(ranked.where(F.col("value").isNotNull()), "surrogates")
        assigned = assigned.union(results.where("granted").drop("granted"))
        pending = results.where(~F.col("granted")).select("kind", "value")
        if pending.count() == 0:
            return assigned
    raise RuntimeError(
        f"No free surrogate for a {pending.first().kind} after {_MAX_ATTEMPTS} attempts"
    )


def _build_replacements(
    scanned: DataFrame, key: str, detector: PiiDetector
) -> DataFrame:
    """Return the ``entities`` for each row ``number``, sorted by offset, without shuffling the document text."""
    structs = F.transform(
        "mentions", lambda mention, i: F.struct(mention, F.length(F.col("gaps")[i]), i)
    )
    mentions = (
        scanned.select("number", F.inline(structs))
        .toDF("number", "mention", "gap", "at")
        .withColumn("kind", detector.kind_of(F.col("mention")))
        .withColumn("value", normalize_entity(F.col("kind"), F.col("mention")))
    )
    mentions = materialize(mentions, "mentions")
    # Both sides are materialized, so AQE can split join partitions skewed by a very frequent entity.
    with_surrogates = mentions.join(
        assign_surrogates(mentions, key, detector), ["kind", "value"]
    )
    end = F.sum(F.col("gap") + F.length("mention")).over(
        Window.partitionBy("number").orderBy("at")
    )
    entity = F.struct(
        (F.col("end") - F.length("mention")).alias("start"),
        "end",
        "kind",
        match_mention_format(F.col("kind"), F.col("mention"), F.col("surrogate")).alias(
            "surrogate"
        ),
    )
    with_offsets = with_surrogates.withColumn("end", end).select(
        "number", entity.alias("entity")
    )
    return with_offsets.groupBy("number").agg(
        F.sort_array(F.collect_list("entity")).alias("entities")
    )


def replace_personal_data(
    docs: DataFrame,
    key: str,
    detector: PiiDetector = PiiDetector(),
    text_col: str = "text",
) -> DataFrame:
    """Replace PII with surrogates and add ``entities``, each with ``start``, ``end``, ``kind`` and ``surrogate``.

    Offsets are zero-based code point positions in the original text. Rows without entities, including null or empty
    texts, pass through unchanged and are not shuffled. Duplicate rows are preserved, and empty input yields empty
    output. The result is deterministic for a given key and corpus.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    text = F.col(text_col).cast("string")
    pii_docs = docs.where(detector.has_mention(text)).select(
        F.monotonically_increasing_id().alias("number"),
        pack_row().withField(text_col, F.lit("")).alias("row"),
        detector.scan(text).alias("scan"),
    )
    scanned = truncate_lineage(pii_docs).select("number", "row", "scan.*")
    joined = scanned.join(_build_replacements(scanned, key, detector), "number")
    segments = F.zip_with(
        "gaps",
        "entities.surrogate",
        lambda gap, surrogate: F.concat_ws("", gap, surrogate),
    )
    rewritten = unpack_row(
        joined, **{text_col: F.array_join(segments, "")}, entities=F.col("entities")
    )
    empty_entities = F.array().cast(rewritten.schema["entities"].dataType)
    return (
        docs.where(~detector.has_mention(text))
        .withColumn("entities", empty_entities)
        .union(rewritten)
    )
