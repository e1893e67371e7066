"""Predefined ``(spark, data_dir)`` queries that run the corpus operators with production settings.

Queries read ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``) or ``pages.parquet`` (``page_id``,
``url``). Vocabularies are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.llm.byte_bpe import Vocabulary, encode_texts
from fleetmeter.llm.exact_dedup import mark_copies
from fleetmeter.llm.expressions import text_or_empty
from fleetmeter.llm.language import fit_language_model, identify_languages
from fleetmeter.llm.mixing import MixLevel, MixConfig, mix_sources
from fleetmeter.llm.near_dedup import mark_near_copies
from fleetmeter.llm.sharding import assign_shards
from fleetmeter.llm.surrogates import replace_personal_data
from fleetmeter.llm.token_store import TokenStore
from fleetmeter.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from fleetmeter.runtime import new_workspace_path, ensure_parallelism
from fleetmeter.sources.folders import subfolder

SHARDS = 16
END_OF_DOCUMENT = 1

# This key is public. Pass a secret key for any corpus that will be shared.
EXAMPLE_SURROGATE_KEY = "fleetmeter-example-key"

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

_SOURCES_BY_DOMAIN = {
    "web": range(10),
    "news": range(10, 15),
    "forums": range(15, 18),
    "books": range(18, 20),
}
TRAINING_MIX = MixConfig(
    levels=(
        MixLevel(
            "source",
            {"web": 0.45, "news": 0.25, "forums": 0.15, "books": 0.15},
            other_weight=0.1,
            groups={
                f"src{number}": domain
                for domain, numbers in _SOURCES_BY_DOMAIN.items()
                for number in numbers
            },
        ),
        MixLevel(
            "lang", {"en": 0.52, "de": 0.17, "fr": 0.17, "es": 0.14}, other_weight=0.05
        ),
        MixLevel("source"),
    ),
    corpus_share=0.8,
    max_epochs=2,
)


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus."""
    return spark.read.parquet(subfolder(data_dir, "documents.parquet"))


def _vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary of 50,000 merges."""
    return Vocabulary.from_rank_file(
        _vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the token ids and decoded bytes."""
    docs = ensure_parallelism(load_documents(spark, data_dir).select("doc_id", "text"))
    return encode_texts(docs, load_byte_vocabulary(tokenizer_dir), decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def personal_data_surrogates(
    spark: SparkSession, data_dir: str, key: str = EXAMPLE_SURROGATE_KEY
) -> DataFrame:
    """Replace PII and secrets in each text with surrogates, and report the original entity spans."""
    replaced = replace_personal_data(
        load_documents(spark, data_dir).select("doc_id", "text"), key
    )
    return replaced.withColumn("n_entities", F.size("entities"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the canonical id and size of its exact-duplicate group."""
    flagged = mark_copies(load_documents(spark, data_dir))
    return flagged.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its near-duplicate cluster (five-word shingles, weighted Jaccard similarity >= 0.8)."""
    return mark_near_copies(load_documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size. These shards do not grow, so ``grown_shard`` is null."""
    docs = load_documents(spark, data_dir).select(
        "doc_id", "text", F.crc32(text_or_empty("text")).alias("text_crc32")
    )
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def compressed_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as a compressed token stream, then read back each document's offset, length and checksum."""
    store = TokenStore(spark, new_workspace_path(spark, "token-store"))
    store.write(
        load_documents(spark, data_dir),
        _vocabulary_path("word_bpe_49k.json", tokenizer_dir),
        END_OF_DOCUMENT,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix, with one row per document per epoch it is sampled in, and its leaf's budget."""
    mixed = mix_sources(load_documents(spark, data_dir), TRAINING_MIX)
    domain = F.col("leaf")[0].alias("domain")
    return mixed.select(
        "doc_id", domain, "lang", "source", "epoch", "draw", "n_tokens", "leaf_budget"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Pages that match no rule are allowed."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_structs))
        .toDF("host", "path", "verdict")
    )
    pages = spark.read.parquet(subfolder(data_dir, "pages.parquet")).select(
        "page_id", "url"
    )
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained with one third of the documents held out."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = ensure_parallelism(load_documents(spark, data_dir)).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )
