"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. ``run`` materializes every stage's output as Parquet in the shared folder, so losing an
executor never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.llm.byte_bpe import encode_texts
from fleetmeter.llm.exact_dedup import drop_exact_duplicates
from fleetmeter.llm.expressions import text_or_empty, unpack_row, pack_row
from fleetmeter.llm.language import fit_language_model, identify_languages
from fleetmeter.llm.mixing import mix_sources
from fleetmeter.llm.near_dedup import drop_near_duplicates
from fleetmeter.llm.queries import TRAINING_MIX, load_byte_vocabulary, load_documents
from fleetmeter.llm.staging import materialize
from fleetmeter.runtime import ensure_parallelism


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents, and drop texts that match no known language.

    Texts that are null, empty or contain no letters are dropped. Missing labels are filled with the predicted
    language. Duplicate rows are preserved.
    """
    docs = ensure_parallelism(docs)
    predictions = identify_languages(
        docs.select(pack_row(), "text"), fit_language_model(docs)
    )
    return unpack_row(
        predictions.where(~F.col("rejected")), lang=F.coalesce("row.lang", "lang_pred")
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the training mix. Documents from upsampled sources appear once per epoch in which they are read.

    A null language or source is a separate node in the weight tree.
    """
    return mix_sources(
        docs.select(pack_row(), "doc_id", "text", "lang", "source"), TRAINING_MIX
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether it round-trips through decoding. A null text has no tokens."""
    texts = ensure_parallelism(docs.select("doc_id", "text", "lang", "source"))
    return encode_texts(texts, load_byte_vocabulary(), decode=True).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded_bytes") == text_or_empty("text").cast("binary")).alias(
            "round_trip_ok"
        ),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in the folder. An empty table gives an empty result."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
