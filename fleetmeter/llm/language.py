"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Each language has
several centroids, fitted with spherical k-means, to cover different styles or scripts. A text is assigned the
language of the centroid with the highest cosine similarity. The prediction is rejected if it scores far below
training texts of the same language and length. Thresholds depend on length to avoid penalising short texts,
which score low against every centroid.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetmeter.llm.arrays import all_characters, to_code_points, find_runs
from fleetmeter.llm.expressions import (
    uniform_hash,
    unpack_row,
    valid_utf8_or_empty,
    pack_row,
)
from fleetmeter.llm.staging import limit_arrow_batches, cache_per_worker

UNDETERMINED = "und"

# Sorted feature indexes and their weights.
SparseVector = tuple[np.ndarray, np.ndarray]

_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_NUM_LENGTH_BUCKETS = 40
_TEXTS_PER_CENTROID = 20
_KMEANS_ITERATIONS = 10
_PREDICTION_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "length": pa.int32(),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the language identification model.

    Centroids are fitted on at most ``sample_per_language`` distinct texts per language, sampled by hash.
    Document frequencies and rejection thresholds use all labelled rows. A text is rejected if its similarity is
    both below ``reject_share`` times the mean and more than ``reject_deviations`` standard deviations below the mean.
    ``max_languages`` limits the size of the model, which is broadcast and takes 128 KB per centroid.
    """

    sample_per_language: int = 2000
    centroids_per_language: int = 4
    reject_share: float = 0.5
    reject_deviations: float = 3.0
    max_languages: int = 256


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    Column ``i`` of ``centroids`` belongs to ``languages[i]``. ``floors`` holds the rejection thresholds that a
    similarity must exceed, by language and length bucket.
    """

    languages: Sequence[str]
    idf: np.ndarray
    centroids: np.ndarray
    floors: dict[str, Sequence[float]]


class _NgramCounter:
    """Counts hashed character 2- to 4-grams after lowercasing and collapsing each run of non-letters to a space."""

    def __init__(self) -> None:
        self._is_letter = np.strings.isalpha(all_characters())

    def count(self, text: str) -> SparseVector:
        codes = to_code_points(f" {text.lower()} ")
        is_letter = self._is_letter.take(codes)
        keep_mask = np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
        codes = np.maximum(codes * is_letter, ord(" ")).compress(keep_mask)
        hashes, ngram_hashes = codes * 0x9E3779B1, []
        for length in range(2, _MAX_NGRAM_LENGTH + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ codes[length - 1 :]
            ) * 0x85EBCA6B
            ngram_hashes.append(hashes)
        features = np.sort(np.concatenate(ngram_hashes) >> (32 - _FEATURE_BITS))
        starts, counts = find_runs(features)
        return features[starts].astype(np.intp), counts


def _normalized_tfidf(ngram_counts: SparseVector, idf: np.ndarray) -> SparseVector:
    features, counts = ngram_counts
    weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return features, weights / np.sqrt(weights @ weights)


def _cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    return vector[1] @ centroids.take(vector[0], axis=0)


def _normalized_centroid(vectors: Iterable[SparseVector]) -> np.ndarray:
    total = np.zeros(_NUM_FEATURES)
    for features, weights in vectors:
        total[features] += weights
    return (total / np.linalg.norm(total)).astype(np.float32)


def _spherical_kmeans(vectors: Sequence[SparseVector], num_clusters: int) -> np.ndarray:
    """Fit centroids with spherical k-means from a round-robin initial assignment. Empty clusters are dropped."""
    labels = np.arange(len(vectors)) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        clusters = (np.flatnonzero(labels == label) for label in np.unique(labels))
        centroids = np.column_stack(
            [_normalized_centroid(vectors[i] for i in members) for members in clusters]
        )
        prev_labels, labels = labels, np.array(
            [_cosine_similarities(vector, centroids).argmax() for vector in vectors]
        )
        if np.array_equal(prev_labels, labels):
            break
    return centroids


def _compute_idf(labelled_df: DataFrame, num_docs: int) -> np.ndarray:
    """Compute the smoothed IDF of every feature, pre-aggregating document frequencies within each partition."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _NgramCounter()
        counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts[counter.count(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_per_language(
    labelled_df: DataFrame, hash_cutoffs: dict[str, float], max_samples: int
) -> DataFrame:
    """Sample up to ``max_samples`` distinct texts per language, pre-filtering by hash to reduce the shuffle."""
    cutoff_map = F.create_map(
        *(F.lit(part) for entry in hash_cutoffs.items() for part in entry)
    )
    candidates_df = labelled_df.where(
        F.col("draw") <= cutoff_map[F.col("lang")]
    ).distinct()
    ranked_df = candidates_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return ranked_df.where(F.col("rank") <= max_samples).select("lang", "rank", "text")


def _fit_centroids(
    sample_df: DataFrame, idf: np.ndarray, max_centroids: int
) -> tuple[list[str], np.ndarray]:
    def fit(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counter = _NgramCounter()
        counts = {
            row["rank"]: counter.count(row["text"])
            for batch in batches
            for row in batch.to_pylist()
        }
        vectors = [
            _normalized_tfidf(counts[rank], idf)
            for rank in sorted(counts)
            if len(counts[rank][0])
        ]
        if vectors:
            for centroid in _spherical_kmeans(
                vectors, min(max_centroids, 1 + len(vectors) // _TEXTS_PER_CENTROID)
            ).T:
                yield pa.record_batch(
                    {"lang": [key[0].as_py()], "centroid": [centroid.tobytes()]}
                )

    rows = sorted(
        sample_df.groupBy("lang")
        .applyInArrow(fit, "lang string, centroid binary")
        .collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in rows), np.float32
    ).reshape(-1, _NUM_FEATURES)
    return [row.lang for row in rows], np.ascontiguousarray(centroids.T)


class _Classifier:
    def __init__(self, fields: dict) -> None:
        self._model = LanguageModel(**fields)
        self._grams = _NgramCounter()

    def predict(self, text: str) -> tuple[str, float, bool, int]:
        """Return the language, similarity, rejection flag and length bucket (the bit length of the n-gram count)."""
        ngram_counts = self._grams.count(text)
        model = self._model
        length_bucket = int(ngram_counts[1].sum()).bit_length()
        if not length_bucket or not model.languages:
            return UNDETERMINED, 0.0, not length_bucket, length_bucket
        similarities = _cosine_similarities(
            _normalized_tfidf(ngram_counts, model.idf), model.centroids
        )
        lang = model.languages[similarities.argmax()]
        score = min(round(float(similarities.max()), 6), 1.0)
        return (
            lang,
            score,
            lang in model.floors and score <= model.floors[lang][length_bucket],
            length_bucket,
        )


def _predict_language(
    spark: SparkSession, model: LanguageModel, text: Column
) -> Column:
    limit_arrow_batches(spark)
    get_classifier = cache_per_worker(spark, _Classifier, vars(model))

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(get_classifier().predict, texts.to_pylist())), _PREDICTION_TYPE
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice, for a filter and again for the projection.
    return predict.asNondeterministic()(text)


def _fit_rejection_thresholds(
    df: DataFrame, model: LanguageModel, config: TrainingConfig
) -> dict[str, list[float]]:
    """Compute the highest rejected similarity per language and length bucket from labelled rows.

    An empty bucket inherits the threshold of the next shorter one.
    """
    scored_df = df.select(
        "lang", _predict_language(df.sparkSession, model, F.col("text")).alias("found")
    )
    mean = F.avg("found.score")
    stddev = F.stddev_pop("found.score")
    threshold = F.least(
        mean * config.reject_share, mean - stddev * config.reject_deviations
    )
    correct_df = scored_df.where(
        (F.col("lang") == F.col("found.lang")) & (F.col("found.score") > 0)
    )
    thresholds = {lang: [0.0] * _NUM_LENGTH_BUCKETS for lang in model.languages}
    for lang, bucket, cutoff in sorted(
        correct_df.groupBy("lang", "found.length").agg(F.round(threshold, 6)).collect()
    ):
        thresholds[lang][bucket:] = [max(cutoff, 0.0)] * (_NUM_LENGTH_BUCKETS - bucket)
    return thresholds


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a language identification model. Null labels are skipped, and texts without letters add no features."""
    limit_arrow_batches(docs.sparkSession)
    labelled_df = (
        docs.select(
            F.col(lang_col).cast("string").alias("lang"),
            valid_utf8_or_empty(text_col).alias("text"),
        )
        .where(F.col("lang").isNotNull())
        .withColumn("draw", uniform_hash("text"))
    )
    label_stats_df = labelled_df.groupBy("lang").agg(
        F.count("*").alias("rows"), F.min("draw").alias("lowest_draw")
    )
    labels = label_stats_df.orderBy("lang").take(config.max_languages + 1)
    if len(labels) > config.max_languages:
        raise ValueError(
            f"{lang_col} has more than max_languages = {config.max_languages} different labels"
        )
    if not labels:
        return LanguageModel(
            [],
            np.ones(_NUM_FEATURES, np.float32),
            np.empty((_NUM_FEATURES, 0), np.float32),
            {},
        )
    idf = _compute_idf(labelled_df, sum(label.rows for label in labels))
    # Always include the minimum hash, or a language made up of duplicates of a few texts could get an empty sample.
    max_samples = config.sample_per_language
    hash_cutoffs = {
        label.lang: max(2 * max_samples / label.rows, label.lowest_draw)
        for label in labels
    }
    languages, centroids = _fit_centroids(
        _sample_per_language(labelled_df, hash_cutoffs, max_samples),
        idf,
        config.centroids_per_language,
    )
    model = LanguageModel(languages, idf, centroids, {})
    return replace(model, floors=_fit_rejection_thresholds(labelled_df, model, config))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Classify each text as a whole, adding ``lang_pred``, its cosine similarity ``score`` and a ``rejected`` flag.

    Null texts and texts without letters are labelled ``und`` with score 0 and rejected. A model with no languages
    labels every text ``und``, but still rejects only null or letterless texts. Ties go to the language that sorts
    first. Rows are classified independently, so duplicates are preserved and empty input gives empty output.
    """
    scored_df = docs.select(
        pack_row(),
        _predict_language(
            docs.sparkSession, model, valid_utf8_or_empty(text_col)
        ).alias("found"),
    )
    return unpack_row(
        scored_df,
        lang_pred=F.col("found.lang"),
        score=F.col("found.score"),
        rejected=F.col("found.rejected"),
    )
