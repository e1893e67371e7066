"""Small test corpora. All words and texts are synthetic."""

import os
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.builders import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": "th er an ing wh ea sh ed tion ly".split(),
    "de": "sch ein ung ge ver keit ü ß tz ich".split(),
    "es": "ción ñ ado ll os que mente í rr ez".split(),
}
# Names the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row id digest content salt lane node key root range position size number path host tokens found bytes identity "
    "budget gaps mentions repeat winner a.b"
).split()


def generate_text(num_words: int, seed: int, lang: str = "en") -> str:
    """Generate random words in a synthetic language."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly chosen words in the text with new ones."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "en", "src0"),
    (2, "", "en", "src0"),
    (3, " \n\t ", None, "src1"),
    (4, "12 + 34 = ?!", "de", None),
    (5, generate_text(40_000, 1), "en", "src10"),
    (6, generate_text(30, 2, "de"), "de", "src1"),
    (6, generate_text(30, 2, "de"), "de", "src1"),
    (6, generate_text(30, 3), "en", "src1"),
    (None, generate_text(30, 4, "es"), "es", "src19"),
    (None, None, None, None),
    (
        -(2**63),
        "Zoë 推論 \U0001f680 e\u0301 \x00 it's  <|endoftext|>\r\n",
        None,
        "elsewhere",
    ),
    (2**63 - 1, "th", "en", "src0"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of ID and text, with optional language and source."""
    return table(spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame using each text's index as its ID."""
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CONFLICTING_COLUMNS``, with that name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, duplicate IDs and rows, and conflicting column names."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def assert_conflicting_columns_preserved(
    rows: Sequence, but: Sequence[str] = ()
) -> None:
    """Assert that the conflicting columns are unchanged, except for the operator's output columns listed in ``but``."""
    assert rows and all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in but
    )
    assert len(set(rows[0].__fields__)) == len(rows[0])


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan
        for keyword in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )


def get_vocabulary_file(name: str) -> str:
    """Return the path to a public vocabulary file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
