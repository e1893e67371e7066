"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column, F.lit(""))


def valid_utf8_or_empty(column: Column | str) -> Column:
    """Sanitize text for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def sha256_bytes(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return F.unhex(F.sha2(text, 256))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1). The result is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate every reference."""
    return F.transform(F.array(value), func)[0]


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Unpack the ``pack_row`` struct and add the given columns, replacing any with the same name."""
    added = {name.lower(): column.alias(name) for name, column in columns.items()}
    names = df.schema["row"].dataType.names
    return df.select(
        *[added.pop(name.lower(), F.col("row")[name].alias(name)) for name in names],
        *added.values(),
    )
