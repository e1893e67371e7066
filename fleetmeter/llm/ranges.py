"""Range partitioning of an ordered key space. Boundary ``i`` is the inclusive upper bound of range ``i``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.expressions import uniform_hash

Key = int | bytes | tuple

_SAMPLES_PER_RANGE = 20


def _to_sql_literal(value: Key) -> str:
    if isinstance(value, tuple):
        return f"struct({', '.join(map(_to_sql_literal, value))})"
    return f"{value}L" if isinstance(value, int) else f"X'{value.hex()}'"


def array_literal(values: Sequence[Key]) -> Column:
    """Build an array literal in a single JVM call. Tuples become structs with the fields ``col1``, ``col2``."""
    return F.expr(f"array({', '.join(map(_to_sql_literal, values))})")


def find_range_index(key: Column, boundaries: Sequence[Key]) -> Column:
    """Return the key's range index by binary search over the sorted boundaries. Null keys map to range 0."""
    if not boundaries:
        return F.lit(0)
    boundary_array = array_literal(boundaries)
    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) < key, index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def sample_range_boundaries(df: DataFrame, key_col: str, num_ranges: int) -> list[Key]:
    """Return boundaries that split the rows into roughly equal ranges, sampling about 20 keys per range."""
    keys = df.select(key_col).dropna()
    sampled_keys = keys.where(
        uniform_hash(key_col) * keys.count() < num_ranges * _SAMPLES_PER_RANGE
    )
    sample = sorted(row[0] for row in sampled_keys.distinct().collect())
    return sample[_SAMPLES_PER_RANGE - 1 : -1 : _SAMPLES_PER_RANGE]
