"""Skew-aware window computations over ordered series.

``Window.partitionBy(key)`` sends all rows of a key to one task. ``OrderedSeries`` first counts the rows per
key. If no key is skewed, it uses standard windows, and an entire chain of transformations costs one
shuffle. Otherwise skewed series are range-partitioned into contiguous slices; each slice is computed
independently and then corrected with one small summary row per slice. Both paths give the same results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmeter.functions.numeric import ColumnOrName, as_column
from fleetmeter.runtime import (
    broadcast_if_small,
    truncate_lineage,
    get_shuffle_partitions,
)

# A series of up to this many rows is never worth slicing, however small the rest of the data is.
MIN_SLICED_ROWS_SETTING = "spark.fleetmeter.series.minSlicedRows"
_MIN_SLICED_ROWS = 50_000

_SLICE = "_slice"
_CARRY_OVER = "_carried"
_CARRY_OVER_TARGET = "_carried_to"


@dataclass(frozen=True)
class Fold:
    """An associative reduction of a value over consecutive rows. Nulls are ignored.

    Attributes:
        value: The expression to reduce.
        reduce: The aggregate function, applied to values in series order.
        combine: Merges the partial results of an earlier and a later row range, either of which may be null.
        ordered: Whether the result depends on the order of the values.
    """

    value: Column
    reduce: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    ordered: bool = False

    def aggregate(self, sort_key: Column) -> Column:
        """Return the reduction as an aggregate expression that does not require sorted input."""
        if self.ordered:
            return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))
        return self.reduce(self.value)


def max_fold(value: ColumnOrName) -> Fold:
    """Build a fold that returns the maximum value."""
    return Fold(as_column(value), F.max, F.greatest)


def min_fold(value: ColumnOrName) -> Fold:
    """Build a fold that returns the minimum value."""
    return Fold(as_column(value), F.min, F.least)


def sum_fold(value: ColumnOrName) -> Fold:
    """Build a fold that returns the sum of the values."""
    return Fold(
        as_column(value),
        F.sum,
        lambda earlier, later: F.coalesce(earlier + later, earlier, later),
    )


def last_fold(value: ColumnOrName) -> Fold:
    """Build a fold that returns the last non-null value."""
    return Fold(
        as_column(value),
        lambda values: F.last(values, ignorenulls=True),
        lambda earlier, later: F.coalesce(later, earlier),
        ordered=True,
    )


def _skewed_key_predicate(keys_df: DataFrame) -> Column | None:
    """Return a predicate for keys with more rows than the average shuffle partition, or None if there are none.

    There are always fewer such keys than shuffle partitions, which bounds the rows collected to the driver.
    """
    spark = keys_df.sparkSession
    hash_expr = F.xxhash64(*keys_df.columns)
    min_rows = int(spark.conf.get(MIN_SLICED_ROWS_SETTING, str(_MIN_SLICED_ROWS)))
    num_partitions = get_shuffle_partitions(spark)
    top_keys = (
        keys_df.groupBy(hash_expr)
        .count()
        .where(F.col("count") > min_rows)
        .orderBy(F.desc("count"))
        .take(num_partitions)
    )
    avg_partition_rows = keys_df.count() / num_partitions if top_keys else 0
    skewed_hashes = [
        key_hash for key_hash, row_count in top_keys if row_count > avg_partition_rows
    ]
    return hash_expr.isin(skewed_hashes) if skewed_hashes else None


@dataclass(frozen=True)
class OrderedSeries:
    """A view of a DataFrame as one ordered series per key. The sort order must have no ties.

    Attributes:
        whole: Rows of the unsliced series, each of which fits in one task.
        sliced: Rows of the skewed series with their slice ID, or None if no key is skewed.
        has_pending_windows: Whether evaluating the sliced rows requires a shuffle and a sort.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    sliced: DataFrame | None = None
    has_pending_windows: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> Self:
        """Detect skewed keys and slice the series that are too large for one task.

        Args:
            df: Input pruned to the columns needed downstream; sliced series are written to shared storage.
            keys: The columns that identify a series.
            order: The columns to sort each series by.
            sized_by: A cheaper proxy for skew detection: a subset of the key columns with the same distribution.
        """
        is_skewed = _skewed_key_predicate(
            df.select(*keys) if sized_by is None else sized_by
        )
        if is_skewed is None:
            return cls(tuple(keys), tuple(order), df)
        partitioned = df.where(is_skewed).repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *keys, *order
        )
        # Range boundaries come from random sampling, so materialise the slice IDs to keep them stable.
        sliced = truncate_lineage(
            partitioned.withColumn(_SLICE, F.spark_partition_id())
        )
        return cls(tuple(keys), tuple(order), df.where(~is_skewed), sliced)

    def to_frame(self) -> DataFrame:
        """Return all rows as a single DataFrame, including any added columns."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(_SLICE))
        )

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``. Subsequent transformations see only the matching rows."""
        return self._map(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Self:
        """Add or replace columns. Each expression must depend only on the current row."""
        return self._map(lambda df: df.withColumns(columns))

    def with_earlier(self, subgroup_keys: Sequence[str] = (), **folds: Fold) -> Self:
        """Add each fold over all strictly preceding rows of the series; null if there are none.

        ``subgroup_keys`` lists low-cardinality columns that further partition each series.
        """
        return self._fold(subgroup_keys, folds, until=-1)

    def with_overall(self, subgroup_keys: Sequence[str] = (), **folds: Fold) -> Self:
        """Add each fold over all rows of the series. See ``with_earlier`` for ``subgroup_keys``."""
        return self._fold(subgroup_keys, folds, until=Window.unboundedFollowing)

    def with_row_number(
        self, name: str, subgroup_keys: Sequence[str] = (), **folds: Fold
    ) -> Self:
        """Add a 1-based bigint row number per series, and any ``folds`` over preceding rows in the same pass."""
        counted = self.with_earlier(
            subgroup_keys, **{name: sum_fold(F.lit(1))}, **folds
        )
        return counted.with_columns(**{name: F.coalesce(name, F.lit(0)) + 1})

    def _map(self, step: Callable[[DataFrame], DataFrame]) -> Self:
        return replace(
            self,
            whole=step(self.whole),
            sliced=None if self.sliced is None else step(self.sliced),
        )

    def _fold(
        self, subgroup_keys: Sequence[str], folds: Mapping[str, Fold], until: int
    ) -> Self:
        partition_keys = [*self.keys, *subgroup_keys]
        whole = self._with_windows(self.whole, partition_keys, folds, until)
        if self.sliced is None:
            return replace(self, whole=whole)

        # The slices are read twice below, so materialise any pending windows to avoid recomputing them.
        slices = (
            truncate_lineage(self.sliced) if self.has_pending_windows else self.sliced
        )
        df = self._with_carried(slices, partition_keys, folds, until)
        results = {name: F.col(_CARRY_OVER)[name] for name in folds}
        is_cumulative = until != Window.unboundedFollowing
        if is_cumulative:
            partitioned_by_slice = df.repartitionById(
                get_shuffle_partitions(df.sparkSession), F.col(_SLICE)
            )
            df = self._with_windows(
                partitioned_by_slice, [*partition_keys, _SLICE], folds, until
            )
            results = {
                name: fold.combine(results[name], F.col(name))
                for name, fold in folds.items()
            }
        sliced = df.withColumns(results).drop(_CARRY_OVER)
        return replace(
            self, whole=whole, sliced=sliced, has_pending_windows=is_cumulative
        )

    def _with_windows(
        self,
        df: DataFrame,
        partition_keys: Sequence[str],
        folds: Mapping[str, Fold],
        until: int,
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, until)
        )
        return df.withColumns(
            {name: fold.reduce(fold.value).over(window) for name, fold in folds.items()}
        )

    def _with_carried(
        self,
        df: DataFrame,
        partition_keys: Sequence[str],
        folds: Mapping[str, Fold],
        until: int,
    ) -> DataFrame:
        """Aggregate each slice to one row, fold over those rows, and join the carry-over back to each slice."""
        slice_key = [*partition_keys, _SLICE]
        sort_key = F.struct(*self.order)
        summaries = df.groupBy(*slice_key).agg(
            *(fold.aggregate(sort_key).alias(name) for name, fold in folds.items())
        )
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, until)
        )
        results = F.struct(
            *(
                fold.reduce(F.col(name)).over(window).alias(name)
                for name, fold in folds.items()
            )
        )
        # Structs compare equal even with null fields, so a struct join key makes the join null-safe.
        carry_over = truncate_lineage(
            summaries.select(
                F.struct(*slice_key).alias(_CARRY_OVER_TARGET),
                results.alias(_CARRY_OVER),
            )
        )
        return df.join(
            broadcast_if_small(carry_over),
            F.struct(*slice_key) == F.col(_CARRY_OVER_TARGET),
        ).drop(_CARRY_OVER_TARGET)
