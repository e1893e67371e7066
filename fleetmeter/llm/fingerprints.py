"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' word shingles.

Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum hash
(one-permutation MinHash: Li, Owen and Zhang, 2012). An empty bin is filled from the first non-empty bin in its own
random probe sequence (optimal densification: Shrivastava, 2017). Only the lowest bits of each bin are stored (b-bit
MinHash: Li and König, 2010). Everything is computed per row, so fingerprinting needs no shuffle.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.expressions import eval_once, text_or_empty

_PROBES = 12


def _index_sequence(end: Column | int) -> Column:
    return F.sequence(F.lit(0), F.lit(end) - 1)


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints of ``bins * bits`` bits as arrays of longs, comparable only under identical settings.

    Text is lowercased and split on whitespace. A text with fewer than ``shingle_words`` words forms a single
    shingle. Null, empty and blank texts share one fingerprint, which is dissimilar to all others.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins < 64
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "bins must be a power of two from 64 on, and bits one of 1, 2, 4, 8 and 16"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text."""
        words = F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(r"\S+"), 0)
        minima = eval_once(
            F.sort_array(eval_once(words, self._shingle_hashes)),
            self._first_of_each_bin,
        )
        return eval_once(eval_once(minima, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity in [0, 1] as the fraction of matching bins, corrected for chance collisions."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(diff: Column) -> Column:
            shifted = (F.shiftrightunsigned(diff, shift) for shift in range(self.bits))
            return F.bit_count(
                reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(
                    low_bit_mask
                )
            )

        diffs = F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        mismatches = F.aggregate(
            diffs, F.lit(0), lambda acc, diff: acc + count_mismatches(diff)
        )
        estimate = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return eval_once(
            estimate, lambda value: F.when(value < 0, 0.0).otherwise(value)
        )

    def _shingle_hashes(self, words: Column) -> Column:
        starts = _index_sequence(
            F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        return F.transform(
            starts,
            lambda i: F.xxhash64(
                *(F.get(words, i + n) for n in range(self.shingle_words))
            ),
        )

    @property
    def _bits_below_bin(self) -> int:
        return 65 - self.bins.bit_length()

    def _bin_of(self, hash_value: Column) -> Column:
        """Return the bin index of a hash, preserving signed hash order."""
        return (
            F.shiftright(hash_value, self._bits_below_bin).cast("int") + self.bins // 2
        )

    def _first_of_each_bin(self, sorted_hashes: Column) -> Column:
        def is_first_in_bin(hash_value: Column, i: Column) -> Column:
            bin_diff = F.shiftrightunsigned(
                hash_value.bitwiseXOR(F.get(sorted_hashes, i - 1)), self._bits_below_bin
            )
            return (i == 0) | (bin_diff != 0)

        return F.filter(sorted_hashes, is_first_in_bin)

    def _densified(self, minima: Column) -> Column:
        """Return one hash per bin, filling empty bins from the minima of non-empty ones."""

        def pad_with_nulls(hash_value: Column, i: Column) -> Column:
            gap = (
                self._bin_of(hash_value)
                - F.coalesce(self._bin_of(F.get(minima, i - 1)), F.lit(-1))
                - 1
            )
            return F.concat(
                F.array_repeat(F.lit(None).cast("long"), gap), F.array(hash_value)
            )

        def fill_bin(by_bin: Column, bin_index: Column) -> Column:
            probes = (
                F.get(by_bin, F.hash(bin_index, F.lit(n)).bitwiseAND(self.bins - 1))
                for n in range(_PROBES)
            )
            # If all probes miss, fall back to a random ordering of all bins and take the lowest-ranked non-empty one.
            ranks = F.transform(
                minima,
                lambda hash_value: F.xxhash64(bin_index, self._bin_of(hash_value)),
            )
            fallback_pos = eval_once(
                ranks,
                lambda values: F.array_position(values, F.array_min(values)).cast(
                    "int"
                ),
            )
            # Rehash so that bins filled from the same source bin do not have correlated chance collisions.
            return F.xxhash64(
                F.coalesce(*probes, F.element_at(minima, fallback_pos)), bin_index
            )

        def fill_empty_bins(by_bin: Column) -> Column:
            return F.transform(
                _index_sequence(self.bins),
                lambda i: F.coalesce(F.get(by_bin, i), fill_bin(by_bin, i)),
            )

        return eval_once(
            F.flatten(F.transform(minima, pad_with_nulls)), fill_empty_bins
        )

    def _packed(self, hashes: Column) -> Column:
        bins_per_long = 64 // self.bits

        def pack_long(long_index: Column) -> Column:
            def append_bits(acc: Column, i: Column) -> Column:
                low_bits = F.get(hashes, long_index * bins_per_long + i).bitwiseAND(
                    (1 << self.bits) - 1
                )
                return F.shiftleft(acc, self.bits).bitwiseOR(low_bits)

            return F.aggregate(
                _index_sequence(bins_per_long), F.lit(0).cast("long"), append_bits
            )

        return F.transform(_index_sequence(self.bins // bins_per_long), pack_long)


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0")), ""
        )
    )


def with_fingerprints(
    docs: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of each row's text. Duplicates are preserved, and empty input produces empty output."""
    return docs.withColumn(output_col, fingerprinter.fingerprint(text_col))
