"""Re-Pair grammar compression (Larsson and Moffat, 2000) for the token ids of one shard.

Frequent adjacent pairs are repeatedly replaced with new symbols until no pair is frequent enough to offset the
cost of storing its rule. Each pass replaces many pairs at once. When two overlap, the more frequent one takes
priority, as it would with sequential replacement.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from fleetmeter.llm.arrays import mix64, lengths_to_offsets, find_runs

# A rule costs three integers to store and saves one per occurrence.
MIN_PAIR_COUNT = 4


@dataclass(frozen=True)
class Grammar:
    """A compressed token sequence.

    Symbols below ``terminals`` are token ids. Symbol ``terminals + i`` expands to the pair ``rules[i]``.
    """

    terminals: int
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(self.terminals, np.int32), self.expansion_lengths]
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._lengths[self.sequence])

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def extract(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, expanding only the rules that overlap that span."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(f"No span from {start} to {end} in {len(self)} tokens")
        tokens = np.empty(end - start, np.int32)
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, end)
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - start
        while len(symbols) and len(tokens):
            # Nonterminals written here are overwritten by their expansions in later iterations.
            tokens[np.maximum(positions, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            left, right = self.rules.take(
                symbols[nonterminal_idx] - self.terminals, axis=0
            ).T
            positions = positions[nonterminal_idx]
            right_starts = positions + self._lengths[left]
            needs_left = right_starts > 0
            needs_right = right_starts < len(tokens)
            symbols = np.concatenate([left[needs_left], right[needs_right]])
            positions = np.concatenate(
                [positions[needs_left], right_starts[needs_right]]
            )
        return tokens


def _find_overlapping_pairs(positions: np.ndarray, is_repeat: np.ndarray) -> np.ndarray:
    """Return the indexes of every second pair in each run of identical symbols.

    These overlap the other pairs in the run, so they cannot be replaced as well.
    """
    repeat_idx = np.flatnonzero(is_repeat)
    starts, lengths = find_runs(positions[repeat_idx] - np.arange(len(repeat_idx)))
    return repeat_idx[
        (np.arange(len(repeat_idx)) - np.repeat(starts, lengths)) % 2 == 1
    ]


def _sort_by_pair(
    pairs: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by pair. This is several times faster when pair and position can be packed into one int64."""
    position_bits = int(positions[-1]).bit_length()
    if int(pairs.max()).bit_length() + position_bits > 63:
        order = np.argsort(pairs)
        return pairs[order], positions[order]
    packed = pairs << position_bits | positions
    packed.sort()
    return packed >> position_bits, packed & ((1 << position_bits) - 1)


def _rank_pairs(
    sequence: np.ndarray, positions: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pairs at ``positions``, least frequent first, and the 1-based pair rank at each position.

    The rank is 0 where there is no frequent pair, and -1 where a frequent pair overlaps itself.
    """
    left = sequence.take(positions)
    right = sequence[1:].take(positions)
    pairs = left * np.int64(num_symbols) + right
    overlapping = _find_overlapping_pairs(positions, left == right)
    # Give each overlapping pair a unique key so that it is not counted with the other occurrences.
    pairs[overlapping] = -1 - overlapping
    pairs, positions_by_pair = _sort_by_pair(pairs, positions)
    starts, counts = find_runs(pairs)
    is_frequent = counts >= MIN_PAIR_COUNT
    positions_by_pair = positions_by_pair.compress(np.repeat(is_frequent, counts))
    pairs = pairs.take(starts.compress(is_frequent))
    counts = counts.compress(is_frequent)
    # Break ties by hash, so a repeated passage shrinks by a third per pass regardless of its token ids.
    order = np.lexsort([mix64(pairs.view(np.uint64)), counts])
    ranks = np.zeros(len(sequence), np.int32)
    ranks[positions_by_pair] = np.repeat(
        (np.argsort(order) + 1).astype(np.int32), counts
    )
    ranks[positions[overlapping]] = -np.sign(ranks[positions[overlapping] - 1])
    return np.column_stack(np.divmod(pairs[order], num_symbols)).astype(np.int32), ranks


def _select_rules(
    pairs: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the pairs that outrank both neighbours at least ``MIN_PAIR_COUNT`` times.

    Returns the selected pairs, the positions to replace and the rule index for each position.
    """
    padded = np.pad(ranks, 1)
    local_maxima = np.flatnonzero(
        (ranks > 0) & (ranks > padded[:-2]) & (ranks > padded[2:])
    )
    pair_idx = ranks.take(local_maxima) - 1
    is_selected = np.bincount(pair_idx, minlength=len(pairs)) >= MIN_PAIR_COUNT
    should_replace = is_selected.take(pair_idx)
    return (
        pairs[is_selected],
        local_maxima[should_replace],
        (np.cumsum(is_selected) - 1).take(pair_idx[should_replace]),
    )


def compress(tokens: np.ndarray) -> Grammar:
    """Build a grammar that expands to exactly the given token ids, which must be non-negative."""
    sequence = tokens.astype(np.int32)
    keep_mask = np.ones(len(tokens), bool)
    terminals = int(tokens.max(initial=0)) + 1
    rules = [np.empty((0, 2), np.int32)]
    lengths = np.ones(terminals, np.int32)
    # Once a pair is infrequent, any later pair at that position is too. Each pass therefore processes only the
    # ``active`` positions, and ``is_pair_start`` marks those that form a candidate pair with the next one.
    active = np.arange(len(tokens))
    is_pair_start = np.arange(len(tokens)) < len(tokens) - 1
    while np.count_nonzero(is_pair_start) >= MIN_PAIR_COUNT:
        pairs, ranks = _rank_pairs(
            sequence.take(active), np.flatnonzero(is_pair_start), len(lengths)
        )
        new_rules, positions, rule_idx = _select_rules(pairs, ranks)
        sequence[active.take(positions)] = len(lengths) + rule_idx
        keep_mask[active.take(positions + 1)] = False
        rules.append(new_rules)
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=np.int32)]
        )

        is_pair_start = ranks != 0
        is_pair_start[positions] = is_pair_start[positions + 1]
        is_active = is_pair_start | np.roll(is_pair_start, 1)
        is_active[positions + 1] = False
        active = active.compress(is_active)
        is_pair_start = is_pair_start.compress(is_active)
    return Grammar(
        terminals,
        np.concatenate(rules),
        lengths[terminals:],
        sequence.compress(keep_mask),
    )
