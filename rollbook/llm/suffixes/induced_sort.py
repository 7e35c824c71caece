"""Suffix array and longest common prefix (LCP) construction by external-memory induced sorting.

A suffix is *L-type* if it is greater than the suffix that starts one symbol later, otherwise *S-type*, and *LMS* if it
is S-type and follows an L-type suffix. Given the sorted LMS suffixes, an ascending pass sorts all L-type suffixes and
a descending pass sorts the rest: each suffix popped from a priority queue pushes the one that starts a symbol earlier
(Nong, Zhang and Chan, 2009). Its LCP is propagated too, extended by that symbol (Fischer, 2011).

The same two passes, seeded with the LMS suffixes in any order, rank the LMS substrings. These ranks form a reduced
text of at most half the length, which is sorted recursively to give the order and LCPs of the LMS suffixes.

As in the external algorithm of Bingmann, Fischer and Osipov (2013), suffixes are stored as tuples in disk-backed
queues. This implementation processes them a block at a time and, unlike that algorithm, looks up their symbols in the
memory-mapped text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rollbook.llm.arrays import concat_ranges, stable_argsort, run_start_mask
from rollbook.llm.suffixes.workspace import DiskPriorityQueue, SpillableArray, Workspace

MAX_LCP = 255

_UNKNOWN = -1
# With this many queue lanes (priority ranges), few suffixes induce another in the same lane.
# Short texts use fewer lanes, since the overhead isn't worth it.
_NUM_LANES = 32
_MIN_LANE_SIZE = 8192


class SuffixBlock(NamedTuple):
    """A block of consecutive sorted suffixes. ``common`` holds each suffix's LCP with the previous one.

    Suffixes that are equal over the prefix compared so far have the same ``rank``.
    """

    rank: np.ndarray
    position: np.ndarray
    common: np.ndarray

    def where(self, mask: np.ndarray) -> SuffixBlock:
        """Filter the suffixes by a boolean mask."""
        indices = np.flatnonzero(mask)
        return SuffixBlock(*(column[indices] for column in self))


def sort_suffixes(
    padded_text: np.ndarray, max_lcp: int, space: Workspace
) -> Iterator[SuffixBlock]:
    """Return blocks of all suffixes of a text in descending order, ending with the empty suffix.

    ``padded_text`` holds 16-bit symbols from 1 up, followed by ``max_lcp`` zeros. LCP values are capped at
    ``max_lcp``, which must not exceed ``MAX_LCP``. The sort order is exact regardless of the cap.
    """
    symbols = padded_text[: len(padded_text) - max_lcp + 1]
    alphabet_size = int(symbols.max()) + 1
    counts = sum(
        np.bincount(symbols[block], minlength=alphabet_size)
        for block in space.blocks(len(symbols))
    )
    text = _TextLevel(
        symbols,
        np.append(0, np.cumsum(counts)),
        None,
        sliding_window_view(padded_text, max_lcp),
    )
    return _sort_level(text, space)


@dataclass(frozen=True)
class _TextLevel:
    """The text at one recursion level. It is treated as cyclic and ends with a unique 0 sentinel.

    ``smaller`` counts the symbols below each value. LCPs are measured in the original text at every level:
    ``offsets`` maps each symbol to its offset there, and ``windows`` is a sliding window view of the original text.
    """

    symbols: np.ndarray
    smaller: np.ndarray
    offsets: np.ndarray | None
    windows: np.ndarray

    @property
    def alphabet(self) -> int:
        return len(self.smaller) - 1

    @property
    def dtype(self) -> type:
        return np.int32 if len(self.windows) < 2**29 else np.int64

    def offset_of(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.offsets is None else self.offsets[positions]

    def measure(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the LCP of each pair of suffixes by direct comparison."""
        mismatches = np.ones((len(left), self.windows.shape[1] + 1), bool)
        mismatches[:, :-1] = (
            self.windows[self.offset_of(left)] != self.windows[self.offset_of(right)]
        )
        return mismatches.argmax(axis=1)


def _sort_level(text: _TextLevel, space: Workspace) -> Iterator[SuffixBlock]:
    if len(text.symbols) == 1:
        return iter([SuffixBlock(*np.zeros((3, 1), text.dtype))])
    lms_positions = _find_lms_positions(text, space)
    sorted_lms = _reverse_order(
        _sort_level(_build_reduced_text(text, lms_positions, space), space), text, space
    )
    seeds = (
        suffixes._replace(position=lms_positions[suffixes.position])
        for suffixes in sorted_lms
    )
    return (
        suffixes for suffixes, _ in _induced_sort(text, seeds, space, with_common=True)
    )


def _find_lms_positions(text: _TextLevel, space: Workspace) -> np.ndarray:
    """Return the LMS positions, where the symbol value decreases and its next change is an increase."""
    lms_positions = SpillableArray(space, text.dtype)
    last_change = np.zeros(0, np.int64)
    for block in space.blocks(len(text.symbols) - 1):
        changes = (
            np.flatnonzero(text.symbols[1:][block] != text.symbols[block])
            + block.start
            + 1
        )
        changes = np.append(last_change, changes)
        is_decrease = text.symbols[changes] < text.symbols[changes - 1]
        lms_positions.append(changes[:-1][is_decrease[:-1] & ~is_decrease[1:]])
        last_change = changes[-1:]
    lms_positions.append(last_change)
    return lms_positions.finish()


def _build_reduced_text(
    text: _TextLevel, lms_positions: np.ndarray, space: Workspace
) -> _TextLevel:
    """Build the reduced text, in which each LMS substring is replaced by its rank."""

    def sort_by_symbol(positions: np.ndarray) -> SuffixBlock:
        zeros = np.zeros_like(positions)
        return SuffixBlock(
            zeros, positions[stable_argsort(text.symbols[positions])], zeros
        )

    # LMS positions are never adjacent, so position // 2 is a unique index.
    desc_ranks = space.zeros(len(text.symbols) // 2 + 1, text.dtype)
    bucket_ends = SpillableArray(space, text.dtype)
    seeds = (
        sort_by_symbol(lms_positions[block])
        for block in space.blocks(len(lms_positions))
    )
    remaining = len(lms_positions)
    last_rank = -1
    for suffixes, is_lms in _induced_sort(text, seeds, space, with_common=False):
        rank, position, _ = suffixes.where(is_lms)
        if len(rank):
            is_new = np.diff(rank, prepend=last_rank) != 0
            desc_ranks[position >> 1] = bucket_ends.length + np.cumsum(is_new)
            bucket_ends.append(remaining - np.flatnonzero(is_new))
            remaining = remaining - len(rank)
            last_rank = rank[-1]

    symbols = SpillableArray(space, text.dtype)
    offsets = SpillableArray(space, text.dtype)
    for block in space.blocks(len(lms_positions)):
        symbols.append(bucket_ends.length - desc_ranks[lms_positions[block] >> 1])
        offsets.append(text.offset_of(lms_positions[block]))
    bucket_ends.append(np.zeros(1))
    return _TextLevel(
        symbols.finish(), bucket_ends.finish()[::-1], offsets.finish(), text.windows
    )


def _induced_sort(
    text: _TextLevel,
    lms_suffixes: Iterable[SuffixBlock],
    space: Workspace,
    with_common: bool,
) -> Iterator[tuple[SuffixBlock, np.ndarray]]:
    """Yield all suffixes in descending order with an LMS mask, given the LMS suffixes in ascending order."""
    ascending = _InductionPass(text, space, with_common, upward=True).run(lms_suffixes)
    l_type = _reverse_order(
        (suffixes.where(is_induced) for suffixes, is_induced, _ in ascending),
        text,
        space,
    )
    for suffixes, is_induced, induces in _InductionPass(
        text, space, with_common, upward=False
    ).run(l_type):
        yield suffixes, is_induced & ~induces


def _reverse_order(
    suffix_blocks: Iterable[SuffixBlock], text: _TextLevel, space: Workspace
) -> Iterator[SuffixBlock]:
    buffers = [
        SpillableArray(space, dtype) for dtype in (text.dtype, text.dtype, np.uint8)
    ]
    for suffixes in suffix_blocks:
        for buffer, column in zip(buffers, suffixes):
            buffer.append(column)
    # Shift the LCPs by one: in reverse order, each belongs to the other suffix of its pair.
    buffers[-1].append(np.zeros(1))
    rank, position, lcp = (buffer.finish()[::-1] for buffer in buffers)
    for block in space.blocks(len(rank)):
        yield SuffixBlock(rank[0] - rank[block], position[block], lcp[block])


@dataclass(frozen=True)
class _InductionPass:
    """A single ascending or descending pass of induced sorting.

    Each queue tuple holds a suffix's priority, the rank of the suffix that induced it, its position and its LCP. Each
    symbol has two priorities: an even one for suffixes induced in this pass, and the following odd one for seeds.
    """

    text: _TextLevel
    space: Workspace
    with_common: bool
    upward: bool

    def run(
        self, seeds: Iterable[SuffixBlock]
    ) -> Iterator[tuple[SuffixBlock, np.ndarray, np.ndarray]]:
        """Yield the seeds and all induced suffixes in order, with masks of the induced and the inducing suffixes."""
        text = self.text
        queue = DiskPriorityQueue(self._lane_bounds(), self.space)
        for suffixes in seeds:
            queue.push(
                np.array(
                    [self._priority_at(suffixes.position) + 1, *suffixes], text.dtype
                )
            )

        last_tuple = np.array([-1, -1, len(text.symbols) - 1])
        last_rank = 0
        for tuples, drained_below in queue.drain():
            # Equal suffixes must be induced the same way, so skip chain expansion if a rank spans batches:
            # its remaining suffixes go through the queue, as the earlier ones did.
            continues_rank = (tuples[:2, 0] == last_tuple[:2]).all()
            tuples, pred_priority, is_expanded = self._with_chains(
                tuples, 0 if continues_rank else drained_below
            )
            priority, inducer_rank, position, lcp = tuples
            is_new_priority = np.diff(priority, prepend=last_tuple[0]) != 0
            rank = last_rank + np.cumsum(
                is_new_priority | (np.diff(inducer_rank, prepend=last_tuple[1]) != 0),
                dtype=text.dtype,
            )
            induces = pred_priority >= priority
            inducer_idx = np.flatnonzero(induces & ~is_expanded)
            inducer_idx = inducer_idx[stable_argsort(pred_priority[inducer_idx])]
            induced = np.array(
                [
                    pred_priority[inducer_idx],
                    rank[inducer_idx],
                    position[inducer_idx] - 1,
                    inducer_idx,
                ],
                text.dtype,
            )
            induced[2, induced[2] < 0], induced[3] = len(text.symbols) - 1, _UNKNOWN
            if self.with_common:
                unknown = np.flatnonzero(is_new_priority | (lcp == _UNKNOWN))
                lcp[unknown] = text.measure(
                    np.where(unknown, position[unknown - 1], last_tuple[2]),
                    position[unknown],
                )
                self._hand_on(induced, inducer_idx, position, lcp)
            queue.push(induced)
            last_tuple = tuples[:, -1]
            last_rank = int(rank[-1])
            yield SuffixBlock(rank, position, lcp), priority & 1 == 0, induces

    def _priority_at(self, positions: np.ndarray) -> np.ndarray:
        symbols = self.text.symbols.take(positions, mode="wrap").astype(
            self.text.dtype, copy=False
        )
        return 2 * (symbols if self.upward else self.text.alphabet - 1 - symbols)

    def _lane_bounds(self) -> np.ndarray:
        """Return bounds for lanes of similar size. A symbol that fills more than a block gets one lane per priority."""
        text, length = self.text, len(self.text.symbols)
        lane_size = min(max(length // _NUM_LANES, _MIN_LANE_SIZE), self.space.block)
        symbols = np.array(
            [
                bisect_right(text.smaller, count) - 1
                for count in range(0, length, lane_size)
            ]
        )
        is_frequent = (
            text.smaller[symbols + 1] - text.smaller[symbols] > self.space.block
        )
        starts = 2 * (symbols if self.upward else text.alphabet - 1 - symbols)
        return np.unique(
            [
                0,
                *starts,
                *starts[is_frequent] + 1,
                *starts[is_frequent] + 2,
                2 * text.alphabet,
            ]
        )

    def _hand_on(
        self,
        induced: np.ndarray,
        inducer_idx: np.ndarray,
        position: np.ndarray,
        lcp: np.ndarray,
    ) -> None:
        """Propagate LCPs to the induced suffixes, in place.

        For two suffixes with the same first symbol, the LCP is that symbol's width plus the minimum LCP between
        their inducers.
        """
        non_first_idx = np.flatnonzero(~run_start_mask(induced[0]))
        inducer_position = position[inducer_idx[non_first_idx]]
        symbol_width = self.text.offset_of(inducer_position) - self.text.offset_of(
            inducer_position - 1
        )
        min_lcp = _range_minima(
            lcp.astype(np.uint8),
            inducer_idx[non_first_idx - 1] + 1,
            inducer_idx[non_first_idx] + 1,
        )
        induced[3, non_first_idx] = np.minimum(
            symbol_width + min_lcp, self.text.windows.shape[1]
        )

    def _with_chains(
        self, tuples: np.ndarray, drained_below: int
    ) -> tuple[np.ndarray, ...]:
        """Add the suffixes that a batch induces within its own priority range, which the queue would return too late.

        Also returns, for each tuple, the priority of its predecessor (the suffix that starts one symbol earlier) and
        whether that predecessor was added.
        """
        pred_priority = self._priority_at(tuples[2] - 1)
        is_expanded = np.zeros(tuples.shape[1], bool)
        roots = np.flatnonzero(
            (pred_priority >= tuples[0]) & (pred_priority < drained_below)
        )
        if not len(roots):
            return tuples, pred_priority, is_expanded
        # Single-symbol chains are unbounded, but can be truncated anywhere and resumed in the next batch.
        is_single_symbol = tuples[0, 0] + 1 == drained_below
        max_length = (
            max(self.space.block // len(roots), 1)
            if is_single_symbol
            else len(self.text.symbols)
        )
        lengths = self._chain_lengths(tuples[2, roots], drained_below, max_length)

        depth = concat_ranges(0, lengths + 1)
        position = (np.repeat(tuples[2, roots], lengths + 1) - depth) % len(
            self.text.symbols
        )
        priority = self._priority_at(position)
        inducer_rank = np.full(len(depth), len(self.text.symbols) + 1)
        priority[depth == 0], inducer_rank[depth == 0] = (
            tuples[0, roots],
            tuples[1, roots],
        )
        rank = _rank_pairs(priority, inducer_rank)
        prefix_length = 1
        while prefix_length <= lengths.max():
            rank = _rank_pairs(
                rank, rank[np.arange(len(rank)) - np.minimum(depth, prefix_length)]
            )
            prefix_length = 2 * prefix_length

        added_idx = np.flatnonzero(depth)
        added_idx = added_idx[stable_argsort(rank[added_idx])]
        # Inducer ranks are only compared for equality from here on, and negative ranks can't collide with queued ones.
        chains = np.array(
            [priority, -rank, position, np.full_like(rank, _UNKNOWN)], tuples.dtype
        )[:, added_idx]
        is_expanded[roots] = True
        is_expanded = np.append(
            is_expanded, (depth < np.repeat(lengths, lengths + 1))[added_idx]
        )
        pred_priority = np.append(pred_priority, self._priority_at(chains[2] - 1))
        tuples = np.append(tuples, chains, axis=1)
        order = np.argsort(tuples[0], kind="stable")
        return tuples.take(order, axis=1), pred_priority[order], is_expanded[order]

    def _chain_lengths(
        self, roots: np.ndarray, drained_below: int, max_length: int
    ) -> np.ndarray:
        """Count the consecutive suffixes that each root induces, doubling the search stride on each iteration."""
        lengths = np.ones(len(roots), np.int64)
        active = np.arange(len(roots))
        stride = 1
        while len(active) and stride < max_length:
            priorities = self._priority_at(
                (roots[active] - lengths[active])[:, None] - np.arange(stride + 1)
            )
            extends_chain = (priorities[:, 1:] >= priorities[:, :-1]) & (
                priorities[:, 1:] < drained_below
            )
            increments = np.logical_and.accumulate(extends_chain, axis=1).sum(axis=1)
            lengths[active] += increments
            active = active[increments == stride]
            stride = 2 * stride
        return np.minimum(lengths, max_length)


def _rank_pairs(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    order = stable_argsort(secondary)
    order = order[stable_argsort(primary[order])]
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(
        run_start_mask(primary[order]) | run_start_mask(secondary[order])
    )
    return ranks


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum value in each range, using a sparse table."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level, half in ((level, 2 ** (level - 1)) for level in range(1, len(table))):
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )
