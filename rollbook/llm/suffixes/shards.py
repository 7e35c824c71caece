"""Find the repeated windows in a shard using its suffix array.

Suffixes that start with the same window form an interval of the suffix array, with longest common prefixes (LCPs) of
at least the window length. Within each interval, all suffixes except those from the earliest document are repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import get_binary_buffers, concat_ranges, run_start_mask
from rollbook.llm.suffixes.induced_sort import sort_suffixes
from rollbook.llm.suffixes.routing import CHUNK_SCHEMA
from rollbook.llm.suffixes.workspace import SpillableArray, Workspace

# A finding is a range of repeated windows (null bytes) or of unresolved windows (with their bytes, for the next pass).
FINDING_SCHEMA = f"{CHUNK_SCHEMA}, end bigint"
MAX_DOCUMENT_ORDER = 2**63 - 1

_FIRST, _REPEATED, _OPEN = range(3)


def find_in_shards(
    pieces: Iterable[pa.RecordBatch],
    window_bytes: int,
    shard_bytes: int,
    space: Workspace,
) -> Iterator[pa.RecordBatch]:
    """Group whole routes into shards of at least ``shard_bytes`` and yield each shard's findings.

    The first occurrence of a window on a salted route stays unresolved, since another route may have an earlier one.
    """
    shard = _Shard(window_bytes, space)
    last_route = None
    for batch, duplicates in map(_deduplicate_pieces, pieces):
        yield duplicates
        routes = batch["route"].to_numpy()
        offsets = get_binary_buffers(batch["bytes"])[1]
        rows_added = 0
        for route_start in np.flatnonzero(run_start_mask(routes)).tolist():
            if (
                routes[route_start] != last_route
                and shard.length + offsets[route_start] - offsets[rows_added]
                >= shard_bytes
            ):
                shard.add(batch[rows_added:route_start])
                yield from shard.findings()
                shard = _Shard(window_bytes, space)
                rows_added = route_start
            last_route = routes[route_start]
        shard.add(batch[rows_added:])
    if shard.length:
        yield from shard.findings()


def _deduplicate_pieces(
    pieces: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the pieces to sort, and findings for exact duplicates of an earlier document's piece, which skip it."""
    content_ids = pieces["bytes"].dictionary_encode().indices.to_numpy()
    doc_order = pieces["place"].to_numpy()
    earliest_doc = np.full(len(doc_order), MAX_DOCUMENT_ORDER)
    np.minimum.at(earliest_doc, content_ids, doc_order)
    is_duplicate = doc_order > earliest_doc[content_ids]
    duplicates = pieces.filter(is_duplicate)
    ends = pc.add(duplicates["start"], pc.binary_length(duplicates["bytes"]))
    findings = duplicates.select(["place", "text_hash", "start"]).append_column(
        "bytes", pa.nulls(len(ends), pa.binary())
    )
    return _drop_single_document_routes(
        pieces.filter(~is_duplicate)
    ), findings.append_column("end", ends)


def _drop_single_document_routes(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Drop routes that contain only one document, unless they are salted or may continue in another batch."""
    is_route_start = run_start_mask(pieces["route"].to_numpy())
    doc_order = pieces["place"].to_numpy()
    route_idx = np.cumsum(is_route_start)
    has_multiple_docs = (
        np.bincount(route_idx, run_start_mask(doc_order) & ~is_route_start) > 0
    )
    at_batch_boundary = (route_idx == 1) | (route_idx == is_route_start.sum())
    return pieces.filter(
        has_multiple_docs[route_idx]
        | at_batch_boundary
        | pieces["salted"].to_numpy(zero_copy_only=False)
    )


class _Shard:
    """Concatenated pieces, each followed by the separator symbol 1. Bytes are encoded as their value plus 2."""

    def __init__(self, window_bytes: int, space: Workspace):
        self._window, self._space = window_bytes, space
        self._symbols = SpillableArray(space, np.uint16)
        self._owners = SpillableArray(space, np.int32)
        self._pieces = {
            name: SpillableArray(space, np.int64)
            for name in ("place", "text_hash", "shift", "salted")
        }
        # Piece 0 is a sentinel for positions where no complete window starts.
        for name, column in self._pieces.items():
            column.append(np.array([MAX_DOCUMENT_ORDER if name == "place" else 0]))

    @property
    def length(self) -> int:
        return self._symbols.length

    def add(self, pieces: pa.RecordBatch) -> None:
        offsets = get_binary_buffers(pieces["bytes"])[1]
        block_bounds = [
            *np.flatnonzero(run_start_mask(offsets[:-1] // self._space.block)),
            pieces.num_rows,
        ]
        for start, end in zip(block_bounds, block_bounds[1:]):
            self._add_block(pieces[start:end])

    def _add_block(self, pieces: pa.RecordBatch) -> None:
        data, offsets = get_binary_buffers(pieces["bytes"])
        row_idx = np.arange(pieces.num_rows)
        window_counts = np.diff(offsets) - self._window + 1
        piece_ids = np.zeros(len(data) + len(row_idx), np.int32)
        piece_ids[concat_ranges(offsets[:-1] + row_idx, window_counts)] = np.repeat(
            self._pieces["place"].length + row_idx, window_counts
        )
        self._pieces["shift"].append(
            pieces["start"].to_numpy() - (self.length + offsets[:-1] + row_idx)
        )
        for name in ("place", "text_hash", "salted"):
            self._pieces[name].append(pieces[name].to_numpy(zero_copy_only=False))
        self._owners.append(piece_ids)
        self._symbols.append(np.insert(data.astype(np.uint16) + 2, offsets[1:], 1))

    def findings(self) -> Iterator[pa.RecordBatch]:
        self._symbols.append(np.zeros(self._window))
        self._owners.append(np.zeros(1))
        symbols = self._symbols.finish()
        piece_ids = self._owners.finish()
        pieces = {name: column.finish() for name, column in self._pieces.items()}
        interval_ids, earliest_doc = self._intervals(
            symbols, piece_ids, pieces["place"]
        )
        for block in self._space.blocks(len(piece_ids)):
            piece_id = piece_ids[block]
            is_repeated = (
                earliest_doc[interval_ids[block]] < pieces["place"][piece_id]
            ) & (piece_id > 0)
            state = np.where(is_repeated, _REPEATED, pieces["salted"][piece_id] * _OPEN)
            run_starts = np.flatnonzero(run_start_mask(state))
            is_finding = state[run_starts] != _FIRST
            run_starts, ends = (
                run_starts[is_finding],
                np.append(run_starts[1:], len(state))[is_finding]
                + block.start
                + self._window
                - 1,
            )
            starts, piece_id = run_starts + block.start, piece_id[run_starts]
            contents = (
                (
                    (symbols[start:end] - 2).astype(np.uint8).tobytes()
                    if is_unresolved
                    else None
                )
                for start, end, is_unresolved in zip(
                    starts, ends, state[run_starts] == _OPEN
                )
            )
            yield pa.record_batch(
                {
                    "place": pieces["place"][piece_id],
                    "text_hash": pieces["text_hash"][piece_id],
                    "start": starts + pieces["shift"][piece_id],
                    "bytes": pa.array(contents, pa.binary()),
                    "end": ends + pieces["shift"][piece_id],
                }
            )

    def _intervals(
        self, symbols: np.ndarray, piece_ids: np.ndarray, doc_order: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array interval of each position and the earliest document of each interval."""
        interval_ids = self._space.zeros(
            len(piece_ids), np.min_scalar_type(len(piece_ids))
        )
        earliest_doc = SpillableArray(self._space, np.int64)
        running_min = MAX_DOCUMENT_ORDER
        for _, position, lcp in sort_suffixes(symbols, self._window, self._space):
            is_interval_start = lcp < self._window
            interval_ids[position] = earliest_doc.length + np.cumsum(is_interval_start)
            # Prepend the running minimum of the interval carried over from the previous block.
            documents = np.append(running_min, doc_order[piece_ids[position]])
            minima = np.minimum.reduceat(
                documents, np.flatnonzero(np.append(True, is_interval_start))
            )
            earliest_doc.append(minima[:-1])
            running_min = minima[-1]
        earliest_doc.append(np.array([running_min]))
        return interval_ids, earliest_doc.finish()
