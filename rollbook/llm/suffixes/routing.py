"""Route identical byte windows to the same partition, so that each suffix array covers only a shard of the corpus.

A window's *anchor* is its minimizer: the minimum hash of its fixed-length substrings. Identical windows have the same
anchor, and about a dozen adjacent windows share one. Each anchor that occurs in multiple chunks is assigned one of
them as its *home* chunk, which determines the route (partition key) of all its windows. A duplicated passage is thus
shuffled as one piece, and windows whose anchor occurs in no other chunk are dropped. Hashes only affect routing:
collisions cause extra sorting, but never a missed repeat.

Anchor counts are pre-aggregated per block of text, so even an anchor that occurs in every document costs one entry
per block. A hot anchor, one in more than ``salt_threshold`` chunks, is spread over several routes, and the pieces on
those routes are flagged as ``salted``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    get_binary_buffers,
    sliding_uint64_view,
    mixed,
    run_start_mask,
)
from rollbook.llm.batches import map_groups
from rollbook.scaling.joins import get_shuffle_partitions

# A byte slice of a document, with its start offset in that document.
CHUNK_SCHEMA = "place bigint, text_hash bigint, start bigint, bytes binary"
ANCHORS_PER_BLOCK = 400_000

# Use fewer sort tasks than blocks: only part of the text reaches the sort, and small shards cost more per byte.
_BLOCKS_PER_SORTER = 3
_PACKED_ENTRIES_SCHEMA = (
    "block int, bucket int, anchors array<int>, homes array<int>, holders array<int>"
)
_LOW_32_BITS_MASK = 2**32 - 1


def route_chunks(
    chunks_df: DataFrame,
    num_windows: int,
    window_bytes: int,
    anchor_bytes: int,
    salt_threshold: int,
) -> DataFrame:
    """Return the pieces of each chunk that may occur in another chunk, with their ``route`` and ``salted`` flag.

    Every chunk must contain at least one window. ``num_windows`` is the approximate total and is only used to size
    tasks. Identical windows share a route unless it is salted. Each route's pieces are contiguous in one partition.
    """
    estimated_anchors = 2 * num_windows / (window_bytes - anchor_bytes + 2)
    num_blocks = max(
        math.ceil(estimated_anchors / ANCHORS_PER_BLOCK),
        get_shuffle_partitions(chunks_df),
    )
    counter = _AnchorCounter(window_bytes, anchor_bytes, salt_threshold, num_blocks)
    blocks_df = (
        chunks_df.withColumn(
            "mark", F.xxhash64("place", "text_hash", "start", F.lit(salt_threshold))
        )
        .withColumn("block", F.pmod(F.xxhash64("mark"), F.lit(num_blocks)).cast("int"))
        .repartitionById(num_blocks, "block")
    )
    counts_df = map_groups(
        blocks_df, "block", counter.count, _PACKED_ENTRIES_SCHEMA
    ).repartitionById(num_blocks, "bucket")
    shared_df = map_groups(
        counts_df, "bucket", counter.tally, _PACKED_ENTRIES_SCHEMA
    ).repartitionById(num_blocks, "block")
    cogrouped = blocks_df.groupBy("block").cogroup(shared_df.groupBy("block"))
    pieces_df = cogrouped.applyInArrow(
        lambda block, shared: counter.cut(block, shared),
        f"{CHUNK_SCHEMA}, route bigint, salted boolean",
    )
    num_sort_partitions = max(
        num_blocks // _BLOCKS_PER_SORTER, get_shuffle_partitions(chunks_df)
    )
    return pieces_df.repartition(num_sort_partitions, "route").sortWithinPartitions(
        "route"
    )


class _AnchorRuns(NamedTuple):
    """Runs of adjacent windows with the same anchor. The upper 32 bits of ``key`` are its aggregation bucket."""

    stretch: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


@dataclass(frozen=True)
class _AnchorCounter:
    window_bytes: int
    anchor_bytes: int
    crowd: int
    buckets: int

    def count(self, block: pa.Table) -> pa.Table:
        """Return each anchor in a block with its chunk count and candidate home, packed into one row per bucket."""
        runs = self._runs(block)
        order = np.argsort(runs.key)
        is_first = run_start_mask(runs.key[order])
        chunk_idx = runs.stretch[order]
        keys = runs.key[order][is_first]
        anchor_idx = np.cumsum(is_first) - 1
        anchor_chunk_pairs = np.sort(anchor_idx << 32 | chunk_idx)
        chunk_counts = np.bincount(
            anchor_chunk_pairs[run_start_mask(anchor_chunk_pairs)] >> 32
        )
        homes = np.minimum.reduceat(
            block["mark"].to_numpy().astype(np.int32)[chunk_idx],
            np.flatnonzero(is_first),
        )
        return _pack_entries(
            np.full(len(keys), block["block"][0].as_py()),
            keys >> 32,
            keys,
            homes,
            chunk_counts,
        )

    def tally(self, bucket: pa.Table) -> pa.Table:
        """Return the entries of anchors that occur in multiple chunks, with their corpus-wide count and home."""
        blocks, buckets, anchors, homes, chunk_counts = _unpack_entries(bucket)
        encoded = pa.array(anchors).dictionary_encode()
        anchor_idx = encoded.indices.to_numpy()
        min_homes = np.full(len(encoded.dictionary), np.iinfo(np.int32).max, np.int32)
        np.minimum.at(min_homes, anchor_idx, homes)
        chunk_counts = np.minimum(
            np.bincount(anchor_idx, chunk_counts), np.iinfo(np.int32).max
        )[anchor_idx]
        shared = np.flatnonzero(chunk_counts > 1)
        return _pack_entries(
            blocks[shared],
            buckets[shared],
            anchors[shared],
            min_homes[anchor_idx[shared]],
            chunk_counts[shared],
        )

    def cut(self, block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Extract a block's windows with shared anchors, merging adjacent windows on the same route into one piece."""
        _, buckets, anchors, homes, chunk_counts = _unpack_entries(shared_anchors)
        runs = self._runs(block)
        entry_idx = (
            pc.index_in(runs.key, pa.array(buckets << 32 | anchors.view(np.uint32)))
            .fill_null(-1)
            .to_numpy()
        )
        matched_runs = np.flatnonzero(entry_idx >= 0)
        entry_idx = entry_idx[matched_runs]
        chunk_idx = runs.stretch[matched_runs]
        # Round up to a power of two, so that adjacent anchors with slightly different counts still get the same salt.
        num_salts = 1 << np.frexp(
            (chunk_counts[entry_idx].astype(np.int64) - 1) // self.crowd
        )[1].astype(np.int64)
        salt = num_salts + (block["mark"].to_numpy()[chunk_idx] >> 32) % num_salts
        routes = homes[entry_idx].astype(np.int64) << 32 | salt

        is_piece_start = (
            run_start_mask(routes)
            | run_start_mask(chunk_idx)
            | run_start_mask(matched_runs - np.arange(len(entry_idx)))
        )
        first_idx = np.flatnonzero(is_piece_start)
        last_idx = np.flatnonzero(np.roll(is_piece_start, -1))
        starts = runs.start[matched_runs[first_idx]]
        ends = runs.end[matched_runs[last_idx]] + self.window_bytes - 1
        data, offsets = get_binary_buffers(block["bytes"])
        source_chunks = block.select(["place", "text_hash", "start"]).take(
            chunk_idx[first_idx]
        )
        contents = (
            data[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        return pa.table(
            {
                "place": source_chunks["place"],
                "text_hash": source_chunks["text_hash"],
                "start": source_chunks["start"].to_numpy()
                + starts
                - offsets[chunk_idx[first_idx]],
                "bytes": pa.array(contents, pa.binary()),
                "route": routes[first_idx],
                "salted": num_salts[first_idx] > 1,
            }
        )

    def _runs(self, block: pa.Table) -> _AnchorRuns:
        """Return a block's anchor runs as offsets into its concatenated bytes, hashing in CPU cache-sized slices."""
        data, offsets = get_binary_buffers(block["bytes"])
        slice_bounds = [
            *np.flatnonzero(run_start_mask(offsets[:-1] >> 15)),
            len(offsets) - 1,
        ]
        starts, anchors = [], []
        for first, last in zip(slice_bounds, slice_bounds[1:]):
            slice_anchors = window_anchors(
                data[offsets[first] : offsets[last]],
                self.window_bytes,
                self.anchor_bytes,
            )
            is_run_start = run_start_mask(slice_anchors)
            is_run_start[offsets[first:last] - offsets[first]] = True
            starts.append(np.flatnonzero(is_run_start) + offsets[first])
            anchors.append(slice_anchors[starts[-1] - offsets[first]])
        start = np.concatenate(starts)
        anchor = mixed(np.concatenate(anchors)).view(np.int64)
        chunk_idx = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets))
        )
        end = np.minimum(
            np.append(start[1:], len(data)),
            offsets[chunk_idx + 1] - self.window_bytes + 1,
        )
        key = (anchor >> 32) % self.buckets << 32 | anchor & _LOW_32_BITS_MASK
        in_bounds = start < end
        return _AnchorRuns(
            chunk_idx[in_bounds], start[in_bounds], end[in_bounds], key[in_bounds]
        )


def window_anchors(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return the anchor of each window in ``data``: the minimum hash of its substrings of length ``anchor_bytes``."""
    hashes, width = (
        (sliding_uint64_view(data)[:-7], 8)
        if anchor_bytes >= 8
        else (data.astype(np.uint64), 1)
    )
    while step := min(width, anchor_bytes - width):
        hashes = mixed(hashes[:-step]) + hashes[step:]
        width = width + step
    hashes, num_substrings = mixed(hashes), 1
    while step := min(num_substrings, window_bytes - anchor_bytes + 1 - num_substrings):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_substrings = num_substrings + step
    return hashes


def _pack_entries(
    blocks: np.ndarray, buckets: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    """Pack each run of entries with the same block and bucket into one row, which is much cheaper to shuffle."""
    run_starts = np.flatnonzero(run_start_mask(blocks) | run_start_mask(buckets))
    offsets = pa.array(np.append(run_starts, len(blocks)), pa.int32())
    list_columns = [
        pa.ListArray.from_arrays(offsets, column.astype(np.int32)) for column in columns
    ]
    key_columns = [column[run_starts].astype(np.int32) for column in (blocks, buckets)]
    return pa.table(
        [*key_columns, *list_columns],
        ["block", "bucket", "anchors", "homes", "holders"],
    )


def _unpack_entries(packed: pa.Table) -> list[np.ndarray]:
    lengths = pc.list_value_length(packed["anchors"]).to_numpy()
    key_columns = [
        np.repeat(packed[name].to_numpy().astype(np.int64), lengths)
        for name in ("block", "bucket")
    ]
    return [
        *key_columns,
        *(
            pc.list_flatten(packed[name]).to_numpy()
            for name in ("anchors", "homes", "holders")
        ),
    ]
