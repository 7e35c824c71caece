"""Partition shingle sets into candidate components ("islands") such that no match spans two components.

Unrelated documents are all at a distance of nearly 1 from each other, so pivots cannot separate them. Two exact
filters are applied first. A set cannot have a match if too many of its shingles occur in no other set. And two
matching sets must share one of their rarest shingles (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
Neither step generates document pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.batches import map_groups, values_of
from rollbook.llm.similarity.shingles import (
    hash_shingle_set,
    find_run_starts,
    compute_shingle_set,
)
from rollbook.scaling.components import connected_components
from rollbook.scaling.joins import splittable_join
from rollbook.storage import materialize

SHINGLES_IN_MEMORY = 2_000_000

_MIN_BUCKETS = 8
_MULTIPLE_OWNERS = 0
_FULL_SAMPLE_FRACTION = Fraction(1)
_MIN_SAMPLE_FRACTION = Fraction(1, 20)
_SCREENING_MARGIN = Fraction(3, 2)
_MIN_SAMPLING_SHINGLE_WIDTH = 5


def owner_key(digest: bytes) -> int:
    """Derive a nonzero 64-bit key from a set's digest. Sets with colliding keys are never filtered out."""
    return int.from_bytes(digest[:8], signed=True) | 1


def get_screening_fraction(width: int, similarity: Fraction) -> Fraction:
    """Return a sample fraction that rules out most unrelated texts. Short shingles recur by chance, so all are used."""
    return (
        min(
            _SCREENING_MARGIN * (1 - similarity) + _MIN_SAMPLE_FRACTION,
            _FULL_SAMPLE_FRACTION,
        )
        if width >= _MIN_SAMPLING_SHINGLE_WIDTH
        else _FULL_SAMPLE_FRACTION
    )


def filter_candidate_sets(
    texts: DataFrame,
    sets: DataFrame,
    width: int,
    similarity: Fraction,
    share: Fraction = _FULL_SAMPLE_FRACTION,
) -> DataFrame:
    """Return the rows of ``sets`` that share enough shingles with the union of all other sets in ``texts``.

    Exclusive shingles are counted in a fraction ``share`` of the hash space and compared with the limit for the
    whole set. A smaller fraction therefore keeps more sets, but never drops one that has a match.
    """
    sampled_shingle_count = (sets.agg(F.sum("n_shingles")).first()[0] or 0) * share
    buckets = max(_MIN_BUCKETS, -(-sampled_shingle_count // SHINGLES_IN_MEMORY))
    packed_shingles = texts.select("text").mapInArrow(
        partial(_partition_shingles, width, buckets, share),
        "bucket int, owners binary, lengths binary, shingles binary",
    )

    def count_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _shard_counts(*_count_exclusive_shingles(batches), buckets)

    # Partition by id: with hash partitioning, collisions would enlarge the largest task as the bucket count grows.
    by_bucket = packed_shingles.repartitionById(buckets, "bucket").groupBy("bucket")
    partial_counts = by_bucket.applyInArrow(
        count_bucket, "shard int, owners array<bigint>, counts array<int>"
    )
    exclusive_counts = map_groups(
        partial_counts.repartitionById(buckets, "shard"),
        "shard",
        _sum_counts,
        "owner bigint, private bigint",
    )
    pruned_sets = (
        exclusive_counts.unionByName(
            sets.select("owner", "n_shingles"), allowMissingColumns=True
        )
        .groupBy("owner")
        .agg(F.sum("private"), F.max("n_shingles"), F.count("n_shingles"))
        .toDF("owner", "private", "n_shingles", "sets")
        .where(
            (F.col("sets") == 1)
            & (F.col("private") > _max_unshared_shingles(similarity))
        )
    )
    return sets.join(pruned_sets, "owner", "left_anti")


def find_candidate_components(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return ``(set_id, island)`` for the ``(set_id, shingles)`` rows that may have a match.

    Shingles are ordered by the number of sets that contain them. Those that occur in exactly the same sets have the
    same signature (``circle``) and are collapsed, which leaves a few edges per set instead of one per shingle.
    """
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    signature = F.bit_xor(F.xxhash64("set_id"))
    frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), signature.alias("circle")
    )
    set_window = Window.partitionBy("set_id")
    preceding_window = set_window.orderBy("holders", "circle").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefixes = materialize(
        splittable_join(postings, frequencies, ["shingle"])
        .groupBy("set_id", "holders", "circle")
        .count()
        .withColumns(
            {
                "n_shingles": F.sum("count").over(set_window),
                "rarer": F.sum("count").over(preceding_window),
            }
        )
        .where(
            (F.col("holders") > 1)
            & (F.coalesce("rarer", F.lit(0)) <= _max_unshared_shingles(similarity))
        )
        .select(
            "set_id", "circle", F.min("circle").over(set_window).alias("first_circle")
        )
    )
    components = connected_components(
        prefixes.selectExpr("circle AS source", "first_circle AS target").distinct()
    )
    min_signatures = prefixes.where("circle = first_circle").select("set_id", "circle")
    return splittable_join(
        min_signatures, components.toDF("circle", "island"), ["circle"]
    ).select("set_id", "island")


def _max_unshared_shingles(similarity: Fraction) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a matching set."""
    return F.expr(
        f"n_shingles * {similarity.denominator - similarity.numerator} div {similarity.denominator}"
    )


def _partition_shingles(
    width: int, buckets: int, share: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = {}
    buffered_count = 0
    low_byte_limit = int(256 * share)
    for batch in batches:
        for text in values_of(batch["text"]):
            shingles = compute_shingle_set(text, width)
            sampled = (
                shingles.compress(shingles.astype(np.uint8) < low_byte_limit)
                if low_byte_limit < 256
                else shingles
            )
            if (
                len(sampled)
                and buffer.setdefault(owner_key(hash_shingle_set(shingles)), sampled)
                is sampled
            ):
                buffered_count += len(sampled)
            # Packing uses about twice as much memory per shingle as counting.
            if 2 * buffered_count >= SHINGLES_IN_MEMORY:
                yield _pack_buckets(buffer, buckets)
                buffer, buffered_count = {}, 0
    if buffer:
        yield _pack_buckets(buffer, buckets)


def _pack_buckets(
    shingles_by_owner: dict[int, np.ndarray], buckets: int
) -> pa.RecordBatch:
    """Pack shingles into one row per bucket, truncated to 4 bytes each. Collisions only count as shared shingles."""
    shingles = np.concatenate(list(shingles_by_owner.values()))
    bucket_ids = ((shingles >> 32) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    owners = np.repeat(
        np.fromiter(shingles_by_owner, np.int64),
        [len(shingle_set) for shingle_set in shingles_by_owner.values()],
    )[order]
    shingles = shingles.astype(np.uint32)[order]
    bucket_ids = bucket_ids[order]
    bucket_starts = find_run_starts(bucket_ids)
    run_starts = find_run_starts(bucket_ids, owners)
    first_runs = np.searchsorted(run_starts, bucket_starts)
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts].astype(np.int32),
            "owners": _split_into_binary_array(owners[run_starts], first_runs),
            "lengths": _split_into_binary_array(
                np.diff(run_starts, append=len(owners)).astype(np.uint32), first_runs
            ),
            "shingles": _split_into_binary_array(shingles, bucket_starts),
        }
    )


def _split_into_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at ``starts`` without per-slice Python objects, as buckets can outnumber a task's shingles."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _concat_binary_to_numpy(parts: pa.Array, dtype: type) -> np.ndarray:
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(parts)], parts), pa.scalar(b"", parts.type)
    )
    return np.frombuffer(joined[0].as_buffer(), dtype)


def _count_exclusive_shingles(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Count each set's exclusive shingles in a bucket. Duplicates are merged incrementally, in any input order."""
    shingles, owners, unmerged_count = [], [], 0
    for batch in batches:
        shingles.append(_concat_binary_to_numpy(batch["shingles"], np.uint32))
        owners.append(
            _concat_binary_to_numpy(batch["owners"], np.int64).repeat(
                _concat_binary_to_numpy(batch["lengths"], np.uint32)
            )
        )
        if (
            unmerged_count := unmerged_count + len(shingles[-1])
        ) > 1.5 * SHINGLES_IN_MEMORY:
            shingles, owners = (
                [merged] for merged in _find_exclusive_owners(shingles, owners)
            )
            unmerged_count = 0
    exclusive_owners = _find_exclusive_owners(shingles, owners)[1]
    return np.unique(
        exclusive_owners[exclusive_owners != _MULTIPLE_OWNERS], return_counts=True
    )


def _shard_counts(
    owners: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Group a bucket's counts into one row per owner shard. A shard gets no more counts than its sets have shingles."""
    shard_ids = ((owners >> 32) % num_shards).astype(np.int32)
    order = np.argsort(shard_ids)
    starts = find_run_starts(shard_ids[order])
    offsets = np.append(starts, len(order))
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values[order])
        for values in (owners, counts.astype(np.int32))
    )
    return pa.record_batch(
        [shard_ids[order][starts], *list_arrays], ["shard", "owners", "counts"]
    )


def _sum_counts(tallies: pa.Table) -> pa.Table:
    counts = pa.table(
        {
            name: tallies[name].combine_chunks().flatten()
            for name in ("owners", "counts")
        }
    )
    totals = counts.group_by("owners", use_threads=False).aggregate([("counts", "sum")])
    return pa.table({"owner": totals["owners"], "private": totals["counts_sum"]})


def _find_exclusive_owners(
    shingle_parts: list[np.ndarray], owner_parts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    shingles = np.concatenate(shingle_parts)
    order = np.argsort(shingles)
    shingles = shingles[order]
    owners = np.concatenate(owner_parts)[order]
    starts = find_run_starts(shingles)
    exclusive_owners = np.minimum.reduceat(owners, starts)
    exclusive_owners[exclusive_owners != np.maximum.reduceat(owners, starts)] = (
        _MULTIPLE_OWNERS
    )
    return shingles[starts], exclusive_owners
