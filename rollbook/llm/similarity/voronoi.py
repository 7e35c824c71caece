"""A similarity join on Jaccard distance, using recursive Voronoi partitioning.

A region contains home sets and replicas. It is responsible for the links from each of its home sets to its sets with
a higher id. To split a region, pivots are sampled and each home set is assigned to the Voronoi cell of its nearest
pivot. By the triangle inequality, a set within ``reach`` of it is at most ``2 * reach`` farther from that pivot than
from its own nearest one. Sets inside this window are replicated into the cell, so every link is found exactly once.
Sets far from all pivots go to a separate outlier cell, as they would otherwise be replicated to every cell.

Regions too large for one task are split by Spark, and the recursion continues inside the tasks. A large region that
pivots cannot split effectively, such as a cluster of near-duplicates, is divided into tiles that tasks compare
exactly. If only components are needed, its *core* is found first: the sets connected to one common pivot by links
within their own slice. Core sets are already connected, so no tile compares them with each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import adaptive_join
from rollbook.llm.similarity.shingles import SetIndex, to_numpy_arrays
from rollbook.scaling.joins import splittable_join
from rollbook.scaling.lookups import create_local_df
from rollbook.storage import materialize

# Maximum distance from a pivot to a home set of its cell.
VORONOI_CELL_RADIUS = 0.6
# A split must leave at most this fraction of a region's comparisons.
MAX_REMAINING_WORK_RATIO = 0.8
# A split may send each set to at most this many cells on average.
MAX_REPLICATION_FACTOR = 2.5

_EPSILON = 1e-9
_CELL_ASSIGNMENT_SCHEMA = (
    "region string, cell bigint, set_id bigint, home boolean, n_shingles bigint"
)


@dataclass(frozen=True)
class RegionLimits:
    """The maximum region size per task, the leaf size at which splitting stops, and the number of pivots per split.

    These settings affect only the cost of a join, never its result.
    """

    task_shingles: int = 2_000_000
    task_sets: int = 256
    leaf_sets: int = 8
    pivots: int = 16


def assign_cells(
    distances: np.ndarray, is_home: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home cell (-1 for replicas) and the cell membership matrix, given set-to-pivot distances.

    The last cell is for outliers: sets farther than ``VORONOI_CELL_RADIUS`` from every pivot.
    """
    min_distances = distances.min(axis=1, keepdims=True)
    in_window = (
        distances
        <= np.minimum(min_distances + 2 * reach, VORONOI_CELL_RADIUS + reach) + _EPSILON
    )
    in_outlier_cell = min_distances >= VORONOI_CELL_RADIUS - reach - _EPSILON
    home_cells = np.where(
        min_distances[:, 0] <= VORONOI_CELL_RADIUS,
        distances.argmin(axis=1),
        distances.shape[1],
    )
    return np.where(is_home, home_cells, -1), np.hstack([in_window, in_outlier_cell])


def partition_regions(
    members: DataFrame,
    similarity: Fraction,
    limits: RegionLimits,
    all_links: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Split regions of materialized ``(region, set_id, copies, n_shingles, shingles)`` rows until each fits a task.

    The first result adds ``home`` and ``side``, which identifies a set's block in a two-block tile and is otherwise 0.
    If ``all_links`` is false, no region covers the links within cores, and the second result holds replacement edges.
    """
    members = members.withColumn("home", F.lit(True))
    empty_cores = create_local_df(
        members.sparkSession, [], "region string, set_id bigint, hub bigint"
    )
    final_regions = []
    edges = empty_cores.drop("region").toDF("source", "target")
    while True:
        oversized = materialize(
            _aggregate_sizes(members, "region").where(
                (F.col("sets") > limits.task_sets)
                | (F.col("total") > limits.task_shingles) & (F.col("sets") > 2)
            )
        )
        if oversized.isEmpty():
            return (
                reduce(
                    DataFrame.unionByName,
                    final_regions,
                    members.withColumn("side", F.lit(0)),
                ),
                edges,
            )
        final_regions.append(
            adaptive_join(members, oversized, ["region"], "left_anti").withColumn(
                "side", F.lit(0)
            )
        )

        assign_slice = partial(_assign_slice_to_cells, float(1 - similarity))
        assignments = materialize(
            _map_slices(
                members, oversized, limits, assign_slice, _CELL_ASSIGNMENT_SCHEMA
            )
        )
        cells = _aggregate_sizes(assignments, "region", "cell").where(
            "homes > 0 AND sets > 1"
        )
        split_stats = cells.groupBy("region").agg(
            F.sum(_estimated_cost()).alias("work_left"), F.sum("sets").alias("copies")
        )
        is_ineffective = (
            F.col("work_left") > MAX_REMAINING_WORK_RATIO * _estimated_cost()
        ) | (F.col("copies") > MAX_REPLICATION_FACTOR * F.col("sets"))
        unsplittable = materialize(
            oversized.join(split_stats, "region").where(is_ineffective)
        )
        cores = (
            empty_cores
            if all_links or unsplittable.isEmpty()
            else _find_core_sets(members, unsplittable, similarity, limits)
        )
        final_regions.append(_build_tiles(members, unsplittable, cores, limits))
        edges = edges.union(cores.select("set_id", "hub"))

        if (
            new_regions := materialize(cells.join(unsplittable, "region", "left_anti"))
        ).isEmpty():
            return reduce(DataFrame.unionByName, final_regions), edges
        accepted_assignments = adaptive_join(
            assignments, new_regions, ["region", "cell"], "left_semi"
        )
        reassigned = members.drop("home").join(
            accepted_assignments.drop("n_shingles"), ["region", "set_id"]
        )
        members = materialize(
            reassigned.withColumn("region", F.concat_ws("/", "region", "cell")).drop(
                "cell"
            )
        )


def links_in(
    region: pa.Table, similarity: Fraction, limits: RegionLimits
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(row index, linked row indices, similarities)`` for the links that a region is responsible for."""
    sets = to_numpy_arrays(region["shingles"])
    ids, sides, is_home = (
        region[name].to_numpy() for name in ("set_id", "side", "home")
    )
    rng = np.random.default_rng(0)
    reach = float(1 - similarity)
    pending = [(np.arange(len(sets)), is_home)]
    while pending:
        rows, is_home = pending.pop()
        index = SetIndex([sets[row] for row in rows])
        if len(rows) > limits.leaf_sets and is_home.any():
            pivots = rng.permutation(np.flatnonzero(is_home))[: limits.pivots]
            home_cells, membership = assign_cells(
                _compute_pivot_distances(index, pivots, reach), is_home, reach
            )
            cells = [
                (rows[membership[:, cell]], home_cells[membership[:, cell]] == cell)
                for cell in np.unique(home_cells[is_home])
            ]
            remaining_work = sum(
                len(cell) * home_mask.sum() for cell, home_mask in cells
            )
            num_assignments = sum(len(cell) for cell, _ in cells)
            if remaining_work <= MAX_REMAINING_WORK_RATIO * len(
                rows
            ) * is_home.sum() and num_assignments <= MAX_REPLICATION_FACTOR * len(rows):
                pending += cells
                continue
        for position in np.flatnonzero(is_home):
            row, (intersection, union) = rows[position], index.compare(position)
            is_linked = (
                similarity.denominator * intersection >= similarity.numerator * union
            )
            is_linked &= (ids[rows] > ids[row]) & (
                (sides[rows] != sides[row]) | (sides[row] == 0)
            )
            if is_linked.any():
                yield row, rows[is_linked], intersection[is_linked] / union[is_linked]


def _compute_pivot_distances(
    index: SetIndex, candidate_pivots: Sequence[int], reach: float
) -> np.ndarray:
    """Return a distance column per pivot. Pivots in an earlier one's window are skipped, as they'd share all sets."""
    columns: list[np.ndarray] = []
    for pivot in candidate_pivots:
        if all(column[pivot] > 2 * reach for column in columns):
            columns.append(index.distances(pivot))
    return np.column_stack(columns)


def _aggregate_sizes(members: DataFrame, *keys: str) -> DataFrame:
    return members.groupBy(*keys).agg(
        F.count("*").alias("sets"),
        F.count_if("home").alias("homes"),
        F.sum("n_shingles").alias("total"),
    )


def _estimated_cost() -> Column:
    return F.col("homes").cast("double") * F.col("sets")


def _hash_bucket(num_buckets: Column | int, salt: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "region", "set_id"), F.lit(num_buckets))


def _map_slices(
    members: DataFrame,
    regions: DataFrame,
    limits: RegionLimits,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each slice of the given regions, together with all pivots of that slice's region."""
    num_slices = F.ceil(
        F.greatest(
            F.col("total") / limits.task_shingles, F.col("sets") / limits.task_sets
        )
    )
    region_members = adaptive_join(
        members, regions.select("region", num_slices.alias("slices")), ["region"]
    )
    pivots = (
        region_members.where("home")
        .groupBy(
            "region", "slices", _hash_bucket(limits.pivots, "pivot").alias("pivot")
        )
        .agg(
            F.min_by(
                F.struct("set_id", "shingles"),
                F.struct(F.xxhash64("region", "set_id"), "set_id"),
            ).alias("own")
        )
        .select(
            "region",
            F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
            "pivot",
            "own.*",
        )
    )
    sliced = region_members.select(
        "region",
        _hash_bucket(F.col("slices"), "slice").alias("slice"),
        "set_id",
        "home",
        "shingles",
    )
    return (
        sliced.groupBy("region", "slice")
        .cogroup(pivots.toDF(*pivots.columns).groupBy("region", "slice"))
        .applyInArrow(func, schema)
    )


def _assign_slice_to_cells(
    reach: float, members: pa.Table, pivots: pa.Table
) -> pa.Table:
    index = SetIndex(
        to_numpy_arrays(pivots.sort_by("pivot")["shingles"])
        + to_numpy_arrays(members["shingles"])
    )
    distances = _compute_pivot_distances(index, range(len(pivots)), reach)[
        len(pivots) :
    ]
    home_cells, membership = assign_cells(distances, members["home"].to_numpy(), reach)
    rows, cells = np.nonzero(membership)
    return pa.table(
        {
            "region": members["region"].take(rows),
            "cell": cells,
            "set_id": members["set_id"].take(rows),
            "home": home_cells[rows] == cells,
            "n_shingles": index.sizes[len(pivots) + rows],
        }
    )


def _find_core_sets(
    members: DataFrame, regions: DataFrame, similarity: Fraction, limits: RegionLimits
) -> DataFrame:
    """Return ``(region, set_id, hub)`` for the sets assigned to the most common hub pivot of their region."""
    link_slice = partial(_link_slice_to_pivots, similarity)
    hub_assignments = materialize(
        _map_slices(
            members,
            regions,
            limits,
            link_slice,
            "region string, set_id bigint, hub bigint",
        )
    )
    top_hubs = hub_assignments.groupBy("region").agg(
        F.mode("hub", deterministic=True).alias("hub")
    )
    return materialize(splittable_join(hub_assignments, top_hubs, ["region", "hub"]))


def _link_slice_to_pivots(
    similarity: Fraction, members: pa.Table, pivots: pa.Table
) -> pa.Table:
    """Assign each set the first pivot reachable through links within the slice, omitting sets that reach none."""
    pivots = pivots.sort_by("pivot")
    index = SetIndex(
        to_numpy_arrays(pivots["shingles"]) + to_numpy_arrays(members["shingles"])
    )
    hubs = np.full(len(index.sizes), -1)
    for pivot in range(len(pivots)):
        stack = [pivot] if hubs[pivot] < 0 else []
        while stack and hubs.min() < 0:
            intersection, union = index.compare(stack.pop())
            neighbors = np.flatnonzero(
                (hubs < 0)
                & (
                    similarity.denominator * intersection
                    >= similarity.numerator * union
                )
            )
            hubs[neighbors] = pivot
            stack += neighbors.tolist()
    rows = np.flatnonzero(hubs[len(pivots) :] >= 0)
    connected_sets = members.select(["region", "set_id"]).take(rows)
    return connected_sets.append_column(
        "hub", pivots["set_id"].take(hubs[len(pivots) + rows])
    )


def _build_tiles(
    members: DataFrame, regions: DataFrame, cores: DataFrame, limits: RegionLimits
) -> DataFrame:
    """Split regions into blocks and build a tile for each block and block pair, skipping tiles of only core sets.

    Smaller blocks increase replication, so they are only as small as needed to fit in memory or to give each CPU core
    a few tiles. The shuffle partition count is ignored, as it grows with the corpus and would inflate replication.
    """
    region_members = adaptive_join(
        adaptive_join(members, regions, ["region"], "left_semi"),
        cores,
        ["region", "set_id"],
        "left",
    )
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    target_blocks = F.lit(math.ceil(math.sqrt(4 * parallelism)))
    is_outer = F.isnull("hub")

    def count_blocks(condition: Column) -> Column:
        blocks_for_parallelism = F.least(
            4 * F.count_if(condition) / limits.task_sets, target_blocks
        )
        return F.ceil(
            F.greatest(
                2
                * F.sum(F.when(condition, F.col("n_shingles")))
                / limits.task_shingles,
                blocks_for_parallelism,
            )
        )

    block_counts = region_members.groupBy("region").agg(
        count_blocks(is_outer).alias("outer"), count_blocks(~is_outer).alias("inner")
    )
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    other_block = F.col("other")
    own_block = F.when(is_outer, _hash_bucket(num_outer, "block")).otherwise(
        num_outer + _hash_bucket(num_inner, "block")
    )
    return (
        adaptive_join(
            region_members, materialize(block_counts.where(num_outer > 0)), ["region"]
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), num_outer + F.when(is_outer, num_inner).otherwise(0) - 1
                )
            ),
        )
        .withColumns(
            {
                "region": F.concat_ws(
                    "#",
                    "region",
                    F.least(own_block, other_block),
                    F.greatest(own_block, other_block),
                ),
                "side": F.sign(own_block - other_block).cast("int"),
            }
        )
        .drop("hub", "outer", "inner", "other")
    )
