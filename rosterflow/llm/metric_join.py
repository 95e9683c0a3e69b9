"""An exact, recursive similarity join in the metric space of Jaccard distance.

A *region* is a set of documents with pairs still to be compared: either all pairs, or those between
its left and right sides. Each step compares every member with a few *pivots*, which resolves all
pairs involving a pivot. Every other member is assigned to a pivot's Voronoi cell, and is replicated
to the *window* bordering another cell only if the triangle inequality allows a match there. Cells and
windows become the next regions, and every pair ends up in exactly one (see Jacox and Samet,
"Metric space similarity joins", TODS 2008).

A region that fits in one task is processed to completion there. A larger one runs a single step
across many tasks, each with a shard of the members and all pivots. Tasks never emit pairs, only
link counts and one edge per member.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm import arrays
from rosterflow.operators.skew import join_small, disable_broadcast
from rosterflow.scratch import materialize

_BOTH, _LEFT, _RIGHT = 0, 1, 2

# Fixed overhead per member, measured in set elements. This also caps the members per task.
_MEMBER_LOAD = 256

_STEP_SCHEMA = (
    "doc_id LONG, links LONG, peer LONG, children ARRAY<LONG>, sides ARRAY<LONG>, "
    "region STRING, root LONG, load LONG, known LONG"
)


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join.

    ``threshold`` is the minimum similarity for a link, and the only setting that affects the
    connected components. If ``count_links`` is false, regions that are already connected are
    skipped. A dense cluster of any size then takes linear time, but link counts are incomplete.
    ``task_load`` is the number of elements a task holds at once. Each step uses ``pivots`` pivots,
    unless the region or its smaller side has at most ``last_step`` members, in which case all of
    those members are pivots.
    """

    threshold: Fraction = Fraction(4, 5)
    count_links: bool = True
    task_load: int = 1_000_000
    pivots: int = 6
    last_step: int = 96


def join_regions(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Run the similarity join over all pairs of ``members`` whose ``regions`` overlap.

    Each input row has a ``doc_id``, distinct ``elements``, their count in ``size``, a weight in
    ``copies``, and sorted ``regions``. The output has zero or more rows per member. Their ``links``
    sum to the total weight of its matches, and the ``doc_id`` to ``peer`` edges form the same
    connected components as the full set of links.
    """
    # A pair belongs to its first common region. Members with equal ``known`` need no comparison.
    assignments = members.selectExpr(
        "doc_id",
        f"size + {_MEMBER_LOAD} AS load",
        "regions[0] AS first",
        "explode(regions) AS root",
    ).selectExpr(
        "doc_id",
        "load",
        "root",
        "string(root) AS region",
        f"{_BOTH}L AS side",
        "nullif(first, root) AS known",
    )
    results = []
    while not results or not assignments.isEmpty():
        step_output = materialize(
            _assign_shards(assignments, settings)
            .join(disable_broadcast(members), "doc_id")
            .withColumn(
                "earlier", F.filter("regions", lambda region: region < F.col("root"))
            )
            .withColumn("task", F.xxhash64("region", "share"))
            .repartition("task")
            .sortWithinPartitions(
                "task", "region", "share", F.desc("is_pivot"), "doc_id"
            )
            .mapInArrow(partial(_run_join_steps, settings=settings), _STEP_SCHEMA)
        )
        results.append(step_output.select("doc_id", "links", "peer"))
        assignments = step_output.selectExpr(
            "*", "inline(arrays_zip(children, sides)) AS (child, side)"
        ).selectExpr(
            "doc_id",
            "load",
            "root",
            "concat(region, '/', child) AS region",
            "side",
            f"{'known' if settings.count_links else 'peer'} AS known",
        )
    return reduce(DataFrame.union, results)


def _assign_shards(assignments: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each member of an unresolved region to a shard (``share``), replicating pivots to every shard."""
    has_pairs = F.expr(
        f"count(*) > 1 AND (max(side) = {_BOTH} OR min(side) < max(side))"
    )
    is_resolved = F.expr("count(known) = count(*) AND min(known) = max(known)")
    open_regions = materialize(
        assignments.groupBy("region")
        .agg(
            F.ceil(F.sum("load") / settings.task_load).alias("shares"),
            (has_pairs & ~is_resolved).alias("is_open"),
        )
        .where("is_open")
        .drop("is_open")
    )
    members = join_small(assignments, open_regions, ["region"], "inner")
    row_hash = F.xxhash64("region", "doc_id")
    pivots = (
        members.where("shares > 1")
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("region").orderBy(row_hash, "doc_id")
            ),
        )
        .where(F.col("rank") <= settings.pivots)
        .drop("rank")
    )
    non_pivots = members.join(pivots, ["region", "doc_id"], "left_anti")
    return non_pivots.withColumns(
        {"share": F.pmod(row_hash, F.col("shares")), "is_pivot": F.lit(False)}
    ).unionByName(
        pivots.selectExpr(
            "*", "explode(sequence(0L, shares - 1)) AS share", "true AS is_pivot"
        )
    )


def _run_join_steps(
    batches: Iterator[pa.RecordBatch], settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "task", 500):
        column_names = ("doc_id", "copies", "side", "share", "is_pivot")
        doc_ids, copies, sides, shard_ids, is_pivot = (
            batch[name].to_numpy(False) for name in column_names
        )
        shard_bounds = arrays.run_offsets(
            batch["region"].dictionary_encode().indices.to_numpy(), shard_ids
        ).tolist()
        links = []
        peers = []
        assignments = [np.empty((3, 0), np.int64)]
        for shard in map(slice, shard_bounds[:-1], shard_bounds[1:]):
            region = Region(
                batch["elements"][shard],
                batch["earlier"][shard],
                copies[shard],
                settings,
            )
            if n_pivots := is_pivot[shard].sum():
                distances = region.compare(
                    region.everyone, sides[shard], n_pivots, shard_ids[shard.start] == 0
                )
                rows, children, child_sides = region.deal(
                    distances, sides[shard][n_pivots:]
                )
                assignments.append(
                    np.stack([shard.start + n_pivots + rows, children, child_sides])
                )
            else:
                region.join(sides[shard])
            links.append(region.links)
            peers.append(doc_ids[shard][region.labels])
        rows, children, child_sides = np.concatenate(assignments, axis=1)
        bounds = np.searchsorted(rows, np.arange(len(batch) + 1))
        results = {
            "doc_id": doc_ids,
            "links": np.concatenate(links),
            "peer": np.concatenate(peers),
            "children": arrays.to_list_array(children, bounds),
            "sides": arrays.to_list_array(child_sides, bounds),
        }
        yield pa.record_batch(
            results
            | {name: batch[name] for name in ("region", "root", "load", "known")}
        )


class Region:
    """Task-local join state: a region's members and their accumulated ``links`` and component ``labels``."""

    def __init__(
        self,
        elements: pa.Array,
        earlier: pa.Array,
        copies: np.ndarray,
        settings: JoinSettings,
    ):
        self._sizes = elements.value_lengths().to_numpy().astype(np.int64)
        self._elements = _build_shared_bitsets(elements)
        self._earlier = _build_shared_bitsets(earlier)
        self._copies, self._settings = copies, settings
        self.everyone = np.arange(len(copies))
        self.labels = self.everyone.copy()
        self.links = np.zeros_like(self.everyone)
        self.comparisons = 0

    def join(self, sides: np.ndarray) -> None:
        """Compare and partition the members until every pair is resolved."""
        pending = [(self.everyone, sides)]
        while pending:
            rows, sides = pending.pop()
            if self._is_settled(rows, sides):
                continue
            is_smaller_side = sides == min(
                set(sides.tolist()), key=lambda side: (sides == side).sum()
            )
            if is_smaller_side.sum() <= self._settings.last_step:
                order = np.argsort(~is_smaller_side)
                self.compare(rows[order], sides[order], is_smaller_side.sum())
                continue
            order = np.random.default_rng(len(rows)).permutation(len(rows))
            n_pivots = min(self._settings.pivots, len(rows))
            distances = self.compare(rows[order], sides[order], n_pivots)
            indices, children, child_sides = self.deal(
                distances, sides[order[n_pivots:]]
            )
            child_rows = rows[order[n_pivots:]][indices]
            pending += [
                (child_rows[children == child], child_sides[children == child])
                for child in np.unique(children)
            ]

    def compare(
        self,
        rows: np.ndarray,
        sides: np.ndarray,
        pivots: int,
        count_pivot_pairs: bool = True,
    ) -> np.ndarray:
        """Record the links of the first ``pivots`` rows, and return the other rows' distances to them."""
        threshold = self._settings.threshold
        sizes = self._sizes[rows]
        copies = self._copies[rows]
        overlaps = _count_overlaps(self._elements[rows], pivots)
        union_sizes = sizes[:pivots, None] + sizes - overlaps
        is_link = np.triu(
            overlaps * threshold.denominator >= union_sizes * threshold.numerator, 1
        )
        self.comparisons += overlaps.size
        for pivot in np.flatnonzero(
            (is_link & (self.labels[rows[:pivots], None] != self.labels[rows])).any(
                axis=1
            )
        ):
            linked_labels = self.labels[[rows[pivot], *rows[is_link[pivot]]]]
            self.labels[np.isin(self.labels, linked_labels)] = linked_labels.min()
        is_link &= (sides[:pivots, None] != sides) | (sides == _BOTH)
        is_link &= _count_overlaps(self._earlier[rows], pivots) == 0
        is_link[:, :pivots] &= count_pivot_pairs
        self.links[rows[:pivots]] += is_link @ copies
        self.links[rows] += copies[:pivots] @ is_link
        return (1 - overlaps / union_sizes)[:, pivots:].T

    def deal(
        self, distances: np.ndarray, sides: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition rows into cells and windows, returning arrays of row index, child region and side.

        Pivots within one radius of the nearest distance count as tied, and one is picked at random as
        the row's cell. This keeps cells balanced when all pivots are similar. A match is at most one
        radius away, so its cell's pivot is at most three radii farther from the row than the nearest pivot.
        """
        radius = float(1 - self._settings.threshold)
        excess_distances = distances - distances.min(axis=1, keepdims=True)
        tiebreakers = np.random.default_rng(len(distances)).random(distances.shape)
        cells = np.where(excess_distances <= radius, tiebreakers, np.inf).argmin(axis=1)
        rows, target_cells = np.nonzero(excess_distances <= 3 * radius + 1e-9)
        cells, sides = cells[rows], sides[rows]
        sides = np.select(
            [sides != _BOTH, cells < target_cells, cells > target_cells],
            [sides, _LEFT, _RIGHT],
            _BOTH,
        )
        left, right = np.where(
            sides == _RIGHT, [target_cells, cells], [cells, target_cells]
        )
        return rows, left * distances.shape[1] + right, sides

    def _is_settled(self, rows: np.ndarray, sides: np.ndarray) -> bool:
        return (
            len(rows) < 2
            or _BOTH != sides.min() == sides.max()
            or np.bitwise_and.reduce(self._earlier[rows]).any()
            or (not self._settings.count_links and np.ptp(self.labels[rows]) == 0)
        )


def _build_shared_bitsets(sets: pa.Array) -> np.ndarray:
    """Encode each set as a bitset over the elements that appear in at least two sets."""
    values, bounds = arrays.flatten_lists(sets)
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    bit_indices = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    bitsets = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    flat_indices = (
        arrays.parent_indices(np.diff(bounds))[is_shared[codes]] * bitsets.shape[1]
        + bit_indices // 64
    )
    np.add.at(
        bitsets.ravel(),
        flat_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitsets


def _count_overlaps(bitsets: np.ndarray, pivots: int) -> np.ndarray:
    """Return the intersection size of each of the first ``pivots`` bitsets with every bitset."""
    return np.stack(
        [
            np.bitwise_count(bitsets & pivot).sum(axis=1, dtype=np.int64)
            for pivot in bitsets[:pivots]
        ]
    )
