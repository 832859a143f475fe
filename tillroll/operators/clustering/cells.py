"""Spatial grid index for DBSCAN, with cells small enough that all points in a cell are neighbours.

Each cell or subcell is summarised by its point count, its bounding box and a bounded sample of
representative points (``witnesses``). Bounding boxes prune pairs that are more than eps apart;
representatives confirm that a pair is connected, i.e. has two points within eps of each other.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from tillroll.errors import SettingsError
from tillroll.functions import geometry
from tillroll.operators.clustering.points import Points
from tillroll.operators.joins import LookupTable, join_lookup
from tillroll.runtime.checkpoints import materialize, materialize_observing
from tillroll.runtime.concurrency import repartition_across_cores

# Shrink cells slightly so that rounding errors cannot put points more than eps apart in the same cell.
_CELL_SHRINK_FACTOR = 1 - 1e-6
_MAX_CELLS_PER_AXIS = 2**30

# After this many halvings, the width of a subcell is below double precision.
_MAX_HALVINGS = 52


@dataclass(frozen=True)
class CellGrid:
    """One grid per eps. A cell id encodes the grid and position, so neighbouring cells are at fixed offsets."""

    axes: tuple[str, ...]
    eps_values: tuple[float, ...]
    cells_per_axis: int
    witnesses: int

    @classmethod
    def covering(
        cls, points: Points, eps_values: Sequence[float], witnesses: int
    ) -> "CellGrid":
        """Build grids wide enough that no offset from an occupied cell wraps around to another."""
        unique_eps = tuple(sorted(set(eps_values)))
        dimensions = len(points.axes)
        cells_per_axis = (
            2
            * math.ceil(
                (points.extent / unique_eps[0] + 1)
                * math.sqrt(dimensions)
                / _CELL_SHRINK_FACTOR
            )
            + 5
        )
        if (
            cells_per_axis > _MAX_CELLS_PER_AXIS
            or len(unique_eps) * cells_per_axis**dimensions >= 2**62
        ):
            raise SettingsError(
                f"eps {unique_eps[0]} is too small for a grid over {dimensions} features."
            )
        return cls(points.axes, unique_eps, cells_per_axis, witnesses)

    def with_cell(self, table: DataFrame) -> DataFrame:
        """Add a ``cell`` column with each row's cell id in the grid for its ``eps``."""
        when_clauses = " ".join(
            f"WHEN {eps!r}D THEN {grid_id}L"
            for grid_id, eps in enumerate(self.eps_values)
        )
        cell_sql = f"CASE eps {when_clauses} END"
        for axis in self.axes:
            cell_sql = (
                f"({cell_sql}) * {self.cells_per_axis} + floor({self.in_cells(axis)})"
            )
        return table.withColumn("cell", expr(cell_sql))

    def in_cells(self, axis: str) -> str:
        """Return a SQL expression for a coordinate in units of cell width."""
        return (
            f"({axis} / (eps * {_CELL_SHRINK_FACTOR / math.sqrt(len(self.axes))!r}D))"
        )

    def neighbour_offsets(self) -> list[int]:
        """Return the id offsets from a cell to itself and to every cell that may contain a neighbour."""
        dimensions = len(self.axes)
        max_step = math.isqrt(dimensions) + 1
        return [
            sum(step * self.cells_per_axis**power for power, step in enumerate(steps))
            for steps in itertools.product(
                range(-max_step, max_step + 1), repeat=dimensions
            )
            if sum(max(0, abs(step) - 1) ** 2 for step in steps) <= dimensions
        ]

    def pairs_in_reach(self, cells: LookupTable) -> DataFrame:
        """Pair each cell with itself and every cell within eps: ``eps, cell, box, other_cell, other_box``."""
        offsets_sql = ", ".join(f"{offset}L" for offset in self.neighbour_offsets())
        candidates = (
            repartition_across_cores(cells.table, "cell")
            .selectExpr(
                "eps",
                "cell AS origin",
                "box AS origin_box",
                f"explode(array({offsets_sql})) AS offset",
            )
            .withColumn("cell", col("origin") + col("offset"))
        )
        return (
            cells.join_to(candidates, ["cell", "eps"])
            .selectExpr(
                "eps",
                "origin AS cell",
                "origin_box AS box",
                "cell AS other_cell",
                "box AS other_box",
            )
            .filter(self.boxes_in_reach("box", "other_box"))
        )

    def bounds(self) -> list[Column]:
        """Return the aggregates for a box: ``size``, ``first_id`` and the corners ``low`` and ``high``."""
        corners = [
            expr(
                f"struct({', '.join(f'{agg_func}({axis}) AS {axis}' for axis in self.axes)})"
            ).alias(corner)
            for corner, agg_func in (("low", "min"), ("high", "max"))
        ]
        return [
            count("*").alias("size"),
            F.min("customer_id").alias("first_id"),
            *corners,
        ]

    def summarize(self, placed: DataFrame, keys: list[str]) -> DataFrame:
        """Aggregate points into one ``box`` struct per key, with its ``bounds`` and representative points."""
        bounds = placed.groupBy(keys).agg(*self.bounds())

        # Spark applies the limit within each task before the shuffle, so a large box is never shuffled in full.
        sample_window = Window.partitionBy(keys).orderBy(xxhash64("customer_id"))
        representatives = (
            placed.withColumn("draw", row_number().over(sample_window))
            .filter(col("draw") <= self.witnesses)
            .groupBy(keys)
            .agg(collect_list(struct("customer_id", *self.axes)).alias("witnesses"))
        )
        box = struct("size", "first_id", "low", "high", "witnesses")
        return bounds.join(representatives, keys).select(*keys, box.alias("box"))

    def boxes_in_reach(self, left: str, right: str) -> str:
        """Return a SQL predicate for whether two bounding boxes are within eps of each other."""
        min_distance = geometry.min_box_distance(
            (f"{left}.low", f"{left}.high"),
            (f"{right}.low", f"{right}.high"),
            self.axes,
        )
        return f"{min_distance} <= eps"

    def point_in_reach(self, point: str, box: str) -> str:
        """Return a SQL predicate for whether a point is within eps of a bounding box."""
        return f"{geometry.min_box_distance((point, point), (f'{box}.low', f'{box}.high'), self.axes)} <= eps"

    def are_neighbours(self, left: str, right: str) -> str:
        """Return a SQL predicate for whether two points are within eps of each other."""
        distance = geometry.euclidean_distance(
            geometry.coordinate_fields(left, self.axes),
            geometry.coordinate_fields(right, self.axes),
        )
        return f"{distance} <= eps"

    def touch(self, left: str, right: str) -> str:
        """Return a SQL predicate for whether two boxes are connected; null if their samples are inconclusive."""
        pair_found = (
            f"exists({left}.witnesses, p -> {self.point_in_reach('p', right)} "
            f"AND exists({right}.witnesses, q -> {self.are_neighbours('p', 'q')}))"
        )
        is_exhaustive = " AND ".join(
            f"({box}.size <= {self.witnesses} OR {box}.low = {box}.high)"
            for box in (left, right)
        )
        return f"CASE WHEN {pair_found} THEN true WHEN {is_exhaustive} THEN false END"


def settle_pairs(grid: CellGrid, placed: DataFrame, doubtful: DataFrame) -> DataFrame:
    """Return the unresolved ``(eps, cell, other_cell)`` pairs in ``doubtful`` that are actually connected.

    Cells are repeatedly halved along every axis, and subcell pairs more than eps apart are pruned. This
    narrows the search to where the cells are closest and avoids a cross join of their points.
    """
    cell_ids = doubtful.select(
        explode(array("cell", "other_cell")).alias("cell")
    ).distinct()
    cell_points = materialize(join_lookup(placed, cell_ids, "cell", "semi"))
    root_index = array_repeat(lit(0).cast("bigint"), len(grid.axes))
    unresolved_pairs = doubtful.withColumns(
        {"part": root_index, "other_part": root_index}
    )
    connected_pairs = doubtful.limit(0)

    for depth in range(1, _MAX_HALVINGS + 1):
        subcell_pairs = _refine_subcell_pairs(
            grid, cell_points, unresolved_pairs, depth
        )
        subcell_pairs, metrics = materialize_observing(
            subcell_pairs, open=count_if(isnull("touch"))
        )
        newly_connected = (
            subcell_pairs.filter("touch").select(doubtful.columns).distinct()
        )
        connected_pairs = connected_pairs.unionByName(newly_connected)
        if not metrics.open:
            return connected_pairs
        unresolved_pairs = (
            subcell_pairs.filter(isnull("touch"))
            .drop("touch")
            .join(newly_connected, doubtful.columns, "anti")
        )

    # Subcells at the maximum depth contain only a few distinct positions, so compare those directly.
    left = cell_points.select(
        "cell",
        _subcell_index(grid, _MAX_HALVINGS).alias("part"),
        struct(*grid.axes).alias("point"),
    )
    right = left.toDF("other_cell", "other_part", "other_point")
    point_pairs = unresolved_pairs.join(left.distinct(), ["cell", "part"]).join(
        right.distinct(), ["other_cell", "other_part"]
    )
    neighbour_pairs = point_pairs.filter(grid.are_neighbours("point", "other_point"))
    return connected_pairs.unionByName(
        neighbour_pairs.select(doubtful.columns).distinct()
    )


def _subcell_index(grid: CellGrid, depth: int) -> Column:
    """Return the per-axis index of a point's subcell after halving its cell ``depth`` times."""
    cell_fractions = [
        f"{grid.in_cells(axis)} - floor({grid.in_cells(axis)})" for axis in grid.axes
    ]
    return expr(
        f"array({', '.join(f'floor(({fraction}) * {2**depth})' for fraction in cell_fractions)})"
    )


def _refine_subcell_pairs(
    grid: CellGrid, cell_points: DataFrame, unresolved_pairs: DataFrame, depth: int
) -> DataFrame:
    """Split each unresolved subcell pair into its child pairs within eps, and add a ``touch`` flag."""
    subcells = materialize(
        grid.summarize(
            cell_points.withColumn("half", _subcell_index(grid, depth)),
            ["cell", "half"],
        )
    )
    left = subcells.withColumn(
        "part", transform("half", lambda index: shiftright(index, 1))
    )
    right = left.toDF(*(f"other_{name}" for name in left.columns))
    return (
        unresolved_pairs.join(left, ["cell", "part"])
        .join(right, ["other_cell", "other_part"])
        .filter(grid.boxes_in_reach("box", "other_box"))
        .selectExpr(
            "eps",
            "cell",
            "other_cell",
            "half AS part",
            "other_half AS other_part",
            f"{grid.touch('box', 'other_box')} AS touch",
        )
    )
