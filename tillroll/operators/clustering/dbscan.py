"""Exact grid-based DBSCAN (Ester et al. 1996; Gan and Tao 2015) for many parameter settings at once.

After standardization, point density grows with the number of customers, so enumerating all neighbours
would be quadratic. Instead:

1. A cell with at least ``min_samples`` points is dense, and all its points are core.
2. Neighbours are counted only for the few points in sparse cells. Any point has a bounded number of those
   nearby, so this join is linear.
3. Cells are linked if they contain neighbouring core points, and clusters are the connected components
   of that graph.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    least,
    lit,
    struct,
    transform,
    when,
)

from tillroll.operators.clustering.cells import CellGrid, settle_pairs
from tillroll.operators.clustering.components import connected_components
from tillroll.operators.clustering.points import Points
from tillroll.operators.joins import LookupTable
from tillroll.operators.ranking import with_rank
from tillroll.runtime.checkpoints import (
    materialize,
    materialize_with_count,
    materialize_observing,
)

NOISE = -1

_MIN_CELL_REPRESENTATIVES = 32


class DbscanParams(NamedTuple):
    """DBSCAN parameters. A point is core if at least ``min_samples`` points, including itself, are within ``eps``."""

    eps: float = 0.7
    min_samples: int = 5


@dataclass(frozen=True)
class DbscanModel:
    """A fitted DBSCAN model, stored per cell rather than per point. Setting ids are indices into ``settings``."""

    points: Points
    settings: tuple[DbscanParams, ...]
    grid: CellGrid
    cell_clusters: LookupTable
    non_core: LookupTable

    def labels(self, setting_ids: Sequence[int] = (0,)) -> DataFrame:
        """Return one row per point and ``setting``, with ``cluster_id``, ``is_core`` and ``neighbours``.

        ``neighbours`` is set only for non-core points. Clusters are numbered in order of their smallest core
        customer id. A border point gets the lowest cluster id among its core neighbours.
        """
        points_per_setting = self.points.table.selectExpr(
            "*", f"inline({_params_to_sql(self.settings, setting_ids)})"
        )
        with_cell_cluster = self.cell_clusters.join_to(
            self.grid.with_cell(points_per_setting), ["setting", "cell"], "left"
        )
        return (
            self.non_core.join_to(with_cell_cluster, ["setting", "customer_id"], "left")
            .withColumns(
                {
                    "cluster_id": coalesce("own_cluster", "cell_cluster"),
                    "is_core": isnull("own_cluster"),
                }
            )
            .drop("cell", "own_cluster", "cell_cluster")
        )

    def sizes(self) -> DataFrame:
        """Return ``n_clusters`` and ``n_noise`` per ``setting``, without scanning the points."""
        assignments = self.cell_clusters.table.unionByName(
            self.non_core.table, allowMissingColumns=True
        )
        return assignments.groupBy("setting").agg(
            coalesce(F.max("cell_cluster") + 1, lit(0))
            .cast("bigint")
            .alias("n_clusters"),
            count_if(col("own_cluster") == NOISE).alias("n_noise"),
        )


def fit(
    points: Points, settings: Sequence[DbscanParams] = (DbscanParams(),)
) -> DbscanModel:
    """Fit DBSCAN for all settings in the same passes over the data. Settings with equal eps share a grid."""
    return _DbscanRunner(points, tuple(settings)).run()


class _DbscanRunner:
    """Runs the stages of a single DBSCAN fit.

    A cell is treated as dense only if it is dense under every setting, and neighbour counts are capped at
    that threshold. A *contact* row records that a point in ``cell`` is within eps of a point in
    ``other_cell``; ``neighbours`` and ``other_neighbours`` are their neighbour counts. ``customer_id`` is
    set only if the first point may be non-core.
    """

    def __init__(self, points: Points, settings: tuple[DbscanParams, ...]) -> None:
        self.points, self.settings = points, settings
        self.dense_size = max(setting.min_samples for setting in settings)
        eps_values = [float(setting.eps) for setting in settings]
        self.settings_per_eps = max(map(eps_values.count, eps_values))
        self.grid = CellGrid.covering(
            points, eps_values, max(_MIN_CELL_REPRESENTATIVES, self.dense_size)
        )
        exploded_eps = explode(lit(list(self.grid.eps_values))).alias("eps")
        self.placed = self.grid.with_cell(
            points.table.select("customer_id", *points.axes, exploded_eps)
        )

    def run(self) -> DbscanModel:
        cells = self._cells()
        contacts, metrics = materialize_observing(
            self._contacts(cells),
            rows=count(lit(1)),
            doubts=count_if(isnull("other_neighbours")),
        )
        core_cells = self._core_cells(cells, contacts, metrics.rows)

        # Most pairs that the representatives left unresolved are already in the same component and can be skipped.
        if metrics.doubts:
            unresolved_pairs = contacts.filter(isnull("other_neighbours"))
            unconnected_pairs, unconnected_count = materialize_with_count(
                _filter_unconnected_pairs(unresolved_pairs, core_cells)
            )
            if unconnected_count:
                new_contacts = self._as_contacts(
                    settle_pairs(self.grid, self.placed, unconnected_pairs), "true"
                )
                core_cells = self._core_cells(
                    cells, contacts.unionByName(new_contacts), metrics.rows
                )

        cell_clusters = LookupTable(_assign_cluster_ids(core_cells, cells.rows))
        non_core = LookupTable(self._label_non_core(contacts, cell_clusters))
        return DbscanModel(
            self.points, self.settings, self.grid, cell_clusters, non_core
        )

    def _cells(self) -> LookupTable:
        """Summarise the cells, adding ``neighbours`` and ``crowds`` to each representative point."""
        summaries = LookupTable(self.grid.summarize(self.placed, ["cell", "eps"]))
        representative = struct("customer_id", *self.grid.axes, "neighbours", "crowds")
        box = struct(
            *self.grid.bounds(), collect_list(representative).alias("witnesses")
        )
        sparse_cells = (
            self._count_neighbours(summaries)
            .groupBy("cell", "eps")
            .agg(box.alias("box"))
        )

        def mark_as_core(point: Column) -> Column:
            with_capped_count = point.withField(
                "neighbours", lit(self.dense_size).cast("bigint")
            )
            return with_capped_count.withField("crowds", array().cast("array<bigint>"))

        core_box = col("box").withField(
            "witnesses", transform("box.witnesses", mark_as_core)
        )
        dense_cells = summaries.table.filter(
            f"box.size >= {self.dense_size}"
        ).withColumn("box", core_box)
        return LookupTable(sparse_cells.unionByName(dense_cells))

    def _count_neighbours(self, cells: LookupTable) -> DataFrame:
        """Return one row per point in a sparse cell, with its ``neighbours`` count and ``crowds``.

        ``crowds`` lists the large cells that contain a neighbour of the point. A cell is large if it has more
        points than representatives; only these cells require a scan of the points themselves.
        """
        grid = self.grid
        candidates = self._sparse_points_reaching(grid.pairs_in_reach(cells))
        small_cell_pairs = self._neighbouring_witnesses(candidates).withColumn(
            "crowd", lit(None).cast("bigint")
        )
        pair_columns = ["eps", "cell", "point.*", "crowd"]
        point_columns = ["eps", "cell", "customer_id", *grid.axes]
        pairs = small_cell_pairs.select(pair_columns)

        large_cell_candidates = candidates.filter(f"other_box.size > {grid.witnesses}")
        query_points = LookupTable(
            large_cell_candidates.selectExpr("other_cell AS crowd", "cell", "point")
        )
        if query_points.rows:
            other_points = self.placed.select(
                "eps", col("cell").alias("crowd"), struct(*grid.axes).alias("other")
            )
            large_cell_pairs = query_points.join_to(other_points, "crowd").filter(
                grid.are_neighbours("point", "other")
            )
            pairs = pairs.unionByName(large_cell_pairs.select(pair_columns))
        partial_counts = (
            pairs.groupBy(*point_columns, "crowd").count().repartition("cell")
        )
        return partial_counts.groupBy(point_columns).agg(
            least(F.sum("count"), lit(self.dense_size)).alias("neighbours"),
            collect_list("crowd").alias("crowds"),
        )

    def _contacts(self, cells: LookupTable) -> DataFrame:
        """Return all contacts. ``other_neighbours`` is null for dense pairs with inconclusive representatives."""
        pairs = self.grid.pairs_in_reach(cells)
        customer_id_sql = f"if(point.neighbours < {self.dense_size}, point.customer_id, NULL) AS customer_id"
        contact_columns = [
            "eps",
            "cell",
            "other_cell",
            expr(customer_id_sql),
            "point.neighbours",
        ]
        small_cell_contacts = (
            self._neighbouring_witnesses(self._sparse_points_reaching(pairs))
            .groupBy(contact_columns)
            .agg(F.max("other.neighbours").alias("other_neighbours"))
        )
        large_cell_contacts = (
            cells.table.withColumn("point", explode("box.witnesses"))
            .withColumn("other_cell", explode("point.crowds"))
            .select(*contact_columns, lit(self.dense_size).alias("other_neighbours"))
        )
        dense_pairs = pairs.filter(
            f"cell < other_cell AND least(box.size, other_box.size) >= {self.dense_size}"
        )
        dense_contacts = self._as_contacts(
            dense_pairs, self.grid.touch("box", "other_box")
        )
        return (
            small_cell_contacts.unionByName(large_cell_contacts)
            .unionByName(dense_contacts)
            .hint("rebalance")
        )

    def _sparse_points_reaching(self, pairs: DataFrame) -> DataFrame:
        """Pair each ``point`` in a sparse cell with every cell whose bounding box is within eps of it."""
        sparse_points = pairs.filter(f"box.size < {self.dense_size}").withColumn(
            "point", explode("box.witnesses")
        )
        return sparse_points.filter(self.grid.point_in_reach("point", "other_box"))

    def _neighbouring_witnesses(self, candidates: DataFrame) -> DataFrame:
        """Pair each point with every ``other`` point within eps, in cells whose points are all representatives."""
        small_cell_candidates = candidates.filter(
            f"other_box.size <= {self.grid.witnesses}"
        )
        point_pairs = small_cell_candidates.withColumn(
            "other", explode("other_box.witnesses")
        )
        return point_pairs.filter(self.grid.are_neighbours("point", "other"))

    def _as_contacts(self, dense_pairs: DataFrame, is_connected_sql: str) -> DataFrame:
        """Convert dense cell pairs to contacts. ``other_neighbours`` is 0 for pairs that are not connected."""
        return dense_pairs.selectExpr(
            "eps",
            "cell",
            "other_cell",
            "NULL AS customer_id",
            f"{self.dense_size} AS neighbours",
            f"{self.dense_size} * int({is_connected_sql}) AS other_neighbours",
        )

    def _core_cells(
        self, cells: LookupTable, contacts: DataFrame, contact_count: int
    ) -> DataFrame:
        """Return the cells with core points per setting, with their smallest core id and ``component``."""
        representatives = cells.table.withColumn("point", explode("box.witnesses"))
        first_id = expr(
            f"min(if(box.size >= {self.dense_size}, box.first_id, point.customer_id))"
        )
        nodes = (
            self._per_setting(representatives, "point.neighbours >= min_samples")
            .groupBy("setting", "cell")
            .agg(first_id.alias("first_id"))
        )
        core_contacts = self._per_setting(
            contacts, "neighbours >= min_samples AND other_neighbours >= min_samples"
        )
        edges = core_contacts.selectExpr(
            "setting AS graph", "cell AS source", "other_cell AS target"
        )
        edges = edges.filter("source != target")
        components = connected_components(edges, contact_count * self.settings_per_eps)
        joined = nodes.join(
            components.toDF("setting", "cell", "component"), ["setting", "cell"], "left"
        )
        return materialize(
            joined.withColumn("component", coalesce("component", "cell"))
        )

    def _label_non_core(
        self, contacts: DataFrame, cell_clusters: LookupTable
    ) -> DataFrame:
        """Label each non-core point with the lowest cluster id among its core neighbours, or ``NOISE`` if none."""
        non_core = self._per_setting(contacts, "neighbours < min_samples")
        neighbour_cells = non_core.withColumn("cell", col("other_cell"))
        core_neighbour_cluster = when(
            col("other_neighbours") >= col("min_samples"), col("cell_cluster")
        )
        return (
            cell_clusters.join_to(neighbour_cells, ["setting", "cell"], "left")
            .groupBy("setting", "customer_id", "neighbours")
            .agg(
                coalesce(F.min(core_neighbour_cluster), lit(NOISE)).alias("own_cluster")
            )
        )

    def _per_setting(self, rows: DataFrame, condition: str) -> DataFrame:
        """Explode each row into one row per setting with the same eps, then filter by ``condition``."""
        settings_sql = _params_to_sql(self.settings, range(len(self.settings)))
        exploded = rows.selectExpr(
            "*", f"inline({settings_sql}) AS (setting, setting_eps, min_samples)"
        )
        return exploded.filter(f"eps = setting_eps AND {condition}")


def _assign_cluster_ids(core_cells: DataFrame, cell_count: int) -> DataFrame:
    clusters = core_cells.groupBy("setting", "component").agg(
        F.min("first_id").alias("first_id")
    )
    ranked = with_rank(clusters, ["first_id"], ["setting"], cell_count)
    cluster_ids = ranked.select(
        "setting", "component", (col("rank") - 1).cast("int").alias("cell_cluster")
    )
    return core_cells.join(cluster_ids, ["setting", "component"]).select(
        "setting", "cell", "cell_cluster"
    )


def _filter_unconnected_pairs(pairs: DataFrame, core_cells: DataFrame) -> DataFrame:
    """Return the cell pairs that are in different components under at least one setting."""
    left = core_cells.select("setting", "cell", "component")
    right = left.toDF("setting", "other_cell", "other_component")
    joined = pairs.join(left, "cell").join(right, ["setting", "other_cell"])
    return (
        joined.filter("component != other_component")
        .select("eps", "cell", "other_cell")
        .distinct()
    )


def _params_to_sql(settings: Sequence[DbscanParams], setting_ids: Sequence[int]) -> str:
    template = "struct({} AS setting, double({}) AS eps, {} AS min_samples)"
    return f"array({', '.join(template.format(setting_id, *settings[setting_id]) for setting_id in setting_ids)})"
