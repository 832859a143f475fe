"""Assign new or updated customers to fitted DBSCAN clusters without changing the clusters."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence

from tillroll.operators.clustering import dbscan
from tillroll.operators.clustering.neighbours import with_nearest_site_distance
from tillroll.operators.clustering.points import Scaler, StandardizationResult
from tillroll.operators.joins import join_lookup
from tillroll.runtime.checkpoints import materialize
from tillroll.runtime.concurrency import run_concurrently

# Grid cells are slightly wider than eps, so rounding errors cannot put neighbours two cells apart.
_CELL_MARGIN_FACTOR = 1 + 1e-6


@dataclass(frozen=True)
class CoreModel:
    """The DBSCAN state needed to assign customers: the scaler, eps and the core points with their ``cluster_id``."""

    scaler: Scaler
    eps: float
    cores: DataFrame

    @classmethod
    def of(
        cls, standardized: StandardizationResult, labels: DataFrame, eps: float
    ) -> "CoreModel":
        """Build the model from the ``labels`` of a single DBSCAN parameter setting."""
        cores_df = (
            labels.filter("is_core")
            .select(*standardized.points.axes, "cluster_id")
            .distinct()
        )
        return cls(standardized.scaler, eps, cores_df)

    def place(self, customers_df: DataFrame) -> DataFrame:
        """Add ``cluster_id`` (the lowest among core points within eps, otherwise noise) and ``core_distance``.

        ``core_distance`` is the distance to the nearest core point, even beyond eps, and is null if there are
        no core points. Both columns are null for a customer with a missing feature.
        """
        axes = list(self.scaler.axes)
        scaled_df = self.scaler.transform(customers_df)
        queries_df = materialize(scaled_df.select(axes).dropna().distinct())
        core_distances_df, reachable_df = run_concurrently(
            lambda: with_nearest_site_distance(queries_df, self.cores, axes),
            lambda: self._reached(queries_df),
        )
        assignments_df = (
            queries_df.join(reachable_df, axes, "left")
            .fillna({"cluster_id": dbscan.NOISE})
            .join(core_distances_df, axes, "left")
        )
        return join_lookup(
            scaled_df,
            assignments_df.withColumnRenamed("distance", "core_distance"),
            axes,
            "left",
        )

    def _reached(self, queries_df: DataFrame) -> DataFrame:
        """Return each query point's lowest ``cluster_id`` within eps, using the nearest core point per nearby cluster.

        Enumerating all core points within eps would be quadratic in dense areas. Adding an axis that separates
        the clusters by more than eps reduces the problem to a single nearest-neighbour search.
        """
        axes = list(self.scaler.axes)
        cell_cols = {
            f"cell_{axis}": floor(col(axis) / (self.eps * _CELL_MARGIN_FACTOR))
            for axis in axes
        }
        neighbour_cells_df = (
            self.cores.withColumns(cell_cols)
            .select(*cell_cols, "cluster_id")
            .distinct()
        )
        for name in cell_cols:
            neighbour_cells_df = neighbour_cells_df.withColumn(
                name, explode(sequence(col(name) - 1, col(name) + 1))
            )
        candidates_df = join_lookup(
            queries_df.withColumns(cell_cols),
            neighbour_cells_df.distinct(),
            list(cell_cols),
        ).drop(*cell_cols)

        layered_dfs = (
            df.withColumn("layer", col("cluster_id") * 2.0 * self.eps)
            for df in (candidates_df, self.cores)
        )
        within_eps_df = with_nearest_site_distance(
            *layered_dfs, [*axes, "layer"]
        ).filter(col("distance") <= self.eps)
        return within_eps_df.groupBy(axes).agg(F.min("cluster_id").alias("cluster_id"))
