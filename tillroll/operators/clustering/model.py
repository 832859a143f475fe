"""A K-Means model bundled with its scaler, so that new data is scored in the same feature space."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.clustering import kmeans
from tillroll.operators.clustering.points import Points, Scaler, StandardizationResult
from tillroll.sources.tables import create_small_table

_SCHEMA = (
    "position int, feature string, mean double, scale double, centres array<double>"
)


@dataclass(frozen=True)
class ClusterModel:
    """A fitted scaler and cluster centres. A model fitted on empty input has no centres and assigns no clusters."""

    scaler: Scaler
    centres: np.ndarray

    @classmethod
    def from_fixed_start(
        cls, standardized: StandardizationResult, k: int = 4
    ) -> "ClusterModel":
        """Fit from initial centres at evenly spaced spend quantiles, so no random seed is needed."""
        points = standardized.points
        return cls(
            standardized.scaler,
            kmeans.fit_from_centres(points, kmeans.init_quantile_centres(points, k)),
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "ClusterModel":
        _, features, means, scales, centres = zip(*sorted(model_df.collect()))
        return cls(Scaler(features, means, scales), np.array(centres, dtype=float).T)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per feature, with its mean, scale and coordinate in each centre."""
        feature_rows = zip(
            self.scaler.features,
            self.scaler.means,
            self.scaler.scales,
            self.centres.T.tolist(),
        )
        return create_small_table(
            spark,
            [(position, *row) for position, row in enumerate(feature_rows)],
            _SCHEMA,
        )

    def assign(self, customers_df: DataFrame) -> DataFrame:
        """Add the scaled features, ``cluster_id`` and ``centre_distance``; null where a feature is missing."""
        return kmeans.assign(
            self.scaler.transform(customers_df), self.scaler.axes, self.centres
        )

    def refit(self, customers_df: DataFrame) -> "ClusterModel":
        """Refit on new customer data, starting from the current centres. The scaler and cluster ids are preserved."""
        scaled_df = (
            self.scaler.transform(customers_df)
            .select("customer_id", *self.scaler.axes)
            .dropna()
        )
        return ClusterModel(
            self.scaler,
            kmeans.fit_from_centres(
                Points.of(scaled_df, self.scaler.axes), self.centres
            ),
        )
