"""Standardize customer features so that each contributes equally to distances."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    format_string,
    greatest,
    lit,
    stddev_pop,
    struct,
    when,
)

from tillroll.operators.joins import join_lookup
from tillroll.runtime.checkpoints import materialize_observing
from tillroll.sources.schemas import LOG_FEATURES, RFM_METRICS
from tillroll.sources.tables import create_small_table


class Points(NamedTuple):
    """Rows with a unique ``customer_id`` and finite coordinates.

    ``extent`` is an upper bound on the absolute value of any coordinate. Clustering scans ``table`` many
    times, so it should be read directly from storage. Other columns are passed through.
    """

    table: DataFrame
    axes: tuple[str, ...]
    rows: int
    extent: float

    @classmethod
    def of(cls, table: DataFrame, axes: Sequence[str]) -> "Points":
        """Materialize a table whose coordinates are already on a common scale."""
        max_abs_coordinate = greatest(lit(0.0), *(F.max(F.abs(axis)) for axis in axes))
        materialized_df, metrics = materialize_observing(
            table, rows=count(lit(1)), extent=max_abs_coordinate
        )
        return cls(materialized_df, tuple(axes), metrics.rows, metrics.extent)


@dataclass(frozen=True)
class Scaler:
    """The fitted mean and scale of each feature."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @property
    def axes(self) -> tuple[str, ...]:
        """The names of the scaled columns."""
        return _scaled_column_names(self.features)

    def transform(self, customers_df: DataFrame) -> DataFrame:
        """Add the scaled features; a missing feature gives a null coordinate."""
        scaling_params = zip(self.axes, self.features, self.means, self.scales)
        return customers_df.withColumns(
            {
                axis: (_try_cast_double(name) - mean) / scale
                for axis, name, mean, scale in scaling_params
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(self.features, self.means, self.scales)
        return create_small_table(
            spark, rows, "feature string, mean double, scale double"
        )


class StandardizationResult(NamedTuple):
    """The fitted scaler, the standardized points, and the customers excluded for a missing feature."""

    scaler: Scaler
    points: Points
    set_aside: DataFrame


def standardize(
    customers_df: DataFrame, features: Sequence[str] = LOG_FEATURES
) -> StandardizationResult:
    """Centre each feature and divide by its population standard deviation, or by 1 if it is constant.

    Customers with a missing feature are returned in ``set_aside`` and do not affect the statistics. MLlib's
    scaler is not used because it divides by the sample standard deviation, which shifts every distance that
    DBSCAN compares with eps.
    """
    is_valid = reduce(
        and_,
        (
            (F.abs(_try_cast_double(name)) < float("inf")).eqNullSafe(True)
            for name in features
        ),
    )
    valid_df = customers_df.filter(is_valid)
    agg_exprs = [
        array(
            *(
                agg_func(_try_cast_double(name))
                for agg_func in (F.min, F.max, avg, stddev_pop)
            )
        )
        for name in features
    ]
    row_count, *feature_stats = valid_df.agg(count("*"), *agg_exprs).first()

    means, scales, extent = [], [], 0.0
    for min_value, max_value, mean, stddev in feature_stats:
        has_variance = min_value != max_value
        means.append(_round_statistic(mean) if has_variance else min_value or 0.0)
        scales.append(_round_statistic(stddev) if has_variance else 1.0)
        extent = max(extent, (max_value - min_value) / stddev if has_variance else 0.0)

    scaler = Scaler(tuple(features), tuple(means), tuple(scales))
    points = Points(scaler.transform(valid_df), scaler.axes, row_count, extent)
    return StandardizationResult(scaler, points, customers_df.filter(~is_valid))


def standardize_by_group(
    customers_df: DataFrame, group_col: str, features: Sequence[str] = LOG_FEATURES
) -> DataFrame:
    """Add the scaled features as if ``standardize`` were applied to each group. Features must not be missing."""
    agg_exprs, scaled_cols = [], {}
    for axis, value in zip(
        _scaled_column_names(tuple(features)), map(_try_cast_double, features)
    ):
        has_variance = F.min(value) != F.max(value)
        mean = when(has_variance, F.round(avg(value), 12)).otherwise(F.min(value))
        scale = when(
            has_variance, format_string("%.12e", stddev_pop(value)).cast("double")
        ).otherwise(1.0)
        agg_exprs.append(struct(mean.alias("mean"), scale.alias("scale")).alias(axis))
        scaled_cols[axis] = (value - col(f"{axis}.mean")) / col(f"{axis}.scale")
    return join_lookup(
        customers_df, customers_df.groupBy(group_col).agg(*agg_exprs), group_col
    ).withColumns(scaled_cols)


def _scaled_column_names(features: tuple[str, ...]) -> tuple[str, ...]:
    base_names = RFM_METRICS if features == LOG_FEATURES else features
    return tuple(
        re.sub(r"\W", "_", base_name, flags=re.ASCII) + "_z" for base_name in base_names
    )


def _try_cast_double(name: str) -> Column:
    return col(f"`{name}`").try_cast("double")


def _round_statistic(statistic: float) -> float:
    """Round off the least significant digits, which depend on the order in which partial sums were merged."""
    return float(f"{statistic:.13g}")
