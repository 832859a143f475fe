"""Assign customers to quantile buckets.

The customer at zero-based position ``p`` of ``n`` belongs to bucket ``max(1, ceil(p * num_buckets / (n - 1)))``,
which differs from ``ntile``. Only the last customer of each bucket is looked up. All other rows are compared
with these few boundaries in a projection, which avoids joining ranks back to the customer table.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at, expr, lit, percentile_approx, struct

from tillroll.operators.joins import join_lookup
from tillroll.operators.order_statistics import select_values_at_positions

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


class BucketBoundary(NamedTuple):
    """The value and id of the last customer in a bucket, as SQL expressions."""

    value: str
    customer_id: str


@dataclass(frozen=True)
class Cuts:
    """Interior bucket boundaries per measure, in ascending order. A measure with no values has no boundaries."""

    by_measure: Mapping[str, Sequence[BucketBoundary]]

    @classmethod
    def collect(cls, boundary_table: DataFrame) -> "Cuts":
        """Collect an ungrouped ``compute_boundary_table`` result, which has one row per measure and boundary."""
        by_measure: dict[str, list[BucketBoundary]] = {}
        for row in sorted(boundary_table.collect(), key=lambda row: row.slot):
            by_measure.setdefault(row.measure, []).append(
                BucketBoundary(_to_sql_literal(row.value), f"{row.customer_id}L")
            )
        return cls(by_measure)

    def bucket_by_rank(self, measure: str) -> Column:
        """Return the 1-based bucket number for near-equal-sized buckets, breaking ties by customer id."""
        conditions = [
            f"{measure} > {boundary.value} OR ({measure} = {boundary.value} AND customer_id > {boundary.customer_id})"
            for boundary in self.by_measure.get(measure, ())
        ]
        return _bucket_expr(measure, conditions)

    def bucket_by_value(self, measure: str) -> Column:
        """Return the 1-based bucket number, keeping ties together. A boundary value goes in the lower bucket.

        No value lies between a boundary and the interpolated quantile above it, so both give the same buckets.
        """
        return _bucket_expr(
            measure,
            [
                f"{measure} > {boundary.value}"
                for boundary in self.by_measure.get(measure, ())
            ],
        )


def compute_boundary_table(
    customers: DataFrame,
    measures: Sequence[str],
    num_buckets: int,
    group_cols: Sequence[str] = (),
    group_rows: int | None = None,
) -> DataFrame:
    """Return the last ``value`` and ``customer_id`` of bucket ``slot + 1``, per group and ``measure``."""
    end_positions = [
        f"{bucket} * (group_size - 1) DIV {num_buckets}"
        for bucket in range(1, num_buckets)
    ]
    return select_values_at_positions(
        customers, measures, end_positions, group_cols, group_rows=group_rows
    )


def compute_exact_boundaries(
    customers: DataFrame,
    measures: Sequence[str],
    num_buckets: int,
    rows: int | None = None,
) -> Cuts:
    """Compute exact bucket boundaries over the whole table. ``rows`` is its row count, if known."""
    return Cuts.collect(
        compute_boundary_table(customers, measures, num_buckets, group_rows=rows)
    )


def approx_bucket_columns(
    customers: DataFrame, measures: Sequence[str], num_buckets: int
) -> dict[str, Column]:
    """Return a by-value bucket column per measure, using a mergeable quantile sketch (single pass, no sort)."""
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets)]
    quantile_aggs = [
        percentile_approx(col(name).cast("double"), probabilities, SKETCH_ACCURACY)
        for name in measures
    ]
    return {
        measure: _bucket_expr(
            measure,
            [
                f"{measure} > {_to_sql_literal(boundary)}"
                for boundary in boundaries or ()
            ],
        )
        for measure, boundaries in zip(measures, customers.agg(*quantile_aggs).first())
    }


def attach_group_boundaries(
    customers: DataFrame,
    measures: Sequence[str],
    num_buckets: int,
    group_col: str,
    group_rows: int | None = None,
) -> tuple[DataFrame, Cuts]:
    """Join each group's boundaries to its rows as ``_cuts``, and return ``Cuts`` that reference that column."""
    dtypes = dict(customers.dtypes)
    field_exprs = []
    by_measure = {measure: [] for measure in measures}
    for measure, slot in itertools.product(measures, range(num_buckets - 1)):
        name = f"{measure}_{slot}"
        filter_clause = f"FILTER (WHERE measure = '{measure}' AND slot = {slot})"
        field_exprs.append(
            f"CAST(max(value) {filter_clause} AS {dtypes[measure]}) AS {name}, max(customer_id) {filter_clause} AS {name}_id"
        )
        by_measure[measure].append(BucketBoundary(f"_cuts.{name}", f"_cuts.{name}_id"))

    # Wrap the group column in a struct to make the join null-safe.
    join_key = struct(group_col).alias("_group")
    boundary_table = compute_boundary_table(
        customers, measures, num_buckets, [group_col], group_rows
    )
    group_boundaries = boundary_table.groupBy(join_key).agg(
        expr(f"struct({', '.join(field_exprs)})").alias("_cuts")
    )
    return join_lookup(
        customers.select("*", join_key), group_boundaries, "_group"
    ).drop("_group"), Cuts(by_measure)


def with_tiers(
    customers: DataFrame,
    measure: str,
    labels: Sequence[str],
    ascending: bool = True,
    rows: int | None = None,
) -> DataFrame:
    """Add ``bucket_no`` and ``tier``, splitting a measure into near-equal-sized tiers named by ``labels`` in order."""
    with_sort_key = customers.withColumn(
        "_directed", col(measure) if ascending else -col(measure)
    )
    bucket = compute_exact_boundaries(
        with_sort_key, ["_directed"], len(labels), rows
    ).bucket_by_rank("_directed")
    bucketed = with_sort_key.withColumn("bucket_no", bucket).drop("_directed")
    return bucketed.withColumn("tier", element_at(lit(list(labels)), col("bucket_no")))


def with_value_buckets(
    customers: DataFrame,
    measures: Sequence[str],
    num_buckets: int,
    rows: int | None = None,
) -> DataFrame:
    """Add a by-value ``<measure>_bucket`` column per measure. Duplicate boundaries leave a bucket empty."""
    boundaries = compute_exact_boundaries(customers, measures, num_buckets, rows)
    return customers.withColumns(
        {
            f"{measure}_bucket": boundaries.bucket_by_value(measure)
            for measure in measures
        }
    )


def _bucket_expr(measure: str, boundary_conditions: Sequence[str]) -> Column:
    increments = "".join(f" + int({condition})" for condition in boundary_conditions)
    return expr(f"CASE WHEN {measure} IS NOT NULL THEN 1{increments} END")


def _to_sql_literal(value: Decimal | float | int) -> str:
    if isinstance(value, float):
        return f"double('{value!r}')"
    return str(int(value)) if value == int(value) else f"{value:f}BD"
