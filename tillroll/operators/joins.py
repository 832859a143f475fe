"""Skew-aware joins between fact tables and lookup tables."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    left,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tillroll.runtime import limits
from tillroll.runtime.checkpoints import materialize_observing

_SLOT_BYTES = 16

# Skewed keys are detected from a sample of the fact table. A key gets one salt per fixed-size slice of the
# sample that it fills, so the number of slices bounds the number of skewed keys.
_SAMPLE_FRACTION = 0.01
_MAX_SALTS = 100_000
_MIN_SAMPLED_ROWS_PER_SALT = 5

_MAX_RANGES = 127


class LookupTable:
    """A materialized table with few rows per key, whose estimated size determines the join strategy.

    Within the broadcast limit it is broadcast, so the fact table is not shuffled. Above the limit, skewed
    keys are salted in proportion to their row count. Adaptive query execution (AQE) cannot handle skew in
    a join that feeds an aggregation on the same key.
    """

    def __init__(self, table: DataFrame) -> None:
        row_bytes = sum(
            _estimate_value_bytes(col(field.name), field.dataType)
            for field in table.schema
        )
        self.table, observed = materialize_observing(
            table, rows=count(lit(1)), size=F.sum(lit(row_bytes))
        )
        self.rows = observed.rows
        self.is_small = (observed.size or 0) <= limits.MAX_BROADCAST_BYTES.of(
            table.sparkSession
        )

    @property
    def hinted(self) -> DataFrame:
        """The table, with a broadcast hint if it is small. Sufficient for joins without skewed keys."""
        return broadcast(self.table) if self.is_small else self.table

    def join_to(
        self,
        facts_df: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        skewed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Return the equivalent of ``facts_df.join(table, on, how)`` for an inner, left, semi or anti join.

        If ``facts_df`` is expensive to compute, pass a cheaper DataFrame with the same key skew as ``skewed_like``.
        """
        join_keys = [on] if isinstance(on, str) else list(on)
        if self.is_small:
            return facts_df.join(self.hinted, join_keys, how)

        # Hashing gives keys a fixed width and treats null like any other key. A collision only adds salts.
        dtypes = dict(self.table.dtypes)
        key_hash = xxhash64(*(col(name).try_cast(dtypes[name]) for name in join_keys))
        skewed_keys_df = broadcast(
            _find_skewed_keys(
                facts_df if skewed_like is None else skewed_like, key_hash
            )
        )

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_salt_count_df = (
                df.withColumn("_key", key_hash)
                .join(skewed_keys_df, "_key", "left")
                .fillna({"_salts": 1})
            )
            return with_salt_count_df.withColumn("_salt", salt).drop("_key", "_salts")

        # Salt by input partition ID, not randomly or by row order, so task retries are deterministic.
        salted_facts_df = add_salt(facts_df, spark_partition_id() % col("_salts"))
        replicated_lookup_df = add_salt(
            self.table, explode(sequence(lit(0), col("_salts") - 1))
        )
        return salted_facts_df.join(
            replicated_lookup_df, [*join_keys, "_salt"], how
        ).drop("_salt")


def join_lookup(
    facts_df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table to a single-use lookup table; see ``LookupTable``."""
    return LookupTable(table).join_to(facts_df, on, how)


def build_key_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a range predicate covering every batch value, for data skipping on a table sorted by ``column``.

    Values that differ in first character or length, such as two invoice number series, get separate ranges.
    The predicate has a bounded number of simple comparisons, which can be pushed down to Parquet statistics.
    """
    value = col(column)
    value_str = col(column).cast("string")
    range_id = pmod(
        F.hash(left(value_str, lit(1)), length(value_str)), lit(_MAX_RANGES)
    )
    bounds = [agg_fn(value).cast("string") for agg_fn in (F.min, F.max)]
    data_type = batch_df.schema[column].dataType
    range_predicates = [
        value.between(lit(low).cast(data_type), lit(high).cast(data_type))
        for _, low, high in sorted(batch_df.groupBy(range_id).agg(*bounds).collect())
    ]
    return reduce(or_, range_predicates, value.isNull())


def _find_skewed_keys(facts_df: DataFrame, key_hash: Column) -> DataFrame:
    """Return each skewed ``_key`` with its number of ``_salts``. Sampling affects partitioning, never join results."""
    counts_df = (
        facts_df.select(key_hash.alias("_key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("_key")
        .count()
    )
    counts_df, observed = materialize_observing(counts_df, sampled=F.sum("count"))
    rows_per_salt = max(
        _MIN_SAMPLED_ROWS_PER_SALT, (observed.sampled or 0) / _MAX_SALTS
    )
    salt_count = ceil(col("count") / rows_per_salt).cast("int")
    return counts_df.filter(salt_count > 1).select("_key", salt_count.alias("_salts"))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the size in bytes of a value in a broadcast table, erring on the high side."""
    if isinstance(data_type, StringType):
        return _SLOT_BYTES + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            _SLOT_BYTES,
        )
    if isinstance(data_type, ArrayType):
        element_bytes = aggregate(
            value,
            lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return _SLOT_BYTES + coalesce(element_bytes, lit(0))
    return _SLOT_BYTES
