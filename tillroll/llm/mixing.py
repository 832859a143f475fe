"""Mix sources to target weights using systematic sampling (Madow 1949)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillroll.errors import SettingsError
from tillroll.llm.core.documents import (
    DOC_KEY_COLUMNS,
    join_on_document_key,
    document_key,
    unpack_row,
    word_count,
)
from tillroll.llm.core.stages import settle
from tillroll.sources.tables import create_small_table

# A mapping from source to weight, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

# Fixed-point sums are exact, so they do not depend on how rows are partitioned.
_COPIES_TYPE = "decimal(30, 12)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target`` and ``copies`` per row.

    Sizes are in words. A total of ``budget`` times the corpus size is allocated to the sources by weight. Each
    target is capped at ``max_epochs`` times its source's size, and the excess is redistributed. Within a source,
    documents are sorted by size and their expected copies are accumulated from one random offset; a document is
    sampled once for every integer that the running total crosses. A source therefore misses its target by at
    most its largest document, and the same seed gives the same mix.

    Null and empty texts have size zero, and long texts are not truncated. Null is treated as a regular source;
    a source without a weight is not sampled. Ties in size are broken by hash, and duplicate rows are counted
    separately. Other columns are ignored, and empty input gives an empty result.
    """
    return _build_mix_plan(docs, weights, budget, max_epochs, seed).drop(
        *DOC_KEY_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply the ``plan_mix`` plan, returning one row per document copy, numbered from 1 by ``copy_no``."""
    sampled = _build_mix_plan(docs, weights, budget, max_epochs, seed).filter(
        "copies > 0"
    )
    copy_counts = settle(
        sampled.groupBy(DOC_KEY_COLUMNS).agg(F.sum("copies").alias("copies"))
    )
    sampled_docs = join_on_document_key(
        docs, copy_counts, "inner", also=["source"]
    ).dropDuplicates(DOC_KEY_COLUMNS)
    exploded = sampled_docs.withColumn("copy_no", explode(sequence(lit(1), "copies")))
    return unpack_row(exploded, {"copy_no": col("copy_no")})


def with_running_total(
    df: DataFrame, value_col: str, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``total``, the inclusive running sum of ``value_col`` within each group, for groups of any size.

    Rows are range-partitioned and summed within each partition; only the partition totals go to a single task.
    Range boundaries are sampled, so the partitioning is materialized before both sums read it.
    """
    partitioned = settle(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "range", spark_partition_id()
        )
    )
    partition_sums = partitioned.groupBy(group_col, "range").agg(
        F.sum(value_col).alias("sum")
    )
    offset_window = (
        Window.partitionBy(group_col)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partition_sums.select(
        group_col,
        "range",
        coalesce(F.sum("sum").over(offset_window), lit(0)).alias("offset"),
    )
    running_window = (
        Window.partitionBy(group_col, "range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Cast the sums back to the input type, because Spark reduces decimal scale once precision would exceed 38 digits.
    value_type = df.schema[value_col].dataType
    total = col("offset").cast(value_type) + F.sum(value_col).over(running_window).cast(
        value_type
    )
    return partitioned.join(offsets, [group_col, "range"]).select(
        *df.columns, total.alias("total")
    )


def _build_mix_plan(
    docs: DataFrame, weights: Weights, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget) < 0 or max_epochs < 1:
        raise SettingsError(
            "A mix needs weights, none of them or the budget negative, and at least one epoch."
        )

    doc_sizes = settle(
        docs.select(
            *document_key("source"),
            "doc_id",
            _source_join_key().alias("pool"),
            word_count().alias("size")
        )
    )
    source_sizes = doc_sizes.groupBy("pool").agg(F.sum("size").alias("source_size"))
    targets = _allocate_targets(
        settle(_with_weights(source_sizes, weights)), budget, max_epochs
    )

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        _COPIES_TYPE
    )
    sampling_frame = doc_sizes.join(targets, "pool").withColumns(
        {"expected": expected_copies, "lot": xxhash64(lit(seed), *DOC_KEY_COLUMNS)}
    )
    running_totals = with_running_total(
        settle(sampling_frame), "expected", "pool", ["size", "lot"]
    )
    shifted_total = col("total") + (
        pmod(xxhash64(lit(seed), "pool"), lit(10**9)) / 10**9
    ).cast(_COPIES_TYPE)
    copies = (floor(shifted_total) - floor(shifted_total - col("expected"))).cast(
        "bigint"
    )
    return running_totals.select(
        *DOC_KEY_COLUMNS,
        "doc_id",
        "pool.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies")
    )


def _source_join_key() -> Column:
    """Return a null-safe join key for the source that sorts nulls last."""
    return struct(
        isnull("source").alias("is_null"), col("source").cast("string").alias("source")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_small_table(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return sources.join(
            weights_df.select(_source_join_key().alias("pool"), "weight"),
            "pool",
            "left",
        ).fillna({"weight": 0})
    ranked = with_running_total(
        sources.withColumn("one", lit(1).cast("bigint")), "one", "one", ["pool"]
    )
    weight = lit([float(weight) for weight in weights])[
        (col("total") - 1) % len(weights)
    ]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Increase the words per unit of weight until the budget is allocated or every weighted source is capped."""
    size = col("source_size")
    weight = col("weight")
    words_per_weight, capped_count = 0.0, None
    while True:
        is_capped = weight * words_per_weight > size * max_epochs
        stats = sources.agg(
            count_if(is_capped).alias("full"),
            (
                F.sum(size) * budget
                - F.sum(when(is_capped, size * max_epochs).otherwise(0))
            ).alias("words"),
            F.sum(when(~is_capped, weight.cast("decimal(28, 15)")))
            .cast("double")
            .alias("weight"),
        ).first()
        if stats.full == capped_count or not stats.weight:
            return sources.select(
                "pool",
                size,
                least(weight * words_per_weight, size * max_epochs).alias("target"),
            )
        words_per_weight = max(words_per_weight, stats.words / stats.weight)
        capped_count = stats.full
