"""Product co-purchase similarity and the customer recommendations derived from it."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from tillroll.operators.joins import LookupTable
from tillroll.operators.ranking import with_rank
from tillroll.runtime.checkpoints import materialize
from tillroll.runtime.session import get_shuffle_partitions

# Baskets are split into chunks of at most this many products, so row and task sizes stay bounded for large baskets.
_PIECE_PRODUCTS = 1024

# Approximate number of purchases per task, small enough to aggregate their candidates in memory.
_MAX_ITEMS_PER_TASK = 100_000

_BASKET_KEYS = ["customer_id", "invoice"]


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Return the distinct products in each basket, where a basket is a (customer, invoice) pair."""
    return materialize(
        lines.filter(col("stock_code").isNotNull())
        .select(*_BASKET_KEYS, "stock_code")
        .distinct()
    )


def related_products(items: DataFrame, count: int = 10) -> DataFrame:
    """Return the most similar ``related_code``s for each ``stock_code``, breaking ties by code point order.

    ``similarity`` is the Jaccard index: baskets containing both products divided by baskets containing either.
    """
    basket_counts = materialize(
        items.groupBy("stock_code").agg(F.count("*").alias("baskets"))
    )
    indexed = with_rank(basket_counts, ["stock_code"]).select(
        *basket_counts.columns, col("rank").cast("int").alias("product")
    )
    products = LookupTable(indexed)
    cooccurrences = _count_cooccurrences(
        products.join_to(items, "stock_code").select(*_BASKET_KEYS, "product")
    )

    # Each pair occurs once, so these joins have no hot keys.
    other_products = products.hinted.toDF("related_code", "other_baskets", "other")
    union_size = col("baskets") + col("other_baskets") - col("both")
    pair_counts = cooccurrences.join(products.hinted, "product").join(
        other_products, "other"
    )
    symmetric_pairs = pair_counts.select(
        expr("stack(2, product, other, other, product) AS (product, other)"),
        (col("both") / union_size).alias("similarity"),
    )
    top_pairs = (
        _top_n_by_similarity(symmetric_pairs, "product", "other", count)
        .join(products.hinted, "product")
        .join(other_products, "other")
    )
    return top_pairs.select("stock_code", "place", "related_code", "similarity")


def product_offers(items: DataFrame, related: DataFrame, count: int = 3) -> DataFrame:
    """Recommend to each customer the related products most similar to one they bought (``because_of``).

    Products they already bought are excluded. Ties are broken by product code in code point order.
    """
    # A global ``rank`` sorts all links in offer order. Self-links get rank 0, which flags a product as already bought.
    ranked = with_rank(
        related.withColumn("negated", -col("similarity")),
        ["negated", "related_code", "stock_code"],
    )
    link_details = LookupTable(
        ranked.select("rank", "stock_code", "related_code", "similarity")
    )
    self_links = related.select(
        lit(0).alias("rank"), col("related_code").alias("stock_code"), "related_code"
    )
    links = LookupTable(
        link_details.table.drop("similarity").unionByName(self_links.distinct())
    )

    # Repartition by customer first, so the large candidate set is ranked locally and only the offers are shuffled.
    num_partitions = max(
        items.sparkSession.sparkContext.defaultParallelism,
        math.ceil(items.count() / _MAX_ITEMS_PER_TASK),
    )
    purchases = (
        items.select("customer_id", "stock_code")
        .distinct()
        .repartition(num_partitions, "customer_id")
    )
    purchase_links = links.join_to(purchases, "stock_code", skewed_like=items)
    candidates = (
        purchase_links.groupBy("customer_id", "related_code")
        .agg(F.min("rank").alias("rank"))
        .filter("rank > 0")
    )
    offer_rank = row_number().over(Window.partitionBy("customer_id").orderBy("rank"))
    top_offers = materialize(
        candidates.select("customer_id", "rank", offer_rank.alias("place")).filter(
            col("place") <= count
        )
    )
    return link_details.join_to(top_offers, "rank").selectExpr(
        "customer_id",
        "related_code AS stock_code",
        "stock_code AS because_of",
        "similarity",
        "place",
    )


def _count_cooccurrences(items: DataFrame) -> DataFrame:
    """Count the baskets containing ``both`` products for each pair with ``product`` < ``other``.

    Only baskets that exceed the chunk size are split and self-joined. Pairs are partially aggregated within each
    task, so only counts are shuffled.
    """
    is_large = F.count("*").over(Window.partitionBy(*_BASKET_KEYS)) > _PIECE_PRODUCTS
    chunked_items = items.dropna(subset=_BASKET_KEYS).withColumn(
        "piece", when(is_large, expr(f"product DIV {_PIECE_PRODUCTS}"))
    )
    product_lists = materialize(
        chunked_items.groupBy(*_BASKET_KEYS, "piece").agg(
            collect_list("product").alias("products")
        )
    )
    chunks = product_lists.filter("piece IS NOT NULL")
    chunk_pairs = chunks.join(
        chunks.toDF(*_BASKET_KEYS, "other_piece", "others"), _BASKET_KEYS
    ).filter("piece <= other_piece")
    repartitioned = chunk_pairs.repartition(
        get_shuffle_partitions(items.sparkSession),
        *_BASKET_KEYS,
        "piece",
        "other_piece",
    )
    list_pairs = repartitioned.select("products", "others").union(
        product_lists.filter("piece IS NULL").select("products", "products")
    )
    pairs = list_pairs.select(
        explode("products").alias("product"), "others"
    ).withColumn("other", explode("others"))
    return (
        pairs.filter("product < other")
        .groupBy("product", "other")
        .agg(F.count("*").alias("both"))
    )


def _top_n_by_similarity(
    rows: DataFrame, partition_key: str, tiebreaker: str, count: int
) -> DataFrame:
    # Spark applies the limit within each task before the shuffle, so no task receives all the rows of a large key.
    window = Window.partitionBy(partition_key).orderBy(desc("similarity"), tiebreaker)
    return rows.withColumn("place", row_number().over(window)).filter(
        col("place") <= count
    )
