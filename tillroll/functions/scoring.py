"""Column expressions for RFM scoring and segment assignment."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    least,
    lit,
    log1p,
    rint,
    when,
)

FALLBACK_SEGMENT = "Other"

# Segment names by recency score (rows) and frequency-monetary score (columns). Both axes are 1, 2, 3, 4+.
SEGMENT_GRID = (
    ("Lost", "Lost", "At Risk", "Can't Lose"),
    ("Hibernating", "Hibernating", "Need Attention", "Need Attention"),
    ("About to Sleep", "Promising", "Loyal Customers", "Loyal Customers"),
    ("Recent Customers", "Potential Loyalists", "Loyal Customers", "Champions"),
)

VALUABLE_LAPSED_SEGMENTS = ("At Risk", "Can't Lose")
LAPSED_SEGMENTS = (*VALUABLE_LAPSED_SEGMENTS, "Hibernating", "Lost")


def fm_score(f_score: Column, m_score: Column) -> Column:
    """Return the mean of the frequency and monetary scores, rounded half to even."""
    return rint((f_score + m_score) / 2).cast("int")


def rfm_code(r_score: Column, f_score: Column, m_score: Column) -> Column:
    """Concatenate the three scores into a code such as ``'524'``, or return null if any score is null."""
    return concat(*(score.cast("string") for score in (r_score, f_score, m_score)))


def segment_name(r_score: Column, fm: Column) -> Column:
    """Look up the segment in ``SEGMENT_GRID``, returning ``FALLBACK_SEGMENT`` if either score is null."""
    # Reference each score only once, because a filter on the segment duplicates its whole expression tree.
    row, column = (
        least(coalesce(score, lit(0)), lit(len(SEGMENT_GRID)))
        for score in (r_score, fm)
    )
    grid = from_json(lit(json.dumps(SEGMENT_GRID)), "array<array<string>>")
    return coalesce(get(get(grid, row - 1), column - 1), lit(FALLBACK_SEGMENT))


def clip_at_zero(amount: Column) -> Column:
    """Replace negative amounts with zero. Unlike ``greatest``, this preserves nulls."""
    return when(amount < 0, 0).otherwise(amount)


def log_transform(value: Column) -> Column:
    """Apply ``ln(1 + value)`` to reduce right skew. Negative values return null."""
    return when(value >= 0, log1p(value))
