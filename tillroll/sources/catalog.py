"""Default segment catalog for shops that don't provide their own."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import SEGMENT_CATALOG_SCHEMA
from tillroll.sources.tables import create_small_table

# Columns: segment, description, recommendation, color, icon.
_DEFAULT_CATALOG_ENTRIES = (
    (
        "Champions",
        "Recent, frequent and high-spending.",
        "Give first access to new ranges.",
        "#15803D",
        "👑",
    ),
    (
        "Loyal Customers",
        "Regular buyers with good spend.",
        "Introduce the upper ranges.",
        "#0F766E",
        "💎",
    ),
    (
        "Potential Loyalists",
        "Recent, with a few orders.",
        "Invite to the loyalty scheme.",
        "#0284C7",
        "📈",
    ),
    (
        "Recent Customers",
        "Just placed a small order.",
        "Follow up with a welcome offer.",
        "#2563EB",
        "🆕",
    ),
    (
        "Promising",
        "Fairly recent, modest spend.",
        "Show what goes with their order.",
        "#7C3AED",
        "🎯",
    ),
    (
        "Need Attention",
        "Good buyers who are slowing.",
        "Send an offer with a deadline.",
        "#EA580C",
        "⏰",
    ),
    (
        "About to Sleep",
        "Light buyers going quiet.",
        "Remind them of the best sellers.",
        "#CA8A04",
        "🌗",
    ),
    (
        "At Risk",
        "Middling value, long absent.",
        "Write personally and add a voucher.",
        "#DC2626",
        "🚩",
    ),
    (
        "Can't Lose",
        "High value, long absent.",
        "Call and ask what would bring them back.",
        "#991B1B",
        "📞",
    ),
    (
        "Hibernating",
        "Low value, absent for months.",
        "Include in seasonal sales only.",
        "#64748B",
        "🐻",
    ),
    (
        "Lost",
        "Low value, absent the longest.",
        "Try once more, then stop mailing.",
        "#334155",
        "🚪",
    ),
)


def build_default_catalog(spark: SparkSession) -> DataFrame:
    """Build the default catalog, with one row per named segment."""
    return create_small_table(spark, _DEFAULT_CATALOG_ENTRIES, SEGMENT_CATALOG_SCHEMA)
