"""End-to-end jobs on raw lines: the full batch pipeline, the dashboard refresh and the exploratory analysis.

Only cleaning, scoring and clustering depend on each other. Reports run concurrently with clustering, whose short
iterations leave executors idle. No job scans the raw lines more than three times, and a single order-level rollup
of the clean lines feeds both the customer table and the sales metrics.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit
from pyspark.sql.types import NumericType

from tillroll.operators import campaigns, distributions, profiling, segments
from tillroll.operators.cleaning import clean_lines
from tillroll.plans import cleaning, clustering, scoring
from tillroll.plans.outputs import JobResult, publish_reports
from tillroll.runtime.checkpoints import materialize
from tillroll.runtime.concurrency import run_concurrently
from tillroll.settings import ClusteringSettings, ScoringSettings
from tillroll.sources.csv_tables import write_csv
from tillroll.sources.schemas import CUSTOMERS_SCHEMA
from tillroll.sources.tables import write_table

SAMPLE_ROWS = 50

# Sections of the exploratory analysis in display order, each mapped to the key columns that identify its rows.
_EXPLORATION_SECTIONS = {
    "dataset_overview": (),
    "null_profile": ("column_name",),
    "top_countries": ("country",),
    "cleaning_funnel": ("step_name",),
    "cleaning_summary": (),
    "measure_statistics": ("metric",),
    "histograms": ("metric", "bin_no"),
    "segment_distribution": ("segment",),
    "score_matrix": ("r_score",),
    "segment_zscores": ("segment", "metric"),
    "segment_revenue": ("segment",),
    "kmeans_sweep": ("k", "cluster_id"),
    "kmeans_quality": ("labelling",),
    "dbscan_grid": ("eps", "min_samples"),
    "method_comparison": ("method_name",),
    "cluster_profiles": ("labelling", "cluster_id"),
    "segment_summary": ("segment",),
    "marketing_actions": ("segment_name",),
}


def run_full_pipeline(
    raw_lines: DataFrame,
    folder: str,
    scoring_settings: ScoringSettings = ScoringSettings(),
    clusters: ClusteringSettings = ClusteringSettings(),
) -> JobResult:
    """Run profiling, cleaning, scoring and clustering, and write the customers with the lowest IDs to ``sample.csv``."""
    orders, raw_profile = run_concurrently(
        lambda: _materialize_order_rollup(cleaning.save_clean_lines(raw_lines, folder)),
        lambda: cleaning.profile_raw(raw_lines, folder, with_funnel=True),
    )
    customers = scoring.save_customers(orders, folder, scoring_settings)
    clustering_result, *reports = run_concurrently(
        lambda: clustering.run_clustering(customers, folder, clusters),
        lambda: cleaning.summarize_cleaning(
            raw_profile["cleaning_funnel"], orders, folder
        ),
        lambda: scoring.report_customers(customers, folder),
    )
    result_df = clustering_result.table.select(
        *CUSTOMERS_SCHEMA.names, "kmeans_cluster"
    )
    max_sampled_id = (
        export_sample(result_df, folder).select(F.max("customer_id")).scalar()
    )
    flagged_df = result_df.withColumn("in_sample", col("customer_id") <= max_sampled_id)
    return JobResult(
        flagged_df, reduce(or_, [raw_profile, *reports, clustering_result.reports])
    )


def run_from_sources(
    spark: SparkSession,
    sources: Mapping[str, str],
    folder: str,
    scoring_settings: ScoringSettings = ScoringSettings(),
    clusters: ClusteringSettings = ClusteringSettings(),
    force: bool = False,
) -> JobResult:
    """Ingest CSV sources, call ``run_full_pipeline`` and add an ``origin`` column. Already landed lines are reused."""
    landed_df = cleaning.land_raw_lines(spark, sources, folder, force)
    result = run_full_pipeline(
        landed_df.drop("origin"), folder, scoring_settings, clusters
    )
    return result._replace(
        table=result.table.withColumn(
            "origin", landed_df.select("origin").limit(1).scalar()
        )
    )


def export_sample(
    customers: DataFrame, folder: str, num_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Write the customers with the lowest IDs to ``sample.csv`` for manual inspection."""
    return write_csv(
        customers.orderBy("customer_id").limit(num_rows), f"{folder}/sample.csv"
    )


def refresh_dashboard(
    raw_lines: DataFrame,
    catalog: DataFrame,
    folder: str,
    scoring_settings: ScoringSettings = ScoringSettings(),
    clusters: ClusteringSettings = ClusteringSettings(),
) -> JobResult:
    """Publish all dashboard tables and return the row of headline KPIs as the result table.

    The raw lines are read once, so the tables stay consistent even if new lines arrive during the run.
    """
    orders = _materialize_order_rollup(cleaning.save_clean_lines(raw_lines, folder))
    customers = scoring.save_customers(orders, folder, scoring_settings)
    clustering_result, kpi_reports, segment_reports, *_ = run_concurrently(
        lambda: clustering.run_clustering(customers, folder, clusters),
        lambda: publish_reports(
            folder,
            headline=profiling.compute_headline_kpis(
                profiling.compute_sales_stats_from_orders(orders)
            ),
        ),
        lambda: _report_segments(customers, catalog, folder, scoring_settings.levels),
        lambda: scoring.export_customers(customers, folder),
        lambda: write_table(
            campaigns.sample_segments(customers), f"{folder}/scatter_sample"
        ),
    )
    return JobResult(
        kpi_reports["headline"],
        {**kpi_reports, **segment_reports, **clustering_result.reports},
    )


def run_exploration(
    raw_lines: DataFrame,
    catalog: DataFrame,
    folder: str,
    scoring_settings: ScoringSettings = ScoringSettings(),
    clusters: ClusteringSettings = ClusteringSettings(),
) -> JobResult:
    """Publish all exploratory analysis reports and write ``study``, which combines them in long format."""
    orders, raw_profile = run_concurrently(
        lambda: _materialize_order_rollup(clean_lines(raw_lines)),
        lambda: cleaning.profile_raw(raw_lines, folder, with_funnel=True),
    )
    customers = scoring.save_customers(orders, folder, scoring_settings)
    report_groups = run_concurrently(
        lambda: clustering.run_clustering(customers, folder, clusters).reports,
        lambda: cleaning.summarize_cleaning(
            raw_profile["cleaning_funnel"], orders, folder
        ),
        lambda: publish_reports(
            folder, measure_statistics=distributions.describe_measures(customers)
        ),
        lambda: _report_segments(customers, catalog, folder, scoring_settings.levels),
    )
    reports = reduce(or_, report_groups, raw_profile)
    sections = {name: reports[name] for name in _EXPLORATION_SECTIONS}
    return JobResult(
        write_table(_unpivot_reports(sections), f"{folder}/study"), sections
    )


def _materialize_order_rollup(lines: DataFrame) -> DataFrame:
    return materialize(profiling.build_order_rollup(lines))


def _report_segments(
    customers: DataFrame, catalog: DataFrame, folder: str, levels: int
) -> dict[str, DataFrame]:
    return publish_reports(
        folder,
        segment_distribution=segments.segment_distribution(customers),
        segment_revenue=segments.segment_revenue(customers),
        segment_summary=segments.build_segment_summary(customers, catalog),
        marketing_actions=segments.marketing_actions(customers, catalog),
        segment_zscores=segments.compute_segment_zscores(customers),
        histograms=distributions.compute_histograms(customers),
        score_matrix=distributions.score_matrix(customers, levels),
    )


def _unpivot_reports(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the reports to one row per ``section``, ``item`` and ``figure``, with a numeric or a text value."""
    unpivoted_dfs = []
    for section_no, (section, report) in enumerate(sections.items(), 1):
        key_cols = _EXPLORATION_SECTIONS[section]
        stack_args = [
            (
                f"'{field.name}', double({field.name}), string(NULL)"
                if isinstance(field.dataType, NumericType)
                else f"'{field.name}', double(NULL), string({field.name})"
            )
            for field in report.schema
            if field.name not in key_cols
        ]
        unpivoted_dfs.append(
            report.select(
                lit(section_no).alias("section_no"),
                lit(section).alias("section"),
                (concat_ws(" / ", *key_cols) if key_cols else lit("all")).alias("item"),
                expr(
                    f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (figure, number_value, text_value)"
                ),
            )
        )
    return reduce(DataFrame.unionByName, unpivoted_dfs).coalesce(1)
