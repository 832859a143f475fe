"""The commands. Each runs a job and returns small reports, printed whole; its docstring is its help text."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, lit

from tillroll.cli.options import Invocation
from tillroll.operators import forecasting, history, rfm, search, segments
from tillroll.plans import (
    cleaning,
    clustering,
    incremental,
    marketing,
    scoring,
    segmentation,
    snapshots,
)
from tillroll.queries.registry import get_all_queries
from tillroll.runtime.checkpoints import materialize, new_scratch_folder
from tillroll.sources import files
from tillroll.sources.tables import create_small_table, write_table
from tillroll.streaming import customers, feed
from tillroll.streaming.baseline import Baseline
from tillroll.streaming.connectors import RunningJob, await_all

Reports = Mapping[str, DataFrame]

_SCORING_OPTIONS = "analysis-date levels"
_CLUSTERING_OPTIONS = "k-range seed eps min-samples"
_STREAMING_OPTIONS = "interval files-per-batch expected-gb"

_PREVIEW_ROWS = 60


class Command(NamedTuple):
    """A function and the names of the options that it takes."""

    run: Callable[[Invocation], Reports]
    required: list[str]
    optional: list[str]


COMMANDS: dict[str, Command] = {}


def _register_command(required: str, optional: str = "") -> Callable:
    """Offer a function as the command of its name, with the listed options; ``a|b`` asks for one of two."""

    def register(run: Callable[[Invocation], Reports]) -> Callable:
        COMMANDS[run.__name__.replace("_", "-")] = Command(
            run, required.split(), optional.split()
        )
        return run

    return register


@_register_command("sources output", "force")
def land(call: Invocation) -> Reports:
    """Land the first available CSV source as raw_lines, unless that has been done."""
    return {"landed_lines": call.landed.groupBy("origin").count()}


@_register_command("raw output", "date-format")
def profile(call: Invocation) -> Reports:
    """Report the size, gaps and main countries of the raw lines."""
    return cleaning.profile_raw(call.raw, call.output)


@_register_command("raw output", "date-format keep-rejected export-csv")
def clean(call: Invocation) -> Reports:
    """Write clean_lines and report what was removed."""
    raw = call.raw
    job = cleaning.run_cleaning(raw, call.output)
    if call.options.keep_rejected:
        cleaning.save_rejected_lines(raw, call.output)
    if call.options.export_csv or not files.holds_parquet(call.spark, call.options.raw):
        cleaning.export_clean_lines(job.table, call.output)
    return job.reports


@_register_command("clean output", _SCORING_OPTIONS)
def score(call: Invocation) -> Reports:
    """Write the customer table, as Parquet and as CSV."""
    job = scoring.run_scoring(call.lines, call.output, call.scoring)
    scoring.export_customers(job.table, call.output)
    return job.reports


@_register_command("customers output", _CLUSTERING_OPTIONS)
def cluster(call: Invocation) -> Reports:
    """Choose the best K-Means and DBSCAN models, and label, compare and profile with them."""
    return clustering.run_clustering(
        call.customers, call.output, call.clustering
    ).reports


@_register_command(
    "raw|sources output", f"force date-format {_SCORING_OPTIONS} {_CLUSTERING_OPTIONS}"
)
def run(call: Invocation) -> Reports:
    """Profile, clean, score and cluster in one go; with --sources, land the raw lines first."""
    return segmentation.run_full_pipeline(
        call.raw, call.output, call.scoring, call.clustering
    ).reports


@_register_command(
    "raw|sources output",
    f"force date-format catalog {_SCORING_OPTIONS} {_CLUSTERING_OPTIONS}",
)
def dashboard(call: Invocation) -> Reports:
    """Publish all tables behind the dashboard."""
    job = segmentation.refresh_dashboard(
        call.raw, call.catalog, call.output, call.scoring, call.clustering
    )
    return {"headline": job.table}


@_register_command(
    "raw|sources output",
    f"force date-format catalog {_SCORING_OPTIONS} {_CLUSTERING_OPTIONS}",
)
def explore(call: Invocation) -> Reports:
    """Produce the full study, from data quality to marketing actions."""
    return segmentation.run_exploration(
        call.raw, call.catalog, call.output, call.scoring, call.clustering
    ).reports


@_register_command("ids customers clean")
def lookup(call: Invocation) -> Reports:
    """Show some customers' scores and latest lines."""
    requests = create_small_table(
        call.spark, enumerate(call.options.ids, 1), "request_id bigint, typed_id string"
    )
    return {
        "customers": materialize(
            search.look_up_customers(requests, call.customers)
        ).orderBy("request_id"),
        "latest_lines": materialize(
            search.get_recent_lines(requests, call.lines)
        ).orderBy("customer_id", "place"),
    }


@_register_command("by customers output", "catalog")
def group_report(call: Invocation) -> Reports:
    """Report size, revenue, means, z-scores and recommendation by any columns of the customer table."""
    return _save_and_preview(
        segments.group_report(call.customers, call.catalog, call.options.by),
        "group_report",
        call,
    )


@_register_command("clean output", "months resume")
def backfill(call: Invocation) -> Reports:
    """Write month-end snapshots of the customer table, and each customer's segment history."""
    saved = snapshots.backfill_snapshots(
        call.lines, call.output, call.options.months, call.options.resume
    )
    snapshots.save_segment_history(saved, call.output)
    return {
        "segment_trend": history.segment_trend(saved).orderBy(
            desc("month_start"), "segment"
        )
    }


@_register_command("feed output", "clean")
def merge(call: Invocation) -> Reports:
    """Merge a batch of messages into the saved customer totals. The first run needs --clean, the history."""
    ledger = incremental.CustomerTotalsStore(call.spark, call.output)
    if call.options.clean:
        ledger.start(call.lines)
    ledger.merge(call.feed_batch)
    return {"customers": ledger.totals.read().groupBy("change_type").count()}


@_register_command("clean output", _SCORING_OPTIONS)
def send_changes(call: Invocation) -> Reports:
    """Rescore everyone and write the segment changes since the last run."""
    register = incremental.SegmentChangeStore(call.spark, call.output)
    changes = register.publish_changes(rfm.segment_customers(call.lines, call.scoring))
    return {"changes": changes.groupBy("change_type").count()}


@_register_command("clean customers output", "catalog seed")
def campaign(call: Invocation) -> Reports:
    """Export the win-back audience, and split every segment into treatment and control."""
    audience = marketing.export_winback_audience(
        call.lines, call.customers, call.catalog, call.output
    )
    arms = marketing.save_test_split(call.customers, call.output, call.options.seed)
    return {
        "audience": audience.groupBy("segment").count(),
        "test_arms": arms.groupBy("arm").count(),
    }


@_register_command("clean customers output")
def offers(call: Invocation) -> Reports:
    """Write the products that are bought together, and three offers for each customer."""
    saved = marketing.save_product_recommendations(
        call.lines, call.customers, call.output
    )
    return {"offers": saved.groupBy("segment").count()}


@_register_command("clean output", "horizon-days")
def forecast(call: Invocation) -> Reports:
    """Train, test and save the spend and churn models."""
    examples = forecasting.build_train_test_split(call.lines, call.options.horizon_days)
    spend = marketing.save_forecast(
        forecasting.forecast_spend(examples), f"{call.output}/spend"
    )
    churn = marketing.save_forecast(
        forecasting.forecast_churn(examples), f"{call.output}/churn"
    )
    return {
        "spend_test_error": spend.reports["test_error"],
        "churn_test_error": churn.reports["test_error"],
    }


@_register_command("feed output", _STREAMING_OPTIONS)
def stream_feed(call: Invocation) -> Reports:
    """Stream the feed into the clean table, the daily figures and the quality monitor."""
    return _count_table_rows(
        clean_lines=feed.clean_stream(
            call.feed_stream, call.destination("clean_messages")
        ),
        daily=feed.track_daily_figures(call.feed_stream, call.destination("daily")),
        quality=feed.monitor_quality(call.feed_stream, call.destination("quality")),
    )


@_register_command("raw output", _STREAMING_OPTIONS)
def stream_metrics(call: Invocation) -> Reports:
    """Keep every customer's totals current as files of raw lines arrive."""
    return _count_table_rows(
        metrics=customers.track_metrics(call.raw_stream, call.destination("metrics"))
    )


@_register_command("feed clean analysis-date output", f"model {_STREAMING_OPTIONS}")
def stream_buyers(call: Invocation) -> Reports:
    """Rescore buyers and flag comebacks as messages arrive; with --model, assign clusters too."""
    messages = call.feed_stream
    anchor = call.options.analysis_date
    model = (
        clustering.load_model(call.spark, call.options.model)
        if call.options.model
        else None
    )
    baseline = Baseline.freeze(call.lines, f"{call.output}/baseline")
    jobs = {
        "scores": customers.score_buyers(
            messages, baseline, anchor, call.destination("scores")
        ),
        "alerts": customers.alert_on_reactivations(
            messages, baseline.customers, call.destination("alerts")
        ),
    }
    if model:
        destination = call.destination("clusters")
        jobs["clusters"] = customers.assign_buyer_clusters(
            messages, baseline, anchor, model, destination
        )
    return _count_table_rows(**jobs)


@_register_command("")
def list_queries(call: Invocation) -> Reports:
    """List the ready-made queries by topic."""
    topics = defaultdict(list)
    for name, function in get_all_queries().items():
        topics[function.__module__.rpartition(".")[2]].append((name, function.__doc__))
    return {
        topic: create_small_table(call.spark, rows, "name string, result string")
        for topic, rows in topics.items()
    }


@_register_command("name tables", "output")
def query(call: Invocation) -> Reports:
    """Run one of the ready-made queries and save its result as Parquet, by default in a scratch folder."""
    return _save_and_preview(
        get_all_queries()[call.options.name](call.spark, call.options.tables),
        call.options.name,
        call,
    )


def _save_and_preview(result: DataFrame, name: str, call: Invocation) -> Reports:
    """Save a result of any size whole, and show where it is and how it starts."""
    location = (
        f"{call.output}/{name}" if call.output else new_scratch_folder(call.spark, name)
    )
    saved = write_table(result, location)
    summary = saved.agg(count("*").alias("rows")).withColumn("location", lit(location))
    return {"saved": summary, "first_rows": saved.limit(_PREVIEW_ROWS)}


def _count_table_rows(**jobs: RunningJob) -> Reports:
    await_all(list(jobs.values()))
    return {
        name: job.read().agg(count("*").alias("rows")) for name, job in jobs.items()
    }
