"""Tests for how many times each batch job scans the raw lines, which dominates its cost on large datasets."""

import pytest

from tests.shops import EDGE_CASE_LINES
from tillroll.plans import cleaning, segmentation
from tillroll.settings import ClusteringSettings
from tillroll.sources.shop import ShopTables

SMALL_GRID_SETTINGS = ClusteringSettings(
    k_values=(2,), eps_values=(9.0,), min_samples_values=(3,)
)


@pytest.mark.parametrize(
    ("job", "scans"), [("cleaning", 2), ("full run", 3), ("study", 3)]
)
def test_raw_lines_scan_count(spark, odd_shop, tmp_path, job, scans):
    tables = ShopTables(spark, odd_shop)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = tables.invoice_lines.mapInArrow(count_rows, tables.invoice_lines.schema)
    output_dir = str(tmp_path)
    jobs = {
        "cleaning": lambda: cleaning.run_cleaning(raw_df, output_dir),
        "full run": lambda: segmentation.run_full_pipeline(
            raw_df, output_dir, clusters=SMALL_GRID_SETTINGS
        ),
        "study": lambda: segmentation.run_exploration(
            raw_df, tables.segment_catalog, output_dir, clusters=SMALL_GRID_SETTINGS
        ),
    }
    jobs[job]().table.collect()
    assert rows_read.value == scans * len(EDGE_CASE_LINES)
