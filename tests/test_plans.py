"""Plan checks: no Python in the table operators, no Cartesian products,
scans pruned; and empty inputs keep every report's schema."""

import os
import tempfile

import pytest

from tests.conftest import data_dir
from tunestack import schemas
from tunestack.plans import jobs
from tunestack.sources import tables

TABLE_JOBS = ["library_index_build", "playlist_entries_load", "track_matching", "shopping_list", "orphaned_tracks",
              "playlist_stats", "coverage_summary", "unique_missing", "export_log", "playlist_catalog",
              "staged_resolution", "ingest_collisions", "library_index_upsert", "reindex_candidates", "index_diff",
              "key_variants", "match_confidence", "tolerance_sweep", "top_tracks", "top_artists", "file_references",
              "missing_albums"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", [n for n in TABLE_JOBS if hasattr(jobs, n)])
def test_plan_is_jvm_only_and_pruned(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word


def test_entries_scan_reads_only_needed_columns(spark):
    plan = jobs.shopping_list_any_duration(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "added_at" not in plan and "track_uri" not in plan


def test_tables_are_read_as_they_are_stored(spark):
    for name in schemas.INPUTS:
        plan = tables.read_table(spark, data_dir("sf0.001"), name)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in schemas.INPUTS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", ["shopping_list", "orphaned_tracks", "playlist_stats", "m3u8_lines",
                                  "export_log", "ingest_plan", "library_index_upsert", "change_feed_lateness",
                                  "playlist_similarity", "near_duplicate_file_clusters", "tolerance_sweep",
                                  "duration_gap_quantiles", "position_order_conflicts"])
def test_empty_inputs_keep_schema(spark, empty_dir, name):
    full = getattr(jobs, name)(spark, data_dir("sf0.001"))
    empty = getattr(jobs, name)(spark, empty_dir)
    assert empty.schema == full.schema
    expected = 7 if name == "tolerance_sweep" else 0
    assert empty.count() == expected


def test_empty_coverage_is_one_row_of_zeros(spark, empty_dir):
    assert tuple(jobs.coverage_summary(spark, empty_dir).first()) == (0, 0, 0, 0, 0, 0, 0)
