"""Every report with reference SQL equals it on the small and the odd tables."""

import pytest

from tests.conftest import data_dir
from tests.oracle import compare
from tunestack.plans import jobs, sql

ORDERED = {"shopping_list_preview", "playlist_stats_preview", "top_artists", "top_tracks"}
ON_ODD = ["library_index_build", "playlist_entries_load", "track_matching", "shopping_list", "orphaned_tracks",
          "playlist_stats", "coverage_summary", "m3u8_lines", "export_log", "playlist_catalog",
          "playlist_header_check", "library_index_upsert", "reindex_candidates", "change_feed_lateness",
          "key_variants", "match_confidence", "tolerance_sweep", "position_order_conflicts",
          "library_changes_clean", "untagged_files", "playlist_missing_tracks"]


@pytest.mark.parametrize("name", sorted(sql.REFERENCE_SQL))
def test_matches_reference_sql(spark, name):
    folder = data_dir("sf0.001")
    ok, msg = compare(getattr(jobs, name)(spark, folder), folder, sql.REFERENCE_SQL[name], name in ORDERED)
    assert ok, msg


@pytest.mark.parametrize("name", ON_ODD)
def test_matches_reference_sql_on_odd_rows(spark, name):
    folder = data_dir("odd")
    ok, msg = compare(getattr(jobs, name)(spark, folder), folder, sql.REFERENCE_SQL[name], name in ORDERED)
    assert ok, msg
