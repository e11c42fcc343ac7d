"""Laws that tie the reports together, and independence from partitioning."""

import pytest

from tests.conftest import data_dir
from tunestack.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_laws(spark, scale):
    folder = data_dir(scale)
    summary = jobs.coverage_summary(spark, folder).first()
    stats = jobs.playlist_stats(spark, folder).collect()
    assert summary.Matched + summary.Missing == summary.Tracks == sum(r.Total_Tracks for r in stats)
    assert summary.Playlists == len(stats)
    assert summary.Unique_Missing == jobs.shopping_list(spark, folder).count() \
        == jobs.unique_missing(spark, folder).first()[0]
    assert summary.Orphans == jobs.orphaned_tracks(spark, folder).count() \
        == sum(r.orphan_files for r in jobs.orphan_albums(spark, folder).collect())
    any_keys = {(r.Artist, r.Title) for r in jobs.shopping_list_any_duration(spark, folder).collect()}
    assert len(any_keys) <= summary.Unique_Missing
    sweep = {r.tolerance_ms: r for r in jobs.tolerance_sweep(spark, folder).collect()}
    steps = [sweep[t].matched_rows for t in (0, 1000, 2000, 3000, 5000, 10000)] + [sweep[None].matched_rows]
    assert steps == sorted(steps) and sweep[3000].matched_rows == summary.Matched
    written = {r.playlist_name: r.tracks_written + r.tracks_skipped for r in jobs.export_log(spark, folder).collect()}
    assert written == {r.playlist_name: r.Total_Tracks for r in stats}
    refs = jobs.file_references(spark, folder).collect()
    orphans = {r.file_path for r in jobs.orphaned_tracks(spark, folder).collect()}
    assert {r.file_path for r in refs if r.key_entries == 0} == orphans
    plan = jobs.ingest_plan(spark, folder).collect()
    summary_rows = jobs.staging_summary(spark, folder).collect()
    assert sum(r.files for r in summary_rows) == len(plan)


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    names = ["shopping_list", "m3u8_lines", "ingest_plan", "position_order_conflicts", "change_feed_lateness"]
    before = {n: sorted(map(repr, map(tuple, getattr(jobs, n)(spark, folder).collect()))) for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        for n in names:
            assert sorted(map(repr, map(tuple, getattr(jobs, n)(spark, folder).collect()))) == before[n], n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_incremental_index_equals_full_merge(spark, scale, scratch_dir):
    folder = data_dir(scale)
    jobs.library_index_build(spark, folder, scratch_dir)
    got = jobs.library_index_incremental(spark, folder, f"{scratch_dir}/library_index")
    want = jobs.library_index_upsert(spark, folder)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, want.collect())))
