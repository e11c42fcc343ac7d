"""One job per report: (spark, data folder) -> DataFrame.

Each job reads the Parquet input tables of a data folder and composes the
operators; nothing is collected to the driver, so the returned DataFrame
can be written, counted or shown by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import capacity, catalog, changes, clusters, history, ingest, layout, matching, playlists, reports, \
    similarity, suggestions
from ..schemas import KEY
from ..session import run_dir, stored
from ..sinks import files as sink
from ..sinks import index_store, versions
from ..sources import csv_exports, tables
from . import refresh

TOLERANCE_MS = 3000


def index_of(spark: SparkSession, root: str) -> DataFrame:
    return catalog.library_index(tables.library_files(spark, root))


def entries_of(spark: SparkSession, root: str) -> DataFrame:
    return catalog.playlist_entries(tables.playlist_rows(spark, root))


def keyed_of(spark: SparkSession, root: str, *texts: str) -> tuple[DataFrame, DataFrame]:
    """Entries and index for jobs that read them several times: keys are worked out once and stored.

    Entries have what matching and the reports need, and the columns `texts`.
    """
    needed = ["source_file", "row_ord", "playlist_name", "is_liked", "is_top_songs", "position", *KEY, "duration_ms", *texts]
    return stored(entries_of(spark, root).select(*needed), "keyed_entries"), stored(index_of(spark, root), "keyed_index")


def matched_of(spark: SparkSession, root: str, tolerance_ms: int | None = TOLERANCE_MS) -> DataFrame:
    return matching.match_tracks(entries_of(spark, root), index_of(spark, root), tolerance_ms)


def missing_of(spark: SparkSession, root: str, tolerance_ms: int | None = TOLERANCE_MS) -> DataFrame:
    return matching.missing_entries(entries_of(spark, root), index_of(spark, root), tolerance_ms)


def matches_of(spark: SparkSession, root: str) -> DataFrame:
    return matching.playlist_matches(*keyed_of(spark, root), TOLERANCE_MS)


def missing_groups_of(spark: SparkSession, root: str, tolerance_ms: int | None = TOLERANCE_MS) -> DataFrame:
    return reports.missing_groups(entries_of(spark, root), index_of(spark, root), tolerance_ms)


def _stored(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Store df as the table <out_dir>/<name>, in place of an earlier version; without out_dir in a new run folder."""
    return versions.replace(df, f"{(out_dir or run_dir(df.sparkSession, name)).rstrip('/')}/{name}")


def _report(df: DataFrame, out_dir: str | None, name: str, dated: bool = True) -> DataFrame:
    """Write df as a CSV report in out_dir, or in a new run folder, and return its rows."""
    out = out_dir or run_dir(df.sparkSession, name)
    df = df.checkpoint()
    sink.write_report(df, out, name, sink.stamp() if dated else None)
    return df


def library_index_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Library index: one row per audio file with raw tags and matching keys.

    It is stored as the table library_index and written as library_index.csv,
    in out_dir or in a new run folder. Both replace what an earlier run left there.
    """
    out = (out_dir or run_dir(spark, "library_index_build")).rstrip("/")
    index = index_store.replace(index_of(spark, root), f"{out}/library_index")
    sink.write_report(index.orderBy("artist_canonical", "title_canonical", "file_path"), out, "library_index", replace=True)
    return index


def playlist_entries_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Playlist entries with playlist name, flags, primary artist and keys."""
    return _stored(entries_of(spark, root), out_dir, "playlist_entries")


def track_matching(spark: SparkSession, root: str) -> DataFrame:
    """Entries linked to same-key library files, durations checked."""
    return matched_of(spark, root)


def shopping_list(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Missing tracks, once each, most wanted first; also written as a dated CSV."""
    return _report(reports.shopping_list(missing_groups_of(spark, root)), out_dir, "shopping_list")


def shopping_list_any_duration(spark: SparkSession, root: str) -> DataFrame:
    """Shopping list with the duration check switched off."""
    return reports.shopping_list(missing_groups_of(spark, root, None))


def shopping_list_preview(spark: SparkSession, root: str) -> DataFrame:
    return reports.shopping_list_preview(missing_groups_of(spark, root))


def orphaned_tracks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Library files whose key no playlist entry has; also written as a dated CSV."""
    return _report(matching.orphaned_tracks(index_of(spark, root), entries_of(spark, root)), out_dir,
                   "orphaned_tracks")


def playlist_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.playlist_stats(matches_of(spark, root))


def playlist_stats_preview(spark: SparkSession, root: str) -> DataFrame:
    return reports.playlist_stats_preview(matches_of(spark, root))


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.coverage_summary(matches_of(spark, root), index_of(spark, root), entries_of(spark, root))


def unique_missing(spark: SparkSession, root: str) -> DataFrame:
    wanted = entries_of(spark, root).select(*KEY, "duration_ms").distinct()
    return reports.unique_missing(matching.missing_entries(wanted, index_of(spark, root), TOLERANCE_MS))


def unique_missing_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.unique_missing_approx(missing_of(spark, root))


def m3u8_lines(spark: SparkSession, root: str) -> DataFrame:
    return playlists.m3u8_lines(matched_of(spark, root), entries=entries_of(spark, root))


def export_log(spark: SparkSession, root: str) -> DataFrame:
    return playlists.export_log(matches_of(spark, root))


def safe_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return playlists.safe_name_collisions(entries_of(spark, root))


def device_copy_list(spark: SparkSession, root: str) -> DataFrame:
    return playlists.device_copy_list(matched_of(spark, root), tables.library_files(spark, root))


def playlist_missing_tracks(spark: SparkSession, root: str) -> DataFrame:
    return reports.playlist_missing_tracks(entries_of(spark, root), index_of(spark, root), TOLERANCE_MS)


def missing_albums(spark: SparkSession, root: str) -> DataFrame:
    return reports.missing_albums(entries_of(spark, root), index_of(spark, root), TOLERANCE_MS)


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_artists(*keyed_of(spark, root), TOLERANCE_MS)


def top_tracks(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_tracks(*keyed_of(spark, root), TOLERANCE_MS)


def file_references(spark: SparkSession, root: str) -> DataFrame:
    return reports.file_references(matched_of(spark, root), index_of(spark, root), entries_of(spark, root))


def library_coverage_by_artist(spark: SparkSession, root: str) -> DataFrame:
    return reports.library_coverage_by_artist(index_of(spark, root), entries_of(spark, root))


def orphan_albums(spark: SparkSession, root: str) -> DataFrame:
    return reports.orphan_albums(index_of(spark, root), entries_of(spark, root))


def tolerance_sweep(spark: SparkSession, root: str) -> DataFrame:
    return reports.tolerance_sweep(*keyed_of(spark, root))


def duration_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return matching.duration_mismatches(entries_of(spark, root), index_of(spark, root), TOLERANCE_MS)


def match_confidence(spark: SparkSession, root: str) -> DataFrame:
    return matching.match_confidence(entries_of(spark, root), index_of(spark, root), TOLERANCE_MS)


def library_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return reports.library_duplicates(index_of(spark, root))


def key_variants(spark: SparkSession, root: str) -> DataFrame:
    return reports.key_variants(entries_of(spark, root), index_of(spark, root))


def playlist_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return reports.playlist_duplicates(entries_of(spark, root))


def empty_key_entries(spark: SparkSession, root: str) -> DataFrame:
    return reports.empty_key_entries(entries_of(spark, root))


def unreadable_files(spark: SparkSession, root: str) -> DataFrame:
    return reports.unreadable_files(tables.library_files(spark, root))


def untagged_files(spark: SparkSession, root: str) -> DataFrame:
    return reports.untagged_files(tables.library_files(spark, root))


def library_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.library_profile(tables.library_files(spark, root))


def top_songs_new_entries(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_songs_new_entries(entries_of(spark, root))


# Change feed -------------------------------------------------------------

def changes_of(spark: SparkSession, root: str) -> DataFrame:
    return tables.library_changes(spark, root)


def merged_files_of(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return changes.merge_changes(tables.library_files(spark, root), changes_of(spark, root), as_of)


def upserted_index_of(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return catalog.library_index(merged_files_of(spark, root, as_of))


def library_changes_clean(spark: SparkSession, root: str) -> DataFrame:
    return changes.clean_changes(changes_of(spark, root))


def library_index_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the stored index in out_dir and return the index.

    Without a stored index, that of the last full scan is stored first.
    """
    path = f"{(out_dir or run_dir(spark, 'library_index_upsert')).rstrip('/')}/library_index"
    if not versions.versions(spark, path):
        index_store.replace(index_of(spark, root), path)
    index_store.merge(changes_of(spark, root), path)
    return index_store.read(spark, path)


def library_index_asof(spark: SparkSession, root: str) -> DataFrame:
    return upserted_index_of(spark, root, changes.AS_OF)


def reindex_candidates(spark: SparkSession, root: str) -> DataFrame:
    return changes.reindex_candidates(tables.library_files(spark, root), changes_of(spark, root))


def index_diff(spark: SparkSession, root: str) -> DataFrame:
    return changes.index_diff(index_of(spark, root), upserted_index_of(spark, root))


def shopping_list_after_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    groups = reports.missing_groups(entries_of(spark, root), upserted_index_of(spark, root), TOLERANCE_MS)
    return _report(reports.shopping_list(groups), out_dir, "shopping_list")


def orphaned_tracks_after_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _report(matching.orphaned_tracks(upserted_index_of(spark, root), entries_of(spark, root)), out_dir,
                   "orphaned_tracks")


def shopping_list_changes(spark: SparkSession, root: str) -> DataFrame:
    entries = entries_of(spark, root)
    before = reports.missing_groups(entries, index_of(spark, root), TOLERANCE_MS)
    after = reports.missing_groups(entries, upserted_index_of(spark, root), TOLERANCE_MS)
    return changes.shopping_list_changes(before, after)


def stale_playlist_links(spark: SparkSession, root: str) -> DataFrame:
    return changes.stale_playlist_links(playlists.kept_rows(matched_of(spark, root)), merged_files_of(spark, root))


def change_feed_lateness(spark: SparkSession, root: str) -> DataFrame:
    return changes.change_feed_lateness(changes_of(spark, root))


# Ingest ------------------------------------------------------------------

def plan_of(spark: SparkSession, root: str) -> DataFrame:
    return ingest.plan_ingest(tables.staged_files(spark, root), tables.library_files(spark, root),
                              tables.playlist_exports(spark, root))


def playlist_catalog(spark: SparkSession, root: str) -> DataFrame:
    return ingest.playlist_catalog(tables.playlist_exports(spark, root))


def staged_resolution(spark: SparkSession, root: str) -> DataFrame:
    return ingest.staged_resolution(tables.staged_files(spark, root))


def ingest_collisions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_collisions(tables.staged_files(spark, root), tables.library_files(spark, root))


def ingest_plan(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The ingest plan; nothing is moved. The plan is stored as a table."""
    return _stored(plan_of(spark, root), out_dir, "ingest_plan")


def playlist_updates(spark: SparkSession, root: str) -> DataFrame:
    return ingest.playlist_updates(plan_of(spark, root))


def staging_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.staging_summary(plan_of(spark, root))


# Positions, identity, clusters and similarity ------------------------------

def position_order_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return reports.position_order_conflicts(entries_of(spark, root))


def track_entities(spark: SparkSession, root: str) -> DataFrame:
    return clusters.track_entities(*keyed_of(spark, root, "track_uri"))


def artist_credit_components(spark: SparkSession, root: str) -> DataFrame:
    return clusters.artist_credit_components(entries_of(spark, root))


def near_duplicate_file_clusters(spark: SparkSession, root: str) -> DataFrame:
    return clusters.near_duplicate_file_clusters(index_of(spark, root))


def fuzzy_candidates(spark: SparkSession, root: str) -> DataFrame:
    return clusters.fuzzy_candidates(missing_of(spark, root), index_of(spark, root))


def playlist_similarity(spark: SparkSession, root: str) -> DataFrame:
    return similarity.playlist_similarity(entries_of(spark, root))


def playlist_similarity_approx(spark: SparkSession, root: str) -> DataFrame:
    return similarity.playlist_similarity_approx(entries_of(spark, root))


def playlist_distinct_tracks_approx(spark: SparkSession, root: str) -> DataFrame:
    return similarity.playlist_distinct_tracks_approx(entries_of(spark, root))


def duration_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return similarity.duration_gap_quantiles(matching.key_pairs(entries_of(spark, root), index_of(spark, root)))


# Exports and workflow --------------------------------------------------------

def playlist_header_check(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    check = csv_exports.header_check(tables.playlist_exports(spark, root), tables.playlist_rows(spark, root))
    return _stored(check, out_dir, "playlist_header_check")


def device_playlist_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write device playlists under <out_dir>/Playlists; return the export log."""
    out = out_dir or run_dir(spark, "device_playlist_export")
    entries, index = keyed_of(spark, root, "primary_artist", "artist_names", "track_name")
    return refresh.device_playlist_export(matching.match_tracks(entries, index, TOLERANCE_MS),
                                          matching.playlist_matches(entries, index, TOLERANCE_MS), out, entries)


def full_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest plan, new library, index, matching and every report; summary row."""
    return refresh.full_refresh(spark, root, out_dir)


def library_index_incremental(spark: SparkSession, root: str, index_path: str | None = None) -> DataFrame:
    """The index after the change feed, re-indexing only the changed paths.

    index_path names a stored index (as written by library_index_build);
    without it the index of the last scan is built first.
    """
    index = index_store.read(spark, index_path) if index_path else index_of(spark, root)
    return changes.incremental_index(index, changes_of(spark, root))


def best_match_m3u8_lines(spark: SparkSession, root: str) -> DataFrame:
    """Device playlist lines that use each entry's single best library file."""
    return playlists.best_match_m3u8_lines(*keyed_of(spark, root, "primary_artist", "artist_names", "track_name"))


# Playlists exported again, suggestions, device upkeep ------------------------

def playlist_csv_import(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Entries of the playlist exports in export_files, given as raw text.

    The entries are stored as playlist_entries, and exports that cannot be
    read with the reason as rejected_exports.
    """
    out = out_dir or run_dir(spark, "playlist_csv_import")
    parsed = _stored(csv_exports.parse_exports(tables.export_files(spark, root)), out, "parsed_exports")
    _stored(parsed.filter("problem is not null").select("source_file", "problem"), out, "rejected_exports")
    rows = parsed.filter("problem is null").drop("problem")
    return _stored(catalog.playlist_entries(rows), out, "playlist_entries")


def playlist_reexport_refresh(spark: SparkSession, root: str, entries_path: str | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Replace the entries of playlists exported again; return the tracks that joined or left.

    entries_path names stored entries, by default those of playlist_rows are
    loaded. The refreshed entries are stored as refreshed_entries.
    """
    out = out_dir or run_dir(spark, "playlist_reexport_refresh")
    old = versions.read(spark, entries_path) if entries_path else entries_of(spark, root)
    new = playlist_csv_import(spark, root, out)
    accepted = tables.export_files(spark, root).filter(F.col("file_name").endswith(".csv")).select(
        F.col("file_name").alias("source_file")).join(versions.read(spark, f"{out}/rejected_exports"), "source_file", "left_anti")
    # As a stored table the names are known to be few, and the entries needn't be shuffled to meet them.
    accepted = stored(accepted, "accepted_exports")
    _stored(old.join(accepted, "source_file", "left_anti").unionByName(new), out, "refreshed_entries")
    replaced = old.join(accepted, "source_file", "left_semi").select("source_file", "row_ord", *KEY, "primary_artist", "track_name")
    return changes.playlist_changes(stored(replaced, "replaced_entries"), new)


def ingest_dry_run_moves(spark: SparkSession, root: str) -> DataFrame:
    """The moves of the ingest plan in order, with the folders to create; nothing is moved."""
    return ingest.planned_moves(plan_of(spark, root), tables.library_files(spark, root))


def missing_tracks_owned_as_versions(spark: SparkSession, root: str) -> DataFrame:
    return suggestions.owned_versions(entries_of(spark, root), index_of(spark, root), TOLERANCE_MS)


def tag_repair_list(spark: SparkSession, root: str) -> DataFrame:
    return suggestions.tag_repairs(entries_of(spark, root), index_of(spark, root), tables.library_files(spark, root),
                                   TOLERANCE_MS)


def device_sync_plan(spark: SparkSession, root: str) -> DataFrame:
    """What to change on a device after the change feed, if it holds the export of the last scan."""
    entries, index = keyed_of(spark, root, "primary_artist", "artist_names", "track_name")
    files = stored(merged_files_of(spark, root), "merged_files")
    before, after = (matching.match_tracks(entries, i, TOLERANCE_MS) for i in (index, stored(catalog.library_index(files), "merged_index")))
    return playlists.device_sync(before, after, tables.library_files(spark, root), files, entries)


def orphan_playlist_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return suggestions.playlists_for_orphans(index_of(spark, root), entries_of(spark, root))


def coverage_history(spark: SparkSession, root: str) -> DataFrame:
    """Coverage totals at the end of each day on which the change feed observed something."""
    return history.coverage_history(entries_of(spark, root), tables.library_files(spark, root), changes_of(spark, root), TOLERANCE_MS)


def cross_script_tracks(spark: SparkSession, root: str) -> DataFrame:
    return clusters.cross_script_tracks(entries_of(spark, root), index_of(spark, root))


def device_capacity_plan(spark: SparkSession, root: str, capacity_bytes: int | None = None) -> DataFrame:
    """The playlists that fit on a device, by default one that holds half of what all of them need."""
    entries, index = keyed_of(spark, root)
    return capacity.device_capacity_plan(matching.match_tracks(entries, index, TOLERANCE_MS),
                                         matching.playlist_matches(entries, index, TOLERANCE_MS), tables.library_files(spark, root), capacity_bytes)


def library_relayout_plan(spark: SparkSession, root: str) -> DataFrame:
    """Where each library file belongs by its tags, and whether it can move there; nothing is moved."""
    return layout.relayout_plan(tables.library_files(spark, root))


def incremental_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Process library changes, new downloads and playlists exported again; return each playlist's progress.

    The stored index takes in the change feed and the accepted downloads, the
    stored entries those of the new exports, and every report is renewed. A
    playlist has its tracks and matched tracks before and after.
    """
    out = (out_dir or run_dir(spark, "incremental_refresh")).rstrip("/")
    path, feed, staged = f"{out}/library_index", changes_of(spark, root), tables.staged_files(spark, root)
    before = matches_of(spark, root).select("playlist_name", "match_rows", "matched_rows")

    files = versions.replace(merged_files_of(spark, root), f"{out}/library_files")
    plan = versions.replace(ingest.plan_ingest(staged, files, tables.playlist_exports(spark, root)), f"{out}/ingest_plan")
    versions.replace(ingest.playlist_updates(plan), f"{out}/playlist_updates")
    index_store.replace(index_of(spark, root), path)
    index_store.merge(feed, path)
    # Downloads are filed after the last change of the feed.
    latest = feed.agg(F.max("observed_at")).first()[0]
    filed = ingest.library_after_ingest(files.limit(0), plan, staged).withColumns({
        "observed_at": F.coalesce(F.lit(latest), F.current_timestamp()) + F.expr("interval 1 second"),
        "change_id": F.lit(None).cast("long"), "kind": F.lit("upsert")})
    index_store.merge(filed, path)

    playlist_reexport_refresh(spark, root, out_dir=out)
    entries = versions.read(spark, f"{out}/refreshed_entries")
    after = refresh.renew_reports(entries, stored(index_store.read(spark, path), "current_index"), out, sink.stamp())
    both = before.select("playlist_name", F.col("match_rows").alias("old_tracks"), F.col("matched_rows").alias("old_matched")).unionByName(
        after.select("playlist_name", F.col("match_rows").alias("new_tracks"), F.col("matched_rows").alias("new_matched")), True)
    return both.groupBy("playlist_name").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("old_tracks", "old_matched", "new_tracks", "new_matched")])
