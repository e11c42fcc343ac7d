"""The library change feed: deduplication, merge into the last scan, audits.

A change event is identified by change_id; a redelivery repeats it with
identical columns. Per path, the event with the largest
(observed_at, change_id) decides the file's state, whatever the arrival
order. Picking it is a max over a struct, an aggregation that combines
partially inside each task, so a path changed very often costs no more
shuffle than one changed once, and redeliveries need no separate pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import KEY
from . import catalog
from .ranking import running_max_before

STATE = ["size_bytes", "modified_at", "tags", "length_s", "read_error"]
KINDS = ("upsert", "delete")
INDEX_COLUMNS = ["artist_raw", "title_raw", "album_raw", "artist_canonical", "title_canonical", "duration_ms"]


def clean_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id; redeliveries dropped, nothing else."""
    return changes.dropDuplicates(["change_id"])


def events_until(changes: DataFrame, as_of=None) -> DataFrame:
    """Events of known kinds observed at or before as_of (all when None)."""
    ev = changes.filter(F.col("kind").isin(*KINDS))
    if as_of is not None:
        ev = ev.filter(F.col("observed_at") <= F.lit(as_of))
    return ev


def last_events(changes: DataFrame, as_of=None) -> DataFrame:
    """Per path, the deciding event: largest (observed_at, change_id)."""
    ev = events_until(changes, as_of)
    last = ev.groupBy("file_path").agg(
        F.max(F.struct("observed_at", "change_id", "kind", *STATE)).alias("e"))
    return last.select("file_path", *[F.col(f"e.{c}").alias(c) for c in ["kind", *STATE]])


def merge_changes(files: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """The file table after applying the change feed to the last scan.

    Scan rows and events are unioned and reduced per path in one shuffle:
    an event outranks the scan row, a later event an earlier one; a final
    delete removes the path.
    """
    scan = files.select("file_path", F.struct(
        F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("observed_at"),
        F.lit(None).cast("bigint").alias("change_id"), F.lit("upsert").alias("kind"), *STATE).alias("s"))
    ev = events_until(changes, as_of).select("file_path", F.struct(
        F.lit(1).alias("src"), "observed_at", "change_id", "kind", *STATE).alias("s"))
    last = scan.unionByName(ev).groupBy("file_path").agg(F.max("s").alias("s"))
    return (last.filter(F.col("s.kind") == "upsert")
            .select("file_path", *[F.col(f"s.{c}").alias(c) for c in STATE]))


def upserted_index(files: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """Library index of the merged file table."""
    return catalog.library_index(merge_changes(files, changes, as_of))


def reindex_candidates(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Paths an incremental refresh must add, rescan or remove."""
    scan = files.select("file_path", F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("observed_at"),
                        F.lit(None).cast("bigint").alias("change_id"), F.lit(None).cast("string").alias("kind"),
                        "size_bytes", "modified_at")
    ev = events_until(changes).select("file_path", F.lit(1).alias("src"), "observed_at", "change_id", "kind",
                                      "size_bytes", "modified_at")
    u = scan.unionByName(ev)
    is_ev = F.col("src") == 1
    g = u.groupBy("file_path").agg(
        F.max(F.when(is_ev, F.struct("observed_at", "change_id", "kind", "size_bytes", "modified_at"))).alias("e"),
        F.max(F.when(~is_ev, F.struct("size_bytes", "modified_at"))).alias("s"))
    known = F.col("s").isNotNull()
    changed = ~(F.col("e.size_bytes").eqNullSafe(F.col("s.size_bytes"))
                & F.col("e.modified_at").eqNullSafe(F.col("s.modified_at")))
    action = (F.when(~known & (F.col("e.kind") == "upsert"), "add")
              .when(known & (F.col("e.kind") == "delete"), "remove")
              .when(known & (F.col("e.kind") == "upsert") & changed, "rescan"))
    out = g.filter(F.col("e").isNotNull()).withColumn("action", action).filter(F.col("action").isNotNull())
    keep = F.col("action") != "remove"
    return out.select("file_path", "action",
                      F.when(keep, F.col("e.size_bytes")).alias("size_bytes"),
                      F.when(keep, F.col("e.modified_at")).alias("modified_at"))


def index_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Index rows added, removed or changed between two library indexes."""
    a = before.select("file_path", F.struct(*INDEX_COLUMNS).alias("a"), F.lit(None).alias("b"))
    b = after.select("file_path", F.lit(None).alias("a"), F.struct(*INDEX_COLUMNS).alias("b"))
    a = a.withColumn("b", F.col("b").cast(a.schema["a"].dataType))
    b = b.withColumn("a", F.col("a").cast(b.schema["b"].dataType))
    g = a.unionByName(b).groupBy("file_path").agg(F.max("a").alias("a"), F.max("b").alias("b"))
    same = F.lit(True)
    for c in INDEX_COLUMNS:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    change = (F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed")
              .when(~same, "changed"))
    out = g.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select("file_path", "change",
                      F.col("a.artist_canonical").alias("old_artist_canonical"),
                      F.col("a.title_canonical").alias("old_title_canonical"),
                      F.col("a.duration_ms").alias("old_duration_ms"),
                      F.col("b.artist_canonical").alias("new_artist_canonical"),
                      F.col("b.title_canonical").alias("new_title_canonical"),
                      F.col("b.duration_ms").alias("new_duration_ms"))


def shopping_list_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys that left the shopping list (acquired) or joined it (new_missing).

    before and after are shopping groups carrying the key columns.
    """
    b = before.select(*KEY, F.struct("Artist", "Title").alias("b"))
    a = after.select(*KEY, F.struct("Artist", "Title").alias("a"))
    u = b.withColumn("a", F.lit(None).cast(a.schema["a"].dataType)).unionByName(
        a.withColumn("b", F.lit(None).cast(b.schema["b"].dataType)))
    g = u.groupBy(*KEY).agg(F.max("b").alias("b"), F.max("a").alias("a"))
    g = g.filter(F.col("a").isNull() != F.col("b").isNull())
    acquired = F.col("a").isNull()
    return g.select(*KEY, F.when(acquired, "acquired").otherwise("new_missing").alias("status"),
                    F.when(acquired, F.col("b.Artist")).otherwise(F.col("a.Artist")).alias("Artist"),
                    F.when(acquired, F.col("b.Title")).otherwise(F.col("a.Title")).alias("Title"))


def stale_playlist_links(kept: DataFrame, merged_files: DataFrame) -> DataFrame:
    """Exported playlist lines whose file the change feed removed.

    kept holds the matched rows that supply device playlist lines.
    """
    gone = kept.join(merged_files.select("file_path"), "file_path", "left_anti")
    return gone.groupBy("playlist_file", "file_path").agg(F.count(F.lit(1)).alias("rows"))


def utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def change_feed_lateness(changes: DataFrame) -> DataFrame:
    """Per UTC day: events, kinds, late events, redeliveries and the worst delay.

    An event is late when an event with a smaller change_id was observed
    later; the delay is measured against the running maximum of
    observed_at over smaller change_ids, computed without a global window.
    """
    per_id = changes.groupBy("change_id").agg(
        F.first("observed_at").alias("observed_at"), F.first("kind").alias("kind"),
        (F.count(F.lit(1)) - 1).alias("redelivered"))
    prev = running_max_before(per_id, "change_id", "observed_at", "prev_max")
    late = F.col("prev_max").isNotNull() & (F.col("prev_max") > F.col("observed_at"))
    delay = F.floor((F.unix_micros("prev_max") - F.unix_micros("observed_at")) / F.lit(1_000_000))
    rows = prev.select(utc_day(F.col("observed_at")).alias("day"), "kind", "redelivered",
                       late.alias("late"), F.when(late, delay).alias("delay"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("kind") == "upsert", 1)).alias("upserts"),
        F.count(F.when(F.col("kind") == "delete", 1)).alias("deletes"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.sum("redelivered").alias("redeliveries"),
        F.coalesce(F.max("delay"), F.lit(0)).cast("bigint").alias("max_delay_s"))


AS_OF = dt.datetime(2026, 12, 24, 0, 0, 0, tzinfo=dt.timezone.utc)


def incremental_index(index: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """Bring a stored library index up to date by re-indexing only changed paths.

    Paths with a deciding event leave the stored index; those whose last
    event is an upsert come back indexed from the event's state. Untouched
    rows are copied, so text normalisation runs only on the changed paths.
    Equals library_index over the merged file table when every event is
    newer than the scan the index was built from.
    """
    last = last_events(changes, as_of)
    kept = index.join(last.select("file_path"), "file_path", "left_anti")
    fresh = catalog.library_index(last.filter(F.col("kind") == "upsert").select("file_path", *STATE))
    return kept.unionByName(fresh)


def playlist_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Tracks that joined or left each playlist export between two sets of entries."""
    def first(df, side):
        return df.select("source_file", *KEY, F.struct(
            "row_ord", F.col("primary_artist").alias("Artist"), F.col("track_name").alias("Title")).alias("row"),
            F.lit(side).alias("change"))

    found = first(before, "removed").unionByName(first(after, "added")).groupBy("source_file", *KEY).agg(
        F.min("change").alias("change"), F.max("change").alias("other"), F.min("row").alias("row"))
    return found.filter("change = other").select("source_file", *KEY, "change", "row.Artist", "row.Title")
