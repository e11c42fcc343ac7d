"""How well the library covered the playlists, day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import KEY
from . import catalog
from .changes import STATE, events_until, utc_day
from .matching import file_counts, same_duration
from .prefilter import split_by_keys

#: The day of the last scan's files, before any event.
SCAN_DAY = dt.date(1000, 1, 1)


def file_periods(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Index rows with the days on which they held: from `since` up to, not including, `until` (null: to the end).

    A day counts as it stood when it ended in UTC. Files without events are not shuffled.
    """
    events = events_until(changes).filter("observed_at is not null").groupBy("file_path", utc_day(F.col("observed_at")).alias("since")).agg(
        F.max(F.struct("observed_at", "change_id", "kind", *STATE)).alias("e"))
    events = events.select("file_path", "since", *[f"e.{c}" for c in ("kind", "tags", "length_s")])
    scan = files.select("file_path", F.lit(SCAN_DAY).alias("since"), F.lit("upsert").alias("kind"), "tags", "length_s")
    touched, untouched = split_by_keys(scan, events, ["file_path"])

    columns = ["file_path", *KEY, "duration_ms", "since"]
    held = catalog.library_index(touched.unionByName(events.filter("kind = 'upsert'")), keep=("since",)).select(*columns)
    gone = events.filter("kind = 'delete'").select("file_path", "since", F.lit(True).alias("gone"))
    following = F.lead("since").over(Window.partitionBy("file_path").orderBy("since"))
    changed = held.unionByName(gone, allowMissingColumns=True).withColumn("until", following).filter("gone is null").drop("gone")
    return changed.unionByName(catalog.library_index(untouched, keep=("since",)).select(*columns), allowMissingColumns=True)


def coverage_history(entries: DataFrame, files: DataFrame, changes: DataFrame, tolerance_ms: int = 3000) -> DataFrame:
    """The totals of `reports.coverage_summary` at the end of each UTC day on which a change was observed.

    No day's index is built. Each file adds to the counts of its key when it
    comes and takes the same away when it goes; what it adds to the matched rows
    is the number of entries near it in duration. Sums over the days of a key,
    then over all days, give the totals.
    """
    periods = file_periods(files, changes).groupBy(*KEY, "duration_ms", "since", "until").agg(F.count(F.lit(1)).alias("n"))
    near = file_counts(periods, entries.select(*KEY, "duration_ms", F.lit("").alias("file_path")), (tolerance_ms,))
    counted = same_duration(periods, near.select(*KEY, "duration_ms", F.col("near_0").alias("near")))
    steps = counted.select(*KEY, F.inline(F.array(*[
        F.struct(F.col(day).alias("day"), (sign * F.col("n")).alias("files"), (sign * F.col("n") * F.col("near")).alias("matched"))
        for day, sign in (("since", 1), ("until", -1))]))).filter("day is not null")
    wanted = entries.groupBy(*KEY).agg(F.count(F.lit(1)).alias("wanted")).withColumn("day", F.lit(SCAN_DAY))
    by_day = steps.unionByName(wanted, allowMissingColumns=True).groupBy(*KEY, "day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("files", "matched", "wanted")])

    order = Window.partitionBy(*KEY).orderBy("day")
    state = by_day.select(*KEY, "day", *[F.sum(c).over(order).alias(c) for c in ("files", "matched", "wanted")])
    is_wanted = F.col("wanted") > 0
    missing = F.when(is_wanted, F.col("wanted") * F.greatest("files", F.lit(1)) - F.col("matched")).otherwise(0)
    totals = {"Library_Tracks": F.col("files"), "Matched": F.col("matched"), "Missing": missing,
              "Unique_Missing": (missing > 0).cast("long"), "Orphans": F.when(is_wanted, 0).otherwise(F.col("files"))}
    state = state.select(*KEY, "day", *[v.alias(c) for c, v in totals.items()])
    moves = state.select("day", *[(F.col(c) - F.lag(c, 1, 0).over(order)).alias(c) for c in totals])

    # One row a day from here on.
    days = changes.filter("observed_at is not null").select(utc_day(F.col("observed_at")).alias("day"), F.lit(True).alias("observed"))
    daily = moves.unionByName(days.distinct(), allowMissingColumns=True).groupBy("day").agg(
        F.max("observed").alias("observed"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals])
    running = daily.select("day", "observed", *[F.sum(c).over(Window.orderBy("day")).cast("long").alias(c) for c in totals])
    return running.filter("observed").drop("observed")
