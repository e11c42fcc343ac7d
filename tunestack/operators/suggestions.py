"""Suggestions from near matches: owned versions of missing tracks, values for missing tags.

Entries are counted per key, duration and text before they meet files, so a
track that thousands of playlists list costs one row per duration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as tx
from ..schemas import KEY
from . import reports
from .matching import orphaned_files


def core_text(c) -> Column:
    """Matching key of a title or artist without version, credit or bracketed text."""
    out = F.regexp_replace(tx.ascii_fold(F.coalesce(tx._col(c), F.lit(""))), tx.DASHES, "-")
    for pattern in (r"(?s)\(.*?\)", r"(?s)\[.*?\]", r"(?s) - .*",
                    r"(?is)(?<![\p{L}\p{N}_])(?:featuring|feat|ft)(?![\p{L}\p{N}_]).*"):
        out = F.regexp_replace(out, pattern, "")
    return tx.canonicalize(out)


def _too_far(tolerance_ms: int) -> Column:
    """Both durations are known and differ by more than the tolerance."""
    return F.coalesce(F.abs(F.col("duration_ms") - F.col("duration_ms_local")) > tolerance_ms, F.lit(False))


def owned_versions(entries: DataFrame, index: DataFrame, tolerance_ms: int = 3000) -> DataFrame:
    """Files that hold a missing track under another version or credit.

    One row per key of the missing tracks and file. `rows` counts the rows
    that matching gives without a file: one for an entry whose key no file
    has, else one for each file of its key that differs in duration.
    """
    wanted = entries.groupBy(*KEY, "track_name", "primary_artist", "duration_ms").agg(F.count(F.lit(1)).alias("n"))
    held = index.groupBy(*KEY, F.col("duration_ms").alias("duration_ms_local")).agg(F.count(F.lit(1)).alias("files"))
    lacking = wanted.join(held, KEY, "left").filter(F.col("files").isNull() | _too_far(tolerance_ms))
    lacking = lacking.groupBy(*KEY, core_text("track_name").alias("core_title"),
                              core_text("primary_artist").alias("core_artist"), "duration_ms").agg(
        F.sum(F.col("n") * F.coalesce("files", F.lit(1))).alias("n"))
    files = index.select("file_path", "title_raw", F.col("duration_ms").alias("duration_ms_local"),
                         F.struct(*KEY).alias("own_key"), core_text("title_raw").alias("core_title"),
                         core_text(F.substring_index("artist_raw", ";", 1)).alias("core_artist"))
    pairs = lacking.filter("core_title != '' and core_artist != ''").join(files, ["core_title", "core_artist"]) \
        .filter(F.struct(*KEY) != F.col("own_key"))
    return pairs.groupBy(*KEY, "file_path", "title_raw").agg(
        F.sum("n").alias("rows"), F.min(F.abs(F.col("duration_ms") - F.col("duration_ms_local"))).alias("gap_ms"))


def tag_repairs(entries: DataFrame, index: DataFrame, files: DataFrame, tolerance_ms: int = 3000) -> DataFrame:
    """The value that most matching entries have for each missing tag of a readable file.

    Of values with equally many votes, the smallest is suggested.
    """
    def fields(**columns) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(k).alias("field"), v.alias("value")) for k, v in columns.items()]))

    offers = entries.select(*KEY, "duration_ms", fields(
        artist=F.col("primary_artist"), title=F.col("track_name"), album=F.col("album_name")))
    offers = offers.filter(tx.strip("value") != "").groupBy(*KEY, "duration_ms", "field", "value").agg(
        F.count(F.lit(1)).alias("n"))
    lacking = reports.untagged_files(files).select("file_path", fields(
        artist=F.col("missing_artist"), title=F.col("missing_title"), album=F.col("missing_album")))
    lacking = lacking.filter("value").drop("value").join(
        index.select("file_path", *KEY, F.col("duration_ms").alias("duration_ms_local")), "file_path")
    votes = lacking.join(offers, [*KEY, "field"]).filter(~_too_far(tolerance_ms)) \
        .groupBy("file_path", "field", "value").agg(F.sum("n").alias("n"))
    return votes.groupBy("file_path", "field").agg(
        F.min_by("value", F.struct(-F.col("n"), "value")).alias("suggestion"),
        F.max("n").alias("votes"), F.sum("n").alias("offers"))


def playlists_for_orphans(index: DataFrame, entries: DataFrame, n: int = 3) -> DataFrame:
    """For each file that no playlist uses, the n playlists that feature its artist most.

    share is the part of a playlist's entries that have the artist. Files without
    an artist get no suggestion. Each task keeps only the first n playlists of an
    artist, so an artist in every playlist is no burden.
    """
    per_artist = entries.groupBy("playlist_name", "artist_canonical").agg(F.count(F.lit(1)).alias("artist_entries"))
    totals = per_artist.groupBy("playlist_name").agg(F.sum("artist_entries").alias("total"))
    suits = per_artist.filter("artist_canonical != ''").join(totals, "playlist_name").withColumn(
        "share", F.col("artist_entries") / F.col("total"))
    order = Window.partitionBy("artist_canonical").orderBy(F.desc("share"), "playlist_name")
    best = suits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return orphaned_files(index, entries).select("file_path", "artist_canonical").join(best, "artist_canonical").select(
        "file_path", F.col("rank").cast("long").alias("rank"), "playlist_name", "artist_entries", "share")
