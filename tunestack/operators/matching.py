"""Linking playlist entries to library files on the canonical key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import KEY

LIBRARY_COLUMNS = ["file_path", "artist_raw", "title_raw", "album_raw", "duration_ms_local"]


def candidates(entries: DataFrame, index: DataFrame, how: str = "left") -> DataFrame:
    """Entries joined to every index row with the same key (many to many).

    Keys compare exactly, so the empty key matches itself. The join is a
    plain equi-join: Catalyst broadcasts the index when its measured size
    is under the broadcast threshold and shuffles both sides on the key
    otherwise; AQE splits a hot key's partitions.
    """
    lib = index.select(*KEY, "file_path", "artist_raw", "title_raw", "album_raw",
                       F.col("duration_ms").alias("duration_ms_local"))
    joined = entries.join(lib, KEY, how)
    return joined.select(*entries.columns, *[c for c in lib.columns if c not in KEY])


def apply_duration_tolerance(matched: DataFrame, tolerance_ms: int | None = 3000) -> DataFrame:
    """Blank file_path and duration_ms_local where durations differ too much.

    Only when both durations are known and differ by more than tolerance_ms;
    the row and its other library columns stay. None switches the check off.
    """
    if tolerance_ms is None:
        return matched
    bad = (F.col("duration_ms").isNotNull() & F.col("duration_ms_local").isNotNull()
           & (F.abs(F.col("duration_ms") - F.col("duration_ms_local")) > F.lit(tolerance_ms)))
    return matched.withColumns({
        "file_path": F.when(bad, F.lit(None).cast("string")).otherwise(F.col("file_path")),
        "duration_ms_local": F.when(bad, F.lit(None).cast("bigint")).otherwise(F.col("duration_ms_local")),
    })


def match_tracks(entries: DataFrame, index: DataFrame, tolerance_ms: int | None = 3000) -> DataFrame:
    """Every entry with every same-key library file, durations checked.

    An entry with no candidate yields one row with null library columns.
    """
    return apply_duration_tolerance(candidates(entries, index), tolerance_ms)


def missing(matched: DataFrame) -> DataFrame:
    """Matched rows without a library file."""
    return matched.filter(F.col("file_path").isNull())


def missing_entries(entries: DataFrame, index: DataFrame, tolerance_ms: int | None = 3000) -> DataFrame:
    """The entries that `missing(match_tracks(...))` has rows for, once each.

    An entry is missing when no file has its key, or when some file with its
    key differs in duration by more than the tolerance. The shortest and the
    longest file of a key decide that, so a key with thousands of entries and
    files gives one row per entry and no pairs.
    """
    files = index.groupBy(*KEY).agg(F.min("duration_ms").alias("_shortest"), F.max("duration_ms").alias("_longest"),
                                    F.lit(True).alias("_owned"))
    lacking = F.col("_owned").isNull()
    if tolerance_ms is not None:
        far = (F.col("duration_ms") - F.col("_shortest") > tolerance_ms) | (
            F.col("_longest") - F.col("duration_ms") > tolerance_ms)
        lacking = lacking | F.coalesce(far, F.lit(False))
    return entries.join(files, KEY, "left").filter(lacking).select(*entries.columns)


def _by_duration(index: DataFrame) -> DataFrame:
    """Files per key and duration: their number and the first path."""
    return index.groupBy(*KEY, F.col("duration_ms").alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.min("file_path").alias("first_path"))


def same_duration(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on the key and the duration, where null equals null."""
    right = right.select(*[F.col(c).alias(f"_{c}" if c in (*KEY, "duration_ms") else c) for c in right.columns])
    same = [F.col(c) == F.col(f"_{c}") for c in KEY] + [F.col("duration_ms").eqNullSafe(F.col("_duration_ms"))]
    return left.join(right, same, how).drop(*[f"_{c}" for c in (*KEY, "duration_ms")])


def _beside_files(wanted: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of `wanted` and of `files`, with all rows of a key in one partition.

    What follows per key (sums, sweeps, groups) needs no further shuffle.
    """
    return wanted.unionByName(files, allowMissingColumns=True).repartition(*KEY)


def file_counts(wanted: DataFrame, index: DataFrame, tolerances: tuple = (3000,), keep: tuple = ()) -> DataFrame:
    """For each key and duration of `wanted`, how many files have the key and how many are near enough.

    Returns the distinct keys and durations with `files` (0 without the key) and
    near_0, near_1, ... for the tolerances. A file is near if its duration
    differs by no more than the tolerance, or if either duration is unknown; a
    tolerance of None takes every file. Where `wanted` has one row for each key
    and duration, its columns `keep` can be passed on.

    Files are counted per duration and summed in the order of duration, so the
    files up to a duration are known at each place, and those within a
    tolerance are the difference of two places. No entry meets a file: a key has
    one row for each distinct duration, however many entries and files share it.
    """
    wanted = wanted.select(*KEY, "duration_ms", *keep)
    wanted = (wanted if keep else wanted.distinct()).select(
        *KEY, F.struct("duration_ms", *keep).alias("wanted"), F.lit(0).cast("long").alias("n"))
    checked = [(i, t) for i, t in enumerate(tolerances) if t is not None]

    def place(i, sign, at):
        return F.struct(F.lit(i).cast("int").alias("i"), F.lit(sign).cast("int").alias("sign"), at.cast("long").alias("at"))

    ms = F.col("wanted.duration_ms")
    edges = [place(i, sign, ms + by) for i, t in checked for sign, by in ((1, t), (-1, -t - 1))]
    places = F.when(F.col("wanted").isNull(), F.array(place(None, None, F.col("at"))))
    places = places.when(ms.isNotNull(), F.array(*edges)) if edges else places
    rows = _beside_files(wanted, _by_duration(index).select(*KEY, "at", "n")).select(
        *KEY, "wanted", "n", F.inline(places.otherwise(F.array(place(None, None, F.lit(None))))))
    whole = Window.partitionBy(*KEY)
    sums = rows.withColumns({
        "upto": F.sum("n").over(whole.orderBy("at")),  # files at the same place are included
        "files": F.sum("n").over(whole), "unknown": F.sum(F.when(F.col("at").isNull(), F.col("n")).otherwise(0)).over(whole)})
    found = sums.filter("wanted is not null").groupBy(*KEY, "wanted").agg(
        F.max("files").alias("files"), F.max("unknown").alias("unknown"),
        *[F.sum(F.when(F.col("i") == i, F.col("sign") * F.col("upto"))).alias(f"within_{i}") for i, _ in checked])

    def count(i, t):
        near = F.col("files") if t is None else F.when(ms.isNull(), F.col("files")).otherwise(F.col(f"within_{i}") + F.col("unknown"))
        return near.alias(f"near_{i}")

    return found.select(*KEY, "wanted.*", "files", *[count(i, t) for i, t in enumerate(tolerances)])


def with_match_counts(rows: DataFrame, index: DataFrame, tolerance_ms: int | None = 3000) -> DataFrame:
    """Add how many rows `match_tracks` has for each row: match_rows, and matched_rows with a file.

    `rows` has the key and duration_ms. Nothing is paired, see `file_counts`.
    """
    counts = file_counts(rows, index, (tolerance_ms,)).select(
        *KEY, "duration_ms", F.greatest("files", F.lit(1)).alias("match_rows"), F.col("near_0").alias("matched_rows"))
    return same_duration(rows, counts)


def playlist_matches(entries: DataFrame, index: DataFrame, tolerance_ms: int | None = 3000) -> DataFrame:
    """Per playlist, key and duration: the rows that `match_tracks` has and those with a file, with the playlist's flags."""
    rows = entries.groupBy("playlist_name", *KEY, "duration_ms").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or("is_liked").alias("is_liked"), F.bool_or("is_top_songs").alias("is_top_songs"))
    return with_match_counts(rows, index, tolerance_ms).withColumns({
        "match_rows": F.col("n") * F.col("match_rows"), "matched_rows": F.col("n") * F.col("matched_rows")}).drop("n")


def owned_durations(entries: DataFrame, index: DataFrame, tolerance_ms: int = 3000) -> DataFrame:
    """Per key and duration, the number of `entries` and whether a file matches (`has_file`)."""
    wanted = entries.groupBy(*KEY, "duration_ms").agg(F.count(F.lit(1)).alias("entries"))
    return file_counts(wanted, index, (tolerance_ms,), ("entries",)).select(
        *KEY, "duration_ms", "entries", (F.col("near_0") > 0).alias("has_file"))


def orphaned_files(index: DataFrame, entries: DataFrame) -> DataFrame:
    """Index rows whose key no entry has; durations play no part."""
    return index.join(entries.select(*KEY), KEY, "left_anti")


def orphaned_tracks(index: DataFrame, entries: DataFrame) -> DataFrame:
    """Orphaned files as a report, ordered by key and path."""
    return (orphaned_files(index, entries)
            .orderBy(*KEY, "file_path")
            .select(F.col("artist_raw").alias("Artist"), F.col("title_raw").alias("Title"),
                    F.col("album_raw").alias("Album"), F.col("duration_ms").alias("Duration_ms"),
                    "file_path"))


def key_pairs(entries: DataFrame, index: DataFrame) -> DataFrame:
    """Entry-file pairs on equal keys with both durations known, unblanked."""
    e = entries.filter(F.col("duration_ms").isNotNull())
    lib = index.filter(F.col("duration_ms").isNotNull()).select(
        *KEY, "file_path", F.col("duration_ms").alias("duration_ms_local"))
    return e.join(lib, KEY, "inner")


def duration_mismatches(entries: DataFrame, index: DataFrame, tolerance_ms: int = 3000) -> DataFrame:
    """Same-key pairs rejected because durations differ by more than the tolerance."""
    pairs = key_pairs(entries, index)
    diff = F.col("duration_ms") - F.col("duration_ms_local")
    return (pairs.filter(F.abs(diff) > tolerance_ms)
            .select("source_file", "row_ord", "playlist_name", "track_name", "primary_artist",
                    "file_path", "duration_ms", "duration_ms_local", diff.alias("diff_ms")))


def nearest_files(wanted: DataFrame, index: DataFrame) -> DataFrame:
    """For each key and duration of `wanted`, the file nearest in duration.

    Returns the distinct keys and durations that have files, with best_file,
    gap_ms (null if either duration is unknown) and candidates, the number of
    files of the key. Of equally near files the first path counts.

    A sweep over the durations of a key carries the last file met, once upward
    and once downward, so no entry is paired with all files of its key.
    """
    wanted = wanted.select(*KEY, "duration_ms", F.lit(True).alias("wanted")).distinct().withColumn("at", F.col("duration_ms"))
    files = _by_duration(index).withColumn("file", F.when(F.col("at").isNotNull(), F.struct("at", "first_path")))
    whole = Window.partitionBy(*KEY)
    swept = _beside_files(wanted, files).select(
        *KEY, "duration_ms", "wanted", F.sum("n").over(whole).alias("candidates"), F.min("first_path").over(whole).alias("any_path"),
        F.max("file").over(whole.orderBy(F.asc("at"))).alias("below"), F.min("file").over(whole.orderBy(F.desc("at"))).alias("above"))

    def gap(file):
        return F.when(F.col(file).isNotNull() & F.col("duration_ms").isNotNull(), F.struct(
            F.abs(F.col(f"{file}.at") - F.col("duration_ms")).alias("gap"), F.col(f"{file}.first_path").alias("path")))

    near = swept.filter("wanted and candidates > 0").withColumn("best", F.least(gap("below"), gap("above")))
    return near.select(*KEY, "duration_ms", F.coalesce("best.path", "any_path").alias("best_file"), F.col("best.gap").alias("gap_ms"), "candidates")


def match_confidence(entries: DataFrame, index: DataFrame, tolerance_ms: int = 3000) -> DataFrame:
    """Each entry's best file by duration gap and a confidence class.

    Unknown gaps come last, and equal gaps go by path. Repeated rows of an entry
    count once.
    """
    e = entries.select("source_file", "row_ord", *KEY, "duration_ms").dropDuplicates(["source_file", "row_ord"])
    best = same_duration(e, nearest_files(e, index))
    cls = (F.when(F.col("candidates").isNull(), "none")
           .when(F.col("gap_ms").isNull(), "duration_unknown")
           .when(F.col("gap_ms") <= tolerance_ms, "within_tolerance")
           .otherwise("duration_mismatch"))
    return best.select("source_file", "row_ord", "best_file", cls.alias("match_class"), "gap_ms",
                       F.coalesce("candidates", F.lit(0)).alias("candidates"))
