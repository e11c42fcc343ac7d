"""Reports over matched rows: missing tracks, coverage, rankings.

All grouped reports are plain aggregations with map-side partial
aggregation, so a hot key (one track wanted by every playlist, the empty
key) is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as tx
from ..schemas import KEY
from ..session import stored
from . import catalog
from .matching import file_counts, missing_entries, orphaned_files, owned_durations, with_match_counts

def shopping_order():
    """Report order of the shopping list."""
    return [F.col("Playlists_Count").desc(), F.col("Is_Liked").desc(),
            F.col("Artist").asc_nulls_last(), F.col("Title").asc_nulls_last()]


def _entry_order():
    return F.struct("source_file", "row_ord")


def _first(c: str, known: bool = False):
    """The earliest row's place and its value of c; with known, of the rows where c is not null."""
    found = F.struct("source_file", "row_ord", F.col(c).alias("value"))
    return F.min(F.when(F.col(c).isNotNull(), found) if known else found)


def _gathered(rows) -> DataFrame:
    """What the shopping list needs of grouped entries, in a form that can be merged further."""
    return rows.agg(
        _first("primary_artist").alias("artist"), _first("track_name", True).alias("title"),
        _first("album_name", True).alias("album"), F.max(F.coalesce(F.col("album_name") != "", F.lit(False))).alias("album_known"),
        _first("duration_ms", True).alias("duration"), F.collect_set("playlist_name").alias("names"),
        F.bool_or("is_liked").alias("liked"), F.bool_or("is_top_songs").alias("top"))


def _shopping_columns(gathered: DataFrame) -> DataFrame:
    return gathered.select(
        *KEY, F.col("artist.value").alias("Artist"), F.col("title.value").alias("Title"),
        F.when(F.col("album_known"), F.col("album.value")).alias("Album"), F.col("duration.value").alias("Duration_ms"),
        F.size("names").cast("bigint").alias("Playlists_Count"), F.array_join(F.array_sort("names"), "; ").alias("Playlists"),
        F.col("liked").alias("Is_Liked"), F.col("top").alias("Is_Top_Songs"))


def shopping_groups(rows: DataFrame) -> DataFrame:
    """Missing entries grouped by key, with the report columns and the key.

    Repeated rows of an entry change nothing.
    """
    return _shopping_columns(_gathered(rows.groupBy(*KEY)))


def missing_groups(entries: DataFrame, index: DataFrame, tolerance_ms: int | None = 3000) -> DataFrame:
    """`shopping_groups` of the entries that miss a file.

    Entries are gathered per key and duration, which decide whether a file is
    missing, before they meet the files: a track that every playlist wants
    reaches the join as a few rows.
    """
    wanted = _gathered(entries.withColumn("_ms", F.col("duration_ms")).groupBy(*KEY, "_ms")).withColumnRenamed("_ms", "duration_ms")
    lacking = missing_entries(wanted, index, tolerance_ms).groupBy(*KEY).agg(
        *[F.min(c).alias(c) for c in ("artist", "title", "album", "duration")], F.max("album_known").alias("album_known"),
        F.array_distinct(F.flatten(F.collect_list("names"))).alias("names"), F.bool_or("liked").alias("liked"), F.bool_or("top").alias("top"))
    return _shopping_columns(lacking)


SHOPPING_COLUMNS = ["Artist", "Title", "Album", "Duration_ms", "Playlists_Count",
                    "Playlists", "Is_Liked", "Is_Top_Songs"]


def shopping_list(groups: DataFrame) -> DataFrame:
    """Each missing track once, most wanted first."""
    return groups.orderBy(*shopping_order(), *KEY).select(*SHOPPING_COLUMNS)


def preview(df: DataFrame, order, n: int = 5) -> DataFrame:
    """First n rows in the given order with a 1-based rank.

    limit after orderBy plans as TakeOrderedAndProject: each task keeps its
    own top n, so only n rows per task reach the final merge.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), *df.columns)


def shopping_list_preview(groups: DataFrame, n: int = 5) -> DataFrame:
    return preview(groups.select(*SHOPPING_COLUMNS), shopping_order(), n)


def playlist_stats_table(matches: DataFrame) -> DataFrame:
    """Per playlist: rows, matched, missing, flags and percent complete, from `matching.playlist_matches`."""
    g = matches.groupBy("playlist_name").agg(
        F.sum("match_rows").alias("Total_Tracks"),
        F.sum("matched_rows").alias("Matched_Tracks"),
        F.bool_or("is_liked").alias("Liked_Snapshot"),
        F.bool_or("is_top_songs").alias("Top_Songs_Snapshot"),
    )
    return stats_columns(g)


def stats_columns(g: DataFrame) -> DataFrame:
    pct = F.rint(F.col("Matched_Tracks") / F.col("Total_Tracks") * 100 * 10) / 10
    return g.select(
        "playlist_name", "Total_Tracks", "Matched_Tracks", "Liked_Snapshot", "Top_Songs_Snapshot",
        (F.col("Total_Tracks") - F.col("Matched_Tracks")).alias("Missing_Tracks"),
        pct.alias("Percent_Complete"))


def stats_order():
    """Report order of the playlist statistics."""
    return [F.col("Percent_Complete").desc(), F.col("playlist_name").asc()]


def playlist_stats(matches: DataFrame) -> DataFrame:
    return playlist_stats_table(matches).orderBy(*stats_order())


def playlist_stats_preview(matches: DataFrame, n: int = 5) -> DataFrame:
    return preview(playlist_stats_table(matches), stats_order(), n)


def unique_missing(rows: DataFrame) -> DataFrame:
    """Distinct keys among missing entries, as one row."""
    return rows.agg(F.count_distinct(*KEY).alias("Unique_Missing"))


def unique_missing_approx(rows: DataFrame, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of the distinct keys among missing entries.

    Sketches are merged per task and then globally, so the shuffle carries
    one 2^lg_k-register sketch per task whatever the data size; lg_k = 16
    gives about 0.4% standard error.
    """
    key = F.concat_ws("\u0000", *KEY)
    est = rows.agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("n"))
    return est.select(F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("Unique_Missing_Estimate"))


def coverage_summary(matches: DataFrame, index: DataFrame, entries: DataFrame) -> DataFrame:
    """One row of totals over the reconciliation, zeros for empty inputs.

    `matches` comes from `matching.playlist_matches`. The three inputs are tagged
    and unioned so that one global aggregation computes every figure; no join
    between one-row results is needed.
    """
    m = matches.select(F.lit(0).alias("src"), "playlist_name", *KEY, "match_rows", "matched_rows")
    u = m.unionByName(index.select(F.lit(1).alias("src")), allowMissingColumns=True) \
        .unionByName(orphaned_files(index, entries).select(F.lit(2).alias("src")), allowMissingColumns=True)
    lacking = F.col("match_rows") > F.col("matched_rows")
    agg = u.agg(
        F.count_distinct("playlist_name").alias("Playlists"),
        F.coalesce(F.sum("match_rows"), F.lit(0)).alias("Tracks"),
        F.coalesce(F.sum("matched_rows"), F.lit(0)).alias("Matched"),
        F.count(F.when(F.col("src") == 1, 1)).alias("Library_Tracks"),
        F.count_distinct(F.when(lacking, F.col(KEY[0])), F.when(lacking, F.col(KEY[1]))).alias("Unique_Missing"),
        F.count(F.when(F.col("src") == 2, 1)).alias("Orphans"),
    )
    return agg.select("Playlists", "Tracks", "Matched", (F.col("Tracks") - F.col("Matched")).alias("Missing"),
                      "Library_Tracks", "Unique_Missing", "Orphans")


def _missing_rows(entries: DataFrame, index: DataFrame, tolerance_ms: int | None) -> DataFrame:
    """The entries that miss a file, with the number of rows that `match_tracks` has without one."""
    counted = with_match_counts(entries, index, tolerance_ms)
    return counted.withColumn("lacking", F.col("match_rows") - F.col("matched_rows")).filter("lacking > 0")


def playlist_missing_tracks(entries: DataFrame, index: DataFrame, tolerance_ms: int | None = 3000) -> DataFrame:
    """Per playlist, each distinct missing track with its first row's text."""
    first = F.min(F.struct("source_file", "row_ord", "primary_artist", "track_name"))
    g = _missing_rows(entries, index, tolerance_ms).groupBy("playlist_name", *KEY).agg(
        first.alias("f"), F.sum("lacking").alias("rows"))
    return g.select("playlist_name", *KEY, F.col("f.primary_artist").alias("Artist"),
                    F.col("f.track_name").alias("Title"), "rows", F.col("f.row_ord").alias("first_row_ord"))


def missing_albums(entries: DataFrame, index: DataFrame, tolerance_ms: int | None = 3000) -> DataFrame:
    """Missing tracks grouped by artist and album, albums with most gaps first."""
    rows = _missing_rows(entries, index, tolerance_ms).withColumn("album_canonical", tx.canonicalize("album_name")) \
        .filter(F.col("album_canonical") != "")
    g = rows.groupBy("artist_canonical", "album_canonical").agg(
        F.count_distinct("title_canonical").alias("missing_tracks"),
        F.sum("lacking").alias("missing_rows"),
        F.count_distinct("playlist_name").alias("playlists"))
    return g.orderBy(F.col("missing_tracks").desc(), "artist_canonical", "album_canonical")


def _distinct_entries(entries: DataFrame) -> DataFrame:
    """One row per entry, with the number of its copies."""
    return entries.groupBy("source_file", "row_ord", "playlist_name", *KEY, "duration_ms").agg(
        F.count(F.lit(1)).alias("copies"))


def top_artists(entries: DataFrame, index: DataFrame, tolerance_ms: int = 3000, n: int = 50) -> DataFrame:
    """The n primary artists with most entries, with their library coverage.

    Only the entries of these artists are compared with files.
    """
    e = _distinct_entries(entries.filter(F.col("artist_canonical") != ""))
    g = e.groupBy("artist_canonical").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("title_canonical").alias("tracks"),
        F.count_distinct("playlist_name").alias("playlists"))
    top = stored(preview(g, [F.col("entries").desc(), F.col("artist_canonical").asc()], n), "top_artists")
    theirs = _distinct_entries(entries.join(F.broadcast(top.select("artist_canonical")), "artist_canonical", "left_semi"))
    matched = owned_durations(theirs, index, tolerance_ms).filter("has_file").groupBy("artist_canonical").agg(
        F.sum("entries").alias("matched_entries"))
    return top.join(matched, "artist_canonical", "left").orderBy("rank").select(
        *top.columns, F.coalesce("matched_entries", F.lit(0)).alias("matched_entries"))


def top_tracks(entries: DataFrame, index: DataFrame, tolerance_ms: int = 3000, n: int = 100) -> DataFrame:
    """The n tracks found in most playlists, and whether the library holds them.

    Only the entries of these tracks are compared with files.
    """
    named = entries.filter((F.col("artist_canonical") != "") & (F.col("title_canonical") != ""))
    g = _distinct_entries(named).groupBy(*KEY).agg(
        F.count_distinct("playlist_name").alias("playlists"), F.count(F.lit(1)).alias("entries"))
    order = [F.col("playlists").desc(), F.col("entries").desc(),
             F.col("artist_canonical").asc(), F.col("title_canonical").asc()]
    top = stored(preview(g, order, n), "top_tracks")
    theirs = named.join(F.broadcast(top.select(*KEY)), KEY, "left_semi")
    owned = owned_durations(theirs, index, tolerance_ms).groupBy(*KEY).agg(F.bool_or("has_file").alias("owned"))
    return top.join(owned, KEY).orderBy("rank").select(*top.columns, "owned")


def entry_key_counts(entries: DataFrame) -> DataFrame:
    """Number of entries per key."""
    return entries.groupBy(*KEY).agg(F.count(F.lit(1)).alias("key_entries"))


def file_references(matched: DataFrame, index: DataFrame, entries: DataFrame) -> DataFrame:
    """Per library file: matched rows, playlists using it and same-key entries."""
    used = matched.filter(F.col("file_path").isNotNull()).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("matched_rows"), F.count_distinct("playlist_name").alias("playlists"))
    keyed = index.select("file_path", *KEY).join(entry_key_counts(entries), KEY, "left")
    out = keyed.join(used, "file_path", "left")
    return out.select("file_path",
                      F.coalesce("matched_rows", F.lit(0)).alias("matched_rows"),
                      F.coalesce("playlists", F.lit(0)).alias("playlists"),
                      F.coalesce("key_entries", F.lit(0)).alias("key_entries"))


def referenced_flag(index: DataFrame, entries: DataFrame) -> DataFrame:
    """Index rows with `referenced`: some entry has the row's key."""
    keys = entries.select(*KEY).distinct().withColumn("referenced", F.lit(True))
    return index.join(keys, KEY, "left").withColumn("referenced", F.coalesce("referenced", F.lit(False)))


def library_coverage_by_artist(index: DataFrame, entries: DataFrame) -> DataFrame:
    """Per library artist: files, referenced files, orphans and percent referenced."""
    g = referenced_flag(index, entries).groupBy("artist_canonical").agg(
        F.count(F.lit(1)).alias("files"), F.count(F.when(F.col("referenced"), 1)).alias("referenced_files"))
    return g.select("artist_canonical", "files", "referenced_files",
                    (F.col("files") - F.col("referenced_files")).alias("orphan_files"),
                    (F.lit(100.0) * F.col("referenced_files") / F.col("files")).alias("percent_referenced"))


def orphan_albums(index: DataFrame, entries: DataFrame) -> DataFrame:
    """Per library folder: files and orphaned files, fully orphaned folders flagged."""
    g = referenced_flag(index, entries).withColumn("folder", tx.parent_path("file_path")).groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"), F.count(F.when(~F.col("referenced"), 1)).alias("orphan_files"))
    return (g.withColumn("fully_orphaned", F.col("orphan_files") == F.col("files"))
            .orderBy(F.col("orphan_files").desc(), "folder"))


def tolerance_sweep(entries: DataFrame, index: DataFrame,
                    tolerances=(0, 1000, 2000, 3000, 5000, 10000, None)) -> DataFrame:
    """Matched and missing counts for several duration tolerances at once.

    One pass over the durations of each key counts the near files for every
    tolerance, see `matching.file_counts`.
    """
    wanted = _distinct_entries(entries).groupBy(*KEY, "duration_ms").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("entries"))
    counted = file_counts(wanted, index, tolerances, ("rows", "entries"))
    total = F.col("rows") * F.greatest("files", F.lit(1))
    numbers = range(len(tolerances))
    per_key = counted.groupBy(*KEY).agg(
        F.sum(total).alias("n"), *[F.sum(F.col("rows") * F.col(f"near_{i}")).alias(f"m{i}") for i in numbers],
        *[F.sum(F.when(F.col(f"near_{i}") > 0, F.col("entries"))).alias(f"e{i}") for i in numbers])
    tot = per_key.agg(
        F.sum("n").alias("rows"), *[F.sum(f"{c}{i}").alias(f"{c}{i}") for c in "me" for i in numbers],
        *[F.count(F.when(F.col("n") > F.col(f"m{i}"), 1)).alias(f"u{i}") for i in numbers])

    def number(c):
        return F.coalesce(c, F.lit(0)).cast("bigint")

    structs = [F.struct(F.lit(t).cast("bigint").alias("tolerance_ms"), number(F.col("rows")).alias("rows"),
                        number(F.col(f"m{i}")).alias("matched_rows"), number(F.col("rows") - F.col(f"m{i}")).alias("missing_rows"),
                        F.col(f"u{i}").alias("unique_missing"), number(F.col(f"e{i}")).alias("entries_matched"))
               for i, t in enumerate(tolerances)]
    return tot.select(F.inline(F.array(*structs)))


def library_duplicates(index: DataFrame) -> DataFrame:
    """Keys held by two or more library files, with their paths and durations."""
    g = index.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("files"),
        F.array_sort(F.collect_list("file_path")).alias("paths"),
        F.min("duration_ms").alias("min_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"))
    return g.filter(F.col("files") >= 2).select(*KEY, "files", "paths", "min_duration_ms", "max_duration_ms")


def key_variants(entries: DataFrame, index: DataFrame) -> DataFrame:
    """Keys reached from two or more raw spellings over entries and files."""
    e = entries.select(*KEY, F.struct(F.col("primary_artist").alias("a"), F.col("track_name").alias("t")).alias("sp"),
                       F.lit(True).alias("in_p"), F.lit(False).alias("in_l"))
    lib = index.select(*KEY, F.struct(F.col("artist_raw").alias("a"), F.col("title_raw").alias("t")).alias("sp"),
                       F.lit(False).alias("in_p"), F.lit(True).alias("in_l"))
    sp = e.unionByName(lib).groupBy(*KEY, "sp").agg(F.bool_or("in_p").alias("in_p"), F.bool_or("in_l").alias("in_l"))
    shown = F.concat(F.coalesce(F.col("sp.a"), F.lit("")), F.lit(" - "), F.coalesce(F.col("sp.t"), F.lit("")))
    g = sp.groupBy(*KEY).agg(
        F.count(F.when(F.col("in_p"), 1)).alias("playlist_spellings"),
        F.count(F.when(F.col("in_l"), 1)).alias("library_spellings"),
        F.count(F.lit(1)).alias("spellings"),
        F.min(shown).alias("example"))
    return g.filter(F.col("spellings") >= 2)


def playlist_duplicates(entries: DataFrame) -> DataFrame:
    """Tracks occurring more than once within one playlist export."""
    g = entries.groupBy("source_file", *KEY).agg(
        F.first("playlist_name").alias("playlist_name"),
        F.count(F.lit(1)).alias("occurrences"),
        F.array_sort(F.collect_list("row_ord")).alias("row_ords"),
        F.count_distinct("track_uri").alias("distinct_uris"))
    return g.filter(F.col("occurrences") >= 2)


def empty_key_entries(entries: DataFrame) -> DataFrame:
    """Entries whose canonical artist or title is empty."""
    ea, et = F.col("artist_canonical") == "", F.col("title_canonical") == ""
    return entries.filter(ea | et).select("source_file", "row_ord", "track_name", "artist_names",
                                          ea.alias("empty_artist"), et.alias("empty_title"))


def unreadable_files(files: DataFrame) -> DataFrame:
    """Audio files with a read error or no usable length."""
    a = catalog.audio_files(files)
    bad = F.col("read_error").isNotNull() | F.col("length_s").isNull() | (F.col("length_s") == 0)
    return a.filter(bad).select(
        "file_path", "read_error", "length_s", "size_bytes",
        F.when(F.col("read_error").isNotNull(), "read_error").otherwise("no_length").alias("problem"))


def untagged_files(files: DataFrame, root_name: str = "Music") -> DataFrame:
    """Readable audio files missing an artist, title or album tag."""
    tags = catalog.chosen_tags()
    a = catalog.audio_files(files).filter(F.col("read_error").isNull())
    t = a.select("file_path", *[tx.nonempty(v).alias(k) for k, v in tags.items()])
    t = t.filter(F.col("artist_tag").isNull() | F.col("title_tag").isNull() | F.col("album_tag").isNull())
    return t.select(
        "file_path",
        F.col("artist_tag").isNull().alias("missing_artist"),
        F.col("title_tag").isNull().alias("missing_title"),
        F.col("album_tag").isNull().alias("missing_album"),
        F.coalesce("artist_tag", tx.parent_name("file_path", root_name)).alias("artist_raw"),
        F.coalesce("title_tag", tx.file_stem("file_path")).alias("title_raw"))


def library_profile(files: DataFrame) -> DataFrame:
    """Per file suffix: files, bytes, audio hours and unreadable files."""
    s = files.withColumn("suffix", tx.file_suffix("file_path"))
    g = s.groupBy("suffix").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.coalesce(F.sum(F.col("length_s") / 3600), F.lit(0.0)).alias("audio_hours"),
        F.count("read_error").alias("unreadable"))
    return g.withColumn("audio", F.col("suffix").isin(*tx.AUDIO_SUFFIXES))


def top_songs_new_entries(entries: DataFrame) -> DataFrame:
    """Per yearly top-songs export, tracks absent from the previous year's."""
    t = entries.filter(F.col("is_top_songs")).withColumn(
        "year", F.regexp_extract("source_file", r"([0-9]{4})\.csv$", 1).cast("int"))
    t = t.filter(~((F.col("artist_canonical") == "") & (F.col("title_canonical") == "")))
    per = t.groupBy("year", *KEY).agg(F.min(F.struct("row_ord", "track_name")).alias("f"))
    years = entries.filter(F.col("is_top_songs")).select(
        (F.regexp_extract("source_file", r"([0-9]{4})\.csv$", 1).cast("int") + 1).alias("year")).distinct()
    prev = per.select((F.col("year") + 1).alias("year"), *KEY)
    out = per.join(years, "year", "left_semi").join(prev, ["year", *KEY], "left_anti")
    return out.select("year", *KEY, F.col("f.track_name").alias("first_title"))


def position_order_conflicts(entries: DataFrame) -> DataFrame:
    """Per export with positions: rows whose position order disagrees with file order.

    Both ranks are computed with the balanced group numbering, so a very
    long export does not land in one task.
    """
    from .ranking import rank_within
    with_pos = entries.filter(F.col("position").isNotNull()).select("source_file", "row_ord", "position")
    by_file = rank_within(with_pos, ["source_file"], ["row_ord"], "r_file")
    by_pos = rank_within(with_pos, ["source_file"], ["position", "row_ord"], "r_pos")
    ranks = by_file.join(by_pos.select("source_file", "row_ord", "r_pos"), ["source_file", "row_ord"])
    dup = with_pos.groupBy("source_file", "position").agg(F.count(F.lit(1)).alias("n")) \
        .filter(F.col("n") > 1).groupBy("source_file").agg(F.sum("n").alias("duplicate_positions"))
    ooo = ranks.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("with_position"),
        F.count(F.when(F.col("r_file") != F.col("r_pos"), 1)).alias("out_of_order"))
    totals = entries.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    out = ooo.join(totals, "source_file").join(dup, "source_file", "left")
    return out.select("source_file", "with_position",
                      (F.col("rows") - F.col("with_position")).alias("without_position"),
                      F.coalesce("duplicate_positions", F.lit(0)).alias("duplicate_positions"),
                      "out_of_order")
