"""Playlist overlap and sketch-based estimates.

Exact similar pairs use prefix filtering (Chaudhuri et al., 2006; Bayardo
et al., 2007): order every set's tracks from rarest to most common; two
sets with Jaccard >= t share a track among the first |s| - ceil(t |s|) + 1
of either set. Candidate pairs therefore only meet on rare tracks, and a
track found in every playlist never produces pairs. Candidates are then
verified exactly.

The approximate variant replaces verification with theta sketches, whose
size is bounded per playlist, and finds candidates with banded MinHash
signatures (Broder, 1997; Indyk and Motwani, 1998).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import KEY
from ..session import stored
from .ranking import rank_within

SEP = "\u0000"


def track_sets(entries: DataFrame) -> DataFrame:
    """Distinct (playlist_name, track) with both key parts non-empty."""
    full = (F.col("artist_canonical") != "") & (F.col("title_canonical") != "")
    return entries.filter(full).select(
        "playlist_name", F.concat_ws(SEP, *KEY).alias("track")).distinct()


def _jaccard_columns(df: DataFrame) -> DataFrame:
    return df.select("playlist_a", "playlist_b", "shared", "union_size",
                     (F.col("shared") / F.col("union_size")).alias("jaccard"))


def _numbered(sets: DataFrame, col: str, number: str, count: str) -> DataFrame:
    """Each value of col once, with a number of its own and the count of its rows."""
    return stored(sets.groupBy(col).agg(F.count(F.lit(1)).alias(count))
                  .withColumn(number, F.monotonically_increasing_id()), f"{number}_numbers")


def _candidates(ranked: DataFrame, threshold: float) -> DataFrame:
    """Pairs of sets a < b that may reach the threshold: a superset of those that do, with both sizes.

    `ranked` has the rows (playlist, size, track, pos), rarest tracks first.
    """
    after_prefix = F.ceil(F.col("size") * F.lit(threshold)) - 1
    prefix = ranked.filter((F.col("freq") > 1) & (F.col("pos") <= F.col("size") - after_prefix)).select(
        "playlist", "track", "size", "pos")
    a, b = prefix.alias("a"), prefix.alias("b")
    meets = a.join(b, "track").filter(
        (F.col("a.playlist") < F.col("b.playlist"))
        & (F.col("b.size") >= F.lit(threshold) * F.col("a.size"))
        & (F.col("a.size") >= F.lit(threshold) * F.col("b.size")))
    cand = meets.groupBy(F.col("a.playlist").alias("a"), F.col("b.playlist").alias("b"),
                         F.col("a.size").alias("size_a"), F.col("b.size").alias("size_b")).agg(
        F.count(F.lit(1)).alias("seen"), F.max("a.pos").alias("pos_a"), F.max("b.pos").alias("pos_b"))
    # Positional filter (Xiao et al., 2008): every shared track ordered before
    # the last shared prefix track lies in both prefixes, so the overlap is
    # at most seen + the tracks left after it in the shorter remainder. The
    # first shared track not seen lies behind one of the prefixes, and so do all
    # that follow it: there are no more of them than tracks behind that prefix.
    behind = F.ceil(F.greatest("size_a", "size_b") * F.lit(threshold)) - 1
    bound = F.col("seen") + F.least(F.col("size_a") - F.col("pos_a"), F.col("size_b") - F.col("pos_b"), behind)
    needed = F.lit(threshold / (1 + threshold)) * (F.col("size_a") + F.col("size_b"))
    return cand.filter(bound >= needed - F.lit(1e-9)).select("a", "b", "size_a", "size_b")


def playlist_similarity(entries: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs of playlists whose track sets have Jaccard >= threshold, exactly.

    The distinct (playlist, track) rows are stored once. Playlists and tracks
    get numbers, so that ranking, pairing and verification move no text.
    """
    sets = stored(track_sets(entries), "track_sets")
    playlists = _numbered(sets, "playlist_name", "playlist", "size")
    tracks = _numbered(sets, "track", "track_number", "freq")
    rows = sets.join(tracks, "track").join(playlists, "playlist_name").select(
        "playlist", "size", F.col("track_number").alias("track"), "freq")
    ranked = rank_within(rows, ["playlist"], ["freq", "track"], "pos")
    # Stored, their size is known: where they are few, the sets needn't be shuffled to meet them.
    cand = stored(_candidates(ranked, threshold), "candidates")
    # Verify from the smaller side: each candidate costs min(|a|, |b|) rows.
    small_is_a = F.col("size_a") <= F.col("size_b")
    cand = cand.select("*", F.when(small_is_a, F.col("a")).otherwise(F.col("b")).alias("probe"),
                       F.when(small_is_a, F.col("b")).otherwise(F.col("a")).alias("other"))
    members = ranked.filter(F.col("freq") > 1).select("playlist", "track")
    probe = cand.join(members.withColumnRenamed("playlist", "probe"), "probe")
    hits = probe.join(members.withColumnRenamed("playlist", "other"), ["other", "track"], "left_semi")
    shared = hits.groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared"))
    out = shared.withColumn("union_size", F.col("size_a") + F.col("size_b") - F.col("shared"))
    out = out.filter(F.col("shared") / F.col("union_size") >= threshold)
    for side in ("a", "b"):
        out = out.join(playlists.select(F.col("playlist").alias(side), F.col("playlist_name").alias(f"name_{side}")), side)
    return _jaccard_columns(out.withColumns({"playlist_a": F.least("name_a", "name_b"),
                                             "playlist_b": F.greatest("name_a", "name_b")}))


def minhash_bands(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """Per playlist and band, a digest (`bucket`) of the minima of `rows` seeded 64-bit hashes.

    A track's text is hashed once; the seeded hashes are taken of that number.
    """
    hashed = sets.select("playlist_name", F.xxhash64("track").alias("h"))
    spread = hashed.select("playlist_name", "h", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"))
    minima = [F.min(F.xxhash64("h", F.col("band") * rows + i)) for i in range(rows)]
    return spread.groupBy("playlist_name", "band").agg(F.xxhash64(*minima).alias("bucket"))


def playlist_similarity_approx(entries: DataFrame, threshold: float = 0.5, bands: int = 80, rows: int = 3,
                               lg_nom_entries: int = 12) -> DataFrame:
    """Approximate similar playlist pairs from MinHash bands and theta sketches.

    With 80 bands of 3 hashes a pair of Jaccard 0.6 shares no band in about
    four of a billion cases. Each candidate's sizes and overlap come from
    theta sketches of at most 2^lg_nom_entries hashes per playlist, which
    are exact for smaller playlists and within about 2% otherwise.
    """
    sets = stored(track_sets(entries), "track_sets")
    band = stored(minhash_bands(sets, bands, rows), "bands")
    a, b = band.alias("a"), band.alias("b")
    cand = a.join(b, ["band", "bucket"]).filter(F.col("a.playlist_name") < F.col("b.playlist_name")).select(
        F.col("a.playlist_name").alias("playlist_a"), F.col("b.playlist_name").alias("playlist_b")).distinct()
    sk = sets.groupBy("playlist_name").agg(F.theta_sketch_agg("track", lg_nom_entries).alias("sk"))
    j = cand.join(sk.select(F.col("playlist_name").alias("playlist_a"), F.col("sk").alias("sa")), "playlist_a") \
        .join(sk.select(F.col("playlist_name").alias("playlist_b"), F.col("sk").alias("sb")), "playlist_b")
    est = j.select("playlist_a", "playlist_b",
                   F.theta_sketch_estimate(F.theta_intersection("sa", "sb")).cast("double").alias("shared"),
                   F.theta_sketch_estimate(F.theta_union("sa", "sb", lg_nom_entries)).cast("double").alias("union_size"))
    return _jaccard_columns(est).filter(F.col("jaccard") >= threshold)


def playlist_distinct_tracks_approx(entries: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per playlist, an HLL estimate of distinct keys and the exact entry count."""
    key = F.concat_ws(SEP, *KEY)
    g = entries.groupBy("playlist_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).cast("double").alias("distinct_tracks_estimate"),
        F.count(F.lit(1)).alias("entries"))
    return g


def duration_gap_quantiles(pairs: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of |duration_ms - duration_ms_local| over pairs.

    percentile_approx keeps a bounded sketch per task; its rank error is at
    most 1 / accuracy of the pair count.
    """
    gap = F.abs(F.col("duration_ms") - F.col("duration_ms_local")).cast("double")
    g = pairs.agg(F.percentile_approx(gap, list(quantiles), accuracy).alias("v"), F.count(F.lit(1)).alias("pairs"))
    g = g.filter(F.col("pairs") > 0)
    return g.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"),
                                          F.col("v").alias("gap_ms"))), "pairs") \
        .select("q", F.col("gap_ms").cast("double"), "pairs")

