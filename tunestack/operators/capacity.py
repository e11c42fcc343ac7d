"""Choosing the playlists that fit on a device of limited size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .playlists import file_owners
from .ranking import rank_within
from .reports import playlist_stats_table, stats_order

#: Playlists whose sizes one task adds up.
BLOCK = 100_000


def _running_sum(turns: DataFrame, value: str, name: str) -> DataFrame:
    """Add the sum of `value` up to each turn, in blocks of turns whose totals are summed apart."""
    block = F.floor(F.col("turn") / BLOCK).alias("_block")
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy(block).agg(F.sum(value).alias("_sum")).select(
        "_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = F.sum(value).over(Window.partitionBy("_block").orderBy("turn"))
    return turns.withColumn("_block", F.floor(F.col("turn") / BLOCK)).withColumn("_inside", inside).join(blocks, "_block").withColumn(
        name, (F.col("_inside") + F.col("_before")).cast("long")).drop("_block", "_inside", "_before")


def _refused(needs: DataFrame, capacity: int) -> DataFrame:
    """The turns of the playlists that don't fit, from each turn's files and their sizes.

    Each round counts a file for the first open playlist that needs it. Up to the
    first playlist over the capacity these sums are exact, so all before it are
    taken. They are the least that later ones add, so every later one that exceeds
    what is then left is refused too. The others are open for the next round.
    """
    open_needs, refused, left = needs, needs.select("turn").limit(0), capacity
    while True:
        firsts = open_needs.groupBy("file_path").agg(F.min("turn").alias("turn"), F.max("size").alias("size"))
        sums = _running_sum(firsts.groupBy("turn").agg(F.sum("size").alias("new")), "new", "total").checkpoint()
        over = sums.filter(F.col("total") > left).agg(F.min(F.struct("turn", (F.col("total") - F.col("new")).alias("used"))).alias("at")).first()["at"]
        if over is None:
            return refused
        left -= over["used"]
        out = sums.filter((F.col("turn") >= over["turn"]) & (F.col("new") > left)).select("turn")
        refused = refused.unionByName(out)
        held = open_needs.filter(F.col("turn") < over["turn"]).select("file_path").distinct()
        open_needs = open_needs.filter(F.col("turn") > over["turn"]).join(out, "turn", "left_anti").join(
            held, "file_path", "left_anti").checkpoint()


def device_capacity_plan(matched: DataFrame, matches: DataFrame, files: DataFrame, capacity_bytes: int | None = None) -> DataFrame:
    """Playlists in the order of completeness, each taken whole if the files it still needs fit on the device.

    Files that playlists share count once. Without capacity_bytes, the device
    holds half of what all playlists need. A file of unknown size takes no space.
    `matches` comes from `matching.playlist_matches`. The number of rounds grows
    with the playlists that only just fail to fit, not with files.
    """
    shared_dir(matched.sparkSession)
    stats = playlist_stats_table(matches).checkpoint()  # one row a playlist, read twice
    owners = file_owners(stats).select("playlist_file", F.col("kept_name").alias("playlist_name"))
    turns = rank_within(stats.join(owners, "playlist_name").select("playlist_name", "playlist_file", "Percent_Complete", F.lit(0).alias("all")),
                        ["all"], stats_order(), "turn").select("playlist_name", "playlist_file", "turn").checkpoint()
    sizes = files.select("file_path", F.coalesce("size_bytes", F.lit(0)).alias("size"))
    needs = matched.filter("file_path is not null").select("playlist_name", "file_path").distinct().join(
        turns, "playlist_name").join(sizes, "file_path").select("turn", "file_path", "size").checkpoint()
    if capacity_bytes is None:
        capacity_bytes = (needs.select("file_path", "size").distinct().agg(F.sum("size")).first()[0] or 0) // 2

    refused = _refused(needs, capacity_bytes).withColumn("refused", F.lit(True)).checkpoint()
    marked = needs.join(refused, "turn", "left")
    arrived = marked.groupBy("file_path").agg(F.min(F.when(F.col("refused").isNull(), F.col("turn"))).alias("arrived"))
    new = marked.join(arrived, "file_path").filter("arrived is null or arrived >= turn").groupBy("turn").agg(F.sum("size").alias("new_bytes"))
    plan = turns.join(refused, "turn", "left").join(new, "turn", "left").select(
        "playlist_name", "playlist_file", "turn", F.col("refused").isNull().alias("taken"), F.coalesce("new_bytes", F.lit(0)).alias("new_bytes"))
    plan = plan.withColumn("added", F.when(F.col("taken"), F.col("new_bytes")).otherwise(0))
    return _running_sum(plan, "added", "used_bytes").drop("added")
