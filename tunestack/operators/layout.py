"""Bringing the files a library already holds into its Artist/Album/Title tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx
from . import catalog


def relayout_plan(files: DataFrame) -> DataFrame:
    """For each audio file, where it belongs by its tags and whether it can move there; nothing is moved.

    The status is the first of these that applies:

    * unreadable: the file could not be read;
    * missing_tags: artist, album or title is absent;
    * in_place: the file is where it belongs;
    * taken: another file of the library is there, even one that moves away;
    * clash: a file with a smaller path moves there;
    * move.

    Paths compare exactly. The destination is null for the first two.
    """
    tags = {name: tx.nonempty(tx.strip(value)) for name, value in catalog.chosen_tags().items()}
    audio = catalog.audio_files(files).select("file_path", F.col("read_error").isNotNull().alias("unreadable"), *[
        value.alias(name) for name, value in tags.items()])
    missing = F.col("artist_tag").isNull() | F.col("album_tag").isNull() | F.col("title_tag").isNull()
    place = F.concat(tx.safe_path_component("artist_tag", "Unknown Artist"), F.lit("/"),
                     tx.safe_path_component("album_tag", "Unknown Album"), F.lit("/"),
                     tx.safe_path_component(F.col("title_tag"), tx.file_stem("file_path")), F.lit("."), tx.file_suffix("file_path"))
    placed = audio.select("file_path", "unreadable", missing.alias("missing"), F.when(~F.col("unreadable") & ~missing, place).alias("destination"))

    # A destination is settled by one row: whether a file is there, and the first file that wants to be.
    leaving = placed.filter("destination != file_path").select("destination", "file_path")
    wanted = leaving.groupBy("destination").agg(F.min("file_path").alias("first"))
    settled = wanted.join(files.select(F.col("file_path").alias("destination"), F.lit(True).alias("taken")).distinct(), "destination", "left")
    status = (F.when(F.col("unreadable"), "unreadable").when(F.col("missing"), "missing_tags")
              .when(F.col("destination") == F.col("file_path"), "in_place").when(F.col("taken"), "taken")
              .when(F.col("first") < F.col("file_path"), "clash").otherwise("move"))
    return placed.join(settled, "destination", "left").select("file_path", status.alias("status"), "destination")
