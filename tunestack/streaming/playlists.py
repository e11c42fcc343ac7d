"""Playlist statistics and the shopping list, kept current as rows arrive.

Playlist rows stream in; the library index and export list are static.
Both reports are streaming aggregations whose running state lives in
Spark's checkpoint, so a restart resumes without counting a row twice.
Each trigger stores the complete aggregate as a new version of the report, so
readers always find a whole one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import catalog, matching, reports
from ..sinks import versions


def _start(agg: DataFrame, finish, out_path: str, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    def write(df: DataFrame, batch_id: int) -> None:
        versions.replace(finish(df), out_path)

    w = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def stats(rows: DataFrame, index: DataFrame, out_path: str, checkpoint_path: str,
          tolerance_ms: int = 3000, available_now: bool = True) -> StreamingQuery:
    """Keep the playlist statistics table at out_path current."""
    matched = matching.match_tracks(catalog.playlist_entries(rows), index, tolerance_ms)
    agg = matched.groupBy("playlist_name").agg(
        F.count(F.lit(1)).alias("Total_Tracks"),
        F.count("file_path").alias("Matched_Tracks"),
        F.max("is_liked").alias("Liked_Snapshot"),
        F.max("is_top_songs").alias("Top_Songs_Snapshot"))
    return _start(agg, reports.stats_columns, out_path, checkpoint_path, available_now)


def shopping_list(rows: DataFrame, index: DataFrame, out_path: str, checkpoint_path: str,
                  tolerance_ms: int = 3000, available_now: bool = True) -> StreamingQuery:
    """Keep the shopping list table at out_path current.

    The first-row choices are mins over (source_file, row_ord), so a late
    row that sorts earlier replaces a value chosen before it arrived.
    """
    matched = matching.match_tracks(catalog.playlist_entries(rows), index, tolerance_ms)
    agg = reports.shopping_groups(matching.missing(matched))
    return _start(agg, lambda df: df.select(*reports.SHOPPING_COLUMNS), out_path, checkpoint_path, available_now)


def read_rows_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Read a folder of playlist-row Parquet files as a stream."""
    return (spark.readStream.schema(schemas.PLAYLIST_ROWS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))
