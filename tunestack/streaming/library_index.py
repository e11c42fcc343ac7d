"""Keep the stored library index current from the change feed, read as a stream.

Each micro-batch is merged into the stored index, which keeps for every path
the event that decided it. So a late event never overrides a newer one applied in
an earlier batch, and a batch that is replayed after a restart, or an event
delivered again, changes nothing; Spark's checkpoint makes sure no batch is
skipped. The index can be read at any time, also while a batch is merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import catalog
from ..sinks import index_store, versions

#: So many batches are applied before base and changes are written as one.
BATCHES_TO_COMPACT = 50


def merge_batch(batch: DataFrame, path: str) -> None:
    """Apply one batch of change events to the stored index."""
    spark = batch.sparkSession
    index_store.merge(batch, path)
    if len(versions.contents(spark, path)["changes"]) >= BATCHES_TO_COMPACT:
        index_store.compact(spark, path)


def maintain(changes: DataFrame, files: DataFrame, path: str, checkpoint_path: str,
             available_now: bool = True) -> StreamingQuery:
    """Start the stream that merges change events into the index stored at path.

    Without a stored index, that of the last full scan, `files`, is stored first.
    """
    if not versions.versions(files.sparkSession, path):
        index_store.replace(catalog.library_index(files), path)
    writer = changes.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda df, batch_id: merge_batch(df, path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_change_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Read a folder of change-feed Parquet files as a stream."""
    return (spark.readStream.schema(schemas.LIBRARY_CHANGES).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))
