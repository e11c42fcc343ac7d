"""File staged downloads continuously as they arrive.

Each micro-batch of newly listed staged files is planned against the
library plus every file accepted by earlier batches, in source order
within the batch. The plan and the accepted files of batch N are stored
under batch=N; a replayed batch overwrites its own partition and only sees
files accepted by batches before it, so a restart gives the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from .. import schemas
from ..operators import ingest
from ..sinks.files import file_exists


def plan_batch(batch: DataFrame, batch_id: int, files: DataFrame, exports: DataFrame, out_path: str) -> None:
    spark = batch.sparkSession
    library = files
    accepted_path = f"{out_path}/accepted"
    # No batch may have accepted a file yet, so the schema is not left to the stored files.
    stored = StructType([*files.schema.fields, StructField("batch", LongType())])
    if file_exists(spark, accepted_path):
        earlier = spark.read.schema(stored).parquet(accepted_path).filter(F.col("batch") < batch_id).drop("batch")
        library = files.unionByName(earlier)
    plan = ingest.plan_ingest(batch, library, exports).checkpoint()
    (plan.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(f"{out_path}/plan"))
    arrived = ingest.library_after_ingest(files.limit(0), plan, batch)
    (arrived.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(accepted_path))


def run(staged: DataFrame, files: DataFrame, exports: DataFrame, out_path: str, checkpoint_path: str,
        available_now: bool = True) -> StreamingQuery:
    """Start the stream that plans each batch of staged files."""
    w = staged.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda df, batch_id: plan_batch(df, batch_id, files, exports, out_path))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def plans(spark: SparkSession, out_path: str) -> DataFrame:
    """Every decision made so far, with the batch that made it."""
    return spark.read.parquet(f"{out_path}/plan")


def read_staged_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Read a folder of staged-file listings (Parquet) as a stream."""
    return (spark.readStream.schema(schemas.STAGED_FILES).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))
