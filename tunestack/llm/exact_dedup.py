"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition is one run: its distinct digests in order, each with
the smallest document id and the number of rows. Runs are then merged in
binomial rounds, two neighbouring runs at a time, until one logical run is left;
within a round the runs are spread over the cluster by digest, so no task
holds a whole run. A text that fills a third of the corpus arrives at each
merge as one row per run.

Only digests, lengths and ids are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

#: A digest is verified by the length and a second, independent hash of the
#: text: rows merge only where all three agree.
DIGEST = ["sha", "n_bytes", "check"]


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as ''."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _merge(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge groups of `fan_in` neighbouring runs into one run each.

    The minimum over a struct makes Spark aggregate in sorted order: each
    task sorts what it holds by digest before the exchange and merges the
    sorted rows it receives after it.
    """
    return runs.groupBy((F.floor(F.col("run") / fan_in)).cast("int").alias("run"), *DIGEST).agg(
        F.min("first").alias("first"), F.sum("n").alias("n"))


def exact_duplicates(docs: DataFrame, fan_in: int = 2) -> DataFrame:
    """Group documents whose texts are equal up to runs of white space.

    Returns one row per input row: doc_id, keep_id (smallest doc_id of the
    group), group_size, kept (doc_id is keep_id) and text_sha256 of the
    normalised text.

    Null texts count as empty. Rows that repeat a doc_id count once each in
    group_size and share their verdict. A null doc_id is larger than any
    other. An empty table gives an empty result; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select("doc_id", normalised(F.col("text")).alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("sha"), F.octet_length("text").alias("n_bytes"),
        F.xxhash64("text").alias("check"), F.spark_partition_id().alias("run")).checkpoint()
    runs = rows.withColumns({"first": F.struct(F.col("doc_id").isNull().alias("last"), "doc_id"), "n": F.lit(1)})
    last = rows.agg(F.max("run")).first()[0] or 0
    merged = _merge(runs, fan_in)
    while last >= fan_in:
        last //= fan_in
        merged = _merge(merged, fan_in)
    copied = merged.filter("n > 1").select(*DIGEST, F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"))

    # The verdicts go back to the runs first, one row for each run that has
    # the text, and then to the rows of each run.
    back = rows.select("run", *DIGEST).distinct().join(copied, DIGEST)
    single = F.col("group_size").isNull()
    return rows.join(back, ["run", *DIGEST], "left").select(
        "doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))
