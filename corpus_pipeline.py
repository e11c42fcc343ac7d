"""From raw documents to packed training sequences.

`STAGES` lists the steps in order. Each takes (spark, docs, sf_dir) and
returns the documents that stay, with their columns as they were; the last
returns the pieces of the packed sequences. `run` applies them to the
`documents` table of a folder and stores what each stage keeps.

Every stage accepts null or empty texts and an empty table. Rows without a
doc_id go in the first stage. Of rows that repeat a doc_id and its text, the
second stage keeps one; different texts under one doc_id are documents of
their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm import exact_dedup, language_id, packing, simhash, substring_dedup
from tunestack.llm.vocabulary import read_file
from tunestack.operators.prefilter import split_by_keys
from tunestack.session import run_dir

#: A text of which its language knows less than this part of what it knows of its own texts is no prose.
LEAST_KNOWN = 0.2


def _with_key(docs: DataFrame) -> DataFrame:
    """Add `_key`, which tells documents apart: the doc_id, with a digest of the text if any doc_id repeats."""
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs.withColumn("_key", F.col("doc_id"))
    return docs.withColumn("_key", F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha")))


def _by_key(keyed: DataFrame) -> DataFrame:
    """The texts with their `_key` as doc_id."""
    return keyed.select(F.col("_key").alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, null texts and texts in no language of the corpus.

    The languages are learned from the documents with a `lang`. What they
    cannot judge stays: every text with a letter if no document has a `lang`,
    and texts in a script that no labelled language is written in.
    """
    model = language_id.learn(docs.filter("doc_id is not null"))
    rows = docs.filter("doc_id is not null").select(F.struct("*").alias("row"), "text")
    known = F.col("language.known") + F.col("language.unseen") >= LEAST_KNOWN * F.col("language.usual")
    return language_id.predict(rows, model).filter(known).select("row.*")


def _columns(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of equal texts."""
    found = exact_dedup.exact_duplicates(docs).withColumnRenamed("text_sha256", "_sha")
    row = ["doc_id", "_sha"]
    touched = found.groupBy(*row).agg(F.bool_and("kept").alias("kept"), F.count(F.lit(1)).alias("n")).filter("not kept or n > 1").checkpoint()
    rows = docs.withColumn("_sha", F.sha2(exact_dedup.normalised(F.col("text")), 256))
    near, rest = split_by_keys(rows, touched, row)
    # Rows that still share doc_id and text are copies of one row.
    near = near.join(touched.filter("not kept").select(row), row, "left_anti").dropDuplicates(row)
    return rest.unionByName(near).select(*_columns(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group whose SimHashes are linked."""
    keyed = _with_key(docs)
    gone = simhash.near_duplicates(_by_key(keyed), shingle=3, budget=3).filter("doc_id != component_id") \
        .select(F.col("doc_id").alias("_key")).checkpoint()
    near, rest = split_by_keys(keyed, gone, ["_key"])
    return rest.unionByName(near.join(gone, "_key", "left_anti").select(*_columns(keyed))).drop("_key")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; drop documents of which nothing is left.

    n_chars follows the text where documents have that column.
    """
    keyed = _with_key(docs)
    spans = substring_dedup.repeated_spans(_by_key(keyed), window=50).filter("spans is not null").select(
        F.col("doc_id").alias("_key"), F.struct("spans", (F.col("n_removed") == F.col("n_words")).alias("all")).alias("_cut")).checkpoint()
    near, rest = split_by_keys(keyed, spans, ["_key"])
    joined = near.join(spans, "_key", "left").filter("_cut is null or not _cut.all")
    joined = joined.withColumn("text", substring_dedup.kept_text("text", F.col("_cut.spans")))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        joined = joined.withColumn("n_chars", F.when(F.col("_cut").isNull(), F.col("n_chars")).otherwise(length))
    return rest.select(*_columns(docs)).unionByName(joined.select(*_columns(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens; ids are little-endian 32-bit integers."""
    return packing.pack(docs, read_file("byte_bpe_50k.json"), window=2048)


STAGES = [
    ("language id", keep_known_languages),
    ("exact dedup", keep_first_copies),
    ("near dedup", keep_one_of_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `<sf_dir>/documents.parquet` and return the packed pieces."""
    out = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}_{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
