"""The operators applied to the tables of a data folder.

Every job takes (spark, root), reads `<root>/documents.parquet` and returns
one row per document unless its docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_bpe, centroids, complement_packing, exact_dedup, language_id, packing, sharding, simhash, \
    substring_dedup, token_counts, toxicity
from .vocabulary import read_file


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(documents(spark, root))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    pieces = packing.pack(documents(spark, root), read_file("byte_bpe_50k.json", tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into few sequences of at most 2048 tokens, cut only where they are longer; one row per piece."""
    pieces = complement_packing.pack_whole(documents(spark, root), read_file("byte_bpe_50k.json", tokenizers))
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The vectors of the embeddings table around 16 centroids, after three rounds."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    return centroids.with_inertia(*centroids.cluster_vectors(vectors, k=16, dims=64, rounds=3, scale=64, seed=1))


def token_lengths(spark: SparkSession, root: str, tokenizers: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of `limit` tokens."""
    docs = token_counts.with_token_count(documents(spark, root).select("doc_id", "text"),
                                         read_file("byte_bpe_50k.json", tokenizers))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                       (F.col("n_tokens") > limit).alias("over_limit"))


def encoded_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's ids and of the bytes that they decode to.

    split_tokens counts the tokens that start inside a character.
    """
    ranks = read_file("byte_bpe_50k.tiktoken", tokenizers)
    docs = byte_bpe.encode(documents(spark, root).select("doc_id", "text"), ranks, round_trip=True)
    return docs.select(
        "doc_id", (F.octet_length("encoded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("encoded.ids", 256).alias("ids_sha256"), F.sha2("encoded.decoded", 256).alias("decoded_sha256"),
        F.col("encoded.split").alias("split_tokens"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.learn(docs.filter(~held_out))
    return language_id.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return sharding.shard_documents(documents(spark, root), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxic documents: one row for each whose probability is over one half.

    The quality label comes first in the chain, because it tells toxic prose
    from noise.
    """
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    model = toxicity.learn(docs, labels, ["quality", "toxic"])
    return toxicity.score(docs.select("doc_id", "text"), model).select("doc_id", "scores.*").select(
        "doc_id", F.col("toxic").alias("toxicity"), F.col("quality"), (F.col("toxic") > 0.5).alias("toxic")).filter("toxic")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of each document, by SimHash of three-word shingles."""
    docs = simhash.near_duplicates(documents(spark, root), shingle=3, budget=3)
    return docs.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    docs = documents(spark, root)
    return substring_dedup.with_kept_digest(substring_dedup.repeated_spans(docs), docs).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")
