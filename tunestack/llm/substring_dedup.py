"""Removing passages that an earlier document already has.

A passage is a window of `window` consecutive words. The work narrows in
steps, so that only text that recurs is compared word by word:

1. Each window is represented by one of its phrases of `phrase` words, the one
   with the smallest hash. Equal windows have equal phrases. Phrases found in
   two documents recur.
2. The recurring phrases are compiled to Aho-Corasick automata, one for each
   batch of documents with the phrases that recur in it, and the batch's texts
   run through its automaton to locate every occurrence.
3. The windows around the occurrences are compared over all documents, and
   those that an earlier document has are cut out.

Documents that repeat another one word for word are set aside before, because
all their windows have an earlier owner. Of the others, only texts with recurring
phrases move, once; what follows works on positions and hashes.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from ..operators.prefilter import split_by_keys
from ..session import shared_dir

#: A passage in many documents is spread over so many keys.
SALTS = 16
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, "u8")
    out[0] = 1
    return np.cumprod(out, dtype="u8")


class Words:
    """The words of a text, joined by single spaces, with hashes of any run of words."""

    def __init__(self, text: str):
        words = text.encode("utf-8", "surrogatepass").split()
        self.joined = b" ".join(words)
        sizes = np.fromiter(map(len, words), "i8", len(words))
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, run: int, base: int) -> np.ndarray:
        """A 64-bit hash of every run of `run` words."""
        n = len(self.joined)
        size = 1 << max(16, n.bit_length())
        data = np.frombuffer(self.joined, "u1").astype("u8") + np.uint64(1)
        total = np.r_[np.uint64(0), np.cumsum(data * _powers(base, size)[:n], dtype="u8")]
        first, last = self.starts[:len(self) - run + 1], self.ends[run - 1:]
        h = (total[last] - total[first]) * _powers(pow(base, -1, 1 << 64), size)[first]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(32)


def phrases(words: Words, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases that represent the windows of a text: hashes and first words."""
    width = window - phrase + 1
    h = words.hashes(phrase, BASES[0])
    least, covered = h, 1
    while covered < width:
        step = min(covered, width - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    found, keep = np.unique(least[first], return_index=True)
    first = first[keep]
    inside = np.lib.stride_tricks.sliding_window_view(h, width)[first] == found[:, None]
    return found, first + inside.argmax(1)


def occurrences(texts: list[Words], known: list[np.ndarray], phrase: int) -> list[np.ndarray]:
    """Where the phrases of a batch occur in its texts.

    `known` has, for each text, the first words of phrases to look for.
    Returns the first words of all occurrences of any text's phrases.
    """
    import ahocorasick

    automaton = ahocorasick.Automaton()
    # One character for each byte, and spaces around, so that phrases begin and end with words.
    for text, at in zip(texts, known):
        for a, b in zip(text.starts[at], text.ends[at + phrase - 1]):
            automaton.add_word(f" {text.joined[a:b].decode('latin-1')} ", True)
    automaton.make_automaton()
    found = []
    for text in texts:
        ends = np.array([end for end, _ in automaton.iter(f" {text.joined.decode('latin-1')} ")], "i8")
        # In the text without the leading space the phrase ends before `end - 1`.
        found.append(np.searchsorted(text.ends, ends - 1) - phrase + 1)
    return found


def _windows(text: Words, found: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """The windows that hold an occurrence."""
    n = len(text) - window + 1
    edge = np.zeros(n + 1, "i8")
    np.add.at(edge, np.maximum(found - (window - phrase), 0), 1)
    np.add.at(edge, np.minimum(found, n - 1) + 1, -1)
    return np.flatnonzero(np.cumsum(edge[:n]))


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys two documents have, with the smallest one as `owner`.

    `rows` has order, the place of the document among all. A key that many
    rows have meets its owner in several tasks.
    """
    salt = F.pmod(F.xxhash64("order"), F.lit(SALTS)).cast("int")
    owners = rows.groupBy(*keys).agg(
        F.min("order").alias("owner"), F.max("order").alias("latest"),
        F.bit_or(F.expr(f"shiftleft(1, cast(pmod(xxhash64(order), {SALTS}) as int))")).alias("salts")).filter("owner < latest")
    spread = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)),
                      lambda s: F.col("salts").bitwiseAND(F.call_function("shiftleft", F.lit(1), s)) != 0)
    return rows.withColumn("salt", salt).join(
        owners.select(*keys, "owner", F.explode(spread).alias("salt")), [*keys, "salt"])


def spans(flagged: np.ndarray, window: int) -> np.ndarray:
    """The words of windows (given by their first words) as spans: from, to, from, to, ..."""
    at = np.sort(flagged)
    apart = np.flatnonzero(at[1:] > at[:-1] + window)
    return np.stack([at[np.r_[0, apart + 1]], at[np.r_[apart, len(at) - 1]] + window], 1).ravel() if len(at) else at


def cut(text: Words, spans: np.ndarray) -> bytes:
    """The words outside of the spans, joined by single spaces."""
    edges = np.r_[0, spans, len(text)].reshape(-1, 2)
    return b" ".join(text.joined[text.starts[a]:text.ends[b - 1]] for a, b in edges if a < b)


def cut_in_place(text: str, spans: np.ndarray) -> str:
    """The text without the words in the spans; all white space outside of them stays as it is."""
    data = text.encode("utf-8", "surrogatepass")
    white = np.isin(np.frombuffer(b" " + data + b" ", "u1"), np.frombuffer(b" \t\n\v\f\r", "u1"))
    starts, ends = np.flatnonzero(white[1:] != white[:-1]).reshape(-1, 2).T
    gone = np.stack([starts[spans[::2]], ends[spans[1::2] - 1]], 1).ravel()
    edges = np.r_[0, gone, len(data)].reshape(-1, 2)
    return b"".join(data[a:b] for a, b in edges).decode("utf-8", "surrogatepass")


@F.pandas_udf(StringType())
def kept_text(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """A text without the words in `spans`, its line breaks and indentation kept; texts without spans stay as they are."""
    return pd.Series([t if s is None or not len(s) else cut_in_place(t, s) for t, s in zip(texts, spans)], dtype=object)


@F.pandas_udf(BinaryType())
def kept_digest(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """SHA-256 of the words outside of `spans`, joined by single spaces."""
    return pd.Series([sha256(cut(Words(t), s)).digest() for t, s in zip(texts, spans)], dtype=object)


def _one_text_each(docs: DataFrame) -> DataFrame:
    """Documents with a doc_id, null texts as empty; of rows that repeat a doc_id, the smallest text."""
    docs = docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    return docs.groupBy("doc_id").agg(F.min("text").alias("text"))


def repeated_spans(docs: DataFrame, window: int = 50, phrase: int = 15) -> DataFrame:
    """Find the words that lie in a window which an earlier document has, too.

    Words are what stands between ASCII white space. Earlier means a smaller
    doc_id. Windows are judged on the texts as given, not on what is left.

    Returns one row per doc_id: n_words, n_removed, spans (first word and word
    after the last of each repeated stretch, in one array; null if there is
    none) and words_sha256 of all words joined by single spaces. `kept_text`
    cuts the spans out of a text. A null text has no words. Of rows that repeat a
    doc_id the smallest text counts; rows without a doc_id are left out. Other
    columns are ignored.
    """
    shared_dir(docs.sparkSession)
    docs = _one_text_each(docs)

    @F.pandas_udf("n_words long, sha binary, hash array<bigint>, at array<int>")
    def represented(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            words = Words(t)
            h, at = phrases(words, window, phrase) if len(words) >= window else (np.zeros(0, "u8"), np.zeros(0))
            rows.append((len(words), sha256(words.joined).digest(), h.view("i8"), at.astype("i4")))
        return pd.DataFrame(rows, columns=["n_words", "sha", "hash", "at"])

    read = docs.select("doc_id", represented("text").alias("r")).select("doc_id", "r.*").checkpoint()
    firsts = read.filter(F.col("n_words") >= window).groupBy("sha").agg(F.min("doc_id").alias("doc_id"))
    own = read.join(firsts.select("doc_id"), "doc_id", "left_semi") \
        .select(F.col("doc_id").alias("order"), F.inline(F.arrays_zip("hash", "at")))
    known = _shared(own, ["hash"]).groupBy(F.col("order").alias("doc_id")) \
        .agg(F.collect_list("at").alias("known")).checkpoint()

    @F.pandas_udf("key array<bigint>, check array<smallint>, at array<int>")
    def located(texts: pd.Series, known: pd.Series) -> pd.DataFrame:
        rows = []
        for k in range(0, len(texts), 200):
            batch = [Words(t) for t in texts[k:k + 200]]
            for text, found in zip(batch, occurrences(batch, list(known[k:k + 200]), phrase)):
                at = _windows(text, found, window, phrase)
                rows.append((text.hashes(window, BASES[0])[at].view("i8"),
                             (text.hashes(window, BASES[1])[at] >> np.uint64(49)).astype("i2"), at.astype("i4")))
        return pd.DataFrame(rows, columns=["key", "check", "at"])

    recurring, _ = split_by_keys(docs, known, ["doc_id"])
    found = recurring.join(known.hint("merge"), "doc_id").select(
        F.col("doc_id").alias("order"), located("text", "known").alias("w")).checkpoint()
    windows = found.select("order", F.inline(F.arrays_zip("w.key", "w.check", "w.at")))

    @F.pandas_udf("array<int>")
    def joined(flagged: pd.Series) -> pd.Series:
        return flagged.map(lambda at: spans(at, window).astype("i4"))

    repeated = _shared(windows, ["key", "check"]).filter("order > owner") \
        .groupBy(F.col("order").alias("doc_id")).agg(joined(F.collect_set("at")).alias("part"))
    firsts = firsts.select("doc_id", F.lit(True).alias("is_first"))
    copy = (F.col("n_words") >= window) & F.col("is_first").isNull()
    every = F.array(F.lit(0), F.col("n_words").cast("int"))
    cut_out = read.select("doc_id", "n_words", "sha").join(firsts, "doc_id", "left").join(repeated, "doc_id", "left").select(
        "doc_id", "n_words", F.when(copy, every).otherwise(F.col("part")).alias("spans"), "sha")
    ends = F.aggregate("spans", F.lit(0), lambda total, edge: edge - total)  # to - from + to - from ...
    return cut_out.select("doc_id", "n_words", F.coalesce(ends, F.lit(0)).cast("long").alias("n_removed"), "spans",
                          F.lower(F.hex("sha")).alias("words_sha256"))


def with_kept_digest(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Add kept_sha256 to the result of `repeated_spans` for `docs`: that of the words left, joined by single spaces."""
    found = found.checkpoint()
    partly = found.filter("n_removed > 0 and n_removed < n_words").select("doc_id", "spans")
    texts, _ = split_by_keys(_one_text_each(docs), partly, ["doc_id"])
    digests = texts.join(partly.hint("merge"), "doc_id").select("doc_id", kept_digest("text", "spans").alias("sha"))
    nothing = (F.col("n_removed") > 0) & (F.col("n_removed") == F.col("n_words"))
    return found.join(digests, "doc_id", "left").withColumn("kept_sha256", F.when(nothing, F.sha2(F.lit(""), 256)).otherwise(
        F.coalesce(F.lower(F.hex("sha")), "words_sha256"))).drop("sha")
