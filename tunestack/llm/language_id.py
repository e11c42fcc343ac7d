"""Language identification with bitmask n-gram filters.

One Bloom filter answers for all languages at once: it is stored bit-sliced,
so each slot is a mask with one bit per language, and the AND of a trigram's
slots gives every language that uses the trigram. Per language, the share of
a text's trigrams with that bit, less what false positives explain, decides.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
SLOTS = 1 << 20
HASHES = 3
#: Texts are scanned in slices of about so many characters.
SLICE = 1 << 20
#: A language is written in the scripts that make up this share of its text.
LEAST_SCRIPT = 0.1
#: Scripts with a thousand letters or more, by the start of their letters' Unicode names.
LARGE = ("CJK ", "HANGUL ", "YI ", "TANGUT ", "CUNEIFORM ", "EGYPTIAN ")


@cache
def _scripts() -> np.ndarray:
    """The script of each letter as a number, by the first word of its Unicode name; 0 for other characters."""
    numbers: dict[str, int] = {}
    return np.fromiter((numbers.setdefault(unicodedata.name(c, "").split(" ")[0], len(numbers) + 1) if c.isalpha() else 0
                        for c in map(chr, range(0x110000))), "i2", 0x110000)


@cache
def _large() -> np.ndarray:
    """Whether each code point is a letter of a script in LARGE."""
    return np.fromiter((c.isalpha() and unicodedata.name(c, "").startswith(LARGE) for c in map(chr, range(0x110000))),
                       bool, 0x110000)


def scripts(grams: np.ndarray) -> np.ndarray:
    """The script of the letter in the middle of each trigram."""
    return _scripts()[(grams >> np.uint64(21) & np.uint64(0x1FFFFF)).astype("i8")]


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The trigrams of lower-cased texts as numbers, and the text of each.

    A trigram has a letter in its middle; other characters than letters are
    alike, so the ends of words count. In a script of thousands of letters most
    trigrams are too rare to be learned, but one letter tells as much as a
    trigram elsewhere: such a letter counts without its neighbours, and as the
    end of a word next to it.
    """
    joined = "\0\0".join(["", *(t.lower() for t in texts), ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4").astype("u8")
    codes = np.where(_scripts()[codes], codes, 0)
    text = np.repeat(np.arange(len(texts)), [len(t.lower()) + 2 for t in texts])
    middle = np.flatnonzero(codes[1:-1]) + 1
    large = _large()[codes]
    ends = np.where(large, 0, codes)
    around = np.where(large[middle], 0, ends[middle - 1] << np.uint64(42) | ends[middle + 1])
    grams = around | codes[middle] << np.uint64(21)
    return grams, text[middle - 2]


def slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    """The places of each trigram in the filter."""
    h = grams * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    for k in range(HASHES):
        yield (h >> np.uint64(20 * k + 4)) % np.uint64(SLOTS)


@dataclass(frozen=True)
class LanguageFilter:
    languages: list[str]
    masks: np.ndarray  #: for each slot, a row of 64-bit words with one bit per language
    false_positives: np.ndarray  #: for each language, how often a trigram of no text is found
    scripts: np.ndarray  #: the scripts that the languages are written in
    usual: np.ndarray  #: for each language, the share that it knows of new text like its own

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text, the trigrams, the corrected share that each language knows and the share in other scripts."""
        grams, text = trigrams(texts)
        found = None
        for s in slots(grams):
            found = self.masks[s] if found is None else found & self.masks[s]
        n = np.bincount(text, minlength=len(texts))
        out = np.empty((len(texts), len(self.languages)))
        for i, wrong in enumerate(self.false_positives):
            hit = found[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)
            out[:, i] = (np.bincount(text, hit, len(texts)) / np.maximum(n, 1) - wrong) / (1 - wrong)
        unseen = np.bincount(text, ~np.isin(scripts(grams), self.scripts), len(texts)) / np.maximum(n, 1)
        return n, out.clip(0, 1), unseen


def _sample(docs: DataFrame, size: int) -> DataFrame:
    """About `size` documents of each language, or all if it has fewer, chosen by the hash of their id."""
    docs = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return docs.join(F.broadcast(counts), "lang").filter(place < size / F.col("n")).select("lang", "text")


def learn(docs: DataFrame, per_language: int = 2000, least_share: float = 5e-5) -> LanguageFilter:
    """Learn a filter from documents with columns doc_id, text and lang.

    The sample is bounded: about `per_language` documents of each language, whole.
    A language knows the trigrams that make up at least `least_share` of its
    text and a fifth of their share in any other language, so passages in a
    foreign language do not count. Without labelled documents the filter has
    no language.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for k in range(0, len(texts), 100):
                    gram, n = np.unique(trigrams(list(texts[k:k + 100]))[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": gram.astype("i8"), "n": n})

    grams = _sample(docs, per_language).mapInPandas(count, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    known = grams.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total")) \
        .filter(F.col("share") >= least_share).toPandas()
    written = known["share"].groupby([known["lang"], scripts(known["gram"].to_numpy("i8").view("u8"))]).sum()
    written = written[written >= LEAST_SCRIPT].index.get_level_values(1).unique().to_numpy()
    known = known[known["share"] >= known.groupby("gram")["share"].transform("max") / 5]
    languages = sorted(known["lang"].unique())
    masks = np.zeros((SLOTS, len(languages) // 64 + 1), "u8")
    for i, lang in enumerate(languages):
        for s in slots(known.loc[known["lang"] == lang, "gram"].to_numpy("i8").view("u8")):
            masks[s, i // 64] |= np.uint64(1 << i % 64)
    filled = [np.mean(masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))]
    # What occurs once in the sample would not have been known before it was read.
    usual = known[known["n"] > 1].groupby("lang")["share"].sum().reindex(languages, fill_value=0.0).to_numpy()
    return LanguageFilter(languages, masks, np.array(filled) ** HASHES, written, usual)


def predict(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add `language`, a struct of lang, score, known, usual and unseen, from column `text` alone.

    known is the share of the text's trigrams that the predicted language
    uses, usual what that share is in the language's own texts (1 if no
    language is predicted), score the winner's part of the two best shares together (0.5 for a
    tie). unseen is the share of its trigrams in scripts that no language of
    the model is written in, of which the model can say nothing. A text without
    a letter, or null, is `und` with score 0. Ties go to the first language in
    alphabetical order. Other columns and all rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def decide(texts: list[str]) -> pd.DataFrame:
        model = shared.value
        n, shares, unseen = model.shares(texts)
        if not model.languages:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "known": 0.0, "usual": 1.0,
                                 "unseen": unseen})
        best = shares.argmax(1)
        top = shares.max(1)
        second = np.sort(shares, 1)[:, -2] if shares.shape[1] > 1 else np.zeros(len(texts))
        score = np.where(top > 0, top / np.maximum(top + second, 1e-9), 0.0)
        lang = np.where(n > 0, np.array(model.languages, object)[best], UNKNOWN)
        return pd.DataFrame({"lang": lang, "score": np.where(n > 0, score, 0.0), "known": np.where(n > 0, top, 0.0),
                             "usual": np.where(n > 0, model.usual[best], 1.0), "unseen": unseen})

    @F.pandas_udf("lang string, score double, known double, usual double, unseen double")
    def language(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        part = texts.str.len().cumsum() // SLICE
        return pd.concat([decide(list(t)) for _, t in texts.groupby(part)], ignore_index=True)

    return docs.withColumn("language", language("text"))
