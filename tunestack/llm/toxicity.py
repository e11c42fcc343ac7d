"""Toxicity scores from a chain of linear classifiers.

Categories are predicted in a fixed order, and the model of a category also
sees the probabilities of the categories before it. In training these come
from models that did not see the document (out-of-fold), as they will in use.

A word counts as itself and by its first letters, so an inflected or compound
insult is known by its stem even where few labelled documents have that form.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vocabulary import Memo

FOLDS = 3
#: Lengths of the word starts that are features beside whole words.
STARTS = (4, 5, 6)
_word = re.compile(r"[^\W\d_]+")


def _features(word: str) -> list[str]:
    """The word and its starts, which are marked by a hyphen."""
    return [word, *(word[:k] + "-" for k in STARTS if len(word) > k)]


@dataclass(frozen=True)
class Chain:
    categories: list[str]
    words: dict[str, int]  #: words and word starts, with their places
    weights: list[np.ndarray]  #: by category: the words, the categories before it, a constant


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(rows: np.ndarray, cols: np.ndarray, earlier: np.ndarray, y: np.ndarray, n_words: int,
         decay: float = 1e-5, rounds: int = 150) -> np.ndarray:
    """Logistic regression with a quadratic penalty; (rows, cols) are the words that documents have."""
    w, m, v = np.zeros(n_words + earlier.shape[1] + 1), 0.0, 0.0
    for t in range(1, rounds + 1):
        error = (_sigmoid(_margin(w, rows, cols, earlier, len(y), n_words)) - y) / max(len(y), 1)
        grad = np.concatenate([np.bincount(cols, error[rows], n_words), error @ earlier, [error.sum()]])
        grad[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad ** 2
        w -= 0.2 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-9)
    return w


def _margin(w, rows, cols, earlier, n, n_words):
    return np.bincount(rows, w[cols], n) + earlier @ w[n_words:-1] + w[-1]


def _train(rows, cols, labels: np.ndarray, n_words: int) -> list[np.ndarray]:
    """The weights of each category; each of `labels`' columns is one."""
    n = len(labels)
    fold, earlier, weights = np.arange(n) % FOLDS, np.zeros((n, 0)), []
    for y in labels.T:
        unseen = np.zeros(n)
        for k in range(FOLDS):
            seen = fold != k
            place = np.cumsum(seen, dtype="i4") - 1
            inside = seen[rows]
            w = _fit(place[rows[inside]], cols[inside], earlier[seen], y[seen], n_words)
            unseen[~seen] = _sigmoid(_margin(w, rows, cols, earlier, n, n_words))[~seen]
        weights.append(_fit(rows, cols, earlier, y, n_words))
        earlier = np.column_stack([earlier, unseen])
    return weights


def learn(docs: DataFrame, labels: DataFrame, categories: list[str], most_docs: int = 20_000,
          most_words: int = 3000) -> Chain:
    """Learn a chain for 0/1 columns `categories` of `labels`, in that order.

    The training set is bounded by `most_docs` labelled documents, chosen by
    the hash of their id, and `most_words` words or word starts: those whose
    documents differ most from the rest in some category. Rows with a null label or
    text are left out. Without any rows every probability is one half.
    """
    complete = labels.dropna(subset=["doc_id", *categories]).select("doc_id", *categories).dropDuplicates(["doc_id"])
    chosen = complete.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs)
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    found = F.array_distinct(F.flatten(F.transform(found, lambda w: F.array(w, *[
        F.when(F.char_length(w) > k, F.concat(F.left(w, F.lit(k)), F.lit("-"))).otherwise(w) for k in STARTS]))))
    texts = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .dropDuplicates(["doc_id"]).select("doc_id", *categories, found.alias("words")).checkpoint()
    rates = texts.agg(*[F.avg(c).alias(c) for c in categories]).first()
    per_word = texts.select(*categories, F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories]).filter("n >= 3")
    spread = [F.abs(F.col(c) - F.col("n") * r) / F.sqrt(F.col("n") * r * (1 - r) + 1e-9)
              for c in categories if (r := rates[c]) is not None]
    telling = per_word.withColumn("z", F.greatest(*spread, F.lit(0.0), F.lit(0.0))).filter("z >= 4") \
        .orderBy(F.desc("z"), "word").limit(most_words)
    words = {r.word: i for i, r in enumerate(telling.select("word").collect())}
    # The training set travels as the places of its words, not as strings.
    places = docs.sparkSession.createDataFrame(list(words.items()), "word string, place int")
    held = texts.select("doc_id", F.explode("words").alias("word")).join(F.broadcast(places), "word") \
        .groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    data = texts.select("doc_id", *categories).join(held, "doc_id", "left").orderBy("doc_id") \
        .select(*categories, F.coalesce("places", F.array().cast("array<int>")).alias("places")).toArrow()
    sizes = pc.list_value_length(data["places"]).to_numpy()
    rows, cols = np.repeat(np.arange(len(sizes), dtype="i4"), sizes), pc.list_flatten(data["places"]).to_numpy()
    known = np.column_stack([data[c].to_numpy().astype("f8") for c in categories])
    return Chain(categories, words, _train(rows, cols, known, len(words)))


def score(docs: DataFrame, model: Chain) -> DataFrame:
    """Add `scores`, a struct with the probability of each category.

    Whole texts are read. A null text counts as empty and gets the scores of
    a text without any telling word. Other columns and all rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(", ".join(f"`{c}` double" for c in model.categories))
    def scores(texts: pd.Series) -> pd.DataFrame:
        chain = shared.value
        # A piece between spaces may hold several words.
        places = Memo(lambda piece: [
            chain.words[f] for w in _word.findall(piece) for f in _features(w) if f in chain.words], 200_000)
        present = [list({i for piece in set(t.lower().split()) for i in places[piece]}) for t in texts.fillna("")]
        rows = np.repeat(np.arange(len(present)), [len(p) for p in present])
        cols = np.array([i for p in present for i in p], "i8")
        earlier = np.zeros((len(present), 0))
        for w in chain.weights:
            p = _sigmoid(_margin(w, rows, cols, earlier, len(present), len(chain.words)))
            earlier = np.column_stack([earlier, p])
        return pd.DataFrame(earlier, columns=chain.categories)

    return docs.withColumn("scores", scores("text"))
