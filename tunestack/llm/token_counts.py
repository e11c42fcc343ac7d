"""Token counts without the tokens.

A word's bytes form a linked list, and a heap holds its adjacent pairs by
merge rank. Popping the lowest pair joins two neighbours; the count is the
number of bytes less the number of merges.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vocabulary import PATTERN, Memo, byte_characters, chunked


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when no adjacent pair can merge any more.

    The pair of lowest rank merges first, of equal ones the leftmost.
    """
    n = len(symbols)
    if n < 2:
        return n
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(r, i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if (r := ranks.get(p)) is not None]
    heapq.heapify(heap)
    left = n
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= n or (symbols[i], symbols[j]) != pair:
            continue  # one of the two has merged since
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        left -= 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (r := ranks.get(p := (symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (r, i, p))
        h = before[i]
        if h >= 0 and (r := ranks.get(p := (symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (r, h, p))
    return left


@lru_cache(maxsize=1)
def counter(tokenizer: bytes):
    """A function from a text to its number of tokens, kept for the tasks that follow in a worker.

    `tokenizer` is the content of a byte-level tokenizer file of the
    tokenizers library. Its added tokens count as one wherever they stand.
    """
    import regex

    spec = json.loads(tokenizer)
    pre = spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or pre.get("type") != "ByteLevel" or pre["add_prefix_space"] or not pre["use_regex"]:
        raise ValueError("only plain byte-level tokenizers are supported")
    ranks = {tuple(m.split(" ") if isinstance(m, str) else m): r for r, m in enumerate(spec["model"]["merges"])}
    marks = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
    split, letters = regex.compile(PATTERN), byte_characters()
    words = Memo(lambda w: merged_length([letters[b] for b in w.encode()], ranks))
    chunks = chunked(lambda chunk: sum(map(words.__getitem__, split.findall(chunk))))

    def count(text: str) -> int:
        parts = marks.split(text)
        return len(parts) - 1 + sum(sum(chunks(p)) for p in parts)

    return count


def with_token_count(docs: DataFrame, tokenizer: bytes, name: str = "n_tokens") -> DataFrame:
    """Add `name`, the number of tokens of column `text`; null texts have none.

    Every other column and row stays as it is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(counter(shared.value)).astype("int64")

    return docs.withColumn(name, tokens(F.col("text")))
