"""Encoding texts with a file of byte-pair ranks, and decoding them again.

The ranks become a tokenizer of the tokenizers library: each byte is written
as a printable character, and every way to join two tokens to a third is a
merge of the third one's rank. Decoding goes back through the byte table, so
a character that is split over several tokens comes out whole.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .vocabulary import PATTERN, byte_characters, byte_level_ids

#: Encoded rows that leave a worker together. The results are larger than the
#: texts, so they go back in smaller batches than the texts arrive in.
ROWS_AT_ONCE = 256


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The ranks in a file of lines `<base64 of the token> <rank>`."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def _in_order(content: bytes) -> list[bytes]:
    """The tokens by rank, which must run from 0 without gaps."""
    ranks = read_ranks(content)
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("the ranks have gaps")
    return sorted(ranks, key=ranks.get)


def tokenizer_of(ranks: dict[bytes, int], pattern: str = PATTERN) -> str:
    """A tokenizer file of the tokenizers library with these ranks as ids."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    letters = byte_characters()
    spelled = {token: "".join(letters[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        pairs = [(token[:i], token[i:]) for i in range(1, len(token))]
        pairs = [(a, b) for a, b in pairs if a in ranks and b in ranks]
        merges += [(spelled[a], spelled[b]) for a, b in sorted(pairs, key=lambda p: (ranks[p[0]], ranks[p[1]]))]
    tok = Tokenizer(models.BPE({spelled[t]: r for t, r in ranks.items()}, merges))
    tok.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tok.to_str()


@lru_cache(maxsize=1)
def _encoder(tokenizer: str):
    """A function from a text to its ids as bytes, kept for the tasks that follow in a worker."""
    from tokenizers import Tokenizer

    return byte_level_ids(Tokenizer.from_str(tokenizer).model, "I")


def positions(ids: np.ndarray, lengths: np.ndarray, text: bytes) -> tuple[np.ndarray, int]:
    """The character in which each token starts, and how many tokens start inside one.

    `lengths` has the bytes of each token of the vocabulary, which may split
    a character over several tokens.
    """
    size = lengths[ids]
    first = np.cumsum(size) - size
    lead = np.frombuffer(text, "u1") & 0xC0 != 0x80
    return (np.cumsum(lead, dtype="i4") - 1)[first], len(ids) - int(lead[first].sum())


def text_of(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that little-endian unsigned 32-bit ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, ranks: bytes, round_trip: bool = False) -> DataFrame:
    """Add `encoded`, a struct of ids, starts and split, to documents.

    `ranks` is the content of a rank file. ids are little-endian unsigned
    32-bit integers; starts has the character in which each token starts;
    split counts the tokens that start inside a character. With `round_trip`
    the struct also has `decoded`, the bytes that the ids decode to, made in
    the worker that encodes, where a second Python step would double the
    workers of an executor. A null text is empty and has no ids. Other columns
    and all rows stay as they are.
    """
    tokens = _in_order(ranks)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_of(read_ranks(ranks)), tokens))
    names = ["ids", "starts", "split"] + ["decoded"] * round_trip

    @F.pandas_udf("ids binary, starts array<int>, split long" + ", decoded binary" * round_trip)
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer, tokens = shared.value
        lengths = np.fromiter(map(len, tokens), "i8", len(tokens))
        encoder = _encoder(tokenizer)

        def row(text: str) -> tuple:
            ids = encoder(text)
            found = ids, *positions(np.frombuffer(ids, "<u4"), lengths, text.encode())
            return (*found, text_of(ids, tokens)) if round_trip else found

        for texts in batches:
            for i in range(0, len(texts), ROWS_AT_ONCE):
                yield pd.DataFrame([row(t) for t in texts[i:i + ROWS_AT_ONCE].fillna("")], columns=names)

    return docs.withColumn("encoded", encoded("text"))


def decoded(ids: Column, spark, ranks: bytes) -> Column:
    """The bytes that ids (as in `encode`) stand for."""
    shared = spark.sparkContext.broadcast(_in_order(ranks))

    @F.pandas_udf("binary")
    def text(coded: pd.Series) -> pd.Series:
        return coded.map(lambda ids: text_of(ids, shared.value))

    return text(ids)
