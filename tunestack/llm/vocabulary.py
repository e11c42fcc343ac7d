"""Vocabulary files and memoised encoding of words.

A byte-level tokenizer splits a text by a pattern before it merges bytes, and
no match of that pattern spans the place before a space that starts a word.
Cut there, a text falls into chunks that encode independently, and since
words repeat, most chunks are looked up instead of encoded.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

#: The split pattern of byte-level tokenizers: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer pieces than this are not remembered: text without spaces and encoded data rarely repeat, and would fill the memory.
LONGEST = 40

_long_space = re.compile(r"\s{10000}")
_odd_space = re.compile(r" (?=[\s\x85]|\Z)")
_word_start = re.compile(r"(?= [^\s\x85])")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(other)) for b in range(256)]


def read_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of `folder`, by default that in TOKENIZER_DIR.

    It is read where the job starts and travels to the tasks as a broadcast
    of a fixed size, so executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Memo(dict):
    """Remembers the results of a function for short strings, and starts anew when full."""

    def __init__(self, function: Callable, most: int = 400_000):
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(key) > LONGEST:
            return self.function(key)
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.function(key)
        return value


def chunked(encode: Callable, most: int = 400_000) -> Callable[[str], Iterator]:
    """A function from a text to the results of `encode` for its chunks, in order."""
    words = Memo(lambda w: encode(" " + w), most)

    def results(text: str) -> Iterator:
        if _odd_space.search(text):
            first, *rest = _word_start.split(text)
            rest = [w[1:] for w in rest]
        else:
            first, *rest = text.split(" ")
        if first:
            yield encode(first)
        yield from map(words.__getitem__, rest)

    return results


def byte_level_ids(model, code: str) -> Callable[[str], bytes]:
    """A function from a text to its ids, for a byte-level model of the tokenizers library.

    `code` is the type of an id as in the array module. Going to the model
    itself saves the alignment of tokens and text, which costs more than the
    merges.
    """
    import regex

    split = regex.compile(PATTERN)
    letters = dict(enumerate(byte_characters()))

    def encode(word: str) -> bytes:
        spelled = word.encode().decode("latin-1").translate(letters)
        return array(code, [t.id for t in model.tokenize(spelled)]).tobytes()

    words = Memo(encode)  # chunks differ more than words, by the signs around them
    parts = chunked(lambda chunk: b"".join(map(words.__getitem__, split.findall(chunk))))
    return lambda text: b"".join(parts(text))


def merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """The tokens of a tokenizer file with their ids, if merging by id gives the same tokens as the file; else None.

    That holds for plain byte-level tokenizers whose merges stand in the order of the ids they make.
    """
    pre, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = (not spec.get("normalizer") and pre.get("type") == "ByteLevel" and not pre["add_prefix_space"] and pre["use_regex"]
             and model["type"] == "BPE" and not any(model.get(k) for k in (
                 "dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")))
    if not plain:
        return None
    vocabulary, letters = model["vocab"], byte_characters()
    made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    single = [vocabulary.get(c) for c in letters]
    if None in single or made != sorted(made) or max(single) > min(made, default=1 << 32):
        return None
    known, value = {*made, *single}, {c: b for b, c in enumerate(letters)}
    return {bytes(map(value.__getitem__, token)): i for token, i in vocabulary.items() if i in known}


@lru_cache(maxsize=1)
def encoder(tokenizer: bytes, code: str = "I") -> Callable[[str], bytes]:
    """A function from a text to its ids, as the tokenizers library gives them without special tokens.

    `tokenizer` is the content of a tokenizer file and `code` the type of an id
    as in the array module. Where merging by id gives the same result, the
    tiktoken library does it, in less than half the time. The function is kept
    for the tasks that follow in a worker.
    """
    from tokenizers import Tokenizer

    spec, tok = json.loads(tokenizer), Tokenizer.from_str(tokenizer.decode())

    def whole(text: str) -> bytes:
        return array(code, tok.encode(text, add_special_tokens=False).ids).tobytes()

    ranks = merge_ranks(spec)
    if ranks is None:
        return whole
    import tiktoken

    fast = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    marks = [t["content"] for t in spec["added_tokens"]]

    def ids(text: str) -> bytes:
        # tiktoken's pattern search gives up on very long runs of white space.
        if any(m in text for m in marks) or _long_space.search(text):
            return whole(text)
        return array(code, fast.encode_ordinary(text)).tobytes()

    return ids


def id_type(tokenizer: bytes, *more: int) -> str:
    """The smallest type, as in the array module, that holds all ids of a tokenizer file and `more`."""
    spec = json.loads(tokenizer)
    ids = [*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"]), *more]
    return "H" if max(ids) < 1 << 16 else "I"
