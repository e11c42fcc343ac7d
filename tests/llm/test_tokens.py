"""Token operators against the tokenizer libraries themselves."""

import base64
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestack.llm import byte_bpe, complement_packing, packing, token_counts
from tunestack.llm.vocabulary import LONGEST, PATTERN, Memo, encoder, read_file

# Made up for the test: white space of every kind, split characters, runs, a special string.
ODD = ["", " ", "\n", "a", "a b", "a  b", " \n a\t b ", "x\n \ny", "x \n y  z  w \x85q", "it's we'll 12,345 ab1c",
       "aaaaaaaaaaaaaaaaaaaaaaaa", "!!!! ???? ----------", "日本語 🙂🙂 é é", "a<|endoftext|>b <|endoftext|>",
       "tail  ", "  lead", "word " * 3000, " " * 30_000 + "x", None]


def texts():
    rng = random.Random(5)
    pieces = ["the", "Ação", " ", "  ", "\n", "\t", "'s", "42", "…", "🙂", "ing", ".", "\r\n", " ", "aaa", "=="]
    return ODD + ["".join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").repartition(3, "doc_id")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_counts_are_those_of_the_library(docs, tokenizer):
    found = {r.doc_id: r.n_tokens for r in token_counts.with_token_count(docs, read_file("byte_bpe_50k.json")).collect()}
    assert found == {i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts())}


def test_ids_are_those_of_the_rank_library_and_decode_to_the_text(spark, docs):
    import tiktoken

    content = read_file("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines())}
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.encode(docs, content, round_trip=True).select("doc_id", "text", "encoded.*")
    rows = coded.withColumn("back", byte_bpe.decoded(F.col("ids"), spark, content)).collect()
    assert len(rows) == len(texts())
    for r in rows:
        ids = own.encode_ordinary(r.text or "")
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert bytes(r.back).decode() == bytes(r.decoded).decode() == (r.text or "")
        offsets = own.decode_with_offsets(ids)[1] if ids else []
        assert r.split == sum(own.decode_single_token_bytes(i)[0] & 0xC0 == 0x80 for i in ids)
        assert all(a == b for a, b, i in zip(r.starts, offsets, ids) if own.decode_single_token_bytes(i)[0] & 0xC0 != 0x80)


def test_packed_pieces_tile_the_token_stream(docs, tokenizer):
    pieces = packing.pack(docs, read_file("byte_bpe_50k.json"), window=64).collect()
    streams, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(streams.setdefault(p.doc_id, []))
        assert p.length == len(p.ids) // 4 > 0
        streams[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts())}
    assert streams == want
    assert all(p.doc_tokens == len(want[p.doc_id]) for p in pieces)
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    full = [n for _, n in sorted(sequences.items())]
    assert sorted(sequences) == list(range(len(full))) and set(full[:-1]) == {64} and full[-1] <= 64


def test_whole_documents_share_sequences(docs, tokenizer):
    """Pieces rebuild their documents, only long documents are cut, and sequences have neither gaps nor excess."""
    pieces = complement_packing.pack_whole(docs.withColumn("length", F.lit("x")), read_file("byte_bpe_50k.json"), window=64).collect()
    streams, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(streams.setdefault(p.doc_id, []))
        assert p.length == len(p.ids) // 4 > 0 and p.ids_crc32 == zlib.crc32(p.ids)
        assert p.piece == 0 or p.length == 64
        streams[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert streams == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts())}
    assert all(len(streams[p.doc_id]) > 64 for p in pieces if p.piece)
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 64
    assert len(sequences) <= 1.02 * sum(map(len, streams.values())) / 64 + 1


@pytest.mark.parametrize("lengths, sequences", [
    ([3] * 500, 24), ([40] * 90 + [24] * 90, 90), ([64] * 5, 5), ([1], 1), ([], 0), ([21, 21, 22] * 30, 30), (list(range(1, 65)) * 9, 293)])
def test_plans_place_every_piece_once(lengths, sequences):
    counts = np.bincount(lengths, minlength=65) if lengths else np.zeros(65, "i8")
    plan, filled = complement_packing.plan(counts), {}
    for r in plan.sort_values("offset").itertuples():
        for s in range(r.sequence_id, r.sequence_id + r.n):
            assert filled.get(s, 0) == r.offset
            filled[s] = r.offset + r.length
    assert plan.groupby("length")["n"].sum().to_dict() == {n: lengths.count(n) for n in set(lengths)}
    assert all(v <= 64 for v in filled.values())
    assert len(filled) == sequences


def test_memory_holds_no_long_pieces():
    """Texts without spaces, made up for the test, are encoded but not remembered."""
    words = Memo(len)
    assert [words["x" * n] for n in (1, LONGEST, LONGEST + 1, 100_000)] == [1, LONGEST, LONGEST + 1, 100_000]
    assert sorted(map(len, words)) == [1, LONGEST]


def test_tokenizers_of_another_kind(tokenizer):
    """A tokenizer that lowers case is run by its own library."""
    from tokenizers import Tokenizer
    content = read_file("word_bpe_49k.json")
    own = Tokenizer.from_str(content.decode())
    text = "Some Words, 123  and more"
    assert np.frombuffer(encoder(content)(text), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert complement_packing.pack_whole(none, read_file("byte_bpe_50k.json")).count() == 0
    assert packing.pack(none, read_file("byte_bpe_50k.json")).count() == 0
    assert byte_bpe.encode(none, read_file("byte_bpe_50k.tiktoken")).count() == 0
    assert token_counts.with_token_count(none, read_file("byte_bpe_50k.json")).count() == 0


def test_merging_prefers_low_ranks_then_the_left():
    ranks = {("a", "b"): 1, ("b", "b"): 0, ("ab", "b"): 2}
    assert token_counts.merged_length(list("abb"), ranks) == 2
    assert token_counts.merged_length(list("abab"), ranks) == 2
    assert token_counts.merged_length([], ranks) == 0
