"""The registered jobs over a stored table of documents, against the libraries and plain loops.

All texts are made up for the tests.
"""

import base64
import hashlib
import os
import random
import tempfile
import zlib

import numpy as np
import pytest

from tunestack.llm import jobs
from tunestack.llm.vocabulary import PATTERN

SYLLABLES = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["schu", "ber", "ung", "olf"], "cc": ["eau", "que", "oix", "ille"]}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def texts():
    """Documents by id with their language: three invented languages, odd texts and copies."""
    rng = random.Random(11)
    rows = {}
    for i in range(450):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(15, 60))]
        rows[3 * i + 2] = (" ".join(words), lang)
    odd = [None, "", " \n", "12 345 …!", "🙂" * 40, "x" * 9000, "<|endoftext|> a", "two\r\n lines\x0b "]
    rows |= {5000 + i: (t, None) for i, t in enumerate(odd + [rows[2][0]] * 7)}
    return rows


def store(spark, rows):
    folder = tempfile.mkdtemp(prefix="documents-")
    table = [(i, t, lang, None, None) for i, (t, lang) in rows.items()]
    spark.createDataFrame(table, SCHEMA).repartition(3, "doc_id").write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


@pytest.fixture(scope="module")
def root(spark):
    return store(spark, texts())


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: model.encode(text or "", add_special_tokens=False).ids


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_languages_are_learned_from_the_other_documents(spark, root):
    found = {r.doc_id: r for r in jobs.predicted_languages(spark, root).collect()}
    rows = texts()
    assert set(found) == set(rows)
    held = [i for i, (_, lang) in rows.items() if lang and is_held_out(i)]
    assert len(held) > 100 and sum(found[i].lang_pred == rows[i][1] for i in held) >= 0.97 * len(held)
    for i, (text, _) in rows.items():
        assert found[i].held_out == is_held_out(i) and 0 <= found[i].score <= 1
        assert (found[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
    swapped = store(spark, {i: (t, "zz" if is_held_out(i) else lang) for i, (t, lang) in rows.items()})
    assert {r.doc_id: r for r in jobs.predicted_languages(spark, swapped).collect()} == found


def test_pieces_have_the_digests_of_their_ids(spark, root, encode):
    for job, end in ((jobs.packed_sequences, 1), (jobs.packed_documents, 0)):
        streams = {i: [*encode(t), end] for i, (t, _) in texts().items()}
        covered, filled = dict.fromkeys(streams, 0), {}
        pieces = job(spark, root).collect()
        for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
            ids = streams[p.doc_id][p.start:p.start + p.length]
            assert p.start == covered[p.doc_id] and len(ids) == p.length
            assert p.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
            covered[p.doc_id] += p.length
        assert covered == {i: len(s) for i, s in streams.items()}
        for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
            assert p.offset == filled.get(p.sequence_id, 0)
            filled[p.sequence_id] = p.offset + p.length
        assert max(filled.values()) <= 2048 and len(filled) <= sum(covered.values()) // 2048 + 2


def test_token_lengths(spark, root, encode):
    want = {(i, len((t or "").encode()), len(encode(t)), len(encode(t)) > 512) for i, (t, _) in texts().items()}
    assert {tuple(r) for r in jobs.token_lengths(spark, root).collect()} == want
    assert {w[3] for w in want} == {True, False}


def test_encoded_texts_decode_to_themselves(spark, root):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = texts()
    found = jobs.encoded_round_trip(spark, root).collect()
    assert len(found) == len(rows)
    for r in found:
        text = rows[r.doc_id][0] or ""
        ids = own.encode_ordinary(text)
        assert r.n_tokens == len(ids) and r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_shards_are_balanced_by_bytes(spark, root):
    rows, found = texts(), jobs.byte_shards(spark, root).collect()
    assert sorted(r.doc_id for r in found) == sorted(rows)
    slots, sizes = {}, dict.fromkeys(range(8), 0)
    for r in found:
        text = (rows[r.doc_id][0] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # The longest text is larger than a fair share, and fills a shard of its own.
    rest = sorted(sizes.values())
    assert rest[-2] - rest[0] <= 0.02 * rest[0] or rest[-1] - rest[0] <= 0.02 * rest[0]


def test_jobs_of_an_empty_table(spark):
    root = store(spark, {})
    for job in (jobs.predicted_languages, jobs.byte_shards, jobs.exact_duplicates, jobs.near_duplicate_groups, jobs.passages_removed):
        assert job(spark, root).count() == 0
