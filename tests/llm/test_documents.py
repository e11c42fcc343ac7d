"""Document operators against brute force on small tables.

All texts are made up for the tests.
"""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from tunestack.llm import exact_dedup, fingerprints, language_id, sharding, simhash, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, language string, run int"
WHITE = r"[\x20\x09-\x0D]+"


def texts() -> list:
    rng = random.Random(3)
    words = [a + b for a, b in itertools.product(["ba", "co", "di", "fu", "ge"], ["lan", "mer", "nit", "sol", "tur"])]
    prose = [" ".join(rng.choices(words, k=rng.randrange(1, 200))) for _ in range(60)]
    shared = " ".join(rng.choices(words, k=55))
    prose += [f"{rng.choice(words)} {shared}\n{p}" for p in prose[:8]] + [prose[5]] * 5 + [prose[6].replace(" ", "\t\n")]
    near = " ".join(rng.choices(words, k=400))
    prose += [near, near + " end", near.replace("ba", "BA")]
    return [None, "", " ", "…!", *prose, "long " * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 1, t, "aa", None, None if t is None else len(t), "clash", 0) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id")


def held(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_duplicates(docs):
    groups = {}
    for i, t in held(docs).items():
        groups.setdefault(re.sub(WHITE, " ", t), []).append(i)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, fan_in=2).collect()} == want


def test_simhash_groups(docs):
    def mark(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        h = [xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(len(w) - 2, 1))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    marks = {i: mark(t) for i, t in held(docs).items()}
    group = {i: i for i in marks}
    for _ in marks:
        for a, b in itertools.combinations(marks, 2):
            if (marks[a] ^ marks[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert all(r.fingerprint & (1 << 64) - 1 == marks[r.doc_id] for r in found)


def test_repeated_passages(docs):
    seen, want = {}, {}
    for i, t in sorted(held(docs).items()):
        w, gone = t.encode().split(), set()
        for k in range(len(w) - 49):
            if seen.setdefault(tuple(w[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        want[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    found = docs.select("doc_id", "text").join(substring_dedup.with_kept_digest(substring_dedup.repeated_spans(docs), docs), "doc_id").withColumn(
        "text", F.when(F.col("spans").isNotNull(), substring_dedup.kept_text("text", "spans")).otherwise(F.col("text"))).collect()
    for r in found:
        n, removed, kept = want[r.doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n, removed, hashlib.sha256(kept.encode()).hexdigest())
        assert " ".join((r.text or "").split()) == kept
    assert len(found) == len(want) and any(x[1] for x in want.values())


def test_white_space_around_a_cut_passage_stays(spark):
    shared = " ".join(f"w{i}" for i in range(55))
    text = f"\tdéf f():\n\n    x  = 1\n{shared}\r\n    return x\n"
    df = spark.createDataFrame([(1, shared), (2, text)], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, df, "").collect()}
    assert kept == {1: shared, 2: text.replace(shared, "")}


def test_shards_are_even_and_keep_equal_texts_together(docs):
    rows = sharding.shard_documents(docs, shards=3).collect()
    text, shards, homes = held(docs), {}, {}
    for r in rows:
        assert r.size == len(text[r.doc_id].encode()) + 1
        shards.setdefault(r.shard, []).append(r)
        homes.setdefault(text[r.doc_id], set()).add(r.shard)
    assert len(rows) == len(text) and all(len(h) == 1 for h in homes.values())
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    small = sorted(sum(r.size for r in s) for s in shards.values())[:2]
    assert small[1] - small[0] <= 200  # the very long text has the third shard to itself


def test_fingerprints_estimate_similarity(spark):
    rng = random.Random(9)
    pairs = []
    for same in (0, 100, 200, 300):
        a, b = ([str(rng.random()) for _ in range(304)] for _ in range(2))
        pairs.append((" ".join(a), " ".join(a[:same] + b[same:]), max(same - 4, 0) / (600 - max(same - 4, 0))))
    pairs += [("", "", 1.0), (None, "x", 0.0), ("one two", "one\n two ", 1.0)]
    df = spark.createDataFrame(pairs, "a string, b string, truth double")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "x"), "b", "y")
    for r in df.select("truth", fingerprints.likeness("x", "y").alias("found")).collect():
        assert abs(r.truth - r.found) < 0.12


def test_next_document_wraps_around(docs):
    ids = sorted(held(docs))
    rows = fingerprints.with_next(docs.select("doc_id", F.col("doc_id").alias("own")), ["own"], blocks=7).collect()
    assert {r.doc_id: r.next_own for r in rows} == dict(zip(ids, ids[1:] + ids[:1]))


def test_languages(spark):
    rng = random.Random(1)
    syllables = {"aa": ["the", "ing", "and", "wh"], "bb": ["eux", "que", "oi", "ent"], "cc": ["sch", "ung", "ein", "ver"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(30)), lang)
            for i, lang in enumerate(sorted(syllables) * 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn(df.filter("doc_id < 60"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 !?", None), (902, "ж", None)], df.schema)
    found = {r.doc_id: r.language for r in language_id.predict(df.filter("doc_id >= 60").union(odd), model).collect()}
    assert all(found[i].lang == lang for i, _, lang in rows[60:])
    assert found[900].lang == found[901].lang == "und" and found[902].lang in syllables
    assert all(0 <= x.score <= 1 for x in found.values())


def test_texts_that_no_language_can_judge_stay(spark):
    rows = [(i, "the thing and the wing", "aa") for i in range(20)]
    rows += [(50, "жук и лук на лугу", None), (51, "12 !?", None), (52, None, None), (53, "zqxj kvqz jxqk", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, df, "").collect()}
    assert kept == {*range(20), 50}
    unlabelled = df.withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()}
    assert kept == {*range(20), 50, 53}


def test_language_with_thousands_of_letters(spark):
    # A made-up language: random letters out of 4000.
    rng = random.Random(5)
    letters = [chr(0x4E00 + i) for i in range(4000)]
    rows = [(i, "".join(rng.choices(letters, k=1000)), "zz") for i in range(60)]
    rows += [(i, "the thing and the wing", "aa") for i in range(100, 120)]
    short = [(i, "".join(rng.choices(letters, k=4)), None) for i in range(200, 220)]
    df = spark.createDataFrame(rows + short, "doc_id long, text string, lang string")
    found = language_id.predict(df.filter("doc_id >= 200"), language_id.learn(df)).collect()
    assert all(r.language.lang == "zz" and r.language.score > 0.5 for r in found)
    assert corpus_pipeline.keep_known_languages(spark, df, "").count() == len(rows + short)


def test_toxic_words_are_learned(spark):
    rng = random.Random(2)
    plain, rude = [f"w{chr(97 + i)}x" for i in range(20)], ["grobx", "pfuix"]
    rows = [(i, " ".join(rng.choices(plain, k=30) + ([rng.choice(rude)] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(df.select("doc_id", "text"), df.select("doc_id", F.lit(1).alias("good"), "toxic").filter("doc_id < 300"),
                           ["good", "toxic"])
    odd = df.limit(1).select(F.lit(999).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"), F.lit(0).alias("toxic"))
    for r in toxicity.score(df.filter("doc_id >= 300").union(odd), model).collect():
        assert (r.scores.toxic > 0.5) == bool(r.toxic)


def test_toxic_stems_are_known_in_new_forms(spark):
    # Made-up insults: every toxic document has another form of one stem.
    rng = random.Random(4)
    plain = [f"{a}{b}en" for a in ("wal", "tor", "mis", "kel") for b in ("bad", "fir", "lom", "nug", "sip")]
    rows = [(i, " ".join(rng.choices(plain, k=30) + ([f"Grobx{chr(97 + i % 26)}{chr(97 + i // 26)}"] if i % 4 == 0 else [])),
             int(i % 4 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(df.select("doc_id", "text"), df.select("doc_id", "toxic").filter("doc_id < 120"), ["toxic"])
    for r in toxicity.score(df.filter("doc_id >= 120"), model).collect():
        assert (r.scores.toxic > 0.5) == bool(r.toxic)


def test_different_texts_under_one_id_are_told_apart(spark):
    rng = random.Random(6)
    a, b, c, shared = (" ".join(str(rng.random()) for _ in range(n)) for n in (90, 90, 90, 60))
    df = spark.createDataFrame([(1, a), (5, a), (5, b), (9, b), (5, b)], "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.keep_first_copies(spark, df, "").collect())) == [(1, a), (5, b)]
    df = spark.createDataFrame([(1, a), (5, a.replace(" ", "\n")), (5, b), (5, c)], df.schema)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, df, "").collect()
    assert sorted(map(tuple, kept)) == sorted([(1, a), (5, b), (5, c)])
    df = spark.createDataFrame([(1, f"{a} {shared}"), (5, f"{b} {shared}"), (5, c)], df.schema)
    kept = corpus_pipeline.cut_repeated_passages(spark, df, "").collect()
    assert sorted((r.doc_id, r.text.strip()) for r in kept) == sorted([(1, f"{a} {shared}"), (5, b), (5, c)])


def test_pipeline_stages(spark, docs):
    again = docs.union(docs.filter("doc_id % 2 = 0")).union(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    for start in (again, docs.limit(0)):
        kept = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            before, kept = kept, stage(spark, kept, "").checkpoint()
            assert kept.columns == docs.columns and kept.count() <= before.count()
        ids = [r.doc_id for r in kept.collect()]
        assert len(ids) == len(set(ids)) and None not in ids
        pieces = corpus_pipeline.STAGES[-1][1](spark, kept, "").collect()
        assert {p.doc_id for p in pieces} == set(ids)
    assert len(held(docs)) == len(texts())
