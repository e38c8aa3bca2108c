"""Language model, resampling and whitening against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import byte_model, resampling, whitening

# Invented prose and odd characters made up for these tests.
SENTENCE = "The quiet harbour kept its lamps lit while nine grey boats came home. "
TEXTS = [
    None, "", " \t ", "one", "Ein Öl-Fass; zwei Öl-Fässer", SENTENCE * 3, SENTENCE + "Rain fell.", SENTENCE * 3, "a" * 3000, "Ünïcode 日本語 text 👩‍👧 \x1c " * 5,
    SENTENCE.upper(), "x", "one two one two one two", SENTENCE.replace("nine", "ten") * 2, "w " * 5000, "last, but not least\n\n" * 3,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, i, "v", "k") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, rank long, value string, key string")


def test_byte_model_equals_the_tree_worked_out_bit_by_bit(spark, docs):
    """The mix of all depths, each context's share worked out by recursion over the tree."""
    texts = {i * 3: (t or "").encode().lower() for i, t in enumerate(TEXTS) if not t or len(t) < 120}
    out = {6, 12, 30}

    def places(text):
        padded = b"\xff" * 5 + text + b"\xff"
        for at in range(5, len(padded)):
            for bit in range(8):
                yield padded[at - 5:at], (1 << bit) | padded[at] >> (8 - bit), padded[at] >> (7 - bit) & 1

    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for doc, text in texts.items():
        for context, node, bit in places(text) if doc not in out else ():
            for depth in range(6):
                counts[context[5 - depth:], node][bit] += 1
                if depth:
                    children[context[6 - depth:], node].add(context[5 - depth:])

    def own(zeros, ones):
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)

    def mixed(context, node, memo={}):
        if (context, node) not in memo:
            value = own(*counts.get((context, node), (0, 0)))
            if len(context) < 5:
                value = np.logaddexp(value, sum(mixed(c, node) for c in children.get((context, node), ()))) - math.log(2)
            memo[context, node] = value
        return memo[context, node]

    def chance(context, node, bit, depth=0, shorter=0.5):
        near = context[5 - depth:]
        seen = counts.get((near, node), (0, 0))
        here = (seen[bit] + 0.5) / (sum(seen) + 1) if sum(seen) else shorter
        if depth == 5:
            return here
        share = math.exp(own(*seen) - math.log(2) - mixed(near, node))
        return share * here + (1 - share) * chance(context, node, bit, depth + 1, here)

    expected = {doc: sum(math.log10(chance(*place)) for place in places(text)) for doc, text in texts.items()}
    chosen = docs.filter(F.col("doc_id").isin(*texts)).withColumn("held_out", F.col("doc_id").isin(*out))
    got = {r.doc_id: r.score for r in byte_model.text_scores(chosen).collect()}
    assert got == pytest.approx(expected, rel=1e-6)


def test_word_frequency_scores(spark, docs):
    held_out = {i * 3 for i in range(len(TEXTS)) if zlib.crc32(str(i * 3).encode()) % 7 == 2}
    tokens = {
        i * 3: [*re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
        for i, t in enumerate(TEXTS)
    }
    counts = Counter(w for doc, words in tokens.items() if doc not in held_out for w in words)
    total = sum(counts.values())
    rows = byte_model.text_scores(docs.withColumn("held_out", byte_model.held_out())).collect()
    assert {r.doc_id for r in rows if r.held_out} == held_out and len(rows) == len(TEXTS)
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))


def test_byte_model_predicts_held_out_texts_better_than_word_frequencies(spark, data_root):
    rows = [r for r in byte_model.score_documents(spark, str(data_root / "sf0.1")).collect() if r.held_out]
    assert len(rows) > 50
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_resampling(spark, docs):
    target = spark.createDataFrame([("Nine grey boats, nine lamps.",), (None,), ("",)], "text string")
    words = {
        i * 3: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        for i, t in enumerate(TEXTS)
    }

    def buckets(found):
        return [zlib.crc32(f.encode()) % 10_000 for f in [*found, *(" ".join(p) for p in zip(found, found[1:]))]]

    corpus = Counter(b for found in words.values() for b in buckets(found))
    aims = Counter(buckets("nine grey boats nine lamps".split()))
    s, t = sum(corpus.values()), sum(aims.values())
    expected = {}
    for doc, found in words.items():
        gains = [math.floor(1000 * math.log((aims[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in buckets(found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        expected[doc] = (len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    long_enough = sorted((d for d in words if len(words[d]) >= 20), key=lambda d: (-expected[d][2], d))
    ranks = {d: i + 1 for i, d in enumerate(long_enough[: 25 * len(long_enough) // 100])}
    assert ranks
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in resampling.resampled(docs, target).collect()}
    assert got == {d: (*v, ranks.get(d)) for d, v in expected.items()}


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, n string")


def test_whitening(spark):
    rng = np.random.default_rng(5)
    # Made-up vectors: correlated numbers, one that never varies and one that repeats another.
    rows = rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6))
    rows = np.column_stack([rows, np.full(60, 0.25), rows[:, 0]]).astype(np.float32)
    odd = [None, [], [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8]
    got = whitening.whitened(vectors(spark, [*rows.tolist(), *odd, rows[0].tolist()])).collect()

    x = np.floor(1024 * np.vstack([rows, rows[:1]]).astype(float)).astype(int) + 100_000
    n = len(x)
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(np.cov(centred.T, bias=True))
    assert {r.vec_id for r in got} == {*range(60), 65}
    assert {r.component for r in got} == set(range(1, 7))
    deviation = ((n * x - x.sum(0)) ** 2).sum(1)
    for k in range(1, 7):
        own = sorted((r for r in got if r.component == k), key=lambda r: r.vec_id)
        expected = centred @ directions[:, -k] / np.sqrt(values[-k])
        found = np.array([r.whitened for r in own])
        assert np.allclose(found, expected * np.sign(expected @ found), atol=1e-8)
        assert [r.deviation for r in own] == deviation.tolist()
        assert own[0].explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        assert own[0].identity_error < 1e-9 and own[0].n == n


def test_whitening_without_variance_and_by_length(spark):
    assert whitening.whitened(vectors(spark, [None, [1.0, 2.0], [1.0, 2.0], []])).collect() == []
    got = whitening.whitened(vectors(spark, [[0.0], [1.0], [0.0, 1.0], [1.0, 3.0], [2.0, 2.0]])).collect()
    assert {(r.vec_id, r.n) for r in got} == {(0, 2), (1, 2), (2, 3), (3, 3), (4, 3)}


def test_exact_deviation_beyond_a_long_is_null():
    apart = np.array([[2**31, 2**31], [3_000_000_019, 0], [2**33, 1]])
    assert whitening.deviations(apart).to_pylist() == [None, 3_000_000_019**2, None]


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    assert byte_model.text_scores(none.withColumn("held_out", F.lit(True))).collect() == []
    assert resampling.resampled(none, none).collect() == []
    assert whitening.whitened(vectors(spark, [[1.0]]).limit(0)).collect() == []
