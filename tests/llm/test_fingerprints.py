"""Weighted-sampling fingerprints against a loop over the words, on texts made up for the test."""

from __future__ import annotations

import math
import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from carelake.llm import fingerprints


def _sample(text, position):
    """The word and step with the smallest value, from the same hashes."""
    def uniform(bits, shift, width):
        return (bits >> shift & (1 << width) - 1) + 0.5

    def gamma(bits, width):
        return 2 * width * math.log(2) - math.log(uniform(bits, 0, width) * uniform(bits, width, width))

    best = None
    for word, n in Counter(text.encode().split()).items():
        term = xxhash.xxh64_intdigest(word, 42)
        h = []
        for which in (2 * (position % 4), 2 * (position % 4) + 1):
            x = xxhash.xxh64_intdigest(struct.pack("<Q", term), 42)
            x = xxhash.xxh64_intdigest(struct.pack("<i", position // 4), x)
            h.append(xxhash.xxh64_intdigest(struct.pack("<i", which), x))
        r, b, c = gamma(h[0], 32), uniform(h[1], 32, 32) / 2**32, gamma(h[1], 16)
        step = math.floor(math.log(n) / r + b)
        value = math.log(c) - r * (step - b + 1), word, step
        best = min(best or value, value)
    return best and best[1:]


def _similarity(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


@pytest.fixture(scope="module")
def texts():
    # words of a made-up language, some of them frequent
    pick = random.Random(5)
    words = [f"w{int(pick.paretovariate(0.7)) % 300}" for _ in range(400)]
    return [" ".join(words[i:i + 120]) for i in (0, 10, 40, 80, 200)] + ["one", "one one one", "é\tü\n\nü", "", " \n", None]


def test_signatures_agree_where_the_loop_does(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "key int, text string")
    got = {r["key"]: r["text"] for r in fingerprints.signatures(rows, ["key"], ["text"], 8).collect()}
    samples = {i: [_sample(t or "", p) for p in range(8)] for i, t in enumerate(texts)}
    for a in samples:
        for b in samples:
            assert [x == y for x, y in zip(got[a], got[b])] == [x == y for x, y in zip(samples[a], samples[b])]


def test_agreement_is_the_weighted_similarity(spark, texts):
    whole = texts[:7]
    rows = spark.createDataFrame([(i, a, whole[(i + 1) % 7]) for i, a in enumerate(whole)], "key int, text string, edited string")
    near = fingerprints.likeness(F.col("text"), F.col("edited"))
    got = fingerprints.signatures(rows, ["key"], ["text", "edited"], 800).select("key", near.alias("near"))
    for r in got.collect():
        assert r["near"] == pytest.approx(_similarity(whole[r["key"]], whole[(r["key"] + 1) % 7]), abs=0.08)


def test_document_fingerprints(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, texts[0], "y"), (0, texts[1], "z")], "doc_id long, text string, key1 string")
    got = [(r["doc_id"], r["fingerprint"]) for r in fingerprints.document_fingerprints(docs).collect()]
    assert len(got) == len(texts) + 3 and all(len(p) == 4 * fingerprints.POSITIONS for _, p in got)
    of = dict(got)
    assert sorted(p for i, p in got if i == 0) == sorted([of[None], of[None], of[1]])
    assert of[8] == of[9] == of[10] != of[5]
    assert fingerprints.document_fingerprints(docs.filter("false")).count() == 0
