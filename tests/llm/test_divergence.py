"""Divergence of sources against a loop over all pairs and terms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from carelake.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, no int"


def _expected(docs, top):
    count, docs_with, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        count[lang or "", source or ""].update(terms)
        docs_with[lang or ""].update(set(terms))
    for lang, having in docs_with.items():
        kept = [t for t, n in having.items() if n >= 3]
        groups = {s: c for (x, s), c in count.items() if x == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in groups if o != s]
            words = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:top])):
                out |= {(lang, s, part, i.decode(), -v, r) for r, (v, i) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("table", ["made up", "documents"])
def test_divergences(spark, small, table):
    if table == "documents":
        docs = spark.read.parquet(f"{small}/documents.parquet")
    else:
        texts = ["Aa bb-cc É1é dd", "aa BB é_É", None, "aa bb", "", "12 34", "aa aa dd x", "dd É1é", "aa bb cc " * 3000]
        docs = spark.createDataFrame(
            [(i, t, lang, f"s{(i * k) % 5}" if i % 4 else None, "t", 9)
             for lang, k in (("en", 1), (None, 2), ("", 3), ("xx", 7)) for i, t in enumerate(texts) if lang != "xx" or i == 5]
            + [(1, f"one{i}", "rare", f"s{i}", "t", 9) for i in range(3)], SCHEMA)
    rows = [(r["text"], r["lang"], r["source"]) for r in docs.collect()]
    got = divergence.source_divergences(docs, top_terms=7).collect()
    assert {tuple(r) for r in got} == _expected(rows, 7)
    assert len(got) == len(set(got))


def test_counts_are_handed_on_in_parts(monkeypatch):
    texts = ["a b c", "b c d d", "e"]
    batch = pa.RecordBatch.from_pydict({"lang": ["x"] * 3, "source": ["s", "t", "s"], "text": texts})
    monkeypatch.setattr(divergence, "HELD_TERMS", 2)
    parts = [r for b in divergence._count_terms([batch, batch]) for r in b.to_pylist()]
    assert len([r for r in parts if r["term"] == "d"]) == 2
    assert sum(r["n"] for r in parts) == 16 and sum(r["docs"] for r in parts) == 14


def test_many_blocks(spark, monkeypatch):
    """More sources than a side of a cell holds, and terms over several blocks."""
    monkeypatch.setattr(divergence, "CELL_TERMS", 4)
    docs = spark.createDataFrame(
        [(None, " ".join(chr(97 + (s * k) % 23) for k in range(s % 9)), "en", f"s{s}", None, None) for s in range(140)], SCHEMA)
    rows = [(r["text"], r["lang"], r["source"]) for r in docs.collect()]
    assert {tuple(r) for r in divergence.source_divergences(docs).collect()} == _expected(rows, 200)


def test_empty_table(spark):
    assert divergence.source_divergences(spark.createDataFrame([], SCHEMA)).count() == 0
