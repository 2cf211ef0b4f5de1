"""Finding benchmark items inside training documents.

The items form a BM25 inverted index, and every passage of every document is a
query against it. Scores are shares of an item's own score: 1 means that the
passage holds all of the item's words. Items stand in small blocks with a
largest score per word, so most blocks are ruled out by a sum of those (the
block-max WAND bound) before any item in them is scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import text_bytes

K1, B = 1.2, 0.75
# Least share of an item's BM25 score that a passage must reach to be retrieved.
MIN_SCORE = 0.7
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
# Question and answer must each be there: a question alone gives nothing away.
MIN_PART_OVERLAP = 0.5
BLOCK_ITEMS = 4
# Items in one index; more items make more passes over the documents.
INDEX_ITEMS = 20_000
# Passages are two neighbouring cells of at least this many words.
CELL_WORDS = 32
# Bounds computed at once (one number per cell and block).
BOUNDS = 4_000_000

LEAKS = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"


@dataclass
class Item:
    item_id: int
    terms: np.ndarray
    weights: np.ndarray
    shingles: list[tuple[int, ...]]
    question: int  # shingles that start in the question


class ItemIndex:
    """Inverted index of one block of items: (item_id, question, answer)."""

    def __init__(self, rows: list[tuple[int, str, str]]):
        texts = [((q or "").lower().encode().split(), (a or "").lower().encode().split()) for _, q, a in rows]
        present = [(r[0], q, a) for r, (q, a) in zip(rows, texts) if q or a]
        # similar lengths side by side keep the bounds of a block tight
        present.sort(key=lambda r: (len(r[1]) + len(r[2]), r[0] is None, r[0]))
        self.vocabulary: dict[bytes, int] = {}
        counts = [Counter(self.vocabulary.setdefault(w, len(self.vocabulary)) for w in q + a) for _, q, a in present]
        found_in = Counter(chain.from_iterable(counts))
        n, mean = len(present), sum(len(q) + len(a) for _, q, a in present) / max(1, len(present))
        self.cell = max([CELL_WORDS, *(len(q) + len(a) for _, q, a in present)])
        self.items = []
        for (item_id, q, a), count in zip(present, counts):
            terms, tf = (np.array(x) for x in (list(count), list(count.values())))
            df = np.array([found_in[t] for t in count])
            weights = np.log1p((n - df + 0.5) / (df + 0.5)) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(q + a) / mean))
            ids = [self.vocabulary[w] for w in q + a]
            k = min(SHINGLE_WORDS, len(ids))
            shingles = list(zip(*(ids[i:] for i in range(k))))
            self.items.append(Item(item_id, terms, weights / weights.sum(), shingles, min(len(q), len(shingles))))
        self._index(found_in, n)

    def _index(self, found_in: Counter, n: int) -> None:
        """Largest weight of each rarer word in each block; common words only raise a block's base."""
        self.blocks = -(-len(self.items) // BLOCK_ITEMS)
        common = {t for t, df in found_in.items() if df > max(BLOCK_ITEMS, 0.04 * n)}
        self.base = np.zeros(self.blocks)
        best: dict[tuple[int, int], float] = {}
        for i, item in enumerate(self.items):
            rest = 0.0
            for t, w in zip(item.terms.tolist(), item.weights.tolist()):
                if t in common:
                    rest += w
                else:
                    best[t, i // BLOCK_ITEMS] = max(w, best.get((t, i // BLOCK_ITEMS), 0.0))
            self.base[i // BLOCK_ITEMS] = max(rest, self.base[i // BLOCK_ITEMS])
        keys = sorted(best)
        self.block = np.array([b for _, b in keys], dtype=np.int64)
        self.weight = np.array([best[k] for k in keys])
        self.sizes = np.bincount([t for t, _ in keys], minlength=len(self.vocabulary) + 1) if keys else np.zeros(
            len(self.vocabulary) + 1, dtype=np.int64)
        self.starts = np.r_[0, self.sizes.cumsum()[:-1]]

    def search(self, texts: list[bytes]) -> list[dict[int, tuple]]:
        """For each text, the items found in it: index in ``items`` to (score, overlaps)."""
        found: list[dict[int, tuple]] = [{} for _ in texts]
        if not self.items:
            return found
        at, words, cells = 0, [], 0
        for i, text in enumerate(texts):
            lower = text.lower() if text.isascii() else text.decode("utf-8", "replace").lower().encode()
            words.append(list(map(self.vocabulary.get, lower.split(), repeat(-1))))
            cells += len(words[-1]) // self.cell + 2
            if cells * self.blocks >= BOUNDS or i == len(texts) - 1:
                self._search(words, found[at:i + 1])
                at, words, cells = i + 1, [], 0
        return found

    def _search(self, words: list[list[int]], found: list[dict[int, tuple]]) -> None:
        lengths = np.array([len(w) for w in words])
        ids = np.fromiter(chain.from_iterable(words), dtype=np.int64, count=int(lengths.sum()))
        first_word = np.r_[0, lengths.cumsum()[:-1]]
        per_text = -(-lengths // self.cell) + 1  # the last one stays empty: no passage spans two texts
        first_cell = np.r_[0, per_text.cumsum()[:-1]]
        text = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(ids.size) - first_word[text]
        # a word right after itself adds nothing to its cell
        again = (np.r_[-1, ids[:-1]] == ids) & (place % self.cell > 0)
        use = np.flatnonzero((ids >= 0) & ~again & (self.sizes[ids] > 0))
        sizes = self.sizes[ids[use]]
        entry = np.repeat(self.starts[ids[use]] - np.r_[0, sizes.cumsum()[:-1]], sizes) + np.arange(sizes.sum())
        cell = first_cell[text[use]] + place[use] // self.cell
        bounds = np.bincount(np.repeat(cell, sizes) * self.blocks + self.block[entry], weights=self.weight[entry],
                             minlength=int(per_text.sum()) * self.blocks).reshape(-1, self.blocks)
        owner = np.repeat(np.arange(len(words)), per_text)
        hopeful = np.argwhere(bounds[:-1] + bounds[1:] + self.base >= MIN_SCORE - 1e-9)
        for at, block in hopeful[owner[hopeful[:, 0]] == owner[hopeful[:, 0] + 1]].tolist():
            i = owner[at]
            start = (at - first_cell[i]) * self.cell
            self._score(words[i][start:start + 2 * self.cell], block, found[i])

    def _score(self, passage: list[int], block: int, found: dict[int, tuple]) -> None:
        """Score the block's items exactly and verify those above the threshold."""
        terms = set(passage)
        shingles = None
        for i in range(block * BLOCK_ITEMS, min(len(self.items), (block + 1) * BLOCK_ITEMS)):
            item = self.items[i]
            score = sum(w for t, w in zip(item.terms.tolist(), item.weights.tolist()) if t in terms)
            if score < MIN_SCORE - 1e-9:
                continue
            k = len(item.shingles[0])
            if shingles is None or k < SHINGLE_WORDS:
                shingles = set(zip(*(passage[j:] for j in range(k))))
            hit = [s in shingles for s in item.shingles]
            if k < SHINGLE_WORDS:
                shingles = None
            question, answer = hit[:item.question], hit[item.question:]
            parts = [sum(p) / len(p) if p else 1.0 for p in (question, answer)]
            if sum(hit) >= MIN_OVERLAP * len(hit) and min(parts) >= MIN_PART_OVERLAP:
                found[i] = max(found.get(i, (0.0,)), (score, *parts))


def item_blocks(items: DataFrame, size: int = INDEX_ITEMS) -> Iterator[ItemIndex]:
    """Indexes of at most ``size`` items each; the driver holds one block at a time."""
    block: list[tuple[int, str, str]] = []
    for row in items.select("item_id", "question", "answer").orderBy("item_id", "question", "answer").toLocalIterator():
        block.append(tuple(row))
        if len(block) == size:
            yield ItemIndex(block)
            block = []
    if block:
        yield ItemIndex(block)


def leaks(text: Column, indexes: list) -> Column:
    """Array of the items of the broadcast indexes that a text holds; a null text holds none."""

    @F.arrow_udf(LEAKS)
    def search(column: pa.Array) -> pa.Array:
        texts = list(text_bytes(column))
        rows: list[list[dict]] = [[] for _ in texts]
        for shared in indexes:
            for out, found in zip(rows, shared.value.search(texts)):
                out += [{"item_id": shared.value.items[i].item_id, "score": s, "question_overlap": q, "answer_overlap": a}
                        for i, (s, q, a) in sorted(found.items())]
        return pa.array(rows, type=pa.list_(pa.struct([
            ("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()),
            ("answer_overlap", pa.float64())])))

    return search(text)


def halves(benchmark: DataFrame) -> DataFrame:
    """(item_id, question, answer) of items that come as one text: its two halves by words."""
    words = F.expr(r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w <> '')")
    return benchmark.select("item_id", words.alias("w")).select(
        "item_id", F.expr("array_join(slice(w, 1, CAST(ceil(size(w) / 2) AS INT)), ' ')").alias("question"),
        F.expr("array_join(slice(w, CAST(ceil(size(w) / 2) AS INT) + 1, size(w)), ' ')").alias("answer"))


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap): each item that each document holds.

    Passages cover every word of every text, and a passage is at least as long
    as the longest item. Items without words match nothing; equal items are all
    reported. Documents are read once for each ``INDEX_ITEMS`` items.
    """
    context = docs.sparkSession.sparkContext
    found = None
    for index in item_blocks(items):
        part = docs.select(F.col(id_col).alias("doc_id"), leaks(F.col(text_col), [context.broadcast(index)]).alias("leaks"))
        part = part.select("doc_id", F.inline("leaks"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.filter("false").select(F.col(id_col).alias("doc_id"), F.inline(F.lit(None).cast(LEAKS)))
    return found


def clean_documents(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold none of the items, unchanged."""
    context = docs.sparkSession.sparkContext
    clean = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("searched"))
    for index in item_blocks(items):
        clean = clean.filter(F.size(leaks(F.col("searched"), [context.broadcast(index)])) == 0)
    return clean.select("row.*")
