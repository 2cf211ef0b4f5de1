"""Repeated passages: near-duplicate paragraphs, and stretches of words that moved into another text.

Paragraphs (lines) are compared by MinHash bands and exact Jaccard similarity,
and grouped by components. A stretch that stands inside other text has no lines of
its own to compare. So the words themselves also cut each text into pieces: after the
pair of neighbouring words with the smallest hash far and wide. A stretch is cut at
the same places wherever it stands, and equal pieces are followed to both sides as
far as the words agree.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carelake.llm.common import checkpointed, sized, text_bytes
from carelake.llm.components import connected_components

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# A cut's hash is the smallest among this many word pairs on either side. Of 51
# words that two texts share, 97 in 100 hold a whole piece, of 75 nearly all.
REACH = 7
# So pieces between two cuts have at least this many words. Shorter ones, at a text's
# ends, are only found from their neighbours.
MIN_WORDS = REACH + 1
# Two hashes a band and six bands find a pair of similarity 0.8 with probability 0.998.
BANDS, BAND_HASHES = 6, 2
# Paragraphs of one band are compared in blocks of about this many, two blocks to a task.
BLOCK = 5000
# Up to this many are compared without looking for rare shingles first.
FEW = 16
# Bytes of each word's hash that tell whether words beside a piece agree.
SIDE_BYTES = 3

RESULT = ["doc_id", "place", "n_words", "first_doc_id", "first_place"]
NO_PAIR = np.iinfo(np.uint64).max
_MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, BANDS * BAND_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def cut_texts(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """First word of every passage, given the hashes of all texts' words and each text's number of words."""
    pairs = np.full(codes.size, NO_PAIR)
    pairs[:-1] = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ codes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    pairs ^= pairs >> np.uint64(31)
    ends = sizes.cumsum()
    pairs[ends[sizes > 0] - 1] = NO_PAIR
    # a gap between texts, so that none has a say in where its neighbour is cut
    at = np.arange(codes.size) + np.repeat(np.arange(1, sizes.size + 1), sizes) * REACH
    spaced = np.full(codes.size + (sizes.size + 1) * REACH, NO_PAIR)
    spaced[at] = pairs
    low = _window_min(spaced, REACH)
    cut = (pairs < low[at - REACH]) & (pairs <= np.append(low, NO_PAIR)[at + 1])
    return np.union1d((ends - sizes)[sizes > 0], np.flatnonzero(cut) + 1)


def hashed_words(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z in lower case), the number of words of each line that has any, and its text's number."""
    words: list[bytes] = []
    sizes, rows = [], []
    for row, text in enumerate(texts):
        for line in text.lower().split(b"\n"):
            if found := line.split():
                words += found
                sizes.append(len(found))
                rows.append(row)
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words)), np.array(sizes, np.int64), np.array(rows, np.int64)


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each span of words, equal for equal words wherever they stand."""
    mixed = codes * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
    powers, inverse = (np.cumprod(np.full(codes.size + 1, x % 2**64, np.uint64)) for x in (_BASE, pow(_BASE, -1, 2**64)))
    sums = np.append(np.uint64(0), np.cumsum(mixed * powers[:-1], dtype=np.uint64))
    out = (sums[end] - sums[start]) * inverse[start]
    return ((out ^ out >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def _shingle_codes(codes: np.ndarray) -> np.ndarray:
    """A hash of the ``SHINGLE_WORDS`` words from each word on."""
    mixed = codes[:max(0, codes.size - SHINGLE_WORDS + 1)].astype(np.uint64)
    for k in range(1, SHINGLE_WORDS):
        mixed = mixed * np.uint64(_BASE) + codes[k:k + mixed.size]
    return mixed ^ mixed >> np.uint64(31)


def shingles(texts: list[bytes]) -> list[set[int]]:
    """The shingles of each text, given as the hashes of its words."""
    found = _shingle_codes(np.frombuffer(b"".join(texts), np.uint32)).tolist()
    ends = np.cumsum([len(t) // 4 for t in texts]).tolist()
    return [set(found[end - len(t) // 4:end - SHINGLE_WORDS + 1]) for t, end in zip(texts, ends)]


def band_keys(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Band hashes of spans of at least ``SHINGLE_WORDS`` words, in order and apart, one row a span."""
    mixed = np.append(_shingle_codes(codes), np.uint64(0))
    # minima of the shingles that lie inside each span; every other part is the gap to the next span
    parts = np.stack([start, end - SHINGLE_WORDS + 1], axis=1).ravel()
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (start.size, 1))
    for i, m in enumerate(_MULTIPLIERS):
        turned = mixed * m
        low = np.minimum.reduceat(turned ^ turned >> np.uint64(29), parts)[::2]
        key = (keys[:, i // BAND_HASHES] ^ low) * np.uint64(0xD6E8FEB86659FD93)
        keys[:, i // BAND_HASHES] = key ^ key >> np.uint64(32)
    return keys


def _slices(codes: np.ndarray, edges: np.ndarray, width: int = 4) -> pa.Array:
    """The word hashes between each two edges, as ``width`` bytes each."""
    data = np.ascontiguousarray(codes.view(np.uint8).reshape(-1, 4)[:, :width])
    return pa.Array.from_buffers(pa.binary(), edges.size - 1, [None, pa.py_buffer((width * edges).astype(np.int32)), pa.py_buffer(data)])


def _paragraphs(batch: pa.RecordBatch) -> tuple:
    """Word hashes, then first word, end, text and hash of each line of ``SHINGLE_WORDS`` words or more, and each text's first word."""
    codes, sizes, rows = hashed_words(text_bytes(batch["text"]))
    end = sizes.cumsum()
    first = np.append(0, np.bincount(rows, sizes, batch.num_rows).cumsum())[:-1].astype(np.int64)
    start, long = end - sizes, sizes >= SHINGLE_WORDS
    start, end, rows = start[long], end[long], rows[long]
    return codes, start, end, rows, span_hashes(codes, start, end), first


def _paragraph_places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, start, end, rows, same, first = _paragraphs(batch)
        yield pa.record_batch([batch["doc_id"].take(pa.array(rows)), pa.array((start - first[rows]).astype(np.int32)),
                               pa.array((end - start).astype(np.int32)), pa.array(same)], names=["doc_id", "place", "n_words", "same"])


def _paragraph_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, start, end, _, same, _ = _paragraphs(batch)
        one = np.sort(np.unique(same, return_index=True)[1])
        keys = band_keys(codes, start[one], end[one])
        # 48 bits tell bands apart, and zeros at a row's end compress with the next row's head
        yield pa.record_batch([pa.array(np.repeat(same[one], BANDS)), pa.array((keys.ravel() >> np.uint64(16)).view(np.int64))], names=["same", "band"])


def _paragraph_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, start, end, _, same, _ = _paragraphs(batch)
        same, one = np.unique(same, return_index=True)
        edges = np.union1d(start, end)
        words = _slices(codes, edges) if edges.size else pa.array([], pa.binary())
        yield pa.record_batch([pa.array(same), words.take(pa.array(np.searchsorted(edges, start[one])))], names=["same", "words"])


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece between two cuts, with the words of the pieces before and after it in its text."""
    for batch in batches:
        codes, sizes, rows = hashed_words(text_bytes(batch["text"]))
        if not codes.size:
            continue
        sizes = np.bincount(rows, sizes, batch.num_rows).astype(np.int64)
        ends = sizes.cumsum()
        start = cut_texts(codes.astype(np.uint64), sizes)
        edges = np.append(start, codes.size)
        row = np.searchsorted(ends, start, side="right")
        words = _slices(codes, edges, SIDE_BYTES)
        at = np.flatnonzero(np.diff(edges) >= MIN_WORDS)
        before = pa.array(at - 1, mask=start[at] == (ends - sizes)[row[at]])
        after = pa.array(at + 1, mask=edges[at + 1] == ends[row[at]])
        yield pa.record_batch(
            [batch["doc_id"].take(pa.array(row[at])), pa.array((start[at] - (ends - sizes)[row[at]]).astype(np.int32)),
             pa.array(np.diff(edges)[at].astype(np.int32)), pa.array(span_hashes(codes, start[at], edges[at + 1])),
             words.take(before), words.take(after)], names=["doc_id", "place", "n_words", "same", "before", "after"])


def _piece_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, sizes, rows = hashed_words(text_bytes(batch["text"]))
        if codes.size:
            edges = np.append(cut_texts(codes.astype(np.uint64), np.bincount(rows, sizes, batch.num_rows).astype(np.int64)), codes.size)
            at = np.flatnonzero(np.diff(edges) >= MIN_WORDS)
            yield pa.record_batch([pa.array(span_hashes(codes, edges[at], edges[at + 1]))], names=["same"])


def n_common(one: bytes | None, other: bytes | None, from_end: bool = False) -> int:
    """How many words agree from the start, or from the end, on, by ``SIDE_BYTES`` of their hashes."""
    n = min(len(one or b""), len(other or b""))
    if not n:
        return 0
    a, b = (x[-n:] if from_end else x[:n] for x in (one, other))
    if a == b:
        return n // SIDE_BYTES
    differ = np.flatnonzero(np.frombuffer(a, np.uint8) != np.frombuffer(b, np.uint8))
    return int((n - 1 - differ[-1] if from_end else differ[0]) // SIDE_BYTES)


def _followed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces lengthened to both sides as far as their words equal those around the first piece."""
    for batch in batches:
        before, first_before, after, first_after = (batch[c].to_pylist() for c in ("before", "first_before", "after", "first_after"))
        left = np.array([n_common(a, b, True) for a, b in zip(before, first_before)], np.int32)
        right = np.array([n_common(a, b) for a, b in zip(after, first_after)], np.int32)
        place, n_words, first_place = (batch[c].to_numpy() for c in ("place", "n_words", "first_place"))
        yield pa.record_batch([batch["doc_id"], pa.array(place - left), pa.array(n_words + left + right), batch["first_doc_id"],
                               pa.array(first_place - left)], names=RESULT)


def similar_in_bucket(sets: list[set]) -> list[tuple[int, int]]:
    """Index pairs that connect a bucket's texts exactly as all similar pairs would, given each text's shingles.

    Similar texts share one of their rarest shingles, as many as a similar text
    may lack and one more, so only texts that meet there are compared. Texts
    that are connected already are not compared again. A few texts all meet at once.
    """
    few = len(sets) <= FEW
    count = Counter() if few else Counter(chain.from_iterable(sets))
    group = list(range(len(sets)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    links, holders = [], defaultdict(dict)
    for i, one in enumerate(sets):
        lacking = int((1 - MIN_SIMILARITY) * len(one) + 1e-9)
        for shingle in [None] if few else sorted(one, key=lambda s: (count[s], s))[:lacking + 1]:
            held = holders[shingle]
            for other, members in held.items():
                if root(other) == root(i):
                    continue
                for j in members:
                    both = len(one & sets[j])
                    if both >= (MIN_SIMILARITY - 1e-9) * (len(one) + len(sets[j]) - both):
                        links.append((j, i))
                        group[root(i)] = root(j)
                        break
            held.setdefault(root(i), []).append(i)
    return links


def _verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similar pairs within runs of equal cells; rows come in cell order."""
    cell, same, sets, pairs = None, [], [], []

    def linked() -> pa.RecordBatch:
        out = pa.record_batch([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])
        pairs.clear()
        return out

    for batch in batches:
        for at, node, one in zip(batch["cell"].to_pylist(), batch["same"].to_pylist(), shingles(batch["words"].to_pylist())):
            if at != cell:
                pairs += [(same[i], same[j]) for i, j in similar_in_bucket(sets)]
                cell, same, sets = at, [], []
            same.append(node)
            sets.append(one)
        yield linked()
    pairs += [(same[i], same[j]) for i, j in similar_in_bucket(sets)]
    yield linked()


def similar_paragraphs(texts: DataFrame) -> DataFrame:
    """Paragraphs of (doc_id, text) whose component, by similarity, holds an earlier one."""
    only = texts.select("text")
    # a batch names a paragraph once, so even the commonest one has few rows in its bands
    band = W.partitionBy("band")
    bucket = checkpointed(only.mapInArrow(_paragraph_bands, "same long, band long")
                          .select("same", "band", F.min("same").over(band).alias("low"), F.max("same").over(band).alias("high"),
                                  F.ceil(F.count("*").over(band) / BLOCK).cast("int").alias("blocks"))
                          .filter("low < high").select("band", "same", "blocks").distinct())
    wanted = sized(checkpointed(bucket.select("same").distinct()))
    held = only.mapInArrow(_paragraph_words, "same long, words binary").join(wanted, "same", "left_semi").dropDuplicates(["same"])
    # every two blocks of a band meet in one cell
    own = F.pmod("same", "blocks")
    cells = (bucket.select("band", "same", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("same", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))
    pairs = (cells.join(held, "same").repartition("cell").sortWithinPartitions("cell", "same")
             .select("cell", "same", "words").mapInArrow(_verify, "a long, b long"))
    groups = connected_components(pairs)
    member = checkpointed(texts.mapInArrow(_paragraph_places, "doc_id long, place int, n_words int, same long")
                          .join(groups, F.col("same") == F.col("node"), "left")
                          .select("doc_id", "place", "n_words", F.coalesce("component", "same").alias("component")))
    first = (member.groupBy("component").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("copies"))
             .filter("copies > 1").select("component", F.col("first.doc_id").alias("first_doc_id"), F.col("first.place").alias("first_place")))
    return member.join(first, "component").filter("NOT (doc_id <=> first_doc_id AND place = first_place)").select(RESULT)


def shared_stretches(texts: DataFrame) -> DataFrame:
    """Stretches of words of (doc_id, text) that an earlier place holds as well, found from whole pieces in common."""
    common = (texts.select("text").mapInArrow(_piece_hashes, "same long")
              .groupBy("same").count().filter("count > 1").select("same"))
    piece = checkpointed(texts.mapInArrow(_pieces, "doc_id long, place int, n_words int, same long, before binary, after binary")
                         .join(common, "same"))
    first = piece.groupBy("same").agg(F.min(F.struct("doc_id", "place", "before", "after")).alias("first")).select(
        "same", *(F.col(f"first.{c}").alias(f"first_{c}") for c in ("doc_id", "place", "before", "after")))
    return (piece.join(first, "same").filter("NOT (doc_id <=> first_doc_id AND place = first_place)").drop("same")
            .mapInArrow(_followed, "doc_id long, place int, n_words int, first_doc_id long, first_place int"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, place, n_words, first_doc_id, first_place) of every passage to remove.

    A passage is ``n_words`` words from word ``place`` of its text on. It goes when an
    earlier one, by document id and place, is like it: a paragraph in its component of
    paragraphs with a Jaccard similarity of 0.8 or more over five-word shingles, or the
    same words inside any text. The case of A-Z and white space count for nothing.
    Passages may overlap. Null and empty texts, and paragraphs under five words that stand alone, have no passages; rows
    without an id come first; rows that repeat an id and place count as one passage,
    which its copies do not remove.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return similar_paragraphs(texts).unionByName(shared_stretches(texts)).distinct()
