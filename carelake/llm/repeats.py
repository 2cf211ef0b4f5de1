"""Removing repeated strings: every stretch of bytes that an earlier document holds too.

A string of ``STRING`` bytes is filed under its smallest 16-byte hash, so equal
strings always meet, and neighbouring strings mostly share a key and travel as
one stretch. Stretches under keys that only one document has are settled at
once. The rest are put in suffix order, where the nearest smaller documents on
either side show whether a string has an earlier copy (the longest previous
factor, cut at the string's length).

Documents are dealt into chunks of bounded size. Texts are shuffled once; what
moves after that is the keys, and the stretches under repeated keys, once per
chunk and distinct stretch, however many documents share them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import text_bytes

STRING = 50
GRAM = 16
# Most strings in one stretch: a 64-bit mask tells which of them are repeats.
STRETCH = 64
CHUNK_BYTES = 4 << 20
SLICE = 1 << 18
NO_ID = np.iinfo(np.int64).max

RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                    ("kept_sha256", pa.string())])
KEYS = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary())])
STRETCHES = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), ("place", pa.binary()), ("doc", pa.binary()),
                       ("key", pa.binary()), ("size", pa.binary()), ("data", pa.binary())])


def string_keys(data: np.ndarray) -> np.ndarray:
    """For each start, the smallest hash of the 16-byte grams inside its string."""
    count = data.size - STRING + 1
    out = np.empty(max(count, 0), dtype=np.uint64)
    for at in range(0, out.size, SLICE):
        part = np.ascontiguousarray(data[at:at + SLICE + STRING - 1])
        eight = np.empty(part.size - 7, dtype=np.uint64)
        for k in range(8):
            words = part[k:k + (part.size - k) // 8 * 8].view("<u8")
            eight[k::8] = words
        low = eight[:-8] * np.uint64(0x9E3779B97F4A7C15) + (eight[8:] ^ (eight[8:] >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
        low ^= low >> np.uint64(32)
        low *= np.uint64(0xD6E8FEB86659FD93)
        low ^= low >> np.uint64(29)
        width, span = 1, STRING - GRAM + 1
        while 2 * width <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < span:
            low = np.minimum(low[:width - span], low[span - width:])
        out[at:at + low.size] = low
    return out


@dataclass
class Chunk:
    """The documents of a chunk in id order, and their stretches of equally keyed strings."""

    ids: np.ndarray
    missing: np.ndarray
    data: np.ndarray
    begin: np.ndarray  # of each document, and the end of the last
    start: np.ndarray  # of each stretch
    size: np.ndarray  # strings in each stretch
    key: np.ndarray
    owner: np.ndarray  # document of each stretch


def read_chunk(table: pa.Table) -> Chunk:
    ids = table["doc_id"].combine_chunks()
    missing = np.asarray(ids.is_null())
    numbers = np.asarray(ids.fill_null(NO_ID)).astype(np.int64)
    texts = list(text_bytes(table["text"]))
    order = sorted(range(len(texts)), key=lambda i: (numbers[i], texts[i]))
    begin = np.r_[0, np.cumsum([len(texts[i]) for i in order], dtype=np.int64)].astype(np.int64)
    data = np.frombuffer(b"".join(texts[i] for i in order), dtype=np.uint8)
    key = string_keys(data)
    owner = np.repeat(np.arange(len(order), dtype=np.int32), np.diff(begin))
    whole = owner[:key.size] == owner[STRING - 1:] if key.size else np.zeros(0, dtype=bool)
    owner = np.where(whole, owner[:key.size], -1)
    start = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])]) if key.size else np.zeros(0, np.int64)
    size = np.diff(np.r_[start, key.size])
    start, size = start[owner[start] >= 0], size[owner[start] >= 0]
    pieces = -(-size // STRETCH)
    step = np.arange(pieces.sum()) - np.repeat(pieces.cumsum() - pieces, pieces)
    start, size = np.repeat(start, pieces) + step * STRETCH, np.minimum(np.repeat(size, pieces) - step * STRETCH, STRETCH)
    # 48 bits tell keys apart well enough to find the ones worth comparing
    return Chunk(numbers[order], missing[order], data, begin, start, size, key[start] >> np.uint64(16), owner[start])


def _by_bucket(key: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the rows by bucket, and where each filled bucket starts in it."""
    # smallest hashes crowd at small values: mix them before taking a remainder
    bucket = ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    filled, first = np.unique(bucket[order], return_index=True)
    return order, filled, np.r_[first, key.size]


def _six(keys: np.ndarray) -> bytes:
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _from_six(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    out[:, :6] = np.frombuffer(data, dtype=np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _chunk_keys(buckets: int):
    """The keys of a chunk, each once, or twice when two of its documents have it."""
    def run(group: pa.Table) -> pa.Table:
        chunk = read_chunk(group)
        order = np.lexsort((chunk.ids[chunk.owner], chunk.key))
        key, doc = chunk.key[order], chunk.ids[chunk.owner][order]
        new = np.r_[True, key[1:] != key[:-1]][:key.size]
        other = np.r_[True, (doc[1:] != doc[:-1])][:key.size] & ~new
        once = np.flatnonzero(new)
        more = np.add.reduceat(other, once) > 0 if once.size else once.astype(bool)
        keys = np.concatenate([key[once], key[once[more]]])
        order, filled, at = _by_bucket(keys, buckets)
        keys = keys[order]
        return pa.table([pa.array(filled, pa.int32()), pa.array(np.full(filled.size, group["chunk"][0].as_py()), pa.int32()),
                         pa.array([_six(keys[a:b]) for a, b in zip(at, at[1:])][:filled.size], pa.binary())], schema=KEYS)

    return run


def _repeated_keys(rows: pd.DataFrame) -> pd.DataFrame:
    """For each chunk, those of its keys that another document has too."""
    parts = [_from_six(k) for k in rows["keys"]]
    _, which, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = np.split(count[which] > 1, np.cumsum([p.size for p in parts])[:-1])
    kept = [np.unique(p[s]) for p, s in zip(parts, shared)]
    out = pd.DataFrame({"chunk": rows["chunk"], "keys": [_six(k) for k in kept]})
    return out[[k.size > 0 for k in kept]]


def _shared(chunk: Chunk, repeated: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]:
    """Stretches under repeated keys: their rows, the distinct one each is, those, and their first rows.

    Depends on the chunk's documents and keys only, so a later step numbers
    the distinct stretches the same way.
    """
    rows = np.flatnonzero(np.isin(chunk.key, _from_six(b"".join(repeated))))
    text = chunk.data.tobytes()
    seen: dict[bytes, int] = {}
    ends = (chunk.start + chunk.size)[rows] + STRING - 1
    which = np.array([seen.setdefault(text[a:b], len(seen)) for a, b in zip(chunk.start[rows].tolist(), ends.tolist())],
                     dtype=np.int64)
    first = np.zeros(len(seen), dtype=np.int64)
    first[which[::-1]] = rows[::-1]
    return rows, which, list(seen), first


def _chunk_stretches(buckets: int):
    def run(group: pa.Table, repeated: pa.Table) -> pa.Table:
        if not group.num_rows or not repeated.num_rows:
            return STRETCHES.empty_table()
        chunk = read_chunk(group)
        _, _, distinct, first = _shared(chunk, repeated["keys"].to_pylist())
        order, filled, at = _by_bucket(chunk.key[first], buckets)
        out = []
        for bucket, a, b in zip(filled.tolist(), at, at[1:]):
            some = order[a:b]
            rows = first[some]
            out.append({"bucket": bucket, "chunk": group["chunk"][0].as_py(), "place": some.astype("<i4").tobytes(),
                        "doc": chunk.ids[chunk.owner[rows]].astype("<i8").tobytes(), "key": _six(chunk.key[rows]),
                        "size": chunk.size[rows].astype("<u1").tobytes(), "data": b"".join(distinct[i] for i in some)})
        return pa.Table.from_pylist(out, schema=STRETCHES)

    return run


def _nearest_smaller(value: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each place in its run, -1 if there is none.

    Every place starts at its neighbour. While that holds no smaller value, it
    jumps to where the neighbour points: all it skips is as large.
    """
    at = np.arange(-1, value.size - 1)
    at[np.r_[True, run[1:] != run[:-1]][:value.size]] = -1
    while True:
        go = np.flatnonzero(at >= 0)
        go = go[value[at[go]] >= value[go]]
        if not go.size:
            return at
        at[go] = at[at[go]]


def earlier_copies(stretches: list[bytes], docs: np.ndarray) -> list[int]:
    """For each stretch, the mask of its strings that also occur under a smaller document."""
    sizes = np.array([len(s) - STRING + 1 for s in stretches])
    data = np.frombuffer(b"".join(stretches) + bytes(8), dtype=np.uint8)
    begin = np.r_[0, np.cumsum(sizes + STRING - 1)[:-1]]
    owner = np.repeat(np.arange(sizes.size), sizes)
    offset = np.arange(owner.size) - np.repeat(sizes.cumsum() - sizes, sizes)
    start = begin[owner] + offset
    words = []
    for at in range(0, STRING, 8):
        width = min(8, STRING - at)
        word = np.zeros(start.size, dtype=np.uint64)
        for k in range(width):
            word = (word << np.uint64(8)) | data[start + at + k]
        words.append(word)
    order = np.lexsort(words[::-1])  # suffix order, cut at the string's length
    differs = np.zeros(order.size, dtype=bool)
    for word in words:
        differs[1:] |= word[order][1:] != word[order][:-1]
    run, doc = differs.cumsum(), docs[owner[order]]
    before = _nearest_smaller(doc, run) >= 0
    after = _nearest_smaller(doc[::-1], run[::-1])[::-1] >= 0
    masks = np.zeros(sizes.size, dtype=np.uint64)
    hit = order[before | after]
    np.bitwise_or.at(masks, owner[hit], np.uint64(1) << offset[hit].astype(np.uint64))
    return masks.tolist()


def _repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Masks of repeated strings for the stretches of each chunk in one bucket."""
    least: dict[bytes, int] = {}
    by_key: dict[int, set[bytes]] = {}
    chunks = []
    for row in rows.itertuples():
        sizes = np.frombuffer(row.size_, dtype="<u1").astype(np.int64) + STRING - 1
        ends = sizes.cumsum().tolist()
        docs = np.frombuffer(row.doc, dtype="<i8").tolist()
        texts = [row.data[a:b] for a, b in zip([0, *ends], ends)]
        for text, doc, key in zip(texts, docs, _from_six(row.key).tolist()):
            if doc < least.get(text, NO_ID + 1):
                least[text] = doc
            by_key.setdefault(key, set()).add(text)
        chunks.append((row.chunk, np.frombuffer(row.place, dtype="<i4"), docs, texts))
    mixed = [t for texts in by_key.values() if len(texts) > 1 for t in texts]
    masks = dict(zip(mixed, earlier_copies(mixed, np.array([least[t] for t in mixed], dtype=np.int64)))) if mixed else {}
    out = []
    for chunk, place, docs, texts in chunks:
        mask = np.array([(1 << (len(t) - STRING + 1)) - 1 if least[t] < d else masks.get(t, 0) for t, d in zip(texts, docs)],
                        dtype=np.uint64)
        out.append((chunk, place[mask > 0].tobytes(), mask[mask > 0].tobytes()))
    return pd.DataFrame(out, columns=["chunk", "place", "mask"])


def _cut(group: pa.Table, found: pa.Table) -> pa.Table:
    """What is left of each document once the repeats are taken out."""
    if not group.num_rows:
        return RESULT.empty_table()
    chunk = read_chunk(group)
    edges = np.zeros(chunk.data.size + 1, dtype=np.int32)
    repeated = [k for k in found["keys"].to_pylist() if k]
    if repeated:
        rows, which, distinct, first = _shared(chunk, repeated)
        masks = np.zeros(len(distinct), dtype=np.uint64)
        for place, mask in zip(found["place"].to_pylist(), found["mask"].to_pylist()):
            if place:
                masks[np.frombuffer(place, dtype="<i4")] = np.frombuffer(mask, dtype="<u8")
        full = (np.uint64(1) << (chunk.size[rows] - 1).astype(np.uint64)) * np.uint64(2) - np.uint64(1)
        later = chunk.ids[chunk.owner[rows]] > chunk.ids[chunk.owner[first[which]]]
        mask = np.where(later, full, masks[which])
        for bit in range(STRETCH):
            at = chunk.start[rows[(mask >> np.uint64(bit)) & np.uint64(1) > 0]] + bit
            edges[at] += 1
            edges[at + STRING] -= 1
    gone = edges[:-1].cumsum() > 0
    out = []
    for i, (a, b) in enumerate(zip(chunk.begin.tolist(), chunk.begin[1:].tolist())):
        cut, text = gone[a:b], chunk.data[a:b]
        removed = int(cut.sum())
        spans = int(cut[0]) + int((cut[1:] & ~cut[:-1]).sum()) if removed else 0
        kept = text[~cut] if removed else text
        out.append({"doc_id": None if chunk.missing[i] else int(chunk.ids[i]), "n_bytes": b - a, "n_removed": removed,
                    "n_spans": spans, "kept_sha256": hashlib.sha256(kept.tobytes()).hexdigest()})
    return pa.Table.from_pylist(out, schema=RESULT)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row of ``docs``.

    Removes each byte inside a 50-byte string that also starts in a document
    with a smaller id, as the texts stand before any removal; strings do not
    cross documents. ``n_spans`` counts the maximal removed runs and the hash is
    that of the bytes left. A null text is empty. Rows that repeat an id are one
    document, so they are no earlier copies of each other; a row without an id
    comes after all others.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = total // CHUNK_BYTES + 1
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int")).repartition(chunks, "chunk")
    keys = dealt.groupBy("chunk").applyInArrow(_chunk_keys(chunks), "bucket int, chunk int, keys binary")
    repeated = keys.groupBy("bucket").applyInPandas(_repeated_keys, "chunk int, keys binary")
    stretches = dealt.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(
        _chunk_stretches(chunks), "bucket int, chunk int, place binary, doc binary, key binary, size binary, data binary")
    repeats = stretches.withColumnRenamed("size", "size_").groupBy("bucket").applyInPandas(
        _repeats, "chunk int, place binary, mask binary")
    found = repeated.unionByName(repeats, allowMissingColumns=True)
    return dealt.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
