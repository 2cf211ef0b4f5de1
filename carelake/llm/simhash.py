"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit of one of their two halves. So each half is indexed once per bit with that
bit deleted: close fingerprints meet under an equal key, whatever the bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import checkpointed, text_bytes
from carelake.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Buckets up to this size are compared by shifting the sorted rows against
# themselves; larger ones go through leaders.
SHORT_RUN = 32


def fingerprint(data: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: bit i is set when over half of the shingle hashes set it."""
    w = data.lower().split()
    if not w:
        return 0
    parts = [b" ".join(p) for p in zip(*(w[i:] for i in range(words)))] if len(w) >= words else [b" ".join(w)]
    hashes = np.array([xxhash.xxh64_intdigest(p, SEED) for p in parts], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(parts), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed long; a null text counts as empty."""

    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t, words) for t in text_bytes(column)], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return simhash(text)


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def links_in_bucket(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect the bucket's fingerprints exactly as all close pairs would.

    Works leader by leader: everything within reach of the leader joins it. By
    the triangle inequality only fingerprints at most twice as far can be close
    to one of those, so only they are compared, and one link each is kept.
    """
    left, right = [], []
    rest = np.arange(prints.size)
    while rest.size > 1:
        away = _near(prints[rest], prints[rest[0]])
        near, ring = rest[away <= max_bits], rest[(away > max_bits) & (away <= 2 * max_bits)]
        left.append(np.full(near.size - 1, rest[0]))
        right.append(near[1:])
        for start in range(0, near.size, 1024):
            if not ring.size:
                break
            block = near[start:start + 1024]
            for at in range(0, ring.size, 4096):
                some = ring[at:at + 4096]
                close = _near(prints[some][:, None], prints[block][None, :]) <= max_bits
                hit = close.any(axis=1)
                left.append(block[close[hit].argmax(axis=1)])
                right.append(some[hit])
        rest = rest[away > max_bits]
    return np.concatenate(left or [rest[:0]]), np.concatenate(right or [rest[:0]])


def _link_runs(key: np.ndarray, prints: np.ndarray, doc: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links between the rows of each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, key.size])
    left, right = [], []
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    for shift in range(1, int(min(sizes.max(initial=1), SHORT_RUN))):
        same = (key[shift:] == key[:-shift]) & short[shift:]
        at = np.flatnonzero(same)
        at = at[_near(prints[at], prints[at + shift]) <= max_bits]
        left.append(at)
        right.append(at + shift)
    for start, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
        a, b = links_in_bucket(prints[start:start + size], max_bits)
        left.append(a + start)
        right.append(b + start)
    a = doc[np.concatenate(left or [starts[:0]])]
    b = doc[np.concatenate(right or [starts[:0]])]
    return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)}).drop_duplicates()


def _link_sorted(max_bits: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            # the last key's rows may go on in the next batch
            last = batch["key"].to_numpy() == batch["key"].iloc[-1]
            if last.all() and (not held or held[-1]["key"].iloc[-1] == batch["key"].iloc[-1]):
                held.append(batch)
                continue
            whole = pd.concat([*held, batch[~last]])
            held = [batch[last]]
            yield _link_runs(*(whole[c].to_numpy() for c in ("key", "print", "doc")), max_bits)
        if held:
            whole = pd.concat(held)
            yield _link_runs(*(whole[c].to_numpy() for c in ("key", "print", "doc")), max_bits)

    return run


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at ``max_bits`` or fewer differing bits.

    ``prints`` has one row (print, doc) per distinct fingerprint. Rows of one
    key stay in key order through a partition, so a bucket of any number of
    distinct fingerprints needs 24 bytes of memory for each.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one wildcard bit find at most 3 differing bits")
    half = F.expr("CASE WHEN cut < 32 THEN print & 4294967295 ELSE shiftrightunsigned(print, 32) END")
    key = F.expr("shiftleft(CAST(cut AS BIGINT), 32) | (half & ~shiftleft(1L, cut % 32))")
    return (prints.withColumn("cut", F.explode(F.sequence(F.lit(0), F.lit(63)))).withColumn("half", half)
            .select(key.alias("key"), "print", "doc")
            .repartition("key").sortWithinPartitions("key")
            .mapInPandas(_link_sorted(max_bits), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of ``max_bits`` or
    fewer differing bits, the row itself included. Null and empty texts have
    fingerprint 0 and link like any other; rows that repeat an id count as one
    document; a row without an id belongs to its fingerprint's group, and has a
    null ``component_id`` if nobody there has one.
    """
    prints = checkpointed(docs.select(F.col(id_col).alias("doc_id"),
                                      fingerprint_column(F.col(text_col), words).alias("print")))
    first = checkpointed(prints.groupBy("print").agg(F.min("doc_id").alias("doc")))
    groups = connected_components(close_fingerprints(first.filter("doc IS NOT NULL"), max_bits))
    # an id that stands for several texts can be missing from ``first``: its links still hold
    by_print = (first.join(groups, first["doc"] == groups["node"], "left")
                .select("print", F.coalesce("component", "doc").alias("component_id")))
    return (prints.join(by_print, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_first_of_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Exactly one row of ``docs`` for each near-duplicate group: the one with the smallest id.

    Texts are grouped by their fingerprints alone, so different texts may share
    an id. Rows without an id come last; among rows of one id a hash of the whole
    row decides, and of rows that are equal throughout one is kept.
    """
    # two hashes of all columns stand for a row, so texts are not sorted or compared
    marks = [F.xxhash64(F.lit(seed), *docs.columns).alias(f"mark{seed}") for seed in (1, 2)]
    rows = checkpointed(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(F.col(text_col), words).alias("print"), *marks)
        .groupBy("print", F.col("doc_id").isNull().alias("nameless"), "doc_id", "mark1", "mark2").agg(F.count("*").alias("copies")))
    prints = checkpointed(rows.select("print", F.col("print").alias("doc")).distinct())
    groups = connected_components(close_fingerprints(prints, max_bits))
    grouped = checkpointed(rows.join(groups, F.col("print") == F.col("node"), "left")
                           .withColumn("group", F.coalesce("component", "print")))
    order = F.struct("nameless", "doc_id", "mark1", "mark2")
    first = grouped.groupBy("group").agg(F.min(order).alias("first"))
    ranked = checkpointed(grouped.join(first, "group")
                          .select("mark1", "mark2", "copies", (order == F.col("first")).alias("leads"))
                          .filter("NOT leads OR copies > 1"))
    marked = docs.select(F.struct(*docs.columns).alias("row"), *marks)
    kept = marked.join(ranked, ["mark1", "mark2"], "left_anti")
    repeated = ranked.filter("leads")
    if not repeated.isEmpty():
        kept = kept.unionByName(marked.join(repeated, ["mark1", "mark2"], "left_semi").dropDuplicates(["mark1", "mark2"]))
    return kept.select("row.*")
