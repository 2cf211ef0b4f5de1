"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by its count. For every position of a
fingerprint each word draws a value that depends only on the word, its weight
and the position; the smallest value is the sample. Two texts agree at a
position with a probability equal to their generalised Jaccard similarity, the
sum of the smaller weights over the sum of the larger ones.

The value of a word of weight w is c * exp(-r * (t - b + 1)) with
t = floor(ln(w) / r + b), where r and c are Gamma(2, 1) and b is uniform, all
drawn from hashes of the word and the position. So t, and with it the value,
stays the same over a range of weights whose length r sets. Its logarithm is
what is compared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIONS = 32
# Positions that one pass over the words samples. The code that Spark generates
# for many more is too long for the JVM to compile.
PASS_POSITIONS = 4


def _uniform(bits: str, shift: int, width: int) -> str:
    """``width`` bits of a hash as a number between 0 and 2 ** width, never either."""
    return f"((shiftrightunsigned({bits}, {shift}) & {(1 << width) - 1}L) + 0.5D)"


def _gamma(bits: str, shift: int, width: int) -> str:
    """A Gamma(2, 1) variate: the logarithm of two uniform ones, from 2 * width bits of a hash."""
    return (f"({2 * width * math.log(2)!r}D - ln({_uniform(bits, shift, width)} "
            f"* {_uniform(bits, shift + width, width)}))")


def signatures(texts: DataFrame, keys: Sequence[str], columns: Sequence[str], positions: int = POSITIONS) -> DataFrame:
    """(``keys``, one array of ``positions`` ints for each of ``columns``) for every key of ``texts``.

    ``positions`` is a multiple of four. Words are runs of characters other than
    ASCII white space. The texts of one row are sampled together, so those that
    share words cost little more than one. A null text counts as empty; texts
    without words all have the same signature, which agrees with no other. Rows
    that share a key count as one text, and keys must not be null. Texts that
    come partitioned by ``keys`` are not shuffled.
    """
    listed = F.array(*(F.coalesce(F.col(c), F.lit("")) for c in columns))
    words = F.split(F.translate("_text", "\t\n\v\f\r", "     "), " ")
    # an empty piece between two spaces keeps the key of a text without words, and weighs nothing
    terms = (texts.select(*keys, F.posexplode(listed).alias("_at", "_text"))
             .select(*keys, "_at", F.explode(words).alias("_word"))
             .groupBy(*keys, F.xxhash64("_word").alias("_term"))
             .agg(*(F.count_if(F.expr(f"_at = {i} AND _word <> ''")).alias(f"_n{i}") for i in range(len(columns)))))
    # the logarithm of no words is null, and so is all that follows from it
    passes = F.explode(F.sequence(F.lit(0), F.lit(positions // PASS_POSITIONS - 1)))
    hashed = (terms.select(*keys, "_term", *(F.ln(f"_n{i}").alias(f"_l{i}") for i in range(len(columns))), passes.alias("_pass"))
              .selectExpr("*", *(f"xxhash64(_term, _pass, {h}) AS _h{h}" for h in range(2 * PASS_POSITIONS))))
    drawn = hashed.selectExpr("*", *(draw for p in range(PASS_POSITIONS) for draw in (
        f"{_gamma(f'_h{2 * p}', 0, 32)} AS _r{p}",
        f"{_uniform(f'_h{2 * p + 1}', 32, 32)} / {float(1 << 32)}D AS _b{p}",
        f"ln({_gamma(f'_h{2 * p + 1}', 0, 16)}) AS _c{p}")))
    least = drawn.groupBy(*keys, "_pass").agg(*(
        F.min(F.expr(f"_c{p} - _r{p} * (floor(_l{i} / _r{p} + _b{p}) - _b{p} + 1)")).alias(f"_m{i}_{p}")
        for i in range(len(columns)) for p in range(PASS_POSITIONS)))

    def samples(text: int) -> Column:
        """Equal values come from equal words at equal steps, so a hash of the value stands for both."""
        values = [F.col(f"_m{text}_{p}") for p in range(PASS_POSITIONS)]
        return F.array(*(F.when(v.isNull(), -1).otherwise(F.pmod(F.xxhash64(v), F.lit(65535))).cast("int") for v in values))

    passed = least.select(*keys, F.struct("_pass", *(samples(i).alias(c) for i, c in enumerate(columns))).alias("_part"))
    parts = passed.groupBy(*keys).agg(F.sort_array(F.collect_list("_part")).alias("_parts"))
    return parts.select(*keys, *(F.flatten(F.col("_parts")[c]).alias(c) for c in columns))


def likeness(a: Column, b: Column) -> Column:
    """Share of the positions at which two signatures agree: an estimate of the texts' similarity."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def as_text(signature: Column) -> Column:
    """A signature as lowercase hexadecimal digits, four a position."""
    return F.lower(F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit(65535))), 4, "0")), ""))


def text_key(text: Column, *others: Column) -> list[Column]:
    """Two longs, ``key1`` and ``key2``, that stand for a text (null like empty) and other columns."""
    return [F.xxhash64(F.lit(seed), *others, F.coalesce(text, F.lit(""))).alias(f"key{seed}") for seed in (1, 2)]


def document_fingerprints(docs: DataFrame, positions: int = POSITIONS) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs``; equal texts have equal fingerprints.

    A text that stands in many rows is sampled once. Null ids and texts,
    repeated ids and repeated rows are kept as they are; other columns are not read.
    """
    rows = docs.select("doc_id", *text_key(F.col("text")), "text")
    texts = rows.drop("doc_id").dropDuplicates(["key1", "key2"])
    prints = signatures(texts, ["key1", "key2"], ["text"], positions)
    return (rows.drop("text").join(prints, ["key1", "key2"])
            .select("doc_id", as_text(F.col("text")).alias("fingerprint")))
