"""How the sources of a language differ in their words.

Every source of a language is compared with every other one over all terms of
the language. The work is a cube: a task owns one cell (sources, other sources,
terms), gets the slices of the counts that it needs, and sums the divergence
over its terms; the cells of a pair are added up along the term axis. No task
holds a whole source or the whole vocabulary.

All figures are integers, so results do not depend on the order of the sums. A
term that makes up the share x of a source has the frequency p = 1 + x * 10^9,
rounded down, after one is added to every count; the divergence of p from q is
(p - q)^2 / q, rounded down for each term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carelake.llm.common import checkpointed, sized, text_bytes

MIN_DOCS = 3
TOP_TERMS = 200
# A cell has at most this many sources on either side, and about this many terms.
CELL_SOURCES = 64
CELL_TERMS = 8192
# Terms that a worker counts before it hands them on.
HELD_TERMS = 1_000_000

# Terms are runs of ASCII letters and non-ASCII characters; only A-Z become lower case.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()

COUNTS = "lang string, source string, term string, n long, docs long"
PARTIAL = "lang string, source_no int, other_no int, value long"


def _counted(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (n, docs) in groups.items():
        terms = [b"", *n]
        size = len(terms)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * size), pa.array([source] * size), pa.array(terms, pa.binary()).cast(pa.string()),
             pa.array([0, *n.values()], pa.int64()), pa.array([0, *(docs[t] for t in n)], pa.int64())],
            names=["lang", "source", "term", "n", "docs"])


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    held = 0
    for batch in batches:
        keys = zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
        for key, text in zip(keys, text_bytes(batch["text"])):
            terms = text.translate(_LETTERS).split()
            n, docs = groups[key]
            held -= len(n)
            n.update(terms)
            docs.update(set(terms))
            held += len(n)
            if held > HELD_TERMS:
                yield from _counted(groups)
                groups.clear()
                held = 0
    yield from _counted(groups)


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and documents that have it.

    Every source also has a row for the empty term, which counts nothing. Null
    texts, languages and sources count as empty ones.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return (texts.mapInArrow(_count_terms, COUNTS).groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _frequency(n: str, total: str) -> str:
    """A count's frequency in parts of 10^9; decimals hold the product exactly."""
    return f"1 + (CAST({n} + 1 AS DECIMAL(19, 0)) * 1000000000BD DIV CAST({total} + n_terms AS DECIMAL(19, 0)))"


def _sources(counts: DataFrame, kept: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per source: its number in the language, its words, and the language's terms and words."""
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    number = F.row_number().over(W.partitionBy("lang").orderBy("source")) - 1
    return (counts.filter("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left")
            .join(langs, "lang", "left").na.fill(0, ["total", "n_terms", "lang_total"])
            .select("*", number.alias("no"), F.ceil(F.col("n_terms") / CELL_TERMS).alias("term_blocks"),
                    (F.count("*").over(W.partitionBy("lang")) - 1).alias("last_no")))


def _cell(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Divergences between all sources of two blocks over the terms of one block.

    Rows without a term name a source of the cell and its frequency of a term
    that it never uses; ``terms`` is the number of terms of the cell.
    """
    lang, _, a, b = key
    named = rows["term"].isna()
    sources = rows[named].sort_values("no")
    no = sources["no"].to_numpy()
    count = int(sources["terms"].iloc[0])
    column, seen = pd.factorize(rows["term"][~named])
    p = np.repeat(sources["p"].to_numpy()[:, None], len(seen) + 1, axis=1)
    p[np.searchsorted(no, rows["no"][~named].to_numpy()), column] = rows["p"][~named].to_numpy()
    # the last column stands for the terms that none of these sources uses
    weight = np.r_[np.ones(len(seen), np.int64), count - len(seen)]
    found = []
    for i in range(len(no)):
        across = np.flatnonzero((no != no[i]) & ((a == b) | (no // CELL_SOURCES != no[i] // CELL_SOURCES)))
        away = p[i] - p[across]
        found.append(pd.DataFrame({"lang": lang, "source_no": no[i], "other_no": no[across],
                                   "value": (away * away // p[across] * weight).sum(axis=1)}))
    return pd.concat(found)


def _pairs(rows: DataFrame, sources: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source_no, other_no, value) for all ordered pairs of sources of a language."""
    block = "CAST(pmod(xxhash64(term), greatest(term_blocks, 1)) AS INT)"
    counted = rows.select("lang", "no", "last_no", F.expr(block).alias("term_block"), "term", "p", F.lit(0).alias("terms"))
    blocks = (terms.join(sources.select("lang", "term_blocks").distinct(), "lang").withColumn("term_block", F.expr(block))
              .groupBy("lang", "term_block").agg(F.count("*").alias("terms")))
    # a language without terms has one block, and so does one whose terms all miss a block
    named = (sources.withColumn("term_block", F.explode(F.expr("sequence(0, CAST(greatest(term_blocks, 1) AS INT) - 1)")))
             .join(blocks, ["lang", "term_block"], "left")
             .selectExpr("lang", "no", "last_no", "term_block", "CAST(NULL AS STRING) AS term",
                         f"IF(n_terms = 0, 1, {_frequency('0', 'total')}) AS p", "CAST(coalesce(terms, 0) AS INT) AS terms"))
    mine = F.expr(f"CAST(no DIV {CELL_SOURCES} AS INT)")
    other = F.explode(F.expr(f"sequence(0, CAST(last_no DIV {CELL_SOURCES} AS INT))"))
    return (counted.unionByName(named).withColumn("mine", mine).withColumn("other", other)
            .withColumns({"a": F.least("mine", "other"), "b": F.greatest("mine", "other")})
            .select("lang", "term_block", "a", "b", "no", "term", "p", "terms")
            .groupBy("lang", "term_block", "a", "b").applyInPandas(_cell, PARTIAL)
            .groupBy("lang", "source_no", "other_no").agg(F.sum("value").alias("value")))


def source_divergences(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Terms count that at least ``min_docs`` documents of the language have; rows
    that repeat an id or a text count as documents of their own. Part ``pair``
    has the divergence of a source from each other one. Part ``term`` has the
    ``top_terms`` terms with the largest divergence among those more frequent in
    the source than in its language. Ranks start at 1; ties go by the item's
    UTF-8 bytes. A source without such terms has no ``term`` rows, one that is
    alone in its language no ``pair`` rows, and an empty table gives none at all.
    """
    counts = checkpointed(term_counts(docs))
    terms = checkpointed(counts.filter("term <> ''").groupBy("lang", "term")
                         .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)
                         .drop("docs"))
    kept = checkpointed(counts.drop("docs").join(terms, ["lang", "term"]))
    sources = sized(checkpointed(_sources(counts, kept, terms)))
    rows = kept.join(sources, ["lang", "source"]).selectExpr(
        "*", f"{_frequency('n', 'total')} AS p", f"{_frequency('lang_n', 'lang_total')} AS q")
    names = sources.select("lang", "no", "source")
    pairs = (_pairs(rows, sources, terms)
             .join(names.withColumnRenamed("no", "source_no"), ["lang", "source_no"])
             .join(names.select("lang", F.col("no").alias("other_no"), F.col("source").alias("item")), ["lang", "other_no"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    words = rows.filter("p > q").selectExpr("lang", "source", "'term' AS part", "term AS item", "(p - q) * (p - q) DIV q AS value")
    # only so many rows of a source leave a task, whatever its size
    rank = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(words.withColumn("rank", rank).filter(F.col("rank") <= top_terms)))
