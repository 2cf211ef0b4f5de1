"""Quality rules: text statistics and robust outlier detection per language and source.

Base rules refuse texts that are very short or mostly repeat themselves. The
others are compared with their peers: a minimum-covariance-determinant estimate
(centre and scatter of the most compact share of the peers' statistic vectors)
is fitted per language and source, and a text far from it by Mahalanobis
distance is rejected. Every group has its own centre; the fewer texts it has,
the more its scatter leans on that of other groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import checkpointed, sized, text_bytes

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

# Share of the peers whose scatter is minimised, and the concentration steps.
CORE_SHARE = 0.75
STEPS = 6
# The scatter within the groups of a language counts like this many texts of each
# group, and that within all groups like as many of each language.
POOLED_TEXTS = 50
# Differences below this are never remarkable, in units of the transformed
# statistics; it keeps the scatter of statistics that are almost always 0 above 0.
RESOLUTION = (0.1, 0.05, 0.05, 0.1)
# A text is an outlier beyond the distance that one in so many normal vectors exceeds.
ONE_IN = 1_000_000

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
AXES = ("x0", "x1", "x2", "x3")


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words inside any window of ``window`` words that occurs twice or more.

    Windows are compared exactly: words get ranks, then pairs of ranks do, and
    so on while the width doubles (``window`` is a power of two).
    """
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    rank = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    if len(seen) == len(words):
        return 0
    width = 1
    while width < window:
        rank = np.unique(rank[:-width] * len(words) + rank[width:], return_inverse=True)[1]
        width *= 2
    repeated = np.flatnonzero(np.bincount(rank)[rank] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + window, -1)
    return int((edges.cumsum() > 0).sum())


def measure(data: bytes) -> tuple[int, int, int, int, int]:
    """The five statistics of one text, in the order of ``STATISTICS``."""
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    chars = len(data.decode("utf-8", "replace")) - sum(data.count(c) for c in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


def statistics(text: Column) -> Column:
    """Struct of the text's statistics; a null text has no words."""

    @F.arrow_udf(STATISTICS)
    def measured(column: pa.Array) -> pa.Array:
        rows = np.array([measure(t) for t in text_bytes(column)], dtype=np.int64).reshape(-1, 5)
        return pa.StructArray.from_arrays(
            [pa.array(np.ascontiguousarray(rows[:, i])) for i in range(5)],
            names=[x.split()[0] for x in STATISTICS.split(", ")])

    return measured(text)


def base_failed() -> Column:
    """Texts that are too short or repeat too much of themselves."""
    return F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")


def _axes() -> list[Column]:
    """Transformed statistics: near normal for ordinary text, and free of its length."""
    return [F.expr(x) for x in (
        "ln((word_chars + 1.0D) / (n_words + 1.0D))",
        "sqrt(n_symbols / (n_words + 1.0D))",
        "sqrt(n_dup_lines / (n_words + 1.0D))",
        "sqrt(n_repeat_words / (n_words + 1.0D))")]


def _chi2_share(x: float, freedom: int) -> float:
    """Share of a chi-squared variable below ``x``, for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def _chi2_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_share(middle, freedom) < share else (low, middle)
    return low


def _distance() -> Column:
    """Squared Mahalanobis distance to the group's centre (m0.., inverse scatter p00..)."""
    terms = [f"{1 if i == j else 2} * p{i}{j} * ({AXES[i]} - m{i}) * ({AXES[j]} - m{j})"
             for i in range(4) for j in range(i, 4)]
    return F.expr(" + ".join(terms))


_MODEL = [f"m{i}" for i in range(4)] + [f"p{i}{j}" for i in range(4) for j in range(i, 4)]


_SQUARES = [f"w{i}{j}" for i in range(4) for j in range(i, 4)]


def _to_model(everywhere: np.ndarray):
    """Centre and inverse scatter of each group (one short row a group).

    A row has the group's centre, its degrees of freedom and sums of squares
    about the centre, and the same sums over its language; ``everywhere`` has
    those of all groups.
    """
    consistent = CORE_SHARE / _chi2_share(_chi2_quantile(CORE_SHARE, 4), 6)
    upper = np.triu_indices(4)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            blended = everywhere[1:] / max(everywhere[0], 1)
            for level in ("lang_", ""):
                free = rows[f"{level}free"].to_numpy(float)[:, None]
                squares = rows[[level + w for w in _SQUARES]].to_numpy(float)
                blended = (squares + POOLED_TEXTS * blended) / (free + POOLED_TEXTS)
            scatter = np.zeros((len(rows), 4, 4))
            scatter[:, upper[0], upper[1]] = scatter[:, upper[1], upper[0]] = blended
            inverse = np.linalg.inv(consistent * scatter + np.diag(np.square(RESOLUTION)))
            out = pd.DataFrame(np.hstack([rows[_MODEL[:4]].to_numpy(float), inverse[:, upper[0], upper[1]]]), columns=_MODEL)
            out.insert(0, "peers", rows["peers"].to_numpy())
            yield out

    return run


def _start(vectors: DataFrame) -> DataFrame:
    """Medians, and spreads from the median absolute deviations."""
    centre = vectors.groupBy("peers").agg(*(F.percentile_approx(x, 0.5, 10_000).alias(f"m{i}") for i, x in enumerate(AXES)))
    spread = (vectors.join(sized(checkpointed(centre)), "peers").groupBy("peers", *(f"m{i}" for i in range(4)))
              .agg(*(F.percentile_approx(F.abs(F.col(x) - F.col(f"m{i}")), 0.5, 10_000).alias(f"d{i}") for i, x in enumerate(AXES))))
    return spread.select("peers", *(f"m{i}" for i in range(4)), *(
        (1 / (F.pow(1.4826 * F.col(f"d{i}"), 2) + RESOLUTION[i] ** 2) if i == j else F.lit(0.0)).alias(f"p{i}{j}")
        for i in range(4) for j in range(i, 4)))


def fit_peers(vectors: DataFrame) -> DataFrame:
    """One row of centre and inverse scatter per value of ``peers``, each within one ``pool``.

    Each concentration step takes the closest ``CORE_SHARE`` of every group and
    estimates the group anew from them. A step is two aggregations with partial
    sums, so a group of any size costs no task more than its share of rows.
    """
    model = sized(checkpointed(_start(vectors)))
    for _ in range(STEPS):
        near = vectors.join(model, "peers").select("peers", "pool", *AXES, _distance().alias("away"))
        edge = sized(checkpointed(near.groupBy("peers").agg(F.percentile_approx("away", CORE_SHARE, 10_000).alias("edge"))))
        core = near.join(edge, "peers").filter("away <= edge")
        sums = core.groupBy("peers", "pool").agg(
            F.count("*").alias("n"), *(F.sum(x).alias(f"s{i}") for i, x in enumerate(AXES)),
            *(F.sum(F.col(AXES[i]) * F.col(AXES[j])).alias(f"s{i}{j}") for i in range(4) for j in range(i, 4)))
        groups = checkpointed(sums.select(
            "peers", "pool", (F.col("n") - 1).alias("free"), *(F.expr(f"s{i} / n").alias(f"m{i}") for i in range(4)),
            *(F.expr(f"s{i}{j} - s{i} * s{j} / n").alias(f"w{i}{j}") for i in range(4) for j in range(i, 4))))
        langs = checkpointed(groups.groupBy("pool").agg(*(F.sum(c).alias(f"lang_{c}") for c in ("free", *_SQUARES))))
        everywhere = np.array([x or 0 for x in langs.agg(*(F.sum(f"lang_{c}") for c in ("free", *_SQUARES))).first()], float)
        model = sized(checkpointed(groups.join(sized(langs), "pool").mapInPandas(
            _to_model(everywhere), "peers string, " + ", ".join(f"{c} double" for c in _MODEL))))
    return model


def _name(*columns: str) -> Column:
    """One text for the values of the columns, nulls included."""
    return F.to_json(F.struct(*(F.col(c).cast("string").alias(c) for c in columns)))


def peer_models(measured: DataFrame) -> DataFrame:
    """(lang, source) with the centre and inverse scatter that its texts are judged by.

    ``measured`` holds lang, source and the statistics of every text. Null
    languages and sources are groups like any other.
    """
    usable = measured.filter(~base_failed()).select("lang", "source", *(x.alias(n) for x, n in zip(_axes(), AXES)))
    named = sized(checkpointed(usable.select("lang", "source", _name("lang", "source").alias("peers")).distinct()))
    vectors = checkpointed(usable.select(*AXES, _name("lang", "source").alias("peers"), _name("lang").alias("pool")))
    return named.join(fit_peers(vectors), "peers")


def _measured(docs: DataFrame, text_col: str, carried: list[str]) -> DataFrame:
    """Rows of ``row`` (the carried columns), lang, source and the text's statistics."""
    return (docs.select(F.struct(*carried).alias("row"), "lang", "source", statistics(F.col(text_col)).alias("found"))
            .select("row", "lang", "source", "found.*"))


def _with_verdict(measured: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured rows."""
    rules = sized(checkpointed(models.select(
        F.col("lang").alias("peer_lang"), F.col("source").alias("peer_source"), *_MODEL)))
    usual = F.coalesce(_distance() <= _chi2_quantile(1 - 1 / ONE_IN, 4), F.lit(True))
    return (measured.withColumns(dict(zip(AXES, _axes())))
            .join(rules, F.expr("lang <=> peer_lang AND source <=> peer_source"), "left")
            .withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & usual))


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang, source, the statistics, base_failed, kept) for every row of ``docs``.

    Needs columns lang and source; others are ignored. A null or empty text has
    no words and fails the base rules. Copies of a text within one language and
    source get the same verdict, and an empty table gives an empty result.
    """
    measured = checkpointed(_measured(docs, text_col, [id_col]))
    verdict = _with_verdict(measured, peer_models(measured))
    return verdict.select(F.col(f"row.{id_col}").alias("doc_id"), "lang", "source",
                          *(x.split()[0] for x in STATISTICS.split(", ")), "base_failed", "kept")


def kept_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, unchanged.

    The estimates are fitted first, from statistics alone; a second pass over
    the texts applies them row by row, so no text is shuffled and rows need no key.
    """
    models = peer_models(checkpointed(_measured(docs, text_col, ["lang"])))
    return _with_verdict(_measured(docs, text_col, docs.columns), models).filter("kept").select("row.*")
