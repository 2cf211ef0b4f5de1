"""Mixing sources to target weights by Sainte-Laguë apportionment.

A mix is as long as its input. Its words are dealt in blocks of equal length:
in every shard each block goes to the source with the highest quotient
votes / (2 * seats + 1), which fixes how many blocks a source gives. A source
then gives that many blocks from its documents in a seeded order, going round
again when it must repeat itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carelake.llm.common import checkpointed, n_words

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 64
# A source is spread over as many shards as it fills with this many words.
SHARD_WORDS = 20_000_000
SEED = 7


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) for each source of ``sizes`` (source, size).

    Sources in code-point order, null last, take the weights in turn and again.
    A target is at most ``max_repeats`` times its source; what that leaves over
    goes to the other sources by weight. Sources fill up in the order of
    cap / weight, so one running sum over the sources finds who is capped.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
               .withColumn("cap", F.col("source_size") * float(max_repeats)))
    filling = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(W.unboundedPreceding, -1)
    after = filling.rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = sources.withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return (level.withColumn("level", F.max(fits).over(everything))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def block_quotas(cells: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add ``blocks``, each cell's Sainte-Laguë seats among the cells of its shard.

    ``cells`` has shard, source and votes (words wanted); a shard has as many
    seats as its votes fill blocks. All but a few seats a source are certain:
    rounding with a divisor slightly too high gives a lower bound, one slightly
    too low an upper bound, and only the seats between them compete.
    """
    shard = W.partitionBy("shard")
    bounds = (cells.withColumn("seats", F.round(F.sum("votes").over(shard) / block_words))
              .withColumn("half", F.count("*").over(shard) / 2.0)
              .withColumn("share", F.col("votes") / F.greatest(F.sum("votes").over(shard), F.lit(1.0)))
              .withColumn("low", F.greatest(F.floor(F.col("share") * (F.col("seats") - F.col("half")) + 0.5), F.lit(0)))
              .withColumn("high", F.greatest(F.floor(F.col("share") * (F.col("seats") + F.col("half")) + 0.5), F.col("low"))))
    open_seats = F.when(F.col("high") > F.col("low"), F.sequence(F.col("low") + 1, F.col("high")))
    claims = (bounds.withColumn("seat", F.explode(open_seats))
              .withColumn("quotient", F.col("votes") / (2 * F.col("seat") - 1)))
    rank = F.row_number().over(shard.orderBy(F.desc("quotient"), F.col("source").asc_nulls_last(), "seat"))
    certain = bounds.groupBy(F.col("shard").alias("in_shard")).agg(F.sum("low").alias("certain"))
    won = (claims.withColumn("rank", rank).join(certain, F.col("shard") == F.col("in_shard"))
           .filter("rank <= seats - certain")
           .groupBy(F.col("shard").alias("won_shard"), F.col("source").alias("won_source")).agg(F.count("*").alias("won")))
    return (bounds.join(won, F.expr("shard = won_shard AND source <=> won_source"), "left")
            .select(*cells.columns, (F.col("low") + F.coalesce("won", F.lit(0))).alias("blocks")))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
          block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = SEED, keep: Sequence[str] = ()) -> DataFrame:
    """(doc_id, source, size, source_size, target, shard, taken, ``keep``) for every row of ``docs``.

    ``size`` is the number of words (0 for a null text) and ``taken`` how many
    of them the mix takes, repeats counted, never over ``max_repeats`` times the
    size; the last document a source gives may be cut. A null source is a source
    of its own. Rows that repeat an id follow each other in the seeded order, by
    size and the columns ``keep``; rows without an id are ordered by their text.
    The same input gives the same mix. Documents are dealt over shards, so
    a source that holds most of the corpus is never ordered in one task.
    """
    named: Column = F.xxhash64(F.lit(seed), F.col("doc_id"))
    turn = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), F.col("text"))).otherwise(named)
    sizes = checkpointed(docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), turn.alias("turn"), *keep))
    targets = checkpointed(source_targets(sizes, weights, max_repeats).withColumn(
        "spread", F.ceil((F.col("source_size") + 1) / shard_words)))
    shards = F.max("spread").over(W.partitionBy(F.lit(0)))
    targets = targets.withColumn("shards", shards).withColumnRenamed("source", "from_source")
    # pmod first: the sum of two hashes could pass the largest long
    place = F.pmod(F.pmod(F.xxhash64("from_source"), F.col("shards")) + F.pmod("turn", F.col("spread")), F.col("shards"))
    dealt = sizes.join(targets, F.expr("source <=> from_source")).withColumn("shard", place)
    cells = dealt.groupBy("shard", "source").agg(
        F.sum("size").alias("cell_size"),
        (F.sum("size") * F.first("target") / F.greatest(F.first("source_size"), F.lit(1))).alias("votes"))
    wanted = block_quotas(cells, block_words).select(
        F.col("shard").alias("cell_shard"), F.col("source").alias("cell_source"), "cell_size",
        F.least(F.col("blocks") * block_words, F.col("cell_size") * max_repeats).alias("wanted"))
    before = (W.partitionBy("shard", "source").orderBy("turn", "doc_id", "size", *keep)
              .rowsBetween(W.unboundedPreceding, -1))
    passes = F.expr("IF(cell_size > 0, wanted DIV cell_size, 0)")
    rest = F.expr("IF(cell_size > 0, wanted % cell_size, 0)")
    part = F.least(F.greatest(rest - F.coalesce(F.sum("size").over(before), F.lit(0)), F.lit(0)), F.col("size"))
    return (dealt.join(wanted, F.expr("shard = cell_shard AND source <=> cell_source"))
            .withColumn("taken", (passes * F.col("size") + part).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "shard", "taken", *keep))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as the mix takes it.

    A document is written once per whole time it is taken; one that is cut
    counts when at least half of it is taken. Rows without words are left out.
    """
    # two hashes of all columns stand for a row, so rows need no id of their own
    marks = [F.xxhash64(F.lit(seed), *docs.columns).alias(f"mix_mark{seed}") for seed in (1, 2)]
    names = ["mix_mark1", "mix_mark2"]
    taken = F.round(F.col("taken") / F.col("size")).cast("int")
    copies = checkpointed(
        mixed(docs.select("doc_id", "source", "text", *marks), keep=names, **options).filter("size > 0")
        .groupBy(*names).agg(F.sum(taken).cast("int").alias("mix_copies"), F.count("*").alias("mix_rows")).filter("mix_copies > 0"))
    marked = docs.select(F.struct(*docs.columns).alias("row"), *marks)
    found = marked.join(copies.filter("mix_rows = 1"), names)
    repeated = copies.filter("mix_rows > 1")
    if not repeated.isEmpty():  # rows that are equal throughout: one of them stands for all
        found = found.unionByName(marked.join(repeated, names).dropDuplicates(names))
    return found.select("row", F.explode(F.sequence(F.lit(1), "mix_copies"))).select("row.*")
