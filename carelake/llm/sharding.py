"""Placing documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
length is prime. The shards take turns, each claiming its next free slot, until
the table is full. All shards hold equally many slots (to within one), and
adding or removing a shard moves few documents besides its own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARDS = 64
SLOTS = 65_537


def _preference(shard: str, slots: int) -> tuple[int, int]:
    """Offset and step of a shard's walk over the slots; any step visits all of a prime number."""
    digest = hashlib.sha256(shard.encode()).digest()
    return int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1


def claim_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Index of the shard that holds each slot.

    The table's length is a parameter, so this does the same work for any input.
    """
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names and a slot each")
    table = [-1] * slots
    walks = [_preference(s, slots) for s in shards]
    at = [offset for offset, _ in walks]
    left = slots
    while True:
        for shard, (_, step) in enumerate(walks):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step) % slots
            table[at[shard]] = shard
            left -= 1
            if not left:
                return table


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """(slot, shard) rows of the filled table."""
    owners = F.split(F.lit(" ".join(map(str, claim_slots(shards, slots)))), " ")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "shard")).select(
        "slot", F.col("shard").cast("int").alias("shard"))


def shard_names(count: int = SHARDS) -> list[str]:
    return [f"shard-{i:05d}" for i in range(count)]


def placed(docs: DataFrame, shards: list[str] | None = None, slots: int = SLOTS, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with an int column ``shard``, the index of its shard in ``shards``.

    The place depends on the id alone: copies of an id share a shard, and all
    rows without an id go to one. A column named shard is replaced. The table
    has one short row per slot, whatever the number of documents, so it is
    broadcast and each row finds its shard by one hash lookup, without a shuffle.
    """
    table = lookup_table(docs.sparkSession, shards or shard_names(), slots)
    kept = [F.col(f"row.{c}").alias(c) for c in docs.columns if c != "shard"]
    return (docs.select(F.struct("*").alias("row"), F.pmod(F.xxhash64(id_col), F.lit(slots)).cast("int").alias("slot"))
            .join(F.broadcast(table), "slot").select(*kept, "shard"))
