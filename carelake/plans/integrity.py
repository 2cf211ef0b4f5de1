"""Key references between the clinical tables: how many rows break them, and which."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.common import distinct, raw
from carelake.session import checkpointed, scratch_dir

# The keys of each table, and the table that each key refers to.
PARENTS = {"SUBJECT_ID": "patients", "HADM_ID": "admissions", "ICUSTAY_ID": "icustays", "ITEMID": "d_items"}
KEYS = {
    "admissions": ["SUBJECT_ID"],
    "diagnoses_icd": ["SUBJECT_ID", "HADM_ID"],
    "icustays": ["SUBJECT_ID", "HADM_ID"],
    "chartevents": ["SUBJECT_ID", "HADM_ID", "ICUSTAY_ID", "ITEMID"],
}

# Faulty keys are sent to every executor up to this many, and joined by a shuffle beyond.
BROADCAST_KEYS = 200_000


def judge_keys(keys: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Add ``fault`` to the rows of ``keys``, which hold ``key``, and SUBJECT_ID if ``parent`` does.

    It is ``missing`` for a null key, ``orphan`` for one that no row of ``parent``
    has, ``conflicting`` for one that ``parent`` only has with other patients, and
    null for a sound one. A parent without SUBJECT_ID has no conflicts.
    """
    known = parent.select(key).distinct().withColumn("_known", F.lit(True))
    judged = keys.join(known, key, "left")
    conflicting = F.lit(False)
    if key != "SUBJECT_ID" and "SUBJECT_ID" in parent.columns:
        same = parent.select(key, "SUBJECT_ID").distinct().withColumn("_same", F.lit(True))
        judged = judged.join(same, [key, "SUBJECT_ID"], "left")
        conflicting = F.col("_same").isNull()
    fault = (F.when(F.col(key).isNull(), "missing").when(F.col("_known").isNull(), "orphan")
             .when(conflicting, "conflicting"))
    return judged.select(*keys.columns, fault.alias("fault"))


def faulty_keys(table: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """The different values of the keys in ``parents`` that break a reference, with ``<key>_fault`` for each key."""
    judged = table.select(*parents).distinct()
    for key, parent in parents.items():
        judged = judge_keys(judged, parent, key).withColumnRenamed("fault", f"{key}_fault")
    return judged.filter(reduce(lambda a, b: a | b, (F.col(f"{key}_fault").isin("orphan", "conflicting") for key in parents)))


def faulty_rows(table: DataFrame, faulty: DataFrame, parents: Iterable[str], identity: Iterable[str]) -> DataFrame:
    """The whole rows of ``table`` whose keys are in ``faulty``, with their faults; copies, equal in ``identity``, once.

    Copies share their keys, so they are removed after the join: sound rows are
    only scanned, unless there are too many faulty keys to broadcast.
    """
    few = faulty.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    marked = faulty.withColumnsRenamed({key: f"_{key}" for key in parents})
    match = reduce(lambda a, b: a & b, (table[key].eqNullSafe(marked[f"_{key}"]) for key in parents))
    return (table.join(F.broadcast(marked) if few else marked, match)
            .drop(*(f"_{key}" for key in parents)).dropDuplicates([*identity]))


def check_references(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """Count the faulty rows of every reference and write them to ``quarantine``, replacing earlier output.

    References are judged on the different keys of a table, which are far fewer
    than its rows. Keys whose parents know the patient are judged together, the
    others apart. The faulty rows stand whole in ``<quarantine>/<table>/<key>``
    with their ``fault``.
    """
    reports = []
    for child, keys in KEYS.items():
        table = raw(spark, folder, child)
        parents = {key: raw(spark, folder, PARENTS[key]) for key in keys}
        total = distinct(spark, folder, child, columns=["ROW_ID", *keys]).agg(
            F.count("*").alias("rows"), *(F.count_if(F.col(key).isNull()).alias(key) for key in keys)).first()
        of_patients = [key for key in keys if "SUBJECT_ID" in parents[key].columns]
        for group in [of_patients, *([key] for key in keys if key not in of_patients)]:
            faulty = checkpointed(faulty_keys(table, {key: parents[key] for key in group}))
            rows = checkpointed(faulty_rows(table, faulty, group, ["ROW_ID", *keys]))
            for key in group:
                fault = F.col(f"{key}_fault")
                conflicts = F.count_if(fault == "conflicting") if key in of_patients else F.lit(None).cast("long")
                reports.append(rows.agg(
                    F.lit(total["rows"]).cast("long").alias("rows_checked"), F.lit(total[key]).cast("long").alias("null_rows"),
                    F.count_if(fault == "orphan").alias("orphan_rows"),
                    F.count_distinct(F.when(fault == "orphan", F.col(key))).alias("orphan_keys"),
                    conflicts.alias("conflicting_rows"),
                ).select(F.lit(child).alias("child_table"), F.lit(key).alias("key_column"),
                         F.lit(PARENTS[key]).alias("parent_table"), "*"))
                (rows.filter(fault.isin("orphan", "conflicting")).select(*table.columns, fault.alias("fault"))
                 .write.mode("overwrite").parquet(f"{quarantine}/{child}/{key}"))
    return reduce(DataFrame.unionByName, reports)


def warehouse_integrity_report(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Check the nine key references between the clinical tables and set the faulty rows aside
    (by default in a new folder under the shared checkpoint folder)."""
    return check_references(spark, folder, quarantine or scratch_dir(spark, "quarantine"))


def _reference_sql(child: str, key: str) -> str:
    parent = PARENTS[key]
    known = f"EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{key})"
    same = f"EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{key} AND p.SUBJECT_ID = c.SUBJECT_ID)"
    conflicts = "NULL" if parent == "d_items" else f"count(*) FILTER (WHERE known AND NOT same)"
    return f"""
SELECT '{child}' AS child_table, '{key}' AS key_column, '{parent}' AS parent_table, count(*) AS rows_checked,
       count(*) FILTER (WHERE {key} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {key} IS NOT NULL AND NOT known) AS orphan_rows,
       count(DISTINCT {key}) FILTER (WHERE NOT known) AS orphan_keys, {conflicts} AS conflicting_rows
FROM (SELECT *, {known} AS known, {'true' if parent == 'd_items' else same} AS same
      FROM (SELECT DISTINCT * FROM {child}) c)"""


WAREHOUSE_INTEGRITY_REPORT_SQL = "\nUNION ALL".join(_reference_sql(child, key) for child, keys in KEYS.items() for key in keys)
