"""The layout of the curated tables: what joins and filters over them need not shuffle or read."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from carelake.operators import vitals
from carelake.plans import icu, warehouse

from tests.oracle import connect, rows


@pytest.fixture()
def no_broadcast(spark):
    """Joins as they are planned for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges_below_join(df) -> int:
    text = plan(df)
    return text[text.index("Join"):].count("Exchange")


@pytest.mark.parametrize("folder_name", ["small", "odd"])
def test_bucketed_tables_join_without_shuffle(spark, request, scratch, no_broadcast, folder_name):
    folder, database = request.getfixturevalue(folder_name), f"curated_{folder_name}"
    warehouse.build_warehouse(spark, folder, scratch, database, buckets=3)
    by_code = warehouse.curated_avg_los_by_icd9(spark, database)
    assert exchanges_below_join(by_code) == 0
    assert rows(by_code.collect()) == rows(connect(folder).execute(warehouse.AVG_LOS_BY_ICD9_SQL).fetchall())
    deaths = warehouse.curated_mortality_by_demographics(spark, database)
    assert exchanges_below_join(deaths) == 1
    assert rows(deaths.collect()) == rows(connect(folder).execute(warehouse.MORTALITY_BY_DEMOGRAPHICS_SQL).fetchall())


def test_chart_table_is_ordered_by_item(spark, small, scratch):
    chart = icu.clean_chartevents(spark, small, scratch, files=12)
    groups = []
    for file in glob.glob(f"{scratch}/parquet/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        item = meta.schema.to_arrow_schema().get_field_index("ITEMID")
        for g in range(meta.num_row_groups):
            stats = meta.row_group(g).column(item).statistics
            groups.append((stats.min, stats.max))
    groups.sort()
    assert all(a[1] <= b[0] for a, b in zip(groups, groups[1:]))
    wanted = [g for g in groups if any(g[0] <= i <= g[1] for i in vitals.MONITORED_ITEMS)]
    assert 0 < len(wanted) < len(groups)
    result = icu.first_day_vitals(spark.read.parquet(f"{small}/icustays.parquet"), chart)
    assert "In(ITEMID" in plan(result)
    assert rows(result.collect()) == rows(icu.icu_first_day_vitals(spark, small).collect())
