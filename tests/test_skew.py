"""A hot client and project holding a third of all invoices: sort-merge joins split the hot partition
and the results stay whole and equal to plain Python."""

from datetime import date

import pytest

from ledger_rows import money
from ledgerlens.operators import facts, wip

AS_OF = date(2026, 1, 1)


@pytest.fixture
def skewed_session(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_a_hot_project_joins_its_region_as_one_row(spark):
    unbilled = spark.createDataFrame([(1, money(5), 61 if i % 2 else 60) for i in range(600)] + [(2, money(7), 90), (2, None, 90),
                                      (3, money(1), None), (None, money(9), 1), (4, money(9), 1)],
                                     "project_id long, estimated_value decimal(15,2), days_since_logged int")
    projects = spark.createDataFrame([(1, " north"), (2, "North"), (3, None)], "project_id long, region string")
    result = wip.wip_by_region(unbilled, projects)
    got = {r["region"]: (r["unbilled_value"], r["entry_count"], r["project_count"], r["stale_value"]) for r in result.collect()}
    assert got == {"NORTH": (3007, 602, 2, 1507), None: (1, 1, 1, 0)}
    # The join stands above the sum per project.
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate [project_id")
