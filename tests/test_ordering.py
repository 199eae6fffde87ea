"""Tests that the distributed ordering operators match plain window functions on skewed data.

One hot key holds half the rows.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hourbook.operators import ordering
from tests.support import assert_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(params=[0, 3, 2_000], ids=["empty", "fewer-than-slices", "many"])
def rows(spark, request):
    return spark.range(request.param).select(
        F.xxhash64("id").alias("id"),
        F.when(F.col("id") % 2 == 0, 20).otherwise(F.col("id") % 41).alias("key"),
        (F.hash("id") % 1_000 / 100).cast("decimal(12,2)").alias("amount"),
    )


def test_number_rows(rows):
    order_by = [F.desc("key"), "id"]
    expected = rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    result = ordering.number_rows(rows, order_by)
    assert_rows(result, expected.collect())
    assert "Exchange" not in get_physical_plan(result)


def test_running_totals(rows):
    window = Window.orderBy("key", "id")
    expected = rows.select("*", F.count("*").over(window), F.sum("amount").over(window))
    result = ordering.running_totals(
        rows, ["key", "id"], place=F.lit(1), held=F.col("amount")
    )
    assert_rows(result, expected.collect())
    assert "SinglePartition" not in get_physical_plan(result)


def test_running_total_within(rows):
    expected = rows.select(
        "*", F.sum("amount").over(Window.partitionBy("key").orderBy("id"))
    )
    result = ordering.running_total_within(rows, ["key"], ["id"], "amount", "held")
    assert_rows(result, expected.collect())


def test_with_previous(rows):
    expected = rows.select(
        "*", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    result = ordering.with_previous(rows, ["key"], ["id"], ["id"])
    assert_rows(result.select(*rows.columns, "previous.id"), expected.collect())
