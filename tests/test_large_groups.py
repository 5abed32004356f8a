"""Jobs whose groups may hold much of a table, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from platewise.operators.profiling import duplicate_codes
from platewise.plans.diets import near_top


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_a_shared_code_are_counted_in_many_tasks(spark):
    moment = dt.datetime(2025, 1, 1)
    rows = [("shared", f"name {i % 3}", None, moment + dt.timedelta(microseconds=i % 50)) for i in range(600)]
    rows += [("shared", None, "name 0", moment), ("once", "x", None, moment), (None, "x", None, moment), (None, "x", None, moment)]
    table = spark.createDataFrame(rows, "code string, product_name string, brands string, last_modified_t timestamp")
    found = duplicate_codes(table)
    assert "Join" not in plan_of(found)  # a join by code would bring all rows of the shared one together
    assert [tuple(r) for r in found.collect()] == [("shared", 601, 151, 3, moment, moment + dt.timedelta(microseconds=49))]


def test_few_pairs_are_left_to_rank(spark):
    pairs = spark.range(20_000).select(
        F.when(F.col("id") < 5, "rare").otherwise("common").alias("regime"), F.col("id").cast("string").alias("code"),
        F.lit("x").alias("product_name"), (F.col("id") % 10_000 / 7).alias("density"),
    )
    left = near_top(pairs, 20).groupBy("regime").agg(F.count("*").alias("n"), F.sort_array(F.collect_list("density"), False).alias("d"))
    left = {r.regime: r for r in left.collect()}
    assert left["rare"].n == 5
    assert 20 <= left["common"].n < 100
    assert left["common"].d[:20] == [x / 7 for x in range(9999, 9989, -1) for _ in (1, 2)]
