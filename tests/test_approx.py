"""Approximate jobs against exact answers computed in DuckDB, within their stated error bounds."""

import numpy as np
from pyspark.sql import functions as F

from platewise.operators import catalogue as cat
from platewise.plans import catalogue, menus, reference_sql


def _clean_sql() -> str:
    body = reference_sql("clean_catalogue").split("\n", 2)[2]
    return f"WITH clean_rows AS (\n{body}\n)\n"


def _rank_ok(values: np.ndarray, v: float, p: float, slack: float) -> bool:
    ordered = np.sort(values)
    lo = np.searchsorted(ordered, v, side="left")
    hi = np.searchsorted(ordered, v, side="right")
    target = p * len(values)
    return v in set(ordered) and lo - slack <= target <= hi + slack


def test_raw_column_distinct_within_five_percent(spark, odd_dir):
    exact = {r.column_name: r.n_distinct for r in catalogue.raw_column_profile(spark, odd_dir).collect()}
    got = catalogue.raw_column_distinct_approx(spark, odd_dir).collect()
    assert [r.column_name for r in got] == list(exact)
    for r in got:
        n = exact[r.column_name]
        assert abs(r.approx_distinct - n) <= 0.05 * n, (r.column_name, r.approx_distinct, n)


def _sorted_rows(df):
    return sorted(tuple("" if v is None else v for v in r) for r in df.collect())


def test_stratified_sample_bounds_and_partitioning(spark, mid_dir):
    m = 300
    counts = {r.grade: r.c for r in catalogue.clean_products(spark, mid_dir)
              .groupBy(cat.normalized_grade().alias("grade")).agg(F.count(F.lit(1)).alias("c")).collect()}
    sample = menus.stratified_grade_sample(spark, mid_dir, m=m)
    kept = {r.grade: r.n for r in sample.groupBy("grade").agg(F.count(F.lit(1)).alias("n")).collect()}
    for grade, c in counts.items():
        n = kept.get(grade, 0)
        if c <= m:
            assert n == c
        assert abs(n - min(c, m)) <= 4 * m ** 0.5 + 1, (grade, n, c)
    before = _sorted_rows(sample)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        after = _sorted_rows(menus.stratified_grade_sample(spark, mid_dir, m=m))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert before == after
    assert _sorted_rows(menus.stratified_grade_sample(spark, mid_dir, m=m, seed=7)) != before


def test_multi_week_menus_laws(spark, small_dir):
    weeks = 2
    plan = menus.multi_week_menus(spark, small_dir, weeks=weeks).toPandas()
    one = menus.multi_week_menus(spark, small_dir, weeks=1).toPandas()
    week = menus.personalized_menu(spark, small_dir).toPandas()
    key = ["utilisateur_id", "jour", "slot"]
    assert (one.sort_values(key)[key + ["code", "product_name"]].to_numpy().tolist()
            == week.sort_values(key)[key + ["code", "product_name"]].to_numpy().tolist())
    assert set(plan.jour) == set(range(1, 7 * weeks + 1))
    assert (plan.menu_id == plan.utilisateur_id * 7 * weeks + plan.jour - 1).all()
    sizes = plan.groupby(["utilisateur_id", "jour"]).size()
    per_user = sizes.groupby(level=0).agg(["min", "max"])
    assert (per_user["min"] == per_user["max"]).all() and (sizes <= 7).all()
    assert set(plan.utilisateur_id) == set(week.utilisateur_id)
    first = plan[plan.jour <= 7].sort_values(key)
    second = plan[plan.jour > 7].assign(jour=lambda d: d.jour - 7).sort_values(key)
    assert first.code.tolist() != second.code.tolist()
