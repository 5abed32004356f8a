"""Catalogue statistics: grade, country and brand counts, nutrient summaries and top lists.

Every statistic is a distributed aggregate with map-side combining; top
lists use ranked windows with a literal limit (a partial top-k in each task)
or ordered limits (a top-k merge, never a full sort).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.functions.text import norm_words
from platewise.operators import catalogue as cat
from platewise.operators.profiling import skipped_empty
from platewise.operators.scalars import with_scalar
from platewise.plans.catalogue import raw_products
from platewise.session import materialize

# Short nutrient names used in reports, with their per-100 g column.
NUTRIENT_NAMES = {
    "energy": "energy_100g",
    "fat": "fat_100g",
    "carbohydrates": "carbohydrates_100g",
    "proteins": "proteins_100g",
    "salt": "salt_100g",
}


def graded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with ``grade``: the grade trimmed and lower-cased."""
    return cat.clean_products(raw_products(spark, data_dir)).withColumn("grade", cat.normalized_grade())


def countries(c: str = "countries_en") -> Column:
    """Distinct trimmed non-empty parts of a comma-separated country list."""
    parts = F.transform(F.split(F.col(c), ","), lambda x: F.trim(x))
    return F.array_distinct(F.filter(parts, lambda x: x != ""))


def _share(counts: DataFrame, key: str, total: DataFrame) -> DataFrame:
    return with_scalar(counts, total).select(
        key, F.col("n").cast("bigint").alias("n_rows"), (F.col("n") / F.col("_total")).alias("share")
    )


def nutriscore_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per normalised grade and their share of all clean rows."""
    g = graded(spark, data_dir)
    counts = g.groupBy("grade").agg(F.count(F.lit(1)).alias("n"))
    return _share(counts, "grade", g.agg(F.count(F.lit(1)).alias("_total")))


def nutrient_stats_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grade and nutrient: rows, mean, sample standard deviation, min and max.

    One aggregate per grade computes all five nutrients; the result is
    unpivoted afterwards, so the rows are never multiplied before the shuffle.
    """
    aggs = []
    for short, c in NUTRIENT_NAMES.items():
        aggs += [
            F.count(c).alias(f"{short}__n"),
            F.avg(c).alias(f"{short}__mean"),
            F.stddev_samp(c).alias(f"{short}__sd"),
            F.min(c).alias(f"{short}__min"),
            F.max(c).alias(f"{short}__max"),
        ]
    wide = graded(spark, data_dir).groupBy("grade").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(
            F.lit(short).alias("nutrient"),
            F.col(f"{short}__n").cast("bigint").alias("n_rows"),
            F.col(f"{short}__mean").alias("mean"),
            F.when(F.col(f"{short}__n") > 1, F.col(f"{short}__sd")).alias("stddev"),
            F.col(f"{short}__min").alias("min"),
            F.col(f"{short}__max").alias("max"),
        )
        for short in NUTRIENT_NAMES
    ])).alias("s")
    return wide.select("grade", stacked).select("grade", "s.*")


def nutrient_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Percentiles 1, 25, 50, 75 and 99 of each nutrient in one aggregate pass.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with
    ``accuracy`` 10 000 the rank error is at most 0.01 % of the rows, and
    each returned value occurs in the column.
    """
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    clean = cat.clean_products(raw_products(spark, data_dir))
    wide = clean.agg(*[
        F.percentile_approx(c, probs, accuracy).alias(short) for short, c in NUTRIENT_NAMES.items()
    ])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(short).alias("nutrient"), F.col(short).alias("q")) for short in NUTRIENT_NAMES
    ])).alias("s")
    return wide.select(stacked).select(
        "s.nutrient",
        *[F.col("s.q")[i].alias(name) for i, name in enumerate(["p01", "p25", "p50", "p75", "p99"])],
    )


def country_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows listing each country, and their share of all clean rows."""
    clean = graded(spark, data_dir)
    counts = clean.select(F.explode(countries()).alias("country")).groupBy("country").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _share(counts, "country", clean.agg(F.count(F.lit(1)).alias("_total")))


def approx_distinct_codes_per_country(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct codes per listed country from mergeable HLL sketches."""
    rows = graded(spark, data_dir).filter(F.col("code").isNotNull()).select(
        "code", F.explode(countries()).alias("country")
    )
    return rows.groupBy("country").agg(
        (F.hll_sketch_estimate(F.hll_sketch_agg("code", lg_config_k)) + skipped_empty("code")).cast("double").alias("est_codes")
    )


def grade_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows by (country, grade), per country, and a grand total.

    Country subtotals come from a rollup over the exploded rows; the grand
    total counts each clean row once, however many countries it lists.
    """
    clean = graded(spark, data_dir)
    exploded = clean.select("grade", F.explode(countries()).alias("country"))
    rolled = (
        exploded.rollup("country", "grade")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.grouping_id().alias("_g"))
        .filter(F.col("_g") < 3)
        .select(
            F.when(F.col("_g") == 0, "country_grade").otherwise("country").alias("level"),
            "country",
            F.when(F.col("_g") == 0, F.col("grade")).alias("grade"),
            "n_rows",
        )
    )
    total = clean.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("grade"), "n_rows",
    )
    return rolled.unionByName(total)


def kept_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalogue rows that cleaning keeps, all raw columns, nutrients as read."""
    raw = raw_products(spark, data_dir)
    return cat.filter_nutrient_ranges(cat.cast_nutrients(cat.require_product_fields(raw)))


def brand_product_counts(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` brands with most clean rows, with their mean energy, ranked."""
    rows = kept_raw(spark, data_dir).withColumn("brand", F.trim("brands"))
    counts = (
        rows.filter(F.col("brand").isNotNull() & (F.col("brand") != ""))
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("energy_100g").alias("mean_energy"))
    )
    order = [F.col("n_rows").desc(), F.col("brand").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "brand",
        F.col("n_rows").cast("bigint"),
        "mean_energy",
    )


def top_protein_products_per_grade(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per grade, the ``k`` clean rows richest in protein."""
    w = Window.partitionBy("grade").orderBy(
        F.col("proteins_100g").desc(),
        F.col("energy_100g").asc(),
        F.col("code").asc_nulls_last(),
        F.col("product_name").asc(),
    )
    return (
        graded(spark, data_dir)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("grade", F.col("rank").cast("int"), "code", "product_name", "proteins_100g", "energy_100g")
    )


def heavy_hitter_codes_approx(spark: SparkSession, data_dir: str, s: float = 0.001) -> DataFrame:
    """Codes holding at least a share ``s`` of all catalogue rows, with their estimated row counts.

    One pass with a mergeable frequent-items sketch of fixed size. An estimate
    is off by at most 3.5 / tracked items of all rows; this keeps it below a
    quarter of ``s``, so the threshold between s / 2 and s separates the codes.
    """
    tracked = math.ceil(3.5 / (s / 4))
    sketch = F.expr(f"approx_top_k(code, {math.ceil(2 / s)}, {tracked})")
    found = raw_products(spark, data_dir).agg(F.count(F.lit(1)).alias("total"), sketch.alias("top"))
    return (
        found.select("total", F.explode("top").alias("t"))
        .where(F.col("t.item").isNotNull() & (F.col("t.count") >= F.lit(0.75 * s) * F.col("total")))
        .select(F.col("t.item").alias("code"), F.col("t.count").cast("double").alias("est_rows"))
    )


def near_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of normalised name and brand listed under at least two distinct codes.

    Distinct (name, brand, code) triples are formed first, so repeated rows
    of one code (such as a shared in-store code) collapse before grouping.
    """
    rows = kept_raw(spark, data_dir).filter(F.col("code").isNotNull())
    brand = norm_words("brands")
    keyed = rows.select(
        norm_words("product_name").alias("norm_name"),
        F.when(brand != "", brand).alias("norm_brand"),
        "code",
    ).distinct()
    return (
        keyed.groupBy("norm_name", "norm_brand")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_codes"), F.array_sort(F.collect_list("code")).alias("codes"))
        .filter(F.col("n_codes") >= 2)
    )


def larger_shares(rows: DataFrame, group: str, values: list[str]) -> DataFrame:
    """Per group, value column and distinct value: the share of the group's rows with a larger value.

    Columns: ``group``, ``measure``, ``value``, ``n_rows`` of the group and
    ``share``. Rows are counted per distinct value first. Running sums then
    cover whole units, and the values inside one unit, so no window holds a
    whole group.
    """
    melted = rows.select(group, F.explode(F.array(*[
        F.struct(F.lit(v).alias("measure"), F.col(v).alias("value")) for v in values
    ])).alias("m")).select(group, "m.*")
    counts = melted.groupBy(group, "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts.withColumn("unit", F.floor("value")), "value_counts")
    keys = [group, "measure"]
    units = counts.groupBy(*keys, "unit").agg(F.sum("n").alias("n"))
    above = Window.partitionBy(*keys).orderBy(F.desc("unit")).rowsBetween(Window.unboundedPreceding, -1)
    units = units.select(
        *keys, "unit", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("in_higher_units"),
        F.sum("n").over(Window.partitionBy(*keys)).alias("n_rows"),
    )
    larger = Window.partitionBy(*keys, "unit").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.withColumn("in_unit", F.coalesce(F.sum("n").over(larger), F.lit(0)))
        .join(units, [*keys, "unit"])
        .select(*keys, "value", "n_rows", ((F.col("in_higher_units") + F.col("in_unit")) / F.col("n_rows")).alias("share"))
    )


def category_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean product within its categories: the share of products there with more energy, fat or salt."""
    measures = {"energy_100g": "more_energy", "fat_100g": "more_fat", "salt_100g": "more_salt"}
    rows = kept_raw(spark, data_dir).select(
        "code", "product_name", F.explode(countries("categories_en")).alias("category"), *measures
    )
    shares = materialize(larger_shares(rows, "category", list(measures)), "category_shares")
    for column, name in measures.items():
        kept = ["n_rows"] if column == "energy_100g" else []
        one = shares.where(F.col("measure") == column).select(
            "category", F.col("value").alias(column), F.col("share").alias(name), *kept
        )
        rows = rows.join(one, ["category", column])
    return rows.select("code", "product_name", "category", F.col("n_rows").cast("bigint").alias("n_products"), *measures.values())
