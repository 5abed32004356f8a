"""Catalogue jobs: cleaning, quarantine, profiles and duplicate reports.

Each job takes a session and the folder holding the tables and returns a
DataFrame. Jobs that store results write under the shared working folder
(see :mod:`platewise.session`) unless the caller passes an output path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.functions.parsing import is_missing, read_number
from platewise.operators import catalogue as cat
from platewise.operators import profiling as prof
from platewise.session import work_path
from platewise.sources.sinks import read_csv, write_csv, write_parquet
from platewise.sources.tables import DAMAGED, FOOD_PRODUCTS, read_table, read_unquoted

# Text columns of the export that carry product information (all but the
# always-empty packaging column), used by the completeness histogram.
INFORMATION_COLUMNS = [
    "code", "product_name", "brands", "categories_en", "countries_en", "ingredients_text",
    "nutriscore_grade", "energy_100g", "fat_100g", "carbohydrates_100g", "sugars_100g",
    "proteins_100g", "salt_100g",
]


def raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FOOD_PRODUCTS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean product rows of the catalogue in the data folder (lazy)."""
    return cat.clean_products(raw_products(spark, data_dir))


def profile_stages(raw: DataFrame) -> DataFrame:
    """Row and column counts at each cleaning stage from a single scan.

    Stages: ``raw`` (as read), ``projected`` (nine columns), ``complete``
    (no missing field but the code) and ``clean`` (nutrients readable and
    within range).
    """
    complete = None
    for c in cat.REQUIRED_TEXT + cat.NUTRIENTS:
        t = ~is_missing(c)
        complete = t if complete is None else complete & t
    clean = complete
    for c in cat.NUTRIENTS:
        lo, hi = cat.NUTRIENT_BOUNDS[c]
        clean = clean & F.coalesce(read_number(c).between(F.lit(lo), F.lit(hi)), F.lit(False))
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(complete).alias("complete"),
        F.count_if(clean).alias("clean"),
    )
    n_raw = len(raw.columns)
    n_kept = len(cat.CLEAN_COLUMNS)
    def stage(i, name, n_rows, n_columns):
        return F.struct(F.lit(i).alias("i"), F.lit(name).alias("stage"),
                        F.col(n_rows).alias("n_rows"), F.lit(n_columns).alias("n_columns"))

    stages = F.array(
        stage(0, "raw", "raw", n_raw),
        stage(1, "projected", "raw", n_kept),
        stage(2, "complete", "complete", n_kept),
        stage(3, "clean", "clean", n_kept),
    )
    return (
        counts.select(F.explode(stages).alias("s"))
        .select("s.*")
        .orderBy("i")
        .select("stage", F.col("n_rows").cast("bigint"), F.col("n_columns").cast("int"))
    )


def publish_clean_catalogue(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Clean the catalogue, store it with its stage profile and return the stored table.

    Writes ``products`` (Parquet) and ``profile`` (Parquet) under ``output_dir``.
    The profile runs as one aggregate over the raw scan, the clean table as
    one narrow write.
    """
    raw = raw_products(spark, data_dir)
    write_parquet(profile_stages(raw), os.path.join(output_dir, "profile"))
    write_parquet(cat.clean_products(raw), os.path.join(output_dir, "products"))
    return spark.read.parquet(os.path.join(output_dir, "products"))


def clean_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean product table, stored under the working folder and read back."""
    return publish_clean_catalogue(spark, data_dir, work_path(spark, "clean_catalogue"))


def catalogue_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the catalogue at each cleaning stage."""
    return profile_stages(raw_products(spark, data_dir))


def catalogue_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw catalogue's columns: position, name, SQL type, nullability."""
    return prof.schema_table(spark, raw_products(spark, data_dir))


def stage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First twenty clean rows in ascending order of all nine columns, nulls first."""
    return prof.preview(clean_products(spark, data_dir), cat.CLEAN_COLUMNS, 20)


def product_rejects_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rows cleaning drops, with the first rule broken; stored apart from the clean table."""
    output_dir = output_dir or work_path(spark, "product_rejects")
    write_parquet(cat.quarantine_products(raw_products(spark, data_dir)), output_dir)
    return spark.read.parquet(output_dir)


def product_reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cleaning outcome (``kept`` or a reject reason) and their share."""
    counts = cat.cleaning_outcome(raw_products(spark, data_dir)).groupBy("outcome").count()
    return counts.select(
        "outcome",
        F.col("count").cast("bigint").alias("n_rows"),
        (F.col("count") / F.sum("count").over(Window.partitionBy())).alias("share"),
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blank texts and exact distinct values of every raw column."""
    return prof.column_profile(raw_products(spark, data_dir))


def raw_column_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of every raw column from mergeable sketches."""
    return prof.approx_distinct_per_column(raw_products(spark, data_dir))


def catalogue_completeness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per number of filled information fields, with their share."""
    return prof.completeness_histogram(raw_products(spark, data_dir), INFORMATION_COLUMNS)


def duplicate_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes on several catalogue rows, with distinct rows, names and edit span."""
    return prof.duplicate_codes(raw_products(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows exported more than once, identical in every column."""
    return prof.exact_duplicates(raw_products(spark, data_dir))


def energy_unit_suspects(spark: SparkSession, data_dir: str, factor: float = 3.0,
                         min_kcal: float = 10.0) -> DataFrame:
    """Rows whose stated energy is at least ``factor`` times the energy of their macronutrients.

    Energy from macronutrients uses 9 kcal per gram of fat and 4 per gram of
    carbohydrate or protein; a stated value three times higher suggests kJ.
    """
    raw = raw_products(spark, data_dir)
    e, fat, carb, prot = (read_number(c) for c in ("energy_100g", "fat_100g", "carbohydrates_100g", "proteins_100g"))
    computed = cat.macronutrient_energy(fat, carb, prot)
    return (
        raw.select("code", "product_name", e.alias("energy_100g"), computed.alias("computed_kcal"))
        .filter(F.col("energy_100g").isNotNull() & F.col("computed_kcal").isNotNull())
        .filter(cat.overstated_energy(F.col("energy_100g"), F.col("computed_kcal"), factor, min_kcal))
        .withColumn("ratio", F.col("energy_100g") / F.col("computed_kcal"))
    )


def energy_unit_repair(spark: SparkSession, data_dir: str, energy_column: str = "energy_100g", unit: str = "kcal",
                       energy_bounds: tuple[float, float] = cat.NUTRIENT_BOUNDS["energy_100g"],
                       output_dir: str | None = None) -> DataFrame:
    """Clean products with kilojoule entries converted instead of dropped or misread; stored and read back."""
    output_dir = output_dir or work_path(spark, "energy_unit_repair")
    write_parquet(cat.repair_energy(raw_products(spark, data_dir), energy_column, unit, energy_bounds), output_dir)
    return spark.read.parquet(output_dir)


# Single steps of the cleaning chain, each runnable over the catalogue.

def project_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine kept columns of every catalogue row."""
    return cat.project_products(raw_products(spark, data_dir))


def require_product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected rows with no missing field other than the code."""
    return cat.require_product_fields(cat.project_products(raw_products(spark, data_dir)))


def cast_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected rows with the five nutrients read as doubles (null when unreadable)."""
    return cat.cast_nutrients(cat.project_products(raw_products(spark, data_dir)))


def filter_nutrient_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed projected rows whose five nutrients lie within range."""
    return cat.filter_nutrient_ranges(cat.cast_nutrients(cat.project_products(raw_products(spark, data_dir))))


def profile_raw_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the raw catalogue."""
    return prof.shape(raw_products(spark, data_dir), "raw")


def profile_clean_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count before and after cleaning."""
    raw = raw_products(spark, data_dir)
    return prof.shape(raw, "raw").unionByName(prof.shape(cat.clean_products(raw), "clean"))


def scan_products_tsv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the catalogue as a tab-separated export and read it back by header as text.

    Every column returns as text, with timestamps in their written form; null,
    empty text, quotes and line breaks stay as they are.
    """
    folder = folder or work_path(spark, "catalogue_tsv")
    raw = raw_products(spark, data_dir)
    as_text = raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])
    write_csv(as_text, folder, sep="\t")
    return read_csv(spark, folder, sep="\t")


def take_in_export(spark: SparkSession, path: str, output_dir: str | None = None) -> DataFrame:
    """Store the clean products of a public catalogue export, and its damaged lines in a table of their own.

    The export is tab-separated text without quoting. ``products`` and
    ``damaged_lines`` under ``output_dir`` are replaced; nothing else stays
    behind. Returns both: clean rows with ``damaged`` false, damaged lines with
    their text in ``line``.
    """
    output_dir = output_dir or work_path(spark, "export_intake")
    read = read_unquoted(spark, path)
    products, damaged = os.path.join(output_dir, "products"), os.path.join(output_dir, "damaged_lines")
    write_parquet(read.where(F.col(DAMAGED).isNotNull()).select(F.col(DAMAGED).alias("line")), damaged)
    write_parquet(cat.clean_products(read.where(F.col(DAMAGED).isNull())), products)
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in spark.read.parquet(products).schema]
    return spark.read.parquet(products).select(F.lit(False).alias("damaged"), F.lit(None).cast("string").alias("line"), "*").unionAll(
        spark.read.parquet(damaged).select(F.lit(True), "line", *nothing)
    )
