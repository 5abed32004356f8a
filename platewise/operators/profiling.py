"""Profiling of raw and cleaned tables.

Profiles are computed as distributed aggregates: counts, null and empty
counts, exact distinct counts through an unpivot and a two-level group-by,
approximate distinct counts with mergeable HLL sketches, and duplicate
reports. Nothing is collected to the driver except the schema, which is
metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from platewise.functions.parsing import is_blank, is_empty_or_space


def shape(df: DataFrame, stage: str) -> DataFrame:
    """One row: the stage label, its row count and its column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(stage).alias("stage"),
        F.col("n_rows").cast("bigint"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
    )


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column position (from 1), name, lower-case SQL type and nullability."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString().lower(), True if f.nullable else False)
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def _as_text(df: DataFrame, name: str):
    field = df.schema[name]
    return F.col(name) if isinstance(field.dataType, StringType) else F.col(name).cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column, in file order: rows, nulls, empty or blank texts, exact distinct values.

    Each row is unpivoted into (column, value) pairs; a first aggregation on
    (column, value) removes repeats with map-side combining, so a value that
    fills a third of a column never lands whole in one task; a second
    aggregation per column adds the pieces up.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("pos"),
                    F.lit(f.name).alias("column_name"),
                    _as_text(df, f.name).alias("value"),
                    (is_empty_or_space(f.name) if f.name in text_cols else F.lit(False)).alias("empty"),
                )
                for i, f in enumerate(df.schema.fields)
            ]
        )
    )
    per_value = (
        df.select(pairs.alias("p"))
        .select("p.*")
        .groupBy("pos", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.max("empty").alias("empty"))
    )
    # From the list of columns, so that an empty table has its rows too.
    listed = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(df.schema.fields)], "pos int, column_name string")
    counts = (
        per_value.groupBy("pos")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
            F.sum(F.when(F.col("empty"), F.col("n")).otherwise(0)).alias("n_empty"),
            F.count("value").alias("n_distinct"),
        )
    )
    return (
        listed.join(counts, "pos", "left").fillna(0)
        .orderBy("pos")
        .select(
            "column_name",
            F.col("n_rows").cast("bigint"),
            F.col("n_null").cast("bigint"),
            F.col("n_empty").cast("bigint"),
            F.col("n_distinct").cast("bigint"),
            F.try_divide("n_null", "n_rows").alias("null_share"),
        )
    )


def skipped_empty(c: str | Column) -> Column:
    """1 when an empty text occurs, which sketches leave out, else 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.max((c == F.lit("")).cast("int")), F.lit(0))


def approx_distinct_per_column(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column from one sketch pass.

    HLL sketches merge order-insensitively, so the estimate does not depend
    on partitioning; with ``lg_config_k`` 14 the relative error is about 1%.
    Timestamps are sketched as their microsecond value.
    """
    aggs = []
    for i, f in enumerate(df.schema.fields):
        t = f.dataType.simpleString()
        if t in ("string", "int", "bigint", "binary"):
            v = F.col(f.name)
        elif t.startswith("timestamp"):
            v = F.unix_micros(F.col(f.name))
        else:
            v = F.col(f.name).cast("string")
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_config_k))
        aggs.append((estimate + (skipped_empty(v) if t == "string" else F.lit(0))).alias(f"c{i}"))
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"),
                         F.col(f"c{i}").cast("double").alias("approx_distinct"))
                for i, f in enumerate(df.schema.fields)
            ]
        )
    )
    return wide.select(stacked.alias("s")).select("s.*").orderBy("pos").drop("pos")


def completeness_histogram(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per number of filled (not null, not blank) columns, with their share."""
    filled = sum((F.when(is_blank(c), 0).otherwise(1) for c in columns), F.lit(0))
    counts = df.select(filled.cast("int").alias("n_filled")).groupBy("n_filled").count()
    total = Window.partitionBy()
    return counts.select(
        "n_filled",
        F.col("count").cast("bigint").alias("n_rows"),
        (F.col("count") / F.sum("count").over(total)).alias("share"),
    )


def duplicate_codes(df: DataFrame, code: str = "code", name: str = "product_name",
                    modified: str = "last_modified_t") -> DataFrame:
    """Codes on several rows: row count, distinct whole rows, names, edit span.

    Rows are first counted by code, name and a SHA-256 digest of the whole row, and
    then by code, both combined before the shuffle. So a shared code that covers much
    of the table is split over many tasks, and no task holds whole rows.
    """
    exact = {"timestamp": F.unix_micros, "timestamp_ntz": lambda c: F.col(c).cast("string")}  # JSON keeps only milliseconds
    values = [exact.get(f.dataType.typeName(), F.col)(f.name).alias(f.name) for f in df.schema]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*values)), 256)).alias("_row")
    rows = df.filter(F.col(code).isNotNull()).groupBy(F.col(code).alias("code"), F.col(name).alias("_name"), digest).agg(
        F.count(F.lit(1)).alias("_n"), F.min(modified).alias("_first"), F.max(modified).alias("_last")
    )
    return rows.groupBy("code").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
        F.count_distinct("_name").cast("bigint").alias("n_names"),
        F.min("_first").alias("first_modified"),
        F.max("_last").alias("last_modified"),
    ).filter(F.col("n_rows") > 1)


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Whole rows occurring at least twice, with their number of copies."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def preview(df: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a total ascending order, nulls first, numbered from 1."""
    keys = [F.col(c).asc_nulls_first() for c in order]
    top = df.orderBy(*keys).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*keys)).cast("int").alias("row_num"), *df.columns)
