"""Readers for the catalogue, diet, user and change-feed tables.

Tables live under one data folder as ``<name>.parquet``. Raw exports that
arrive as delimited text are read by header with every column as text, so a
schema never binds columns by position and no value is altered on read.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOOD_PRODUCTS = "food_products"
PRODUCT_UPDATES = "product_updates"
DIET_CAPS = "diet_caps"
USER_PROFILES = "user_profiles"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_delimited(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a headed UTF-8 delimited file with every column as nullable text.

    Empty fields and quoted empty fields read as null; a field holding one
    space keeps it; blank lines are skipped; short rows are padded with null
    and surplus fields ignored.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


DAMAGED = "damaged_line"


def read_unquoted(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read a headed export without quoting, as public sources ship it: all columns as text, and ``damaged_line``.

    Only a line feed ends a line; quotes and backslashes are ordinary
    characters, so none can swallow what follows, and one large file is read by
    many tasks. Empty values are null. A line with another number of values than
    the header has its text in ``damaged_line`` and nulls elsewhere; for other
    lines that column is null. In a folder of files, the header is the first line
    of the first file, and further copies of it are left out.
    """
    first = min(spark.read.text(path).inputFiles(), default=None)
    begin = spark.read.text(first, lineSep="\n").first() if first else None
    names = begin.value.removeprefix("\ufeff").rstrip("\r").split(sep) if begin else []
    lines = spark.read.text(path, lineSep="\n")
    if begin:
        lines = lines.where(F.col("value") != begin.value)
    values = lines.select("value", F.split("value", re.escape(sep), -1).alias("values"))
    good = F.size("values") == len(names)
    return values.select(
        *(F.when(good, F.nullif(F.col("values")[i], F.lit(""))).alias(name) for i, name in enumerate(names)),
        F.when(~good, F.col("value")).alias(DAMAGED),
    )


def read_catalogue_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The good lines of a tab-separated catalogue export without quoting, by header, all columns as text."""
    return read_unquoted(spark, path).where(F.col(DAMAGED).isNull()).drop(DAMAGED)


def read_diets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the comma-separated diet table by header, all columns as text."""
    return read_delimited(spark, path, sep=",")


def read_users_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the comma-separated user table by header, all columns as text."""
    return read_delimited(spark, path, sep=",")
