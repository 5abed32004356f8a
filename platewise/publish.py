"""Publishes weekly menus from exported files.

    spark-submit platewise/publish.py products.tsv diets.csv users.csv /data/out --seed 42

The inputs are headed files, or folders of such files, with names that end in
``.tsv`` (tab-separated, without quoting), ``.parquet`` or anything else
(comma-separated). Files that this library wrote are read with ``--own-files``.
Prints how many rows were read, kept and stored.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from platewise.operators.menus import SEED
from platewise.plans.planning import run_publication


def main(arguments: Sequence[str] | None = None) -> DataFrame:
    """Runs the publication that the command-line ``arguments`` describe and returns its row counts."""
    parser = argparse.ArgumentParser(description="Publish weekly menus from exported files.")
    parser.add_argument("products", help="catalogue export")
    parser.add_argument("diets", help="diet table")
    parser.add_argument("users", help="user table")
    parser.add_argument("output", help="folder for the menus, links and users without a menu")
    parser.add_argument("--seed", type=int, default=SEED, help="another seed draws other menus")
    parser.add_argument("--own-files", action="store_true", help="the inputs were written by this library, with quotes and escaped line breaks")
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("publish menus").getOrCreate()
    return run_publication(spark, options.products, options.diets, options.users, options.output, options.seed, options.own_files)


if __name__ == "__main__":
    for row in main().collect():
        print(f"{row.measure}\t{row.n_rows}")
