"""Laws of planned, refreshed and summarised weeks, and the command-line publication."""

import numpy as np
from pyspark.sql import functions as F
from table_checks import rows_of

from platewise import publish
from platewise.plans import diets
from platewise.plans.menus import PUBLISHED_SCHEMA
from platewise.sources.sinks import link_table_at, read_csv, write_csv

DIET = "regime string, max_glucides_g int, max_proteines_g int, max_lipides_g int, max_calories int"


def product(code, energy, name="Plat"):
    """A made-up product with the given energy."""
    return (code, name, "France", "a", float(energy), 1.0, 10.0, 5.0, 0.1)


def test_publication_from_files_counts_what_it_stored(spark, small_dir, tmp_path):
    paths = []
    for table, name, sep in (("food_products", "p.tsv", "\t"), ("diet_caps", "d.csv", ","), ("user_profiles", "u.csv", ",")):
        df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        paths.append(str(tmp_path / name))
        write_csv(df.select(*(F.col(c).cast("string") for c in df.columns)), paths[-1], sep)
    first = rows_of(publish.main([*paths, str(tmp_path / "out"), "--own-files"]))
    counts = dict(first)
    assert counts["products_read"] == spark.read.parquet(f"{small_dir}/food_products.parquet").count()
    assert counts["users_read"] >= counts["users_clean"] > 0
    assert counts["menu_rows"] == spark.table(link_table_at(spark, str(tmp_path / "out" / "links"))).count() * 7
    assert rows_of(publish.main([*paths, str(tmp_path / "out"), "--seed", "7", "--own-files"])) == first
