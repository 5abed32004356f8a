"""Writers for menus, quarantines, histories and the user-menu link table.

CSV output keeps spaces, doubles quotes inside quoted fields, and writes null
as ``\\N`` and empty text as a quoted empty field. Line breaks and backslashes in
text are written as ``\\n``, ``\\r`` and ``\\\\``, so that a record is always one line
and many tasks can read one file. :func:`read_csv` gives the written values. The link table is a catalog table over Parquet at an explicit
location, created when absent and appended to with only links not yet stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from platewise.session import discard, materialize, shuffles_removed

_FAITHFUL = {
    "header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "escape": '"', "nullValue": "\\N", "lineSep": "\n",
}


def _escaped(text: Column) -> Column:
    for sign, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(sign), F.lit(written))
    return text


def _unescaped(text: Column) -> Column:
    # Between two written backslashes, any backslash left begins a line break.
    parts = F.transform(F.split(text, r"\\\\"), lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.when(F.contains(text, F.lit("\\")), F.array_join(parts, "\\")).otherwise(text)


def _on_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    texts = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    return df.withColumns({name: change(F.col(f"`{name}`")) for name in texts})


def write_csv(df: DataFrame, path: str, sep: str = ",", compression: str = "none") -> None:
    """Replace the folder at ``path`` with ``df`` as headed CSV, packed if asked."""
    df = _on_text(df, _escaped)
    with shuffles_removed(df.sparkSession):
        df.write.mode("overwrite").options(**_FAITHFUL, sep=sep, compression=compression).csv(path)


def write_export(df: DataFrame, path: str, sep: str = ",") -> None:
    """Replace the folder at ``path`` with ``df`` as a plain headed export, in which nulls are empty fields."""
    df.write.mode("overwrite").options(
        header=True, sep=sep, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",") -> DataFrame:
    """Read headed files written by :func:`write_csv` with a declared schema, or with every column as text.

    """
    reader = spark.read.options(**_FAITHFUL, sep=sep, enforceSchema=False)
    return _on_text((reader.schema(schema) if schema else reader).csv(path), _unescaped)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with ``df`` as Parquet."""
    with shuffles_removed(df.sparkSession):
        df.write.mode("overwrite").parquet(path)


LINK_TABLE = "table_lien_utilisateur_menu"
LINK_COLUMNS = ("utilisateur_id", "menu_id", "jour")


def link_table_at(spark: SparkSession, location: str) -> str:
    """Name of the link table for one output location, in a database of its own, so that outputs never mix."""
    database = f"menus_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return f"{database}.{LINK_TABLE}"


def create_link_table(spark: SparkSession, location: str, name: str = LINK_TABLE) -> DataFrame:
    """Create the user-menu link table at ``location`` unless it exists; return it.

    The table is external: its rows live at ``location``. An existing table is
    never dropped; one of the same name that lies elsewhere is an error.
    """
    if spark.catalog.tableExists(name):
        current = [
            r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
            if r.col_name == "Location"
        ]
        if current and current[0].rstrip("/").removeprefix("file:") != location.rstrip("/").removeprefix("file:"):
            raise ValueError(f"table {name} lies at {current[0]}, not at {location}; choose another name or location")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} "
        "(utilisateur_id BIGINT, menu_id BIGINT, jour INT) "
        f"USING parquet LOCATION '{location}'"
    )
    return spark.table(name)


def insert_links(spark: SparkSession, links: DataFrame, name: str = LINK_TABLE) -> int:
    """Append the links of ``links`` not yet stored in table ``name``.

    Links are made distinct; the anti join on (utilisateur_id, jour) against the
    stored rows makes a rerun add nothing. Both work on links dealt by that key, so
    these are shuffled once. The new rows are materialised
    before the append so the insert never reads the files it writes.
    Returns the number of rows added.
    """
    stored = spark.table(name).select("utilisateur_id", "jour")
    fresh = materialize(
        links.select(*LINK_COLUMNS)
        .repartition("utilisateur_id", "jour")
        .distinct()
        .join(stored, ["utilisateur_id", "jour"], "left_anti")
        .select(
            F.col("utilisateur_id").cast("bigint"),
            F.col("menu_id").cast("bigint"),
            F.col("jour").cast("int"),
        ),
        "new_links",
    )
    n = fresh.count()
    if n:
        fresh.write.insertInto(name)
    discard(fresh)
    return n
