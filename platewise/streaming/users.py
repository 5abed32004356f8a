"""Structured Streaming job that plans menus for users as they register.

The catalogue and diets are static: the catalogue's entries are stored and
each diet's choice is counted once before the stream starts, and a micro-batch
moves only the groups of products that its users draw from. Menu rows go to
``batch_id=<n>`` folders (overwritten when a batch is replayed) and links are
inserted with an anti join against the stored links, so a user is never
linked twice, also after a restart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from platewise.operators import diets as dt
from platewise.operators import menus as mn
from platewise.operators.groups import group_sizes
from platewise.sources.sinks import create_link_table, insert_links, link_table_at

USER_SCHEMA = (
    "utilisateur_id bigint, age string, sexe string, poids string, regime_alimentaire string, "
    "signup_at timestamp"
)


def read_user_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """User sign-ups landing as Parquet files in ``folder``, oldest file first."""
    return spark.readStream.schema(USER_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def start_new_user_menus(spark: SparkSession, users: DataFrame, products: DataFrame, diets: DataFrame,
                         output: str, links_location: str, checkpoint: str, seed: int = mn.SEED,
                         link_table: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Draw each new user's week, append the menu rows and add their links.

    ``products`` are clean product rows and ``diets`` resolved diets (both
    static). Menu rows have the published columns (see ``menus.menu_rows``).
    """
    small = dt.is_small(diets)
    entries = mn.stored_entries(products, seed, "pool")
    sizes = group_sizes(entries, diets, small)
    diets = diets.checkpoint(eager=True)
    link_table = link_table or link_table_at(spark, links_location)
    create_link_table(spark, links_location, link_table)

    def sink(batch: DataFrame, batch_id: int) -> None:
        clean = dt.clean_users(batch)
        days = mn.draw_days(mn.matched_users(clean, diets, small), entries, sizes, diets, seed=seed, small=small)
        folder = os.path.join(output, f"batch_id={batch_id}")
        mn.menu_rows(days).write.mode("overwrite").parquet(folder)
        stored = spark.read.parquet(folder)
        insert_links(spark, mn.menu_links(stored), link_table)

    w = users.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
