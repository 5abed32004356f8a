"""Structured Streaming jobs over the catalogue change feed.

Each job takes a streaming DataFrame of change messages (for example
``spark.readStream.schema(...).parquet(landing_folder)``), output folders
and a checkpoint folder, and starts a query. Outputs are written per
micro-batch into ``batch_id=<n>`` folders with overwrite, so a batch that
is replayed after a failure replaces its own output instead of adding to
it; together with the checkpointed offsets and state this makes every job
exactly-once across stops and restarts. Readers fold the batch folders into
the final table.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platewise.operators import catalogue as cat
from platewise.operators import feed as fd
from platewise.functions.parsing import read_number
from platewise.session import path_exists

# Updates arrive at most this long after they are made; late data within
# this bound still updates its hour.
LATE_BOUND = "31 days"

UPDATE_SCHEMA = (
    "update_id bigint, code string, op string, event_time timestamp, ingested_at timestamp, "
    "product_name string, countries_en string, nutriscore_grade string, energy_100g string, "
    "fat_100g string, carbohydrates_100g string, proteins_100g string, salt_100g string"
)


def read_update_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Change messages landing as Parquet files in ``folder``, oldest file first."""
    return (
        spark.readStream.schema(UPDATE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _batch_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))
    return write


def _start(df: DataFrame, mode: str, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.parquet(folder)


# Hourly activity

def start_hourly_activity(updates: DataFrame, output: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Count edits per UTC hour of edit time, per code, as messages stream in.

    Messages are deduplicated by id within the late-data bound; counts per
    (hour, code) are kept in state and re-emitted whenever a late message
    changes them (update mode).
    """
    deduped = updates.withWatermark("event_time", LATE_BOUND).dropDuplicatesWithinWatermark(["update_id"])
    per_key = deduped.groupBy(F.window("event_time", "1 hour").alias("w"), "code").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("op") == "delete").alias("d")
    )
    out = per_key.select(F.col("w.start").alias("window_start"), "code", "n", "d")
    return _start(out, "update", _batch_writer(output), checkpoint, available_now)


def read_hourly_activity(spark: SparkSession, output: str) -> DataFrame:
    """Hourly totals from the latest emitted count of every (hour, code)."""
    rows = _read_batches(spark, output, "window_start timestamp, code string, n bigint, d bigint")
    latest = rows.groupBy("window_start", "code").agg(F.max(F.struct("batch_id", "n", "d")).alias("s"))
    return latest.groupBy("window_start").agg(
        F.sum("s.n").cast("bigint").alias("n_updates"),
        F.sum("s.d").cast("bigint").alias("n_deletes"),
        F.count(F.lit(1)).cast("bigint").alias("n_codes"),
    ).select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "n_updates", "n_deletes", "n_codes",
    )


# Validation of incoming messages

CHECKED_SCHEMA = (
    "update_id bigint, code string, op string, status string, energy_100g double, fat_100g double, "
    "carbohydrates_100g double, proteins_100g double, salt_100g double"
)


def checked_messages(batch: DataFrame) -> DataFrame:
    """Status per message: ``delete``, ``clean`` or the first cleaning rule broken."""
    status = F.when(F.col("op") == "delete", "delete").otherwise(F.coalesce(cat.reject_reason(), F.lit("clean")))
    typed = [
        F.when(F.col("_status") == "clean", read_number(c)).alias(c) for c in cat.NUTRIENTS
    ]
    return batch.withColumn("_status", status).select(
        "update_id", "code", "op", F.col("_status").alias("status"), *typed
    )


def start_clean_updates(updates: DataFrame, output: str, quarantine: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Pass clean upserts and deletes to ``output``, quarantine the rest, each message once.

    Messages may arrive in any order and copies after any time, so the ids seen
    are kept for good, in the state store (RocksDB keeps them on disk).
    """
    deduped = updates.dropDuplicates(["update_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = checked_messages(batch).persist()
        good = checked.filter(F.col("status").isin("clean", "delete"))
        good.write.mode("overwrite").parquet(os.path.join(output, f"batch_id={batch_id}"))
        checked.filter(~F.col("status").isin("clean", "delete")).write.mode("overwrite").parquet(
            os.path.join(quarantine, f"batch_id={batch_id}")
        )
        checked.unpersist()

    return _start(deduped, "append", sink, checkpoint, available_now)


def read_clean_updates(spark: SparkSession, output: str, quarantine: str) -> DataFrame:
    """Every handled message once: passed and quarantined rows together."""
    rows = _read_batches(spark, output, CHECKED_SCHEMA).unionByName(_read_batches(spark, quarantine, CHECKED_SCHEMA))
    return rows.drop("batch_id")


# Streaming merge into the product table

# Parts of the product table, by hash of the code; a batch rewrites only the parts it touches.
PARTS = 64


def _latest_parts(spark: SparkSession, table: str, before: int | None = None, parts: list[int] | None = None) -> DataFrame:
    """``part``, ``code`` and record ``r`` from the newest version of every part, or of ``parts``; or the newest ``before`` a batch.

    The folders' names tell which versions these are, so no other version is read.
    """
    rows = spark.read.parquet(table)
    newest: dict[int, int] = {}
    for file in rows.inputFiles():
        batch_id, part = map(int, re.search(r"batch_id=(-?\d+)/part=(\d+)/[^/]+$", file).groups())
        if (before is None or batch_id < before) and (parts is None or part in parts):
            newest[part] = max(batch_id, newest.get(part, batch_id))
    wanted = F.lit(False)
    for version in sorted(set(newest.values())):
        wanted |= (F.col("batch_id") == version) & F.col("part").isin([p for p, b in newest.items() if b == version])
    return rows.where(wanted).select("part", "code", "r")


def merged_parts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The newer record of every code, each part whole in one task.

    Both sides have a code once, so they are moved straight to where their part is
    written, and the table is shuffled only once.
    """
    return stored.unionByName(changes).repartition("part").groupBy("part", "code").agg(F.max("r").alias("r"))


def _write_parts(records: DataFrame, table: str, batch_id: int) -> None:
    """Write ``records``, of which each part lies in one task."""
    path = os.path.join(table, f"batch_id={batch_id}")
    records.write.mode("overwrite").partitionBy("part").parquet(path)


def start_catalogue_upsert(updates: DataFrame, products: DataFrame, table: str, checkpoint: str,
                           available_now: bool = True, parts: int = PARTS) -> StreamingQuery:
    """Keep the product table at ``table`` current: each batch of changes is merged into it and written.

    A new table starts from the export ``products``. The winner of a code is
    the maximum of an ordered record (stamp, update-over-export, id), so a late
    message never replaces a later record and a redelivered one changes
    nothing. A batch writes new versions of the parts it touches from the
    versions before it; a replay after a failure therefore writes the same
    again. Earlier versions stay readable until someone removes them.
    """
    part = F.pmod(F.xxhash64("code"), F.lit(parts)).cast("int")
    if not path_exists(products.sparkSession, os.path.join(table, "batch_id=-1", "_SUCCESS")):
        seed = fd.current_records(fd.catalogue_records(products)).withColumn("part", part)
        _write_parts(seed.repartition("part"), table, -1)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changes = fd.current_records(fd.update_records(batch)).withColumn("part", part).persist()
        touched = [row.part for row in changes.select("part").distinct().collect()]  # at most ``parts`` numbers
        stored = _latest_parts(batch.sparkSession, table, batch_id, touched)
        _write_parts(merged_parts(stored, changes), table, batch_id)
        changes.unpersist()

    return _start(updates, "append", merge, checkpoint, available_now)


def read_catalogue_upsert(spark: SparkSession, table: str) -> DataFrame:
    """The clean products of the stored product table, one row per code."""
    return fd.clean_current(_latest_parts(spark, table), "last_event")
