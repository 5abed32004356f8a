"""The streamed product table keeps the newest record of every code, whatever the order of arrival."""

import datetime as dt

from platewise.streaming import feeds

PRODUCT = "code string, last_modified_t timestamp, product_name string, countries_en string, nutriscore_grade string, " + \
    ", ".join(f"{n}_100g string" for n in ("energy", "fat", "carbohydrates", "proteins", "salt"))


def at(day):
    return dt.datetime(2025, 1, day)


def change(update_id, code, day, name, op="upsert"):
    """A made-up change message."""
    return (update_id, code, op, at(day), at(day), name, "France", "a", "100", "1", "1", "1", "1")


def test_late_and_repeated_messages_across_a_restart(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / x) for x in ("landing", "products", "checkpoint"))
    rows = [(code, at(5), "export", "France", "a", "100", "1", "1", "1", "1") for code in ("a", "b", "c", "d")]
    products = spark.createDataFrame(rows, PRODUCT)

    def arrive(*messages):
        spark.createDataFrame(messages, feeds.UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = feeds.read_update_stream(spark, landing)
        feeds.start_catalogue_upsert(stream, products, table, checkpoint, parts=4).awaitTermination()
        return {r.code: r.product_name for r in feeds.read_catalogue_upsert(spark, table).collect()}

    first = arrive(change(1, "a", 9, "new"), change(2, "b", 3, "too old"), change(3, "c", 9, None, "delete"))
    assert first == {"a": "new", "b": "export", "d": "export"}
    # A late message, a repeated one, and a product that is not in the export.
    second = arrive(change(4, "a", 7, "late"), change(3, "c", 9, None, "delete"), change(5, "e", 6, "added"))
    assert second == {"a": "new", "b": "export", "d": "export", "e": "added"}


def test_only_the_newest_version_of_a_part_is_read(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / x) for x in ("landing", "products", "checkpoint"))
    rows = [(str(i), at(5), "export", "France", "a", "100", "1", "1", "1", "1") for i in range(40)]
    products = spark.createDataFrame([*rows, rows[0]], PRODUCT)
    for day in (6, 7, 8):
        # The last batch changes one product, so most parts keep an earlier version.
        messages = [change(100 * day + i, str(i), day, f"day {day}") for i in range(40 if day < 8 else 1)]
        spark.createDataFrame(messages, feeds.UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = feeds.read_update_stream(spark, landing)
        feeds.start_catalogue_upsert(stream, products, table, checkpoint, parts=4).awaitTermination()
    assert len(list((tmp_path / "products" / "batch_id=2").glob("part=*"))) == 1
    current = feeds.read_catalogue_upsert(spark, table)
    assert {r.code: r.product_name for r in current.collect()} == {str(i): f"day {7 if i else 8}" for i in range(40)}
    scans = current._jdf.queryExecution().executedPlan().collectLeaves()
    assert [scans.apply(i).metrics().apply("numOutputRows").value() for i in range(scans.size())] == [40]


def test_a_batch_shuffles_the_table_once(spark):
    record = "part int, code string, r struct<stamp: int, op: string>"
    stored = spark.createDataFrame([(0, "a", (1, "upsert")), (1, "b", (5, "upsert"))], record)
    changes = spark.createDataFrame([(0, "a", (2, "delete")), (1, "b", (4, "delete")), (1, "c", (1, "upsert"))], record)
    merged = feeds.merged_parts(stored, changes)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert {(x.code, x.r.stamp) for x in merged.collect()} == {("a", 2), ("b", 5), ("c", 1)}
