"""Stored and streamed rows come back whole: odd text, late messages, existing tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from platewise.functions.parsing import read_number
from platewise.operators.profiling import approx_distinct_per_column, column_profile
from platewise.sources import sinks, tables
from platewise.streaming import feeds


def test_csv_keeps_odd_text(spark, tmp_path):
    texts = ["line\nbreak", 'say "hi"', "back\\slash", "", None, " padded ", "a,b", "c:\\", "\\N", "\\\\n\n\\", '"', "\r\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, product_name string")
    sinks.write_csv(df, str(tmp_path / "menu"))
    got = sinks.read_csv(spark, str(tmp_path / "menu"), "id int, product_name string")
    assert [r.product_name for r in got.orderBy("id").collect()] == texts


def test_existing_link_table_is_never_dropped(spark, tmp_path):
    name = sinks.link_table_at(spark, str(tmp_path))
    spark.sql(f"CREATE TABLE {name} (utilisateur_id BIGINT, menu_id BIGINT, jour INT) USING parquet LOCATION '{tmp_path}/a'")
    spark.sql(f"INSERT INTO {name} VALUES (1, 7, 1)")
    with pytest.raises(ValueError, match="lies at"):
        sinks.create_link_table(spark, f"{tmp_path}/b", name)
    assert sinks.create_link_table(spark, f"{tmp_path}/a", name).count() == 1


def test_late_and_repeated_messages_count_once(spark, tmp_path):
    start = dt.datetime(2025, 1, 1)

    def land(name, *messages):
        rows = [(i, "c", "delete", start, start + dt.timedelta(hours=h), *[None] * 8) for i, h in messages]
        spark.createDataFrame(rows, feeds.UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")

    def run():
        updates = feeds.read_update_stream(spark, f"{tmp_path}/in")
        feeds.start_clean_updates(updates, f"{tmp_path}/out", f"{tmp_path}/bad", f"{tmp_path}/state").awaitTermination()

    land("first", (1, 20), (2, 21))
    run()
    land("ten hours late", (3, 11), (4, 10))
    run()
    land("days later", (1, 90), (5, 91))
    run()
    got = [r.update_id for r in feeds.read_clean_updates(spark, f"{tmp_path}/out", f"{tmp_path}/bad").collect()]
    assert sorted(got) == [1, 2, 3, 4, 5]


def test_numbers_end_with_the_text(spark):
    df = spark.createDataFrame([("12\n",), ("12",), (" 1e2 ",)], "x string")
    assert [r[0] for r in df.select(read_number("x")).collect()] == [None, 12.0, 100.0]


def test_profiles_of_empty_text_and_empty_tables(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "x string")
    assert round(approx_distinct_per_column(df).first().approx_distinct) == 3
    empty = column_profile(df.limit(0)).collect()
    assert [(r.column_name, r.n_rows, r.n_distinct, r.null_share) for r in empty] == [("x", 0, 0, None)]


def test_exports_without_quoting_lose_no_line(spark, tmp_path):
    """The export is made up: stray quotes, a cut line, a backslash and an empty line."""
    lines = ["name\tcode", '"big pizza\t1', 'small "pizza"\t2', "cut", "back\\\t", "", "a\tb\tc", "\t", 'last"\t3\r']
    (tmp_path / "export.tsv").write_bytes("\n".join(lines).encode())
    rows = [tuple(r) for r in tables.read_unquoted(spark.newSession(), str(tmp_path / "export.tsv")).collect()]
    assert rows == [
        ('"big pizza', "1", None), ('small "pizza"', "2", None), (None, None, "cut"), ("back\\", None, None),
        (None, None, ""), (None, None, "a\tb\tc"), (None, None, None), ('last"', "3\r", None),
    ]


def test_one_file_is_read_by_many_tasks(spark, tmp_path):
    rows = [(f"name {i}" + "\n" * (i % 3), f'"{i}\\n') for i in range(3000)]
    df = spark.createDataFrame(rows, "product_name string, code string")
    sinks.write_csv(df.coalesce(1), str(tmp_path / "own"))
    (tmp_path / "public.tsv").write_text("product_name\tcode\n" + "".join(f'"name {i}\t{i}\n' for i in range(3000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        own, public = sinks.read_csv(spark, str(tmp_path / "own")), tables.read_catalogue_tsv(spark, str(tmp_path / "public.tsv"))
        for table in (own, public):
            assert table.select(F.spark_partition_id()).distinct().count() > 3
        assert sorted(map(tuple, own.collect())) == sorted(rows)
        assert public.count() == 3000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
