"""Intermediate tables under the shared folder."""

from pyspark.sql import functions as F

from platewise.session import discard, materialize, path_exists


def test_tables_are_stored_and_discarded(spark, tmp_path):
    kept = materialize(spark.range(10).groupBy((F.col("id") % 3).alias("k")).count(), "kept")
    gone = materialize(kept.where("k > 0"), "gone")
    paths = [table.inputFiles()[0] for table in (kept, gone)]
    spark.range(1).write.parquet(str(tmp_path / "other"))
    other = spark.read.parquet(str(tmp_path / "other"))
    discard(gone, other, kept.where("k = 0"), gone)
    assert [path_exists(spark, path) for path in paths] == [True, False]
    assert other.count() == 1 and sorted(map(tuple, kept.collect())) == [(0, 4), (1, 3), (2, 3)]
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_functions_that_name_a_library_module_reach_the_executors(spark):
    from platewise import session

    twice = F.udf(lambda n: 2 * n if session.CHECKPOINT_KEY else None, "long")
    assert [r.n for r in spark.range(3).select(twice("id").alias("n")).orderBy("n").collect()] == [0, 2, 4]
