"""Pool entries and positions for reproducible draws.

A catalogue row repeated in the export is a separate entry of a sampling
pool, but its copies are indistinguishable, so no row-level identity
separates them in a way that survives repartitioning. Entries are therefore
built by counting copies per distinct row (a map-side combined aggregate) and
renumbering them 1..copies. A group of copies holding a large share of the
table is expanded in fixed-size chunks that are spread over tasks, so no task
generates more than one chunk of a hot group.

Positions 1..n inside a group (for example a diet's eligible products) come
from hash buckets: rows are counted per (group, bucket), bucket offsets are a
running sum over that small table, and each row's position is its bucket
offset plus its rank inside the bucket. Every window therefore covers one
bucket, about n / buckets rows, however large the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COPY_COL = "copy_no"
# Copies expanded by one task at most; larger groups are split into chunks.
CHUNK = 4096


def pool_entries(df: DataFrame, columns: list[str], chunk: int = CHUNK) -> DataFrame:
    """Distinct rows of ``columns`` repeated once per copy, numbered ``copy_no`` 1..copies."""
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    small = counted.filter(F.col("_copies") <= chunk).withColumn(
        COPY_COL, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))
    )
    last_chunk = F.floor((F.col("_copies") - 1) / F.lit(chunk)).cast("bigint")
    hot = (
        counted.filter(F.col("_copies") > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)))
        .repartition(F.col("_chunk"), *columns)
        .withColumn(
            COPY_COL,
            F.explode(
                F.sequence(
                    F.col("_chunk") * chunk + 1,
                    F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk),
                )
            ),
        )
        .drop("_chunk")
    )
    return small.unionByName(hot).drop("_copies")


# A draw never needs more of a group than this share of its places, nor fewer than so many rows.
SPARE, LEAST = 4, 1000


def thin(df: DataFrame, order: Column, size: Column, places: Column) -> DataFrame:
    """Keep about ``places`` times ``SPARE`` of each group's ``size`` rows, those with the lowest ``order``.

    ``order`` must be a well-mixed non-negative hash. So many rows are left that
    ``places`` draws from them repeat a row hardly more often than draws from all.
    Groups of up to ``LEAST`` rows stay whole. ``places`` is rounded up to a
    power of two, so that one more draw rarely changes which rows are left.
    """
    wanted = F.greatest(F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(places, F.lit(1))))) * SPARE, F.lit(float(LEAST)))
    return df.where(order / F.lit(float(2**63)) < wanted / size)


# Hash buckets per group when numbering. The bucket count is part of the
# numbering order, so it is a fixed parameter rather than the session's
# parallelism: draws must not change when a cluster changes its settings.
BUCKETS = 1024


def default_buckets(spark: SparkSession) -> int:
    """Buckets per group for numbering (fixed; see ``BUCKETS``)."""
    return BUCKETS


def number_within(
    df: DataFrame,
    group: list[str],
    order: Column,
    tiebreak: list[str],
    buckets: int,
    pos_col: str = "pos",
    size_col: str = "n",
) -> tuple[DataFrame, DataFrame]:
    """Number the rows of each group 1..n in (bucket, ``order``, ``tiebreak``) order.

    ``order`` must be a well-mixed non-negative hash, so buckets are even.
    Returns the rows with ``pos_col`` added, and the group sizes
    (``group`` columns and ``size_col``) taken from the small count table.
    """
    bucket = F.pmod(order, F.lit(buckets)).alias("_bucket")
    keyed = df.withColumn("_order", order).withColumn("_bucket", bucket)
    counts = keyed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_in_bucket"))
    running = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group,
        "_bucket",
        F.coalesce(F.sum("_in_bucket").over(running), F.lit(0)).alias("_offset"),
    )
    inside = Window.partitionBy(*group, "_bucket").orderBy("_order", *tiebreak)
    numbered = (
        keyed.withColumn("_rank", F.row_number().over(inside))
        .join(offsets.drop(size_col), [*group, "_bucket"])
        .withColumn(pos_col, (F.col("_offset") + F.col("_rank")).cast("bigint"))
        .drop("_order", "_bucket", "_rank", "_offset")
    )
    sizes = counts.groupBy(*group).agg(F.sum("_in_bucket").cast("bigint").alias(size_col))
    return numbered, sizes
