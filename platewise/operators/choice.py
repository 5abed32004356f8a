"""How the choice of products that a diet allows changed over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.diets import eligible_pairs, is_small, with_fitting_diets
from platewise.operators.feed import clean_current
from platewise.operators.scalars import with_scalar


def _first_month(stamp: Column) -> Column:
    """The first start of a month that is not before ``stamp``."""
    month = F.date_trunc("month", stamp)
    return F.when(month == stamp, month).otherwise(F.add_months(month, 1).cast("timestamp")).cast("date")


def monthly_versions(records: DataFrame) -> DataFrame:
    """Per code and month start, the record that won since the month start before: ``code``, ``month`` and ``r``.

    Later stamps win, so a code's record at any month start is that of its last
    row up to then. The maximum combines map-side, so a code with very many
    records has one row a month.
    """
    return records.groupBy("code", _first_month(F.col("r.stamp")).alias("month")).agg(F.max("r").alias("r"))


def choice_history(records: DataFrame, diets: DataFrame) -> DataFrame:
    """``regime``, ``month``, ``n_products``, ``n_gained`` and ``n_lost`` for every diet and month start.

    ``records`` are merge records (see :mod:`platewise.operators.feed`). Months
    run from the first start of a month not before the earliest stamp to the
    first one not before the latest; without records there are none.
    """
    versions = monthly_versions(records)
    # Codes are unique within a month, so the cleaning rules run on (code, month) as one key.
    keyed = versions.select(F.struct("code", "month").alias("code"), "r")
    valid = clean_current(keyed, "stamp")
    if is_small(diets):
        fitting = with_fitting_diets(valid, diets).select("code.*", F.col("fitting.regime").alias("diets"))
    else:
        fitting = eligible_pairs(valid, diets).groupBy("code").agg(F.collect_list("regime").alias("diets")).select("code.*", "diets")
    none = F.array().cast("array<string>")
    states = versions.select("code", "month").join(fitting, ["code", "month"], "left").withColumn("diets", F.coalesce("diets", none))
    before = F.coalesce(F.lag("diets").over(Window.partitionBy("code").orderBy("month")), none)
    moves = states.withColumn("before", before).select("month", F.explode(F.concat(
        F.transform(F.array_except("diets", "before"), lambda d: F.struct(d.alias("regime"), F.lit(1).alias("move"))),
        F.transform(F.array_except("before", "diets"), lambda d: F.struct(d.alias("regime"), F.lit(-1).alias("move"))),
    )).alias("m")).select("month", "m.*")
    changes = moves.groupBy("regime", "month").agg(
        F.count(F.when(F.col("move") > 0, 1)).alias("n_gained"), F.count(F.when(F.col("move") < 0, 1)).alias("n_lost")
    )
    span = records.agg(F.min("r.stamp").alias("a"), F.max("r.stamp").alias("b"))
    months = F.explode(F.sequence(_first_month(F.col("a")), _first_month(F.col("b")), F.expr("interval 1 month")))
    rows = with_scalar(diets.select("regime"), span).select("regime", months.alias("month")).join(changes, ["regime", "month"], "left").fillna(0, ["n_gained", "n_lost"])
    so_far = Window.partitionBy("regime").orderBy("month")
    return rows.select("regime", "month", F.sum(F.col("n_gained") - F.col("n_lost")).over(so_far).alias("n_products"), "n_gained", "n_lost")
