"""Names with typing errors matched to the names they stand for.

An edit inserts, deletes or replaces one character or swaps two neighbouring
ones. Names at most ``k`` edits apart become equal once up to ``k`` characters
are left out of each. So both sides list what is left of them, and an equality
join on those remainders finds every candidate pair; only candidates are compared
letter by letter.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from platewise.operators.diets import broadcast_if_small


def edit_distance(a: str, b: str) -> int:
    """Fewest edits that turn ``a`` into ``b``; swapped characters are not edited again."""
    before, last = [], list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
            if i > 1 and j > 1 and x == b[j - 2] and a[i - 2] == y:
                row[j] = min(row[j], before[j - 2] + 1)
        before, last = last, row
    return last[-1]


@F.pandas_udf(IntegerType())
def _distance(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([edit_distance(x, y) for x, y in zip(a, b)], dtype="int32")


def _remainders(name: Column, left_out: int) -> Column:
    """What is left of a name without up to ``left_out`` of its characters."""
    kept = F.array(name)
    for _ in range(left_out):
        shorter = F.flatten(F.transform(kept, lambda text: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
            lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
        )))
        kept = F.array_union(kept, shorter)
    return kept


def closest_names(typed: DataFrame, known: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each distinct ``key`` of ``typed``: ``n_edits`` to the closest ``key`` of ``known`` and the ``names`` there.

    ``known`` has ``key`` and ``name``; several names may share a key. The names
    are sorted by code point. Keys without a known one within ``max_edits`` are
    left out.
    """
    longest = known.agg(F.max(F.length("key"))).first()[0] or 0
    typed = typed.select("key").distinct().where(F.length("key") <= longest + max_edits)
    left = typed.select("key", F.explode(_remainders(F.col("key"), max_edits)).alias("rest"))
    right = known.select(F.col("key").alias("other")).distinct()
    right = right.select("other", F.explode(_remainders(F.col("other"), max_edits)).alias("rest"))
    pairs = left.join(right, "rest").select("key", "other").distinct()
    near = pairs.withColumn("n_edits", _distance("key", "other")).where(F.col("n_edits") <= max_edits)
    named = near.join(known.select(F.col("key").alias("other"), "name"), "other")
    per_distance = named.groupBy("key", "n_edits").agg(F.array_sort(F.collect_set("name")).alias("names"))
    return per_distance.groupBy("key").agg(F.min(F.struct("n_edits", "names")).alias("found")).select("key", "found.*")


def match_misspelt(users: DataFrame, diets: DataFrame, all_names: DataFrame, key: Column, max_edits: int = 2) -> DataFrame:
    """The users whose diet name is no known one, with the resolved diets that they may mean.

    ``users`` have ``utilisateur_id`` and ``regime_alimentaire``; ``diets`` and
    ``all_names`` have ``regime`` and ``key``. ``key`` makes the tolerant key of a
    typed name. ``matched_regime`` is null unless exactly one diet is closest.
    """
    known, _ = broadcast_if_small(all_names.select("key").where("key IS NOT NULL").distinct())
    typed = users.select("utilisateur_id", "regime_alimentaire", key.alias("key")).join(known, "key", "left_anti")
    found = closest_names(typed, diets.select("key", F.col("regime").alias("name")), max_edits)
    candidates = F.coalesce("names", F.array().cast("array<string>"))
    return typed.join(found, "key", "left").select(
        "utilisateur_id", "regime_alimentaire", F.when(F.size(candidates) == 1, candidates[0]).alias("matched_regime"),
        "n_edits", candidates.alias("candidates"),
    )
