"""Users and products brought together in groups, so that a menu is drawn where its products are.

Products are dealt by hash into groups of a few thousand, and every user gets one
group. A user's products all come from there, so each user and each product is moved
once, whatever the number of days and menu places. A diet that allows few
products of some group has groups of its own, which hold all that it allows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.functions.hashing import stable_hash
from platewise.operators.diets import CAP_NUTRIENT, CAPS, broadcast_if_small, eligible_pairs
from platewise.session import materialize

# Products of a group, the fewest that a diet must find in a shared one, and the user-days planned in one go.
GROUP, ENOUGH, TOGETHER = 4096, 256, 30_000
_KEY = ["_owner", "_group"]

Chooser = Callable[[np.ndarray, np.ndarray, np.ndarray, pa.Table], tuple[np.ndarray, np.ndarray | None]]


def group_sizes(entries: DataFrame, diets: DataFrame, small: bool | None = None, counted: Column | None = None,
                group: int = GROUP, enough: int = ENOUGH) -> DataFrame:
    """Per diet with eligible entries: their number ``n``, and in how many ``parts`` its users are dealt.

    ``parts`` belong to all diets together if ``shared``. ``entries`` carry a
    well-mixed ``_hash``. ``counted`` restricts which entries tell whether a group has enough.
    """
    parts = max(1, entries.count() // group)
    dealt = entries.withColumn("_group", F.col("_hash") % parts)
    counts = eligible_pairs(dealt, diets, small=small).groupBy("regime", "_group").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.lit(True) if counted is None else counted, 1)).alias("_counted")
    )
    shared = (F.count(F.lit(1)) == parts) & ((F.min("_counted") >= enough) | F.lit(parts == 1))
    own = F.greatest(F.lit(1), F.floor(F.sum("_counted") / group))
    sizes = counts.groupBy("regime").agg(F.sum("n").alias("n"), shared.alias("shared"), F.when(shared, parts).otherwise(own).cast("long").alias("parts"))
    return materialize(sizes, "group_sizes")


def mixed(draws: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Well-mixed non-negative integers from 64-bit ``draws`` and a ``salt``."""
    h = draws.astype(np.uint64) + np.asarray(salt).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((h ^ (h >> np.uint64(31))) >> np.uint64(1)).astype(np.int64)


def _planner(choose: Chooser, days: int, columns: list[str], schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def plan(users: pa.Table, products: pa.Table) -> pa.Table:
        products = products.take(np.argsort(products["_hash"].to_numpy()))
        values = np.stack([products[n].to_numpy() for n in CAP_NUTRIENT.values()])
        draws, regimes = users["_draw"].to_numpy(), users["regime"].combine_chunks().dictionary_encode()
        codes = regimes.indices.to_numpy()
        who, jour, size, picked, grams = [], [], [], [], []
        for code in range(len(regimes.dictionary)):
            rows = np.flatnonzero(codes == code)
            caps = np.array([users[c][int(rows[0])].as_py() for c in CAPS], float)
            fitting = np.flatnonzero((values <= caps[:, None]).all(axis=0))
            # Days in the order of their first product: neighbours then hold the same texts, which store small.
            at, portions = choose(draws[rows], caps, fitting, products)
            order = np.argsort(at[:, 0], kind="stable")
            who.append(np.repeat(rows, days)[order])
            jour.append(np.tile(np.arange(1, days + 1), len(rows))[order])
            size.append(np.full(len(order), at.shape[1]))
            picked.append(fitting[at[order]].ravel())
            if portions is not None:
                grams.append(portions[order].ravel())
        found = products.select(columns).take(np.concatenate(picked))
        item = schema.field("items").type.value_type
        values = [pa.array(np.concatenate(grams), pa.int32()) if f.name == "grams" else found[f.name].combine_chunks() for f in item]
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(size))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(values, fields=list(item)), type=schema.field("items").type)
        users = users.select(schema.names[:-2]).take(np.concatenate(who))
        return pa.Table.from_arrays([*users.columns, pa.array(np.concatenate(jour), pa.int32()), lists], schema=schema)

    return plan


def plan_in_groups(users: DataFrame, entries: DataFrame, sizes: DataFrame, diets: DataFrame, columns: list[str],
                   choose: Chooser, days: int, seed: int, small: bool | None = None, portions: bool = False,
                   together: int = TOGETHER, about: list[str] | None = None) -> DataFrame:
    """One row per user and ``jour`` with the user's columns and ``items``: product ``columns``, with ``grams`` for ``portions``.

    ``users`` are matched users, ``sizes`` comes from :func:`group_sizes`. ``about`` names the
    user columns to return, all by default; neither it nor ``columns`` changes what is drawn.
    ``choose`` gets the users' 64-bit draws, the diet's caps, the numbers of the
    fitting products and all products of the group in a random order that depends on
    the seed alone. It returns two matrices with a row per user and day: positions
    among the fitting products, and grams or None. Users whose diet allows nothing get no rows.
    """
    known, _ = broadcast_if_small(sizes, small=small)
    about = about or users.columns
    owner = F.when(F.col("shared"), "").otherwise(F.concat(F.lit("="), "regime"))
    place = stable_hash(seed, F.lit("group"), "utilisateur_id") % F.col("parts")
    placed = users.join(known, "regime").select(
        *dict.fromkeys([*about, "regime", *CAPS]), owner.alias("_owner"), place.alias("_group"), stable_hash(seed, F.lit("user"), "utilisateur_id").alias("_draw")
    )
    # Where very many users share a group, its products serve them in several parts.
    crowds = materialize(placed.groupBy(*_KEY).agg(F.ceil(F.count(F.lit(1)) * days / together).alias("_rooms")), "crowds")
    crowds, _ = broadcast_if_small(crowds)
    placed = placed.join(crowds, _KEY).withColumn("_room", F.pmod(F.xxhash64("_draw"), "_rooms")).drop("_rooms")

    needed = list(dict.fromkeys([*columns, *CAP_NUTRIENT.values(), "_hash"]))
    common = entries.crossJoin(F.broadcast(sizes.where("shared").agg(F.max("parts").alias("parts")))).where("parts IS NOT NULL")
    own, _ = broadcast_if_small(diets.join(sizes.where("NOT shared"), "regime"), small=small)
    special = eligible_pairs(entries, own, small=small)
    both = common.select(*needed, F.lit("").alias("_owner"), (F.col("_hash") % F.col("parts")).alias("_group")).unionByName(
        special.select(*needed, F.concat(F.lit("="), "regime").alias("_owner"), F.pmod(F.xxhash64("_hash"), "parts").alias("_group"))
    )
    served = both.join(crowds, _KEY).withColumn("_room", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_rooms") - 1))).drop("_rooms")

    item = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in entries.select(*columns).schema)
    result = StructType([*users.select(*about).schema, *StructType.fromDDL(f"jour int, items array<struct<{item}{', grams: int' * portions}>>")])
    plan = _planner(choose, days, columns, to_arrow_schema(result))
    key = [*_KEY, "_room"]
    return placed.groupBy(*key).cogroup(served.groupBy(*key)).applyInArrow(plan, result)
