"""Menu drawing: samples, the shared weekly menu and personalised menus.

All draws are functions of a seed and row content (plus the copy number of
a repeated row), never of partitioning or row order, so reruns and task
retries give the same menus and a different seed gives different ones.

Shared menu: every day samples each pool entry with probability
``fraction`` and keeps the ``items`` sampled entries with the smallest day
hash. The per-day top-k is a ranked window with a literal limit, planned as
a partial top-k in each task before the shuffle.

Personalised menu: users and products meet in groups (see
:mod:`platewise.operators.groups`). The products of a user's group that fit the
diet are in random order, and a day takes as many in a row as it has places, from
a place that depends on the user and the day. So a day never repeats an entry, and
totals and portions are worked out where the day is drawn.

Pools for replacements are numbered 1..n per diet (see
:func:`platewise.operators.entries.number_within`) and hold a random part of its
eligible entries, a few times as large as the places to fill.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.hashing import stable_hash
from platewise.operators.catalogue import CLEAN_COLUMNS
from platewise.operators.diets import CAP_NUTRIENT, CAPS, broadcast_if_small, eligible_pairs
from platewise.operators.entries import COPY_COL, number_within, pool_entries, thin
from platewise.operators.groups import group_sizes, mixed, plan_in_groups
from platewise.session import materialize

DAYS = 7
ITEMS = 7
FRACTION = 0.1
SEED = 42


def entry_hash(seed: int, tag: str, *extra: str | Column) -> Column:
    """Hash of a pool entry: its nine clean columns and copy number."""
    return stable_hash(seed, F.lit(tag), *extra, *CLEAN_COLUMNS, COPY_COL)


def catalogue_entries(clean: DataFrame) -> DataFrame:
    """Clean product rows as pool entries (nine columns and ``copy_no``)."""
    return pool_entries(clean, CLEAN_COLUMNS)


def sample_entries(entries: DataFrame, fraction: float = FRACTION, seed: int = SEED,
                   tag: str = "sample") -> DataFrame:
    """Keep each entry independently with probability ``fraction``."""
    u = (entry_hash(seed, tag) % F.lit(2**53)).cast("double") / F.lit(float(2**53))
    return entries.filter(u < F.lit(fraction))


def tag_day(df: DataFrame, day: int) -> DataFrame:
    """Add the constant day number ``jour``."""
    return df.withColumn("jour", F.lit(day).cast("int"))


def shared_menu(entries: DataFrame, days: list[int], items: int = ITEMS, fraction: float = FRACTION,
                seed: int = SEED) -> DataFrame:
    """Up to ``items`` entries per day from each day's ``fraction`` sample.

    Returns the nine clean columns and ``jour``; an empty pool gives an
    empty result with the same schema.
    """
    per_day = entries.withColumn("jour", F.explode(F.array(*[F.lit(int(d)) for d in days])))
    h = entry_hash(seed, "day", "jour")
    u = (F.col("_h") % F.lit(2**53)).cast("double") / F.lit(float(2**53))
    sampled = per_day.withColumn("_h", h).filter(u < F.lit(fraction))
    w = Window.partitionBy("jour").orderBy("_h", *CLEAN_COLUMNS, COPY_COL)
    return (
        sampled.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= items)
        .select(*CLEAN_COLUMNS, F.col("jour").cast("int"))
    )


def stored_entries(products: DataFrame, seed: int, tag: str) -> DataFrame:
    """The catalogue's entries, stored once with an ``entry`` id and a ``_hash`` to draw by."""
    entries = catalogue_entries(products).withColumn("_hash", entry_hash(seed, tag))
    return materialize(entries.withColumn("entry", F.monotonically_increasing_id()), "entries")


def needed_pairs(entries: DataFrame, diets: DataFrame, places: DataFrame, small: bool | None = None,
                 counted: Column | None = None) -> DataFrame:
    """Eligible pairs of ``regime`` and ``entry`` with their draw, thinned to what the ``places`` need.

    Pairs are counted in one pass that shuffles a count per diet. The second
    pass leaves only pairs that may be drawn. ``counted`` restricts which
    entries count for a diet's size.
    """
    pairs = eligible_pairs(entries, diets, small=small)
    size = F.count(F.when(F.lit(True) if counted is None else counted, 1)).alias("_size")
    needs = materialize(pairs.groupBy("regime").agg(size).join(places, "regime", "left"), "pool_needs")
    needs, _ = broadcast_if_small(needs, small=small)
    drawn = pairs.withColumn("_draw", stable_hash(0, "_hash", "regime")).join(needs, "regime")
    return thin(drawn, F.col("_draw"), F.col("_size"), F.coalesce("places", F.lit(0))).drop("_size", "places")


def numbered_pool(products: DataFrame, diets: DataFrame, places: DataFrame, buckets: int, seed: int = SEED,
                  small: bool | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each diet's pool of eligible entries numbered ``pos`` 1..n, ``n`` per diet, and the entries.

    ``products`` are clean product rows, ``diets`` resolved diets, and
    ``places`` gives the menu places to fill per ``regime``. Diets with no
    eligible entry are absent from the first two results.
    """
    entries = stored_entries(products, seed, "pool")
    pairs = needed_pairs(entries, diets, places, small).select("regime", "entry", "_draw")
    # The kept draws are the lowest ones; ranking needs them well mixed.
    order = stable_hash(seed, "_draw")
    pool, sizes = number_within(pairs, ["regime"], order, ["entry"], buckets)
    return pool.drop("_draw"), materialize(sizes, "pool_sizes"), entries


def matched_users(users: DataFrame, diets: DataFrame, small: bool | None = None) -> DataFrame:
    """Clean users whose diet name equals a resolved diet exactly, with its caps."""
    d, _ = broadcast_if_small(diets, small=small)
    return users.join(d, users["regime_alimentaire"] == d["regime"], "inner")


def plan_days(users: DataFrame, products: DataFrame, diets: DataFrame, days: int = DAYS, items: int = ITEMS,
              seed: int = SEED, small: bool | None = None, columns: list[str] = CLEAN_COLUMNS,
              about: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """One row per user and ``jour`` with the user's columns and the day's products as ``items``; and the size of each diet's choice.

    ``users`` are matched users (with ``regime`` and caps). A user whose diet has
    no eligible entry gets no rows. Only the product ``columns`` and the user columns
    ``about`` (all by default) are moved and returned; the same products are drawn whatever they are.
    """
    entries = stored_entries(products, seed, "pool")
    sizes = group_sizes(entries, diets, small)
    return draw_days(users, entries, sizes, diets, days, items, seed, small, columns, about), sizes


def draw_days(users: DataFrame, entries: DataFrame, sizes: DataFrame, diets: DataFrame, days: int = DAYS,
              items: int = ITEMS, seed: int = SEED, small: bool | None = None, columns: list[str] = CLEAN_COLUMNS,
              about: list[str] | None = None) -> DataFrame:
    """The days of :func:`plan_days`, from stored entries and the sizes of their groups."""
    def choose(draws, caps, fitting, products):
        start = mixed(draws[:, None], np.arange(1, days + 1)).reshape(-1, 1) % len(fitting)
        return (start + np.arange(min(items, len(fitting)))) % len(fitting), None

    return plan_in_groups(users, entries, sizes, diets, columns, choose, days, seed, small, about=about)


def served_days(users: DataFrame, sizes: DataFrame, days: int = DAYS, small: bool | None = None) -> DataFrame:
    """``utilisateur_id`` and ``jour`` of the days that :func:`plan_days` gives the same ``users``, without their products.

    ``sizes`` is its second result: a user gets every day if the diet is in there, and none otherwise.
    """
    known, _ = broadcast_if_small(sizes.select("regime"), small=small)
    jour = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("jour")
    return users.join(known, "regime", "left_semi").select("utilisateur_id", jour)


def menu_items(days: DataFrame) -> DataFrame:
    """One row per item of each day, with ``slot`` and the product columns instead of ``items``."""
    others = [c for c in days.columns if c != "items"]
    return days.select(*others, F.posexplode("items").alias("slot", "item")).select(
        *others, (F.col("slot") + 1).alias("slot"), "item.*"
    )


def day_total(nutrient: str) -> Column:
    """Sum of a nutrient as a decimal: a total of doubles would depend on the order of the rows in its last bits."""
    return F.sum(F.col(nutrient).cast("decimal(18,9)"))


def _add_portion(df: DataFrame, totals: dict[str, str]) -> DataFrame:
    """Add the largest whole gram portion (at most 100) keeping every capped total within its cap.

    ``totals`` maps each cap column to the column holding the day's
    per-100 g total of its nutrient, as decimals (see :func:`day_total`). A zero
    total never binds. The floating-point estimate is corrected by one gram either
    way so that the bound is exact; each step is its own column so no expression
    is copied.
    """
    def ok(p: Column) -> Column:
        cond = None
        for cap, t in totals.items():
            term = F.col(t) * p <= F.col(cap).cast("bigint") * 100
            cond = term if cond is None else cond & term
        return cond

    ratios = [F.when(F.col(t) > 0, F.lit(100.0) * F.col(cap) / F.col(t).cast("double")) for cap, t in totals.items()]
    p0 = F.floor(F.least(F.lit(100.0), *ratios)).cast("int")
    p1 = F.when((F.col("_p0") < 100) & ok(F.col("_p0") + 1), F.col("_p0") + 1).otherwise(F.col("_p0"))
    p2 = F.when(ok(F.col("_p1")), F.col("_p1")).otherwise(F.col("_p1") - 1)
    return (
        df.withColumn("_p0", p0)
        .withColumn("_p1", p1)
        .withColumn("portion_g", p2.cast("int"))
        .drop("_p0", "_p1")
    )


def _with_totals(days: DataFrame) -> DataFrame:
    """Add the totals of all nutrients as ``_t_`` columns (see :func:`day_total`), and ``portion_g``."""
    def total(nutrient: str) -> Column:
        zero = F.lit(0).cast("decimal(28,9)")
        return F.aggregate("items", zero, lambda t, item: (t + item[nutrient].cast("decimal(18,9)")).cast("decimal(28,9)"))

    days = days.withColumns({f"_t_{n}": total(n) for n in [*CAP_NUTRIENT.values(), "salt_100g"]})
    return _add_portion(days, {cap: f"_t_{n}" for cap, n in CAP_NUTRIENT.items()})


def fit_days(days: DataFrame) -> DataFrame:
    """One row per user-day: item count, common portion and portioned totals.

    ``days`` carry ``items`` and the four caps. ``portion_g`` is the largest whole number
    of grams, at most 100, for which every capped daily total (sum of the
    per-100 g values times portion / 100) stays within its cap. Since each
    item fits its diet alone, the portion is at least 100 / items grams.
    """
    scaled = {
        "carbohydrates_g": "_t_carbohydrates_100g",
        "proteins_g": "_t_proteins_100g",
        "fat_g": "_t_fat_100g",
        "energy_kcal": "_t_energy_100g",
        "salt_g": "_t_salt_100g",
    }
    return _with_totals(days).select(
        F.col("utilisateur_id").cast("bigint"),
        F.col("jour").cast("int"),
        F.size("items").alias("n_items"),
        "portion_g",
        *[(F.col(t) * F.col("portion_g") / 100).cast("double").alias(name) for name, t in scaled.items()],
    )


def fit_portions(items: DataFrame) -> DataFrame:
    """The rows of :func:`fit_days` for ``items`` that come one by one, with the four caps."""
    nutrients = F.struct(*CAP_NUTRIENT.values(), "salt_100g")
    return fit_days(items.groupBy("utilisateur_id", "jour").agg(
        F.collect_list(nutrients).alias("items"), *(F.first(cap).alias(cap) for cap in CAPS)
    ))


def with_portions(items: DataFrame) -> DataFrame:
    """Add ``portion_g`` to every item, computed over its user-day in one window."""
    day = Window.partitionBy("utilisateur_id", "jour")
    with_totals = items.withColumns({f"_t_{n}": day_total(n).over(day) for n in CAP_NUTRIENT.values()})
    totals = {cap: f"_t_{n}" for cap, n in CAP_NUTRIENT.items()}
    return _add_portion(with_totals, totals).drop(*totals.values())


def menu_links(items: DataFrame, days_per_block: int = DAYS) -> DataFrame:
    """One link per user and day: ``menu_id = utilisateur_id * days_per_block + jour - 1``.

    ``items`` are planned days, or single items of which every day has exactly one
    in slot 1, so this gives the links without a distinct.
    """
    first = items.filter(F.col("slot") == 1) if "slot" in items.columns else items
    return first.select(
        F.col("utilisateur_id").cast("bigint"),
        (F.col("utilisateur_id") * days_per_block + F.col("jour") - 1).cast("bigint").alias("menu_id"),
        F.col("jour").cast("int"),
    )


def menu_rows(days: DataFrame) -> DataFrame:
    """Portioned menu rows of planned days in the published column order."""
    user = ["utilisateur_id", "age", "sexe", "poids", "regime_alimentaire", "jour", "portion_g"]
    return menu_items(_with_totals(days).select(*user, "items")).select(
        F.col("utilisateur_id").cast("bigint"),
        "age",
        "sexe",
        "poids",
        "regime_alimentaire",
        (F.col("utilisateur_id") * DAYS + F.col("jour") - 1).cast("bigint").alias("menu_id"),
        F.col("jour").cast("int"),
        F.col("slot").cast("int"),
        *CLEAN_COLUMNS,
        "portion_g",
    )
