"""Diet reference table, users, and the joins between diets, users and products.

Diets are a small reference table whose size does not grow with the
catalogue. Joins against it broadcast the diet side only after counting it
against a limit; beyond that limit they fall back to shuffle joins (for the
user equi-join) or to an energy-bucketed band join (for product eligibility),
so no code path depends on the table staying small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.parsing import is_missing, read_decimal, truncated_int
from platewise.functions.text import fold, folded_words
from platewise.operators.scalars import with_scalar

CAPS = ["max_glucides_g", "max_proteines_g", "max_lipides_g", "max_calories"]
DIET_COLUMNS = ["regime"] + CAPS
# Which per-100 g nutrient each daily cap limits.
CAP_NUTRIENT = {
    "max_glucides_g": "carbohydrates_100g",
    "max_proteines_g": "proteins_100g",
    "max_lipides_g": "fat_100g",
    "max_calories": "energy_100g",
}
USER_COLUMNS = ["utilisateur_id", "age", "sexe", "poids", "regime_alimentaire"]

# Largest diet table broadcast to every task; larger tables use shuffle joins.
BROADCAST_DIET_LIMIT = 20_000


def is_small(df: DataFrame, limit: int = BROADCAST_DIET_LIMIT) -> bool:
    """Whether ``df`` has at most ``limit`` rows (an action over at most limit + 1 rows)."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_DIET_LIMIT,
                       small: bool | None = None) -> tuple[DataFrame, bool]:
    """``(F.broadcast(df), True)`` when ``df`` has at most ``limit`` rows, else ``(df, False)``.

    The row count is what proves the broadcast is bounded. A caller that
    already knows the bound (``small``), for example because ``df`` has at
    most one row per row of a counted table, skips the count.
    """
    if small is None:
        small = is_small(df, limit)
    return (F.broadcast(df), True) if small else (df, False)


# Diets

def drop_incomplete_diets(raw: DataFrame) -> DataFrame:
    """Drop diet rows with a null in any of the five columns."""
    return raw.select(*DIET_COLUMNS).dropna(how="any")


def require_diet_fields(df: DataFrame) -> DataFrame:
    """Require the name and the four caps to be present."""
    return df.dropna(subset=DIET_COLUMNS)


def strip_cap_separators(df: DataFrame) -> DataFrame:
    """Remove every ``;`` from the four cap texts, so ``2;00`` reads as ``200``."""
    return df.withColumns({c: F.regexp_replace(F.col(c), ";", "") for c in CAPS})


def cast_caps(df: DataFrame) -> DataFrame:
    """Caps as 32-bit ints: integer part of a plain decimal, else null."""
    return df.withColumns({c: truncated_int(c) for c in CAPS})


def clean_diets(raw: DataFrame) -> DataFrame:
    """Complete diet rows with repaired integer caps; repeats and bad caps kept."""
    return raw.transform(drop_incomplete_diets).transform(strip_cap_separators).transform(cast_caps)


def resolve_diets(clean: DataFrame) -> DataFrame:
    """One row per diet name with every cap present: the minimum of each cap."""
    return (
        clean.dropna(subset=CAPS)
        .groupBy("regime")
        .agg(*[F.min(c).alias(c) for c in CAPS])
    )


# Users

def drop_incomplete_users(raw: DataFrame) -> DataFrame:
    """Drop users with any null or empty field, used or not."""
    cond = None
    for f in raw.schema.fields:
        term = ~is_missing(f.name) if f.dataType.simpleString() == "string" else F.col(f.name).isNotNull()
        cond = term if cond is None else cond & term
    return raw.filter(cond)


def type_users(df: DataFrame) -> DataFrame:
    """Typed user columns: bigint id, int age, double weight; text kept as is."""
    return df.select(
        F.col("utilisateur_id").cast("bigint").alias("utilisateur_id"),
        truncated_int("age").alias("age"),
        F.col("sexe"),
        read_decimal("poids").alias("poids"),
        F.col("regime_alimentaire"),
    )


def clean_users(raw: DataFrame) -> DataFrame:
    """Complete users with typed id, age and weight."""
    return raw.transform(drop_incomplete_users).transform(type_users)


def join_users_diets(users: DataFrame, diets: DataFrame, limit: int = BROADCAST_DIET_LIMIT) -> DataFrame:
    """Inner equi-join on the exact diet name; a repeated diet fans out.

    The diet side is broadcast when its size is proven small; otherwise a
    shuffle join runs, with adaptive execution splitting the partition of a
    popular diet.
    """
    d, _ = broadcast_if_small(diets, limit)
    return users.join(d, users["regime_alimentaire"] == d["regime"], "inner")


def project_user_caps(joined: DataFrame) -> DataFrame:
    """User id, diet name and the four caps."""
    return joined.select("utilisateur_id", "regime_alimentaire", *CAPS)


# Products against diets

def fits(product_prefix: str = "", diet_prefix: str = "") -> Column:
    """A 100 g portion is within each of the four caps (equality fits)."""
    cond = None
    for cap, nutrient in CAP_NUTRIENT.items():
        term = F.col(product_prefix + nutrient) <= F.col(diet_prefix + cap)
        cond = term if cond is None else cond & term
    return cond


# Energy bands of the fallback band join, in kcal per 100 g.
ENERGY_BAND = 10.0
MAX_ENERGY = 900


def eligible_pairs(products: DataFrame, diets: DataFrame, limit: int = BROADCAST_DIET_LIMIT,
                   small: bool | None = None) -> DataFrame:
    """Every (diet, product row) where the product's 100 g fit the diet's caps.

    ``products`` carries the nutrient columns; ``diets`` carries ``regime``
    and the caps. A bounded diet table is broadcast and matched in a nested
    loop without any shuffle of the products. A large one is joined through
    energy bands: each diet is repeated over the bands at or below its energy
    cap and joined by band, then the four caps are checked.
    """
    d, small = broadcast_if_small(diets, limit, small)
    if small:
        return products.join(d, fits(), "inner")
    band = F.floor(F.col("energy_100g") / F.lit(ENERGY_BAND)).cast("bigint")
    # No product has more energy than the clean range allows, so higher caps need no more bands.
    top_band = F.floor(F.least(F.col("max_calories"), F.lit(MAX_ENERGY)) / F.lit(ENERGY_BAND)).cast("bigint")
    banded_diets = diets.filter(F.col("max_calories") >= 0).withColumn(
        "_band", F.explode(F.sequence(F.lit(0).cast("bigint"), top_band))
    )
    return products.withColumn("_band", band).join(banded_diets, "_band").filter(fits()).drop("_band")


def with_fitting_diets(products: DataFrame, diets: DataFrame) -> DataFrame:
    """Add ``fitting``: the rows of ``diets`` that each product's 100 g fit, as an array.

    For a diet table of checked size, which travels as one array. Products are
    neither repeated per diet nor shuffled.
    """
    every = diets.agg(F.collect_list(F.struct(*diets.columns)).alias("_diets"))
    within = [lambda d, cap=cap, n=n: F.col(n) <= d[cap] for cap, n in CAP_NUTRIENT.items()]
    fitting = F.filter("_diets", lambda d: within[0](d) & within[1](d) & within[2](d) & within[3](d))
    return with_scalar(products, every).withColumn("fitting", fitting).drop("_diets")


def diets_without(diets: DataFrame, excluded: dict[str, list[str]]) -> DataFrame:
    """The diets named in ``excluded``, with ``words``: their excluded words as written and folded."""
    rows = [(name, [(w, fold(w)) for w in sorted(set(words))]) for name, words in excluded.items()]
    named = diets.sparkSession.createDataFrame(rows, "regime string, words array<struct<word string, folded string>>")
    return diets.join(F.broadcast(named), "regime")


def check_ingredients(products: DataFrame, diets: DataFrame, excluded: dict[str, list[str]]) -> DataFrame:
    """Eligible (diet, product) pairs of the diets in ``excluded`` with ``found`` and ``verdict``.

    ``found`` holds the excluded words that occur in ``ingredients_text`` as
    whole words, whatever their case, accents or Unicode form. The verdict is
    ``contains`` when there are any, ``unknown`` for a text without words and
    ``free`` otherwise. Each text is read once, before products meet diets.
    """
    watched = F.array(*map(F.lit, sorted({fold(w) for words in excluded.values() for w in words})))
    read = products.select(
        "code", "product_name", *CAP_NUTRIENT.values(),
        F.coalesce(F.col("ingredients_text").rlike(r"[\p{L}\p{M}\p{Nd}]"), F.lit(False)).alias("_readable"),
        F.coalesce(F.array_intersect(folded_words("ingredients_text"), watched), F.array().cast("array<string>")).alias("_hits"),
    )
    found = F.transform(F.filter("words", lambda w: F.array_contains("_hits", w["folded"])), lambda w: w["word"])
    verdict = F.when(F.size("found") > 0, "contains").when(~F.col("_readable"), "unknown").otherwise("free")
    return eligible_pairs(read, diets_without(diets, excluded)).withColumn("found", found).withColumn("verdict", verdict)
