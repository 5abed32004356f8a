"""Diet and user jobs: cleaning, resolution, matching, eligibility and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.functions.parsing import is_missing, read_decimal, truncated_int
from platewise.functions.text import norm_key
from platewise.operators import catalogue as cat
from platewise.operators import diets as dt
from platewise.operators.names import match_misspelt
from platewise.operators.scalars import with_scalar
from platewise.session import materialize, work_path
from platewise.sources.sinks import write_export
from platewise.sources.tables import DIET_CAPS, USER_PROFILES, read_diets_csv, read_table, read_users_csv
from platewise.plans.catalogue import clean_products, raw_products


def raw_diets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DIET_CAPS)


def raw_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USER_PROFILES)


def clean_diets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete diet rows with the four caps repaired into integers."""
    return dt.clean_diets(raw_diets(spark, data_dir))


def resolve_diets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One well-formed row per diet name, with the strictest caps."""
    return dt.resolve_diets(clean_diets(spark, data_dir))


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete users with typed id, age and weight."""
    return dt.clean_users(raw_users(spark, data_dir))


def user_diet_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean user with the caps of every diet row of the same exact name."""
    joined = dt.join_users_diets(clean_users(spark, data_dir), clean_diets(spark, data_dir))
    return dt.project_user_caps(joined)


def eligible_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (resolved diet, clean product row) whose 100 g fit the four caps."""
    pairs = dt.eligible_pairs(clean_products(spark, data_dir), resolve_diets(spark, data_dir))
    return pairs.select("regime", *cat.CLEAN_COLUMNS)


def diet_eligibility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible clean product rows per resolved diet, and their share of the clean rows."""
    products = clean_products(spark, data_dir)
    diets = resolve_diets(spark, data_dir)
    per_diet = dt.eligible_pairs(products, diets).groupBy("regime").agg(F.count(F.lit(1)).alias("n"))
    total = products.agg(F.count(F.lit(1)).alias("n_clean"))
    return (
        with_scalar(diets.select("regime").join(per_diet, "regime", "left"), total)
        .select(
            "regime",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_eligible"),
            F.when(F.col("n_clean") > 0, F.coalesce(F.col("n"), F.lit(0)) / F.col("n_clean"))
            .otherwise(F.lit(0.0))
            .alias("share"),
        )
    )


def diet_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of the eligible sets of every two resolved diets.

    Products are counted per set of diets that they fit. Far fewer sets than
    products occur, and the pairs of diets are counted from these sets.
    """
    products = clean_products(spark, data_dir).select(*dt.CAP_NUTRIENT.values())
    diets = resolve_diets(spark, data_dir)
    if dt.is_small(diets):
        fitting = F.transform("fitting", lambda d: d["regime"])
        sets = dt.with_fitting_diets(products, diets).groupBy(F.array_sort(fitting).alias("a")).agg(F.count(F.lit(1)).alias("n"))
        a = sets.select("a", "n", F.explode("a").alias("regime_a"))
        both = a.select("n", "regime_a", F.explode("a").alias("regime_b")).groupBy("regime_a", "regime_b").agg(F.sum("n").alias("n"))
    else:
        other = diets.select(*[F.col(c).alias(f"b_{c}") for c in dt.DIET_COLUMNS])
        # A product fits two diets when it fits the stricter cap of each kind.
        pairs = diets.join(other, F.col("regime") <= F.col("b_regime")).select(
            F.struct(F.col("regime").alias("a"), F.col("b_regime").alias("b")).alias("regime"),
            *[F.least(c, f"b_{c}").alias(c) for c in dt.CAPS],
        )
        both = dt.eligible_pairs(products, pairs).groupBy("regime").agg(F.count(F.lit(1)).alias("n"))
        both = both.select(F.col("regime.a").alias("regime_a"), F.col("regime.b").alias("regime_b"), "n")
    both = materialize(both, "diets_in_common")
    single = both.where("regime_a = regime_b")
    sizes = diets.select("regime").join(single.select(F.col("regime_a").alias("regime"), "n"), "regime", "left").fillna(0)
    left = sizes.select(F.col("regime").alias("regime_a"), F.col("n").alias("n_a"))
    right = sizes.select(F.col("regime").alias("regime_b"), F.col("n").alias("n_b"))
    n_both = F.coalesce("n", F.lit(0))
    return (
        left.join(right, F.col("regime_a") < F.col("regime_b"))
        .join(both, ["regime_a", "regime_b"], "left")
        .select("regime_a", "regime_b", n_both.cast("bigint").alias("n_both"),
                (F.col("n_a") + F.col("n_b") - n_both).cast("bigint").alias("n_either"))
        .withColumn("jaccard", F.when(F.col("n_either") > 0, F.col("n_both") / F.col("n_either")))
    )


_MEAT = ["poulet", "porc", "boeuf", "dinde", "gelatine"]
#: Ingredients that diets rule out, by diet name.
EXCLUDED_INGREDIENTS = {
    "Sans_Lactose": ["lait", "beurre", "creme", "fromage", "yaourt"],
    "Pesco_Veg": _MEAT,
    "Ovo_Lacto": [*_MEAT, "saumon", "thon", "cabillaud", "crevette"],
}


def diet_ingredient_check(spark: SparkSession, data_dir: str,
                          excluded: dict[str, list[str]] = EXCLUDED_INGREDIENTS) -> DataFrame:
    """Eligible products of the diets in ``excluded``, checked for ingredients that these rule out."""
    raw = raw_products(spark, data_dir)
    products = cat.filter_nutrient_ranges(cat.cast_nutrients(cat.require_product_fields(raw)))
    checked = dt.check_ingredients(products, resolve_diets(spark, data_dir), excluded)
    return checked.select("regime", "code", "product_name", "verdict", "found")


def near_top(pairs: DataFrame, k: int, parts: int = 1000) -> DataFrame:
    """The rows of ``pairs`` that may be among the ``k`` of their ``regime`` with the highest ``density``, and few others.

    Products are dealt into ``parts`` by hash. The ``k``-th highest of the parts'
    maxima is a bound that at least ``k`` rows reach, so no row below it counts.
    """
    part = F.pmod(F.xxhash64("code", "product_name"), F.lit(parts))
    maxima = pairs.groupBy("regime", part.alias("_part")).agg(F.max("density").alias("_least"))
    place = F.row_number().over(Window.partitionBy("regime").orderBy(F.col("_least").desc()))
    bounds = materialize(maxima.withColumn("_place", place).where(F.col("_place") == k).select("regime", "_least"), "density_bounds")
    bounds, _ = dt.broadcast_if_small(bounds)
    reached = F.col("_least").isNull() | (F.col("density") >= F.col("_least"))
    return pairs.join(bounds, "regime", "left").where(reached).drop("_least")


def top_protein_density_per_diet(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per diet, the ``k`` eligible product rows with most protein per kcal.

    Only pairs that may be among the first ``k`` are sorted (see :func:`near_top`).
    """
    pairs = near_top(eligible_products(spark, data_dir).withColumn(
        "density", F.col("proteins_100g") / F.col("energy_100g")
    ), k)
    w = Window.partitionBy("regime").orderBy(
        F.col("density").desc(),
        F.col("energy_100g").asc(),
        F.col("code").asc_nulls_last(),
        F.col("product_name").asc(),
    )
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("regime", F.col("rank").cast("int"), "code", "product_name", "density")
    )


def misspelt_diet_match(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Clean users whose diet name matches no diet, with the diets at the fewest typing errors from it."""
    diets = resolve_diets(spark, data_dir).select("regime", norm_key("regime").alias("key"))
    every = raw_diets(spark, data_dir).select("regime", norm_key("regime").alias("key"))
    return match_misspelt(clean_users(spark, data_dir), diets, every, norm_key("regime_alimentaire"), max_edits)


def diet_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per declared diet text, how many are clean, and whether it resolves."""
    users = raw_users(spark, data_dir)
    complete = None
    for f in users.schema.fields:
        t = ~is_missing(f.name) if f.dataType.simpleString() == "string" else F.col(f.name).isNotNull()
        complete = t if complete is None else complete & t
    counts = users.groupBy("regime_alimentaire").agg(
        F.count(F.lit(1)).alias("n_users"), F.count_if(complete).alias("n_clean")
    )
    names, _ = dt.broadcast_if_small(resolve_diets(spark, data_dir).select("regime"))
    return counts.join(names, counts["regime_alimentaire"] == names["regime"], "left").select(
        "regime_alimentaire",
        F.col("n_users").cast("bigint"),
        F.col("n_clean").cast("bigint"),
        F.col("regime").isNotNull().alias("resolved"),
    )


def user_profile_stats_by_diet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each resolved diet: count, mean age and weight, share of women."""
    users = clean_users(spark, data_dir)
    diets = resolve_diets(spark, data_dir).select("regime")
    joined = dt.join_users_diets(users, diets)
    return joined.groupBy("regime").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        F.avg("age").alias("mean_age"),
        F.avg("poids").alias("mean_poids"),
        F.avg(F.when(F.col("sexe") == "F", 1.0).otherwise(0.0)).alias("share_f"),
    )


def diet_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diet name with its raw rows, usable rows, distinct cap sets and status."""
    raw = raw_diets(spark, data_dir)
    clean = dt.clean_diets(raw).dropna(subset=dt.CAPS)
    per_raw = raw.groupBy("regime").agg(F.count(F.lit(1)).alias("n_rows"))
    per_clean = clean.groupBy("regime").agg(
        F.count(F.lit(1)).alias("n_resolvable"),
        F.count_distinct(F.struct(*dt.CAPS)).alias("n_cap_sets"),
    )
    folded = F.lower(F.trim(F.col("regime")))
    variants = Window.partitionBy("_folded")
    joined = (
        per_raw.join(per_clean, "regime", "left")
        .withColumn("_folded", folded)
        .withColumn("_names", F.count(F.lit(1)).over(variants))
        .select(
            "regime",
            F.col("n_rows").cast("bigint"),
            F.coalesce("n_resolvable", F.lit(0)).cast("bigint").alias("n_resolvable"),
            F.coalesce("n_cap_sets", F.lit(0)).cast("bigint").alias("n_cap_sets"),
            "_names",
        )
    )
    status = (
        F.when(F.col("n_resolvable") == 0, "malformed")
        .when(F.col("n_cap_sets") > 1, "conflicting")
        .when(F.col("_names") > 1, "case_variant")
        .when(F.col("n_rows") > 1, "repeated")
        .otherwise("ok")
    )
    return joined.withColumn("status", status).drop("_names")


def user_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with data problems and the sorted list of their issues."""
    users = raw_users(spark, data_dir)
    names = raw_diets(spark, data_dir).select("regime").distinct()
    known, _ = dt.broadcast_if_small(names.select(F.col("regime").alias("_known")))
    near, _ = dt.broadcast_if_small(
        names.select(norm_key("regime").alias("_near_key")).distinct()
    )
    tagged = (
        users.join(known, users["regime_alimentaire"] == known["_known"], "left")
        .withColumn("_key", norm_key("regime_alimentaire"))
        .join(near, F.col("_key") == near["_near_key"], "left")
    )
    unknown = ~is_missing("regime_alimentaire") & F.col("_known").isNull()
    labels = [
        F.when(is_missing("age"), F.lit("missing_age")),
        F.when(is_missing("sexe"), F.lit("missing_sexe")),
        F.when(is_missing("poids"), F.lit("missing_poids")),
        F.when(is_missing("regime_alimentaire"), F.lit("missing_regime")),
        F.when(~is_missing("age") & truncated_int("age").isNull(), F.lit("bad_age")),
        F.when(~is_missing("poids") & read_decimal("poids").isNull(), F.lit("bad_poids")),
        F.when(~is_missing("sexe") & ~F.col("sexe").isin("M", "F"), F.lit("bad_sexe")),
        F.when(unknown, F.lit("unknown_diet")),
        F.when(unknown & F.col("_near_key").isNotNull(), F.lit("near_diet")),
    ]
    issues = F.array_sort(F.array_distinct(F.filter(F.array(*labels), lambda x: x.isNotNull())))
    return (
        tagged.select("utilisateur_id", issues.alias("issues"))
        .filter(F.size("issues") > 0)
        .select(F.col("utilisateur_id").cast("bigint"), "issues")
    )


def user_diet_match_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean users matched to a resolved diet exactly, or by a tolerant name key."""
    users = clean_users(spark, data_dir).select("utilisateur_id", "regime_alimentaire")
    diets = resolve_diets(spark, data_dir).select("regime")
    exact, _ = dt.broadcast_if_small(diets.select(F.col("regime").alias("_exact")))
    by_key = diets.groupBy(norm_key("regime").alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("regime").alias("_one")
    )
    by_key, _ = dt.broadcast_if_small(by_key)
    m = (
        users.join(exact, users["regime_alimentaire"] == exact["_exact"], "left")
        .withColumn("_ukey", norm_key("regime_alimentaire"))
        .join(by_key, F.col("_ukey") == by_key["_key"], "left")
    )
    method = (
        F.when(F.col("_exact").isNotNull(), "exact")
        .when(F.col("_n") == 1, "normalized")
        .when(F.col("_n") > 1, "ambiguous")
        .otherwise("none")
    )
    matched = (
        F.when(F.col("_exact").isNotNull(), F.col("_exact"))
        .when(F.col("_n") == 1, F.col("_one"))
    )
    return m.select("utilisateur_id", "regime_alimentaire", matched.alias("matched_regime"), method.alias("method"))


# Delimited exports of the diet and user tables.

def _as_text(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def scan_diets_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the diet table as a comma-separated export and read it back by header as text.

    Exercises the diet reader on the real table: values come back as
    written, except that empty text reads as null, as in any headed CSV.
    """
    folder = folder or work_path(spark, "diets_csv")
    write_export(_as_text(raw_diets(spark, data_dir)), folder)
    return read_diets_csv(spark, folder)


def scan_users_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the user table as a comma-separated export and read it back by header as text.

    Ids and sign-up times return in their text form; empty text reads as null.
    """
    folder = folder or work_path(spark, "users_csv")
    write_export(_as_text(raw_users(spark, data_dir)), folder)
    return read_users_csv(spark, folder)


# Single steps of the diet and user chains.

def drop_incomplete_diets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diet rows with no null field."""
    return dt.drop_incomplete_diets(raw_diets(spark, data_dir))


def require_diet_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw diet rows with the name and all four caps present."""
    return dt.require_diet_fields(raw_diets(spark, data_dir).select(*dt.DIET_COLUMNS))


def strip_cap_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete diet rows with every ``;`` removed from the caps."""
    return dt.strip_cap_separators(dt.drop_incomplete_diets(raw_diets(spark, data_dir)))


def cast_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete diet rows with separator-free caps cast to integers."""
    return dt.cast_caps(dt.strip_cap_separators(dt.drop_incomplete_diets(raw_diets(spark, data_dir))))


def drop_incomplete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw user rows with no null or empty field."""
    return dt.drop_incomplete_users(raw_users(spark, data_dir))


def join_users_diets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean users joined to clean diet rows by exact name, all columns."""
    return dt.join_users_diets(clean_users(spark, data_dir), clean_diets(spark, data_dir))
