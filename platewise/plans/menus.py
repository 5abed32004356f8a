"""Menu jobs: samples, shared and personalised menus, portions, links and checks."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from platewise.operators import catalogue as cat
from platewise.operators import diets as dt
from platewise.operators import menus as mn
from platewise.operators.entries import COPY_COL, pool_entries
from platewise.operators.scalars import with_scalar
from platewise.session import materialize, work_path
from platewise.sources.sinks import (
    create_link_table,
    insert_links,
    link_table_at,
    read_csv,
    write_csv,
    write_parquet,
)
from platewise.sources.tables import read_catalogue_tsv, read_delimited
from platewise.plans.catalogue import clean_products, raw_products
from platewise.plans.diets import clean_users, raw_diets, raw_users, resolve_diets

MENU_VIEW = "table_menu_hebdomadaire"
MENU_SCHEMA = cat.CLEAN_SCHEMA + ", jour int"
PUBLISHED_SCHEMA = (
    "utilisateur_id bigint, age int, sexe string, poids double, regime_alimentaire string, "
    "menu_id bigint, jour int, slot int, " + cat.CLEAN_SCHEMA + ", portion_g int"
)


# Samples

def sample_products(spark: SparkSession, data_dir: str, fraction: float = mn.FRACTION,
                    seed: int = mn.SEED) -> DataFrame:
    """Each clean product row kept independently with probability ``fraction``."""
    entries = mn.catalogue_entries(clean_products(spark, data_dir))
    return mn.sample_entries(entries, fraction, seed).select(*cat.CLEAN_COLUMNS)


def stratified_grade_sample(spark: SparkSession, data_dir: str, m: int = 1000,
                            seed: int = mn.SEED) -> DataFrame:
    """About ``m`` clean rows per grade: a grade of c rows keeps each with probability min(1, m / c)."""
    clean = clean_products(spark, data_dir).withColumn("grade", cat.normalized_grade())
    counts = clean.groupBy("grade").agg(F.count(F.lit(1)).alias("_c"))
    counts, _ = dt.broadcast_if_small(counts)
    entries = pool_entries(clean, cat.CLEAN_COLUMNS + ["grade"]).join(counts, "grade")
    u = (mn.entry_hash(seed, "strata", "grade") % F.lit(2**53)).cast("double") / F.lit(float(2**53))
    keep = u < F.least(F.lit(1.0), F.lit(float(m)) / F.col("_c"))
    return entries.filter(keep).select(*cat.CLEAN_COLUMNS, "grade")


def menu_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected catalogue rows with all five nutrients readable, before range checks."""
    typed = cat.cast_nutrients(cat.project_products(raw_products(spark, data_dir)))
    return typed.dropna(subset=cat.NUTRIENTS)


def limit_products(spark: SparkSession, data_dir: str, items: int = mn.ITEMS,
                   seed: int = mn.SEED) -> DataFrame:
    """The first ``items`` entries of the product sample in hash order (a top-k, no full sort)."""
    entries = mn.sample_entries(mn.catalogue_entries(clean_products(spark, data_dir)), seed=seed)
    order = mn.entry_hash(seed, "limit")
    return entries.orderBy(order, *cat.CLEAN_COLUMNS, COPY_COL).limit(items).select(*cat.CLEAN_COLUMNS)


# Shared menu

def daily_menu(spark: SparkSession, data_dir: str, jour: int = 1, seed: int = mn.SEED,
               items: int = mn.ITEMS, fraction: float = mn.FRACTION) -> DataFrame:
    """The shared menu of one day: up to ``items`` rows of that day's sample."""
    entries = mn.catalogue_entries(clean_products(spark, data_dir))
    return mn.shared_menu(entries, [jour], items, fraction, seed)


def weekly_menu(spark: SparkSession, data_dir: str, seed: int = mn.SEED, days: int = mn.DAYS,
                items: int = mn.ITEMS, fraction: float = mn.FRACTION) -> DataFrame:
    """Seven shared daily menus in one pass over the pool (lazy, not stored)."""
    entries = mn.catalogue_entries(clean_products(spark, data_dir))
    return mn.shared_menu(entries, list(range(1, days + 1)), items, fraction, seed)


def union_daily_menus(spark: SparkSession, data_dir: str, seed: int = mn.SEED,
                      days: int = mn.DAYS) -> DataFrame:
    """The daily menus appended one after another, repeats kept (equals the weekly menu)."""
    return reduce(DataFrame.unionByName, [daily_menu(spark, data_dir, d, seed) for d in range(1, days + 1)])


def tag_day(spark: SparkSession, data_dir: str, jour: int = 1) -> DataFrame:
    """Clean products tagged with a constant day number."""
    return mn.tag_day(clean_products(spark, data_dir), jour)


def publish_shared_menu(spark: SparkSession, menu: DataFrame, output_dir: str,
                        view: str = MENU_VIEW) -> DataFrame:
    """Store the menu as headed CSV (replacing the folder) and expose it as a SQL view."""
    write_csv(menu, output_dir)
    stored = read_csv(spark, output_dir, MENU_SCHEMA)
    stored.createOrReplaceTempView(view)
    return spark.table(view)


def shared_weekly_menu(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       seed: int = mn.SEED) -> DataFrame:
    """Draw the shared week, store it as CSV and query it back through its SQL view."""
    output_dir = output_dir or work_path(spark, "shared_weekly_menu")
    return publish_shared_menu(spark, weekly_menu(spark, data_dir, seed), output_dir)


def sink_menu_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shared week as headed CSV and read the folder back with its schema."""
    folder = work_path(spark, "menu_csv")
    write_csv(weekly_menu(spark, data_dir), folder)
    return read_csv(spark, folder, MENU_SCHEMA)


def menu_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared week registered as a view and selected through SQL."""
    weekly_menu(spark, data_dir).createOrReplaceTempView(MENU_VIEW)
    return spark.sql(f"SELECT * FROM {MENU_VIEW}")


# Personalised menus

def _days(spark: SparkSession, data_dir: str, seed: int, days: int = mn.DAYS, columns: list[str] = cat.CLEAN_COLUMNS,
          about: list[str] | None = None) -> DataFrame:
    """The planned days of all matched users: the user columns ``about`` (with diet caps by default) and ``items`` with ``columns``."""
    diets = resolve_diets(spark, data_dir)
    small = dt.is_small(diets)
    users = mn.matched_users(clean_users(spark, data_dir), diets, small)
    return mn.plan_days(users, clean_products(spark, data_dir), diets, days, seed=seed, small=small, columns=columns, about=about)[0]


def _items(spark: SparkSession, data_dir: str, seed: int, days: int = mn.DAYS, columns: list[str] = cat.CLEAN_COLUMNS,
           about: list[str] | None = None) -> DataFrame:
    """Drawn items with the user's columns ``about`` (all and the diet caps by default), ``jour``, ``slot`` and product ``columns``."""
    return mn.menu_items(_days(spark, data_dir, seed, days, columns, about))


def _link_days(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """The planned days for links, which name users and days only."""
    return _days(spark, data_dir, seed, columns=["code"], about=["utilisateur_id"])


def personalized_menu(spark: SparkSession, data_dir: str, seed: int = mn.SEED) -> DataFrame:
    """A seven-day menu per matched user, drawn from the products eligible for their diet."""
    return _items(spark, data_dir, seed, about=["utilisateur_id", "regime_alimentaire"]).select(
        F.col("utilisateur_id").cast("bigint"),
        "regime_alimentaire",
        F.col("jour").cast("int"),
        F.col("slot").cast("int"),
        *cat.CLEAN_COLUMNS,
    )


def multi_week_menus(spark: SparkSession, data_dir: str, weeks: int = 4, seed: int = mn.SEED) -> DataFrame:
    """Several consecutive weeks per user, days numbered 1..7 * weeks, fresh draw each day."""
    days = mn.DAYS * weeks
    return _items(spark, data_dir, seed, days, ["code", "product_name"], ["utilisateur_id"]).select(
        F.col("utilisateur_id").cast("bigint"),
        F.col("jour").cast("int"),
        F.col("slot").cast("int"),
        (F.col("utilisateur_id") * days + F.col("jour") - 1).cast("bigint").alias("menu_id"),
        "code",
        "product_name",
    )


def fit_daily_caps(spark: SparkSession, data_dir: str, seed: int = mn.SEED) -> DataFrame:
    """Per user-day: item count, common portion in grams and portioned nutrient totals."""
    return mn.fit_days(_days(spark, data_dir, seed, columns=cat.NUTRIENTS, about=["utilisateur_id", *dt.CAPS]))


def user_menu_links(spark: SparkSession, data_dir: str, seed: int = mn.SEED) -> DataFrame:
    """One link row per user and day of a drawn menu."""
    return mn.menu_links(_link_days(spark, data_dir, seed))


def user_menu_details(spark: SparkSession, data_dir: str, seed: int = mn.SEED) -> DataFrame:
    """Published menu rows: user columns, menu id, day, slot, product and portion."""
    return mn.menu_rows(_days(spark, data_dir, seed))


def no_menu_reasons(users_raw: DataFrame, users: DataFrame, diets_raw: DataFrame,
                    diets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Users who get no menu, with the first reason in this order:
    ``incomplete_profile``, ``unknown_diet``, ``malformed_diet``, ``no_eligible_product``.

    ``sizes`` has a row for every diet with eligible products.
    """
    clean_ids = users.select("utilisateur_id", F.lit(True).alias("_clean"))
    # Every diet-side table below has at most one row per raw diet row.
    small = dt.is_small(diets_raw)
    names, _ = dt.broadcast_if_small(diets_raw.select(F.col("regime").alias("_named")).distinct(), small=small)
    resolved, _ = dt.broadcast_if_small(diets.select(F.col("regime").alias("_resolved")), small=small)
    counts = sizes.select(F.col("regime").alias("_counted"), F.lit(True).alias("_n"))
    counts, _ = dt.broadcast_if_small(counts, small=small)
    r = F.col("regime_alimentaire")
    tagged = (
        users_raw.select(F.col("utilisateur_id").cast("bigint"), "regime_alimentaire")
        .join(clean_ids, "utilisateur_id", "left")
        .join(names, r == names["_named"], "left")
        .join(resolved, r == resolved["_resolved"], "left")
        .join(counts, r == counts["_counted"], "left")
    )
    reason = (
        F.when(F.col("_clean").isNull(), "incomplete_profile")
        .when(F.col("_named").isNull(), "unknown_diet")
        .when(F.col("_resolved").isNull(), "malformed_diet")
        .when(F.col("_n").isNull(), "no_eligible_product")
    )
    return tagged.select("utilisateur_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def unmatched_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user who gets no personalised menu, with the first reason that stops them."""
    diets_raw = raw_diets(spark, data_dir)
    diets = dt.resolve_diets(dt.clean_diets(diets_raw))
    sizes = dt.eligible_pairs(clean_products(spark, data_dir), diets).groupBy("regime").count()
    return no_menu_reasons(raw_users(spark, data_dir), clean_users(spark, data_dir), diets_raw, diets, sizes)


def read_input(spark: SparkSession, path: str, own_files: bool = False) -> DataFrame:
    """A Parquet table, or a headed export with every column as text: tab-separated when named ``.tsv``, else by commas.

    Quotes are ordinary characters in tab-separated exports, as public sources
    ship them. ``own_files`` are files that this library wrote (``write_csv``).
    """
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    tabs = path.endswith(".tsv")
    if own_files:
        return read_csv(spark, path, sep="\t" if tabs else ",")
    return read_catalogue_tsv(spark, path) if tabs else read_delimited(spark, path)


def publish(spark: SparkSession, catalogue_path: str, diets_path: str, users_path: str,
            output_dir: str, seed: int = mn.SEED, link_table: str | None = None, own_files: bool = False,
            written: Observation | None = None) -> DataFrame:
    """Whole flow from the three raw inputs to stored menus, links and a no-menu report.

    Inputs are Parquet tables, tab-separated (``.tsv``) or comma-separated
    exports (see :func:`read_input`). Under ``output_dir`` it writes ``menus`` (headed CSV, packed with gzip, replaced on
    each run), ``links`` (the location of the link table, created when absent
    and only appended with links not yet stored) and ``no_menu`` (users who
    get no menu, with the reason). A rerun with the same inputs leaves the
    same stored rows. Returns the stored menus; ``written`` gets their number as ``n_rows``.
    """
    products = cat.clean_products(read_input(spark, catalogue_path, own_files))
    diets_raw = read_input(spark, diets_path, own_files)
    diets = dt.resolve_diets(dt.clean_diets(diets_raw))
    users_raw = read_input(spark, users_path, own_files)
    users = dt.clean_users(users_raw)

    small = dt.is_small(diets)
    matched = mn.matched_users(users, diets, small)
    days, sizes = mn.plan_days(matched, products, diets, seed=seed, small=small)
    menus_dir = os.path.join(output_dir, "menus")
    rows = mn.menu_rows(days)
    if written is not None:
        rows = rows.observe(written, F.count(F.lit(1)).alias("n_rows"))
    write_csv(rows, menus_dir, compression="gzip")
    stored = read_csv(spark, menus_dir, PUBLISHED_SCHEMA)

    links_dir = os.path.join(output_dir, "links")
    link_table = link_table or link_table_at(spark, links_dir)
    create_link_table(spark, links_dir, link_table)
    insert_links(spark, mn.menu_links(mn.served_days(matched, sizes, small=small)), link_table)

    write_parquet(no_menu_reasons(users_raw, users, diets_raw, diets, sizes), os.path.join(output_dir, "no_menu"))
    return stored


def publish_user_menus(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       seed: int = mn.SEED) -> DataFrame:
    """Publish personalised menus from the catalogue, diet and user tables of a data folder."""
    output_dir = output_dir or work_path(spark, "publish_user_menus")
    def table(name: str) -> str:
        return os.path.join(data_dir, f"{name}.parquet")

    return publish(spark, table("food_products"), table("diet_caps"), table("user_profiles"), output_dir, seed)


def link_table_insert(spark: SparkSession, data_dir: str, location: str | None = None,
                      seed: int = mn.SEED) -> DataFrame:
    """Create the link table and insert each matched user's seven links twice; return its contents."""
    location = location or work_path(spark, "links")
    name = link_table_at(spark, location)
    links = materialize(mn.menu_links(_link_days(spark, data_dir, seed)), "links_to_add")
    for _ in range(2):
        create_link_table(spark, location, name)
        insert_links(spark, links, name)
    return spark.table(name)


def create_link_table_job(spark: SparkSession, data_dir: str, seed: int = mn.SEED) -> DataFrame:
    """Create the link table, fill it from the drawn menus, create it again; describe what is stored.

    The second creation must keep the table and its rows. Returns one row
    per column (name and type) with ``n_rows``, the number of stored links.
    """
    location = work_path(spark, "link_table")
    name = link_table_at(spark, location)
    create_link_table(spark, location, name)
    insert_links(spark, mn.menu_links(_link_days(spark, data_dir, seed)), name)
    table = create_link_table(spark, location, name)
    rows = [(f.name, f.dataType.simpleString()) for f in table.schema.fields]
    columns = spark.createDataFrame(rows, "column_name string, data_type string")
    return with_scalar(columns, table.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def compliance_violations(published: DataFrame, diets: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """User-days of published menus breaking a cap or the menu structure.

    A capped nutrient breaks when its portioned total exceeds the cap by more
    than ``tolerance`` relative. Structure breaks (nutrient ``structure``)
    are more than seven items in a day, a repeated slot, or one product row
    used more often in a day than the catalogue holds copies of it.
    """
    d, _ = dt.broadcast_if_small(diets)
    rows = published.join(d, published["regime_alimentaire"] == d["regime"], "left")
    factor = F.col("portion_g") / F.lit(100.0)
    names = {"max_glucides_g": "carbohydrates", "max_proteines_g": "proteins",
             "max_lipides_g": "fat", "max_calories": "energy"}
    per_day = rows.groupBy("utilisateur_id", "jour").agg(
        *[F.sum(F.col(n) * factor).alias(f"_t_{cap}") for cap, n in dt.CAP_NUTRIENT.items()],
        *[F.first(cap).alias(cap) for cap in dt.CAPS],
        F.count(F.lit(1)).alias("_items"),
        F.size(F.collect_set("slot")).alias("_slots"),
    )
    checks = F.explode(F.array(*[
        F.struct(F.lit(names[cap]).alias("nutrient"), F.col(f"_t_{cap}").alias("total"), F.col(cap).alias("cap"))
        for cap in dt.CAPS
    ])).alias("c")
    over = (
        per_day.select("utilisateur_id", "jour", checks)
        .select("utilisateur_id", "jour", "c.*")
        .filter(F.col("cap").isNull() | (F.col("total") > F.col("cap") * (1 + tolerance)))
    )
    shape_bad = per_day.filter((F.col("_items") > 7) | (F.col("_slots") < F.col("_items"))).select(
        "utilisateur_id", "jour"
    )
    return over.select(
        F.col("utilisateur_id").cast("bigint"), F.col("jour").cast("int"), "nutrient",
        F.col("total").cast("double"), F.col("cap").cast("int"),
    ).unionByName(
        shape_bad.select(
            F.col("utilisateur_id").cast("bigint"), F.col("jour").cast("int"),
            F.lit("structure").alias("nutrient"), F.lit(None).cast("double").alias("total"),
            F.lit(None).cast("int").alias("cap"),
        )
    )


def repeated_entries(published: DataFrame, products: DataFrame) -> DataFrame:
    """User-days using one product row more often than the catalogue holds copies of it.

    Only days that hold some row twice, and products that the catalogue lacks,
    are looked up; a hash per row tells which days these are.
    """
    def same(a: DataFrame, b: DataFrame) -> Column:
        return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in cat.CLEAN_COLUMNS])

    day = ["utilisateur_id", "jour"]
    copies = products.groupBy(*cat.CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    rows = published.select(*cat.CLEAN_COLUMNS).distinct()
    unknown, _ = dt.broadcast_if_small(materialize(rows.join(copies, same(rows, copies), "left_anti"), "unknown_products"))
    different = F.size(F.collect_set(F.xxhash64(*cat.CLEAN_COLUMNS)))
    doubtful = published.groupBy(*day).agg(F.count(F.lit(1)).alias("_items"), different.alias("_different"))
    doubtful, _ = dt.broadcast_if_small(materialize(doubtful.where("_different < _items").select(*day), "days_with_repeats"))
    used = published.join(doubtful, day, "left_semi").groupBy(*day, *cat.CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("_used")).where("_used > 1")
    over = used.join(copies, same(used, copies)).where("_used > _copies").select(*day)
    return over.unionByName(published.join(unknown, same(published, unknown), "left_semi").select(*day)).distinct()


def menu_cap_compliance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish menus, then report any user-day whose portioned totals break a cap."""
    published = publish_user_menus(spark, data_dir)
    diets = resolve_diets(spark, data_dir)
    bad = compliance_violations(published, diets)
    reused = repeated_entries(published, clean_products(spark, data_dir)).select(
        F.col("utilisateur_id").cast("bigint"), F.col("jour").cast("int"),
        F.lit("structure").alias("nutrient"), F.lit(None).cast("double").alias("total"),
        F.lit(None).cast("int").alias("cap"),
    )
    return bad.unionByName(reused).distinct()
