"""Laws of the sampling and menu jobs: sizes, eligibility, caps and reproducibility."""

import math

from table_checks import rows_of
from pyspark.sql import functions as F

from platewise.operators import catalogue as cat
from platewise.operators import diets as dt
from platewise.operators import menus as mn
from platewise.plans import catalogue, diets, menus
from platewise.sources.sinks import link_table_at


def test_sample_size_within_bound(spark, mid_dir):
    n = catalogue.clean_products(spark, mid_dir).count()
    k = menus.sample_products(spark, mid_dir).count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_sample_keeps_copies_independently(spark):
    # Made-up rows: one product repeated 3000 times and a few others.
    rows = [("1", "Same", "France", "a", 10.0, 1.0, 1.0, 1.0, 0.1)] * 3000
    rows += [(str(i), f"P{i}", "Spain", "b", 20.0, 2.0, 2.0, 2.0, 0.2) for i in range(100)]
    df = spark.createDataFrame(rows, cat.CLEAN_SCHEMA)
    kept = mn.sample_entries(mn.catalogue_entries(df)).filter(F.col("code") == "1").count()
    assert abs(kept - 300) <= 4 * math.sqrt(0.09 * 3000) + 1


def test_hot_copy_group_is_expanded_in_chunks(spark):
    rows = [("1", "Same", "France", "a", 10.0, 1.0, 1.0, 1.0, 0.1)] * 9000
    df = spark.createDataFrame(rows, cat.CLEAN_SCHEMA)
    entries = mn.catalogue_entries(df)
    got = sorted(r.copy_no for r in entries.select("copy_no").collect())
    assert got == list(range(1, 9001))


def test_sample_ignores_partitioning(spark, small_dir):
    a = menus.sample_products(spark, small_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = menus.sample_products(spark, small_dir)
        assert rows_of(a) == rows_of(b)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_weekly_menu_laws(spark, small_dir, tmp_path):
    week = menus.shared_weekly_menu(spark, small_dir, str(tmp_path / "w1"))
    rows = week.collect()
    per_day = {}
    for r in rows:
        per_day.setdefault(r.jour, []).append(r)
    assert set(per_day) <= set(range(1, 8))
    assert all(len(v) <= 7 for v in per_day.values())
    assert rows_of(spark.sql("SELECT * FROM table_menu_hebdomadaire")) == rows_of(week)
    union = menus.union_daily_menus(spark, small_dir)
    assert rows_of(union) == rows_of(week)
    assert rows_of(menus.daily_menu(spark, small_dir, 3)) == rows_of(week.filter("jour = 3"))
    other = menus.weekly_menu(spark, small_dir, seed=7)
    assert rows_of(other) != rows_of(week)


def test_empty_pool_gives_empty_menu(spark):
    empty = spark.createDataFrame([], cat.CLEAN_SCHEMA)
    out = mn.shared_menu(mn.catalogue_entries(empty), list(range(1, 8)))
    assert out.count() == 0
    assert out.columns == cat.CLEAN_COLUMNS + ["jour"]


def test_personalized_menu_laws(spark, odd_dir):
    menu = menus.personalized_menu(spark, odd_dir)
    eligible = diets.eligible_products(spark, odd_dir)
    n = {r.regime: r.n for r in eligible.groupBy("regime").agg(F.count("*").alias("n")).collect()}
    users = {r.utilisateur_id: r.regime_alimentaire for r in diets.clean_users(spark, odd_dir).collect()}
    rows = menu.collect()
    per_day = {}
    for r in rows:
        per_day.setdefault((r.utilisateur_id, r.jour), []).append(r)
    for (u, j), items in per_day.items():
        regime = users[u]
        assert len(items) == min(7, n[regime])
        assert sorted(i.slot for i in items) == list(range(1, len(items) + 1))
    matched = {u for u, reg in users.items() if n.get(reg, 0) > 0}
    assert {u for u, _ in per_day} == matched
    assert all(len({j for (uu, j) in per_day if uu == u}) == 7 for u in list(matched)[:50])
    e = eligible.withColumnRenamed("regime", "regime_alimentaire")
    cond = [menu[c].eqNullSafe(e[c]) for c in ["regime_alimentaire"] + cat.CLEAN_COLUMNS]
    bad = menu.join(e, cond, "left_anti")
    assert bad.count() == 0


def test_personalized_menu_ignores_partitioning_and_follows_seed(spark, small_dir):
    a = rows_of(menus.personalized_menu(spark, small_dir))
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        b = rows_of(menus.personalized_menu(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    assert a != rows_of(menus.personalized_menu(spark, small_dir, seed=1))


def test_portions_respect_caps(spark, odd_dir):
    fitted = menus.fit_daily_caps(spark, odd_dir).collect()
    caps = {r.regime: r for r in diets.resolve_diets(spark, odd_dir).collect()}
    users = {r.utilisateur_id: r.regime_alimentaire for r in diets.clean_users(spark, odd_dir).collect()}
    assert fitted
    for r in fitted:
        c = caps[users[r.utilisateur_id]]
        assert 14 <= r.portion_g <= 100
        assert r.carbohydrates_g <= c.max_glucides_g
        assert r.proteins_g <= c.max_proteines_g
        assert r.fat_g <= c.max_lipides_g
        assert r.energy_kcal <= c.max_calories
        if r.portion_g < 100:
            p = r.portion_g
            up = [r.carbohydrates_g / p * (p + 1) > c.max_glucides_g,
                  r.proteins_g / p * (p + 1) > c.max_proteines_g,
                  r.fat_g / p * (p + 1) > c.max_lipides_g,
                  r.energy_kcal / p * (p + 1) > c.max_calories]
            assert any(up)


def test_zero_total_does_not_bind(spark):
    items = spark.createDataFrame(
        [(1, 1, 0.0, 0.0, 0.0, 50.0, 0.0, 10, 10, 10, 100)],
        "utilisateur_id long, jour int, carbohydrates_100g double, proteins_100g double, "
        "fat_100g double, energy_100g double, salt_100g double, max_glucides_g int, "
        "max_proteines_g int, max_lipides_g int, max_calories int",
    )
    assert mn.fit_portions(items).collect()[0].portion_g == 100


def test_publish_is_idempotent_and_links_complete(spark, small_dir, tmp_path):
    out = str(tmp_path / "pub")
    first = rows_of(menus.publish_user_menus(spark, small_dir, out))
    links1 = rows_of(spark.table(link_table_at(spark, f"{out}/links")))
    second = rows_of(menus.publish_user_menus(spark, small_dir, out))
    links2 = rows_of(spark.table(link_table_at(spark, f"{out}/links")))
    assert first == second and links1 == links2
    users = {r[0] for r in first}
    assert len(links1) == 7 * len(users)
    assert all(m == u * 7 + j - 1 for u, m, j in links1)
    no_menu = spark.read.parquet(out + "/no_menu").count()
    assert no_menu + len(users) == spark.read.parquet(small_dir + "/user_profiles.parquet").count()


def test_links_are_stored_without_reading_the_menus_back(spark, tmp_path, monkeypatch):
    # Made-up tables: one user comes twice, one follows an unknown diet, one a diet that allows nothing.
    nutrients = ", ".join(f"'1' {n}" for n in cat.NUTRIENTS)
    spark.range(3).selectExpr("cast(id AS string) code", "'n' product_name", "'France' countries_en", "'a' nutriscore_grade",
                              *nutrients.split(", ")).write.parquet(str(tmp_path / "food_products.parquet"))
    spark.createDataFrame([("D", "9", "9", "9", "900"), ("none", "0", "9", "9", "900")],
                          "regime string, max_glucides_g string, max_proteines_g string, max_lipides_g string, max_calories string"
                          ).write.parquet(str(tmp_path / "diet_caps.parquet"))
    users = [(1, "30", "F", "60", "D"), (1, "30", "F", "60", "D"), (2, "30", "F", "60", "E"), (3, "30", "F", "60", "none"), (4, None, "F", "60", "D"), (5, "30", "M", "60", "D")]
    spark.createDataFrame(users, "utilisateur_id long, age string, sexe string, poids string, regime_alimentaire string"
                          ).write.parquet(str(tmp_path / "user_profiles.parquet"))
    sources = []
    insert = menus.insert_links
    monkeypatch.setattr(menus, "insert_links", lambda s, links, name: (sources.extend(links.inputFiles()), insert(s, links, name)))
    out = str(tmp_path / "out")
    published = menus.publish_user_menus(spark, str(tmp_path), out)
    days = rows_of(published.select("utilisateur_id", "menu_id", "jour").distinct())
    assert days == [(u, u * 7 + j - 1, j) for u in (1, 5) for j in range(1, 8)]
    assert rows_of(spark.table(link_table_at(spark, f"{out}/links"))) == days
    assert sources and not [f for f in sources if "/menus/" in f]


def test_compliance_check_finds_nothing_in_published_menus(spark, small_dir):
    assert menus.menu_cap_compliance_check(spark, small_dir).count() == 0


def test_compliance_check_reports_breaks(spark):
    published = spark.createDataFrame(
        [(1, 30, "F", 60.0, "D", 7, 1, 1, "c", "n", "x", "a", 500.0, 1.0, 1.0, 1.0, 0.0, 100),
         (1, 30, "F", 60.0, "D", 7, 1, 2, "c", "n", "x", "a", 500.0, 1.0, 1.0, 1.0, 0.0, 100)],
        menus.PUBLISHED_SCHEMA,
    )
    caps = spark.createDataFrame([("D", 100, 100, 100, 800)], "regime string, max_glucides_g int, "
                                 "max_proteines_g int, max_lipides_g int, max_calories int")
    bad = menus.compliance_violations(published, caps).collect()
    assert [(r.nutrient, r.total, r.cap) for r in bad] == [("energy", 1000.0, 800)]


def test_link_table_creation_keeps_stored_links(spark, small_dir):
    out = {r.column_name: (r.data_type, r.n_rows) for r in menus.create_link_table_job(spark, small_dir).collect()}
    assert {k: v[0] for k, v in out.items()} == {"utilisateur_id": "bigint", "menu_id": "bigint", "jour": "int"}
    links = menus.user_menu_links(spark, small_dir).select("utilisateur_id", "jour").distinct().count()
    assert links > 0 and {v[1] for v in out.values()} == {links}


def test_csv_sink_and_view_give_the_weekly_menu(spark, small_dir):
    week = rows_of(menus.weekly_menu(spark, small_dir))
    assert week
    assert rows_of(menus.sink_menu_csv(spark, small_dir)) == week
    assert rows_of(menus.menu_sql_view(spark, small_dir)) == week


def test_limit_takes_first_sampled_entries(spark, small_dir):
    top = menus.limit_products(spark, small_dir)
    sample = rows_of(menus.sample_products(spark, small_dir))
    got = rows_of(top)
    assert len(got) == min(7, len(sample))
    remaining = list(sample)
    for r in got:
        remaining.remove(r)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert rows_of(menus.limit_products(spark, small_dir)) == got
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_menu_details_carry_links_and_portions(spark, small_dir):
    details = menus.user_menu_details(spark, small_dir).toPandas()
    items = menus.personalized_menu(spark, small_dir).toPandas()
    portions = menus.fit_daily_caps(spark, small_dir).toPandas()
    key = ["utilisateur_id", "jour", "slot"]
    assert not details.duplicated(key).any() and len(details) == len(items)
    assert (details.menu_id == details.utilisateur_id * 7 + details.jour - 1).all()
    merged = details.merge(portions, on=["utilisateur_id", "jour"], suffixes=("", "_day"))
    assert len(merged) == len(details) and (merged.portion_g == merged.portion_g_day).all()
    both = details.merge(items, on=key, suffixes=("", "_item"))
    assert len(both) == len(items) and (both.code.fillna("") == both.code_item.fillna("")).all()


def test_portion_at_an_exact_cap_does_not_depend_on_row_order(spark):
    # Made-up day: 0.7 + 0.1 + 0.2 + ... add up to the cap at 50 g, but not in every order of doubles.
    parts = [18.57, 40.01, 61.3, 33.12, 47.0, 29.9, 30.1]
    for order in (parts, parts[::-1], sorted(parts)):
        rows = [(1, 1, slot, v, 0.0, 0.0, 1.0, 0.0, 130, 9, 9, 900) for slot, v in enumerate(order, 1)]
        items = spark.createDataFrame(rows, (
            "utilisateur_id long, jour int, slot int, carbohydrates_100g double, proteins_100g double, fat_100g double, "
            "energy_100g double, salt_100g double, max_glucides_g int, max_proteines_g int, max_lipides_g int, max_calories int"))
        day = mn.fit_portions(items).first()
        assert (day.portion_g, day.carbohydrates_g) == (50, 130.0)
        assert {r.portion_g for r in mn.with_portions(items).collect()} == {50}


def test_a_diet_ranks_no_more_pairs_than_its_users_need(spark):
    products = spark.range(30_000).selectExpr(
        "cast(id as string) code", "'n' product_name", "'France' countries_en", "'a' nutriscore_grade", "100D energy_100g",
        "1D fat_100g", "1D carbohydrates_100g", "1D proteins_100g", "0D salt_100g")
    diets = spark.createDataFrame([("many", 9, 9, 9, 900), ("few", 9, 9, 9, 900), ("none", 0, 9, 9, 900)],
                                  "regime string, max_glucides_g int, max_proteines_g int, max_lipides_g int, max_calories int")
    places = spark.createDataFrame([("many", 10**6), ("few", 49)], "regime string, places long")
    pool, sizes, _ = mn.numbered_pool(products, diets, places, 64)
    n = {r.regime: r.n for r in sizes.collect()}
    assert n.keys() == {"many", "few"} and n["many"] == 30_000 and 800 < n["few"] < 1200
    assert sorted(r.pos for r in pool.where("regime = 'few'").collect()) == list(range(1, n["few"] + 1))
    other = mn.numbered_pool(products.repartition(7), diets, places, 64, seed=1)[1]
    assert {r.regime: r.n for r in other.collect()}["few"] != n["few"]


def test_repeats_beyond_the_copies_of_a_row_are_found(spark):
    def row(user, slot, code, name="n"):
        return (user, 30, "F", 60.0, "D", user * 7, 1, slot, code, name, None, "a", 5.0, 1.0, 1.0, 1.0, 0.0, 100)

    published = spark.createDataFrame(
        [row(1, 1, "twice"), row(1, 2, "twice"), row(2, 1, "once"), row(2, 2, "once"), row(3, 1, "once"), row(4, 1, "gone")],
        menus.PUBLISHED_SCHEMA)
    products = published.where("code = 'twice' OR utilisateur_id = 3").select(*cat.CLEAN_COLUMNS)
    assert rows_of(menus.repeated_entries(published, products)) == [(2, 1), (4, 1)]
