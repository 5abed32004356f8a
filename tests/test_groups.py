"""Menus drawn in groups of products: whole days for rare diets, and nothing moved after the draw."""

from collections import Counter

from platewise.operators import groups
from platewise.operators import menus as mn
from platewise.plans import menus


def test_menus_are_not_shuffled_once_drawn(spark, small_dir):
    plan = menus.user_menu_details(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    after = plan.split("FlatMapCoGroupsInArrow")[0]
    assert after != plan and not any(step in after for step in ("Join", "Window", "Aggregate", "Sort"))


def test_rare_diets_and_crowded_groups_get_whole_days(spark):
    products = spark.range(1200).selectExpr(
        "cast(id as string) code", "'n' product_name", "'France' countries_en", "'a' nutriscore_grade",
        "IF(id < 5, 1D, IF(id < 60, 5D, 50D)) energy_100g", "0D fat_100g", "0D carbohydrates_100g", "0D proteins_100g", "0D salt_100g")
    caps = "regime string, max_glucides_g int, max_proteines_g int, max_lipides_g int, max_calories int"
    diets = spark.createDataFrame([("five", 9, 9, 9, 1), ("sixty", 9, 9, 9, 5), ("all", 9, 9, 9, 900), ("none", 9, 9, 9, 0)], caps)
    names = spark.createDataFrame([("five",), ("sixty",), ("all",), ("none",)], "regime_alimentaire string")
    users = mn.matched_users(spark.range(50).withColumnRenamed("id", "n").crossJoin(names).selectExpr(
        "xxhash64(n, regime_alimentaire) % 1000000 utilisateur_id", "regime_alimentaire"), diets)
    entries = mn.stored_entries(products, 1, "pool")
    sizes = groups.group_sizes(entries, diets, group=100, enough=20)
    assert {r.regime: (r.n, r.shared) for r in sizes.collect()} == {"five": (5, False), "sixty": (60, False), "all": (1200, True)}
    rows = mn.menu_items(mn.draw_days(users, entries, sizes, diets, seed=1)).collect()
    places = Counter((r.regime, r.utilisateur_id, r.jour) for r in rows)
    assert {(regime, n) for (regime, _, _), n in places.items()} == {("five", 5), ("sixty", 7), ("all", 7)}
    assert len(places) == 3 * 50 * 7 and len({(r.utilisateur_id, r.jour, r.code) for r in rows}) == len(rows)
    assert all(r.energy_100g <= r.max_calories for r in rows)


def test_only_needed_columns_are_moved(spark, small_dir):
    whole = {(r.utilisateur_id, r.jour, r.slot, r.code) for r in menus.personalized_menu(spark, small_dir).collect()}
    week = menus.multi_week_menus(spark, small_dir, weeks=1)
    assert {(r.utilisateur_id, r.jour, r.slot, r.code) for r in week.collect()} == whole
    unused = {"multi_week_menus": "countries_en", "fit_daily_caps": "product_name", "user_menu_links": "product_name", "personalized_menu": "poids"}
    for job, column in unused.items():
        plan = getattr(menus, job)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        drawn = next(line for line in plan.splitlines() if "FlatMapCoGroupsInArrow" in line)
        entries = [line for line in plan.splitlines() if "Union" in line or "Project" in line]
        assert column not in drawn and not any(column in line and "_owner" in line for line in entries), job
