"""Edge cases of reading raw text, cleaning, diet repair, user cleaning and joins."""

from pyspark.sql import functions as F

from platewise.functions.parsing import read_decimal, read_number, truncated_int
from platewise.operators import catalogue as cat
from platewise.operators import diets as dt
from platewise.plans import catalogue as catalogue_jobs
from platewise.plans import diets as diet_jobs


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_read_number(spark):
    values = ["1", "900", "1e2", " 12.0 ", "0.99", "900.01", "NaN", "Infinity", "n/a", "1,5", "", None, "-1", ".5", "5."]
    got = [r[0] for r in one_col(spark, values).select(read_number("v")).collect()]
    assert got == [1.0, 900.0, 100.0, 12.0, 0.99, 900.01, None, None, None, None, None, None, -1.0, 0.5, 5.0]


def test_truncated_int_for_caps(spark):
    values = ["200;", "2;00", "12.5", "-12.9", ".5", "abc", "1e3", "99999999999", ";", " 420", "180;0", "-0.5"]
    got = [r[0] for r in one_col(spark, values).select(truncated_int("v", strip=";")).collect()]
    assert got == [200, 200, 12, -12, 0, None, None, None, None, 420, 1800, 0]


def test_read_decimal_for_weight(spark):
    got = [r[0] for r in one_col(spark, ["72.5", "72,5", " 80 ", "1e2", None]).select(read_decimal("v")).collect()]
    assert got == [72.5, None, 80.0, None, None]


def product(code="1", name="N", country="France", grade="a", e="10", f="0", c="100", p="1", s="1", extra=None):
    return (code, name, country, grade, e, f, c, p, s, extra)


RAW = ("code string, product_name string, countries_en string, nutriscore_grade string, energy_100g string, "
       "fat_100g string, carbohydrates_100g string, proteins_100g string, salt_100g string, surplus string")


def test_cleaning_rules(spark):
    # Made-up catalogue rows covering each rule.
    rows = [
        product(code=None),             # kept: code is not checked
        product(grade="unknown"),       # kept
        product(name=""),               # missing name
        product(name=" "),              # kept: a single space is a value
        product(country=None),          # missing country
        product(e="0.99"),              # energy out of range
        product(e="900"),               # kept
        product(f="-1"),                # out of range
        product(c="101"),               # out of range
        product(s="NaN"),               # unreadable
        product(p=""),                  # missing nutrient
    ]
    raw = spark.createDataFrame(rows, RAW)
    kept = cat.clean_products(raw).collect()
    assert len(kept) == 4
    reasons = [r.reject_reason for r in cat.quarantine_products(raw).collect()]
    assert reasons == ["missing_name", "missing_country", "energy_out_of_range", "nutrient_out_of_range",
                       "nutrient_out_of_range", "unreadable_nutrient", "missing_nutrient"]


def test_cleaning_is_narrow(spark):
    raw = spark.createDataFrame([product()], RAW)
    plan = cat.clean_products(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


DIETS = "regime string, max_glucides_g string, max_proteines_g string, max_lipides_g string, max_calories string"


def test_diet_repair_and_resolution(spark):
    # Made-up diet rows: a repeat with different caps, a malformed cap, a null cap.
    raw = spark.createDataFrame([
        ("A", "100", "50", "40", "2000"),
        ("A", "90", "60", "40", "2100;"),
        ("B", "abc", "50", "40", "2000"),
        ("C", None, "50", "40", "2000"),
        ("a", "100", "50", "40", "2000"),
    ], DIETS)
    clean = dt.clean_diets(raw)
    assert clean.count() == 4
    assert clean.filter("regime = 'B'").collect()[0].max_glucides_g is None
    resolved = {r.regime: r for r in dt.resolve_diets(clean).collect()}
    assert set(resolved) == {"A", "a"}
    assert (resolved["A"].max_glucides_g, resolved["A"].max_proteines_g, resolved["A"].max_calories) == (90, 50, 2000)


def test_user_cleaning_and_join(spark):
    users = spark.createDataFrame([
        (1, "30", "F", "60.5", "A", "2024-01-01 00:00:00"),
        (2, None, "M", "70", "A", "2024-01-01 00:00:00"),
        (3, "40.7", "M", "70,5", "a", "2024-01-01 00:00:00"),
        (4, "-3", "X", "80", "Z", "2024-01-01 00:00:00"),
    ], "utilisateur_id long, age string, sexe string, poids string, regime_alimentaire string, signup_at string")
    users = users.withColumn("signup_at", F.to_timestamp("signup_at"))
    clean = {r.utilisateur_id: r for r in dt.clean_users(users).collect()}
    assert set(clean) == {1, 3, 4}
    assert clean[3].age == 40 and clean[3].poids is None and clean[4].age == -3
    diets = spark.createDataFrame([("A", 1, 1, 1, 1), ("A", 2, 2, 2, 2)],
                                  "regime string, max_glucides_g int, max_proteines_g int, max_lipides_g int, max_calories int")
    joined = dt.join_users_diets(dt.clean_users(users), diets).collect()
    assert sorted(r.utilisateur_id for r in joined) == [1, 1]


def test_eligibility_paths_agree(spark, small_dir):
    from platewise.plans import catalogue, diets

    products = catalogue.clean_products(spark, small_dir)
    resolved = diets.resolve_diets(spark, small_dir)
    broadcast = dt.eligible_pairs(products, resolved)
    banded = dt.eligible_pairs(products, resolved, small=False)
    cols = ["regime"] + cat.CLEAN_COLUMNS
    assert broadcast.select(*cols).exceptAll(banded.select(*cols)).count() == 0
    assert banded.select(*cols).exceptAll(broadcast.select(*cols)).count() == 0



def _text_rows(df):
    return sorted(tuple("" if v is None else v for v in r) for r in df.collect())


def test_delimited_exports_read_back_as_written(spark, odd_dir):
    for job, raw in [
        (catalogue_jobs.scan_products_tsv, catalogue_jobs.raw_products),
        (diet_jobs.scan_diets_csv, diet_jobs.raw_diets),
        (diet_jobs.scan_users_csv, diet_jobs.raw_users),
    ]:
        back = job(spark, odd_dir)
        source = raw(spark, odd_dir)
        assert back.columns == source.columns
        assert all(t == "string" for _, t in back.dtypes)
        text = source.select(*[F.col(c).cast("string") for c in source.columns])
        assert _text_rows(back) == _text_rows(text)
