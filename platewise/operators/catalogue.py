"""Cleaning of the raw food-product catalogue.

The catalogue export is wide and dirty. Cleaning keeps nine columns, drops
rows missing a name, country list, grade or nutrient, reads the five
nutrients as numbers and drops implausible values. Every step is a narrow
transformation (projection and filter), so cleaning never shuffles and its
filters and projection reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.parsing import is_missing, read_number

TEXT_COLUMNS = ["code", "product_name", "countries_en", "nutriscore_grade"]
NUTRIENTS = ["energy_100g", "fat_100g", "carbohydrates_100g", "proteins_100g", "salt_100g"]
CLEAN_COLUMNS = TEXT_COLUMNS + NUTRIENTS
REQUIRED_TEXT = ["product_name", "countries_en", "nutriscore_grade"]

# Plausible range per 100 g, bounds inclusive: energy in kcal, the rest in grams.
NUTRIENT_BOUNDS = {
    "energy_100g": (1.0, 900.0),
    "fat_100g": (0.0, 100.0),
    "carbohydrates_100g": (0.0, 100.0),
    "proteins_100g": (0.0, 100.0),
    "salt_100g": (0.0, 100.0),
}

CLEAN_SCHEMA = (
    "code string, product_name string, countries_en string, nutriscore_grade string, "
    "energy_100g double, fat_100g double, carbohydrates_100g double, "
    "proteins_100g double, salt_100g double"
)

# Reasons a catalogue row is rejected, in the order they are tested.
REJECT_REASONS = [
    "missing_name",
    "missing_country",
    "missing_grade",
    "missing_nutrient",
    "unreadable_nutrient",
    "energy_out_of_range",
    "nutrient_out_of_range",
]


def project_products(raw: DataFrame) -> DataFrame:
    """Keep the nine catalogue columns used downstream, by name."""
    return raw.select(*CLEAN_COLUMNS)


def require_product_fields(df: DataFrame) -> DataFrame:
    """Drop rows missing (null or empty) any kept column other than ``code``."""
    cond = None
    for c in REQUIRED_TEXT + NUTRIENTS:
        term = ~is_missing(c)
        cond = term if cond is None else cond & term
    return df.filter(cond)


def cast_nutrients(df: DataFrame) -> DataFrame:
    """Read the five nutrient texts as doubles; unreadable text becomes null."""
    return df.withColumns({c: read_number(c) for c in NUTRIENTS})


def in_range(c: str, bounds: dict[str, tuple[float, float]] = NUTRIENT_BOUNDS) -> Column:
    lo, hi = bounds[c]
    return F.col(c).between(F.lit(lo), F.lit(hi))


def filter_nutrient_ranges(df: DataFrame, bounds: dict[str, tuple[float, float]] = NUTRIENT_BOUNDS) -> DataFrame:
    """Keep rows whose typed nutrients all lie within their bounds (null fails)."""
    cond = None
    for c in bounds:
        cond = in_range(c, bounds) if cond is None else cond & in_range(c, bounds)
    return df.filter(cond)


def clean_products(raw: DataFrame, bounds: dict[str, tuple[float, float]] = NUTRIENT_BOUNDS) -> DataFrame:
    """Raw catalogue rows to clean product rows, repeats kept; no shuffle."""
    return (
        raw.transform(project_products)
        .transform(require_product_fields)
        .transform(cast_nutrients)
        .transform(lambda d: filter_nutrient_ranges(d, bounds))
    )


KJ_PER_KCAL = 4.184


def overstated_energy(energy: Column, computed: Column, factor: float = 3.0, min_kcal: float = 10.0) -> Column:
    """True where the stated energy is ``factor`` times what the macronutrients give, which suggests kilojoules."""
    return F.coalesce((computed >= min_kcal) & (energy >= factor * computed), F.lit(False))


def macronutrient_energy(fat: Column, carbohydrates: Column, proteins: Column) -> Column:
    """Energy in kcal: 9 per gram of fat, 4 per gram of carbohydrate or protein."""
    return 9 * fat + 4 * carbohydrates + 4 * proteins


def repair_energy(raw: DataFrame, energy_column: str = "energy_100g", unit: str = "kcal",
                  energy_bounds: tuple[float, float] = NUTRIENT_BOUNDS["energy_100g"]) -> DataFrame:
    """Clean product rows with energy in kcal, and ``converted``: whether it was stated in kilojoules.

    ``energy_column`` names the column that states the energy. With ``unit``
    ``kJ`` every value is converted; with ``kcal`` only values far above what
    the macronutrients give. Conversion comes before the range check.
    """
    if unit not in ("kcal", "kJ"):
        raise ValueError(f"unit must be kcal or kJ, not {unit}")
    typed = cast_nutrients(require_product_fields(project_products(raw.withColumn("energy_100g", F.col(energy_column)))))
    energy = F.col("energy_100g")
    computed = macronutrient_energy(*(F.col(c) for c in ("fat_100g", "carbohydrates_100g", "proteins_100g")))
    converted = F.lit(True) if unit == "kJ" else overstated_energy(energy, computed)
    repaired = typed.withColumn("converted", converted).withColumn(
        "energy_100g", F.when(F.col("converted"), energy / KJ_PER_KCAL).otherwise(energy)
    )
    return filter_nutrient_ranges(repaired, NUTRIENT_BOUNDS | {"energy_100g": energy_bounds})


def reject_reason(bounds: dict[str, tuple[float, float]] = NUTRIENT_BOUNDS) -> Column:
    """First cleaning rule a raw row breaks, or null when it is kept."""
    any_missing = None
    any_unreadable = None
    for c in NUTRIENTS:
        m = is_missing(c)
        u = read_number(c).isNull()
        any_missing = m if any_missing is None else any_missing | m
        any_unreadable = u if any_unreadable is None else any_unreadable | u
    others_out = None
    for c in NUTRIENTS[1:]:
        lo, hi = bounds[c]
        o = ~read_number(c).between(F.lit(lo), F.lit(hi))
        others_out = o if others_out is None else others_out | o
    lo, hi = bounds["energy_100g"]
    energy_out = ~read_number("energy_100g").between(F.lit(lo), F.lit(hi))
    return (
        F.when(is_missing("product_name"), F.lit("missing_name"))
        .when(is_missing("countries_en"), F.lit("missing_country"))
        .when(is_missing("nutriscore_grade"), F.lit("missing_grade"))
        .when(any_missing, F.lit("missing_nutrient"))
        .when(any_unreadable, F.lit("unreadable_nutrient"))
        .when(energy_out, F.lit("energy_out_of_range"))
        .when(others_out, F.lit("nutrient_out_of_range"))
    )


def quarantine_products(raw: DataFrame, bounds: dict[str, tuple[float, float]] = NUTRIENT_BOUNDS) -> DataFrame:
    """Rows that cleaning drops, nine raw text columns and ``reject_reason``."""
    return (
        raw.select(*CLEAN_COLUMNS)
        .withColumn("reject_reason", reject_reason(bounds))
        .filter(F.col("reject_reason").isNotNull())
    )


def cleaning_outcome(raw: DataFrame, bounds: dict[str, tuple[float, float]] = NUTRIENT_BOUNDS) -> DataFrame:
    """Each raw row's outcome: ``kept`` or its reject reason."""
    return raw.select(F.coalesce(reject_reason(bounds), F.lit("kept")).alias("outcome"))


def normalized_grade(c: str = "nutriscore_grade") -> Column:
    """Grade trimmed and lower-cased, so ``B`` and ``b`` count together."""
    return F.lower(F.trim(F.col(c)))
