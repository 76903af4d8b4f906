"""Checks and reshaping of raw dump rows and product tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.codes import code_is_numeric, code_is_padded, code_number
from larder.functions.missing import missing_condition
from larder.functions.times import epoch_to_timestamp
from larder.schema import DUMP_TIME_COLUMNS, FEATURES, PRODUCT_COLUMNS

# Rule names reported by validate_rows.
RULE_CODE_NOT_NUMERIC = "code_not_numeric"
RULE_CODE_PADDED = "code_padded"
RULE_FEATURE_MISSING = "feature_missing"

# Reasons given to rows that cannot become product rows.
REASON_CODE_NOT_NUMERIC = "code_not_numeric"
REASON_VALUE_MISSING = "value_missing"


def validate_rows(dump: DataFrame) -> DataFrame:
    """One row per dump row and rule broken: ``code``, ``last_modified_t``, ``rule``.

    Rules: the code does not convert to a number; the code has surrounding
    white space; a nutrient feature is null or NaN.
    """
    rules = F.array(
        F.when(~code_is_numeric("code"), F.lit(RULE_CODE_NOT_NUMERIC)),
        F.when(code_is_padded("code"), F.lit(RULE_CODE_PADDED)),
        F.when(missing_condition(dump, FEATURES, "any"), F.lit(RULE_FEATURE_MISSING)),
    )
    return dump.select("code", "last_modified_t", F.explode(F.array_compact(rules)).alias("rule"))


def _untyped_reason(dump: DataFrame) -> Column:
    others = [c for c in PRODUCT_COLUMNS if c != "code"]
    return F.when(~code_is_numeric("code"), F.lit(REASON_CODE_NOT_NUMERIC)).when(
        missing_condition(dump, others, "any"), F.lit(REASON_VALUE_MISSING)
    )


def typed_products(dump: DataFrame) -> DataFrame:
    """Dump rows that type cleanly, as 23-column product rows.

    A row types when its code converts to a number and none of the other 22
    product columns is null or NaN (empty names are fine).  Epoch seconds
    become zone-less UTC times.
    """
    times = {c: epoch_to_timestamp(c).alias(c) for c in DUMP_TIME_COLUMNS}
    exprs = [code_number("code").alias("code"), F.col("product_name")]
    for c in PRODUCT_COLUMNS[2:]:
        exprs.append(times.get(c, F.col(c)))
    return dump.filter(_untyped_reason(dump).isNull()).select(*exprs)


def quarantined_rows(dump: DataFrame) -> DataFrame:
    """Dump rows that cannot be typed, unchanged, with a ``reason``."""
    return dump.withColumn("reason", _untyped_reason(dump)).filter(F.col("reason").isNotNull())


def latest_per_code(
    dump: DataFrame,
    fields: list[str] = ("last_modified_t", "last_updated_t", "creator", "product_name", "energy_kcal_100g"),
) -> DataFrame:
    """Per exact code text: ``versions`` and ``fields`` of its latest row.

    The latest row has the largest ``last_modified_t``, then the largest
    ``last_updated_t`` (null lowest); remaining ties are broken by the other
    fields, so arrival order never matters.  The maximum of a struct is taken
    with partial aggregation, so a code with many versions is reduced per
    task before the shuffle.
    """
    return dump.groupBy("code").agg(
        F.count(F.lit(1)).alias("versions"), F.max(F.struct(*fields)).alias("_latest")
    ).select("code", "versions", *[F.col(f"_latest.{f}").alias(f) for f in fields])


def newer_versions(products: DataFrame, typed: DataFrame) -> DataFrame:
    """Per code, the latest row of ``typed`` if ``products`` has none as late.

    The latest row has the largest ``last_modified_t``, then ``last_updated_t``; the
    other columns settle ties.  Rows are reduced per task before the shuffle on both sides.
    """
    order = ["last_modified_t", "last_updated_t"]
    others = [c for c in typed.columns if c not in ("code", *order)]
    latest = typed.groupBy("code").agg(F.max(F.struct(*order, *others)).alias("_latest"))
    stored = products.groupBy("code").agg(F.max("last_modified_t").alias("_stored"))
    newer = latest.join(stored, "code", "left").filter("_stored IS NULL OR _latest.last_modified_t > _stored")
    return newer.select(*[c if c == "code" else F.col(f"_latest.{c}").alias(c) for c in typed.columns])


def product_categories(dump: DataFrame) -> DataFrame:
    """(code, category) for every tag of every dump row whose code is a number.

    Tags are separated by commas; spaces around them don't count, and empty ones are
    left out.
    """
    tags = dump.select(code_number("code").alias("code"), F.explode(F.split("categories_tags", ",")).alias("category"))
    return tags.withColumn("category", F.btrim("category")).filter("code IS NOT NULL AND category <> ''")


def version_periods(dump: DataFrame) -> DataFrame:
    """Every state of every product, with ``valid_from`` and ``valid_to``.

    A product is known by its code without surrounding spaces and leading zeros.  Its
    state at one ``last_modified_t`` is the row with the largest ``last_updated_t`` (null
    lowest); rows that differ elsewhere all stay, equal ones count once.  A state is valid
    until the product's next ``last_modified_t``; the latest has no end.
    """
    coded = dump.withColumn("product_code", F.ltrim(F.btrim("code"), F.lit("0"))).drop("code")
    moment = ["product_code", "last_modified_t"]
    latest = coded.groupBy(*moment).agg(F.max("last_updated_t").alias("_updated"))
    following = F.lead("last_modified_t").over(Window.partitionBy("product_code").orderBy("last_modified_t"))
    states = coded.join(latest.withColumn("_until", following), moment).filter("last_updated_t <=> _updated").drop("_updated").distinct()
    others = [c for c in dump.columns if c not in ("code", "last_modified_t")]
    return states.select("product_code", epoch_to_timestamp("last_modified_t").alias("valid_from"), epoch_to_timestamp("_until").alias("valid_to"), *others)


def duplicate_codes(products: DataFrame, key: str = "code") -> DataFrame:
    """Per key occurring more than once: ``row_count`` and ``distinct_rows``.

    Keys are counted alone first, so whole rows are compared only for repeated
    ones.  Identical rows collapse in a grouped count over all columns (partial
    aggregation keeps a hot key cheap) and are then counted per key.
    """
    repeated = products.groupBy(F.col(key).alias("_key")).count().filter("count > 1")
    products = products.join(repeated, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    per_row = products.groupBy(*products.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )


def code_collisions(dump: DataFrame) -> DataFrame:
    """Numbers that two or more distinct code texts convert to.

    Output: ``code_number``, ``texts`` (distinct texts sorted by code point)
    and ``row_count`` (dump rows with any of them).  Texts are reduced to
    (number, text, rows) first, so only distinct spellings are gathered.
    """
    per_text = (
        dump.select(code_number("code").alias("code_number"), F.col("code"))
        .filter(F.col("code_number").isNotNull())
        .groupBy("code_number", "code")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_text.groupBy("code_number")
        .agg(
            F.sort_array(F.collect_list("code")).alias("texts"),
            F.sum("_rows").alias("row_count"),
            F.count(F.lit(1)).alias("_texts"),
        )
        .filter(F.col("_texts") >= 2)
        .drop("_texts")
    )


def missing_rate_by(dump: DataFrame, key: str = "creator", features: list[str] = FEATURES) -> DataFrame:
    """Per group: ``row_count``, rows with every feature missing
    (``no_nutrition_rows``) and rows with none missing (``complete_rows``)."""
    return dump.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(missing_condition(dump, features, "all")).alias("no_nutrition_rows"),
        F.count_if(~missing_condition(dump, features, "any")).alias("complete_rows"),
    )


def rows_and_sum_by(
    dump: DataFrame, key: str = "creator", column: str = "additives_n", out: str = "additives_sum"
) -> DataFrame:
    """Per group: ``row_count`` and the sum of ``column`` over present values
    (null when there is none)."""
    value = F.col(column)
    return dump.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(~F.isnan(value), value)).alias(out),
    )


# Nutrients measured in grams per 100 g (or a percentage), so 0 to 100.
MASS_NUTRIENTS = [
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "fiber_100g",
    "proteins_100g",
    "salt_100g",
    "sodium_100g",
    "fruits_vegetables_nuts_estimate_from_ingredients_100g",
]

# Highest energy density of food (pure fat), per 100 g.
MAX_KCAL_100G = 900.0
MAX_KJ_100G = 3766.0

# Kilocalories and kilojoules within this relative distance count as equal.
SAME_ENERGY_TOLERANCE = 0.01


def nutrient_outliers(dump: DataFrame) -> DataFrame:
    """One row per dump row, nutrient and broken plausibility rule.

    Output: ``code``, ``last_modified_t``, ``nutrient``, ``value`` and ``rule``.
    Rules, on present (non-null, non-NaN) values: ``negative``;
    ``over_100g`` for mass nutrients; ``energy_over_limit`` above the energy
    of pure fat; ``kcal_holds_kj`` when the kilocalorie column carries the
    kilojoule value.  Such values distort scaled features and clusters.
    """
    def present(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.isnan(F.col(c))

    def finding(c: str, rule: str, broken: Column) -> Column:
        return F.when(
            present(c) & broken,
            F.struct(F.lit(c).alias("nutrient"), F.col(c).alias("value"), F.lit(rule).alias("rule")),
        )

    kcal, kj = F.col("energy_kcal_100g"), F.col("energy_100g")
    findings = []
    for c in MASS_NUTRIENTS:
        findings.append(finding(c, "negative", F.col(c) < 0))
        findings.append(finding(c, "over_100g", F.col(c) > 100))
    for c in ("energy_kcal_100g", "energy_100g"):
        findings.append(finding(c, "negative", F.col(c) < 0))
    findings.append(finding("energy_kcal_100g", "energy_over_limit", kcal > MAX_KCAL_100G))
    findings.append(finding("energy_100g", "energy_over_limit", kj > MAX_KJ_100G))
    findings.append(
        finding(
            "energy_kcal_100g",
            "kcal_holds_kj",
            present("energy_100g") & (kj > 0) & (F.abs(kcal - kj) <= kj * SAME_ENERGY_TOLERANCE),
        )
    )
    exploded = dump.select("code", "last_modified_t", F.explode(F.array_compact(F.array(*findings))).alias("f"))
    return exploded.select("code", "last_modified_t", "f.nutrient", "f.value", "f.rule")
