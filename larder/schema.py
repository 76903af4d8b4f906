"""Column lists, table schemas and model defaults of the product catalogue."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve nutrient columns used as clustering features, in vector order.
FEATURES = [
    "energy_kcal_100g",
    "energy_100g",
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "fiber_100g",
    "proteins_100g",
    "salt_100g",
    "sodium_100g",
    "fruits_vegetables_nuts_estimate_from_ingredients_100g",
    "nutrition_score_fr_100g",
]

# Product attributes stored beside the features.
ATTRIBUTES = [
    "serving_quantity",
    "additives_n",
    "nutriscore_score",
    "nova_group",
    "completeness",
]

# Identifier, time and attribute columns removed before clustering.
NON_FEATURE_COLUMNS = [
    "code",
    "product_name",
    "created_t",
    "last_modified_t",
    "last_updated_t",
    "serving_quantity",
    "additives_n",
    "nutriscore_score",
    "nova_group",
    "completeness",
    "last_image_t",
]

# Nutrition grades, from the best to the worst; any other text is no grade.
GRADES = ["a", "b", "c", "d", "e"]

ID_COLUMNS = ["code", "product_name"]

# Rarely filled nutrients of the raw dump.
RARE_NUTRIENTS = [
    "trans_fat_100g",
    "cholesterol_100g",
    "vitamin_c_100g",
    "calcium_100g",
    "iron_100g",
    "alcohol_100g",
    "caffeine_100g",
    "polyols_100g",
]

# Epoch-second columns of the raw dump.
DUMP_TIME_COLUMNS = ["created_t", "last_modified_t", "last_updated_t", "last_image_t"]

# Time columns that the subset file stores as 'YYYY-MM-DD HH:MM:SS' text.
SUBSET_TEXT_TIME_COLUMNS = ["created_t", "last_modified_t", "last_updated_t"]

_TS = T.TimestampNTZType()
_D = T.DoubleType()

# The typed product table: 23 columns, position matters for inserts.
PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("code", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("created_t", _TS),
        T.StructField("last_modified_t", _TS),
        T.StructField("last_updated_t", _TS),
    ]
    + [T.StructField(c, _D) for c in ATTRIBUTES]
    + [T.StructField("last_image_t", _TS)]
    + [T.StructField(c, _D) for c in FEATURES]
)

PRODUCT_COLUMNS = [f.name for f in PRODUCT_SCHEMA.fields]

_S = T.StringType()
_L = T.LongType()

# The raw product dump, in stored column order.
DUMP_SCHEMA = T.StructType(
    [
        T.StructField("code", _S),
        T.StructField("creator", _S),
        T.StructField("created_t", _L),
        T.StructField("last_modified_t", _L),
        T.StructField("last_updated_t", _L),
    ]
    + [
        T.StructField(c, _S)
        for c in [
            "product_name",
            "brands",
            "categories_tags",
            "countries_tags",
            "ingredients_text",
            "serving_size",
            "nutriscore_grade",
        ]
    ]
    + [T.StructField("is_obsolete", T.BooleanType()), T.StructField("last_image_t", _L)]
    + [T.StructField(c, _D) for c in ATTRIBUTES]
    + [T.StructField(c, _D) for c in FEATURES]
    + [T.StructField(c, _D) for c in RARE_NUTRIENTS]
)

# The prediction table: one cluster label per product and run.
PREDICTION_SCHEMA = T.StructType(
    [T.StructField("code", T.LongType()), T.StructField("prediction", T.LongType())]
)

# k-means settings of the training job.
KMEANS_K = 10
KMEANS_MAX_ITER = 20
KMEANS_SEED = 42
KMEANS_TOL = 1e-4

# Subset building: rows read from the head of the dump and rows sampled.
SUBSET_HEAD_ROWS = 200_000
SUBSET_SAMPLE_ROWS = 10_000
SUBSET_SEED = 42

# Text written for a missing value by common CSV exporters.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "None")


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, e.g. ``code BIGINT, name STRING``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
