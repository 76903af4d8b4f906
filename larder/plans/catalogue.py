"""Catalogue jobs: cleaning, profiling, text and product-table reports.

Each job takes a SparkSession and the folder holding the catalogue tables
(``food_dump``, ``food_products``, ``product_subset`` and ``word_lines``, one
Parquet table each) and returns a DataFrame.  Jobs that write files put them
in a fresh folder under the session's shared checkpoint folder.

``*_SQL`` constants state, in DuckDB SQL over the same tables, what a job
returns; tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larder.functions.times import epoch_to_timestamp, parse_wall_time
from larder.operators import cleaning, products, profiling, text
from larder.operators.sampling import head_rows, number_rows, sample_exact
from larder.plans.subset import build_subset, clean_dump
from larder.schema import (
    DUMP_SCHEMA,
    DUMP_TIME_COLUMNS,
    FEATURES,
    ID_COLUMNS,
    NON_FEATURE_COLUMNS,
    PRODUCT_COLUMNS,
    RARE_NUTRIENTS,
    SUBSET_HEAD_ROWS,
    SUBSET_SAMPLE_ROWS,
    SUBSET_SEED,
    SUBSET_TEXT_TIME_COLUMNS,
)
from larder.session import new_run_dir
from larder.sources.catalog import load, load_with_position
from larder.sources.files import read_csv, write_csv
from larder.sources.tables import write_sorted

log = logging.getLogger(__name__)

CATALOGUE_TABLES = ["food_dump", "food_products", "product_subset", "word_lines"]

_DUMP_NUMERIC = [
    f.name for f in DUMP_SCHEMA.fields if isinstance(f.dataType, (T.NumericType, T.BooleanType))
]
_DUMP_DOUBLES = {f.name for f in DUMP_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)}


def _missing_sql(column: str) -> str:
    if column in _DUMP_DOUBLES:
        return f"({column} IS NULL OR isnan({column}))"
    return f"({column} IS NULL)"


def _epoch_sql(column: str) -> str:
    return f"TIMESTAMP '1970-01-01 00:00:00' + to_seconds({column})"


# ---------------------------------------------------------------- selection


def select_id_and_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers, then every numeric or boolean dump column in table order.

    The first cleaning step: free-text columns cannot be features, and a
    numeric identifier is kept once.
    """
    return cleaning.select_id_and_numeric_columns(load(spark, root, "food_dump"))


SELECT_ID_AND_NUMERIC_SQL = f"SELECT {', '.join(ID_COLUMNS + _DUMP_NUMERIC)} FROM food_dump"


def drop_sparse_columns(spark: SparkSession, root: str, threshold: float | None = None) -> DataFrame:
    """Dump columns whose missing count is below ``threshold`` (default half the rows).

    Rarely filled columns would otherwise remove almost every row in the
    complete-row filter that follows.
    """
    return cleaning.drop_sparse_columns(load(spark, root, "food_dump"), threshold)


# On the catalogue tables the rarely filled nutrients are the sparse columns.
DROP_SPARSE_COLUMNS_SQL = (
    "SELECT "
    + ", ".join(f.name for f in DUMP_SCHEMA.fields if f.name not in RARE_NUTRIENTS)
    + " FROM food_dump"
)


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Dump rows whose code and 12 nutrients are all present (no null, no NaN).

    k-means and the scaler need every feature of every row.
    """
    dump = cleaning.select_columns(load(spark, root, "food_dump"), ["code"] + FEATURES)
    return cleaning.drop_incomplete_rows(dump)


DROP_INCOMPLETE_ROWS_SQL = (
    f"SELECT code, {', '.join(FEATURES)} FROM food_dump WHERE NOT ("
    + " OR ".join(_missing_sql(c) for c in ["code"] + FEATURES)
    + ")"
)


def drop_non_feature_columns(spark: SparkSession, root: str) -> DataFrame:
    """The subset without its identifier, time and attribute columns, leaving
    the 12 nutrients that the clustering uses."""
    return cleaning.drop_columns(load(spark, root, "product_subset"), NON_FEATURE_COLUMNS)


DROP_NON_FEATURE_COLUMNS_SQL = f"SELECT {', '.join(FEATURES)} FROM product_subset"


def select_feature_columns(spark: SparkSession, root: str) -> DataFrame:
    """Product code and the 12 features, in that order: the narrow projection
    the training job reads (only these columns leave the Parquet scan)."""
    return cleaning.select_columns(load(spark, root, "food_products"), ["code"] + FEATURES)


SELECT_FEATURE_COLUMNS_SQL = f"SELECT code, {', '.join(FEATURES)} FROM food_products"


# ---------------------------------------------------------------- profiling


def count_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each catalogue table, repeats counted; the check behind
    load-once ingests and a quick health view of the catalogue."""
    return profiling.count_table_rows({name: load(spark, root, name) for name in CATALOGUE_TABLES})


COUNT_TABLE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count FROM {name}" for name in CATALOGUE_TABLES
)


def count_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (null, or NaN in doubles) per dump column, in one pass;
    the counts that decide which columns are too sparse to keep."""
    return profiling.count_missing_values(load(spark, root, "food_dump"))


COUNT_MISSING_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count_if({_missing_sql(f.name)})::BIGINT AS missing_count FROM food_dump"
    for f in DUMP_SCHEMA.fields
)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Position, name, type and present-value count of each dump column, to
    check a new dump's layout and fill rates before cleaning it."""
    return profiling.profile_columns(load(spark, root, "food_dump"))


PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count_if(NOT {_missing_sql(f.name)})::BIGINT AS present_count FROM food_dump"
    for i, f in enumerate(DUMP_SCHEMA.fields)
)


def approx_distinct_codes_by_creator(spark: SparkSession, root: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct codes per creator (HyperLogLog++, ~1% error).

    Shows how many products each contributor account created without
    shuffling every code: one sketch per account and task crosses the
    network, however large the account.
    """
    return profiling.approx_distinct_by(load(spark, root, "food_dump"), "creator", "code", relative_error, "est_codes")


# ----------------------------------------------------------- head and sample


def head_rows_file_order(spark: SparkSession, root: str, n: int = SUBSET_HEAD_ROWS) -> DataFrame:
    """The first ``n`` dump rows in stored order, with their 1-based position;
    the head the subset job starts from, the same however the read is split."""
    return head_rows(load_with_position(spark, root, "food_dump"), n)


def sample_exact_rows(
    spark: SparkSession, root: str, n: int = SUBSET_SAMPLE_ROWS, seed: int = SUBSET_SEED
) -> DataFrame:
    """Exactly ``n`` product rows drawn uniformly by seed; fails on fewer rows.

    Each copy of a repeated row is drawn on its own (rows are keyed by their
    position in the whole table), and the same seed gives the same rows whatever
    the partitioning, the folder or the cut into files.
    """
    numbered = number_rows(load_with_position(spark, root, "food_products"))
    return sample_exact(numbered, n, seed, ["row_position"]).drop("row_position")


# -------------------------------------------------------------------- times


def epoch_to_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """The dump's epoch-second columns as zone-less UTC times, independent of
    the session time zone; rows are converted as they are, anomalies included."""
    dump = load(spark, root, "food_dump")
    return dump.select("code", *[epoch_to_timestamp(c).alias(c) for c in DUMP_TIME_COLUMNS])


EPOCH_TO_TIMESTAMPS_SQL = (
    "SELECT code, " + ", ".join(f"{_epoch_sql(c)} AS {c}" for c in DUMP_TIME_COLUMNS) + " FROM food_dump"
)


def parse_subset_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """The subset's time texts parsed to zone-less times; bad text fails the
    job rather than loading a null time."""
    subset = load(spark, root, "product_subset")
    return subset.select("code", *[parse_wall_time(c).alias(c) for c in SUBSET_TEXT_TIME_COLUMNS])


PARSE_SUBSET_TIMESTAMPS_SQL = (
    "SELECT code, "
    + ", ".join(f"strptime({c}, '%Y-%m-%d %H:%M:%S') AS {c}" for c in SUBSET_TEXT_TIME_COLUMNS)
    + " FROM product_subset"
)


def legacy_image_time_nanoseconds(spark: SparkSession, root: str, unit: str = "ns") -> DataFrame:
    """Image times read as ``unit`` since the epoch, truncated to seconds.

    With the default ``ns`` this reproduces loaders that took unit-less
    numbers as nanoseconds, which is why stored image times sit one second
    after 1970-01-01; ``s`` gives the true times.
    """
    subset = load(spark, root, "product_subset")
    return subset.select("code", epoch_to_timestamp("last_image_t", unit).alias("last_image_t"))


LEGACY_IMAGE_TIME_NANOSECONDS_SQL = (
    f"SELECT code, {_epoch_sql('(last_image_t // 1000000000)')} AS last_image_t FROM product_subset"
)


# -------------------------------------------------------------- file output


def subset_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the subset as a headed CSV (twice, replacing), read it back typed."""
    subset = load(spark, root, "product_subset")
    path = f"{new_run_dir(spark, 'subset-csv')}/subset"
    write_csv(subset, path, escaped=True)
    write_csv(subset, path, escaped=True)
    log.info("subset CSV in %s", path)
    return read_csv(spark, path, schema=subset.schema, escaped=True)


SUBSET_CSV_ROUND_TRIP_SQL = "SELECT * FROM product_subset"


def write_sorted_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Store the product table in files sorted by code with disjoint ranges."""
    path = f"{new_run_dir(spark, 'sorted-products')}/products"
    write_sorted(load(spark, root, "food_products"), path, "code")
    log.info("products sorted by code in %s", path)
    return spark.read.parquet(path)


WRITE_SORTED_BY_CODE_SQL = "SELECT * FROM food_products"


def build_product_subset(
    spark: SparkSession, root: str, head: int = SUBSET_HEAD_ROWS, n: int = SUBSET_SAMPLE_ROWS, seed: int = SUBSET_SEED
) -> DataFrame:
    """Clean, fixed-size sample of the dump head, written as a headed CSV."""
    path = f"{new_run_dir(spark, 'subset')}/subset.csv"
    log.info("subset sample goes to %s", path)
    return build_subset(spark, load_with_position(spark, root, "food_dump"), path, head, n, seed)


def clean_full_dump(spark: SparkSession, root: str) -> DataFrame:
    """The subset cleaning over every dump row, written as a Parquet table."""
    path = f"{new_run_dir(spark, 'clean-dump')}/clean"
    log.info("clean dump goes to %s", path)
    return clean_dump(spark, load(spark, root, "food_dump"), path)


_CLEAN_COLUMNS = [c for c in ID_COLUMNS + _DUMP_NUMERIC if c not in RARE_NUTRIENTS]

# On the catalogue tables the rarely filled nutrients are the sparse columns.
CLEAN_FULL_DUMP_SQL = (
    "SELECT "
    + ", ".join(f"{_epoch_sql(c)} AS {c}" if c in SUBSET_TEXT_TIME_COLUMNS else c for c in _CLEAN_COLUMNS)
    + " FROM food_dump WHERE NOT ("
    + " OR ".join(_missing_sql(c) for c in _CLEAN_COLUMNS)
    + ")"
)


def dump_to_typed_products(spark: SparkSession, root: str) -> DataFrame:
    """Type every dump row as a product row; set the rest aside with a reason.

    Typed rows and quarantined rows are written as two Parquet tables, each
    from its own pass over the dump (cheaper at scale than caching it).
    Returns the typed table.
    """
    dump = load(spark, root, "food_dump")
    run = new_run_dir(spark, "typed-dump")
    products.typed_products(dump).write.mode("overwrite").parquet(f"{run}/products")
    products.quarantined_rows(dump).write.mode("overwrite").parquet(f"{run}/quarantine")
    log.info("typed rows in %s/products, quarantined rows in %s/quarantine", run, run)
    return spark.read.parquet(f"{run}/products")


NUMERIC_CODE_SQL = r"regexp_full_match(code, '\s*[0-9]{1,18}\s*')"
_TYPED_OK_SQL = f"{NUMERIC_CODE_SQL} AND NOT (" + " OR ".join(_missing_sql(c) for c in PRODUCT_COLUMNS[1:]) + ")"

DUMP_TO_TYPED_PRODUCTS_SQL = (
    "SELECT CAST(trim(code, ' \t\n\r\f') AS BIGINT) AS code, product_name, "
    + ", ".join(f"{_epoch_sql(c)} AS {c}" if c in DUMP_TIME_COLUMNS else c for c in PRODUCT_COLUMNS[2:])
    + f" FROM food_dump WHERE {_TYPED_OK_SQL}"
)


# ------------------------------------------------------------ product checks


def validate_dump_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per dump row and broken rule: codes that cannot be stored as
    numbers, padded codes, missing features; the rows a typed load or the
    clustering would reject or silently change."""
    return products.validate_rows(load(spark, root, "food_dump"))


VALIDATE_DUMP_ROWS_SQL = (
    f"SELECT code, last_modified_t, 'code_not_numeric' AS rule FROM food_dump WHERE NOT {NUMERIC_CODE_SQL} "
    r"UNION ALL SELECT code, last_modified_t, 'code_padded' FROM food_dump WHERE regexp_matches(code, '^\s|\s$') "
    "UNION ALL SELECT code, last_modified_t, 'feature_missing' FROM food_dump WHERE "
    + " OR ".join(_missing_sql(c) for c in FEATURES)
)


def latest_row_per_code(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each exact code text, with its number of versions.

    The dump holds older versions and exact repeats of products; this keeps
    the most recently modified one, whatever the arrival order.
    """
    return products.latest_per_code(load(spark, root, "food_dump"))


LATEST_ROW_PER_CODE_SQL = """
SELECT code, versions, last_modified_t, last_updated_t, creator, product_name, energy_kcal_100g
FROM (
  SELECT *, count(*) OVER (PARTITION BY code) AS versions,
         row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC, last_updated_t DESC NULLS LAST,
                            creator DESC NULLS LAST, product_name DESC NULLS LAST,
                            energy_kcal_100g DESC NULLS LAST) AS rank_in_code
  FROM food_dump)
WHERE rank_in_code = 1
"""


def duplicate_code_report(spark: SparkSession, root: str) -> DataFrame:
    """Product codes on more than one row, with their number of distinct rows;
    the product table's sort key is not unique, and this shows where."""
    return products.duplicate_codes(load(spark, root, "food_products"))


DUPLICATE_CODE_REPORT_SQL = f"""
SELECT code, sum(copies)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows
FROM (SELECT {', '.join(PRODUCT_COLUMNS)}, count(*) AS copies FROM food_products GROUP BY ALL)
GROUP BY code HAVING sum(copies) > 1
"""


def code_number_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Numbers shared by two or more distinct barcode texts: codes that merge
    when stored as 64-bit integers (leading zeros, padding)."""
    return products.code_collisions(load(spark, root, "food_dump"))


CODE_NUMBER_COLLISIONS_SQL = f"""
SELECT code_number, list_sort(list(code)) AS texts, sum(text_rows)::BIGINT AS row_count
FROM (SELECT CAST(trim(code, ' \t\n\r\f') AS BIGINT) AS code_number, code, count(*) AS text_rows
      FROM food_dump WHERE {NUMERIC_CODE_SQL} GROUP BY ALL)
GROUP BY code_number HAVING count(*) >= 2
"""


def missing_rate_by_creator(spark: SparkSession, root: str) -> DataFrame:
    """Per creator: rows, rows without nutrition facts, rows complete for
    clustering; shows which accounts feed the model and which do not."""
    return products.missing_rate_by(load(spark, root, "food_dump"))


MISSING_RATE_BY_CREATOR_SQL = (
    "SELECT creator, count(*)::BIGINT AS row_count, count_if("
    + " AND ".join(_missing_sql(c) for c in FEATURES)
    + ")::BIGINT AS no_nutrition_rows, count_if(NOT ("
    + " OR ".join(_missing_sql(c) for c in FEATURES)
    + "))::BIGINT AS complete_rows FROM food_dump GROUP BY creator"
)


def rows_and_additives_by_creator(spark: SparkSession, root: str) -> DataFrame:
    """Per creator: rows and the sum of present additive counts; exact sums
    per account, however skewed the accounts are."""
    return products.rows_and_sum_by(load(spark, root, "food_dump"))


ROWS_AND_ADDITIVES_BY_CREATOR_SQL = """
SELECT creator, count(*)::BIGINT AS row_count,
       sum(CASE WHEN NOT isnan(additives_n) THEN additives_n END) AS additives_sum
FROM food_dump GROUP BY creator
"""


def nutrient_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Physically impossible nutrient values and kJ written as kcal, per dump
    row, nutrient and rule; such values dominate scaled features and pull
    cluster centres, so they are worth fixing before training."""
    return products.nutrient_outliers(load(spark, root, "food_dump"))


def _present_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))"


NUTRIENT_OUTLIERS_SQL = " UNION ALL ".join(
    [
        f"SELECT code, last_modified_t, '{c}' AS nutrient, {c} AS value, '{rule}' AS rule FROM food_dump "
        f"WHERE {_present_sql(c)} AND {c} {op}"
        for c in products.MASS_NUTRIENTS
        for rule, op in (("negative", "< 0"), ("over_100g", "> 100"))
    ]
    + [
        f"SELECT code, last_modified_t, '{c}', {c}, 'negative' FROM food_dump WHERE {_present_sql(c)} AND {c} < 0"
        for c in ("energy_kcal_100g", "energy_100g")
    ]
    + [
        "SELECT code, last_modified_t, 'energy_kcal_100g', energy_kcal_100g, 'energy_over_limit' FROM food_dump "
        f"WHERE {_present_sql('energy_kcal_100g')} AND energy_kcal_100g > {products.MAX_KCAL_100G}",
        "SELECT code, last_modified_t, 'energy_100g', energy_100g, 'energy_over_limit' FROM food_dump "
        f"WHERE {_present_sql('energy_100g')} AND energy_100g > {products.MAX_KJ_100G}",
        "SELECT code, last_modified_t, 'energy_kcal_100g', energy_kcal_100g, 'kcal_holds_kj' FROM food_dump "
        f"WHERE {_present_sql('energy_kcal_100g')} AND {_present_sql('energy_100g')} AND energy_100g > 0 "
        f"AND abs(energy_kcal_100g - energy_100g) <= energy_100g * {products.SAME_ENERGY_TOLERANCE}",
    ]
)


# --------------------------------------------------------------------- text


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per space-separated token of each text line, with its position;
    joining a line's tokens with single spaces restores it."""
    return text.tokenize(load(spark, root, "word_lines"))


TOKENIZE_LINES_SQL = """
SELECT line_id, (generate_subscripts(tokens, 1) - 1)::INTEGER AS position, unnest(tokens) AS token
FROM (SELECT line_id, string_split(value, ' ') AS tokens FROM word_lines)
"""


def ingredient_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word count over the lines of every ingredient list in the dump, tokens
    exactly as written (case and punctuation kept)."""
    lines = text.lines_of(load(spark, root, "food_dump"), "ingredients_text")
    return text.count_words(lines)


INGREDIENT_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word
      FROM (SELECT unnest(string_split_regex(ingredients_text, '\r\n|\r|\n')) AS line
            FROM food_dump WHERE ingredients_text IS NOT NULL))
GROUP BY word
"""


def approx_top_words(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent tokens of the text lines with their estimated counts.

    For text with more different words than anyone wants to shuffle: each task sends one
    small sketch."""
    return text.approx_top_words(load(spark, root, "word_lines"), n)


WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM word_lines)
GROUP BY word
"""
