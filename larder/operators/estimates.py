"""Fill gaps in product data from similar products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.missing import is_missing
from larder.operators.ranking import running_totals
from larder.session import materialised


def group_medians(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per ``key``: the exact median of the present values of each column.

    Null keys are left out.  Values are counted before they are ranked, and a group's
    ranks are spread over tasks, so a key on most rows is no burden.
    """
    cells = [F.when(~is_missing(c, df.schema[c].dataType), F.struct(F.lit(i).alias("position"), F.col(c).alias("value"))) for i, c in enumerate(columns)]
    present = df.filter(F.col(key).isNotNull()).select(key, F.explode(F.array_compact(F.array(*cells))).alias("cell")).select(key, "cell.*")
    counted = present.groupBy(key, "position", "value").agg(F.count(F.lit(1)).alias("rows"))
    ranked = running_totals(counted, [key, "position"], "value", ["rows"])
    sizes = counted.groupBy(key, "position").agg(F.sum("rows").alias("size"))
    places = ranked.join(sizes, [key, "position"])
    # The two middle places are the same one if the number of values is odd.
    middle = [(F.col("rows_upto") >= place) & (F.col("rows_upto") - F.col("rows") < place) for place in (F.ceil(F.col("size") / 2), F.floor(F.col("size") / 2) + 1)]
    lower, upper = (F.max(F.when(hit, F.col("value"))) for hit in middle)
    medians = places.filter(middle[0] | middle[1]).groupBy(key, "position").agg(((lower + upper) / 2).alias("median"))
    return medians.groupBy(key).agg(*[F.max(F.when(F.col("position") == i, F.col("median"))).alias(c) for i, c in enumerate(columns)])


def fill_with_medians(df: DataFrame, key: str, columns: list[str], keep: list[str] = ("code",)) -> DataFrame:
    """``keep``, ``estimated`` (how many values were filled in) and the columns.

    A missing value becomes the median of the present ones on rows with the same ``key``;
    it becomes null if there are none, or the key is null.
    """
    medians = group_medians(df, key, columns)
    joined = df.select(*keep, key, *columns).join(medians.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_{c}") for c in columns]), F.col(key) == F.col("_key"), "left")
    missing = {c: is_missing(c, df.schema[c].dataType) for c in columns}
    filled = [(missing[c] & F.col(f"_{c}").isNotNull()).cast("int") for c in columns]
    estimated = sum(filled[1:], filled[0])
    return joined.select(*keep, estimated.alias("estimated"), *[F.when(missing[c], F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in columns])


def predict_class(df: DataFrame, label: str, classes: list[str], product: str, evidence: list[str]) -> DataFrame:
    """Add ``predicted``, the class that other products with the same evidence mostly have.

    ``evidence`` names columns from the most to the least telling.  The first one under
    which any other ``product`` has a known class decides; without any, the most
    frequent class of all does.  No row learns from rows of its own product.  Ties go to
    the earlier class.

    Products and evidence are compared by 64-bit hashes, and each step keeps only the
    guess so far, so that little of a row has to move.  Rows are brought together by
    product once.
    """
    keys = [f"_key{level}" for level in range(len(evidence) + 1)]
    hashes = {key: F.xxhash64(column) for key, column in zip(keys, evidence)}
    result = df.withColumns(hashes | {keys[-1]: F.lit(0), "_who": F.xxhash64(product), "_guess": F.lit(None).cast("int")})
    known = result.filter(F.col(label).isin(classes))
    counts = [F.count_if(F.col(label) == c) for c in classes]
    nothing = F.array(*[F.lit(0).cast("long")] * len(classes))
    result = result.repartition("_who")
    for key in keys:
        # Stored first: Spark then knows how small it is and need not shuffle the rows to join it.
        every = materialised(known.groupBy(key).agg(F.array(*counts).alias("_every")), "class-counts")
        own = F.array(*[count.over(Window.partitionBy("_who", key)) for count in counts])
        joined = result.withColumn("_own", own).join(every, key, "left")
        others = F.zip_with(F.coalesce("_every", nothing), "_own", lambda a, b: a - b)
        most = F.array_max(others)
        guess = F.when(most > 0, F.array_position(others, most).cast("int"))
        result = joined.withColumn("_guess", F.coalesce("_guess", guess)).drop("_every", "_own", key)
    predicted = F.element_at(F.array(*map(F.lit, classes)), F.coalesce("_guess", F.lit(1)))
    return result.select(*df.columns, predicted.alias("predicted"))
