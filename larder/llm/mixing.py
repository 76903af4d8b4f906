"""Mix the sources of a corpus to target weights.

Each source gets a budget of words.  Whole epochs of a source come first; the
rest of its budget is drawn without replacement, by exponential keys that
favour documents of high quality (weighted sampling after Efraimidis and
Spirakis).  Documents are taken in order of their key until the budget is
spent.

The order is never materialised: sizes are summed per source and slice of the
key range, and only the slice in which a budget ends is sorted.  A source that
holds most of the corpus is thus handled by all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import saved

KEY_SLICES = 4096
_RESULT = ("size", "source_size", "target", "copies", "key", "taken", "cut_key", "epochs", "cut_words", "of_source")


def sampling_key(weight: Column, seed: int, *identity: Column) -> Column:
    """An exponential draw with rate ``weight``, fixed by the seed and the identity.

    Small keys are taken first, so a document of twice the weight is twice as
    likely to come before another one.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11)
    return -F.log((bits.cast("double") + 0.5) / float(1 << 53)) / weight


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources, by code point and null last, the given weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(values, (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Share the total size among sources by weight, within ``max_repeats`` epochs.

    ``sources`` has one row per source: source, source_size, weight.  What a
    source can't take is shared again by weight among the others, until none is
    above its limit.  Adds ``target``.

    The end of this resharing is known in closed form: with sources ordered by
    limit per unit of weight, those before the first one that can take its share
    are full.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    everything = Window.partitionBy()
    before = Window.orderBy("_ratio", "source").rowsBetween(Window.unboundedPreceding, -1)
    ordered = sources.withColumn("_limit", limit).withColumn("_ratio", F.col("_limit") / F.col("weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ordered.withColumn("_level", left / weight_left)
    level = F.min(F.when(F.col("_ratio") >= F.col("_level"), F.struct("_ratio", "_level"))).over(everything)["_level"]
    target = F.least(F.col("_limit"), F.coalesce(F.col("weight") * level, F.col("_limit")))
    return levels.withColumn("target", target).drop("_limit", "_ratio", "_level")


def mix_cuts(sized: DataFrame, targets: DataFrame, slices: int = KEY_SLICES) -> DataFrame:
    """Find, per source, how far its key order is taken.

    ``sized`` has source, size and key for each document.  Returns source,
    source_size, target, epochs (whole passes over the source), cut_key (the
    document in which the budget ends) and cut_words (what is taken of it).
    """
    piece = F.floor((1 - F.exp(-F.col("key"))) * slices).cast("int")
    sizes = sized.withColumn("piece", piece)
    plan = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    plan = plan.withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    plan = plan.withColumnRenamed("source", "of_source")
    same = F.col("source").eqNullSafe(F.col("of_source"))

    pieces = sizes.groupBy("source", "piece").agg(F.sum("size").alias("size"))
    pieces = pieces.withColumn("_upto", F.sum("size").over(Window.partitionBy("source").orderBy("piece")))
    ends = pieces.join(plan, same).filter("_upto >= budget AND _upto - size < budget")
    ends = ends.select("of_source", F.col("piece").alias("end_piece"), (F.col("budget") - F.col("_upto") + F.col("size")).alias("left"))
    inside = sizes.join(ends, same & (F.col("piece") == F.col("end_piece"))).groupBy("source", "key", "left").agg(F.sum("size").alias("size"), F.count("*").alias("ties"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    cuts = (
        inside.withColumn("_upto", upto)
        .filter("_upto >= left AND _upto - size < left")
        .select(F.col("source").alias("cut_source"), F.col("key").alias("cut_key"), F.floor((F.col("left") - F.col("_upto") + F.col("size")) / F.col("ties")).alias("cut_words"))
    )
    return plan.join(cuts, F.col("of_source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source", "budget", "weight")


def mix_sources(docs: DataFrame, weights: Sequence[float], *, size: Column, quality: Column, identity: Sequence[str], max_repeats: float = 3, seed: int = 42) -> DataFrame:
    """Decide how many words of each document a mix takes.

    ``docs`` needs a column ``source``; ``size`` counts a document's words,
    ``quality`` is its positive sampling weight, and ``identity`` names columns
    that tell documents apart.  Adds size, source_size, target (both of the
    source), copies (whole passes), key and taken, the words that the mix takes,
    repeats counted.

    The sizes taken from a source add up to its target, rounded to whole words.
    The document in which a budget ends gives only the words that are missing;
    exact copies of it share them.  A null source is a source of its own.
    Documents without words take nothing.  An empty table gives an empty mix.  Columns of
    ``docs`` with the name of an added one, or ``cut_key``, are replaced.
    """
    key = sampling_key(quality, seed, *[F.col(c) for c in identity])
    sized = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in _RESULT], size.alias("size"), key.alias("key"))
    narrow = saved(sized.select("source", "size", "key"), "mix-sizes")
    sources = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cyclic_weights(sources, weights), max_repeats)
    cuts = saved(mix_cuts(narrow, targets), "mix-cuts")
    drawn = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(F.col("key") == F.col("cut_key"), F.col("cut_words")).otherwise(0)
    joined = sized.join(cuts, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    taken = F.col("epochs") * F.col("size") + drawn
    return joined.withColumn("taken", taken.cast("long")).withColumnRenamed("epochs", "copies").drop("cut_words")


def repeat_by_mix(mixed: DataFrame) -> DataFrame:
    """Turn a mix into a corpus: each document as often as the mix takes it.

    The document in which a source's budget ends is taken whole, so no text is
    cut.
    """
    drawn = F.coalesce(F.col("key") <= F.col("cut_key"), F.lit(False)).cast("int")
    times = (F.col("copies") + F.when(F.col("size") > 0, drawn).otherwise(0)).cast("int")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).drop("_copy")
