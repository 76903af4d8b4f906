"""Find lines that an earlier line of the corpus already says, but for a few edits.

The longer a line, the more edits it may have: one for every 20 characters.

A short line with at most ``edits`` edits keeps one of ``edits`` + 1 equal segments
of its counterpart whole.  Short lines are posted under each of their segments; each
then probes the segments that a counterpart of its length, or a little shorter,
could share with it, at the few places where they can lie.

The places to probe grow with the cube of the edits, so long lines meet by anchors
instead.  Between its edits, a line keeps a stretch of 13 characters or more (15 from
60 characters on).  Of each few neighbouring strings of 12 characters the one with
the least hash is an anchor; lines that share such a stretch choose the same one in
it, wherever it lies.  The number of anchors grows only with the length.

Candidates are verified with Spark's edit distance, which computes only the band
that the limit allows.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import saved

EDITS = 1
LEAST_LENGTH = 20
CHARACTERS_PER_EDIT = 20


def segment_bounds(length: Column, edits: int, segment: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a segment of a line; later ones take the rest."""
    size = F.floor(length / (edits + 1)).cast("int")
    longer = length - size * (edits + 1)
    first_longer = (edits + 1) - longer
    start = size * segment + F.greatest(F.lit(0), F.lit(segment) - first_longer)
    return start, size + (F.lit(segment) >= first_longer).cast("int")


def _key(text: Column, length: Column, segment: int, start: Column, size: Column) -> Column:
    return F.xxhash64(length, F.lit(segment), F.substring(text, start + 1, size))


def posted_keys(text: Column, length: Column, edits: int) -> list[Column]:
    """Keys of a line's own segments."""
    return [_key(text, length, k, *segment_bounds(length, edits, k)) for k in range(edits + 1)]


def probed_keys(text: Column, length: Column, edits: int) -> list[Column]:
    """Keys of all segments that a line may share with one that isn't longer.

    The counterpart is shorter by ``less``; segment ``k`` can't be shifted by more
    than the edits on either side of it allow.
    """
    keys = []
    for less in range(edits + 1):
        for k in range(edits + 1):
            start, size = segment_bounds(length - less, edits, k)
            for shift in range(max(-k, less - (edits - k)), min(k, less + edits - k) + 1):
                if less or shift:
                    keys.append(_key(text, length - less, k, start + shift, size))
    return keys


def edit_limit(length: Column, edits: int) -> Column:
    """Edits allowed between two lines, by the length of the longer one."""
    return F.greatest(F.lit(edits), F.floor(length / CHARACTERS_PER_EDIT).cast("int"))


def _merged(values: Column, steps: int, merge: Callable[[Column, Column], Column]) -> Column:
    """Each value merged with the one that is ``steps`` places later."""
    return F.transform(F.array(values), lambda v: F.zip_with(v, F.slice(v, steps + 1, F.size(v)), lambda a, b: merge(a, b)))[0]


def anchor_keys(text: Column, length: Column) -> Column:
    """Hashes of the anchors of a line of 12 characters or more."""
    hashes = F.transform(F.split(text, ""), lambda c: F.xxhash64(c))
    for steps in (1, 2, 4, 4):
        hashes = _merged(hashes, steps, lambda a, b: F.xxhash64(a, b))
    least_of_two = _merged(F.slice(hashes, 1, length - 11), 1, F.least)
    chosen = F.transform(F.array(least_of_two), lambda m: F.when(length >= 60, _merged(m, 2, F.least)).otherwise(m))[0]
    return F.array_distinct(chosen)


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(" \t\r\x0b\x0c"))).filter("line <> ''")
    return lines.withColumn("digest", F.xxhash64("line"))


def _candidate_pairs(lines: DataFrame, edits: int, least_length: int) -> DataFrame:
    """Pairs (a, b) of digests of different lines that share a segment or an anchor."""
    text, length = F.col("line"), F.col("length")
    long = CHARACTERS_PER_EDIT * (edits + 1)
    compared = lines.select("digest", "line", F.char_length("line").alias("length")).filter(length >= max(least_length - edits, edits + 1))
    keys = [(k, own) for own, found in ((True, posted_keys), (False, probed_keys)) for k in found(text, length, edits)]
    segments = F.inline(F.array(*[F.struct(k.alias("key"), F.lit(own).alias("own")) for k, own in keys]))
    short_entries = compared.filter(length < long).select("digest", "length", segments)
    counterparts = compared.filter(length >= long - edits - 1)
    long_entries = counterparts.select("digest", "length", F.explode(anchor_keys(text, length)).alias("key"), F.lit(True).alias("own"))
    entries = saved(short_entries.unionByName(long_entries), "line-entries")
    shared = entries.groupBy("key").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).filter("low < high")
    met = saved(entries.join(saved(shared.select("key"), "shared-keys"), "key", "left_semi").distinct(), "shared-entries")
    others = met.select("key", F.col("digest").alias("other"), F.col("own").alias("other_own"), F.col("length").alias("other_length"))
    longer = F.greatest("length", "other_length")
    near_length = (longer >= least_length) & (F.abs(length - F.col("other_length")) <= edit_limit(longer, edits))
    pairs = met.filter("own").join(others, "key").filter("digest <> other AND (NOT other_own OR digest < other)").filter(near_length)
    return pairs.select(F.least("digest", "other").alias("a"), F.greatest("digest", "other").alias("b")).distinct()


def repeated_lines(docs: DataFrame, edits: int = EDITS, least_length: int = LEAST_LENGTH) -> DataFrame:
    """List lines that repeat an earlier one exactly or but for a few edits.

    Two lines may differ by one edit for every 20 characters of the longer one, and
    by ``edits`` (1 or more) in any case.

    ``docs`` has doc_id and text; lines rank by doc_id and place.  Returns
    doc_id, line_no (from 0), first_doc_id and first_line_no (the earliest
    counterpart), and distance.  Outer white space doesn't count; empty lines and
    null texts have no part in it.  Two lines under ``least_length`` characters only
    match exactly.  A row that repeats another one's doc_id and text isn't
    compared with it.
    """
    lines = saved(_lines(docs), "lines")
    place = F.struct("doc_id", "line_no")
    firsts = lines.groupBy("digest").agg(F.min(place).alias("first"))
    pairs = saved(_candidate_pairs(lines, edits, least_length), "line-pairs")
    wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct(), "paired-lines")
    texts = saved(lines.join(wanted, "digest").groupBy("digest").agg(F.first("line").alias("line"), F.min(place).alias("first")), "line-texts")
    side = lambda name: texts.select(F.col("digest").alias(name), F.col("line").alias(f"{name}_line"), F.col("first").alias(f"{name}_first"))
    limit = edit_limit(F.greatest(F.char_length("a_line"), F.char_length("b_line")), edits)
    compared = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("limit", limit)
    near = compared.withColumn("distance", F.expr("levenshtein(a_line, b_line, limit)")).filter("distance >= 0")
    later = F.col("a_first") > F.col("b_first")
    earlier = near.select(F.when(later, F.col("a")).otherwise(F.col("b")).alias("digest"), F.struct(F.least("a_first", "b_first").alias("first"), "distance").alias("near"))
    nearest = earlier.groupBy("digest").agg(F.min("near").alias("near"))
    repeats = lines.select("digest", "doc_id", "line_no").join(firsts, "digest").join(nearest, "digest", "left")
    source = F.coalesce("near", F.when(place != F.col("first"), F.struct("first", F.lit(0).alias("distance"))))
    return repeats.withColumn("source", source).filter("source IS NOT NULL").select("doc_id", "line_no", F.col("source.first.doc_id").alias("first_doc_id"), F.col("source.first.line_no").alias("first_line_no"), F.col("source.distance").alias("distance"))
