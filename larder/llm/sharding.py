"""Cut a corpus into shards of near-equal bytes with a k-d tree.

The tree splits the corpus at the weighted median of its widest metadata
dimension, again and again, until each leaf holds its share of the bytes.
Shards are therefore compact in their metadata.  Documents with equal text form
a group that is never split.

A median is found by two counting passes, never by sorting: one over slices of
the dimension, one over slices of the groups' digests inside the slice where the
median lies.  That leaves an error of at most one part in 4,096 of a node, or
half of its largest group.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import saved

SLICES = 4096
SLOT_PARTS = 1024
LARGE_PARTS = 100


@dataclass(frozen=True)
class Split:
    """Groups at or before a place in one dimension go to the left."""

    dimension: str
    low: float
    width: float
    piece: int
    digest_piece: int

    def goes_left(self) -> Column:
        piece = _piece(F.col(self.dimension), F.lit(self.low), F.lit(self.width))
        return (piece < self.piece) | ((piece == self.piece) & (_digest_piece() <= self.digest_piece))


def _piece(value: Column, low: Column, width: Column) -> Column:
    """Which of the slices between a node's least and largest value."""
    return F.when(width > 0, F.least(F.floor((value - low) / width * SLICES), F.lit(SLICES - 1))).otherwise(0).cast("int")


def _digest_piece() -> Column:
    return F.shiftrightunsigned(F.xxhash64("group"), 52).cast("int")


def kd_tree_shards(groups: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Add ``shard``, from 0, to a table of indivisible groups.

    ``groups`` has a long column ``group``, their ``bytes`` and the numeric
    ``dimensions``.  Widths are compared relative to the whole corpus.  With
    fewer groups than shards, some shards stay empty.

    Groups of more than a hundredth of a shard can't be halved by a median, so
    they are placed first, the largest into the emptiest shard; the tree then
    fills the room that they leave.
    """
    whole = groups.agg(F.sum("bytes").alias("bytes"), *[(F.max(d) - F.min(d)).cast("double").alias(d) for d in dimensions]).first().asDict()
    share = (whole["bytes"] or 0) / shards
    room = [share] * shards
    placed = {}
    large = groups.filter(F.col("bytes") > share / LARGE_PARTS).select("group", "bytes")
    for row in sorted(large.collect(), key=lambda r: (-r["bytes"], r["group"])):
        emptiest = max(range(shards), key=lambda k: (room[k], -k))
        placed[row["group"]] = emptiest
        room[emptiest] -= row["bytes"]
    room = [max(0.0, r) for r in room]
    small = groups.filter(F.col("bytes") <= share / LARGE_PARTS)
    leaf = F.lit(0)
    parts = {0: shards}
    while any(n > 1 for n in parts.values()):
        shares = {first: sum(room[first : first + n // 2]) / (sum(room[first : first + n]) or 1.0) for first, n in parts.items() if n > 1}
        splits = _find_splits(small.withColumn("node", leaf), dimensions, whole, shares)
        moved, following = leaf, {}
        for first, n in parts.items():
            following[first] = n // 2 or n
            if n > 1:
                following[first + n // 2] = n - n // 2
            if first in splits:
                moved = F.when((leaf == first) & ~splits[first].goes_left(), first + n // 2).otherwise(moved)
        leaf, parts = moved, following
    if placed:
        fixed = groups.sparkSession.createDataFrame(list(placed.items()), "`group` long, _fixed int")
        return groups.join(fixed, "group", "left").withColumn("shard", F.coalesce("_fixed", leaf.cast("int"))).drop("_fixed")
    return groups.withColumn("shard", leaf.cast("int"))


def _find_splits(nodes: DataFrame, dimensions: list[str], whole: Mapping[str, float], shares: Mapping[int, float]) -> dict[int, Split]:
    """Split each node so that its left side gets the given share of its bytes."""
    nodes = nodes.filter(F.col("node").isin(list(shares)))
    bounds = nodes.groupBy("node").agg(F.sum("bytes").alias("bytes"), *[F.struct(F.min(d).cast("double"), F.max(d).cast("double")).alias(d) for d in dimensions]).collect()
    chosen = {}
    for row in bounds:
        widths = {d: (row[d][1] - row[d][0]) / (whole[d] or 1.0) for d in dimensions}
        widest = max(dimensions, key=lambda d: widths[d])
        chosen[row["node"]] = (widest, row[widest][0], row[widest][1] - row[widest][0], row["bytes"] * shares[row["node"]])
    if not chosen:
        return {}
    piece = F.lit(None).cast("int")
    for node, (d, low, width, _) in chosen.items():
        piece = F.when(F.col("node") == node, _piece(F.col(d), F.lit(low), F.lit(width))).otherwise(piece)
    sliced = nodes.withColumn("piece", piece)
    first = _crossing(sliced, "piece", {n: c[3] for n, c in chosen.items()})
    inside = F.lit(False)
    for node, (at, _, _) in first.items():
        inside = inside | ((F.col("node") == node) & (F.col("piece") == at))
    second = _crossing(sliced.filter(inside).withColumn("digest_piece", _digest_piece()), "digest_piece", {n: chosen[n][3] - before for n, (_, before, _) in first.items()})
    splits = {}
    for node, (d, low, width, _) in chosen.items():
        at, before, size = second[node]
        wanted = chosen[node][3] - first[node][1]
        nearer_without = wanted - before < before + size - wanted
        splits[node] = Split(d, low, width, first[node][0], at - 1 if nearer_without else at)
    return splits


def _crossing(rows: DataFrame, piece: str, wanted: Mapping[int, float]) -> dict[int, tuple[int, int, int]]:
    """Per node, the slice in which the running sum of bytes reaches ``wanted``.

    Returns the slice, the bytes before it and its own bytes.
    """
    goal = F.create_map(*[F.lit(x) for n, w in wanted.items() for x in (n, float(w))])[F.col("node")]
    upto = F.sum("size").over(Window.partitionBy("node").orderBy(piece))
    sums = rows.groupBy("node", piece).agg(F.sum("bytes").alias("size")).withColumn("upto", upto)
    reached = sums.filter(F.col("upto") >= goal).groupBy("node").agg(F.min(F.struct(piece, "upto", "size")).alias("end")).collect()
    return {r["node"]: (r["end"][0], r["end"][1] - r["end"][2], r["end"][2]) for r in reached}


def number_slots(rows: DataFrame, identity: list[str]) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as ``slot``.

    Rows are numbered inside many hashed parts of a shard, each of which starts
    where the one before it ends, so no task orders a whole shard.
    """
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(*identity), F.lit(SLOT_PARTS)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("shard", "_part").count().select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(*identity))
    return parted.withColumn("_place", place - 1).join(starts, ["shard", "_part"]).withColumn("slot", (F.col("_start") + F.col("_place")).cast("long")).drop("_part", "_start", "_place")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Place documents (doc_id, text) in shards of near-equal bytes.

    Returns doc_id, size (UTF-8 bytes plus one for a separator), text_crc32,
    shard and slot.  A null text counts as empty.  Dimensions are the corpus
    position (smallest doc_id) and the text length of each group of equal texts.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")), "shard-rows")
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.min("doc_id").alias("position"), F.log(F.max("size").cast("double")).alias("length"))
    placed = kd_tree_shards(saved(groups.fillna(-1, ["position"]), "shard-groups"), ["position", "length"], shards)
    return number_slots(rows.join(placed.select("group", "shard"), "group"), ["doc_id", "text_crc32", "size"])
