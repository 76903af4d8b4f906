"""Group near-duplicate documents by the similarity of their word shingles.

Each document's set of shingles gets a MinHash signature.  Two sets with Jaccard
similarity s agree in about a share s of the signature's coordinates, so
near-duplicates agree in many.

Values keep 63 bits.  The least of many hashes has few bits that vary, so narrower ones
would be equal by chance in a large corpus and chain unrelated documents.

1. Documents with equal sets are one class and go on as one.
2. Classes are posted under each (coordinate, value) pair.  Values that nobody
   shares are skipped; a class with too few shared ones can't have a partner.
3. Two classes that agree often enough must meet among the rarest values of
   each (its prefix).  Classes that meet form a family.
4. Inside a family, collisions are counted for all pairs in blocks; pairs above
   the match threshold are confirmed on the full sets.  A block reports links
   that connect its classes, not every pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.storage import saved
from larder.llm.textbytes import LOWER, RollingHash, mix, text_chunks, word_bounds

COORDINATES = 64
BLOCK_CLASSES = 256
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_SETS = "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>"


def match_threshold(similarity: float) -> int:
    """Coordinates in which a pair at the similarity agrees, but for one in 10**5."""
    spread = math.sqrt(COORDINATES * similarity * (1 - similarity))
    return max(1, math.floor(COORDINATES * similarity - 4.4 * spread))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The distinct hashed shingles of each text of a chunk, sorted.

    ASCII letters are lower-cased.  A text with fewer words than a shingle has
    one shingle of them all; one without words has none.
    """
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets)
    hashes = RollingHash(data).of(starts, ends)
    shingles = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        shingles = mix(shingles * np.uint64(31) + hashes[k : k + len(shingles)])
    found = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            found.append(np.unique(shingles[a : b - words + 1]))
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole * np.uint64(31) + h)
            found.append(mix(whole + np.uint64(b - a)))
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for part, data, offsets in text_chunks(batch):
                sets = shingle_sets(data, offsets, words)
                sizes = np.array([len(s) for s in sets], np.int64)
                filled = np.flatnonzero(sizes)
                joined, begins = np.concatenate(sets), (np.cumsum(sizes) - sizes)[filled]
                signature = np.zeros((len(sets), COORDINATES), np.int64)
                sums = np.zeros((2, len(sets)), np.uint64)
                if len(filled):
                    signature[filled] = np.stack([np.minimum.reduceat(joined * f, begins) >> np.uint64(1) for f in _FACTORS], 1)
                    sums[:, filled] = [np.add.reduceat(x, begins) for x in (joined, mix(joined ^ np.uint64(0x5555)))]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES), pa.array(signature.reshape(-1)))
                yield pa.RecordBatch.from_arrays([ids.slice(part.start, len(sets)), pa.array(sizes), *[pa.array(x.view(np.int64)) for x in sums], lists], ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return docs.select("doc_id", "text").mapInArrow(sign, _SETS)


def _families(classes: DataFrame, needed: int) -> DataFrame:
    """(node, component) for classes that meet another one in their prefixes."""
    posts = classes.select("class_id", F.posexplode("signature").alias("k", "v")).select("class_id", F.xxhash64("k", "v").alias("value"))
    posts = saved(posts, "signature-posts")
    shared = posts.groupBy("value").agg(F.count("*").alias("times")).filter("times > 1")
    ranked = posts.join(shared, "value").groupBy("class_id").agg(F.sort_array(F.collect_list(F.struct("times", "value"))).alias("values"))
    prefix = F.slice("values", 1, F.size("values") - needed + 1)
    met = saved(ranked.filter(F.size("values") >= needed).select("class_id", F.explode(prefix["value"]).alias("value")), "signature-prefixes")
    leaders = met.groupBy("value").agg(F.min("class_id").alias("leader"), F.max("class_id").alias("last")).filter("leader < last")
    return connected_components(met.join(leaders, "value").select(F.col("class_id").alias("a"), F.col("leader").alias("b")))


def _confirmed_links(members: DataFrame, docs: DataFrame, words: int, similarity: float, needed: int) -> DataFrame:
    """Links (a, b) that connect all classes of a family that are near enough."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("blocks"))
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(members, "node")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = texts.join(sizes, "component").withColumn("block", block)
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, F.col("block")).alias("low"), F.greatest(k, F.col("block")).alias("high")))
    dealt = placed.withColumn("pair", F.explode(others)).select("component", F.col("pair.low").alias("low"), F.col("pair.high").alias("high"), "block", "node", "signature", "text")

    def confirm(table: pa.Table) -> pa.Table:
        batch = table.combine_chunks().to_batches()[0]
        sets = [s for _, data, offsets in text_chunks(batch) for s in shingle_sets(data, offsets, words)]
        nodes = batch.column("node").to_numpy()
        signatures = batch.column("signature").flatten().to_numpy().reshape(len(batch), -1)
        links = spanning_links(sets, signatures, similarity, needed)
        return pa.table({"a": pa.array([int(nodes[i]) for i, _ in links], pa.int64()), "b": pa.array([int(nodes[j]) for _, j in links], pa.int64())})

    pair = ["component", "low", "high"]
    return dealt.repartition(*pair).groupBy(*pair).applyInArrow(confirm, "a long, b long")


def spanning_links(sets: list[np.ndarray], signatures: np.ndarray, similarity: float, needed: int) -> list[tuple[int, int]]:
    """Confirmed links that connect whatever all confirmed links would connect."""
    root = np.arange(len(sets))
    links = []
    for i in range(len(sets) - 1):
        collisions = (signatures[i + 1 :] == signatures[i]).sum(1)
        for j in np.flatnonzero(collisions >= needed) + i + 1:
            if root[i] != root[j] and _similar(sets[i], sets[j], similarity):
                root[root == root[j]] = root[i]
                links.append((i, int(j)))
    return links


def _similar(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    if min(len(a), len(b)) < similarity * max(len(a), len(b)) - 1e-9:
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return common >= similarity * (len(both) - common) - 1e-9


def group_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Label documents (doc_id, text) with their group of near-duplicates.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links can
    reach) and kept (whether the document is that one).  Documents are linked if
    the Jaccard similarity of their sets of ``words``-word shingles is at least
    ``similarity``.  Texts without words, and null ones, are linked with nothing.
    A doc_id that repeats is one document.
    """
    needed = match_threshold(similarity)
    sets = saved(_signatures(docs, words), "shingle-sets")
    same = [F.col("set_a"), F.col("set_b"), F.col("n_shingles")]
    classes = sets.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id"), F.first("signature").alias("signature"))
    classes = saved(classes, "shingle-classes")
    families = _families(classes, needed)
    members = families.join(classes.select(F.col("class_id").alias("node"), "signature"), "node")
    groups = connected_components(_confirmed_links(saved(members, "families"), docs, words, similarity, needed))
    labelled = classes.join(groups, F.col("class_id") == F.col("node"), "left").select("set_a", "set_b", "n_shingles", F.coalesce("component", "class_id").alias("group_id"))
    component = F.coalesce("group_id", "doc_id")
    joined = sets.select("doc_id", *same).join(labelled, ["set_a", "set_b", "n_shingles"], "left")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
