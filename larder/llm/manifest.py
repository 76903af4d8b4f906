"""Describe a dataset by a tree of hashes that proves single documents.

Every source has a tree over its documents in order of doc_id; the roots of the
sources are the leaves of one more tree.  ``FANOUT`` neighbouring nodes have one parent.

The trees are logs that nodes are appended to as soon as they are complete, so
children stand before their parent.  A builder writes the log of one aligned segment,
a subtree of ``SEGMENT_LEVELS`` levels; the tops of the segments are the leaves of the
next round.  A node's place in its log follows from the sizes of the full subtrees
before it, so the siblings that prove a document are read from their places without
any search.

No task holds more than one segment at a time, whatever a source's share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import saved

FANOUT = 16
SEGMENT_LEVELS = 3
SEGMENT = FANOUT**SEGMENT_LEVELS
_STEP = "array<struct<before: string, after: string>>"


def digest_of(fields: Sequence[Column]) -> Column:
    """Hex SHA-256 of fields, each as its UTF-8 byte count, a colon and its value; null as a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def combined(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def height(nodes: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def place_in_log(level: int, number: int, leaves: int) -> int:
    """Where a node stands in the log of a tree with so many leaves.

    The node is complete with its last leaf.  Before it stand all leaves up to that one,
    the parents of all full groups among them, and so on, and then its own descendants
    on the same edge.
    """
    last = min((number + 1) * FANOUT**level, leaves) - 1
    place = level
    while last:
        place, last = place + last, last // FANOUT
    return place


def tree_log(leaves: Sequence[str], levels: int) -> list[str]:
    """All nodes of a tree in the order in which they are complete."""
    log: list[str] = []
    open_nodes: list[list[str]] = [[] for _ in range(levels + 1)]
    for k, leaf in enumerate(leaves):
        node, level = leaf, 0
        while True:
            log.append(node)
            open_nodes[level].append(node)
            if level == levels or (len(open_nodes[level]) < FANOUT and k + 1 < len(leaves)):
                break
            node = combined(open_nodes[level])
            open_nodes[level].clear()
            level += 1
    return log


def path_in_log(log: Sequence[str], leaf: int, leaves: int, levels: int) -> list[dict[str, str]]:
    """The siblings of a leaf and of its ancestors, joined before and after each."""
    steps, own, width = [], leaf, leaves
    for level in range(levels):
        first = own - own % FANOUT
        run = [log[place_in_log(level, k, leaves)] for k in range(first, min(first + FANOUT, width))]
        steps.append({"before": "".join(run[: own - first]), "after": "".join(run[own - first + 1 :])})
        own, width = own // FANOUT, -(-width // FANOUT)
    return steps


def folded(leaf: str, steps: Sequence[dict[str, str]]) -> str:
    """The root that a leaf and the siblings on its path lead to."""
    for step in steps:
        leaf = combined((step["before"], leaf, step["after"]))
    return leaf


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``number``, a row's place from 0 within its group, and the group's ``nodes``.

    Rows are sorted over all tasks; a group of any size is counted piece by piece.
    """
    ranged = rows.repartitionByRange(F.col(group).asc_nulls_first(), *order).sortWithinPartitions(F.col(group).asc_nulls_first(), *order)
    stored = saved(ranged.withColumn("_place", F.monotonically_increasing_id()), "sorted-nodes")
    task = F.shiftright("_place", 33)
    pieces = stored.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(F.min("_place").alias("_from"), F.count("*").alias("_rows"))
    within = Window.partitionBy("_group")
    before = F.sum("_rows").over(within.orderBy("_task")) - F.col("_rows")
    pieces = pieces.select("_group", "_task", (before - F.col("_from")).alias("_shift"), F.sum("_rows").over(within).alias("nodes"))
    same = F.col(group).eqNullSafe(F.col("_group")) & (task == F.col("_task"))
    return stored.join(pieces, same).withColumn("number", F.col("_place") + F.col("_shift")).drop("_place", "_group", "_task", "_shift")


def _segments(nodes: DataFrame) -> DataFrame:
    """Build the log of each segment of nodes (tree, number, nodes, digest).

    Returns tree, segment, nodes (of the whole round), leaves, log and top.
    """

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        total = table.column("nodes")[0].as_py()
        log = tree_log(table.column("digest").to_pylist(), min(SEGMENT_LEVELS, height(total)))
        head = table.slice(0, 1)
        return pa.table([head.column("tree"), head.column("segment"), head.column("nodes"), pa.array([len(table)], pa.int64()), pa.array([log]), pa.array([log[-1]])], ["tree", "segment", "nodes", "leaves", "log", "top"])

    dealt = nodes.select("tree", F.floor(F.col("number") / SEGMENT).alias("segment"), "number", "nodes", "digest")
    return dealt.groupBy("tree", "segment").applyInArrow(build, "tree long, segment long, nodes long, leaves long, log array<string>, top string")


def _paths(segments: DataFrame, above: DataFrame) -> DataFrame:
    """Paths to the root for all leaves of some segments, from those of their tops.

    ``above`` has tree, segment, path and root.  Returns tree, number, path and root.
    """

    def extend(table: pa.Table) -> pa.Table:
        row = table.to_pylist()[0]
        levels, base = min(SEGMENT_LEVELS, height(row["nodes"])), row["segment"] * SEGMENT
        paths = [path_in_log(row["log"], k, row["leaves"], levels) + row["path"] for k in range(row["leaves"])]
        n = len(paths)
        steps = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return pa.table([pa.array([row["tree"]] * n, pa.int64()), pa.array(range(base, base + n), pa.int64()), pa.array(paths, steps), pa.array([row["root"]] * n)], ["tree", "number", "path", "root"])

    joined = segments.join(above, ["tree", "segment"])
    return joined.groupBy("tree", "segment").applyInArrow(extend, f"tree long, number long, path {_STEP}, root string")


class TreeLogs:
    """The logs of many trees of any size, written round by round.

    ``nodes`` has tree, number (from 0 within the tree), nodes (their number) and digest.
    """

    def __init__(self, nodes: DataFrame) -> None:
        self.rounds: list[DataFrame] = []
        while True:
            self.rounds.append(saved(_segments(nodes), "tree-log"))
            tops = self.rounds[-1]
            if tops.filter(F.col("nodes") > SEGMENT).isEmpty():
                break
            nodes = tops.select("tree", F.col("segment").alias("number"), F.ceil(F.col("nodes") / SEGMENT).cast("long").alias("nodes"), F.col("top").alias("digest"))

    def roots(self) -> DataFrame:
        """(tree, root): the top of each tree."""
        return self.rounds[-1].select("tree", F.col("top").alias("root"))

    def segment_paths(self, above: DataFrame) -> DataFrame:
        """(tree, segment, path, root) for the segments of the first round.

        ``above`` continues the path of each tree's root: tree, path and root.
        """
        paths = above.withColumn("segment", F.lit(0).cast("long"))
        for segments in reversed(self.rounds[1:]):
            paths = _paths(segments, paths).withColumnRenamed("number", "segment")
        return paths


def _proved(documents: DataFrame, segments: DataFrame) -> DataFrame:
    """Read every document's siblings from its segment's log and fold its claimed leaf."""

    def prove(rows: pa.Table, logs: pa.Table) -> pa.Table:
        segment = logs.to_pylist()[0]
        levels, steps_above = min(SEGMENT_LEVELS, height(segment["nodes"])), segment["path"]
        above = "".join(s["before"] + s["after"] for s in steps_above)
        numbers, claims = rows.column("number").to_pylist(), rows.column("claimed").to_pylist()
        proofs, roots = [], []
        for number, claimed in zip(numbers, claims):
            steps = path_in_log(segment["log"], number % SEGMENT, segment["leaves"], levels)
            proofs.append(combined([*(s["before"] + s["after"] for s in steps), above]))
            roots.append(folded(claimed, steps + steps_above))
        n = len(rows)
        made = {"root": pa.array([segment["root"]] * n, pa.string()), "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string())}
        return pa.table([*[rows.column(c) for c in ("doc_id", "tree", "leaf")], *made.values()], ["doc_id", "tree", "leaf", *made])

    key = ["tree", "segment"]
    return documents.groupBy(*key).cogroup(segments.groupBy(*key)).applyInArrow(prove, "doc_id long, tree long, leaf string, root string, proof_sha256 string, folded_root string")


def prove_documents(docs: DataFrame, fields: Sequence[Column], claimed: Sequence[Column]) -> DataFrame:
    """Build the manifest of documents (doc_id, source, ...) and check copies against it.

    ``fields`` are hashed into a document's leaf; ``claimed`` are the same fields of the
    copy to check.  Returns doc_id, leaf, subroot (of the source), root, proof_sha256
    (of all siblings from the leaf up to the root), folded_root (what the copy and these
    siblings lead to) and verified, whether that is the root.

    A null source is a source of its own and comes first.  Repeated rows are leaves
    of their own, equal doc_ids ordered by digest.  A source with one document has its
    leaf as subroot.  An empty table gives an empty result.
    """
    leaves = docs.select("doc_id", "source", digest_of(fields).alias("leaf"), digest_of(claimed).alias("claimed"))
    placed = numbered(leaves, "source", ["doc_id", "leaf"])
    sources = numbered(placed.select("source").distinct().withColumn("_all", F.lit(0)), "_all", [F.col("source").asc_nulls_first()])
    trees = saved(sources.select(F.col("source").alias("_source"), F.col("number").alias("tree"), F.col("nodes").alias("trees")), "trees")
    documents = saved(placed.join(trees, F.col("source").eqNullSafe(F.col("_source"))).select("doc_id", "leaf", "claimed", "tree", "number", "nodes", F.floor(F.col("number") / SEGMENT).alias("segment")), "leaves")
    logs = TreeLogs(documents.select("tree", "number", "nodes", F.col("leaf").alias("digest")))
    subroots = saved(logs.roots(), "subroots")
    whole = TreeLogs(subroots.join(trees, "tree").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("number"), F.col("trees").alias("nodes"), F.col("root").alias("digest")))
    top = whole.roots().select("tree", F.array().cast(_STEP).alias("path"), "root")
    to_root = _paths(whole.rounds[0], whole.segment_paths(top)).select(F.col("number").alias("tree"), "path", "root")
    segments = logs.rounds[0].join(logs.segment_paths(saved(to_root, "source-paths")), ["tree", "segment"])
    proved = _proved(documents, segments).join(subroots.withColumnRenamed("root", "subroot"), "tree")
    return proved.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
