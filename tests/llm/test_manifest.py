"""Hash trees against trees built level by level, on rows that the tests make up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from larder.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][k : k + 16]) for k in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels, place):
    found = []
    for level in levels[:-1]:
        first = place - place % 16
        found += [d for k, d in enumerate(level[first : first + 16], first) if k != place]
        place //= 16
    return found


def expected(rows):
    leaf = lambda row: h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_of([d for _, d in sorted((r[0], leaf(r)) for r in rows if r[1] == s)]) for s in sources}
    whole = levels_of([trees[s][-1][0] for s in sources])
    result = set()
    for s in sources:
        for place, (doc_id, digest) in enumerate(sorted((r[0], leaf(r)) for r in rows if r[1] == s)):
            proof = siblings(trees[s], place) + siblings(whole, sources.index(s))
            result.add((doc_id, digest, trees[s][-1][0], whole[-1][0], h(*proof)))
    return result


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 257, 4096])
def test_nodes_stand_where_the_sizes_of_subtrees_say(leaves):
    levels = levels_of([str(k) for k in range(leaves)])
    log = manifest.tree_log(levels[0], manifest.height(leaves))
    assert manifest.height(leaves) == len(levels) - 1 and len(log) == sum(map(len, levels)) and log[-1] == levels[-1][0]
    for level, nodes in enumerate(levels):
        assert [log[manifest.place_in_log(level, k, leaves)] for k in range(len(nodes))] == nodes


def proved(docs):
    """Check a copy that has lost the capitals of its texts."""
    fields = [F.col(c) for c in ("doc_id", "source", "text")]
    return manifest.prove_documents(docs, fields, [*fields[:2], F.lower("text")])


def test_manifest_of_large_and_small_sources(spark):
    rows = [(k, "big", f"text {k % 900}") for k in range(4200)] + [(k, f"s{k % 18}", "É" * (k % 5)) for k in range(5000, 5300)]
    rows += [(6000, None, None), (6001, "", "One"), (6002, "é", "two"), (6003, "é", "Three"), (6003, "é", "Three"), (6003, "é", None)]
    frame = spark.createDataFrame([(*r, k, "x") for k, r in enumerate(rows)], "doc_id long, source string, text string, number int, tree string")
    found = proved(frame.repartition(7)).collect()
    assert len(found) == len(rows)
    assert {(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found} == expected(rows)
    changed = {d for d, _, t in rows if t and t != t.lower()}
    assert {r["doc_id"] for r in found if not r["verified"]} == changed | {d for d in range(5000, 5300) if d % 5}
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in found)


def test_manifest_of_odd_tables(spark, odd_docs, no_docs):
    found = proved(odd_docs).collect()
    assert len(found) == odd_docs.count() and all(r["verified"] for r in found)
    assert proved(no_docs).count() == 0
    lone = proved(odd_docs.limit(1)).first()
    assert lone["leaf"] == lone["subroot"] == lone["root"] and lone["proof_sha256"] == h()
