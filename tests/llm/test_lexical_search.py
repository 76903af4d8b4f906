"""Ranked search against scores worked out one by one, on rows that the tests make up."""

import math
import random
import re
from collections import Counter

from larder.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def ranking(docs, items, top=20):
    counted = [(d, Counter(terms(t))) for d, t in docs if terms(t)]
    n = len(counted)
    length = sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    rows = set()
    for item, text in items:
        scores = []
        for doc, times in counted:
            m = 75 + 25 * sum(times.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * times[t] // (1000 * times[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top])}
    return rows


def made_up_docs(n, seed=1):
    r = random.Random(seed)
    vocabulary = ["the", "É1", "éa", "naïve", *(f"w{k}" for k in range(300))]
    weights = [400, 60, 40, 5, *(300 / (k + 3) for k in range(300))]
    texts = [r.choice([" ", "-", "\n"]).join(r.choices(vocabulary, weights, k=r.choice([1, 3, 40, 41, 42, 400]))) for _ in range(n)]
    return [(k, t.upper() if k % 7 == 0 else t) for k, t in enumerate(texts)]


def test_ranking_equals_scoring_every_document(spark):
    docs = made_up_docs(700)
    docs += [(1000 + k, docs[5][1]) for k in range(30)] + [(2000, None), (2001, ""), (2002, "-- ?"), (2003, "w7 " * 60_000)]
    items = [(k, t) for k, t in made_up_docs(25, seed=2)] + [(90, docs[5][1]), (91, None), (92, "..."), (93, "unheard of"), (94, "the the w7")]
    frame = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], DOCS + ", terms string, m int").repartition(5)
    found = search_documents(frame, spark.createDataFrame(items + items[:3], ITEMS)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == ranking(docs, items)


def test_search_with_nothing_to_find(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "same word"), (2, None)], ITEMS)
    assert {(r["item_id"], r["doc_id"]) for r in search_documents(odd_docs, items).collect()} == {(1, 3), (1, 4), (1, 5)}
    assert search_documents(no_docs, items).count() == 0
    assert search_documents(odd_docs, items.limit(0)).count() == 0
