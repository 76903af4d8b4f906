"""Rank documents by the words they share with queries.

A document's length enters its scores only through a small whole number, the
normaliser m.  Documents with equal m form a stratum.  In a stratum, the impact of
a term depends on nothing but how often the document has it, so it is computed once
for each such frequency.  The highest impacts of a stratum bound the score of any
document in it; strata are visited from the highest bound down, and one whose bound
is below the last place of the ranking so far is never opened.

1. One pass over the documents notes, for each, its number of terms and how often
   it has each term of the queries.
2. The notes are sorted by stratum.  A stratum may fill many tasks.
3. A small share of the documents is ranked first.  Its last place is a floor that
   every other task starts from, so a task hands on only what can still matter.

Queries are sent to the executors in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import saved
from larder.llm.terms import hashes_of, term_hashes
from larder.llm.textbytes import text_chunks

TOP = 20
BLOCK_TERMS = 1 << 20
FIRST_SHARE = 64
_NOTES = "doc_id long, n long, terms array<int>, times array<int>"
_FOUND = "query int, doc_id long, score long"


class Queries:
    """A block of queries over one dictionary of term hashes."""

    def __init__(self, ids: list[int | None], hashes: list[np.ndarray]) -> None:
        self.ids = ids
        self.dictionary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
        self.terms, self.times = [], []
        for found in hashes:
            terms, times = np.unique(np.searchsorted(self.dictionary, found), return_counts=True)
            self.terms.append(terms)
            self.times.append(times)


def query_blocks(items: DataFrame, limit: int = BLOCK_TERMS) -> Iterator[Queries]:
    """Read queries (item_id, text) in blocks of about ``limit`` terms."""
    ids, hashes, size = [], [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        found = hashes_of(row["text"])
        if size and size + len(found) > limit:
            yield Queries(ids, hashes)
            ids, hashes, size = [], [], 0
        if len(found):
            ids.append(row["item_id"])
            hashes.append(found)
            size += len(found)
    if ids:
        yield Queries(ids, hashes)


def _term_notes(docs: DataFrame, dictionary: np.ndarray) -> DataFrame:
    """Number of terms of each document and its frequencies of the queries' terms."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                hashes, first = term_hashes(data, offsets)
                place = np.searchsorted(dictionary, hashes)
                place[place == len(dictionary)] = 0
                known = np.flatnonzero(dictionary[place] == hashes)
                owner = np.searchsorted(first, known, "right") - 1
                pairs, times = np.unique(owner * len(dictionary) + place[known], return_counts=True)
                owner, terms = np.divmod(pairs, len(dictionary))
                ends = np.searchsorted(owner, np.arange(len(offsets))).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (terms, times)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], pa.array(np.diff(first)), *lists], ["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(note, _NOTES)


class Segment:
    """Documents of a few strata with their postings, ordered by term, stratum and
    frequency."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray) -> None:
        self.doc_ids = batch.column("doc_id").to_numpy()
        norms, stratum_of = np.unique(batch.column("m").to_numpy(), return_inverse=True)
        lists = batch.column("terms")
        docs = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
        terms = lists.flatten().to_numpy().astype(np.int64)
        times = batch.column("times").flatten().to_numpy().astype(np.int64)
        order = np.lexsort((times, stratum_of[docs], terms))
        terms, times, self.docs = terms[order], times[order], docs[order]
        self.strata = stratum_of[self.docs]
        self.count = len(norms)
        new_stratum = np.diff(terms * self.count + self.strata, prepend=-1) != 0
        # One impact for each frequency of a term in a stratum.
        runs = np.flatnonzero(new_stratum | (np.diff(times, prepend=-1) != 0))
        once = weights[terms[runs]] * (1_000_000_000 * times[runs] // (1000 * times[runs] + 12 * norms[self.strata[runs]]))
        self.impacts = np.repeat(once, np.diff(runs, append=len(terms)))
        # The last posting of a term in a stratum has its highest frequency.
        self.tops = np.flatnonzero(np.append(new_stratum[1:], len(terms) > 0)) if len(terms) else np.zeros(0, int)
        every = np.arange(len(weights) + 1)
        self.term_at = np.searchsorted(terms, every)
        self.top_at = np.searchsorted(terms[self.tops], every)

    def _gather(self, bounds: np.ndarray, terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = bounds[terms + 1] - bounds[terms]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(bounds[terms] - ends + sizes, sizes)
        return places, np.repeat(times, sizes)

    def search(self, terms: np.ndarray, times: np.ndarray, floor: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of documents that may be among the ``top`` best.

        Scores below ``floor`` are left out.  Sums stay far below 2**53, so they are
        exact in floating point.
        """
        places, repeats = self._gather(self.top_at, terms, times)
        heads = self.tops[places]
        bounds = np.bincount(self.strata[heads], self.impacts[heads] * repeats, self.count)
        places, repeats = self._gather(self.term_at, terms, times)
        order = np.argsort(-bounds, kind="stable")
        sizes = np.bincount(self.strata[places], minlength=self.count)[order]
        found, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        begin, floor = 0, max(floor, 1)
        while begin < self.count and bounds[order[begin]] >= floor:
            # Open strata until they have postings enough to move the floor, then all the rest that reach it.
            end = self.count if begin else min(self.count, int(np.searchsorted(np.cumsum(sizes), 50 * top)) + 1)
            opened = np.zeros(self.count, bool)
            opened[order[begin:end]] = True
            opened &= bounds >= floor
            inside = opened[self.strata[places]]
            sums = np.bincount(self.docs[places[inside]], self.impacts[places[inside]] * repeats[inside], len(self.doc_ids))
            good = np.flatnonzero(sums >= floor)
            found.append(self.doc_ids[good])
            scores.append(sums[good])
            everything = np.concatenate(scores)
            if len(everything) >= top:
                floor = max(floor, int(np.partition(everything, -top)[-top]))
            begin = end
        return best(np.concatenate(found), np.concatenate(scores).astype(np.int64), top)


def best(doc_ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest scores; of equal ones, those of the smallest ids."""
    order = np.lexsort((doc_ids, -scores))[:top]
    return doc_ids[order], scores[order]


def _search(index: DataFrame, queries: Queries, weights: np.ndarray, floors: np.ndarray, top: int) -> DataFrame:
    """Each task's best documents for every query: query (its number), doc_id, score."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        held = [nothing] * len(queries.ids)
        lowest = floors.copy()
        for batch in batches:
            segment = Segment(batch, weights)
            for q, (terms, times) in enumerate(zip(queries.terms, queries.times)):
                ids, scores = segment.search(terms, times, lowest[q], top)
                if len(ids):
                    held[q] = best(np.concatenate((held[q][0], ids)), np.concatenate((held[q][1], scores)), top)
                    if len(held[q][0]) == top:
                        lowest[q] = max(lowest[q], held[q][1][-1])
        numbers = np.repeat(np.arange(len(held), dtype=np.int32), [len(ids) for ids, _ in held])
        yield pa.RecordBatch.from_arrays([pa.array(numbers), *[pa.array(np.concatenate([h[k] for h in held])) for k in (0, 1)]], ["query", "doc_id", "score"])

    return index.select("doc_id", "m", "terms", "times").mapInArrow(search, _FOUND)


def _ranked(found: DataFrame, top: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= top)


def _search_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    notes = saved(_term_notes(docs, queries.dictionary), "term-notes").filter("n > 0")
    total, length = notes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = dict(notes.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(queries.dictionary))], np.int64)
    norm = F.expr(f"75 + (25 * CAST(n AS DECIMAL(18)) * CAST({total} AS DECIMAL(18))) div {max(length, 1)}").cast("long")
    # The hash lets a large stratum spread over several tasks.
    index = notes.filter(F.size("terms") > 0).withColumn("m", norm)
    index = saved(index.repartitionByRange("m", F.xxhash64("doc_id")).sortWithinPartitions("m"), "strata")
    floors = np.zeros(len(queries.ids), np.int64)
    first = index.filter(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0)
    for row in _ranked(_search(first, queries, weights, floors, top), top).filter(F.col("rank") == top).collect():
        floors[row["query"]] = row["score"]
    ranked = _ranked(_search(index, queries, weights, floors, top), top)
    ids = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), "query int, item_id long")
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """Find the ``top`` documents (doc_id, text) for each query (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by doc_id, and
    a document without any score above 0 isn't listed.  A term that few documents have
    weighs more, each further occurrence adds less, and long documents need more
    occurrences for the same score.

    Null texts and texts without terms neither find anything nor are found.  Repeated
    queries count once; different texts under one item_id are ranked apart.  A
    document row that repeats another one is a document of its own.
    """
    results = [_search_block(docs, block, top) for block in query_blocks(items)]
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, results)
