"""Find passages of a benchmark in documents, with a few edits allowed.

A passage with at most ``e`` edits shares at least ``n + 1 - q (e + 1)``
substrings of q bytes with its item of n bytes, all near one diagonal of the
alignment.  Shared substrings are counted in overlapping bands of diagonals;
only bands that reach the bound are aligned, inside the band.

The benchmark is the query set: it is sent to the executors in blocks of bounded
size, and each block is held against every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.textbytes import LOWER, SPACES, RollingHash, text_chunks

Q = 8
EDIT_SHARE = 0.1
BLOCK_BYTES = 4 << 20
_FILTER_BITS = 22
RESULT = "doc_id long, item_id long, start long, length long, edits int"


def normalised(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case ASCII letters and make each run of white space one blank.

    Also returns where each byte that is left stood.
    """
    space = SPACES[data]
    keep = ~space
    keep[1:] |= ~space[:-1]
    keep[:1] = True
    kept = np.flatnonzero(keep)
    text = LOWER[data[kept]]
    text[space[kept]] = 0x20
    return text, kept


@dataclass
class Items:
    """A block of benchmark items, indexed by their substrings of q bytes."""

    ids: list[int]
    texts: list[np.ndarray]

    def __post_init__(self) -> None:
        grams = [RollingHash(t).every(Q) for t in self.texts]
        owners = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        places = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, int)])
        hashes = np.concatenate(grams or [np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.owners, self.places = owners[order], places[order]
        self.grams, self.first, self.times = np.unique(hashes[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.grams >> np.uint64(64 - _FILTER_BITS)] = True
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.budgets = (self.sizes * EDIT_SHARE).astype(np.int64)
        self.bounds = np.maximum(1, self.sizes + 1 - Q * (self.budgets + 1))

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions in a text, items and positions in them of shared substrings."""
        at = np.flatnonzero(self.seen[grams >> np.uint64(64 - _FILTER_BITS)])
        found = np.searchsorted(self.grams, grams[at])
        found[found == len(self.grams)] = 0
        same = self.grams[found] == grams[at]
        at, found = at[same], found[same]
        times = self.times[found]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        entry = np.repeat(self.first[found], times) + nth
        return np.repeat(at, times), self.owners[entry], self.places[entry]


def band_alignment(item: np.ndarray, text: np.ndarray, first: int, width: int, budget: int) -> tuple[int, int, int] | None:
    """Best match of a whole item inside a band of diagonals of a text.

    The band starts at diagonal ``first`` (text position minus item position)
    and has ``width`` diagonals.  Returns (start, end, edits), or None above
    the budget.  The start is that of the band's diagonal where the match ends,
    so it may be off by the number of edits.
    """
    steps = np.arange(width)
    cost = np.zeros(width, np.int64)
    padded = np.concatenate((np.zeros(max(0, -first), np.uint8), text[max(0, first) : first + width + len(item)], np.zeros(width + len(item), np.uint8)))
    for i, byte in enumerate(item):
        aligned = cost + (padded[i : i + width] != byte)
        aligned[:-1] = np.minimum(aligned[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(aligned - steps) + steps
        if cost.min() > budget:
            return None
    best = int(cost.argmin())
    start = max(0, first + best)
    return start, min(len(text), first + best + len(item)), int(cost[best])


def _matches(items: Items, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    text, kept = normalised(data)
    starts = np.searchsorted(kept, offsets)
    at, owner, place = items.hits(RollingHash(text).every(Q))
    if not len(at):
        return
    doc = np.searchsorted(starts, at, "right") - 1
    diagonal = at - place + items.sizes[owner]
    band = diagonal // (items.budgets[owner] + 1)
    bands = int(band.max()) + 2
    keys, counts = np.unique((doc * len(items.ids) + owner) * bands + band, return_counts=True)
    following = np.searchsorted(keys, keys + 1)
    following[following == len(keys)] = 0
    both = counts + np.where(keys[following] == keys + 1, counts[following], 0)
    single = keys - 1
    before = np.searchsorted(keys, single)
    covered = (before < len(keys)) & (keys[np.minimum(before, len(keys) - 1)] == single)
    pair = keys // bands
    chosen = np.flatnonzero((both >= items.bounds[pair % len(items.ids)]) | (covered & (counts >= items.bounds[pair % len(items.ids)])))
    last = None
    for k in chosen:
        d, i = divmod(int(pair[k]), len(items.ids))
        budget, size = int(items.budgets[i]), int(items.sizes[i])
        low = int(keys[k] % bands) * (budget + 1) - size - int(starts[d]) - budget
        own = text[starts[d] : starts[d + 1]]
        if last and last[:2] == (d, i) and low < last[2]:
            continue
        found = band_alignment(items.texts[i], own, low, 4 * budget + 2, budget)
        if found:
            last = (d, i, found[0] + 1)
            where = kept[starts[d] : starts[d + 1]] - offsets[d]
            start = int(where[min(found[0], len(where) - 1)])
            yield d, items.ids[i], start, int(where[found[1] - 1]) + 1 - start, found[2]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """List where documents (doc_id, text) contain items (item_id, text).

    One row per passage: doc_id, item_id, start and length in UTF-8 bytes, and
    edits.  An item of n bytes may differ in ``EDIT_SHARE`` of them; letter case
    and the kind and amount of white space don't count.  Items and documents
    without text, and items too short for the bound (under ``Q`` bytes), match
    nothing.  Equal items are all reported.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], RESULT)
    columns = docs.select("doc_id", "text")
    for items in _blocks(benchmark):
        sent = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[part.start + d], *rest) for part, data, offsets in text_chunks(batch) for d, *rest in _matches(sent.value, data, offsets)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()))], ["doc_id", "item_id", "start", "length", "edits"])

        found = found.unionByName(columns.mapInArrow(search, RESULT))
    return found


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items, in blocks of at most ``BLOCK_BYTES`` of text."""
    ids, texts, size = [], [], 0
    usable = benchmark.filter(F.col("item_id").isNotNull() & (F.length(F.trim("text")) > 0)).select("item_id", "text")
    for row in usable.toLocalIterator():
        text = normalised(np.frombuffer(row["text"].strip().encode(), np.uint8))[0]
        if len(text) < Q:
            continue
        ids.append(row["item_id"])
        texts.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Items(ids, texts)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that contain no benchmark passage."""
    leaked = find_benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti")
