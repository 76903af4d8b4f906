"""Remove every string of a given length that also starts somewhere else.

The suffixes of all texts are sorted by radix, most significant digit first, and
only through ``length`` bytes: what is equal then is exactly what repeats.
Groups of one drop out after every digit.  Neighbouring suffixes travel together:

1. The first digit of a suffix is the least hash among the shorter substrings of
   its first ``length`` bytes.  Equal strings share it, and some 50 neighbours in
   a text have the same, so they are one row (a run).
2. The second digit is the run's whole content.  Runs with equal content repeat
   entirely and are settled, however many there are.
3. What is left are edges of repeated passages.  One run of each content gets a
   third digit, a longer substring on one side of the first, and its suffixes
   are compared in full.

Only the third step needs texts again, and only of one run of each content.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.storage import saved
from larder.llm.textbytes import RollingHash, text_chunks

ANCHOR_SPAN = 128
_RUNS = "doc long, start int, n short, lead short, anchor long, body long"
_HALVES = "digit long, doc long, start int, n short, open boolean, content binary"
_SPANS = "doc long, start int, length int"
_CODEC = "zstd"


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the suffixes of a chunk of texts into runs with the same first digit.

    Returns, per run, its text, first suffix, number of suffixes, distance from
    the first suffix to the digit's substring, first digit, and content hash.
    Suffixes shorter than ``length`` belong to no run.
    """
    size = length - ANCHOR_SPAN + 1
    hashes = RollingHash(data)
    grams = hashes.every(size)
    if len(grams) < ANCHOR_SPAN:
        return tuple(np.zeros(0, t) for t in (np.int64,) * 4 + (np.uint64,) * 2)
    bits = np.uint64(len(grams).bit_length())
    lowest = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while step < ANCHOR_SPAN:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    anchor = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    room = np.flatnonzero(np.diff(offsets) >= length)
    turns = np.zeros(len(anchor) + 1, np.int8)
    turns[offsets[room]] += 1
    turns[offsets[room + 1] - length + 1] -= 1
    usable = np.cumsum(turns[:-1], dtype=np.int8).astype(bool)
    changed = anchor[1:] != anchor[:-1]
    opens, closes = usable.copy(), usable.copy()
    opens[1:] &= changed | ~usable[:-1]
    closes[:-1] &= changed | ~usable[1:]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    doc = np.searchsorted(offsets, starts, "right") - 1
    return doc, starts, ends - starts, anchor[starts] - starts, grams[anchor[starts]], hashes.of(starts, ends - 1 + length)


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc").to_numpy()
            for part, data, offsets in text_chunks(batch):
                doc, start, n, lead, anchor, body = anchored_runs(data, offsets, length)
                columns = [keys[part][doc], (start - offsets[doc]).astype(np.int32), n.astype(np.int16), lead.astype(np.int16), anchor.view(np.int64), body.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "start", "n", "lead", "anchor", "body"])

    return docs.mapInArrow(cut, _RUNS)


def _packed(docs: DataFrame) -> DataFrame:
    """Compress texts before they are shuffled."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column("text"))
            rows = [(len(b := t.encode()), pa.compress(b, _CODEC, asbytes=True)) for t in texts]
            sizes, packed = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "doc", "n_bytes", "packed"])

    return docs.mapInArrow(pack, "doc_id long, doc long, n_bytes long, packed binary")


def _unpack(packed: bytes, size: int) -> bytes:
    return pa.decompress(packed, size, _CODEC, asbytes=True) if size else b""


def _halves(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Give the suffixes of unsettled runs their third digit and their bytes.

    A suffix that starts well before the first digit's substring shares the bytes
    left of it with its equals, any other one those on the right.
    """
    size, half = length - ANCHOR_SPAN + 1, ANCHOR_SPAN // 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = _unpack(row["packed"], row["n_bytes"])
                for run in row["runs"]:
                    first, anchor = run["start"], run["start"] + run["lead"]
                    last = first + run["n"]
                    middle = min(max(anchor - half + 1, first), last)
                    for low, high, digit in ((first, middle, (anchor - half, anchor + size)), (middle, last, (anchor, anchor + size + half))):
                        if low < high:
                            rows.append((text[digit[0] : digit[1]], row["doc"], low, high - low, run["open"], text[low : high - 1 + length]))
            columns = list(zip(*rows)) or [[]] * 6
            joined = np.frombuffer(b"".join(columns[0]), np.uint8)
            ends = np.cumsum([0, *map(len, columns[0])], dtype=np.int64)
            digits = RollingHash(joined).of(ends[:-1], ends[1:]).view(np.int64)
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int16(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([digits, *columns[1:]], types)], ["digit", "doc", "start", "n", "open", "content"])

    wanted = runs.groupBy("doc").agg(F.collect_list(F.struct("start", "n", "lead", "open")).alias("runs"))
    return _packed(docs).join(wanted, "doc").select("doc", "n_bytes", "packed", "runs").mapInArrow(cut, _HALVES)


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _compare_suffixes(halves: DataFrame, length: int) -> DataFrame:
    """Spans of open runs whose suffixes equal another one in their group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "digit"):
            data = np.frombuffer(b"".join(table.column("content").to_pylist()), np.uint8)
            n = table.column("n").to_numpy().astype(np.int64)
            begins = np.cumsum(n + length - 1) - (n + length - 1)
            of_run = np.repeat(np.arange(len(n)), n)
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = begins[of_run] + nth
            _, inverse, times = np.unique(RollingHash(data).of(at, at + length), return_inverse=True, return_counts=True)
            hit = (times[inverse] > 1) & table.column("open").to_numpy()[of_run]
            before = np.concatenate(([False], hit[:-1])) & (nth > 0)
            after = np.concatenate((hit[1:], [False])) & np.concatenate((nth[1:] > 0, [False]))
            first, last = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)
            start = table.column("start").to_numpy()[of_run[first]] + nth[first]
            columns = [table.column("doc").to_numpy()[of_run[first]], start.astype(np.int32), (last - first + length).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "start", "length"])

    return halves.repartition("digit").sortWithinPartitions("digit").mapInArrow(compare, _SPANS)


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Spans (doc, start, length in bytes) covered by strings that repeat.

    ``docs`` has doc_id, text and doc, a key of both.  Spans may overlap.
    """
    same_anchor, same_body = Window.partitionBy("anchor"), Window.partitionBy("anchor", "body")
    runs = _runs(docs.select("doc", "text"), length).repartition("anchor")
    judged = runs.withColumns(
        {
            "copies": F.count("*").over(same_body),
            "first": F.min(F.struct("doc", "start")).over(same_body) == F.struct("doc", "start"),
            "varied": F.min("body").over(same_anchor) != F.max("body").over(same_anchor),
        }
    )
    kept = saved(judged.filter("copies > 1 OR varied").select("doc", "start", "n", "lead", "copies", (F.col("first") & F.col("varied")).alias("compare")), "repeated-runs")
    settled = kept.filter("copies > 1").select("doc", "start", (F.col("n") + length - 1).cast("int").alias("length"))
    unsettled = kept.filter("compare").select("doc", "start", "n", "lead", (F.col("copies") == 1).alias("open")).distinct()
    return settled.unionByName(_compare_suffixes(_halves(docs, unsettled, length), length))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut every repeated string of ``length`` bytes out of all texts.

    ``docs`` has doc_id and text.  Returns doc_id, n_bytes, n_removed, n_spans,
    kept (the remaining bytes) and kept_sha256.  A string counts as repeated if
    it starts at any other place, in the same text or another one; all its
    places are cut, judged on the input.  Null texts are empty; texts shorter
    than ``length`` stay whole.  ``length`` must be at least twice the span of an
    anchor less one half (192).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, parts, end, removed, spans = _unpack(row["packed"], row["n_bytes"]), [], 0, 0, 0
                reach = -1
                for span in sorted((s["start"], s["start"] + s["length"]) for s in row["spans"] or ()):
                    if span[0] > reach:
                        parts.append(text[end : span[0]])
                        spans += 1
                        removed -= span[0]
                        removed += span[1]
                    elif span[1] > reach:
                        removed += span[1] - reach
                    reach = end = max(reach, span[1])
                kept = b"".join([*parts, text[end:]])
                rows.append((row["doc_id"], row["n_bytes"], removed, spans, kept, sha256(kept).hexdigest()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    spans = repeated_spans(keyed, length).groupBy("doc").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    joined = _packed(keyed).join(spans, "doc", "left").drop("doc")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
