"""Write a corpus as files of token ids, and read them back.

Documents are encoded in ascending order of their id.  The files are Parquet
tables of records; a record holds whole documents, their lengths, and their ids
in the code of ``token_coder``.  Spark's file writer commits them, so a lost
executor leaves no half-written file, and any storage that Spark writes to will
do.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.textbytes import LOWER, RollingHash, text_chunks, word_bounds
from larder.llm.token_coder import decode_ids, encode_ids

RECORD_IDS = 1 << 22
CACHED_PIECES = 4_000_000
_RECORDS = "part int, part_start long, doc_ids array<long>, lengths array<int>, ids binary"


class WordEncoder:
    """Encodes texts by looking up their pieces, each tokenized once.

    Pieces are words or, where the tokenizer always cuts, parts of words.  This is valid
    for tokenizers that drop white space and never join what it separates;
    ``splits_at_spaces`` tells.  The table of known pieces has a bounded size.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        from tokenizers import Tokenizer

        # Spark already keeps all cores busy; the tokenizer's own threads would only wait.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end_id = end_id
        settings = self.tokenizer.to_str()
        self.by_word = splits_at_spaces(settings)
        self.cut_words = self.by_word and splits_classes(settings)
        self.lowers = any(n["type"] == "Lowercase" for n in (json.loads(settings)["normalizer"] or {}).get("normalizers", []))
        specials = [t for t in json.loads(settings)["added_tokens"] if self.cut_words and t["special"]]
        self.separator, self.separator_id = (specials[0]["content"], specials[0]["id"]) if specials else ("", -1)
        self._forget()

    def _forget(self) -> None:
        self.known, self.fresh = (_Sorted(np.zeros(0, np.uint64), np.zeros(0, np.int64)) for _ in range(2))
        self.starts, self.sizes, self.ids = (_Growing(t) for t in (np.int32, np.int32, np.uint32))

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return sizes, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))

    def _tokenize_pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces, with a special token between them: one long text takes less
        time than many short ones."""
        joined = self.separator.join(texts)
        if not self.separator or joined.count("<|") != len(texts) - 1:
            return self._tokenize(texts)
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        between = ids == self.separator_id
        ends = np.concatenate((np.flatnonzero(between), [len(ids)]))
        return np.diff(ends, prepend=-1) - 1, ids[~between]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a chunk, with end ids, and the length of each text."""
        if not self.by_word:
            sizes, ids = self._tokenize([data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:])])
            return np.insert(ids, np.cumsum(sizes), self.end_id), sizes + 1
        if self.lowers and not ((data[:-1] == ord("<")) & (data[1:] == ord("|"))).any():
            data = LOWER[data]
        starts, ends, first = word_bounds(data, offsets)
        if self.cut_words:
            starts, ends = piece_bounds(data, starts, ends)
            first = np.searchsorted(starts, offsets)
        pieces, example, inverse = np.unique(RollingHash(data).of(starts, ends), return_index=True, return_inverse=True)
        if len(self.starts.values) + len(pieces) > CACHED_PIECES:
            self._forget()
        places = self.known.find(pieces)
        missing = np.flatnonzero(places < 0)
        places[missing] = self.fresh.find(pieces[missing])
        missing = missing[places[missing] < 0]
        if len(missing):
            places[missing] = self._learn(pieces[missing], [data[starts[k] : ends[k]].tobytes().decode() for k in example[missing]])
        entry = places[inverse]
        sizes = self.sizes.values[entry].astype(np.int64)
        before = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids.values[np.repeat(self.starts.values[entry] - before[:-1], sizes) + np.arange(before[-1])]
        stops = before[first[1:]]
        return np.insert(ids, stops, self.end_id), np.diff(np.concatenate(([0], stops))) + 1

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> np.ndarray:
        """Tokenize new pieces; returns their places in the table.

        They go to a small sorted table first, which is merged into the large one when it
        has grown, so the large one is seldom sorted.
        """
        sizes, ids = self._tokenize_pieces(texts)
        places = np.arange(len(hashes)) + len(self.starts.values)
        self.starts.extend(np.cumsum(sizes) - sizes + len(self.ids.values))
        self.sizes.extend(sizes)
        self.ids.extend(ids)
        self.fresh = self.fresh.with_more(hashes, places)
        if 4 * len(self.fresh.hashes) > len(self.known.hashes):
            self.known = self.known.with_more(self.fresh.hashes, self.fresh.places)
            self.fresh = _Sorted(hashes[:0], places[:0])
        return places


@dataclass
class _Sorted:
    """Places of known pieces in order of their hashes."""

    hashes: np.ndarray
    places: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the given hashes, -1 for those that aren't known."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.places[at], -1)

    def with_more(self, hashes: np.ndarray, places: np.ndarray) -> _Sorted:
        at = np.searchsorted(self.hashes, hashes)
        return _Sorted(np.insert(self.hashes, at, hashes), np.insert(self.places, at, places))


class _Growing:
    """An array that grows at its end without being copied each time."""

    def __init__(self, kind: type) -> None:
        self._room = np.zeros(1024, kind)
        self.values = self._room[:0]

    def extend(self, more: np.ndarray) -> None:
        used = len(self.values)
        if used + len(more) > len(self._room):
            self._room = np.concatenate((self.values, np.zeros(used + 2 * len(more), self._room.dtype)))
        self._room[used : used + len(more)] = more
        self.values = self._room[: used + len(more)]


_LETTER, _DIGIT, _MARK, _OTHER = 1, 2, 3, 4
_CLASSES = np.array([_OTHER if b >= 0x80 or chr(b) == "'" else _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _MARK for b in range(256)], np.uint8)


def piece_bounds(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut words between runs of letters, single digits and runs of other characters.

    A word stays whole if it has an apostrophe, which may open an ending such as 's, or
    ``<|``, which may open a special token, or a character whose class isn't plain from its
    bytes.  Plain are ASCII and the accented letters from U+00C0 to U+00FF.
    """
    classes = _CLASSES[data]
    accents = np.flatnonzero(data[:-1] == 0xC3)
    accents = accents[(data[accents + 1] != 0x97) & (data[accents + 1] != 0xB7)]
    classes[accents] = classes[accents + 1] = _LETTER
    classes[:-1][(data[:-1] == ord("<")) & (data[1:] == ord("|"))] = _OTHER
    cuts = np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _DIGIT)) + 1
    word = np.searchsorted(starts, cuts, "right") - 1
    inside = (word >= 0) & (cuts > starts[word]) & (cuts < ends[word]) if len(starts) else np.zeros(len(cuts), bool)
    others = np.concatenate(([0], np.cumsum(classes == _OTHER)))
    whole = others[ends] > others[starts]
    cuts = cuts[inside]
    cuts = cuts[~whole[word[inside]]]
    return np.sort(np.concatenate((starts, cuts)), kind="stable"), np.sort(np.concatenate((ends, cuts)), kind="stable")


def splits_classes(tokenizer: str) -> bool:
    """Whether letters, digits and other characters are always tokenized apart, but for
    special tokens that begin with ``<|``."""
    parts = json.loads(tokenizer)
    before = parts["pre_tokenizer"]["pretokenizers"]
    return all(t["content"].startswith("<|") for t in parts["added_tokens"]) and before[0]["pattern"].get("Regex", "").endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def splits_at_spaces(tokenizer: str) -> bool:
    """Whether words can be tokenized one by one, judged by the tokenizer's JSON."""
    parts = json.loads(tokenizer)
    before = (parts.get("pre_tokenizer") or {}).get("pretokenizers") or []
    cuts = [p for p in before if p["type"] == "Split" and p["behavior"] == "Removed" and p["invert"]]
    pattern = cuts[0]["pattern"].get("Regex", "") if cuts and before[0] is cuts[0] else ""
    return "[^\\s" in pattern and " " not in pattern and "\\s+" not in pattern


_encoders: dict[tuple[str, int], WordEncoder] = {}


def _encoder(tokenizer_file: str, end_id: int) -> WordEncoder:
    """The encoder of this Python worker, kept for its later tasks."""
    key = (tokenizer_file, end_id)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_file, end_id)
    return _encoders[key]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode documents (doc_id, text) in order of doc_id and write them to ``path``.

    Each document ends with ``end_id``; a null or empty text is just that.
    Documents with the same id stay, in any order.  The vocabulary must have at
    most 65,536 ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, begun = _encoder(tokenizer_file, end_id), TaskContext.get().partitionId(), 0
        held: list[tuple[list[int], np.ndarray, np.ndarray]] = []

        def record() -> pa.RecordBatch:
            nonlocal begun
            ids = np.concatenate([h[2] for h in held])
            columns = [[part], [begun], [[d for h in held for d in h[0]]], [np.concatenate([h[1] for h in held])], [encode_ids(ids)]]
            begun += len(ids)
            held.clear()
            types = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["part", "part_start", "doc_ids", "lengths", "ids"])

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for rows, data, offsets in text_chunks(batch):
                ids, lengths = encoder.encode(data, offsets)
                held.append((doc_ids[rows], lengths.astype(np.int32), ids))
                if sum(len(h[2]) for h in held) >= RECORD_IDS:
                    yield record()
        if held:
            yield record()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _RECORDS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files: doc_id, start, n_tokens and ids_crc32 of each document.

    ``start`` counts the ids of all documents before it.  The checksum covers the
    ids as little-endian unsigned 32-bit integers.  A damaged block fails the job.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                record = batch.slice(row, 1)
                lengths = record.column("lengths").flatten().to_numpy().astype(np.int64)
                ids = decode_ids(record.column("ids")[0].as_py()).astype("<u4")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [crc32(ids[a:b]) for a, b in zip(starts, ends)]
                base = record.column("part_start")[0].as_py()
                part = np.full(len(ends), record.column("part")[0].as_py(), np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(part), record.column("doc_ids").flatten(), pa.array(starts + base), pa.array(lengths), pa.array(sums, pa.int64())], ["part", "doc_id", "place", "n_tokens", "ids_crc32"])

    records = spark.read.schema(_RECORDS).parquet(path)
    parts = records.select("part", F.expr("part_start + aggregate(lengths, 0L, (n, x) -> n + x)").alias("end")).groupBy("part").agg(F.max("end").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    documents = records.mapInArrow(decode, "part int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return documents.join(parts.select("part", before.alias("before")), "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
