"""Find licence wording in documents.

Licence texts are templates: some of their wording is optional, and some, such as the
holder's name, is replaced.  Each template becomes an automaton over words.  It accepts
a passage only if all other wording is there, word for word.

An automaton starts only where the first two words of its template stand, which is
looked up for all words of a batch at once.  If several templates accept at one place,
only the longest passage counts, so a longer licence isn't taken for a shorter one
that it begins with.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.license_templates import TEMPLATES
from larder.llm.terms import hashes_of, term_hashes
from larder.llm.textbytes import text_chunks

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
ANY = -1
_MARKUP = re.compile(r"\[(?P<optional>[^]]*)\]|\{(?P<any>\d+)\}")
_COLUMNS = {
    "doc_id": pa.int64(), "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
}


class Template:
    """An automaton over hashed words.

    State k waits for word k of the wording; ``skips[k]`` lists states that can be
    reached from it without a word.
    """

    def __init__(self, label: str, wording: str) -> None:
        self.label = label
        self.words: list[int] = []
        self.skips: dict[int, int] = {}
        at = 0
        for mark in _MARKUP.finditer(wording):
            self._add(wording[at : mark.start()])
            begin = len(self.words)
            if mark["any"]:
                self.words += [ANY] * int(mark["any"])
                self.skips |= dict.fromkeys(range(begin, len(self.words)), len(self.words))
            else:
                self._add(mark["optional"])
                if len(self.words) > begin:
                    self.skips[begin] = len(self.words)
            at = mark.end()
        self._add(wording[at:])
        if len(self.words) < 2 or ANY in self.words[:2] or 0 in self.skips or 1 in self.skips:
            raise ValueError(f"the template of {label} must begin with two words that always stand there")

    def _add(self, text: str) -> None:
        self.words += hashes_of(text).tolist()

    def _reached(self, state: int) -> Iterator[int]:
        yield state
        while state in self.skips:
            state = self.skips[state]
            yield state

    def accepted(self, words: Sequence[int]) -> int:
        """Length of the longest passage accepted from the first word on; 0 if none is."""
        states, longest = {0}, 0
        for read, word in enumerate(words, 1):
            states = {s for k in states if k < len(self.words) and self.words[k] in (ANY, word) for s in self._reached(k + 1)}
            if len(self.words) in states:
                longest = read
            if not states:
                break
        return longest


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash of each word and the next one."""
    return hashes[:-1] * np.uint64(31) + hashes[1:]


class Scanner:
    def __init__(self, phrases: Mapping[str, str], templates: Sequence[tuple[str, str]]) -> None:
        self.phrases = [(hashes_of(phrase), label) for phrase, label in phrases.items()]
        self.by_start: dict[int, list[Template]] = {}
        for label, wording in templates:
            template = Template(label, wording)
            self.by_start.setdefault(int(_pairs(np.array(template.words[:2], np.uint64))[0]), []).append(template)
        self.starts = np.array(sorted(self.by_start), np.uint64)

    def phrase_places(self, hashes: np.ndarray, owner: np.ndarray) -> list[tuple[int, int, str]]:
        """(first word, number of words, label) wherever a phrase stands in one text."""
        found = []
        for words, label in self.phrases:
            room = max(0, len(hashes) - len(words) + 1)
            fits = owner[:room] == owner[len(words) - 1 : len(words) - 1 + room]
            for k, word in enumerate(words):
                fits &= hashes[k : k + room] == word
            found += [(int(p), len(words), label) for p in np.flatnonzero(fits)]
        return found

    def template_places(self, hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int, str]]:
        """The same for the longest passage that templates accept at a place."""
        found = []
        pairs = _pairs(hashes)
        place = np.minimum(np.searchsorted(self.starts, pairs), len(self.starts) - 1)
        for start in np.flatnonzero(self.starts[place] == pairs) if len(self.starts) else ():
            end = int(first[np.searchsorted(first, start, "right")])
            templates = self.by_start[int(pairs[start])]
            words = hashes[start : min(end, start + max(len(t.words) for t in templates))].tolist()
            length, label = max((t.accepted(words), t.label) for t in templates)
            if length:
                found.append((int(start), length, label))
        return found

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple]:
        """One tuple for each text of a chunk: all result columns but doc_id."""
        hashes, first = term_hashes(data, offsets)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        base, own = {}, {}
        for places, found in ((base, self.phrase_places(hashes, owner)), (own, self.template_places(hashes, first))):
            for start, length, label in found:
                places.setdefault(int(owner[start]), []).append((start - int(first[owner[start]]), length, label))
        rows = []
        for text, size in enumerate(np.diff(first).tolist()):
            phrases, passages = base.get(text, []), own.get(text, [])
            starts, labels = [p[0] for p in phrases], {p[2] for p in phrases}
            covered = {k for start, length, _ in phrases + passages for k in range(start, start + length)}
            every = labels | {p[2] for p in passages}
            rows.append((size, len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)), ",".join(sorted(every)), len(covered) / max(size, 1)))
        return rows


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Label documents (doc_id, text) by the licence wording in them.

    ``phrases`` maps plain phrases to labels; ``templates`` has pairs of a label and a
    marked-up wording.  Returns a row for each document: doc_id, n_words, n_base (places
    of phrases), first_word and last_word (where the first and the last of them begin,
    counted from 0; null without any), base_labels (of phrases), labels (of both, sorted
    and joined by commas) and score, the share of the document's words that are licence
    wording.

    Only A to Z are lower-cased.  Null and empty texts have no words, no labels and score
    0.  Texts are read whole, whatever their length; repeated rows stay.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, templates)
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                columns = zip(*scanner.scan(data, offsets))
                made = [pa.array(c, t) for c, t in zip(columns, list(_COLUMNS.values())[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], *made], list(_COLUMNS))

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
