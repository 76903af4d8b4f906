"""Remove lines and sentences that an earlier document already has.

Each unit is normalised and hashed; digests are grouped over the whole corpus.
The occurrence that ranks first stays and all others are removed, with their
place in the original text kept.  A digest with very many occurrences is reduced
in every task before it is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from larder.llm.storage import saved

SENTENCE_WORDS = 8
_SENTENCE = re.compile(r"[^.!?]+[.!?]*\s*|[.!?]+\s*")
_UNITS = "doc_id long, start int, length int, digest binary"


def units_of(text: str) -> Iterator[tuple[int, int, bytes]]:
    """Start, length and digest of each line, and of long sentences in a line.

    Letter case, outer white space and the amount of inner white space don't
    count.  Lines without a word are no units.
    """
    start = 0
    for line in text.split("\n"):
        whole = line.lower().split()
        if whole:
            yield start, len(line), _digest(whole)
            sentences = list(_SENTENCE.finditer(line))
            if len(sentences) > 1:
                for part in sentences:
                    words = part[0].lower().split()
                    if len(words) >= SENTENCE_WORDS:
                        yield start + part.start(), part.end() - part.start(), _digest(words)
        start += len(line) + 1


def _digest(words: list[str]) -> bytes:
    return blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=12).digest()


def _read_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.slice(first, 500)
            rows = [(d, *u) for d, t in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()) if t for u in units_of(t)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, types)], ["doc_id", "start", "length", "digest"])


def repeated_units(docs: DataFrame) -> DataFrame:
    """List every repeated unit but its first occurrence.

    ``docs`` has doc_id and text; occurrences rank by doc_id, then place.
    Returns doc_id, start and length (in characters, of the original text) and
    first_doc_id, the document that keeps the unit.  Null and empty texts have
    no units.  Rows that repeat a doc_id and its text count as one document.
    """
    units = saved(docs.select("doc_id", "text").mapInArrow(_read_units, _UNITS), "corpus-units")
    place = F.struct("doc_id", "start")
    firsts = units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first <> last")
    repeats = units.join(firsts.select("digest", "first"), "digest").filter(place != F.col("first"))
    return repeats.select("doc_id", "start", "length", F.col("first.doc_id").alias("first_doc_id"))


def without_spans(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """A text without the given (start, length) spans, which may overlap.

    A line that goes whole takes its line break with it.
    """
    kept, done = [], 0
    for start, length in sorted(spans):
        end = start + length
        if text[end : end + 1] == "\n" and (start == 0 or text[start - 1] == "\n"):
            end += 1
        kept.append(text[done:start])
        done = max(done, end)
    return "".join(kept) + text[done:]


@F.pandas_udf(StringType())
def _cut(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.Series:
    return pd.Series([t if s is None else without_spans(t, zip(s.tolist(), n.tolist())) for t, s, n in zip(texts, starts, lengths)], dtype=object)


def remove_repeated_units(docs: DataFrame) -> DataFrame:
    """Documents without the units that an earlier place of the corpus already has.

    All columns stay; text loses its repeated units, and ``removed`` lists them as
    (start, length, first_doc_id) in order, with places in the original text.  It is
    null where nothing was removed, and replaces a column of that name.  doc_id must
    stand for one text; rows that repeat it with the same text are all cut alike.
    """
    unit = F.struct("start", "length", "first_doc_id")
    lists = repeated_units(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set(unit)).alias("removed"))
    cut = docs.drop("removed").join(lists, "doc_id", "left")
    return cut.withColumn("text", _cut("text", "removed.start", "removed.length")).select(*[F.col(f"`{c}`") for c in docs.columns if c != "removed"], "removed")
