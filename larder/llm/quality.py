"""Keep documents that read like trusted text.

Words and pairs of neighbouring words are hashed into buckets.  Two multinomials over
the buckets, one of trusted documents and one of the whole corpus, give each n-gram a
log-likelihood ratio.  A document's score is the mean over its n-grams, so long and
short texts compare; every document at or above one fixed threshold is kept.

A few insults hardly move the mean of a long text.  Whole words that labelled
documents hold almost only if they are toxic are therefore learned apart, and a
text with any of them scores below the threshold.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import saved
from larder.llm.words import count_characters, split_words

BUCKETS = 1 << 20
PRIOR = 2.0
REPEAT_WINDOW = 8
THRESHOLD = -0.2
TRUSTED_LIMIT = 20_000
TOXIC_SHARE = 0.8
TOXIC_EVIDENCE = 16.0


def ngram_buckets(text: str) -> Column:
    """Buckets of the words of a text and of pairs of neighbouring words.

    Letters are lower-cased, and punctuation next to a word is a word of its own.  The
    last word is paired with the end of the text, so there are two n-grams for each.
    """
    apart = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"([^\p{L}\p{M}\p{N}\s]+)", " $1 ")
    hashes = F.transform(F.array_remove(F.split(apart, r"\s+"), ""), lambda w: F.xxhash64(w))
    return F.transform(F.array(hashes), lambda h: F.concat(F.transform(h, _bucket), F.zip_with(h, _after(h, 1), lambda a, b: _bucket(F.xxhash64(a, b)))))[0]


def _after(values: Column, steps: int) -> Column:
    """An array without its first elements."""
    return F.slice(values, steps + 1, F.size(values))


def _bucket(h: Column) -> Column:
    return F.pmod(h, F.lit(BUCKETS)).cast("int")


def fit_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Log-likelihood ratios of trusted text against the corpus, as one row.

    ``trusted`` lists doc_id of trusted documents; the first ``TRUSTED_LIMIT``
    in a hashed order are used.  The corpus counts cover every document.  Each ratio
    compares a bucket's trusted count with the one expected from its share of the
    corpus, both raised by ``PRIOR`` so that rare n-grams weigh little.  Returns
    ratios, an array of ``BUCKETS`` values.
    """
    chosen = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_LIMIT)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("trusted", F.lit(1))), "doc_id", "left")
    grams = marked.select("trusted", F.explode(ngram_buckets("text")).alias("bucket"))
    counts = saved(grams.groupBy("bucket").agg(F.count("*").alias("seen"), F.count("trusted").alias("good")), "ngram-counts")
    share = counts.agg(F.coalesce(F.sum("good") / F.sum("seen"), F.lit(0.0)).alias("share"))
    ratio = F.log((F.col("good") + PRIOR) / (F.col("seen") * F.col("share") + PRIOR))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    ratios = every.join(counts, "bucket", "left").crossJoin(F.broadcast(share)).select(F.struct("bucket", F.coalesce(ratio, F.lit(0.0)).alias("ratio")).alias("entry"))
    return saved(ratios.agg(F.array_sort(F.collect_list("entry"))["ratio"].alias("ratios")), "ngram-ratios")


def mean_ratio(text: str, ratios: str) -> Column:
    """Mean ratio of the n-grams of a text; 0 if it has none."""
    def mean(buckets: Column, table: Column) -> Column:
        return F.aggregate(buckets, F.lit(0.0), lambda total, b: total + table[b]) / F.greatest(F.size(buckets), F.lit(1))

    together = F.array(F.struct(ngram_buckets(text).alias("buckets"), F.col(ratios).alias("table")))
    return F.transform(together, lambda x: mean(x["buckets"], x["table"]))[0]


def plain_words(text: str) -> Column:
    """Words of a text in lower case, without any punctuation."""
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")


def toxic_words(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Words that mark a labelled document as toxic.

    ``labels`` has doc_id and toxic (0 or 1); the first ``TRUSTED_LIMIT`` documents
    of either kind in a hashed order are used.  At least ``TOXIC_SHARE`` of the
    documents with such a word are toxic, and the log-likelihood ratio of that share
    against the share of all documents is ``TOXIC_EVIDENCE`` or more, so that rare
    words don't pass by chance.
    """
    kinds = [labels.filter(F.col("toxic") == k).select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_LIMIT) for k in (0, 1)]
    marked = docs.select("doc_id", "text").join(F.broadcast(kinds[0].unionByName(kinds[1])), "doc_id")
    words = marked.select("toxic", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), plain_words("text")))).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("all"), F.sum("toxic").alias("toxic"))
    found = {r["word"]: (r["toxic"], r["all"]) for r in counts.filter((F.col("word") == "") | (F.col("toxic") >= TOXIC_SHARE * F.col("all")) & (F.col("toxic") > 2)).collect()}
    toxic, every = found.pop("", (0, 0))
    if not 0 < toxic < every:
        return []
    usual = toxic / every

    def evidence(bad: int, n: int) -> float:
        good = n - bad
        return bad * math.log(bad / n / usual) + (good * math.log(good / n / (1 - usual)) if good else 0.0)

    return sorted(word for word, (bad, n) in found.items() if bad / n > usual and evidence(bad, n) >= TOXIC_EVIDENCE)


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words inside windows that occur twice or more in the text.

    ``window`` must be a power of two.
    """
    def add_window(seen: Column, i: Column) -> Column:
        """Count the words of the window at i that no earlier window covers."""
        fresh = F.least(F.lit(window), i + window - seen["end"])
        return F.struct((seen["n"] + fresh).alias("n"), (i + window).alias("end"))

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.transform(F.array(ordered), _covered_by_repeats)[0]

    def _covered_by_repeats(ordered: Column) -> Column:
        pairs = F.zip_with(ordered, _after(ordered, 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
        places = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
        nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, nothing, add_window, lambda seen: seen["n"])

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    span = 1
    while span < window:
        hashes = _joined(hashes, span)
        span *= 2
    windows = F.slice(hashes, 1, F.greatest(F.size(words) - window + 1, F.lit(0)))
    return F.transform(F.array(windows), lambda ws: F.when(F.size(F.array_distinct(ws)) == F.size(ws), 0).otherwise(covered(ws)))[0].cast("long")


def _joined(hashes: Column, span: int) -> Column:
    """Hashes of stretches of twice ``span`` words from those of ``span`` words."""
    return F.transform(F.array(hashes), lambda h: F.zip_with(h, _after(h, span), lambda a, b: F.xxhash64(a, b)))[0]


def repeated_lines(text: str) -> Column:
    """Number of lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.transform(F.array(lines), lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))[0].cast("long")


def score_documents(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, labels: DataFrame | None = None) -> DataFrame:
    """Add counts, the base verdict, a score and ``kept`` to documents.

    ``docs`` has doc_id and text.  Adds n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed (under 20 words, or over 30% of
    them in repeated windows), score and kept.  A document without words fails
    the base rule.  Without any trusted document all scores are 0 or less.  With
    ``labels`` (doc_id, toxic), a document with a word typical of toxic ones scores at
    least 1 below the threshold.  Columns named like an added one are replaced; those
    named _words, _toxic, _ratios or _mean are dropped.
    """
    toxic = toxic_words(docs, labels) if labels is not None else []
    docs = docs.drop("_words", "_toxic", "_ratios", "_mean")
    # Each task holds a scalar subquery's ratios once; a join would copy them into every row.
    # Only _mean reads them, in the next step, so that Spark merges the two and stores no copy.
    rated = docs.withColumn("_ratios", fit_ratios(docs, trusted).scalar()).withColumn("_mean", mean_ratio("text", "_ratios")).drop("_ratios")
    words = F.col("_words")
    counted = rated.withColumn("_words", split_words("text")).withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
            "n_symbols": count_characters("text", "#*$%&|<>"),
            "n_dup_lines": repeated_lines("text"),
            "n_repeat_words": repeated_words(words),
            "_toxic": F.arrays_overlap(plain_words("text"), F.from_json(F.lit(json.dumps(toxic)), "array<string>")) if toxic else F.lit(False),
        }
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    score = F.when(F.col("_toxic"), F.least("_mean", F.lit(threshold - 1.0))).otherwise(F.col("_mean"))
    judged = counted.withColumns({"base_failed": failed, "score": score})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)).drop("_words", "_toxic", "_mean")
