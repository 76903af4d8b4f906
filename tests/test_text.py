from collections import Counter

from larder.operators import text

LINES = ["the cat  sat ", "", "The cat,", "tab\tinside word", "the", "the"]


def _lines(spark):
    return spark.createDataFrame(list(enumerate(LINES)), "line_id bigint, value string")


def test_tokenize_law(spark):
    rows = text.tokenize(_lines(spark)).collect()
    by_line = {}
    for r in rows:
        by_line.setdefault(r.line_id, []).append((r.position, r.token))
    for i, line in enumerate(LINES):
        tokens = [t for _, t in sorted(by_line[i])]
        assert len(tokens) == line.count(" ") + 1
        assert " ".join(tokens) == line
    assert sorted(by_line[1]) == [(0, "")]


def test_count_words_matches_python(spark):
    expect = Counter(t for line in LINES for t in line.split(" "))
    got = {r.word: r["count"] for r in text.count_words(_lines(spark)).collect()}
    assert got == dict(expect)
    assert sum(got.values()) == sum(line.count(" ") for line in LINES) + len(LINES)


def test_top_words_of_few_are_exact(spark):
    top = text.approx_top_words(_lines(spark), 2).collect()
    assert sorted((r.word, r.est_count) for r in top) == [("", 3), ("the", 3)]
    assert text.approx_top_words(_lines(spark).limit(0), 2).count() == 0


def test_top_words_stay_within_the_stated_error(spark):
    """Far more words than the sketch tracks."""
    lines = spark.range(60_000).selectExpr("concat('w', id, ' hot', id % 7, ' the x', id * 7 % 20011) AS value").repartition(6)
    counts, total = {r.word: r["count"] for r in text.count_words(lines).collect()}, 240_000
    top = {r.word: r.est_count for r in text.approx_top_words(lines, 8, tracked=2_000).collect()}
    assert set(top) == {"the", *(f"hot{k}" for k in range(7))}
    assert all(abs(n - counts[w]) <= 5 / 2_000 * total for w, n in top.items())


def test_lines_of_splits_text_and_skips_null(spark):
    df = spark.createDataFrame([("a b\nc",), (None,), ("",)], "t string")
    assert sorted(r.value for r in text.lines_of(df, "t").collect()) == ["", "a b", "c"]
