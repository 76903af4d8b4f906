"""Property checks against plain-Python statements of the same rules."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larder.functions import code_is_numeric, code_is_padded, code_number
from larder.operators import text

LINE_ALPHABET = st.sampled_from(list("ab AB,.\t-é漢🍎") + [" ", " ", "the"])
LINES = st.lists(st.lists(LINE_ALPHABET, max_size=12).map("".join), min_size=1, max_size=40)
CODE_ALPHABET = st.sampled_from(list("0123456789 \tx-") + ["00", "3000000"])
CODES = st.lists(st.lists(CODE_ALPHABET, max_size=8).map("".join), min_size=1, max_size=40)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(lines=LINES)
def test_tokens_and_counts_follow_single_space_split(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    tokens = {}
    for r in text.tokenize(df).collect():
        tokens.setdefault(r.line_id, []).append((r.position, r.token))
    for i, line in enumerate(lines):
        assert [t for _, t in sorted(tokens[i])] == line.split(" ")
    counts = {r.word: r["count"] for r in text.count_words(df).collect()}
    assert counts == dict(Counter(t for line in lines for t in line.split(" ")))


def _python_number(code):
    m = re.fullmatch(r"\s*([0-9]{1,18})\s*", code)
    return int(m.group(1)) if m else None


@SETTINGS
@given(codes=CODES)
def test_code_rules_follow_python(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    rows = df.select("code", code_is_numeric("code").alias("n"), code_is_padded("code").alias("p"),
                     code_number("code").alias("v")).collect()
    for r in rows:
        assert r.v == _python_number(r.code)
        assert r.n == (r.v is not None)
        assert r.p == bool(re.search(r"^\s|\s$", r.code))
