"""Licence wording in texts that the tests make up."""

import pytest

from larder.llm.license_scan import Template, scan_licenses
from larder.llm.license_templates import TEMPLATES

DOCS = "doc_id long, text string"
COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels")


def scanned(spark, texts):
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()
    return [tuple(r[c] for c in COLUMNS) for r in rows], [r["score"] for r in rows]


def plain(label, holder="the authors or copyright holders"):
    """The first wording of a label with its optional parts and a holder's name."""
    text = next(wording for name, wording in TEMPLATES if name == label)
    return text.replace("[", "").replace("]", "").replace("{12}", holder).replace("{1}", "*")


def test_phrases_are_counted_wherever_they_stand(spark):
    texts = ["Released under the MIT-License.", "GNU General\nPublic License; mit license", "mit", None, "", "license mit", "ünder MIT LICENSE é"]
    rows, scores = scanned(spark, texts)
    assert rows == [
        (5, 1, 3, 3, "mit", "mit"),
        (6, 2, 1, 4, "gpl,mit", "gpl,mit"),
        (1, 0, None, None, "", ""),
        (0, 0, None, None, "", ""),
        (0, 0, None, None, "", ""),
        (2, 0, None, None, "", ""),
        (4, 1, 1, 1, "mit", "mit"),
    ]
    assert scores[0] == 2 / 5 and scores[2:6] == [0] * 4


def test_words_of_neighbouring_texts_are_no_phrase(spark):
    assert scanned(spark, ["the mit", "license cc", "by nc"])[0] == [(2, 0, None, None, "", ""), (2, 0, None, None, "", ""), (2, 0, None, None, "", "")]


def test_templates_allow_only_what_their_markup_allows(spark):
    texts = [
        "x " + plain("mit", "Jane Doe") + " y",
        plain("mit").replace("(including the next paragraph)", ""),
        plain("mit").replace("merge,", ""),
        plain("mit", "word " * 13),
        plain("bsd-3-clause"),
        plain("bsd-2-clause"),
        "Licensed under the Apache License, Version 2.0. and CC BY-NC 4.0; GNU General Public License, version 3",
    ]
    assert [r[-1] for r in scanned(spark, texts)[0]] == ["mit", "mit", "", "", "bsd-3-clause", "bsd-2-clause", "apache,apache-2.0,cc-by-nc,gpl,gpl-3.0"]


def test_templates_begin_with_fixed_words():
    for wording in ("one", "[one] two three", "{3} two three", "one [two] three"):
        with pytest.raises(ValueError):
            Template("x", wording)


def test_odd_documents_keep_their_rows(spark, odd_docs, no_docs):
    long = odd_docs.selectExpr("doc_id", "text || repeat(' mit license', 30000) AS text", "1 AS labels")
    assert {r["n_base"] for r in scan_licenses(long).collect()} == {0, 30000}
    assert scan_licenses(odd_docs).count() == odd_docs.count()
    assert scan_licenses(no_docs).count() == 0
