"""Operators on texts against brute force, on rows that the tests make up."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from larder.llm import decontamination, line_dedup, near_dedup, quality, substrings, unit_dedup
from larder.llm.components import connected_components
from larder.llm.main_text import extract_main_text, main_text
from larder.llm.token_coder import decode_ids, encode_ids

DOCS = "doc_id long, text string"


def made_up(seed, n, letters="abcdefgh"):
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(n))


def test_repeated_strings_are_cut(spark, odd_docs):
    shared = made_up(1, 80)
    texts = [made_up(2, 90) + shared, shared[5:] + made_up(3, 70), "x" * 450, made_up(4, 200), None, "é" * 99]
    times = Counter(t.encode()[k : k + 200] for t in texts if t for k in range(len(t.encode()) - 199))
    expected = {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 199):
            if times[data[k : k + 200]] > 1:
                gone[k : k + 200] = True
        expected[i] = (int(gone.sum()), sha256(bytes(np.frombuffer(data, np.uint8)[~gone])).hexdigest())
    rows = substrings.remove_repeats(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in rows} == expected
    assert expected[0][0] > 200 and expected[2][0] == 450
    assert substrings.remove_repeats(odd_docs).count() == odd_docs.count()


def test_near_duplicates_form_one_group(spark, odd_docs, no_docs):
    words = made_up(5, 300).split()
    changed = [*words[:150], "other", *words[151:]]
    far = [*words[:100], *made_up(6, 200).split()]
    docs = spark.createDataFrame([(3, " ".join(words)), (5, " ".join(changed).upper()), (7, " ".join(far)), (9, None), (11, "")], DOCS)
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.group_near_duplicates(docs).collect()}
    assert found == {3: 3, 5: 3, 7: 7, 9: 9, 11: 11}
    assert {r["doc_id"]: r["component_id"] for r in near_dedup.group_near_duplicates(odd_docs).collect()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6}
    assert near_dedup.group_near_duplicates(no_docs).count() == 0


def test_near_duplicates_around_the_threshold_equal_brute_force(spark):
    """Versions of 12 texts with more and more words changed, on both sides of 85%."""
    texts = []
    for seed in range(12):
        words = made_up(seed, 240).split()
        for changes in range(0, 22, 4 + seed % 5):
            texts.append(" ".join("new" + w if k % 11 == 3 and k // 11 < changes else w for k, w in enumerate(words)))
    sets = [{tuple(w[k : k + 3]) for k in range(len(w) - 2)} for w in (t.lower().split() for t in texts)]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = near_dedup.group_near_duplicates(docs, words=3, similarity=0.85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(root))
    assert len(set(root)) > 12


def test_unrelated_texts_form_no_family(spark):
    docs = spark.createDataFrame([(k, made_up(k, 200, "abcdefghijklmnop")) for k in range(4000)], DOCS)
    signed = near_dedup._signatures(docs, 3).selectExpr("doc_id AS class_id", "signature")
    assert near_dedup._families(signed, near_dedup.match_threshold(0.85)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(20)] + [(100, 100 + k) for k in range(1, 9)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 109), 100)}


def test_benchmark_passages_with_edits_are_found(spark, odd_docs, no_docs):
    item = made_up(8, 40)
    edited = item[:50] + "zz" + item[52:120] + item[123:]
    docs = spark.createDataFrame([(1, made_up(9, 50) + "\n" + item.upper() + " more"), (2, edited), (3, item[: len(item) // 2]), (4, None)], DOCS)
    items = spark.createDataFrame([(10, item), (11, None), (12, "tiny")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.find_benchmark_passages(docs, items).collect()}
    assert set(found) == {(1, 10), (2, 10)} and found[1, 10] == 0 and 0 < found[2, 10] <= 5
    assert decontamination.remove_contaminated(odd_docs, items).count() == odd_docs.count()
    assert decontamination.find_benchmark_passages(no_docs, items).count() == 0


def test_later_units_are_removed(spark, odd_docs):
    line = "One sentence with at least eight words in it. "
    docs = spark.createDataFrame([(1, "Start\n" + line), (2, "Own words first. " + line + "Own words last."), (3, "start\nnew")], DOCS)
    found = {(r["doc_id"], r["start"], r["first_doc_id"]) for r in unit_dedup.repeated_units(docs).collect()}
    assert found == {(2, 17, 1), (3, 0, 1)}
    assert [r["doc_id"] for r in unit_dedup.repeated_units(odd_docs).collect()] == [5]


def test_texts_lose_their_repeated_units(spark, odd_docs, no_docs):
    r = random.Random(8)
    lines = [made_up(k, r.randint(1, 9)) + r.choice([".", "", " "]) for k in range(12)]
    texts = ["\n".join(r.choice(["", *lines]) for _ in range(r.randint(1, 8))) for _ in range(25)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        parts, place, kept, removed = text.split("\n"), 0, [], []
        for n, part in enumerate(parts):
            unit = " ".join(part.lower().split())
            if unit in seen:
                removed.append((place, len(part)))
                kept.append("")
            else:
                kept.append(part + "\n" * (n < len(parts) - 1))
            seen.update({unit} - {""})
            place += len(part) + 1
        expected[i] = ("".join(kept), removed)
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], f"{DOCS}, start int, removed string")
    rows = unit_dedup.remove_repeated_units(docs).collect()
    assert {x["doc_id"]: (x["text"], [(s["start"], s["length"]) for s in x["removed"] or []]) for x in rows} == expected
    assert all(x["start"] == x["doc_id"] for x in rows)
    cut = {x["doc_id"]: x["text"] for x in unit_dedup.remove_repeated_units(odd_docs).collect()}
    assert cut == {x["doc_id"]: "" if x["doc_id"] == 5 else x["text"] for x in odd_docs.collect()}
    assert unit_dedup.remove_repeated_units(no_docs).count() == 0


def test_overlapping_spans_are_cut_once():
    assert unit_dedup.without_spans("abcdefgh", [(4, 2), (1, 4), (2, 1)]) == "agh"
    assert unit_dedup.without_spans("ab\ncd\nef", [(3, 2)]) == "ab\nef"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_near_lines_match_brute_force(spark, edits):
    r = random.Random(edits)
    lines = ["".join(r.choice("abc") for _ in range(r.randint(8, 10))) for _ in range(120)]
    expected = {}
    for i, a in enumerate(lines):
        near = [(j, d) for j, b in enumerate(lines[:i]) if abs(len(a) - len(b)) <= edits and (d := edit_distance(a, b)) <= edits]
        if near:
            expected[i] = min(near)
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(lines)), DOCS), edits, least_length=5).collect()
    assert {x["doc_id"]: (x["first_doc_id"], x["distance"]) for x in found} == expected


def test_a_line_of_the_least_length_meets_a_shorter_copy(spark):
    line = "exactly twenty chars"
    docs = spark.createDataFrame([(1, line), (2, line[:7] + line[8:]), (3, line[:-1] + "\n" + line[:-2])], DOCS)
    found = {(r["doc_id"], r["line_no"], r["first_doc_id"], r["distance"]) for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {(2, 0, 1, 1), (3, 0, 1, 1)}


def test_longer_lines_may_have_more_edits(spark):
    r = random.Random(3)
    lines, expected = [], {}
    for length in (38, 39, 40, 41, 59, 60, 61, 80, 119, 200, 1000):
        for _ in range(4):
            line = "".join(r.choice("abcdefghijklmnop é") for _ in range(length - 2)).join("<>")
            edits = length // 20
            places = [(k + 1) * length // (edits + 1) for k in range(edits)]
            changed = "".join("" if i in places[::3] else "Z" if i in places else c for i, c in enumerate(line))
            expected[len(lines) + 1] = (len(lines), edits)
            lines += [line, changed, changed[:3] + "YYY" + changed[6:]]
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(lines)), DOCS)).collect()
    found = {x["doc_id"]: (x["first_doc_id"], x["distance"]) for x in found}
    assert {k: found.get(k) for k in expected} == expected
    for i, line in enumerate(lines):
        near = [(j, d) for j in range(i - i % 3, i) if (d := edit_distance(lines[j], line)) <= max(len(lines[j]), len(line)) // 20]
        assert found.get(i) == min(near, default=None)


def test_quality_counts_and_verdict(spark, odd_docs, no_docs):
    good = [(i, made_up(i, 120, "ab")) for i in range(30)]
    bad = [(i, " ".join(w + "%%%" for w in made_up(i, 120, "ab").split())) for i in range(30, 40)]
    loop = [(40, "one two three four five six seven eight " * 10), (41, "line of words\nline of words\n \n"), (42, None)]
    trusted = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    rows = {r["doc_id"]: r for r in quality.score_documents(spark.createDataFrame(good + bad + loop, DOCS), trusted).collect()}
    assert all(rows[i]["kept"] for i in range(30)) and not any(rows[i]["kept"] for i in range(30, 43))
    assert rows[40]["n_repeat_words"] == 80 and rows[40]["base_failed"]
    assert rows[41]["n_dup_lines"] == 1 and rows[30]["n_symbols"] == 360 and rows[42]["n_words"] == 0
    assert quality.score_documents(odd_docs, trusted).count() == odd_docs.count()
    assert quality.score_documents(no_docs, trusted).count() == 0


def test_quality_scores_equal_counted_ratios(spark):
    texts = ["The cat, the dog!", "a cat and a dog", "the bird **sang** to a cat", "", None]
    split = ["the cat , the dog !", "a cat and a dog", "the bird ** sang ** to a cat", "", ""]
    grams = [[*w, *zip(w, [*w[1:], None])] for w in (t.split() for t in split)]
    seen, good = Counter(g for gs in [grams[0], *grams] for g in gs), Counter(grams[0] * 2 + grams[1])
    share = good.total() / seen.total()
    ratio = {g: np.log((good[g] + quality.PRIOR) / (n * share + quality.PRIOR)) for g, n in seen.items()}
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], DOCS)
    trusted = spark.createDataFrame([(0,), (1,)], "doc_id long")
    rows = quality.score_documents(docs, trusted).collect()
    assert len(rows) == 6
    for r in rows:
        gs = grams[r["doc_id"]]
        assert r["score"] == pytest.approx(np.mean([ratio[g] for g in gs]) if gs else 0.0)


def test_long_texts_with_an_insult_are_dropped(spark):
    """The texts and the insult "grobnik" are made up for this test."""
    texts = [made_up(i, 300, "abcd") for i in range(80)]
    texts = [f"{t[:500]} {'(Grobnik!)' if i % 8 else 'grobnik'} {t[500:]}" if i % 4 == 0 else t for i, t in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)], "doc_id long, toxic int")
    rows = quality.score_documents(docs, labels.filter("toxic = 0").select("doc_id"), labels=labels).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == set(range(0, 80, 4))
    assert quality.toxic_words(docs, labels.limit(0)) == []


def test_article_without_page_furniture(spark):
    prose = "A sentence, with some punctuation. It goes on; and it ends here."
    page = (
        f"<body><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class='post'><h2>Title &amp; more</h2><p>{prose}<p>Short.</p>"
        f"<div class='cookie-notice'>Accept?</div></div><div id='comments'><p>{prose}</p></div><script>x='<p>'</script><footer>(c)</footer>"
    )
    assert main_text(page) == f"Title & more\n{prose}\nShort."
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    assert {r["page_id"]: r["n_chars"] for r in extract_main_text(pages).collect()} == {1: len(main_text(page)), 2: 0, 3: 0}


def test_article_keeps_all_sections_and_text_around_a_quote():
    prose = "A sentence, with some punctuation. It goes on; and it ends here."
    sections = f"<div class=a><h2>One</h2>{f'<p>{prose}' * 13}</div><div class=b><h2>Two</h2>{f'<p>{prose}' * 7}</div>"
    assert main_text(f"<body><nav>Menu</nav><div>{sections}</div>") == "\n".join(["One", *[prose] * 13, "Two", *[prose] * 7])
    quote = " ".join([prose] * 20)
    assert main_text(f"<body><div><p>{prose}<blockquote><p>{quote}</blockquote><p>{prose}</div>") == f"{prose}\n{quote}\n{prose}"


@pytest.mark.parametrize("wrapper", ["div class=content-sidebar-wrap", "div class=has-sidebar", "form", "div class=has-comments"])
@pytest.mark.parametrize("holder", ["main", "article", "div"])
def test_wrappers_are_no_furniture(wrapper, holder):
    prose = "A sentence, with some punctuation. It goes on; and it ends here."
    if "comments" in wrapper and holder == "div":
        holder = "main"
    furniture = f"<div class=sidebar><p>{prose}</div><div id=comments><article class=comment><p>{prose}</article></div>"
    page = f"<body><{wrapper}><{holder}><h1>Title</h1>{f'<p>{prose}' * 5}</{holder}>{furniture}</{wrapper.split()[0]}>"
    assert main_text(page) == "\n".join(["Title", *[prose] * 5])


PROSE = "A sentence, with some punctuation. It goes on; and it ends here."
LINKS = "".join(f"<li><a href=/{k}>Source {k}</a>" for k in range(4))


@pytest.mark.parametrize("holder", ["article", "div class=post"])
@pytest.mark.parametrize("part, text", [
    ("<h2 id=search>Search</h2>", "Search"),
    ("<h2 id=related-work>Related work</h2>", "Related work"),
    (f"<section class=social-history><h3>Social history</h3><p>{PROSE}</section>", f"Social history\n{PROSE}"),
    (f"<section id=search><h3>Search</h3>{f'<p>{PROSE}' * 2}</section>", f"Search\n{PROSE}\n{PROSE}"),
    (f"<ul><li><a href=/1>{PROSE}</a><li><a href=/2>{PROSE}</a></ul>", f"{PROSE}\n{PROSE}"),
    ("<p class=ad>A word about adverts</p>", "A word about adverts"),
])
def test_parts_of_an_article_are_kept_whatever_their_name(holder, part, text):
    page = f"<body><nav><ul>{LINKS}</ul></nav><{holder}><h1>Title</h1>{f'<p>{PROSE}' * 6}{part}{f'<p>{PROSE}' * 2}</{holder.split()[0]}><footer>Site</footer>"
    assert main_text(page) == "\n".join(["Title", *[PROSE] * 6, text, *[PROSE] * 2])


def test_linked_sources_of_an_article_are_kept():
    page = f"<body><article><h1>Title</h1>{f'<p>{PROSE}' * 6}<h2>Sources</h2><ul>{LINKS}</ul></article>"
    assert main_text(page) == "\n".join(["Title", *[PROSE] * 6, "Sources", *[f"Source {k}" for k in range(4)]])


@pytest.mark.parametrize("holder", ["article", "div class=post"])
@pytest.mark.parametrize("part", [
    f"<div class=share-buttons><ul>{LINKS}</ul></div>", f"<ul class='social-links'>{LINKS}</ul>", f"<div class=related-posts><h3>More</h3><ul>{LINKS}</ul></div>",
    f"<div id=comments><p>{PROSE}</div>", f"<section class=comment-list><p>{PROSE}</section>", f"<div class='ad'>{PROSE}</div>", f"<div class=cookieNotice>{PROSE}</div>",
    f"<aside><p>{PROSE}</aside>", "<form><p>Your name</form>", f"<div id=search><a href=/>Search</a></div>",
])
def test_furniture_inside_an_article_goes(holder, part):
    page = f"<body><{holder}><h1>Title</h1>{f'<p>{PROSE}' * 3}{part}{f'<p>{PROSE}' * 3}</{holder.split()[0]}>"
    assert main_text(page) == "\n".join(["Title", *[PROSE] * 6])


@pytest.mark.parametrize("ids", [[], [7], [65535] * 9000, np.random.default_rng(1).zipf(1.3, 20_000) % 49_408])
def test_token_ids_round_trip(ids):
    record = encode_ids(np.array(ids, np.int64))
    assert (decode_ids(record) == np.array(ids)).all()


def test_damaged_block_is_noticed():
    record = bytearray(encode_ids(np.arange(5000)))
    record[100] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode_ids(bytes(record))
