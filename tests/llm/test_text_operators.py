"""Operators that read one text at a time, on small made-up rows."""

from __future__ import annotations

import os
import random
import re

import pytest
from tokenizers import Tokenizer

from cdmlake.llm import bpe, html_text, pii, toxicity, warc

ODD = ["", None, " \n\t", "a", "é" * 3000, "x " * 20000]


def docs(spark, texts):
    """Documents with columns that also bear names the operators add."""
    return spark.createDataFrame([(i, t, "old", i) for i, t in enumerate(texts)], "doc_id long, text string, spans string, score long")


def base_spans(text):
    """Personal data by plain patterns, for comparison."""
    number = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(number(m)) <= 19 and pii.luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(number(m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m[0])]


def test_personal_data_matches_plain_patterns():
    rng, anchors = random.Random(3), pii.automaton()
    parts = ["1", "23", "4", "@", "a", "b.c", ".", "+", "-", " ", "(", ")", "x", "4539 1488 0343 6467", "255"]  # made up
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))
        assert [s for s in pii.find(text, anchors) if s[0] in pii.BASE_KINDS] == base_spans(text), text


@pytest.mark.parametrize("text, left", [  # made up
    ("token: " + "a1B2" * 25 + " end", "token: <ACCOUNT> end"), ("secret=ab12_cd34.ef56/gh+78== end", "secret=<ACCOUNT> end"),
    ("IBAN: DE89 3704 0044 0532 0130 00 BIC X", "IBAN: <IBAN> BIC X"), ("IBAN DE89370400440532013000.", "IBAN <IBAN>."),
    ("account no. 12345678. Next", "account no. <ACCOUNT>. Next"), ("account-token.secret: 1234567", "account-token.secret: <ACCOUNT>"),
    ("IBAN: DE89 3704 0044 0532 0130 01", "IBAN: DE89 3704 0044 0532 0130 01"),
])
def test_announced_values_are_redacted_to_their_end(text, left):
    assert pii.redact(text, pii.find(text, pii.automaton())) == left


def test_redaction_leaves_clean_text_alone(spark):
    texts = ODD + ["write to ann@example.org or +1 (555) 010-9999", 'token = "04dbebab91ab85687d33eeaaf9ac699e"']  # made up
    out = {r.doc_id: r for r in pii.redacted(docs(spark, texts)).collect()}
    assert [out[i].text for i in range(len(ODD))] == ODD
    assert out[len(ODD)].text == "write to <EMAIL> or <PHONE>"
    assert "04db" not in out[len(ODD) + 1].text
    assert out[0].spans == "old"
    assert pii.detect(docs(spark, texts)).where("n_email = 1").count() == 1


def test_bpe_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(4)
    letters = "aaabcdeéßÀΣςthe  \t\n\x1c\x85 '.,!!12²½Ⅷ'ss're—日本ñ😀_-#&"
    texts = ODD + ["x<|endoftext|>y", "aaaa" * 50] + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(1500)]
    with open(path, encoding="utf-8") as file:
        out = {r.doc_id: r for r in bpe.encode(docs(spark, texts), file.read()).collect()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (out[i].n_tokens, out[i].ids, out[i].decoded) == \
            (len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)), text


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("a &amp; b", "a & b"), ("<p>a<p>b", "a\n\nb"), ("<b>a</b>b <i>c</i><br>d", "ab c\nd"),
    ("<ul><li>x<li>y<ol><li>1<li>2</ol><li>z</ul>", "- x\n- y\n  1. 1\n  2. 2\n- z"),
    ("<table><tr><td>aa<td>b<tr><td>c<td>dd</table>", "aa  b\nc   dd"),
    ("<head><title>t</title></head><div hidden>n<div>n</div></div><script>'</p>'</script><p style='display: none'>n</p>v", "v"),
    ("<a title='A hidden gem'>a</a> <i class=\"nav hidden lg:flex\">b</i> <b data-x='display:none'>c</b> <b HIDDEN=''>n</b><b id=x hidden>n</b>", "a b c"),
    ("<math><semantics><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>n</annotation></semantics></math>!", "x=1 2 !"),
    ("<svg><title>n</title><defs/><path d='M0'/><text>a</text><text>b</text><desc>n</desc></svg>c", "a\nb\nc"),
    ("by <select><option>n<option selected>price<option>n</select> now", "by price now"),
    ("<select><option disabled>n</option><option>a</option><option>n</option></select>", "a"),
    ("<select><optgroup disabled><option>n<optgroup><option>a</select><select><option selected hidden>b<option>n</select>", "a b"),
    ("<select multiple><option>a<option>b</select>", "a\nb"),
    ("<!-- x", ""), ("a < b", "a < b"), ("<div>" * 5000 + "deep", "deep"),
    ("<div hidden>" + "<font>n" * 600 + "</div>v", "v"), ("<ul><li>a" + "<font>" * 600 + "<li>b</ul>", "- a\n- b"),
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>long title<td>f</table>", "a  b  c\n   d  e\nlong title  f"),
    ("<table><tr><td>a<td>b<tr><td colspan=2><td>c<tr><td>dd<td>e<td>f</table>", "a   b\n       c\ndd  e  f"),
    ("<ol start=3><li>a<li value=7>b<li>c</ol>", "3. a\n7. b\n8. c"),
    ("<div style='visibility:hidden'>n<b style='visibility: visible'>v<i>w</i></b>n</div>x", "vw\nx"),
    ("<details><summary>a</summary>n<details open><summary>n</summary>n</details></details><details open>b</details>", "a\nb"),
    ("<dialog>n</dialog><dialog open>v</dialog>", "v"),
    ("<pre><code><b><i><u>if</u> <s>x</s>:\n\n    <u>y</u>\n  z</i></b></code></pre>", "if x:\n\n    y\n  z"),
])
def test_visible_text(page, text):
    assert html_text.visible_text(page) == text


def test_layout_adds_little_to_a_page():
    wide = "<table>" + "<tr><td>a<td>b" * 2000 + "<tr><td>" + "w" * 50_000 + "<td>c</table>"
    text = html_text.visible_text(wide)
    assert len(text) < 2 * len(wide) and text.endswith("w" * 50_000 + "  c")
    spans = "<table>" + "<td>x" * 1000 + "<tr><td colspan=999 rowspan=60000>a<td>b" * 2000 + "</table>"
    assert len(html_text.visible_text(spans)) < len(spans)


def test_toxicity_reads_clauses():
    parts = toxicity.lexicon([])
    read = lambda text: toxicity.readings(text, *parts)
    # Made-up sentences.
    assert read("You are an idiot.") == ["A"]
    assert read("The idiot left. Fine day.") == ["I"]
    assert read("This is not stupid at all") == ["i"]
    assert read("The paper called it stupid") == ["q"]
    assert read("I will hurt you") == ["X"]
    assert read("the fall will hurt") == []


def test_toxicity_learns_stems_and_leaves_clean_texts_alone(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(300)]  # made up
    texts, labels = list(ODD), []
    for i in range(len(ODD), 400):
        bad = i % 5 == 0
        texts.append(" ".join(rng.sample(words, 20) + ["zorkle" + rng.choice(["", "n", "st"])] * bad))
        labels.append((i, int(bad)))
    learned = spark.createDataFrame([r for r in labels if r[0] % 4], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score(docs(spark, texts), learned).collect()}
    assert all((score[i] >= 0.3) == bool(bad) for i, bad in labels)
    assert all(score[i] == 0 for i in range(len(ODD)))
    nothing = toxicity.score(docs(spark, texts), learned.limit(0))
    assert nothing.count() == len(texts)


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://a/", "same"), (1, None, "same"), (2, "http://b/\r\nX: y", ""), (4, "u", None), (5, "u", "ü" * 100_000), (None, "u", "same")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write(df, str(tmp_path / "crawl"))
    out = {r.page_id: r for r in warc.read(index, str(tmp_path / "crawl"), html=True).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in out.items()} == {
        1: ("response", None, 4), 3: ("revisit", 1, 4), 2: ("response", None, 0), 4: ("revisit", 2, 0), 5: ("response", None, 200_000),
        None: ("response", None, 4)}
    assert out[5].html == "ü" * 100_000 and out[3].html is None
    assert warc.read(index.where("page_id = 5"), str(tmp_path / "crawl")).count() == 1
    assert warc.read(warc.write(df.limit(0), str(tmp_path / "none")), str(tmp_path / "none")).count() == 0
    assert warc.ranges([("a", 0, 5), ("a", 5, 5), ("a", 10**6, 5), ("b", 10**6 + 5, 5)]) == [
        ("a", 0, 10, [(0, 5), (5, 5)]), ("a", 10**6, 10**6 + 5, [(10**6, 5)]), ("b", 10**6 + 5, 10**6 + 10, [(10**6 + 5, 5)])]


def test_pages_that_share_an_id_keep_their_own_payload(spark, tmp_path):
    pages = [(1, "u", "first"), (2, "u", "first"), (2, "u", "held by no other page"), (2, "u", "first"), (3, "u", "first"), (3, "u", "second")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    out = warc.read(warc.write(df, str(tmp_path / "crawl")), str(tmp_path / "crawl"), html=True).collect()
    assert sorted((r.page_id, r.refers_to or 0, r.html or "") for r in out) == [
        (1, 0, "first"), (2, 0, "held by no other page"), (2, 1, ""), (2, 1, ""), (3, 0, "second"), (3, 1, "")]
