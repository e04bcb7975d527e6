"""Page text, licences, leaks, token counts and token records."""

import io
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import fs
from tokenizers import Tokenizer

from stationflow.llm import decontamination, html_text, license_scan, token_counts, token_records
from tests.llm.rows import documents, odd


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("<p>One <b>two</b><p>Three<br>four &amp; five", "One two\n\nThree\nfour & five"),
        ("<ul><li>a<li>b<ol><li>x<li>y</ol></ul>end", "* a\n* b\n  1. x\n  2. y\n\nend"),
        ("<table><tr><th>Name<th>Qty<tr><td>Apples<td>10</table>", "Name    Qty\nApples  10"),
        ("<title>t</title><script>a<b</script><div hidden>no</div><p style='display: none'>no</p>yes", "yes"),
        ("<pre>\n a  b\n   c</pre>", " a  b\n   c"),
        ('<body class="a hidden b"><a title="Five hidden gems">Five</a> <b data-style="display:none" title="type=hidden">gems</b>', "Five gems"),
        ("<p class=x HIDDEN>no</p><p style='color:red;visibility:hidden'>no</p><p style='display:none;display:block'>yes</p>", "yes"),
        ("a<svg><title/><defs><text>no</text></defs><g><path d='M0 0'/><text x=1>Q1<tspan x=5>up</tspan></text></g></svg>b", "a Q1 up b"),
        ("<svg hidden><text>no</text></svg><svg><path><p>after</p>", "after"),
        ("a</b></p> < b", "a\n\n< b"),
        ("<div style='visibility:hidden'>no<p>no<b style='visibility:visible'>yes</b>no</div>", "yes"),
        ("<div style='display:none'>no<b style='visibility:visible'>no</b></div>yes", "yes"),
        ("<div>" * 400 + "<div hidden>no</div>yes", "yes"),
        ("<table><tr><td>" * 150 + "deep", "deep"),
        ("<ol start=12345><li>a</ol>", "12345. a"),
    ],
)
def test_visible_text(html, text):
    assert html_text.visible_text(html) == text


@given(st.lists(st.sampled_from(["<p>", "</p>", "<table>", "<tr>", "<td>", "</table>", "<li>", "<ul>", "</ul>", "<b>", "</b>", "<", ">", "<!--"]), max_size=60))
def test_every_word_of_broken_markup_is_kept_once(tags):
    html = "".join(f" w{k} {tag}" for k, tag in enumerate(tags) if tag != "<!--")
    words = html_text.visible_text(html).replace("<", " ").replace(">", " ").split()
    expected = [f"w{k}" for k, tag in enumerate(tags) if tag != "<!--"]
    assert sorted(w for w in words if w.startswith("w")) == sorted(expected)


def test_licences_are_found_in_lines_and_across_them():
    matcher = license_scan.LicenseMatcher()
    mit = next(text for name, text in license_scan.TEMPLATES if name == "MIT" and len(text) > 500)
    assert matcher.scan(f"Some prose here.\n{mit}\nMore prose.")["MIT"] == (1.0, 1)
    assert set(matcher.scan("It is new.\nlicensed under the APACHE license version 2.0\n")) == {"Apache-2.0"}
    assert matcher.scan("You may use this file as you like, and the rest of it too.") == {}
    assert matcher.scan(None) == {} == matcher.scan("MIT")


def test_licences_are_found_regardless_of_line_breaks():
    matcher = license_scan.LicenseMatcher()
    longest = {name: text for name, text in sorted(license_scan.TEMPLATES, key=lambda t: len(t[1]))}
    notice = "Licensed under the MIT License. See LICENSE in the project root for license information."
    assert set(matcher.scan(notice)) == {"MIT"}
    for first, second in (("ISC", "GPL-3.0"), ("MIT", "ISC"), ("BSD-2-Clause", "MIT")):
        found = matcher.scan(f"Some prose.\n{longest[first]}\n\n{longest[second]}")
        assert {name: score for name, (score, _) in found.items()} == {first: 1.0, second: 1.0}
        assert found[first][1] == 1
    one_line = " ".join(f"Some prose. {longest['ISC']} More prose.".split())
    assert matcher.scan(one_line) == {"ISC": (1.0, 0)}


def test_every_template_is_found_as_its_own_licence():
    matcher = license_scan.LicenseMatcher()
    for name, text in license_scan.TEMPLATES:
        assert {k: score for k, (score, _) in matcher.scan(f"It says:\n{text}\nThat is all.").items()} == {name: 1.0}
    names = {name for name, _ in license_scan.TEMPLATES}
    assert {"BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "Unlicense", "CC0-1.0", "MPL-2.0"} <= names


def distance(pattern, text):
    """Fewest edits from ``pattern`` to a part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=30))
def test_bit_parallel_distance(pattern, text):
    assert decontamination.nearest(pattern, text)[0] == distance(pattern, text)


def test_leaks_within_the_budget_are_found(spark):
    random.seed(4)
    word = lambda: "".join(random.choices("abcdefghij", k=random.randint(2, 7)))
    item = " ".join(word() for _ in range(40))
    padding = " ".join(word() for _ in range(200))
    budget = int((len(item) + 2) * decontamination.ERROR_SHARE)
    texts, edits = [padding, None, ""], [None] * 3
    for wanted in (0, 1, budget, 5 * budget):
        changed = list(item)
        for at in random.sample([k for k, c in enumerate(item) if c != " "], wanted):
            changed[at] = "z"
        texts.append(f"{padding}. {''.join(changed).upper()}! {padding}")
        edits.append(wanted if wanted <= budget else None)
    items = spark.createDataFrame([(1, item), (2, None), (3, "?!")], "item_id long, text string")
    docs = documents(spark, texts)
    found = {r.doc_id: (r.item_id, r.edits) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {i: (1, e) for i, e in enumerate(edits) if e is not None}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, items).collect()} == {i for i, e in enumerate(edits) if e is None}
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_equal_comparing_every_text_with_every_item(spark):
    random.seed(9)
    words = ["ab", "cde", "fg", "hijk", "lm"]
    phrase = lambda n: " ".join(random.choices(words, k=n))
    items = [(k, phrase(random.randint(5, 9))) for k in range(12)] + [(20, "Yes"), (21, "42"), (22, "ab cde fg hijk")]
    docs = odd(spark).unionByName(documents(spark, [phrase(60) for _ in range(25)] + ["Yes, 42: ab cde fg hijk", phrase(9) + " x" * 50_000]))
    want = []
    for row in docs.select("doc_id", "text").collect():
        for key, item in items[:12]:
            pattern = decontamination.normalised(item)
            edits, _ = decontamination.nearest(pattern, decontamination.normalised(row.text))
            if row.text and edits <= int(len(pattern) * decontamination.ERROR_SHARE):
                want.append((row.doc_id, key, edits))
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    order = lambda x: (x[0] is None, x)
    assert want and sorted(map(tuple, found.collect()), key=order) == sorted(want, key=order)
    assert decontamination.find_leaks(docs.limit(0), docs.selectExpr("doc_id item_id", "text")).count() == 0


@given(st.lists(st.binary(min_size=1, max_size=4), max_size=12), st.binary(max_size=12))
def test_counts_equal_greedy_matching(extra, word):
    singles = [bytes([b]) for b in set(word)] + [b" "]
    vocabulary = {*singles, *extra, *(b" " + x for x in extra)}
    text, at, pieces = b" " + word.replace(b" ", b""), 0, 0
    while at < len(text):
        end = max(e for e in range(at + 1, len(text) + 1) if text[at:e] in vocabulary and (at == 0) == text[at:e].startswith(b" "))
        at, pieces = end, pieces + 1
    assert token_counts.PieceCounter(vocabulary).count(text) == pieces


def test_a_word_without_pieces_is_one_token():
    counter = token_counts.PieceCounter([b" a", b"b", b"bc"])
    assert [counter.count(w) for w in (b" abbc", b" ax", b" b", b" ac")] == [3, 1, 1, 1]


def test_records_hold_what_the_tokenizer_gives(spark):
    path = token_records.tokenizer_file("word_bpe_49k.json")
    docs = odd(spark).where("doc_id is not null")
    files = token_records.write_records(docs, path)
    found = sorted(map(tuple, token_records.read_records(files).collect()), key=lambda r: r[1])
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted((r.doc_id, r.text or "") for r in docs.collect()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, token_records.END_ID]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected
    for file in files.where("records > 1").collect():
        system, at = fs.FileSystem.from_uri(file.path)
        offsets = np.frombuffer(system.open_input_stream(f"{at}.index").read(), "<u8")
        data = system.open_input_stream(f"{at}.records").read()
        assert len(offsets) == file.records
        assert token_records.read_frame(io.BytesIO(data[offsets[-1] :])) is not None


def test_damaged_records_are_noticed():
    record = token_records.frame(b"payload")
    assert token_records.read_frame(io.BytesIO(record)) == b"payload"
    for at in (0, 9, 14, len(record) - 1):
        with pytest.raises(ValueError):
            token_records.read_frame(io.BytesIO(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :]))


def test_odd_and_empty_tables(spark):
    docs, path = odd(spark), token_records.tokenizer_file("word_bpe_49k.json")
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for rows in (docs, docs.limit(0)):
        assert token_counts.count_tokens(rows, vocabulary).count() == rows.count()
        assert token_records.read_records(token_records.write_records(rows, path)).count() == rows.count()
        assert license_scan.find_licenses(rows).count() == 0
        pages = html_text.extract_text(rows, html_col="text", text_col="score")
        assert pages.count() == rows.count() and "text" not in pages.columns
