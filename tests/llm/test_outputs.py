"""Token files, packing, vectors, pages and URL lists: exact round trips and brute force.

All inputs here are made up for the tests.
"""

import datetime as dt
import os
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelflow.llm.html_text import extracted, main_text
from reelflow.llm.packing import assign, capacities, packed
from reelflow.llm.token_files import TokenFile, read_token_files, write_token_files
from reelflow.llm.tokens import TextEncoder
from reelflow.llm.url_lists import listed_captures, validity
from reelflow.llm.vector_duplicates import vector_duplicates

DOCS = "text string, doc_id long, ids string, start long"


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _whole_text_tokenizer(name):
    return Tokenizer.from_file(_tokenizer(name))


def _ids(name, text):
    return _whole_text_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def _texts():
    rng = random.Random(1)
    odd = ["", None, " ", "\n\n", "a  b\t c\n\n  d ", "don't  it's 1234", "!\x1c!\x1cx ", "　é  ́x y",
           "<|endoftext|> a<|endoftext|>", "ΑΣ ΑΣ.", "x\r\n\r\n y", "z" * 3000, "same", "same"]
    long = [" ".join("".join(rng.choices("abcdeé", k=rng.randrange(1, 9))) for _ in range(n)) for n in (700, 9000, 40)]
    return odd + long


def _docs(spark, texts):
    rows = [(t, i, "x", 1) for i, t in enumerate(texts)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_the_whole_text(name):
    rng = random.Random(3)
    parts = [*"ab1Z tt.,!?-_<=>|'\n\t", *"é\u0301\u0338\u0307ßİı²½ª\u00a0\u3000漢。д한’™", "'s", "'ll", "<|endoftext|>", "</w>"]
    encoder = TextEncoder(_tokenizer(name))
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == _ids(name, text), ascii(text)


def test_token_files_round_trip(spark, scratch):
    texts = _texts()
    manifest = write_token_files(_docs(spark, texts), scratch, _tokenizer("word_bpe_49k.json"), 2, length=64)
    rows = sorted(read_token_files(spark, manifest).collect())
    start = 0
    for row, (i, text) in zip(rows, enumerate(texts), strict=True):
        expected = _ids("word_bpe_49k.json", text) + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(expected))
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        start += len(expected)


def test_token_files_give_views_and_masks(spark, scratch):
    manifest = write_token_files(_docs(spark, ["a b c d e f g"]), scratch, _tokenizer("word_bpe_49k.json"), 2, length=4)
    file = TokenFile(f"{manifest.first().path}.arrow")
    ids = _ids("word_bpe_49k.json", "a b c d e f g") + [2]
    assert file.sequence(0).tolist() == ids[:4] and file.sequence(1).tolist() == ids[4:]
    assert not file.sequence(1).flags.owndata
    assert file.mask(1).to_pylist() == [True] * 4


def test_packing_places_every_token_once(spark):
    texts = _texts()
    pieces = packed(_docs(spark, texts), _tokenizer("byte_bpe_50k.json"), 1, length=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        parts = sorted(by_doc[i], key=lambda p: p.start)
        ids = b"".join(p.ids for p in parts)
        assert np.frombuffer(ids, "<u4").tolist() == _ids("byte_bpe_50k.json", text) + [1]
        assert [p.start for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert {p.doc_tokens for p in parts} == {len(ids) // 4}
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        total = sum(p.length for p in parts)
        assert total == parts[0].sequence_length <= 256 and total & (total - 1) == 0


def test_packing_balances_cost():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 2048, 4000)
    room = capacities(int(lengths.sum()), 2048)
    assert room.sum() == lengths.sum()
    squares = np.zeros(len(room))
    for _, _, length, sequence in assign(lengths, room):
        squares[sequence] += length**2
    in_order = np.add.reduceat(lengths**2, np.searchsorted(np.cumsum(lengths), np.arange(0, lengths.sum(), 2048)))
    full = squares[room == 2048]
    assert full.std() < in_order.std()


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((1500, 24))
    near = np.repeat(base[:100], 4, axis=0) + 0.09 * rng.standard_normal((400, 24))
    rows = np.vstack([base, near, base[:3], base[:3]]).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    component = np.arange(len(rows))
    for _ in range(20):
        component = np.where(links, component[None, :], component[:, None]).min(axis=1)
    n = len(rows)
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [1.0] * 7, [float("inf")] * 24]
    table = [(i, v.tolist(), 0) for i, v in enumerate(rows)] + [(n + i, v, 0) for i, v in enumerate(odd)]
    got = sorted(vector_duplicates(spark.createDataFrame(table, "vec_id long, embedding array<float>, node int")).collect())
    assert len(got) == len(table)
    assert sum(r.n_links for r in got) >= 0.99 * links.sum() > 500
    assert np.mean([r.component_id == c for r, c in zip(got, component)]) > 0.99
    assert all(r.n_links <= k for r, k in zip(got, links.sum(axis=1)))
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in got[n:])


def test_vectors_of_an_empty_table(spark):
    assert vector_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


PAGE = """<html><head><title>Title</title><script>var a = "</p>";</script></head><body><header>Site</header>
<div id="cookie-notice">We use cookies</div><main><article><header><h1>Big  &amp; title {0}</h1></header>
<p>One<b>two</b> {0}<br>four <p>five &#233;<ul><li>a<li>b</ul><p>Read our house rules before you write</p>
<form><input>no</form><section class="comments"><p>nice</p></section></article></main><aside>s</aside></body></html>"""


def test_main_text_of_one_page():
    assert main_text(PAGE.format("x"), set()) == (
        "Big & title x\nOnetwo x four\nfive é\na\nb\nRead our house rules before you write")
    assert main_text("plain <div>x<div class='ad'>no</div> y</div>", set()) == "plain\nx\ny"
    assert main_text("<p title='cut off>text", set()) == "text"


def test_repeated_text_of_articles_stays(spark):
    pages = [(i, f"http://Host.example/{i}", PAGE.format(f"n{i}"), "h") for i in range(8)]
    pages += [(20, "http://other.example/", PAGE.format("y"), "h"), (21, None, None, "h"), (22, "http://host.example/z", "", "h")]
    got = {r.page_id: r.text for r in
           extracted(spark.createDataFrame(pages, "page_id long, url string, html string, host string")).collect()}
    # Text that every article of the host repeats belongs to the article all the same.
    assert got[3] == "Big & title n3\nOnetwo n3 four\nfive é\na\nb\nRead our house rules before you write"
    assert got[20].endswith("Read our house rules before you write")
    assert got[21] == got[22] == "" and len(got) == len(pages)


def _day(n):
    return dt.datetime(2024, 1, n)


CHANGES = [("spam", "Bad.example", "add", 3), ("spam", "bad.example", "add", 4), ("spam", "bad.example", "remove", 10),
           ("spam", "bad.example", "add", 20), ("pages", "http://www.good.example/one/", "add", 1),
           ("pages", "tie.example", "add", 5), ("pages", "tie.example", "remove", 5), (None, "good.example", "add", 1),
           ("spam", None, "add", 1), ("spam", "good.example", "unknown", 1)]


def _changes(spark):
    return spark.createDataFrame([(a, b, c, _day(d)) for a, b, c, d in CHANGES],
                                 "list string, entry string, action string, changed_at timestamp")


def test_validity_intervals(spark):
    got = {(r.list, r.entry, r.valid_from, r.valid_to) for r in validity(_changes(spark)).collect()}
    assert got == {("spam", "bad.example", _day(3), _day(10)), ("spam", "bad.example", _day(20), None),
                   ("pages", "good.example/one", _day(1), None)}


@pytest.mark.parametrize("url, day, lists", [
    ("https://www.bad.example/x?q", 2, []), ("https://user@sub.bad.example:8080/x", 3, ["spam"]),
    ("http://bad.example", 9, ["spam"]), ("http://bad.example", 10, []), ("http://bad.example", 25, ["spam"]),
    ("http://notbad.example", 5, []), ("http://good.example/one?x=1", 5, ["pages"]), ("http://good.example/two", 5, []),
    ("http://tie.example", 6, []), (None, 5, []), ("http://bad.example", None, [])])
def test_captures_meet_the_list_of_their_day(spark, url, day, lists):
    captures = spark.createDataFrame([(url, day and _day(day), "e")] * 2, "url string, fetched_at timestamp, entry string")
    got = listed_captures(captures, _changes(spark))
    assert got.columns == ["url", "fetched_at", "entry", "lists"]
    assert [r.lists for r in got.collect()] == [lists, lists]
