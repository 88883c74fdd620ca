"""Near copies, leaks, toxicity, licences and recurring lines against brute force or small known cases.

All texts here are made up for the tests.
"""

import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelflow.llm import licenses
from reelflow.llm.components import components, star_labels
from reelflow.llm.contamination import contaminated
from reelflow.llm.license_texts import KNOWN_TEXTS
from reelflow.llm.licenses import known_licenses, licensed
from reelflow.llm.line_templates import without_recurring_lines
from reelflow.llm.near_duplicates import near_duplicates
from reelflow.llm.toxicity import fit_severity
from reelflow.llm.words import text_shingles, word_blocks

DOCS = "doc_id long, text string, node string, band long"


def _words(rng, n, vocabulary=4000):
    digits = str.maketrans("0123456789", "abcdefghij")
    return [f"w{rng.randrange(vocabulary)}x".translate(digits) for _ in range(n)]


def _docs(spark, rows):
    """Documents with extra columns whose names clash with those used inside the operations."""
    return spark.createDataFrame([(i, t, "n", 1) for i, t in rows], DOCS)


def _shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_words_are_hashed_without_case_and_punctuation():
    texts = ["one two", "one, two!", "x one-two y", "", "«one» “two”", "word " * 200_000 + "tail", "tail"]
    found = [h[b[i]:b[i + 1]].tolist() for _, h, b in word_blocks(pa.array(texts)) for i in range(len(b) - 1)]
    assert found[0] == found[1] == found[4] == found[2][1:3]
    assert found[3] == []
    assert len(found[5]) == 200_001 and len(set(found[5])) == 2 and found[5][-1] == found[6][0]


def test_shingle_counts_equal_plain_python():
    rng = random.Random(3)
    texts = [" ".join(_words(rng, n, 6)) for n in (0, 1, 4, 5, 6, 400)]
    got = [(len(values), int(counts.sum()), words) for _, values, counts, words in text_shingles(pa.array(texts))]
    assert got == [(len(_shingles(t)), max(0, min(n, 1), n - 4), n) for t, n in zip(texts, (0, 1, 4, 5, 6, 400))]


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(200, 3), (3, 3), (200, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 60)}, 200: 3, 3: 3}


def test_star_labels_agree_around_a_centre_and_never_across_components(spark):
    edges = [(5, n) for n in (1, 3, 8, 9)] + [(20, 21), (21, 22), (22, 23), (23, 24), (24, 25)]
    got = {r.node: r.component for r in star_labels(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {got[n] for n in (1, 3, 5, 8, 9)} == {1}
    assert all(20 <= got[n] <= n for n in range(20, 26))


def test_components_without_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for base in range(40):
        words = _words(rng, rng.choice([30, 120, 600]))
        for copy in range(rng.choice([1, 2, 12])):
            edited = [w if rng.random() > 0.01 * (copy % 5) else "edited" + str(rng.random()) for w in words]
            rows.append((len(rows), " ".join(edited)))
    n = len(rows)
    rows += [(n, None), (n + 1, ""), (n + 2, "..."), (n + 3, "two words"), (n + 4, "Two  words."), (n + 5, "two")]
    sets = {i: _shingles(t) for i, t in rows}
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    borderline = set()
    for i, a in sets.items():
        for j, b in sets.items():
            similarity = len(a & b) / len(a | b) if a | b else 1.0
            if i < j and similarity >= 0.8:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
            if 0.72 < similarity < 0.86:
                borderline |= {i, j}
    got = {r.doc_id: r.group_id for r in near_duplicates(_docs(spark, rows)).collect()}
    assert set(got) == set(parent)
    clear = [i for i in got if i not in borderline]
    assert len(clear) > 60
    for i in clear:
        for j in clear:
            assert (got[i] == got[j]) == (root(i) == root(j)), (i, j)


def test_near_duplicates_of_repeated_ids_and_null_ids(spark):
    text = " ".join(f"a{i}" for i in range(50))
    other = " ".join(f"b{i}" for i in range(50))
    rows = [(5, text), (5, text), (3, text), (9, other), (9, text), (12, other), (None, text), (20, "alone here")]
    got = {r.doc_id: r.group_id for r in near_duplicates(_docs(spark, rows)).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 12: 3, 20: 20}


def test_contamination_equals_brute_force(spark):
    rng = random.Random(8)
    items = [(i, " ".join(_words(rng, n))) for i, n in enumerate([8, 12, 40, 40, 90, 300])]
    rows = []
    for i in range(60):
        words = _words(rng, rng.choice([5, 50, 3000]))
        if i % 3 == 0:
            item = items[i // 3 % len(items)][1].split()
            if i % 2:
                item[len(item) // 2] = "changed"
            at = rng.randrange(len(words))
            words[at:at] = item
        rows.append((i, " ".join(words).upper()))
    rows += [(100, None), (101, ""), (102, "tiny item"), (None, items[2][1]), (0, rows[0][1])]
    items += [(50, None), (51, ""), (52, "tiny item"), (None, rows[3][1]), items[0]]
    expected = {
        (d, i) for d, t in rows for i, x in items
        if d is not None and i is not None and _shingles(x) and len(_shingles(x) & _shingles(t)) >= 0.8 * len(_shingles(x))}
    found = contaminated(_docs(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(expected) and {(r.doc_id, r.item_id) for r in found} == expected
    assert len(expected) > 10


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(2)
    bad = ["vile", "rotten", "foul"]

    def text(toxic):
        words = _words(rng, rng.choice([12, 80, 400]), 900)
        for _ in range(max(2, len(words) // 30) if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(bad)
        return " ".join(words)

    rows = [(i, text(i % 5 == 0)) for i in range(900)]
    labels = [(i, int(i % 5 == 0)) for i in range(600)] + [(None, 1), (2, None), (10_000, 1)]
    docs = _docs(spark, rows + [(5000, None), (5001, "")])
    model = fit_severity(docs, spark.createDataFrame(labels, "doc_id long, grade int"))
    assert list(model.cuts) == sorted(model.cuts) and len(model.cuts) == 3
    severity = {r.doc_id: r.s for r in docs.select("doc_id", model.severity(F.col("text")).alias("s")).collect()}
    held_out = [i for i in range(600, 900)]
    assert sum((severity[i] >= 0.3) == (i % 5 == 0) for i in held_out) >= 0.98 * len(held_out)
    assert severity[5000] == severity[5001] < 0.1


def test_every_tied_word_is_weighed(spark):
    """Each of 600 made-up words marks few of the toxic documents."""
    rng = random.Random(3)
    docs = [(i, " ".join(_words(rng, 30, 3000) + [f"foul{rng.randrange(600)}x" for _ in range(20 * (i < 700))]))
            for i in range(3700)]
    model = fit_severity(_docs(spark, docs), spark.createDataFrame([(i, int(i < 700)) for i, _ in docs],
                                                                   "doc_id long, grade int"))
    assert 600 <= len(model.words) <= 603
    # Every word counts, also in texts of words that never met in training.
    unseen = _docs(spark, [(i, " ".join(f"foul{i + j}x" for j in range(20))) for i in range(580)])
    assert unseen.where(model.severity(F.col("text")) < 0.3).count() == 0


def test_toxicity_without_toxic_labels(spark):
    docs = _docs(spark, [(1, "a b c"), (2, "d e f")])
    for labels in ([(1, 0), (2, 0)], []):
        model = fit_severity(docs, spark.createDataFrame(labels, "doc_id long, grade int"))
        assert [round(r[0], 6) for r in docs.select(model.severity(F.col("text"))).collect()] == [0.0, 0.0]


def test_licences_in_whole_texts_and_on_lines(spark):
    mit = KNOWN_TEXTS["MIT"][0]
    rows = [
        (1, "Copyright (c) 2021 Some Body\nCopyright 2022 Other Body\n\n" + mit.upper().replace("\n", "\n * ")),
        (2, "Some text.\nreleased under the M.I.T. licence\n* Released under the MIT Licence!\nLicensed under CC BY-NC 4.0."),
        (3, "Some text released under the MIT License."), (4, None), (5, ""), (6, "\n\n"),
        (7, mit + "\nand more"), (2, "MIT License")]
    got = {(r.doc_id, r.license): (r.whole_text, r.lines) for r in licensed(_docs(spark, rows), known_licenses(spark)).collect()}
    assert got == {(1, "MIT"): (True, 0), (2, "MIT"): (True, 2), (2, "CC-BY-NC-4.0"): (False, 1)}


def test_full_licence_texts(spark):
    folder = Path(licenses.__file__).parent / "full_licenses"
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "MPL-2.0"]
    texts = [(folder / f"{name}.txt").read_text("utf-8") for name in names]
    texts = [t.replace("Copyright [yyyy] [name of copyright owner]", "Copyright 2020 Some Body") for t in texts]
    rows = [(i, "Copyright (c) 2021 Some Body\n\n" + text) for i, text in enumerate(texts)]
    rows += [(100 + i, text[: len(text) // 2]) for i, text in enumerate(texts)]
    got = licensed(_docs(spark, rows), known_licenses(spark)).where("whole_text").collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate(names))


def _lines_docs():
    rng = random.Random(4)
    passage = " ".join(_words(rng, 60))
    rows = []
    for i in range(8):
        own = [" ".join(_words(rng, 12)).replace("w", "v") for _ in range(4)]
        own[2:2] = [passage]
        own += [f"Posted by reader number {i * 37} on this site", "", "Yes."]
        rows.append((i, "\n".join(own)))
    copied = "\n".join(" ".join(_words(rng, 20)) for _ in range(5))
    rows += [(20 + i, copied) for i in range(6)]
    rows += [(30 + i, copied + f"\nlast words differ in copy {'abcdef'[i]} of it") for i in range(6)]
    return passage, rows


def test_recurring_lines_go_and_copies_stay(spark):
    passage, rows = _lines_docs()
    rows += [(90, None), (91, ""), (92, passage), (0, rows[0][1])]
    docs = _docs(spark, rows)
    got = without_recurring_lines(docs)
    assert got.columns == docs.columns
    texts = {}
    for r in got.collect():
        texts.setdefault(r.doc_id, []).append(r.text)
    assert len(texts[0]) == 2 and texts[0][0] == texts[0][1]
    for i, text in rows:
        if i is not None and i < 8:
            expected = [line for line in text.split("\n") if line != passage and not line.startswith("Posted")]
            assert texts[i][0].split("\n") == expected
        elif i < 90:
            assert texts[i] == [text]
    assert texts[90] == [None] and texts[91] == [""] and texts[92] == [""]


def test_passages_of_unrelated_documents_go_among_many_edited_copies(spark):
    rng = random.Random(8)
    passage = [" ".join(_words(rng, 9)) for _ in range(4)]

    def own(n):
        return [" ".join(_words(rng, 12)) for _ in range(n)]

    rows = [(i, own(3) + passage + own(2 * (i % 2))) for i in range(10)]
    copied = own(12) + passage + own(8)
    for i in range(60):
        lines = [line.split(" ") for line in copied]
        for at in rng.sample([*range(12), *range(16, 24)], 3):
            lines[at][rng.randrange(len(lines[at]))] = f"edit{'abcdefghij'[i % 10]}{'klmnop'[i // 10]}"
        rows.append((100 + i, [" ".join(words) for words in lines]))
    got = {r.doc_id: r.text for r in without_recurring_lines(_docs(spark, [(i, "\n".join(t)) for i, t in rows])).collect()}
    for i, lines in rows:
        assert got[i].split("\n") == [line for line in lines if line not in passage]


@pytest.mark.parametrize("operation", ["near", "lines", "leaks", "licences"])
def test_empty_tables(spark, operation):
    empty = _docs(spark, []).where("doc_id > 0")
    items = spark.createDataFrame([], "item_id long, text string")
    got = {"near": lambda: near_duplicates(empty), "lines": lambda: without_recurring_lines(empty),
           "leaks": lambda: contaminated(empty, items), "licences": lambda: licensed(empty, known_licenses(spark))}
    assert got[operation]().count() == 0
