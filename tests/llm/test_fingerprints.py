"""Fingerprints against the exact share of common shingles. All texts are made up for the tests."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from reelflow.llm.fingerprints import fingerprint, likeness


def _shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_is_the_share_of_common_shingles(spark):
    rng = random.Random(3)
    pairs = []
    for _ in range(400):
        size = rng.choice([8, 30, 120, 500, 2000])
        words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        cut = rng.randrange(size + 1)
        pairs.append((" ".join(words), " ".join(words[:cut] + [f"v{rng.randrange(10**6)}" for _ in range(size - cut)])))
    got = spark.createDataFrame(pairs, "a string, b string").select(
        likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()
    exact = [len(_shingles(a) & _shingles(b)) / len(_shingles(a) | _shingles(b)) for a, b in pairs]
    errors = np.array([g[0] for g in got]) - exact
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.035
    # Where two of only a handful of shingles fall into one bin, one of them is lost.
    few = np.array([len(a.split()) < 100 for a, _ in pairs])
    assert abs(errors[~few]).max() < 0.15 and abs(errors[few]).max() < 0.3


def test_odd_texts(spark):
    texts = [None, "", "!!", "one", "Two words", "two, WORDS", "x" * 100_000, "é " * 50_000, "汉 字"]
    prints = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(fingerprint(F.col("t"))).collect()]
    assert all(re.fullmatch("[0-9a-f]{256}", p) for p in prints)
    assert prints[0] == prints[1] and prints[4] == prints[5] and len(set(prints)) == 7
    near = spark.createDataFrame([(prints[0], p) for p in prints], "a string, b string").select(likeness(F.col("a"), F.col("b")))
    near = [r[0] for r in near.collect()]
    assert near[:2] == [1.0, 1.0] and max(near[2:]) < 0.15
