"""Severity of toxic text by ordinal regression on the words of a document.

A cumulative-link model predicts ordered grades 0, 1, 2 ...: the chance of
grade ``j`` or worse is ``sigmoid(w . x - cut[j])``. All grades share the word
weights ``w`` and differ only in their cut. The reported severity is the
expected grade, the sum of those chances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import stored
from reelflow.llm.words import folded, word_blocks

#: Labelled documents used for fitting, at most. They are chosen by a hash of their id.
SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class SeverityModel:
    """Word hashes in ascending order, their weights, and one cut per grade above 0."""

    words: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def severity(self, text: Column) -> Column:
        """The expected grade of a text; an empty or NULL text has no words."""
        words, weights, cuts = self.words, self.weights, self.cuts

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            out = np.zeros(len(texts))
            for rows, found in _weighed_words(texts, words):
                np.add.at(out, rows, weights[found])
            return pa.array(_chances(out, cuts).sum(axis=1))

        return score(folded(text))


def _weighed_words(texts: pa.Array, words: np.ndarray):
    """Per block of texts: pairs of text position and index of a weighed word it holds."""
    known = np.zeros(1 << 16, bool)
    known[words >> np.uint64(48)] = True
    for first, hashes, bounds in word_blocks(texts):
        at = np.flatnonzero(known[hashes >> np.uint64(48)])
        if len(at):
            index = np.minimum(np.searchsorted(words, hashes[at]), len(words) - 1)
            same = words[index] == hashes[at]
            row = np.searchsorted(bounds, at[same], side="right") - 1
            pair = np.unique(row * len(words) + index[same])
            yield first + pair // len(words), pair % len(words)


def _chances(score: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score[:, None] - cuts, -40, 40)))


def _distinct_words(batches):
    for batch in batches:
        rows = []
        for _, hashes, bounds in word_blocks(batch.column(0)):
            rows += [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.list_(pa.int64()))], ["grade", "words"])


def _vocabulary(rows: DataFrame) -> np.ndarray:
    """All words tied to grades above 0, by the log-likelihood ratio of their document counts.

    The more words there are, the more of them look tied by chance, so the
    least ratio grows with the logarithm of their number: about one word in a
    hundred such fits is there by chance.
    """
    bad = F.count_if(F.col("grade") > 0)
    totals = rows.agg(F.count("*").alias("n"), bad.alias("bad")).first()
    if not totals.bad or totals.bad == totals.n:
        return np.zeros(0, np.uint64)
    share = totals.bad / totals.n
    tried = rows.select(F.explode("words").alias("word")).agg(F.approx_count_distinct("word")).first()[0]
    least = np.log(100.0 * max(tried, 1))
    n, k = F.col("n"), F.col("bad")
    ratio = k * F.log(k / (n * share)) + F.when(n > k, (n - k) * F.log((n - k) / (n * (1 - share)))).otherwise(0.0)
    tied = (rows.select("grade", F.explode("words").alias("word")).groupBy("word")
            .agg(F.count("*").alias("n"), bad.alias("bad"))
            .where((k >= max(3, totals.bad // 200)) & (k > n * share) & (ratio > float(least))).select("word").toArrow())
    return np.sort(tied["word"].to_numpy().astype(np.int64).view(np.uint64))


def _fit(row: np.ndarray, word: np.ndarray, words: int, grade: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered cuts by gradient descent with momentum on the penalised likelihood.

    Row ``row[i]`` holds word ``word[i]``, and ``grade`` has every row's grade. The cuts are the first one plus positive steps, which keeps them ordered.
    """
    n, grades = len(grade), int(grade.max())
    theta = np.zeros(words + grades)
    theta[words] = 2.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, 801):
        w, free = theta[:words], theta[words:]
        cuts = np.cumsum(np.concatenate((free[:1], np.exp(free[1:]))))
        score = np.bincount(row, w[word], n)
        p = np.hstack((np.ones((n, 1)), _chances(score, cuts), np.zeros((n, 1))))
        at = np.arange(n)
        upper, lower = p[at, grade], p[at, grade + 1]
        mass = np.maximum(upper - lower, 1e-12)
        slope_upper, slope_lower = upper * (1 - upper) / mass, lower * (1 - lower) / mass
        g_w = -np.bincount(word, (slope_upper - slope_lower)[row], words) / n + 1e-4 * w
        g_cut = np.array([slope_upper[grade == j].sum() - slope_lower[grade == j - 1].sum()
                          for j in range(1, grades + 1)]) / n
        later = np.cumsum(g_cut[::-1])[::-1]
        gradient = np.concatenate((g_w, later[:1], later[1:] * np.exp(free[1:])))
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    free = theta[words:]
    return theta[:words], np.cumsum(np.concatenate((free[:1], np.exp(free[1:]))))


def fit_severity(docs: DataFrame, grades: DataFrame) -> SeverityModel:
    """Fit the model on labelled documents.

    ``docs`` has ``doc_id`` and ``text``; ``grades`` has ``doc_id`` and an
    integer ``grade`` from 0 (clean) up. Where the labels only say toxic (1) or
    not, the toxic documents are graded 1 to 3 by thirds of how many different
    words tied to toxicity they hold.

    At most ``SAMPLE_ROWS`` labelled documents are used. NULL ids and grades
    are ignored, repeated texts count once. Without both clean and toxic rows
    every text gets severity 0.
    """
    sample = (grades.where("doc_id is not null and grade is not null")
              .groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    rows = stored(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .groupBy(folded(F.col("text")).alias("text")).agg(F.max("grade").alias("grade"))
        .mapInArrow(_distinct_words, "grade int, words array<long>"), "severity-sample")
    words = _vocabulary(rows)
    if not len(words):
        return SeverityModel(words, np.zeros(0), np.array([40.0]))
    known = F.split(F.lit(",".join(map(str, words.view(np.int64)))), ",").cast("array<long>")
    table = rows.select("grade", F.array_intersect("words", known).alias("words")).toArrow()
    grade = table["grade"].to_numpy()
    found = table["words"].combine_chunks()
    held = np.diff(found.offsets.to_numpy())
    row = np.repeat(np.arange(len(grade)), held)
    word = np.searchsorted(words, found.values.to_numpy().view(np.uint64))
    if grade.max() == 1:
        thirds = np.quantile(held[grade == 1], [1 / 3, 2 / 3])
        grade = np.where(grade == 1, 1 + np.searchsorted(thirds, held), 0)
    return SeverityModel(words, *_fit(row, word, len(words), grade))
