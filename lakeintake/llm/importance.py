"""Importance resampling: keeps the documents that a model of good text explains better than a model of all text.

Both models are bags of hashed word n-grams. A document's log ratio under the two is its importance
weight, and Gumbel noise on top turns "the k largest" into a weighted sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.llm.hashing import Slices
from lakeintake.session import work_dir

SPACE, WORD, MARK = 0, 1, 2
KINDS = np.array([SPACE if chr(b).isspace() else WORD if chr(b).isalnum() else MARK for b in range(256)], np.int8)
KINDS[128:] = WORD  # parts of letters beyond ASCII
BUCKETS = 1 << 14
REPEATED = 0  # the bucket of a word that follows itself
LABELLED_ROWS = 20_000
PRIOR = 10
FEW = 10_000


def ngram_buckets(text: str | None) -> np.ndarray:
    """Buckets of a text's words, runs of marks, and pairs of neighbours."""
    data = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    kinds = KINDS[data]
    starts = np.flatnonzero(np.diff(kinds, prepend=SPACE))
    ends = np.append(starts[1:], len(data))[: len(starts)]
    tokens = kinds[starts] != SPACE
    single = Slices(data).hashes(starts[tokens], ends[tokens])
    pairs = (single[:-1] * np.uint64(31) + single[1:]) % np.uint64(BUCKETS - 1) + np.uint64(1)
    pairs[single[:-1] == single[1:]] = REPEATED
    return np.concatenate((single % np.uint64(BUCKETS - 1) + np.uint64(1), pairs)).astype(np.int64)


def labelled_sample(docs: DataFrame, labels: DataFrame, id: str) -> DataFrame:
    """``docs`` with ``good``: true or false for labelled rows in the sample, null for all others.

    At most LABELLED_ROWS labels are used, those whose hashed ids are smallest, so they can be sent to
    every task whatever the number of documents.
    """
    known = labels.where("quality IN (0, 1)").groupBy(id).agg(F.max(F.col("quality") == 1).alias("good"))
    known = known.orderBy(F.xxhash64(id)).limit(LABELLED_ROWS)
    return docs.join(F.broadcast(known), id, "left")


def log_ratios(labelled: DataFrame, text: str) -> np.ndarray:
    """Per bucket: log of its share of the good sample over its share of all documents.

    PRIOR is added to both counts, so n-grams too rare to tell say little either way.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        good, every = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value, is_good in zip(batch["text"], batch["good"]):
                found = np.bincount(ngram_buckets(value), minlength=BUCKETS)
                every += found
                if is_good is True:
                    good += found
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "good": good, "every": every})

    parts = labelled.select(F.col(text).alias("text"), "good").mapInPandas(count, "bucket int, good long, every long")
    totals = parts.groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("every").alias("every")).toPandas()
    counts = np.zeros((2, BUCKETS))
    counts[:, totals["bucket"]] = totals[["good", "every"]].to_numpy().T
    expected = counts[1] * counts[0].sum() / max(counts[1].sum(), 1)
    return np.log((counts[0] + PRIOR) / (expected + PRIOR))


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """A document's log importance weight; null and empty texts have 0."""

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array([float(ratios[ngram_buckets(value.as_py())].sum()) for value in texts], pa.float64())

    return weigh(text)


def separating_weight(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that parts good from bad rows with the smallest sum of both error rates.

    Without rows of both kinds nothing can be told apart and everything counts as good.
    """
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights)
    lost = np.cumsum(good[order]) / good.sum()
    caught = np.cumsum(~good[order]) / (~good).sum()
    best = int(np.argmax(caught - lost))
    above = weights[order][min(best + 1, len(order) - 1)]
    return float((weights[order][best] + above) / 2)


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """Exact k-th largest value, by counting ever narrower ranges; few values reach the caller's memory."""
    low, high = rows.agg(F.min(column), F.max(column)).head()
    if low is None or k <= 0:
        return np.inf
    while True:
        inside = rows.where(F.col(column).between(low, high))
        edges = np.unique(np.linspace(low, high, 1001))
        step = F.greatest(F.lit(0), F.least(F.lit(999), F.floor((F.col(column) - low) / max(high - low, 1e-300) * 1000)))
        counted = inside.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min(column), F.max(column))
        for _, n, least, most in sorted(counted.collect(), reverse=True):
            if k <= n:
                break
            k -= n
        if least == most or len(edges) < 3:
            return least
        low, high = least, most
        if n <= FEW:
            values = inside.where(F.col(column).between(low, high)).select(column).toPandas()[column]
            return float(np.sort(values)[-k])


def resample(docs: DataFrame, labels: DataFrame, id: str, text: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Weighs all documents and keeps the most important ones.

    Returns ``docs`` without the rejected rows, and ``id``, ``log_weight`` and ``kept`` of every row. As many
    documents are kept as weigh more than what best parts good from bad labelled rows. The noise depends
    on the id alone, so a rerun keeps the same ones; equal keys at the border are all kept.
    """
    work_dir(docs.sparkSession)
    labelled = labelled_sample(docs.select(id, text), labels, id)
    ratios = log_ratios(labelled, text)
    weight = log_weight(F.col(text), ratios)
    uniform = (F.pmod(F.xxhash64(F.col(id), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    gumbel = -F.log(-F.log(uniform))
    rows = labelled.select(id, "good", weight.alias("log_weight")).withColumn("key", F.col("log_weight") + gumbel)
    rows = rows.checkpoint()
    known = rows.where("good IS NOT NULL").select("log_weight", "good").toPandas()
    least = separating_weight(known["log_weight"].to_numpy(float), known["good"].to_numpy(bool))
    border = kth_largest(rows, "key", rows.where(F.col("log_weight") > least).count())
    kept = docs.where(weight + gumbel >= border)
    return kept, rows.select(id, "log_weight", (F.col("key") >= border).alias("kept"))
