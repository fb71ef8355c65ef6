"""Importance resampling of documents towards a target text.

Two generative models give the probability of a text as a bag of hashed word and
word-pair features: one of the target text, one of the whole raw corpus.  A document's
log importance weight is the log of their ratio.  Adding Gumbel noise to the weights and
keeping the largest is sampling without replacement in proportion to the weights.

A word that repeats the one before it is a feature of its own, whatever the word: a text
that says one common word over and over has no rare features, but it is no good text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import LOWER, as_bytes, stored, text_or_empty

#: Buckets of hashed features; the last one counts repeated words.
BUCKETS = 10_001
#: The Gumbel noise of a billion documents is rarely larger.
NOISE = 20.0
#: Words, and runs of punctuation.
TOKENS = re.compile(rb"[0-9a-z\x80-\xff]+|[^\s0-9a-z\x80-\xff]+")


def features(text: bytes) -> np.ndarray:
    """Buckets of all words, punctuation runs, neighbouring pairs and repetitions of the whole text."""
    tokens = TOKENS.findall(text.translate(LOWER))
    words = np.fromiter(map(zlib.crc32, tokens), np.uint64, len(tokens))
    pairs = words[:-1] * np.uint64(0x9E3779B1) + words[1:] * np.uint64(0x85EBCA77)
    hashed = np.concatenate([words, pairs >> np.uint64(7)]) % np.uint64(BUCKETS - 1)
    return np.concatenate([hashed, np.full(np.count_nonzero(words[1:] == words[:-1]), BUCKETS - 1, np.uint64)])


def feature_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Occurrences of every feature bucket over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                total += np.bincount(features(text).astype(np.int64), minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    out = np.zeros(BUCKETS)
    counted = docs.select(text_or_empty(text_col)).mapInArrow(count, "bucket long, n long")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def log_ratio(target: np.ndarray, raw: np.ndarray, prior: float = 10.0) -> np.ndarray:
    """Log probability ratio of each feature, target over raw.

    The target model starts from the raw one with ``prior`` occurrences per bucket, so
    that features the target text is too small to judge count as neutral.
    """
    raw_p = (raw + 1) / (raw.sum() + BUCKETS)
    strength = prior * BUCKETS
    return np.log((target + strength * raw_p) / (target.sum() + strength)) - np.log(raw_p)


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The value that parts good from bad with the smallest sum of both error shares."""
    edges = np.unique(np.concatenate([good, bad]))
    lost = np.searchsorted(np.sort(good), edges, "right") / len(good)
    passed = 1 - np.searchsorted(np.sort(bad), edges, "right") / len(bad)
    at = int(np.argmin(lost + passed))
    return float(edges[at:at + 2].mean())


def kth_largest(values: DataFrame, name: str, k: int, few: int = 10_000) -> float:
    """The k-th largest value of a column, found by counting in ever narrower bins."""
    low, high = values.agg(F.min(name), F.max(name)).first()
    while low < high and values.where(F.col(name).between(low, high)).count() > few:
        width = (high - low) / 1000
        place = F.least(F.floor((F.col(name) - low) / width), F.lit(999))
        bins = {r[0]: r[1] for r in values.where(F.col(name).between(low, high)).groupBy(place).count().collect()}
        for place in sorted(bins, reverse=True):
            if k <= bins[place]:
                break
            k -= bins[place]
        inside = values.where(F.col(name).between(low, high)).where(
            F.least(F.floor((F.col(name) - low) / width), F.lit(999)) == place)
        if (edges := tuple(inside.agg(F.min(name), F.max(name)).first())) == (low, high):
            break
        low, high = edges
    last = values.where(F.col(name).between(low, high)).orderBy(F.desc(name)).limit(min(k, few)).select(name).collect()
    return last[-1][0]


def resample(docs: DataFrame, target: DataFrame, k: int | None = None, id_col: str = "doc_id",
             text_col: str = "text", length: int = 100, margin: float = 10.0, prior: float = 10.0, seed: int = 7,
             unwanted: DataFrame | None = None) -> DataFrame:
    """One row per document: id, log_weight, sample_key, selected.

    ``target`` holds texts of the wanted kind under ``text_col``.  log_weight is the log
    importance weight of the text, brought to ``length`` features so that long texts do
    not count for more.  sample_key adds Gumbel noise drawn from the id and ``seed``; the
    ``k`` largest keys are selected, with all rows tied for the last place.  Without
    ``k`` as many are drawn as there are documents whose weight is above ``-margin``,
    which are those that look like the target.

    ``unwanted`` holds texts of the other kind, few enough to gather their weights, as
    ``target`` then is too.  With both, documents count as wanted above the weight that
    parts the two best, and ``length`` grows until the noise does not carry the target's
    texts below it.  Empty and NULL texts have weight 0; an
    empty target makes all weights 0; ``prior`` is that of ``log_ratio``; other columns are ignored.
    """
    ratio = log_ratio(feature_counts(target, text_col), feature_counts(docs, text_col), prior)

    @F.arrow_udf("double")
    def weight(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = (features(text).astype(np.int64) for text in as_bytes(column))
            yield pa.array([float(ratio[f].mean()) if len(f) else 0.0 for f in found], pa.float64())

    if unwanted is not None:
        good, bad = (length * np.array([r[0] for r in texts.select(weight(text_or_empty(text_col))).collect()])
                     for texts in (target, unwanted))
        if len(good) and len(bad):
            margin = -best_cut(good, bad)
            clear = float(np.quantile(good, 0.01)) + margin
            scale = max(1.0, NOISE / clear) if clear > 0 else 1.0
            length, margin = length * scale, margin * scale

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    scored = stored(docs.select(id_col, (weight(text_or_empty(text_col)) * length).alias("log_weight"))
                    .withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    if k is None:
        k = scored.where(F.col("log_weight") >= -margin).count()
    cut = kth_largest(scored, "sample_key", k) if k and not scored.isEmpty() else float("inf")
    return scored.withColumn("selected", F.col("sample_key") >= cut)
