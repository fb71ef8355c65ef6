"""Toxic documents by compression distance.

Two zstandard dictionaries are made, one of toxic and one of ordinary text.  Every word is
a window: set in a frame that both dictionaries know, it is compressed with each of them.
How short both make it tells whether the word belongs to one of the classes.  What a pair
of lengths says is calibrated on the labelled rows, and so is the score of a document,
which sums over all its words.

A dictionary holds the word beginnings that mark its class: insults come with many
endings.  A beginning marks a class if its words follow significantly more different words
there; counting predecessors instead of occurrences keeps text that was copied many
times out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import as_bytes, stored, text_or_empty, words_of

#: Stands around every word, so that short ones can be matched too.
FRAME = b"0123456789 abcdefghijklmnopqrstuvwxyz"
#: A word beyond this many bytes counts as this many.
MOST = 24
#: Shortest beginning of a word, in bytes.
STEM = 4


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str,
                    toxic_rows: int, ordinary_rows: int) -> DataFrame:
    """A bounded sample of labelled rows (text, toxic).

    Rows are taken in the order of a hash of their id.  Labels that are NULL are left
    out; a row labelled twice is toxic if either label says so.
    """
    known = labels.where("toxic IN (0, 1)").groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64(id_col)
    chosen = (known.where("toxic = 1").orderBy(order).limit(toxic_rows)
              .unionByName(known.where("toxic = 0").orderBy(order).limit(ordinary_rows)))
    texts = docs.select(id_col, text_or_empty(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), id_col).select("text", "toxic")
    return stored(rows, "toxicity-sample")


def class_stems(sample: DataFrame, marking: int, least: float = 24.0) -> tuple[list[bytes], list[bytes]]:
    """Word beginnings that mark toxic text, and those that mark ordinary text; whole words end in a space."""
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist()):
                words = words_of(text)
                if pairs := list(set(zip([b"", *words], words))):
                    before, word = zip(*pairs)
                    yield pa.record_batch([pa.array(word, pa.binary()), pa.array(before, pa.binary()),
                                           pa.array([toxic] * len(pairs), pa.int32())], names=["word", "before", "toxic"])

    pairs = sample.mapInArrow(contexts, "word binary, before binary, toxic int").distinct()
    words = stored(pairs.groupBy("word").agg(F.sum("toxic").cast("double").alias("a"),
                                             F.sum(1 - F.col("toxic")).cast("double").alias("b")), "class-words")
    a, b = F.col("a"), F.col("b")
    toxic, ordinary = (x or 0.0 for x in words.agg(F.sum(a), F.sum(b)).first())
    share = toxic / max(toxic + ordinary, 1.0)
    ends = F.sequence(F.lit(STEM), F.greatest(F.octet_length("word") + 1, F.lit(STEM)))
    whole = F.concat("word", F.lit(b" "))
    stems = (words.select(whole.alias("whole"), F.explode(ends).alias("end"), "a", "b")
             .groupBy(F.expr("substring(whole, 1, end)").alias("stem")).agg(F.sum("a").alias("a"), F.sum("b").alias("b")))

    def part(n: Column, expected: float) -> Column:
        return F.when(n > 0, n * F.log(n / ((a + b) * F.lit(max(expected, 1e-9))))).otherwise(0.0)

    marks = (stems.withColumn("strength", 2 * (part(a, share) + part(b, 1 - share))).where(F.col("strength") > least)
             .withColumn("odds", a * (1 - share) / (b * share + 1e-9)))
    strongest = F.desc("strength"), F.length("stem"), "stem"
    return tuple(_apart(marks.where(odds).orderBy(*strongest).limit(marking)) for odds in ("odds > 3", "odds < 1 / 3D"))


def _apart(rows: DataFrame) -> list[bytes]:
    """The strongest stems of which none begins another, weakest first: zstandard reaches the end with the shortest codes."""
    kept: list[bytes] = []
    for stem in (bytes(r["stem"]) for r in rows.collect()):
        if not any(stem.startswith(k) or k.startswith(stem) for k in kept):
            kept.append(stem)
    return kept[::-1]


@dataclass
class WordLengths:
    """How many bytes each dictionary needs for a word, as one number: a cell of a table of both lengths."""

    toxic: list[bytes]
    ordinary: list[bytes]
    level: int = 6

    def __getstate__(self):
        return self.toxic, self.ordinary, self.level

    def __setstate__(self, state):
        self.__init__(*state)

    def __post_init__(self):
        self.compress = [self._compressor(stems) for stems in (self.ordinary, self.toxic)]
        self.frame = [len(compress(FRAME + b" " + FRAME)) for compress in self.compress]

    def _compressor(self, stems: list[bytes]):
        settings = zstandard.ZstdCompressionParameters.from_level(
            self.level, min_match=5, write_content_size=False, write_dict_id=False, write_checksum=False)
        content = zstandard.ZstdCompressionDict(b" %b %b" % (b" ".join(stems), FRAME), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress

    def cell(self, word: bytes) -> int:
        window = b"%b %b %b" % (FRAME, word, FRAME)
        ordinary, toxic = (min(max(len(c(window)) - f, 0), MOST) for c, f in zip(self.compress, self.frame))
        return ordinary * (MOST + 1) + toxic


@dataclass
class ToxicityModel:
    lengths: WordLengths
    evidence: np.ndarray
    slope: float
    offset: float
    remember: int = 1_000_000

    def __post_init__(self):
        self.known: dict[bytes, float] = {}

    def score(self, text: bytes) -> float:
        """Probability that the text is toxic, where both classes are alike common."""
        words = words_of(text)
        if len(self.known) > self.remember:
            self.known = {}
        for word in set(words).difference(self.known):
            self.known[word] = float(self.evidence[self.lengths.cell(word)])
        return float(_logistic(self.slope * _bounded(sum(map(self.known.__getitem__, words))) + self.offset))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _bounded(evidence):
    return np.clip(evidence, -20, 20)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 30) -> tuple[float, float]:
    """Slope and offset of a weighted logistic fit, lightly held towards zero."""
    design, beta = np.stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(rounds):
        p = _logistic(beta @ design)
        slope = design @ (weight * (y - p)) - np.array([0.1, 0.01]) * beta
        bend = (design * (weight * p * (1 - p))) @ design.T + np.diag([0.1, 0.01])
        beta = beta + np.clip(np.linalg.solve(bend, slope), -3, 3)
    return float(beta[0]), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_rows: int = 2_000,
          ordinary_rows: int = 6_000, marking: int = 2_000, caution: float = 2.0) -> ToxicityModel:
    """Fit dictionaries, evidence and calibration on a bounded sample of labelled rows.

    ``labels`` has ``id_col`` and ``toxic`` (0 or 1).  At most ``toxic_rows`` and
    ``ordinary_rows`` labelled documents are used, whole.  In the calibration the toxic
    ones together weigh ``caution`` times as much as the ordinary ones.  Without labels
    every text scores one half; with one class only, scores follow that class.
    """
    sample = training_sample(docs, labels, id_col, text_col, toxic_rows, ordinary_rows)
    lengths = WordLengths(*class_stems(sample, marking))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique([lengths.cell(w) for w in words_of(t)], return_counts=True) for t in as_bytes(batch.column(0))]
            cells, counts = ([x.astype(np.int64).tolist() for x in part] for part in zip(*found)) if found else ([], [])
            yield pa.record_batch([pa.array(cells, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64())), batch.column(1)],
                                  names=["cells", "counts", "toxic"])

    rows = sample.mapInArrow(measure, "cells array<long>, counts array<long>, toxic int").collect()
    y = np.array([r["toxic"] for r in rows], float)
    seen = np.zeros((2, (MOST + 1) ** 2))
    for r in rows:
        seen[r["toxic"], r["cells"]] += r["counts"]
    # Ten words as in all texts together are added to both classes, so that what was never seen says nothing.
    usual = 10 * (seen.sum(0) + 1e-9) / (seen.sum() + 1e-9)
    ordinary, toxic = (np.log((n + usual) / (n.sum() + 10)) for n in seen)
    evidence = toxic - ordinary
    x = np.array([evidence[r["cells"]] @ np.array(r["counts"], float) if r["cells"] else 0.0 for r in rows])
    weight = np.where(y == 1, caution / max(y.sum(), 1), 1 / max((1 - y).sum(), 1))
    slope, offset = fit_logistic(_bounded(x), y, weight / max(weight.sum(), 1e-9) * len(y))
    return ToxicityModel(lengths, evidence, slope, offset)


def toxicity(model: ToxicityModel, text_col: str = "text") -> Column:
    """Score of the whole text, 0 to 1; NULL counts as the empty text, which has no evidence."""
    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([model.score(t) for t in as_bytes(column)], pa.float64())
    return score(text_or_empty(text_col))
