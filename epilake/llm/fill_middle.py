"""Fill-in-the-middle training texts, cut by a learned rank index.

A text is cut after so many characters, but its UTF-8 bytes are what is stored, and
characters take one to four of them.  The rank index of a text learns where its characters
begin: line segments are fitted to all boundary offsets, each as long as its error stays
within a bound, and what a line misses is kept as a small residual.  A cut is predicted by
its segment and corrected by its residual, which makes it exact.

The text is then written as prefix, suffix and middle, each behind a mark, so that a model
learns to fill the middle from both sides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import as_bytes, text_or_empty

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Offsets lie at most this far from their segment's line, so that residuals fit one byte.
MOST_ERROR = 100


def boundaries(text: bytes) -> np.ndarray:
    """Byte offset of every character of a UTF-8 text, and of its end."""
    units = np.frombuffer(text, np.uint8)
    return np.append(np.flatnonzero(units & 0xC0 != 0x80), len(units))


def fit_line(offsets: np.ndarray, first: int, error: float) -> tuple[int, float]:
    """End and slope of the longest line from offset ``first`` on that misses none by more than ``error``."""
    least, most, end, block = 0.0, np.inf, first + 1, 256
    while end < len(offsets):
        ranks = np.arange(end, min(end + block, len(offsets)))
        run, rise = ranks - first, offsets[ranks] - offsets[first]
        lows = np.maximum.accumulate(np.maximum((rise - error) / run, least))
        highs = np.minimum.accumulate(np.minimum((rise + error) / run, most))
        fitting = int(np.searchsorted(lows > highs, True))
        if fitting:
            least, most = lows[fitting - 1], highs[fitting - 1]
        end, block = end + fitting, 2 * block
        if fitting < len(ranks):
            break
    return end, (least + most) / 2 if most < np.inf else 0.0


class RankIndex:
    """Finds the byte offset of any character of a text."""

    def __init__(self, text: bytes, error: float = MOST_ERROR / 2):
        offsets = boundaries(text)
        self.characters = len(offsets) - 1
        firsts, slopes, at = [], [], 0
        while at < len(offsets):
            firsts.append(at)
            at, slope = fit_line(offsets, at, error)
            slopes.append(slope)
        self.firsts, self.slopes = np.array(firsts), np.array(slopes)
        self.starts = offsets[self.firsts]
        self.residuals = (offsets - self.predict(np.arange(len(offsets)))).astype(np.int8)

    def predict(self, ranks):
        """Offsets by the segments' lines alone."""
        segment = np.searchsorted(self.firsts, ranks, side="right") - 1
        return self.starts[segment] + np.rint(self.slopes[segment] * (ranks - self.firsts[segment])).astype(np.int64)

    def offset(self, rank: int) -> int:
        return int(self.predict(rank)) + int(self.residuals[rank])


def rearrange(text: bytes, draws: tuple[int, ...], plain_percent: int, suffix_first_percent: int) -> dict:
    """Form, lengths and output of one text, given four random numbers."""
    index = RankIndex(text)
    n = index.characters
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 - plain_percent:
        return {"n": n, "form": "plain", "output": text}
    first, second = sorted(d % (n + 1) for d in draws[:2])
    one, two = index.offset(first), index.offset(second)
    prefix, middle, suffix = PREFIX + text[:one], MIDDLE + text[one:two], SUFFIX + text[two:]
    suffix_first = draws[3] % 100 < suffix_first_percent
    return {"n": n, "form": "spm" if suffix_first else "psm", "prefix_chars": first, "middle_chars": second - first,
            "output": (suffix + prefix if suffix_first else prefix + suffix) + middle}


def restored(output: bytes, form: str) -> bytes:
    """The original text of an output."""
    if form == "plain":
        return output
    rest, _, middle = output.partition(MIDDLE)
    marks = (SUFFIX, PREFIX) if form == "spm" else (PREFIX, SUFFIX)
    parts = dict(zip(marks, rest[len(marks[0]):].split(marks[1], 1)))
    return parts[PREFIX] + middle + parts[SUFFIX]


def restore_text(output: Column | str, form: Column | str) -> Column:
    """The original text of every output."""
    @F.arrow_udf("string")
    def restore(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in columns:
            texts = map(restored, as_bytes(outputs), forms.to_pylist())
            yield pa.array(list(texts), pa.binary()).cast(pa.string())
    return restore(output, form)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document: id, n, form, prefix_chars, middle_chars, output.

    n counts the text's characters.  ``form`` is psm (prefix, suffix, middle), spm (suffix
    first) or plain: the text as it is, for ``plain_percent`` of the documents, for empty
    ones and for those that hold a mark; their lengths are NULL.  The cuts depend only on
    the id and the seed, so repeated rows are cut alike.  NULL counts as the empty text,
    a NULL id as no digits; other columns are ignored.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(1).to_pylist(), as_bytes(batch.column(2))):
                digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
                draws = tuple(int.from_bytes(digest[at:at + 4]) for at in (0, 4, 8, 12))
                rows.append(rearrange(text, draws, plain_percent, suffix_first_percent))
            made = {name: pa.array([r.get(name) for r in rows], kind) for name, kind in
                    (("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                     ("output", pa.binary()))}
            made["output"] = made["output"].cast(pa.string())
            yield pa.record_batch({"id": batch.column(0), **made})

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"),
                       text_or_empty(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(convert, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
            .withColumnRenamed("id", id_col))
