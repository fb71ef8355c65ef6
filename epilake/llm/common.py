"""Helpers the corpus operators share: text access in tasks, folds, stored tables."""

from __future__ import annotations

import string
import uuid
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.plans.warehouse import shared_dir

#: Lower-cases A-Z and leaves every other byte of a UTF-8 text alone.
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())

#: The same, with every ASCII character but letters and digits turned into a space.
WORDS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in LOWER)


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(WORDS).split()


def text_or_empty(name: str) -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 texts of an Arrow column, NULL as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def fold_of(id_col: str, folds: int) -> Column:
    """Stable fold of a row: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def new_folder(spark, name: str) -> str:
    """Path of a fresh folder for intermediate data under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def remove_folder(spark, path: str) -> None:
    """Delete a folder that this run made by :func:`new_folder` and needs no more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Cuts the lineage and survives the loss of executors; used where a result feeds
    several later steps.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Token ids are packed as little-endian numbers of so many bytes.
ID_BYTES = 4


class WordMemory:
    """Packed token ids of words, each encoded once and remembered.

    At most about ``remember`` words are held at a time.
    """

    def __init__(self, remember: int = 1_000_000):
        self.remember, self.known = remember, {}

    def learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's ids begin, with the end."""
        raise NotImplementedError

    def encode(self, words: list[bytes]) -> bytes:
        ids = list(map(self.known.get, words))
        holes, at = [], -1
        with suppress(ValueError):
            while True:
                at = ids.index(None, at + 1)
                holes.append(at)
        if holes:
            if len(self.known) > self.remember:
                self.known = {}
            new = list({words[at] for at in holes})
            found, starts = self.learn([w.decode() for w in new])
            packed, cuts = found.astype("<u4").tobytes(), (ID_BYTES * starts).tolist()
            self.known.update(zip(new, map(packed.__getitem__, map(slice, cuts, cuts[1:]))))
            for at in holes:
                ids[at] = self.known[words[at]]
        return b"".join(ids)
