"""Packing of tokenized documents into fixed-length training sequences.

Bounded-space online packing: each task reads its documents once and keeps a fixed
number of open windows.  What is left of a document after its full windows goes to the
open window that it fills best.  When none has room and no more may be opened, the
fullest one is topped up with the start of the document and emitted.  At the end of the
task the windows still open are merged into full ones, and the last tokens become
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import functools
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import ID_BYTES, WordMemory, as_bytes, text_or_empty

SCHEMA = ("doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


class WordEncoder(WordMemory):
    """For tokenizers whose tokens never reach across white space."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)

    def learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # One text of all new words costs half of one text each; offsets part its ids again.
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0] + [len(w) + 1 for w in words])
        return np.array(found.ids), np.searchsorted([o[0] for o in found.offsets], starts)


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class Packer:
    """Places documents in open windows; ``take`` gives the sequences that are ready.

    A sequence is a list of pieces (document, start, ids, tokens of the document).
    """

    def __init__(self, window: int, open_windows: int, smallest_cut: int):
        self.window, self.open_windows, self.smallest_cut = window, open_windows, smallest_cut
        self.room: list[tuple[int, int]] = []  # (free tokens, window number), sorted
        self.pieces: dict[int, list] = {}
        self.made, self.ready = 0, []

    def take(self) -> list[list]:
        out, self.ready = self.ready, []
        return out

    def add(self, doc: int | None, ids: bytes) -> None:
        total = len(ids) // ID_BYTES
        start = total - total % self.window
        for at in range(0, start, self.window):
            self.ready.append([(doc, at, ids[at * ID_BYTES:(at + self.window) * ID_BYTES], total)])
        while start < total:
            fits = bisect_left(self.room, (total - start, -1))
            if fits == len(self.room) and len(self.room) < self.open_windows:
                self.made += 1
                self.pieces[self.made] = []
                free, at = self.window, self.made
            else:
                free, at = self.room.pop(fits if fits < len(self.room) else 0)
            if total - start > free < self.smallest_cut:
                self.ready.append(self.pieces.pop(at))
                continue
            end = min(total, start + free)
            self.pieces[at].append((doc, start, ids[start * ID_BYTES:end * ID_BYTES], total))
            free, start = free - (end - start), end
            if free:
                insort(self.room, (free, at))
            else:
                self.ready.append(self.pieces.pop(at))

    def finish(self) -> None:
        """Merge the windows still open; the rest is cut into lengths of powers of two."""
        left = sum(self.window - free for free, _ in self.room)
        lengths = [self.window] * (left // self.window)
        lengths += [1 << b for b in reversed(range(self.window.bit_length())) if left % self.window >> b & 1]
        sequence, need = [], iter(lengths)
        room = next(need, 0)
        for doc, start, ids, total in chain.from_iterable(self.pieces[at] for _, at in self.room):
            while ids:
                part, ids = ids[:room * ID_BYTES], ids[room * ID_BYTES:]
                sequence.append((doc, start, part, total))
                start, room = start + len(part) // ID_BYTES, room - len(part) // ID_BYTES
                if not room:
                    self.ready.append(sequence)
                    sequence, room = [], next(need, 0)
        self.room, self.pieces = [], {}


def _rows(sequences: list[list], first: int) -> pa.RecordBatch:
    rows = []
    for number, pieces in enumerate(sequences, first):
        offset = 0
        for doc, start, ids, total in pieces:
            rows.append((doc, start, ids, total, number, offset))
            offset += len(ids) // ID_BYTES
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    names = ("doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset")
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 2048, end_id: int = 1, open_windows: int = 64, smallest_cut: int = 16) -> DataFrame:
    """One row per piece: doc_id, start, ids, doc_tokens, sequence_id, offset.

    A document is the ids of its whole text followed by ``end_id``; ``ids`` holds them
    packed as little-endian 32-bit numbers.  Every id lies in exactly one piece.  A
    document is cut only where it is longer than a window or tops one up, and never to
    fill fewer than ``smallest_cut`` tokens: such a window is left to be padded.  NULL
    and empty texts give the end id alone; repeated rows are packed as often as they
    occur; an empty table gives no piece.  Other columns are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(tokenizer_path), Packer(window, open_windows, smallest_cut)
        end, number = end_id.to_bytes(ID_BYTES, "little"), TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                packer.add(doc, encoder.encode(text.split()) + end)
                if len(packer.ready) >= 500:
                    yield _rows(sequences := packer.take(), number)
                    number += len(sequences)
        packer.finish()
        if packer.ready:
            yield _rows(packer.take(), number)

    return docs.select(F.col(id_col).cast("long"), text_or_empty(text_col)).mapInArrow(pack, SCHEMA)
