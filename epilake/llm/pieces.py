"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

A long document is split into chunks.  At a cut, the state is the piece that covers the
character before it, which may reach into the next chunk.  A byte-pair encoding is valid
exactly if every two neighbouring pieces are the encoding of their joined text, so the
scores of a max-plus scan are 0 for an allowed step and minus infinity for any other.
Each chunk gives the matrix of its finite entries: which state at its end can be reached
from which state at its start.  The matrices of a document are combined, the one path
that reaches its end is traced back through them, and every chunk then writes its own
pieces from the two states on that path.

No piece of the vocabulary holds a space mark behind another character, so only the
words at the two ends of a chunk have to be searched.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import ID_BYTES, WordMemory, as_bytes, text_or_empty

MARK = "▁"  # stands for a space
LONGEST = 16  # characters of the longest piece
SLICE_ROWS = 50  # documents of a column that are taken apart or put together at once
START = (0, 0)


class PieceEncoder(WordMemory):
    """Whole texts by way of their words, and the steps of the scan."""

    def __init__(self, path: str):
        super().__init__(remember=300_000)
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.follows = functools.lru_cache(1 << 17)(lambda a, b: self.merge(a + b) == [a, b])

    def forget(self) -> None:
        """Drop what was remembered of a task's texts and give the memory back, as a waiting worker needs none of it."""
        self.known = {}
        self.follows.cache_clear()
        pa.default_memory_pool().release_unused()

    # Tasks that only encode whole texts or only decode need one of these tables or none.
    @functools.cached_property
    def rank(self) -> dict[str, float]:
        """Score of every piece that merging can make."""
        return {self.model.id_to_piece(i): self.model.get_score(i) for i in range(self.model.vocab_size())
                if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i))}

    @functools.cached_property
    def spelled(self) -> pa.Array:
        """What every piece stands for."""
        return pa.array([self._bytes(i) for i in range(self.model.vocab_size())], pa.binary())

    def _bytes(self, piece: int) -> bytes:
        """What a piece stands for."""
        if self.model.is_control(piece):
            return b""
        text = self.model.id_to_piece(piece)
        return bytes([int(text[3:5], 16)]) if self.model.is_byte(piece) else text.replace(MARK, " ").encode()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of whole sequences; encoding puts one space in front of each."""
        first, end = ids.offsets[0].as_py(), ids.offsets[-1].as_py()
        spelled = pa.ListArray.from_arrays(pc.subtract(ids.offsets, first), self.spelled.take(ids.values.slice(first, end - first)))
        texts = pc.binary_join(spelled, b"")
        texts = pc.if_else(pc.starts_with(texts, b" "), pc.binary_replace_slice(texts, 0, 1, b""), texts)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # some ids are bytes that make no whole character
            return pa.array([None if text is None else text.decode(errors="replace") for text in texts.to_pylist()], pa.string())

    def learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.model.encode(words, num_threads=1)
        return np.concatenate(ids), np.cumsum([0, *map(len, ids)])

    def encode_text(self, text: bytes) -> bytes:
        """Packed ids of a whole text."""
        if b"  " in text or text[:1] == b" " or text[-1:] == b" " or not text:
            return np.array(self.model.encode(text.decode()), "<u4").tobytes()
        return self.encode(text.split(b" "))

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text: neighbours merge, best score and then leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.rank.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def reach(self, text: str, start: int, end: int, stop: int) -> dict[int, int]:
        """Start of the last piece for every position up to ``stop`` that an encoding
        beginning with the piece text[start:end] can end at; start == end begins anew."""
        last = {end: start}
        for at in range(end + 1, stop + 1):
            for begin in range(max(end, at - LONGEST), at):
                piece = text[begin:at]
                if begin in last and (at - begin == 1 or piece in self.rank):
                    before = text[last[begin]:begin]
                    if self.follows(before, piece) if before else self.merge(piece) == [piece]:
                        last[at] = begin
                        break
        return last

    def transfer(self, text: str, first: int, end: int, is_last: bool) -> list[tuple]:
        """Finite entries (state at ``first``, state at ``end``) of a chunk's matrix.

        A state is how far its piece reaches back from the cut and beyond it.
        """
        cuts = [i for i in range(max(first, 1), end) if text[i] == MARK != text[i - 1]]
        limit = end if is_last else min(len(text), end + LONGEST)

        def exits(last: dict[int, int]) -> list[tuple[int, int]]:
            return [(end - begin, at - end) for at, begin in last.items() if at >= end > begin]

        common = exits(self.reach(text, cuts[-1], cuts[-1], limit)) if cuts else []
        states = [(first - a, b - first) for a in range(max(0, first - LONGEST), first)
                  for b in range(first, min(a + LONGEST, len(text)) + 1) if b - a == 1 or text[a:b] in self.rank]
        found = []
        for back, ahead in states if first else [START]:
            begin, at = first - back, first + ahead
            if not cuts:
                found += [((back, ahead), e) for e in exits(self.reach(text, begin, at, limit))]
            elif at <= cuts[0] and cuts[0] in self.reach(text, begin, at, cuts[0]):
                found += [((back, ahead), e) for e in common]
        return found

    def between(self, text: str, first: int, end: int, state: tuple, until: tuple) -> list[int]:
        """Ids of a chunk's own pieces, given the states at both of its cuts."""
        begin = first - state[0]
        # The line feed is a byte of its own, so nothing merges with what stands before it.
        ids = self.model.encode("\n" + text[begin:end + until[1]].replace(MARK, " "))[2:]
        before = text[begin:first + state[1]]
        return ids[len(self.model.encode("\n" + before.replace(MARK, " "))) - 2:] if before else ids


def slices(column: pa.Array) -> Iterator[pa.Array]:
    """A column in short parts, so that a task copies few texts at a time."""
    return (column.slice(at, SLICE_ROWS) for at in range(0, len(column), SLICE_ROWS))


@functools.lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def trace(matrices: list[list[tuple]]) -> list[tuple]:
    """The states at both cuts of every chunk on the path from start to end of a text."""
    reached, steps = {START}, []
    for matrix in matrices:
        steps.append({after: before for before, after in matrix if before in reached})
        reached = set(steps[-1])
    path, (state,) = [], reached
    for step in reversed(steps):
        path.append((step[state], state))
        state = step[state]
    return path[::-1]


def _giants(rows: DataFrame, path: str, chunk: int) -> DataFrame:
    """Packed ids (id, digest, ids) of the distinct long texts in ``rows``."""
    marked = F.concat(F.lit(MARK), F.translate("text", " ", MARK))
    size = F.lit(chunk)
    parts = (rows.select("id", "digest", marked.alias("text")).withColumn("chars", F.length("text"))
             .select("*", F.explode(F.sequence(F.lit(0), ((F.col("chars") - 1) / size).cast("int"))).alias("part"))
             .withColumn("first", F.when(F.col("part") > 0, LONGEST).otherwise(0))
             .select("id", "digest", "part", "first",
                     F.least(size, F.col("chars") - F.col("part") * size).alias("own"),
                     ((F.col("part") + 1) * size >= F.col("chars")).alias("is_last"),
                     F.expr(f"substring(text, part * {chunk} - first + 1, {chunk} + first + {LONGEST})").alias("text"))
             .dropDuplicates(["id", "digest", "part"]))
    state = "struct<back: int, ahead: int>"

    @F.arrow_udf(f"array<struct<before: {state}, after: {state}>>")
    def matrix(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        pair = pa.struct([("back", pa.int32()), ("ahead", pa.int32())])
        for text, first, own, is_last in columns:
            found = [piece_encoder(path).transfer(t, f, f + n, e) for t, f, n, e in
                     zip(*(c.to_pylist() for c in (text, first, own, is_last)))]
            yield pa.array([[{k: {"back": s[0], "ahead": s[1]} for k, s in zip(("before", "after"), step)} for step in m]
                            for m in found], pa.list_(pa.struct([("before", pair), ("after", pair)])))
        piece_encoder(path).forget()

    def combine(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        steps = [[tuple((s["back"], s["ahead"]) for s in (e["before"], e["after"])) for e in m]
                 for m in table.column("steps").to_pylist()]
        states = [[*a, *b] for a, b in trace(steps)]
        return table.drop_columns("steps").append_column("states", pa.array(states, pa.list_(pa.int32())))

    @F.arrow_udf("array<int>")
    def write(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for text, first, own, states in columns:
            yield pa.array([piece_encoder(path).between(t, f, f + n, tuple(s[:2]), tuple(s[2:])) for t, f, n, s in
                            zip(*(c.to_pylist() for c in (text, first, own, states)))], pa.list_(pa.int32()))

    traced = (parts.select("id", "digest", "part", matrix("text", "first", "own", "is_last").alias("steps"))
              .groupBy("id", "digest").applyInArrow(combine, "id long, digest long, part int, states array<int>"))
    written = parts.join(traced, ["id", "digest", "part"]).select(
        "id", "digest", F.struct("part", write("text", "first", "own", "states").alias("ids")).alias("piece"))
    return written.groupBy("id", "digest").agg(F.flatten(F.array_sort(F.collect_list("piece")).getField("ids")).alias("ids"))


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                  chunk: int = 32_768) -> DataFrame:
    """One row per document: id, ids, the SentencePiece ids of the whole text.

    Texts of more than ``chunk`` characters are encoded chunk by chunk.  NULL and empty
    texts have no ids; repeated rows are answered one by one; rows without an id are
    left out; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")).where("id IS NOT NULL")

    @F.arrow_udf("array<int>")
    def whole(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            packed = [piece_encoder(model_path).encode_text(t) for part in slices(column) for t in as_bytes(part)]
            offsets = np.cumsum([0, *(len(p) // ID_BYTES for p in packed)])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
        piece_encoder(model_path).forget()

    is_giant = F.length("text") > chunk
    giants = rows.where(is_giant).withColumn("digest", F.xxhash64("text"))
    encoded = giants.select("id", "digest").join(_giants(giants, model_path, chunk), ["id", "digest"]).select("id", "ids")
    return rows.where(~is_giant).select("id", whole("text").alias("ids")).unionByName(encoded).withColumnRenamed("id", id_col)


def decode_pieces(ids_col: str, model_path: str):
    """The text that a column of ids stands for; NULL and no ids give the empty text."""
    @F.arrow_udf("string")
    def text(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.concat_arrays([pa.array([], pa.string()), *map(piece_encoder(model_path).decode, slices(column))])
        piece_encoder(model_path).forget()
    return text(ids_col)
