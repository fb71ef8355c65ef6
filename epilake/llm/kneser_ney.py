"""Interpolated modified Kneser-Ney model, counted in Spark and mapped by workers.

Training first numbers the distinct words, so that later steps pass on short numbers in place
of hashes.  It counts runs of ``order`` words in every task, then merges them by the leading
bits of the hash of all but their last word.  Merged runs without their first word are those of
the next lower order, which count how many different words precede them, and so on down to
single words.  Each shard is written to the shared folder as sorted hash arrays: the runs
with their counts, and the contexts that occur more than once with the figures that smoothing
needs.  Most contexts occur once, and these are known by their own run.  Workers map
these files into memory and look hashes up by binary search, so a worker's own memory does
not grow with the model.  Of the hash of a run, about 50 bits beside those of its shard are
kept, so an unknown run is taken for a known one about once in a billion times.

Texts are words followed by one end token; begin marks are only ever a context.
"""

from __future__ import annotations

import functools
import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import LOWER, as_bytes, new_folder, text_or_empty

#: A word's number times SPREAD stands for the word: it is as good as a hash, and UNSPREAD gives the number back.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
UNSPREAD = np.uint64(pow(int(SPREAD), -1, 1 << 64))
#: The begin mark has number 1, and 0 stands for unknown words.
BEGIN = SPREAD
#: Words hold no white space, so none of them hashes these bytes.
END = np.uint64(xxhash.xxh64_intdigest(b" end "))

#: Sum of the counts that follow a context; different successors counted once, twice, more often.
CONTEXT = ("total", "once", "twice", "more")
#: Runs of words on their way to a shard: its distinct words, and the runs as places in them.
RUNS = ("shard int, size long, distinct long, words binary, places binary, count binary, left binary, "
        "figures array<double>")
RUNS_ARROW = pa.schema([("shard", pa.int32()), ("size", pa.int64()), ("distinct", pa.int64()),
                        *((n, pa.binary()) for n in ("words", "places", "count", "left")),
                        ("figures", pa.list_(pa.float64()))])
#: Distinct words on their way to a shard.
WORDS = "shard int, size long, words binary"
WORDS_ARROW = pa.schema([("shard", pa.int32()), ("size", pa.int64()), ("words", pa.binary())])


def token_hashes(text: bytes, begins: int = 1) -> np.ndarray:
    """Begin marks, the lower-cased words and the end token as 64-bit hashes."""
    words = text.translate(LOWER).split()
    out = np.empty(begins + len(words) + 1, np.uint64)
    out[:begins], out[-1] = BEGIN, END
    out[begins:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return out


def runs_of(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """The run of ``order`` tokens that ends at each word or end token, place by place."""
    ends = np.flatnonzero(tokens != BEGIN)
    return [tokens[ends - back] for back in range(order - 1, -1, -1)]


def shard_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def cut_keys(keys: np.ndarray, shard_bits: int, cell_bits: int, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each key of a shard, and as many of the bits that follow as ``kind`` holds."""
    rest = keys << np.uint64(shard_bits)
    cells = (rest >> np.uint64(64 - cell_bits)).astype(np.int64)
    return cells, (rest << np.uint64(cell_bits) >> np.uint64(64 - 8 * kind.itemsize)).astype(kind)


def save_keys(folder: str, name: str, keys: np.ndarray, bits: int, kind: str = "<u4") -> None:
    """Write a shard's sorted keys, cut short, and where each cell of about ten keys begins."""
    cell_bits = max(len(keys) // 8, 1).bit_length()
    cells, cuts = cut_keys(keys, bits, cell_bits, np.dtype(kind))
    save_array(folder, name, cuts)
    save_array(folder, f"{name}-cells", small(np.searchsorted(cells, np.arange((1 << cell_bits) + 1))))


def found(keys: np.ndarray, folder: str, name: str, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shard by shard, which of the sorted ``keys`` are stored, and where."""
    shards, starts = np.unique(shard_of(keys, bits), return_index=True)
    for shard, start, end in zip(shards.tolist(), starts, [*starts[1:], len(keys)]):
        cuts, begins = (mapped(folder, f"{name}-{shard}{part}") for part in ("", "-cells"))
        cells, wanted = cut_keys(keys[start:end], bits, (len(begins) - 1).bit_length() - 1, cuts.dtype)
        low, high = begins[cells].astype(np.int64), begins[cells + 1].astype(np.int64)
        ends = high.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            less = cuts[middle] < wanted[open_]
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
        hit = np.flatnonzero(low < ends)
        hit = hit[cuts[low[hit]] == wanted[hit]]
        yield shard, start + hit, low[hit]


def save_counts(folder: str, name: str, values: np.ndarray) -> None:
    """Write whole numbers as single bytes, and the few from 255 on in full beside them."""
    large = np.flatnonzero(values >= 255)
    save_array(folder, name, np.minimum(values, 255).astype("u1"))
    save_array(folder, f"{name}-large", np.stack([large, values.reshape(-1)[large]]).astype("<u8"))


def counts_at(folder: str, name: str, places: np.ndarray) -> np.ndarray:
    """The numbers (or rows of numbers) that :func:`save_counts` wrote, at some places."""
    short, (large, full) = mapped(folder, name), mapped(folder, f"{name}-large")
    out = short[places].astype(float)
    row, *column = np.nonzero(out == 255)
    out[row, *column] = full[np.searchsorted(large, np.ravel_multi_index((places[row], *column), short.shape))]
    return out


def numbered(tokens: np.ndarray, folder: str, bits: int) -> np.ndarray:
    """Hashes of words turned into their spread numbers."""
    words, places = np.unique(tokens, return_inverse=True)
    numbers = np.zeros(len(words), np.uint64)
    for shard, hit, at in found(words, folder, "words", bits):
        numbers[hit] = (at << bits | shard) + 2
    numbers[words == BEGIN] = 1
    return (numbers * SPREAD)[places]


def pair_keys(first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    """Hash of a word pair that keeps the first word's shard in its leading bits."""
    mixed = first * SPREAD ^ second
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    low = np.uint64((1 << 64 - bits) - 1)
    return first & ~low | mixed & low


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(values) else values


def context_keys(words: list[np.ndarray]) -> np.ndarray:
    """Hash of the words before the last one."""
    return functools.reduce(lambda one, two: pair_keys(one, two, 0), words[:-1])


def small(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the shortest type that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def squeezed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def squeezed_steps(values: np.ndarray) -> bytes:
    """Ascending whole numbers as the steps between them, high bytes apart from low ones."""
    return squeezed(np.diff(values, prepend=np.uint64(0)).view("u1").reshape(-1, 8).T)


def expanded_steps(data: bytes, length: int) -> np.ndarray:
    steps = np.ascontiguousarray(expanded(data, "u1", 8 * length).reshape(8, -1).T)
    return np.cumsum(steps.view("<u8").reshape(-1), dtype=np.uint64)


def expanded(data: bytes, kind: str, length: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, length * np.dtype(kind).itemsize, "zstd"), kind)


@dataclass
class Runs:
    """Distinct runs of words, sorted by key, with occurrences and different predecessors."""

    keys: np.ndarray
    words: list[np.ndarray]
    count: np.ndarray
    left: np.ndarray

    @classmethod
    def merge(cls, words: list[np.ndarray], count: np.ndarray, left: np.ndarray, bits: int) -> Runs:
        keys = pair_keys(context_keys(words), words[-1], bits) if len(words) > 1 else words[0]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        first = order[starts]
        return cls(keys[starts], [w[first] for w in words], _sums(count[order], starts), _sums(left[order], starts))

    def packed(self, bits: int) -> Iterator[dict]:
        """One row for each shard that has any."""
        shards, starts = np.unique(shard_of(self.keys, bits), return_index=True)
        for shard, start, end in zip(shards.tolist(), starts, [*starts[1:], len(self.keys)]):
            words, places = np.unique(np.concatenate([w[start:end] for w in self.words]) * UNSPREAD, return_inverse=True)
            places = places.reshape(len(self.words), -1).astype("<u4")
            # In word order, runs that begin alike stand together and compress well.
            order = np.lexsort(places[::-1])
            yield {"shard": shard, "size": int(end - start), "distinct": len(words), "words": squeezed_steps(words),
                   "places": squeezed(places[:, order].reshape(-1).view("u1").reshape(-1, 4).T),
                   "count": squeezed(self.count[start:end][order]), "left": squeezed(self.left[start:end][order])}

    @classmethod
    def unpack(cls, table: pa.Table, order: int, bits: int) -> Runs:
        """Merge the rows of one shard."""
        parts = [[np.zeros(0, np.uint64)] * (order + 2)]
        for row in table.drop_columns(["shard", "figures"]).to_pylist():
            if size := row["size"]:
                planes = expanded(row["places"], "u1", 4 * order * size).reshape(4, -1)
                places = np.ascontiguousarray(planes.T).view("<u4").reshape(order, size)
                parts.append([*(expanded_steps(row["words"], row["distinct"]) * SPREAD)[places],
                              *(expanded(row[n], "<u8", size) for n in ("count", "left"))])
        *words, count, left = map(np.concatenate, zip(*parts))
        return cls.merge(words, count, left, bits)


def _token_batches(batches: Iterator[pa.RecordBatch], begins: int, batch_tokens: int) -> Iterator[np.ndarray]:
    """Hashes of whole texts, about ``batch_tokens`` at a time."""
    held, size = [], 0
    for batch in batches:
        for text in as_bytes(batch.column(0)):
            held.append(token_hashes(text, begins))
            size += len(held[-1])
            if size >= batch_tokens:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def _distinct_words(bits: int, batch_tokens: int):
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _token_batches(batches, 0, batch_tokens):
            words = np.unique(tokens)
            shards, starts = np.unique(shard_of(words, bits), return_index=True)
            for shard, part in zip(shards.tolist(), np.split(words, starts[1:])):
                yield pa.RecordBatch.from_pylist([{"shard": shard, "size": len(part), "words": squeezed_steps(part)}],
                                                 schema=WORDS_ARROW)
    return distinct


def _write_vocabulary(folder: str, bits: int):
    """Write one shard's distinct words; a word's place there gives its number."""
    def merge(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        parts = [expanded_steps(row["words"], row["size"]) for row in table.to_pylist() if row["size"]]
        words = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]))
        save_keys(folder, f"words-{shard}", words, bits, "<u8")
        return pa.table({"size": pa.array([len(words)], pa.int64())})
    return merge


def _count_runs(folder: str, order: int, bits: int, batch_tokens: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _token_batches(batches, order - 1, batch_tokens):
            words = runs_of(numbered(tokens, folder, bits), order)
            ones = np.ones(len(words[0]), np.uint64)
            # What precedes the longest runs doesn't matter.
            for row in Runs.merge(words, ones, np.zeros_like(ones), bits).packed(bits):
                yield pa.RecordBatch.from_pylist([row], schema=RUNS_ARROW)
    return count


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array to the shared folder; a task that runs again replaces its file."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    with store.open_output_stream(part := f"{path}/{name}.{os.getpid()}") as out:
        np.save(out, values)
    store.move(part, f"{path}/{name}")


def map_array(folder: str, name: str) -> np.ndarray:
    """Map an array file into memory; from a remote store a private copy is mapped."""
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(f"{path}/{name}", mmap_mode="r")
    with tempfile.NamedTemporaryFile() as copy:  # its space is freed when the map goes
        with store.open_input_stream(f"{path}/{name}") as source:
            while part := source.read(1 << 24):
                copy.write(part)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


def _figures(table: pa.Table, level: int, order: int, counts: np.ndarray) -> list[float]:
    """How many runs are counted 1 to 4 times, by length of the run, with those passed on so far."""
    figures = np.sum([x for x in table.column("figures").to_pylist() if x] or [[0.0] * 4 * order], axis=0)
    figures[4 * level - 4:4 * level] += [(counts == n).sum() for n in (1, 2, 3, 4)]
    return figures.tolist()


def _write_runs(folder: str, level: int, order: int, bits: int):
    """Merge one shard's runs of ``level`` words, write them, pass on the runs one word shorter."""
    def merge(table: pa.Table) -> pa.Table:
        shard, runs = table.column("shard")[0].as_py(), Runs.unpack(table, level, bits)
        counts = runs.count if level == order else runs.left
        save_keys(folder, f"runs{level}-{shard}", runs.keys, bits)
        save_counts(folder, f"counts{level}-{shard}", counts)
        keys, first, at = np.unique(context_keys(runs.words), return_index=True, return_inverse=True)
        context = np.stack([np.bincount(at, w, len(keys)) for w in (counts, counts == 1, counts == 2, counts > 2)], axis=1)
        # A context of a single run counted once is left out, unless it ends in a begin mark and so is no run itself.
        listed = (context[:, 0] > 1) | (runs.words[-2][first] == BEGIN)
        save_keys(folder, f"contexts{level}-{shard}", keys[listed], bits)
        save_counts(folder, f"figures{level}-{shard}", context[listed])
        shorter = Runs.merge(runs.words[1:], runs.count, np.ones(len(runs.keys), np.uint64), bits)
        return pa.Table.from_pylist([{"shard": shard, "figures": _figures(table, level, order, counts)},
                                     *shorter.packed(bits)], schema=RUNS_ARROW)
    return merge


def _write_words(folder: str, order: int, bits: int):
    """Merge one shard's words, write them, return the model's totals over them."""
    def merge(table: pa.Table) -> pa.Table:
        shard, runs = table.column("shard")[0].as_py(), Runs.unpack(table, 1, bits)
        save_keys(folder, f"runs1-{shard}", runs.keys, bits, "<u8")
        save_counts(folder, f"counts1-{shard}", np.stack([runs.count, runs.left], axis=1))
        totals = [float(runs.count.sum()), float(len(runs.keys)), float(runs.left.sum()), *_figures(table, 1, order, runs.left)]
        return pa.table({"shard": pa.array([shard], pa.int32()), "totals": pa.array([totals], pa.list_(pa.float64()))})
    return merge


def discounts(n: list[float]) -> np.ndarray:
    """Amounts taken from counts of 0, 1, 2 and above, from the numbers of counts 1 to 4."""
    share = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5
    fits = [i - (i + 1) * share * n[i] / n[i - 1] if n[i - 1] else i * share for i in (1, 2, 3)]
    return np.array([0.0, *(min(max(d, 0.05), i - 0.05) for i, d in enumerate(fits, 1))])


@dataclass(frozen=True)
class LanguageModel:
    """Where the arrays lie, and the totals of the training text; discounts are by length of the run."""

    folder: str
    order: int
    bits: int
    shards: frozenset[int]
    tokens: int
    distinct: int
    lefts: float
    discounts: tuple[tuple[float, ...], ...]
    new_word_share: float

    def _find(self, wanted: np.ndarray, names: tuple[str, str], *width: int) -> np.ndarray:
        """Values of keys, zero where a key is unknown."""
        keys, places = np.unique(wanted, return_inverse=True)
        out = np.zeros((len(keys), *width))
        for shard, hit, at in found(keys, self.folder, names[0], self.bits):
            out[hit] = counts_at(self.folder, f"{names[1]}-{shard}", at)
        return out[places]

    def score(self, texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, unigram baseline and log10 probability of each text."""
        sizes = np.array([len(t) - self.order + 1 for t in texts])
        runs = runs_of(numbered(np.concatenate(texts), self.folder, self.bits), self.order)
        word_count, left = self._find(runs[-1], ("runs1", "counts1"), 2).T
        taken = np.array(self.discounts)
        starts = np.cumsum(sizes) - sizes
        run_known = left > 0
        p = (left - taken[0][np.minimum(left, 3).astype(int)]) / max(self.lefts, 1) + self.new_word_share / (self.distinct + 1)
        for level in range(2, self.order + 1):
            before, own = context_keys(runs[-level:]), taken[level - 1]
            count = self._find(pair_keys(before, runs[-1], self.bits), (f"runs{level}", f"counts{level}"))
            context = self._find(before, (f"contexts{level}", f"figures{level}"), len(CONTEXT))
            # What precedes a word is the run, one word shorter, that ended at the word before.
            once = np.r_[False, run_known[:-1]][:len(run_known)] & (context[:, 0] == 0)
            once[starts] = False
            context[once] = 1, 1, 0, 0
            context, run_known = dict(zip(CONTEXT, context.T)), count > 0
            known = context["total"] > 0
            total = np.where(known, context["total"], 1)
            passed = (own[1] * context["once"] + own[2] * context["twice"] + own[3] * context["more"]) / total
            p = (count - own[np.minimum(count, 3).astype(int)]) / total + np.where(known, passed, 1) * p
        base = np.log10((word_count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))
        return sizes, _sums((word_count > 0).astype(np.int64), starts), _sums(base, starts), _sums(np.log10(p), starts)


mapped = functools.lru_cache(maxsize=None)(map_array)


def train(docs: DataFrame, text_col: str = "text", shard_chars: int = 16_000_000,
          batch_tokens: int = 2_000_000, order: int = 2) -> LanguageModel:
    """Count all of ``docs`` into a model in the shared folder.

    A word's probability depends on the ``order - 1`` words before it; ``order`` is 2 at
    least.  The number of shards follows the size of the text, so that a shard's runs fit
    a task.  An empty table gives a model that knows no word.
    """
    if order < 2:
        raise ValueError("order must be 2 at least")
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    bits = max(chars // shard_chars, 0).bit_length()
    folder = new_folder(spark, "ngrams")
    folder = folder if "://" in folder or not folder.startswith("file:") else "file://" + folder[5:]
    texts = docs.select(text_or_empty(text_col))
    # Every shard has a row, so that its files exist even if nothing falls into it.
    shards = spark.range(1 << bits).select(F.col("id").cast("int").alias("shard"))
    words = texts.mapInArrow(_distinct_words(bits, batch_tokens), WORDS).unionByName(shards, allowMissingColumns=True)
    words.groupBy("shard").applyInArrow(_write_vocabulary(folder, bits), "size long").agg(F.sum("size")).first()
    counted = texts.mapInArrow(_count_runs(folder, order, bits, batch_tokens), RUNS)
    runs = counted.unionByName(shards, allowMissingColumns=True)
    for level in range(order, 1, -1):
        runs = runs.groupBy("shard").applyInArrow(_write_runs(folder, level, order, bits), RUNS)
    totals = runs.groupBy("shard").applyInArrow(_write_words(folder, order, bits), "shard int, totals array<double>").collect()
    tokens, distinct, lefts, *figures = np.sum([r["totals"] for r in totals], axis=0).tolist()
    taken = [discounts(figures[at:at + 4]) for at in range(0, 4 * order, 4)]
    once, twice = figures[:2]
    new = float(taken[0] @ [0, once, twice, distinct - once - twice]) / lefts if lefts else 1.0
    return LanguageModel(folder, order, bits, frozenset(r["shard"] for r in totals), int(tokens), int(distinct), lefts,
                         tuple(tuple(t.tolist()) for t in taken), new)


def score_texts(docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "lm",
                batch_tokens: int = 500_000) -> DataFrame:
    """``docs`` with a struct column ``name``: n_tokens, n_known, base_score, score.

    Scores are log10 probabilities of the whole text and its end token; NULL counts as
    the empty text, which is the end token alone.
    """
    fields = ("n_tokens", "n_known", "base_score", "score")

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts, held, size = [], [], 0
            for text in as_bytes(column):
                held.append(token_hashes(text, model.order - 1))
                size += len(held[-1])
                if size >= batch_tokens:
                    parts.append(model.score(held))
                    held, size = [], 0
            if held:
                parts.append(model.score(held))
            columns = [np.concatenate(x) for x in zip(*parts)] or [np.zeros(0)] * 4
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(
                columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))], fields)

    return docs.withColumn(name, score(text_or_empty(text_col)))
