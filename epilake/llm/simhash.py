"""Near-duplicate documents: SimHash fingerprints linked through BK-trees.

A fingerprint has a bit set where more than half of the text's word shingles have it in
their hash.  Fingerprints that differ in at most ``radius`` bits agree on one of
``radius + 1`` blocks of bits, so each distinct fingerprint is dealt out once per block
and meets its neighbours in the shard of that block value.  A shard is searched through
BK-trees, whose children are keyed by the integer Hamming distance to their parent: a
search follows only edges within the radius of the distance just measured.  Shards of
more than ``tree_size`` fingerprints become several trees, and all fingerprints of the
shard are sent to each of them.  Links are reduced to a spanning forest inside the task,
so a dense group never gives all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import LOWER, as_bytes, stored, text_or_empty
from epilake.llm.components import connected_components

BITS = 64


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the whole text (unsigned); 0 for a text without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in
                       zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())], ">u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(shingle: int):
    @F.arrow_udf("long")
    def of_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array(np.array([fingerprint(t, shingle) for t in as_bytes(column)], np.uint64).view(np.int64))
    return of_texts


class BKForest:
    """BK-trees over 64-bit values, one per group, built and searched level by level."""

    def __init__(self, groups: np.ndarray, values: np.ndarray):
        """``values`` are distinct within a group; node i is the i-th value."""
        self.values = values
        self.groups, first, inverse = np.unique(groups, return_index=True, return_inverse=True)
        self.roots = first
        items = np.setdiff1d(np.arange(len(values)), first, assume_unique=True)
        at = first[inverse[items]]
        edges, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(items):
            edge = at * (BITS + 1) + np.bitwise_count(values[items] ^ values[at])
            new, first, inverse = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(new)
            children.append(items[first])
            at = items[first][inverse]
            left = np.ones(len(items), bool)
            left[first] = False
            items, at = items[left], at[left]
        self.edges, self.children = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(self.edges)
        self.edges, self.children = self.edges[order], self.children[order]

    def near(self, groups: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) of the same group within ``radius`` bits."""
        spot = np.minimum(np.searchsorted(self.groups, groups), len(self.groups) - 1)
        query = np.flatnonzero(self.groups[spot] == groups)
        at = self.roots[spot[query]]
        queries, nodes = [query[:0]], [at[:0]]
        while len(query):
            far = np.bitwise_count(values[query] ^ self.values[at]).astype(np.int64)
            queries.append(query[far <= radius])
            nodes.append(at[far <= radius])
            low = np.searchsorted(self.edges, at * (BITS + 1) + np.maximum(far - radius, 0))
            high = np.searchsorted(self.edges, at * (BITS + 1) + np.minimum(far + radius, BITS), side="right")
            many = high - low
            query = np.repeat(query, many)
            at = self.children[np.repeat(low - np.cumsum(many) + many, many) + np.arange(len(query))]
        return np.concatenate(queries), np.concatenate(nodes)


def _roots(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[parent], parent):
        parent = up
    return parent


def spanning_links(groups: np.ndarray, values: np.ndarray, ids: np.ndarray, nodes: np.ndarray,
                   radius: int, block: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Links (low, high) that connect the same ids as all pairs within ``radius`` would.

    ``nodes`` marks the rows that stand in the trees; all rows search them.
    """
    shared = np.unique(groups, return_counts=True)
    busy = np.isin(groups, shared[0][shared[1] > 1])
    groups, values, ids, nodes = groups[busy], values[busy], ids[busy], nodes[busy]
    if not nodes.any():
        return ids[:0], ids[:0]
    known, slot = np.unique(ids, return_inverse=True)
    parent, stands = np.arange(len(known)), np.flatnonzero(nodes)
    forest = BKForest(groups[stands], values[stands])
    for i in range(0, len(groups), block):
        query, node = forest.near(groups[i:i + block], values[i:i + block], radius)
        a, b = parent[slot[i + query]], parent[slot[stands[node]]]
        new = np.unique(np.stack([a, b])[:, a != b], axis=1)
        for x, y in new.T.tolist():
            while parent[x] != x:
                x = parent[x]
            while parent[y] != y:
                y = parent[y]
            parent[max(x, y)] = min(x, y)
        parent = _roots(parent)
    moved = np.flatnonzero(parent != np.arange(len(known)))
    return known[parent[moved]], known[moved]


def _shards(nodes: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Rows (shard, tree, node, value, stands): every fingerprint once per block and tree."""
    width = -(-BITS // (radius + 1))
    blocks = F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(
        F.shiftleft("value", min(width * i, BITS - 1)), max(BITS - width, width * i)).alias("bits"))
        for i in range(radius + 1)])
    dealt = (nodes.select("node", "value", F.explode(blocks).alias("b"))
             .select("node", "value", F.xxhash64("b.block", "b.bits").alias("shard")))
    crowded = (dealt.groupBy("shard").count().where(F.col("count") > tree_size)
               .select("shard", F.ceil(F.col("count") / tree_size).cast("int").alias("trees")))
    return (dealt.join(crowded, "shard", "left")
            .withColumn("trees", F.coalesce("trees", F.lit(1)))
            .withColumn("own", F.pmod(F.xxhash64("value", "shard"), "trees").cast("int"))
            .withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
            .select("shard", "tree", "node", "value", (F.col("own") == F.col("tree")).alias("stands")))


def _search(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = list(batches)
        if read:
            shard, tree, node, value, stands = (x.to_numpy() for x in pa.Table.from_batches(read).columns)
            low, high = spanning_links(shard + tree, value.view(np.uint64), node, stands, radius)
            yield pa.record_batch([pa.array(low), pa.array(high)], names=["low", "high"])
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 2, tree_size: int = 20_000) -> DataFrame:
    """One row per document: id, fingerprint (signed 64-bit), component_id.

    component_id is the smallest id that can be reached over fingerprints differing in
    at most ``radius`` bits.  NULL texts count as empty; texts without words have
    fingerprint 0 and are linked like any other.  Rows without an id get a fingerprint
    and take part in no link unless others share it.  Other columns are ignored.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), _fingerprints(shingle)(text_or_empty(text_col)).alias("value")),
                  "fingerprints")
    nodes = stored(rows.groupBy("value").agg(F.min("id").alias("node")), "distinct-fingerprints")
    trees = _shards(nodes.where("node IS NOT NULL"), radius, tree_size)
    links = trees.repartition("shard", "tree").mapInArrow(_search(radius), "low long, high long")
    found = connected_components(links)
    return (rows.join(nodes.join(found, "node", "left"), "value")
            .select(F.col("id").alias(id_col), F.col("value").alias("fingerprint"),
                    F.coalesce("component", "node").alias("component_id")))
