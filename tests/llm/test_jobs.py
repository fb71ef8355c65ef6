"""The corpus jobs return the columns they promise, derived from small tables by plain formulas."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from epilake.llm import jobs
from epilake.llm.main_text import main_text

WORDS = "The river of Stone, cloud amber quiet signal forest winter copper lantern MIT license apache".split()
PICK = random.Random(11)
TEXTS = [" ".join(PICK.choices(WORDS, k=PICK.randint(0, 40))) for _ in range(60)]
ROWS = [(i, t) for i, t in enumerate(TEXTS + TEXTS[:9] + ["", None, " \n ", "All rights reserved. MIT LICENSE", "General  public\tlicense"])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in ROWS],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 3 % 2, i % 2) for i, _ in ROWS]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_near_copies(spark, folder):
    def value(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    values, found = {i: value(t) for i, t in ROWS}, _rows(jobs.near_copies(spark, folder))
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{v:016x}" for i, v in values.items()}
    group = {i: i for i in values}
    for _ in ROWS:   # as many steps as the longest chain could have
        group = {i: min(group[j] for j in values if (values[i] ^ values[j]).bit_count() <= 2) for i in values}
    assert {i: r["component_id"] for i, r in found.items()} == group


def test_exact_copies(spark, folder):
    same = {i: [j for j, u in ROWS if (u or "") == (t or "")] for i, t in ROWS}
    assert {i: tuple(r[c] for c in ("keep_id", "group_size", "kept", "text_sha256"))
            for i, r in _rows(jobs.exact_copies(spark, folder)).items()} == {
        i: (max(same[i]), len(same[i]), i == max(same[i]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in ROWS}


def test_license_mentions(spark, folder):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    found = _rows(jobs.license_mentions(spark, folder))
    for i, text in ROWS:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        r, at = found[i], [p for p, _ in places]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (
            len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({b for _, b in places})))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_text_likelihoods(spark, folder):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for i, t in ROWS}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in words}
    counts = Counter(w for i, own in words.items() if not held[i] for w in own)
    n, distinct = counts.total(), len(counts)
    for i, r in _rows(jobs.text_likelihoods(spark, folder)).items():
        base = sum(log10((counts[w] + 0.5) / (n + 0.5 * (distinct + 1))) for w in words[i])
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held[i], len(words[i]), sum(w in counts for w in words[i]), n)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_packed_sequences(spark, folder):
    encode = Tokenizer.from_file(jobs.tokenizer("word_bpe_49k.json")).encode
    ids = {i: np.array([*encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in ROWS}
    places, seen = {}, Counter()
    for r in jobs.packed_sequences(spark, folder).collect():
        own = ids[r["doc_id"]]
        assert r["ids_crc32"] == zlib.crc32(own[r["start"]:r["start"] + r["length"]].tobytes()) and r["doc_tokens"] == len(own)
        seen[r["doc_id"]] += r["length"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert seen == {i: len(own) for i, own in ids.items()}
    for pieces in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 2048


def test_nearest_vectors(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=16) for i in range(300)}
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    rows.write.parquet(str(tmp_path / "embeddings.parquet"))
    found, hits = jobs.nearest_vectors(spark, str(tmp_path)).collect(), 0
    assert len(found) == 15 * 20
    for r in found:
        query = vectors[r["query_id"]]
        assert r["score"] == pytest.approx(float(query @ vectors[r["vec_id"]]))
        best = sorted((i for i in vectors if i != r["query_id"]), key=lambda i: -(query @ vectors[i]))[:20]
        hits += r["vec_id"] in best
    assert hits >= 0.9 * len(found)


def test_toxic_documents(spark, folder):
    found = _rows(jobs.toxic_documents(spark, folder))
    assert {i: r["held_out"] for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i, _ in ROWS}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in found.values())


# Web pages made up for the test.
@pytest.mark.parametrize("html, text", [
    ("<body><form action=/x><header>Top</header><div><p>One</p><p>Two</p></div><footer>End</footer></form></body>", "One\nTwo"),
    ("<form><nav>Menu</nav><article><p>Story</p><form>Mail me <input></form></article></form>", "Story"),
    ("<p>Story</p><form>Search <input></form>", "Story"),
    ("<article><p>Story</p></article><article class=comment>Nonsense!</article>", "Story"),
    ("<article><p>Story</p><div class='comment-body'>No!</div><div class=user-comments>No!</div></article>", "Story"),
    ("<article><p>Story</p><div class='ad-banner-top'>Buy</div><div id=google-ads>Buy</div></article>", "Story"),
    ("<article class='post category-social share'><p>Story</p></article>", "Story"),
    ("<article><p>Story</p><article class=advert>Buy</article></article>", "Story"),
])
def test_parts_that_are_not_main_text(html, text):
    assert main_text(html) == text


def test_pipeline_stages_keep_columns_and_odd_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.union(docs.limit(1)).union(docs.limit(1).selectExpr("NULL", "NULL", "NULL", "NULL", "NULL"))
    for name, stage in corpus_pipeline.STAGES:
        for given in (docs, docs.limit(0)):
            kept = stage(spark, given, folder)
            if name != "packing":
                assert kept.columns == docs.columns and kept.exceptAll(given).isEmpty()
            assert kept.count() <= 2 * given.count()


def test_environment_names_the_tokenizers():
    assert os.path.exists(jobs.tokenizer("word_bpe_49k.json"))
