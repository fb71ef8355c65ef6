"""Corpus operators against plain versions of themselves on small made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from epilake.llm import exact_dedup, jobs, kneser_ney, license_scan, packing, pieces, pivot_index, resampling, simhash, toxicity
from epilake.llm.components import connected_components
from epilake.llm.main_text import extract_main_text, main_text

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = "the of river stone cloud amber quiet signal forest winter copper lantern".split()


def _texts(n: int, seed: int = 1, most: int = 60) -> list[tuple[int, str]]:
    pick = random.Random(seed)
    made = [(i, " ".join(pick.choices(WORDS, k=pick.randint(0, most)))) for i in range(n)]
    return made + [(n + i, made[i % 7][1]) for i in range(n // 4)]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5)


def test_exact_copies(spark):
    rows = _texts(200)
    groups = defaultdict(list)
    for i, text in rows:
        groups[text].append(i)
    found = exact_dedup.exact_copies(_docs(spark, rows), bucket_rows=8).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found} == {
        (i, max(groups[t]), len(groups[t]), i == max(groups[t])) for i, t in rows}


def test_directory_splits_crowded_ranges_only():
    owner = exact_dedup.directory({0: 5, 1: 5, 2: 1, 7: 1}, bucket_rows=6, depth=3)
    assert owner == [0, 1, 2, 2, 4, 4, 4, 4]


def test_fingerprint_counts_shingle_bits():
    text = "One two THREE four\tfive two three four"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("tree_size", [5, 20_000])
def test_near_values_are_linked(spark, tree_size):
    pick = random.Random(3)
    seeds = [pick.getrandbits(64) for _ in range(12)]
    values = sorted({s ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for s in seeds for _ in range(25)})
    parent = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= 2:
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    nodes = spark.createDataFrame([(i, v - (v >> 63 << 64)) for i, v in enumerate(values)], "node long, value long")
    trees = simhash._shards(nodes, 2, tree_size).repartition("shard", "tree")
    links = trees.mapInArrow(simhash._search(2), "low long, high long")
    found = dict(connected_components(links).collect())
    assert [found.get(i, i) for i in range(len(values))] == parent


def test_components_of_a_long_chain(spark):
    ids = list(range(60))
    random.Random(5).shuffle(ids)
    links = [(min(p), max(p)) for p in zip(ids, ids[1:])] + [(100, 101)]
    found = dict(connected_components(spark.createDataFrame(links, "low long, high long")).collect())
    assert found == {i: 0 for i in range(1, 60)} | {101: 100}


def test_language_model_equals_the_formula(spark):
    rows = _texts(150)
    texts = {i: [*t.split(), "</s>"] for i, t in rows}
    pairs = Counter(p for t in texts.values() for p in zip(["<s>", *t], t))
    left, seen, once = Counter(w for _, w in pairs), Counter(), defaultdict(Counter)
    for (a, _), n in pairs.items():
        seen[a] += n
        once[a][min(n, 3)] += 1
    d2, d1 = (kneser_ney.discounts([sum(c == k for c in n.values()) for k in (1, 2, 3, 4)]) for n in (pairs, left))
    new = sum(d1[min(n, 3)] for n in left.values()) / len(pairs)

    def p(a, w):
        low = (left[w] - d1[min(left[w], 3)]) / len(pairs) + new / (len(left) + 1)
        return (pairs[a, w] - d2[min(pairs[a, w], 3)] + sum(d2[k] * n for k, n in once[a].items()) * low) / seen[a]

    docs = _docs(spark, rows)
    model = kneser_ney.train(docs, shard_chars=1_000, batch_tokens=500)
    assert len(model.shards) > 3
    for r in kneser_ney.score_texts(docs, model, batch_tokens=300).collect():
        text = texts[r["doc_id"]]
        assert r["lm"]["score"] == pytest.approx(sum(log10(p(a, w)) for a, w in zip(["<s>", *text], text)))
    assert sum(p("river", w) for w in [*left, "unseen"]) == pytest.approx(1)


@pytest.mark.parametrize("order", [3, 4])
def test_longer_contexts_equal_the_formula(spark, order):
    rows = _texts(150)
    texts = {i: [*["<s>"] * (order - 1), *t.split(), "</s>"] for i, t in rows}
    counts = {order: Counter(tuple(t[i:i + order]) for t in texts.values() for i in range(len(t) - order + 1))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(run[1:] for run in counts[k + 1])
    taken = {k: kneser_ney.discounts([sum(c == n for c in own.values()) for n in (1, 2, 3, 4)]) for k, own in counts.items()}
    after = defaultdict(list)
    for own in counts.values():
        for run, n in own.items():
            after[run[:-1]].append(n)

    def p(run):
        k, seen = len(run), after.get(run[:-1])
        low = p(run[1:]) if k > 1 else 1 / (len(counts[1]) + 1)
        if not seen:
            return low
        n = counts[k][run]
        return (n - taken[k][min(n, 3)] + sum(taken[k][min(c, 3)] for c in seen) * low) / sum(seen)

    docs = _docs(spark, rows)
    model = kneser_ney.train(docs.where("doc_id >= 0"), shard_chars=1_000, batch_tokens=500, order=order)
    new = spark.createDataFrame([(-1, "river river unseen the of")], docs.schema)
    texts[-1] = [*["<s>"] * (order - 1), *"river river unseen the of </s>".split()]
    for r in kneser_ney.score_texts(docs.union(new), model, batch_tokens=300).collect():
        text = texts[r["doc_id"]]
        want = sum(log10(p(tuple(text[i:i + order]))) for i in range(len(text) - order + 1))
        assert r["lm"]["score"] == pytest.approx(want, rel=1e-5)


def test_packing_loses_no_token(spark):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = _texts(300, most=900)
    from tokenizers import Tokenizer

    want = {i: [*Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, 1] for i, t in rows[:40]}
    packed = packing.pack_documents(_docs(spark, rows), path, window=512, open_windows=8).toPandas()
    lengths = packed.ids.str.len() // 4
    for i, ids in want.items():
        own = packed[packed.doc_id == i].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
    sequences = lengths.groupby(packed.sequence_id).sum()
    padding = sum(0 if n & (n - 1) == 0 else 512 - n for n in sequences)
    assert sequences.max() == 512 and padding < 0.02 * sequences.sum()


@pytest.mark.parametrize("text", ["internationalization " * 20, "noblanks" * 60, "日本語" * 50, "a  b   c\n\n" * 30])
def test_chunked_pieces_equal_the_library(spark, text):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, text), (2, text), (2, text)], "doc_id long, text string")
    found = pieces.encode_pieces(docs, path, chunk=37).collect()
    want = pieces.piece_encoder(path).model.encode(text)
    assert [r["ids"] for r in found] == [want] * 3


def test_nearest_vectors_are_found(spark):
    made = np.random.default_rng(2).normal(size=(3000, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = pivot_index.nearest(vectors, F.col("vec_id") % 50 == 0, k=10, least=100, segment_rows=1000, query_rows=25).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = made @ made[query]
        scores[query] = -np.inf
        hits += len(set(own.vec_id) & set(np.argsort(-scores)[:10].tolist()))
        assert np.allclose(own.sort_values("rank").score, scores[own.sort_values("rank").vec_id])
    assert found.query_id.nunique() == 60 and hits >= 0.9 * 600


def test_license_blocks_and_phrases(spark):
    rows = [(1, "x y\nLicensed under the Apache License, Version 2.0."), (2, "filler " * 500 + "under CC BY-NC 4.0 licensed"),
            (3, "the general public may license"), (4, "MIT\nLicense mit-license")]
    found = {r["doc_id"]: r for r in license_scan.find_license_blocks(_docs(spark, rows)).collect()}
    assert [(p["label"], p["word"]) for p in found[1]["phrases"]] == [("apache", 5)]
    assert {b["label"] for b in found[1]["blocks"]} == {"apache-2.0"}
    assert {b["label"] for b in found[2]["blocks"]} == {"cc-by-nc-4.0"} and found[2]["n_words"] == 507
    assert not found[3]["phrases"] and not found[3]["blocks"]
    assert [p["word"] for p in found[4]["phrases"]] == [0, 2]


def test_license_notices_across_lines_and_of_like_names(spark):
    texts = {
        "Redistribution and use in source and binary forms, with or without\n * modification, are permitted": ["bsd"],
        "(c) Stone River\nAll rights reserved.": ["all-rights-reserved"],
        "Licensed under CC BY 4.0": ["cc-by-4.0"],
        "Text licensed under CC BY-SA 4.0.\nImages licensed under CC BY 4.0.": ["cc-by-sa-4.0", "cc-by-4.0"],
        "all stones " + "and " * 9 + "rights to rivers reserved": [],
    }
    # The notice stands at every place of a block once.
    gpl = "licensed under the GNU General Public License, version 3"
    rows = list(enumerate([*texts, *("filler " * n + gpl + " filler" * 90 for n in range(80))]))
    found = {r["doc_id"]: [b["label"] for b in r["blocks"]] for r in license_scan.find_license_blocks(_docs(spark, rows)).collect()}
    assert [found[i] for i, _ in rows] == [*texts.values(), *[["gpl-3.0"]] * 80]


def test_resampling_draws_the_wanted_kind(spark):
    rows = _texts(200) + [(1000 + i, f"{w.upper()}!! " * 30) for i, w in enumerate(WORDS * 4)]
    docs = _docs(spark, rows)
    drawn = resampling.resample(docs, docs.where("doc_id % 3 = 0 AND doc_id < 1000"), prior=0.01).where("selected")
    assert drawn.where("doc_id >= 1000").count() == 0 and drawn.count() >= 0.99 * 250
    assert resampling.resample(docs, docs.where("doc_id < 100"), k=17).where("selected").count() == 17


def test_texts_of_repeated_words_are_not_drawn(spark):
    good = [(i, " ".join(random.Random(i).sample(WORDS, k=11)) + " " + text) for i, text in _texts(400)]
    bad = [(1000 + i, f"{WORDS[i % 12]} " * (30 + i)) for i in range(60)]
    docs = _docs(spark, good + bad)
    labels = docs.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality")).where("doc_id % 3 = 0")
    drawn = {r["doc_id"] for r in jobs.draw_good(docs, labels).where("selected").collect()}
    assert drawn == {i for i, _ in good}


def test_toxicity_on_held_out_texts(spark):
    # The abusive words are made up for the test.
    pick = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        words = pick.choices([a + b for a in WORDS for b in WORDS], k=60)
        if i % 4 == 0:
            words[10:40:10] = pick.choices(["grobnik", "vexlout", "snarfwit"], k=3)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs = _docs(spark, rows)
    model = toxicity.train(docs, labels.where("doc_id < 400"))
    scored = docs.where("doc_id >= 400").select("doc_id", toxicity.toxicity(model).alias("p")).collect()
    assert np.mean([(r["p"] >= 0.7) == (r["doc_id"] % 4 == 0) for r in scored]) > 0.95


def test_main_text_of_marked_and_unmarked_pages(spark):
    page = ("<head><title>no</title></head><body><nav><a>menu</a></nav><article><header><h1>T &amp; t</h1></header>"
            "<p><b>one<br>two<p>three <i>four</i><div class='ad'>buy</div><script>var x='</p>'</script><aside>x</aside>"
            "<p>f&eacute;in</article><footer>end</footer>")
    assert main_text(page) == "T & t\none two\nthree four\nféin"
    pages = [(i, f"http://a.example/{i}", f"<body><div class=top>All about stones</div><div class=c>text {i}</div></body>")
             for i in range(30)]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in found} == {f"text {i}" for i in range(30)}


def test_copies_of_a_page_are_no_template(spark):
    def page(text):
        return f"<body><div class=top>All about stones</div><div class=c>{text}</div></body>"

    texts = ["one text under many addresses"] * 300 + [f"text {i}" for i in range(12)]
    pages = [(i, f"http://a.example/{i}", page(text)) for i, text in enumerate(texts)]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == dict(enumerate(texts))


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><p>text</p><div class='site-footer'>x</div>", "<body class=sidebar><p>text",
    "<div class='content with-sidebar'>text</div><div id=cookie_consent-banner>x</div>",
    "<article class='post category-social'>text<div class='wide ad-box'>x</div></article>",
    "<main id=search>text<ul class='share-buttons'><li>x</ul></main>",
])
def test_layout_words_remove_no_text(page):
    assert main_text(page) == "text"
