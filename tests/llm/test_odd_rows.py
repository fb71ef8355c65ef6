"""Every corpus operator on NULLs, empty and long texts, repeated rows and no rows."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epilake.llm import (exact_dedup, kneser_ney, license_scan, main_text, packing, pieces, pivot_index, resampling, simhash,
                         toxicity)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ROWS = [(1, None), (2, ""), (3, " \n\t "), (4, "long words " * 30_000), (5, "a b c d"), (5, "a b c d"), (6, "a b c d"),
        (7, "Ünï <b>cödé</b> 日本"), (None, "without an id")]
#: Names that operators use inside or return, as columns of the input.
CLASHES = ("id", "value", "score", "toxic", "bucket", "component_id", "kept", "ids", "site", "word", "lm")


def _docs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.withColumns({c: F.lit("other") for c in CLASHES})


def _toxicity(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    model = toxicity.train(docs, labels)
    return docs.select("doc_id", toxicity.toxicity(model).alias("p")).where("p BETWEEN 0 AND 1")


OPERATORS = {
    "exact": exact_dedup.exact_copies,
    "near": simhash.near_duplicates,
    "resample": lambda d: resampling.resample(d, d.where("doc_id = 5")),
    "pages": lambda d: main_text.extract_main_text(d.drop("site"), "doc_id", "word", "text"),
    "toxicity": _toxicity,
    "licenses": license_scan.find_license_blocks,
    "likelihood": lambda d: kneser_ney.score_texts(d.drop("lm"), kneser_ney.train(d)).where("lm.score <= 0"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_answer_per_row(spark, name):
    assert OPERATORS[name](_docs(spark, ROWS)).count() == len(ROWS)
    assert OPERATORS[name](_docs(spark, [])).count() == 0


def test_packing_holds_every_row(spark):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    packed = packing.pack_documents(_docs(spark, ROWS), path)
    tokens = {r["doc_id"]: r["n"] for r in packed.groupBy("doc_id").agg(F.sum(F.octet_length("ids") / 4).alias("n")).collect()}
    assert tokens[1] == tokens[2] == tokens[3] == 1 and tokens[4] == 60_001 and tokens[5] == 2 * tokens[6]
    assert packing.pack_documents(_docs(spark, []), path).count() == 0


def test_pieces_leave_out_rows_without_id(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    found = pieces.encode_pieces(_docs(spark, ROWS), path)
    text = dict(found.select("doc_id", pieces.decode_pieces("ids", path)).collect())
    assert found.count() == len(ROWS) - 1
    assert text == {i: t or "" for i, t in ROWS if i}
    assert pieces.encode_pieces(_docs(spark, []), path).count() == 0


def test_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.9, 0.1]), (1, [0.9, 0.1]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [nan, 1.0]),
            (6, [inf, 1.0]), (7, [None, 1.0]), (8, [0.5, 0.5]), (9, [0.5, 0.5]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit(0))
    found = pivot_index.nearest(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 1), (2, 8), (3, 9)]
    assert pivot_index.nearest(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_template_parts_inside_the_article_are_removed(spark):
    # Made-up pages: the teaser stands in every article, the text differs.
    rows = [(i, "http://a.example/x", f"<article><p>Text {i}.</p><div class='more'>Read on here.</div></article>")
            for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert found == {i: f"Text {i}." for i in range(12)}


def test_pieces_are_spelled_out_column_by_column():
    encoder = pieces.piece_encoder(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    texts = ["left out", "a b", " two  spaces ", "", "日本 \U0001f9ea", "line\nfeed"]
    ids = [encoder.model.encode(text) for text in texts]
    column = pa.array([*ids, None], pa.list_(pa.int32()))
    assert encoder.decode(column.slice(1)).to_pylist() == [*texts[1:], ""]
    # Made up: the last byte of a character is missing.
    byte = next(i for i in range(encoder.model.vocab_size()) if encoder.model.id_to_piece(i) == "<0xE6>")
    assert encoder.decode(pa.array([ids[1], [*ids[1], byte]])).to_pylist() == ["a b", "a b\ufffd"]
