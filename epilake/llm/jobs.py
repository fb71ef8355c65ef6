"""One runnable job per corpus question, each over the whole of its table.

Every function takes ``(spark, folder)``, the folder holding ``<table>.parquet``.  They
call the operators of this package and derive compact columns from their results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm import (centroids, exact_dedup, fill_middle, kneser_ney, license_scan, line_cleaning, main_text, packing,
                         pieces, pivot_index, resampling, simhash, toxicity)
from epilake.llm.common import fold_of
from epilake.sources.tables import read_table

#: Documents that score this much are called toxic.
TOXIC = 0.7
#: Labelled documents that describe good or bad text, at most.
TARGET_ROWS = 20_000


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_texts(docs: DataFrame, labels: DataFrame, quality: int) -> DataFrame:
    """Texts of documents labelled good (1) or bad (0), a bounded sample in the order of an id hash."""
    chosen = (labels.where(F.col("quality") == quality).select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_ROWS))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text")


def draw_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Importance weight of every document towards the good ones, and whether it is drawn."""
    return resampling.resample(docs, quality_texts(docs, labels, 1), unwanted=quality_texts(docs, labels, 0))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document towards the good ones, and whether it is drawn."""
    return draw_good(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    found = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Model trained on the labels outside the held-out third of the documents."""
    return toxicity.train(docs, labels.where(fold_of("doc_id", 3) != 1))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), toxicity.toxicity(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    found = pivot_index.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.withColumn("rank", F.col("rank").cast("int"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in packed training sequences."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    length = (F.octet_length("ids") / packing.ID_BYTES).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a trigram model of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 5) == 1
    model = kneser_ney.train(docs.where(~held_out), order=3)
    return (kneser_ney.score_texts(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lm.n_tokens", "lm.n_known",
                    F.lit(model.tokens).cast("long").alias("train_tokens"), "lm.base_score", "lm.score"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_dedup.exact_copies(read_table(spark, folder, "documents"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in every document."""
    found = license_scan.find_license_blocks(read_table(spark, folder, "documents"))
    named, noticed = F.col("phrases.label"), F.col("blocks.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, noticed)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they decode to."""
    path = tokenizer("piece_bpe_32k.model")
    found = pieces.encode_pieces(read_table(spark, folder, "documents"), path)
    return found.select("doc_id", F.size("ids").alias("n_pieces"), "ids", pieces.decode_pieces("ids", path).alias("text"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with inertias and a digest of its centroid."""
    found = centroids.cluster_vectors(read_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for filling in the middle, with digests of the output and of the text restored from it."""
    found = fill_middle.fill_in_middle(read_table(spark, folder, "documents"))
    return (found.withColumn("output_sha256", F.sha2("output", 256))
            .withColumn("restored_sha256", F.sha2(fill_middle.restore_text("output", "form"), 256)).drop("output"))


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept once its bad lines are gone."""
    return line_cleaning.clean_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words")
