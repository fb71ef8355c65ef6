"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept and returns those it keeps, with
the columns of the documents table; the last one returns packed sequences.  ``run``
writes every stage's result to the shared folder and reads it back, so that a stage that
is lost is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm import exact_dedup, jobs, packing, simhash
from epilake.llm.common import stored
from epilake.llm.toxicity import toxicity
from epilake.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not among the rejected ones; rows without an id stay."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not score as toxic."""
    model = jobs.toxicity_model(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity(model) < jobs.TOXIC)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn by importance resampling towards those labelled good."""
    drawn = jobs.draw_good(docs, read_table(spark, folder, "labels"))
    return _without(docs, drawn.where(~F.col("selected")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_dedup.exact_copies(docs).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return _without(docs, simhash.near_duplicates(docs).where("doc_id != component_id"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of at most 2048 tokens, as pieces of documents."""
    return packing.pack_documents(docs, jobs.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
