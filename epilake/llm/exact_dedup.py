"""Exact duplicate texts by an extendible-hash index kept in shared files.

Every text has a 64-bit key.  A directory maps the leading bits of the key to buckets:
it starts with one bucket and doubles for as long as a bucket holds more than
``bucket_rows`` distinct keys, so that crowded key ranges get more buckets than sparse
ones.  Texts meet under (bucket, key) and are compared byte for byte, so that two texts
whose keys collide stay apart.  The index holds one entry per distinct text and is
written in key order: each file belongs to one task and covers a range of buckets.
Documents then look up their own entry.

Everything runs in Spark's own operators.  Copies are combined before they are
shuffled, so a text that makes up a third of all rows reaches its owner as one row per
input task, and the look-up moves only ids and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.llm.common import new_folder, text_or_empty

#: The directory has at most 2**MAX_DEPTH cells, whatever the size of the corpus.
MAX_DEPTH = 12


def directory(cells: dict[int, int], bucket_rows: int, depth: int = MAX_DEPTH) -> list[int]:
    """Bucket of each of the 2**depth cells, given the number of keys per cell.

    A bucket is numbered by its first cell.  Buckets above ``bucket_rows`` keys are
    split in halves until they fit or hold a single cell.
    """
    owner = [0] * (1 << depth)
    todo = [(0, 1 << depth)]
    while todo:
        first, width = todo.pop()
        if width > 1 and sum(cells.get(c, 0) for c in range(first, first + width)) > bucket_rows:
            todo += [(first, width // 2), (first + width // 2, width // 2)]
        else:
            owner[first:first + width] = [first] * width
    return owner


def _cell(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def build_index(rows: DataFrame, bucket_rows: int) -> DataFrame:
    """Write the index of ``rows`` (id, text) and return it.

    Columns: bucket, text_key, text_sha256, keep_id (largest id), group_size.
    """
    spark = rows.sparkSession
    keyed = rows.withColumn("text_key", F.xxhash64("text"))
    cells = {r["cell"]: r["keys"] for r in
             keyed.groupBy(_cell(F.col("text_key")).alias("cell"))
             .agg(F.approx_count_distinct("text_key").alias("keys")).collect()}
    bucket = F.element_at(F.lit(directory(cells, bucket_rows)), _cell(F.col("text_key")) + 1)
    entries = (keyed.groupBy(bucket.alias("bucket"), "text_key", "text")
               .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
               .select("bucket", "text_key", F.sha2("text", 256).alias("text_sha256"),
                       "keep_id", "group_size"))
    path = new_folder(spark, "text-index")
    (entries.repartitionByRange("bucket", "text_key").sortWithinPartitions("bucket", "text_key")
     .write.parquet(path))
    return spark.read.schema(entries.schema).parquet(path)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 bucket_rows: int = 1_000_000) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical byte for byte; NULL counts as the empty
    text.  Of equal texts the row with the largest id stays.  Rows that repeat an id
    count one by one and share its fate; rows without an id stay only where no copy has
    one.  An empty table gives an empty result, other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    index = build_index(rows, bucket_rows).drop("bucket")
    digests = rows.select("id", F.xxhash64("text").alias("text_key"),
                          F.sha2("text", 256).alias("text_sha256"))
    return (digests.join(index, ["text_key", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
