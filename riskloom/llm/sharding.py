"""Split a corpus into contiguous shards whose largest byte size is as small as possible.

Documents with equal texts always share a shard. Texts are ordered by a 64-bit
hash whose leading bits name one of ``CELLS`` cells; a cell is the atomic group
of the partition, so all copies of a text are in one. The smallest shard
capacity that still fits all cells into the wanted number of shards is found by
binary search with a greedy check, and the order is cut where that greedy pass
cuts it. Only the cells' sizes, a fixed number of integers, reach the driver.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.llm.tables import read_table
from riskloom.session import reliable_checkpoint

CELL_BITS = 16
CELLS = 1 << CELL_BITS
SLOT_BLOCKS = 2048


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Ends (exclusive) of ``shards`` contiguous runs of ``sizes`` with the smallest largest sum.

    A capacity is feasible when filling runs greedily up to it needs at most
    ``shards`` runs; feasibility is monotone, so the smallest one is found by
    bisection. Runs may be empty when there are fewer groups than shards.
    """
    total = [0, *accumulate(sizes)]

    def greedy(capacity: int) -> list[int]:
        ends = [0]
        for _ in range(shards):
            ends.append(bisect_right(total, total[ends[-1]] + capacity) - 1)
        return ends[1:]

    low, high = max([0, *sizes, -(-total[-1] // shards)]), total[-1]
    while low < high:
        middle = (low + high) // 2
        if greedy(middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return greedy(low)


def byte_balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Assign every document to a shard of nearly equal bytes and a slot within it.

    Returns doc_id, size (UTF-8 bytes plus one for a separator), text_crc32,
    shard and slot (gapless from 0 in each shard). A null text counts as empty.
    Repeated rows each get a slot; an empty table gives no rows; other columns
    are ignored. Slots are numbered in blocks of hashed doc_id, so one text
    that makes up much of the corpus is still numbered by many tasks.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = reliable_checkpoint(docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).cast("int").alias("cell"),
        F.pmod(F.xxhash64(F.col("doc_id")), F.lit(SLOT_BLOCKS)).cast("int").alias("block"),
    ))
    sizes = [0] * CELLS
    for row in slim.groupBy("cell").agg(F.sum("size").alias("size")).collect():
        sizes[row.cell] = row.size
    cuts = minimax_cuts(sizes, shards)[:-1]
    shard = sum(((F.col("cell") >= F.lit(c)).cast("int") for c in cuts), F.lit(0))
    placed = slim.withColumn("shard", shard)
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "block").agg(F.count("*").alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    # at most shards * SLOT_BLOCKS rows, whatever the corpus size
    rank = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id"))
    return placed.withColumn("rank", rank).join(F.broadcast(offsets), ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - 1).alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 16 shards of nearly equal bytes, for balanced readers."""
    return byte_balanced_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
