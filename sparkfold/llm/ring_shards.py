"""Even shards from a consistent-hash ring with bounded loads.

The ring has a fixed number of cells. Each shard owns many virtual nodes, spread by
hash; a document's id picks a cell, and the next node clockwise names its shard. A
shard takes only its bound, which leaves all counts equal or one apart; what it
cannot take goes on clockwise to the next node of a shard with room. So balance is
guaranteed, and another number of shards moves few documents: those of the new
shard's cells and the overflow.

Only the count of documents in each cell reaches the driver, as many numbers as the
ring has cells. A null id is a value of its own, repeated rows are placed one by one,
and a null text has no bytes.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.llm.rows import column
from sparkfold.llm.texts import mix
from sparkfold.tables import read_table

SHARDS = 8
VIRTUAL_NODES = 64
CELLS = 1 << 13

PIECE = "cell long, first long, last long, shard int, base long"


def ring_nodes(shards: int, virtual_nodes: int, cells: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in ring order. A shard's nodes do not depend on how many shards there are."""
    number = np.arange(shards * virtual_nodes, dtype=np.uint64)
    return sorted(zip((mix(number + np.uint64(1)) % np.uint64(cells)).tolist(), (number // np.uint64(virtual_nodes)).astype(int).tolist()))


def place_cells(counts: dict[int, int], shards: int, virtual_nodes: int, cells: int) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each cell go to which shard: (cell, first rank, rank after the last, shard, first slot)."""
    nodes = ring_nodes(shards, virtual_nodes, cells)
    starts = [cell for cell, _ in nodes]
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, taken, pieces = [0] * shards, {}, []

    def take(cell: int, shard: int) -> None:
        n = min(counts[cell] - taken.get(cell, 0), room[shard] - used[shard])
        if n > 0:
            first = taken.get(cell, 0)
            pieces.append((cell, first, first + n, shard, used[shard]))
            taken[cell] = first + n
            used[shard] += n

    for cell in sorted(counts):
        take(cell, nodes[bisect_left(starts, cell) % len(nodes)][1])
    for cell in sorted(counts):
        at = bisect_left(starts, cell)
        while taken.get(cell, 0) < counts[cell]:
            at += 1
            take(cell, nodes[at % len(nodes)][1])
    return pieces


def ring_shards(docs: DataFrame, shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``size`` (bytes of text plus one), ``text_crc32``, ``shard`` and ``slot``, gapless from 0 in each shard."""
    text = F.coalesce(column(text_column), F.lit(""))
    own = docs.select(column(id_column).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    own = own.withColumn("point", F.xxhash64("doc_id")).withColumn("cell", F.pmod("point", F.lit(cells)))
    by_cell = docs.select(F.pmod(F.xxhash64(column(id_column)), F.lit(cells)).alias("cell")).groupBy("cell").count()
    pieces = place_cells({r["cell"]: r["count"] for r in by_cell.collect()}, shards, virtual_nodes, cells)
    ranked = own.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("point", "doc_id", "size", "text_crc32")) - 1)
    placed = ranked.join(F.broadcast(docs.sparkSession.createDataFrame(pieces, PIECE)), "cell").where("rank >= first and rank < last")
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("rank") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shards whose counts differ by at most one."""
    placed = ring_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
