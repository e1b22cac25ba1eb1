"""Sharding by Karmarkar-Karp differencing: shards of nearly equal bytes.

Rows with equal texts are one group, which no two shards share. A partial
partition spreads some groups over all shards. The two with the largest spread
(most bytes in a shard less fewest) are combined again and again, the fullest
shard of one with the emptiest of the other, until one partition of all is left.

Groups that hold a good part of a shard are differenced one by one. All smaller
ones are first dealt into a fixed number of parcels by a hash, so that one task
can difference what is left of any number of documents.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.places import with_places

# Parcels of small groups. A group as large as a parcel is on average isn't put into one.
PARCELS = 8_192


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each of the sizes; equal spreads go by their order."""
    # A partial partition: its spread, its order, and for each shard its excess over the emptiest and its items.
    heap = [(-size, n, [(0, None)] * (shards - 1) + [(size, n)]) for n, size in enumerate(sizes)]
    heapq.heapify(heap)
    for order in range(len(sizes), 2 * len(sizes) - 1):
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        # Ascending beside descending. Items stay in nested pairs, so that joining them costs nothing.
        joined = [(a + b, (x, y) if None not in (x, y) else y if x is None else x) for (a, x), (b, y) in zip(one, reversed(other))]
        joined.sort(key=lambda part: part[0])
        least = joined[0][0]
        heapq.heappush(heap, (least - joined[-1][0], order, [(size - least, items) for size, items in joined]))
    found = [0] * len(sizes)
    for shard, (_, items) in enumerate(heap[0][2] if heap else []):
        left = [items]
        while left:
            item = left.pop()
            if isinstance(item, tuple):
                left += item
            elif item is not None:
                found[item] = shard
    return found


def assign(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, size, text_crc32, shard, slot`` for every row.

    ``size`` is the text's length in UTF-8 plus 1 for its end; a null text is
    empty. Shards and slots count from 0; the slots of a shard ascend by ``key``,
    nulls first, equal keys by ``text_crc32``. A group with more than its part of
    all bytes has a shard to itself. Without groups to fill them shards stay empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"), (F.octet_length(body) + F.lit(1).cast("long")).alias("size"), F.crc32(body).alias("text_crc32"),
        F.unhex(F.sha2(body, 256)).alias("group")).checkpoint()
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    parcel = F.pmod(F.xxhash64("group"), F.lit(PARCELS)).cast("string").cast("binary")
    # At most PARCELS groups are this large.
    large = groups.where(F.col("size") * PARCELS >= total).select("group", F.lit(True).alias("large"))
    placed = rows.join(F.broadcast(large), "group", "left").withColumn("item", F.when(F.col("large"), F.col("group")).otherwise(parcel))

    def run(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values(["size", "item"], ascending=[False, True])
        return pd.DataFrame({"item": items["item"], "shard": difference(items["size"].tolist(), shards)})

    items = placed.groupBy("item").agg(F.sum("size").alias("size"))
    dealt = items.groupBy().applyInPandas(run, "item binary, shard int")
    found = placed.join(F.broadcast(dealt), "item").select("key", "size", "text_crc32", "shard")
    return with_places(found, "shard", "key", "text_crc32").select("key", "size", "text_crc32", "shard", F.col("place").alias("slot"))
