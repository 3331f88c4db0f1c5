"""Documents dealt over shards of nearly equal bytes, with equal texts kept together.

Groups of equal texts can't be split.  Sorted by size, the largest first, each enters the
shard with the least room that still takes it; the open shards stand in a balanced tree
ordered by room.  For a given capacity that needs close to the fewest shards.  For a given
number of shards, the smallest capacity that needs no more of them makes them even.

The plan is made over a bounded number of items.  A group larger than a small part of a
shard is an item of its own.  The many smaller ones are dealt by hash into bundles, and a
bundle, whose exact size is known, is placed like a group.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, functions as F

from cellarlens.llm.places import numbered
from cellarlens.session import materialize

ITEMS_PER_SHARD = 1024
LAW = "bytes"


class RoomTree:
    """Open shards as (room, shard) in a search tree that random weights keep balanced.

    A node is (entry, weight, left, right); a parent's weight is the larger one.
    """

    def __init__(self):
        self.top, self.random = None, Random(1)

    @classmethod
    def _split(cls, node, entry):
        """The entries below ``entry`` and the others."""
        if node is None:
            return None, None
        own, weight, left, right = node
        if own < entry:
            below, others = cls._split(right, entry)
            return (own, weight, left, below), others
        below, others = cls._split(left, entry)
        return below, (own, weight, others, right)

    @classmethod
    def _join(cls, left, right):
        """One tree of two, all entries of ``left`` being smaller."""
        if left is None or right is None:
            return left or right
        if left[1] > right[1]:
            return *left[:3], cls._join(left[3], right)
        return *right[:2], cls._join(left, right[2]), right[3]

    def add(self, room: int, shard: int) -> None:
        below, others = self._split(self.top, (room, shard))
        self.top = self._join(self._join(below, ((room, shard), self.random.random(), None, None)), others)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the entry with the least room for ``size``, the first shard on ties."""
        below, fitting = self._split(self.top, (size, -1))
        if fitting is None:
            return None
        node = fitting
        while node[2]:
            node = node[2]
        room, shard = node[0]
        self.top = self._join(below, self._split(fitting, (room, shard + 1))[1])
        return room, shard


def best_fit(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """The shard of each of ``sizes``, which descend; None if that takes over ``most`` shards.

    A size above ``capacity`` gets a shard of its own.
    """
    rooms, found, shards = RoomTree(), [], 0
    for size in sizes:
        room, shard = rooms.take_tightest(size) or (max(capacity, size), shards)
        if shard == shards:
            shards += 1
            if most and shards > most:
                return None
        found.append(shard)
        if room > size:
            rooms.add(room - size, shard)
    return found


def even_fit(sizes: list[int], shards: int) -> list[int]:
    """The shard of each of ``sizes``, which descend, for the smallest capacity that ``shards`` shards suffice for.

    The capacity is found by halving, to a ten-thousandth.  Sizes above an even share take
    a shard each, and the rest is shared by the other shards.
    """
    left, rest, large = shards, sum(sizes), 0
    while large < len(sizes) and left > 1 and sizes[large] * left > rest:
        rest, left, large = rest - sizes[large], left - 1, large + 1
    low = -(-rest // left)
    high = low + max(sizes[large:], default=0)  # best fit leaves no shard this much below the others
    found = best_fit(sizes, low, shards)
    if found is not None:
        return found
    found = best_fit(sizes, high, shards)
    while high - low > 1 + low // 10_000:
        middle = (low + high) // 2
        trial = best_fit(sizes, middle, shards)
        if trial is None:
            low = middle
        else:
            high, found = middle, trial
    return found


def shard_documents(docs: DataFrame, *, shards: int | None = 16, capacity: int | None = None,
                    id_col: str = "doc_id", items_per_shard: int = ITEMS_PER_SHARD) -> DataFrame:
    """Every row of ``docs`` with its shard and its slot there, balanced by bytes.

    Give either ``shards``, how many to fill evenly, or ``capacity``, the bytes that a shard
    may hold, of which as few as possible are then opened (a larger group gets one alone).

    Columns: ``id_col``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``law``
    ("bytes"), ``shard`` (from 0) and ``slot`` (from 0, gapless, by ``id_col``).  A null text
    counts as no bytes and has checksum 0.  Repeated rows each get a slot.  Other columns
    don't matter, whatever their names.  An empty table gives an empty result.

    The driver plans at most ``2 * items_per_shard`` items for each shard.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = materialize(docs.select(
        id_col, (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group_")), "sized")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    most = items_per_shard * (shards if capacity is None else -(-total // capacity) or 1)
    alone = F.col("size_") * most >= total
    items = (rows.groupBy("group_").agg(F.sum("size").alias("size_"))
             .groupBy(alone.alias("alone_"), F.when(alone, F.col("group_")).otherwise(F.pmod("group_", F.lit(most))).alias("item_"))
             .agg(F.sum("size_").alias("size_")).collect())
    items.sort(key=lambda item: (-item["size_"], item["alone_"], item["item_"]))
    sizes = [item["size_"] for item in items]
    found = even_fit(sizes, shards) if capacity is None else best_fit(sizes, capacity)
    spark = docs.sparkSession
    planned = {alone: spark.createDataFrame(
        [(item["item_"], shard) for item, shard in zip(items, found, strict=True) if item["alone_"] == alone],
        f"item_ long, {name} int") for alone, name in ((True, "own_"), (False, "shared_"))}
    dealt = (rows.join(F.broadcast(planned[True].withColumnRenamed("item_", "group_")), "group_", "left")
             .withColumn("item_", F.pmod("group_", F.lit(most)))
             .join(F.broadcast(planned[False]), "item_", "left")
             .select(id_col, "size", "text_crc32", F.lit(LAW).alias("law"), F.coalesce("own_", "shared_").alias("shard")))
    return numbered(dealt, "shard", id_col, "slot")
