"""Sharding on a consistent-hash ring with bounded loads.

Every shard stands at many points (virtual nodes) of a ring, and a document belongs to the next point
clockwise of its own hash. A shard that has reached its bound is passed over: its documents continue
clockwise to the next shard with room. The ring is cut into equal arcs. Only the number of documents
in each arc, a small table of fixed size, is needed to lay out all shards; the documents then look
their places up.
"""

from __future__ import annotations

import math
from hashlib import blake2b

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

N_SHARDS = 40
#: Arcs of the ring and points of each shard on it.
ARCS = 4096
POINTS = 64

#: Documents of an arc up to number ``until`` go to ``shard``, where they take slots from ``offset`` plus their number.
Place = tuple[int, int, int, int]


def lay_out(counts: dict[int, int], n_shards: int, slack: float = 0.0, arcs: int = ARCS, points: int = POINTS) -> list[Place]:
    """Places ``(arc, until, shard, offset)`` for ``counts`` documents in each arc of the ring.

    No shard gets more than ``1 + slack`` times the mean. With no slack the numbers of any two shards
    differ by one at most; more slack means fewer documents that move when a shard is added.
    """
    total = sum(counts.values())
    if slack:
        room = [math.ceil((1 + slack) * total / n_shards)] * n_shards
    else:
        room = [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]
    place = lambda shard, point: int.from_bytes(blake2b(f"{shard}/{point}".encode(), digest_size=8).digest())
    ring = sorted((place(s, p) * arcs >> 64, place(s, p), s) for s in range(n_shards) for p in range(points))
    used, places, at = [0] * n_shards, [], 0
    for arc in range(arcs):
        while at < len(ring) and ring[at][0] < arc:
            at += 1
        done, step = 0, 0
        while done < counts.get(arc, 0):
            shard = ring[(at + step) % len(ring)][2]
            take = min(counts[arc] - done, room[shard] - used[shard])
            if take:
                places.append((arc, done + take, shard, used[shard] - done))
                done, used[shard] = done + take, used[shard] + take
            step += 1
    return places


def _arc(key: Column, arcs: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(arcs)).cast("int")


def assign_shards(docs: DataFrame, key: str = "doc_id", n_shards: int = N_SHARDS, slack: float = 0.0,
                  tie_breakers: tuple[str, ...] = ()) -> DataFrame:
    """Add ``shard`` and ``slot`` (its documents' numbers from 0, without gaps) to each row.

    The key alone sets a row's point on the ring, null being a key like any other. Rows with equal keys
    are told apart by ``tie_breakers``; rows equal in these too are interchangeable. The layout is a
    table of at most one row for each arc and each time that a shard fills up, so it is broadcast.
    """
    spark = docs.sparkSession
    counts = docs.groupBy(_arc(F.col(key), ARCS).alias("arc")).count().collect()
    places = spark.createDataFrame(lay_out({r["arc"]: r["count"] for r in counts}, n_shards, slack),
                                   "__arc int, until long, shard int, offset long")
    pieces = places.groupBy("__arc").agg(F.array_sort(F.collect_list(F.struct("until", "shard", "offset"))).alias("__places"))
    order = Window.partitionBy("__arc").orderBy(F.xxhash64(key, F.lit(1)), key, *tie_breakers)
    numbered = docs.withColumn("__arc", _arc(F.col(key), ARCS)).withColumn("__number", F.row_number().over(order) - 1)
    place = F.filter("__places", lambda p: p.until > F.col("__number"))[0]
    return (numbered.join(F.broadcast(pieces), "__arc")
            .withColumn("__place", place)
            .withColumns({"shard": F.col("__place.shard"), "slot": F.col("__place.offset") + F.col("__number")})
            .drop("__arc", "__number", "__places", "__place"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most.

    ``size`` is the UTF-8 length of the text plus 16 bytes for the record. A null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, tie_breakers=("text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
