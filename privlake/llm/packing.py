"""Best-fit packing of documents into training sequences without conflicts.

A sequence (bin) holds no two pieces of one source and no two copies or near
copies of one text.  Pieces are dealt at random over shards of about equal size, and each
shard packs its own from the longest down.  Its bins are ordered by the room
left and carry bitmaps of their sources and duplicate clusters; the search
starts at the tightest bin that has room and goes on to its successors until
one is compatible, so that no compatible bin is missed.

Defined results: documents without words or tokens take no part; a null source or
cluster conflicts with nothing; documents longer than a bin are cut into full
bins and a rest; an empty table gives an empty result."""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from privlake.llm import bpe, simhash
from privlake.session import checkpointed, read_table

#: Words or tokens in a full sequence.
CAPACITY = 2048

#: Pieces that are packed together, about.
SHARD_ROWS = 2000


def text_words(text: str = "text") -> Column:
    """The words of a text: what white space separates."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin of each item; items come in the order in which they are placed."""
    room: list[tuple[int, int]] = []
    source_bits: dict = {}
    cluster_bits: dict = {}
    bins: list[tuple[int, int]] = []
    chosen = []
    for size, source, cluster in zip(sizes, sources, clusters):
        source = 0 if source is None else 1 << source_bits.setdefault(source, len(source_bits))
        cluster = 0 if cluster is None else 1 << cluster_bits.setdefault(cluster, len(cluster_bits))
        at = bisect_left(room, (size, -1))
        while at < len(room) and (bins[room[at][1]][0] & source or bins[room[at][1]][1] & cluster):
            at += 1
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = capacity, len(bins)
            bins.append((0, 0))
        bins[number] = bins[number][0] | source, bins[number][1] | cluster
        if left > size:
            insort(room, (left - size, number))
        chosen.append(number)
    return chosen


def pack(items: DataFrame, capacity: int = CAPACITY, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Pack rows of ``doc_id``, ``size``, ``source`` and ``cluster``.  Returns a
    row for each piece: ``bin_id``, where the piece lies in the bin, and which
    part of the document it is, both in the unit of ``size``."""
    pieces = (items.where("size > 0")
              .select("doc_id", "source", "cluster", "size",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(capacity).cast("long")))
                      .alias("first"))
              .withColumn("size", F.least(F.col("size") - F.col("first"), F.lit(capacity))))
    pieces = pieces.withColumn("cluster", F.when(F.col("size") < capacity, F.col("cluster")))
    total = items.agg(F.sum(F.ceil(F.greatest("size", F.lit(0)) / capacity))).first()[0] or 0
    shards = max(1, -(-int(total) // shard_rows))

    def pack_shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id", "first"], ascending=[False, True, True])
        sources, clusters = (rows[c].astype(object).where(rows[c].notna(), None).tolist() for c in ("source", "cluster"))
        rows["bin"] = best_fit(rows["size"].tolist(), sources, clusters, capacity)
        rows["bin_id"] = rows["shard"] * 2 ** 32 + rows["bin"]
        rows["position"] = rows.groupby("bin")["size"].cumsum() - rows["size"]
        return rows[["bin_id", "position", "doc_id", "first", "size"]]

    return (pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "first"), F.lit(shards)))
            .groupBy("shard")
            .applyInPandas(pack_shard, "bin_id long, position long, doc_id long, first long, size long"))


def near_copy_items(documents: DataFrame) -> DataFrame:
    """Documents as packing items whose cluster is their near-duplicate group.
    Groups are joined by fingerprint, so repeated and null ids do no harm."""
    items = checkpointed(documents.select("doc_id", "source", F.size(text_words()).cast("long").alias("size"),
                                          simhash.fingerprint()("text").alias("fingerprint")).where("size > 0"))
    return (items.join(simhash.fingerprint_groups(items), "fingerprint")
            .select("doc_id", "source", "size", F.col("near_group").alias("cluster")))


def pack_documents(documents: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY) -> DataFrame:
    """Pack documents without near copies, of which only equal texts are kept
    apart, into sequences of at most ``capacity`` tokens.  Tokens are those of
    the rank file; they are counted once and kept."""
    items = documents.select("doc_id", "source", bpe.token_counter(ranks)("text").alias("size"),
                             F.xxhash64(text_words()).alias("cluster"))
    return pack(checkpointed(items), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences, measured in words."""
    return pack(checkpointed(near_copy_items(read_table(spark, root, "documents"))))
