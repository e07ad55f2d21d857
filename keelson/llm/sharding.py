"""Vector bin packing of documents into shards of equal bytes, tokens and rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.numbering import with_group_number
from keelson.llm.storage import written

# Words of any script, single ideographs and single marks: a stand-in for tokens that no vocabulary is needed for.
TOKEN_PATTERN = r"(?U)[\w&&[^\p{IsIdeographic}]]+|[^\s&&[^\w]]|\p{IsIdeographic}"


def pack(demands: np.ndarray, bins: int) -> np.ndarray:
    """A bin for each row of ``demands`` (items by resources, each resource summing to its whole).

    Items are placed largest first, each where the dot product of its demand
    with what is left of the bin's capacity is highest; ties go to the lower
    bin. Every bin's capacity is an equal part of each resource.
    """
    totals = demands.sum(axis=0)
    shares = demands * (bins / np.where(totals > 0, totals, 1))
    left = np.ones((bins, demands.shape[1]))
    placed = np.zeros(len(demands), dtype=np.int64)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        placed[i] = best = int(np.argmax(left @ shares[i]))
        left[best] -= shares[i]
    return placed


def shard_by_packing(
    docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", items: int = 4096
) -> DataFrame:
    """Deal documents into ``shards`` of near equal bytes, tokens and rows.

    Returns ``id_col``, ``size`` (UTF-8 bytes plus one; 1 for a null text),
    ``text_crc32`` (null text: that of the empty text), ``tokens``, ``shard``
    and ``slot``, the row's place in its shard (from 0, without gaps).

    Rows with equal texts form a group and share a shard. Only a group larger
    than a shard in some resource is cut, by document id, into pieces of a
    quarter of a shard. Groups above 1/``items`` of a resource are packed one
    by one; smaller ones are first put together, by a hash of the text, into
    ``items`` bundles. So the packing sees a few times ``items`` sizes however
    large the table is, and every row follows its group's placement. An empty
    table gives an empty result; null or repeated ids are rows like any other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.regexp_count(text, F.lit(TOKEN_PATTERN)).cast("long").alias("tokens"),
            F.xxhash64(text).alias("_text"),
        ),
        "sizes",
    )
    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens")).first()
    if not total["rows"]:
        return rows.select(id_col, "size", "text_crc32", "tokens", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    share = F.greatest(
        F.sum("size") / total["bytes"], F.sum("tokens") / max(total["tokens"], 1), F.count(F.lit(1)) / total["rows"]
    )
    # No more than three times ``items`` groups can hold that much of a resource.
    large = rows.groupBy("_text").agg(share.alias("_share")).where(F.col("_share") > 1 / items)
    pieces = F.when(F.col("_share") > 1 / shards, F.ceil(F.col("_share") * shards * 4)).otherwise(1)
    large = large.select(F.col("_text").alias("_large"), pieces.cast("long").alias("_pieces"))
    piece: Column = F.pmod(F.xxhash64(id_col), F.col("_pieces"))
    itemised = written(
        rows.join(F.broadcast(large), rows["_text"] == large["_large"], "left").select(
            *rows.columns,
            F.when(F.col("_large").isNull(), F.pmod("_text", F.lit(items))).otherwise(F.col("_large")).alias("_item"),
            F.when(F.col("_large").isNull(), F.lit(-1)).otherwise(piece).alias("_piece"),
        ),
        "items",
    )
    sizes = (
        itemised.groupBy("_item", "_piece")
        .agg(F.sum("size").alias("b"), F.sum("tokens").alias("t"), F.count(F.lit(1)).alias("r"))
        .orderBy("_item", "_piece")
        .collect()
    )
    placed = pack(np.array([[x["b"], x["t"], x["r"]] for x in sizes], dtype=float), shards)
    places = docs.sparkSession.createDataFrame(
        [(x["_item"], x["_piece"], int(s)) for x, s in zip(sizes, placed, strict=True)], "_item long, _piece long, shard int"
    )
    sharded = itemised.join(F.broadcast(places), ["_item", "_piece"]).select(id_col, "size", "text_crc32", "tokens", "shard")
    return with_group_number(sharded, "shard", id_col, "slot", total["rows"])
