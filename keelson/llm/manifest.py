"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import written
from keelson.operators.joins import join_lookup
from keelson.operators.sequence import with_ordinal

# Every eighth level is stored: an aligned subtree between two stored levels has up to 256 leaves.
LEVELS = 8


def row_digest(values: Sequence[str | Column]) -> Column:
    """SHA-256 (lower-case hex) of a row: each value as its UTF-8 byte count, a colon and its text, null as a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: str | Column, path: str | Column) -> Column:
    """The root that ``digest`` leads to along the siblings of ``path``."""
    start = F.col(digest) if isinstance(digest, str) else digest

    def parent(node: Column, step: Column) -> Column:
        sibling = F.coalesce(step["sibling"], F.lit(""))
        return F.sha2(F.when(step["on_left"], F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(path, start, parent)


def _height(size: Column) -> Column:
    """Levels between a subtree's leaves and its top: all that lie between stored ones, or up to the tree's root."""
    to_root = F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)
    return F.least(to_root, F.lit(LEVELS))


def _subtree(leaves: Column, height: Column) -> Column:
    """All levels of a subtree, lowest first, each the digests of runs of two nodes below (the last may be alone)."""

    def above(nodes: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2))
        return F.transform(firsts, lambda i: F.sha2(F.concat(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(""))), 256))

    turns = F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), height)
    return F.aggregate(turns, F.array(leaves), lambda levels, _: F.concat(levels, F.array(above(F.element_at(levels, -1)))))


def _grouped(nodes: DataFrame) -> DataFrame:
    """One row for each aligned subtree above a stored level: ``tree``, ``place`` of its top, ``size`` and sorted ``nodes``."""
    top = F.shiftright("place", LEVELS).alias("place")
    return nodes.groupBy("tree", top).agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes"))


def _stored(nodes: DataFrame, largest: int, name: str) -> list[DataFrame]:
    """``nodes`` and every ``LEVELS``-th level above them, up to the roots, each written."""
    levels = [nodes]
    while largest > 1 or len(levels) == 1:
        groups = _grouped(levels[-1])
        top = F.element_at(_subtree(F.col("nodes.digest"), _height(F.col("size"))), -1)[0]
        size = F.ceil(F.col("size") / 2**LEVELS).cast("long")
        row = F.lit(None).cast("struct<none:int>")
        levels.append(written(groups.select("tree", "place", size.alias("size"), top.alias("digest"), row.alias("row")), f"{name}_{len(levels)}"))
        largest = -(-largest // 2**LEVELS)
    return levels


def _paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``digest``, ``row``, ``subroot`` and ``path`` of the lowest nodes; ``above`` has the paths of the ``levels``' roots.

    From the top down, each subtree between two stored levels is built again from
    its stored nodes, which gives every node's siblings in it; the path of the
    subtree's top is theirs from there on.
    """
    for nodes in reversed(levels[:-1]):
        groups = _grouped(nodes).join(above.select("tree", "place", "subroot", F.col("path").alias("onward")), ["tree", "place"])
        height = _height(F.col("size"))

        def path(subtree: Column, i: Column, height: Column = height) -> Column:
            def step(level: Column) -> Column:
                at = F.call_function("shiftright", i, level)
                return F.struct((at % 2 == 1).alias("on_left"), F.get(F.get(subtree, level), at.bitwiseXOR(F.lit(1))).alias("sibling"))

            return F.transform(F.slice(F.sequence(F.lit(0), F.lit(LEVELS - 1)), F.lit(1), height), step)

        # Going through a one-element array gives the subtree a name, so that it is built once for all its nodes.
        found = F.transform(F.array(_subtree(F.col("nodes.digest"), height)), lambda t: F.transform("nodes", lambda n, i: F.struct(n.alias("n"), path(t, i).alias("p"))))
        spread = groups.select("tree", "subroot", "onward", F.explode(found[0]).alias("f"))
        above = spread.select("tree", "f.n.place", "f.n.digest", "f.n.row", "subroot", F.concat("f.p", "onward").alias("path"))
    return above


@dataclass
class Manifest:
    """Stored levels of the parts' trees and of the tree over them, and the digest of the whole dataset."""

    parts: list[DataFrame]
    whole: list[DataFrame]
    root: str | None

    def proofs(self) -> DataFrame:
        """Each row's kept columns with ``digest``, ``subroot`` (of its part), ``root`` and ``path``.

        ``path`` has one step for each level up to the root: the ``sibling`` (null for a
        node alone in its run) and whether it stands ``on_left``. ``folded`` follows it.
        """
        none = F.array().cast("array<struct<on_left:boolean,sibling:string>>")
        top = self.whole[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), none.alias("path"))
        roots = _paths(self.whole, top).select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "path")
        found = _paths(self.parts, written(roots, "subroots"))
        return found.select("row.*", "digest", "subroot", F.lit(self.root).cast("string").alias("root"), "path")


def build_manifest(
    rows: DataFrame, values: Sequence[str | Column], id_col: str = "doc_id", part_col: str = "lang", keep: Mapping[str, Column] | None = None
) -> Manifest:
    """Digest every row of a dataset into one root.

    Rows are leaves, digested over ``values`` by ``row_digest``. Each value of ``part_col`` has
    a tree over its rows by ascending id, and a last tree joins the parts'
    roots by ascending value (null first). Nodes are joined two by two; one left
    alone at the end of a level is digested by itself, and a tree of one
    leaf is that leaf. ``keep`` names further columns to hand on with the id.

    Leaves and every eighth level above them are stored in the shared folder;
    proofs build the levels between anew. A subtree has at most 256 nodes, so a
    part of any size is spread over all tasks. Null ids come first, and rows that
    repeat an id follow their digests. An empty table has no root and no proofs.
    """
    row = F.struct(F.col(id_col), *[value.alias(name) for name, value in (keep or {}).items()])
    leaves = rows.select(F.col(part_col).alias("part"), F.col(id_col).alias("id"), row_digest(values).alias("digest"), row.alias("row"))
    leaves = leaves.withColumn("turn", F.monotonically_increasing_id())
    order = [F.col("part").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("digest"), F.col("turn")]
    placed = with_ordinal(written(leaves, "leaves"), order, name="ordinal", start=0)
    parts = placed.groupBy("part").agg(F.min("ordinal").alias("first"), F.count(F.lit(1)).alias("size"))
    parts = written(with_ordinal(parts, [F.col("first")], name="tree", start=0), "parts").withColumnRenamed("part", "own")
    count, largest = parts.agg(F.count(F.lit(1)), F.max("size")).first()
    joined = join_lookup(placed, parts, F.col("part").eqNullSafe(F.col("own")))
    nodes = joined.select("tree", (F.col("ordinal") - F.col("first")).alias("place"), "size", "digest", "row")
    stored = _stored(written(nodes, "level_0"), largest or 0, "level")
    roots = stored[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).cast("long").alias("size"), "digest", "row")
    whole = _stored(written(roots, "roots"), count, "whole")
    top = whole[-1].select("digest").first()
    return Manifest(stored, whole, top and top[0])
