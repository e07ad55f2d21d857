"""Near-duplicate documents by HyperMinHash sketches, banding and a check on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.llm.shingles import shingle_set
from keelson.llm.storage import written
from keelson.llm.texts import hand_back_memory, of_texts
from keelson.operators.joins import join_lookup

BUCKETS = 128
MANTISSA_BITS = 10
BAND_REGISTERS = 4
BANDS = BUCKETS // BAND_REGISTERS
# Sets of up to twice as many shingles are compared whole inside buckets, larger ones by samples of at least so many.
SAMPLE = 2048
MOST = np.uint64(2**64 - 1)
# Up to so many ids (a few MB) are sent to the texts; beyond, texts move to the ids.
LISTED_IDS = 1_000_000
# 8 MB of shingle hashes.
REMEMBERED = 1_000_000
# Two registers of different minima agree in leading zeros (1 in 3) and in all mantissa bits.
CHANCE_MATCH = 1 / 3 / 2**MANTISSA_BITS


@cache
def _donors() -> np.ndarray:
    """For each bucket, the order in which it looks for a filled bucket to borrow from."""
    return np.argsort(np.random.default_rng(0).random((BUCKETS, BUCKETS)), axis=1)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set of sorted distinct hashes: one 16-bit register per bucket.

    The top bits of a hash choose its bucket. A register keeps the bucket's
    lowest hash as its count of leading zeros and the ``MANTISSA_BITS`` that
    follow the first one. An empty bucket borrows the register of the first
    filled bucket in an order of its own, so that small sets also agree in
    a share of registers equal to their similarity.
    """
    index_bits = BUCKETS.bit_length() - 1
    edges = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - index_bits)
    first = np.searchsorted(hashes, edges)
    last = np.append(first[1:], len(hashes))
    filled = first < last
    rest = hashes[np.minimum(first, len(hashes) - 1)] << np.uint64(index_bits)
    high = (rest >> np.uint64(12)).astype(np.float64)  # 52 bits: exact in a double
    _, exponent = np.frexp(high)
    zeros = 52 - exponent
    mantissa = (rest << np.minimum(zeros + 1, 63).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    out = (zeros.astype(np.uint64) << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)
    if not filled.all():
        order = _donors()
        donor = order[np.arange(BUCKETS), np.argmax(filled[order], axis=1)]
        out = np.where(filled, out, out[donor])
    return out


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less the matches that chance brings."""
    return ((a == b).mean(axis=-1) - CHANCE_MATCH) / (1 - CHANCE_MATCH)


def could_be_similar(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sizes and sketches leave room for ``similarity``, five standard errors allowed for."""
    small, large = np.minimum(n_a, n_b), np.maximum(n_a, n_b)
    error = np.sqrt(similarity * (1 - similarity) / np.minimum(BUCKETS, small))
    return (small >= similarity * large) & (estimated_similarity(a, b) >= similarity - 5 * error)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint16).reshape(-1, BUCKETS)


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``id_col``, ``n_shingles``, ``content`` (hash of the whole shingle set) and ``sketch`` of each row."""

    def sketch(text: str | None) -> dict:
        hashes = shingle_set(text, width)
        n = len(hashes)
        return {"n": n, "content": xxhash.xxh3_128_digest(hashes.tobytes()) if n else None, "sketch": registers(hashes).tobytes() if n else None}

    sketch = of_texts(sketch, "struct<n: long, content: binary, sketch: binary>")
    made = docs.select(F.col(id_col), sketch(text_col).alias("s"))
    return made.select(id_col, F.col("s.n").alias("n_shingles"), "s.content", "s.sketch")


def _likely(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sketches leave room for ``similarity``."""
    a = classes.select(F.col("node").alias("a"), F.col("n_shingles").alias("n_a"), F.col("sketch").alias("s_a"))
    b = classes.select(F.col("node").alias("b"), F.col("n_shingles").alias("n_b"), F.col("sketch").alias("s_b"))

    @F.pandas_udf("boolean")
    def likely(s_a: pd.Series, s_b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        return pd.Series(could_be_similar(_matrix(s_a), _matrix(s_b), n_a.to_numpy(), n_b.to_numpy(), similarity))

    sized = pairs.join(a, "a").join(b, "b").where(F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
    return sized.where(likely("s_a", "s_b", "n_a", "n_b")).select("a", "b")


def _confirmed(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share at least ``percent`` of their union."""
    ends = pairs.select("a").union(pairs.select("b")).distinct()
    texts = written(join_lookup(docs.select(F.col(id_col).alias("a"), F.col(text_col).alias("t")), ends, "a", "left_semi", LISTED_IDS), "texts")

    @F.arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # Shingle sets of texts that were met last: up to ``REMEMBERED`` hashes in all.
        known: dict[str, np.ndarray] = {}
        held = 0

        def set_of(text: str) -> np.ndarray:
            nonlocal held
            if text not in known:
                if held > REMEMBERED:
                    known.clear()
                    held = 0
                known[text] = shingle_set(text, width)
                held += len(known[text])
            return known[text]

        for left, right in batches:
            out = []
            for a, b in zip(left, right, strict=True):
                x, y = set_of(a.as_py()), set_of(b.as_py())
                shared = len(np.intersect1d(x, y, assume_unique=True))
                out.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.array(out, pa.bool_())
        known.clear()
        hand_back_memory()

    both = pairs.join(texts.withColumnRenamed("t", "t_a"), "a").join(texts.select(F.col("a").alias("b"), F.col("t").alias("t_b")), "b")
    return both.where(similar("t_a", "t_b")).select("a", "b")


def _level(n: np.ndarray) -> np.ndarray:
    """How often a set of ``n`` hashes is halved before it is compared in a bucket."""
    return np.floor(np.log2(np.maximum(n / SAMPLE, 1))).astype(np.int64)


def _samples(docs: DataFrame, nodes: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``node`` and ``hashes`` of the documents in ``nodes``: the full set, or its lowest hashes if it is large."""

    def sample(text: str | None) -> bytes:
        hashes = shingle_set(text, width)
        return hashes[hashes <= MOST >> np.uint64(_level(len(hashes)))].tobytes()

    wanted = join_lookup(docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("t")), nodes, "node", "left_semi", LISTED_IDS)
    return wanted.select("node", of_texts(sample, "binary")("t").alias("hashes"))


def shared_counts(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """Sizes of the intersections of every two of ``sets``, by products of slices of their incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    place = np.cumsum(common) - 1
    keep = common[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(common.sum()), columns):
        lo, hi = np.searchsorted(column, [start, start + columns])
        part = np.zeros((len(sets), columns), dtype=np.float32)
        part[owner[lo:hi], column[lo:hi] - start] = 1
        out += part @ part.T
    return out


def _in_blocks(members: DataFrame, block: int, *columns: str) -> DataFrame:
    """Members of each bucket by pairs of blocks ``x`` and ``y``.

    A bucket of more than ``block`` members is cut into blocks, and each two
    blocks meet on their own, so that no comparison holds more than two blocks.
    """
    blocks = F.ceil(F.col("size") / block)
    dealt = members.withColumn("own", F.pmod(F.xxhash64("node"), blocks))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return dealt.select("key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "node", *columns)


def _hopeful(members: DataFrame, similarity: float, block: int, rows: int = 5000) -> DataFrame:
    """``key`` and ``node`` of the members whose sketch leaves room for a link into another component of the bucket.

    About ``rows`` rows, of many small buckets or one pair of blocks, are looked at together.
    """
    dealt = written(_in_blocks(members, block, "component", "n_shingles", "sketch"), "sketched")
    groups = max(1, dealt.count() // rows)

    def hopeful(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["key", "x", "y"], kind="stable")
        place = group[["key", "x", "y"]].to_numpy()
        edges = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]).any(axis=1), [True])))
        sketch, n, component = _matrix(group["sketch"]), group["n_shingles"].to_numpy(), group["component"].to_numpy()
        keep = np.zeros(len(group), dtype=bool)
        for lo, hi in zip(edges[:-1], edges[1:], strict=True):
            for i in range(lo, hi):
                if not keep[i]:
                    near = could_be_similar(sketch[i], sketch[lo:hi], n[i], n[lo:hi], similarity) & (component[lo:hi] != component[i])
                    keep[lo:hi] |= near
                    keep[i] = near.any()
        return group.loc[keep, ["key", "node"]]

    together = dealt.groupBy(F.pmod(F.xxhash64("key", "x", "y"), F.lit(groups)))
    return together.applyInPandas(hopeful, "key long, node long").distinct()


def _across(members: DataFrame, percent: int, block: int) -> DataFrame:
    """Links between different components inside buckets, found block against block.

    Returns ``a``, ``b`` and ``sure``: sets compared whole are decided here, and one
    link then stands for all between two components; sets compared by samples
    come out when five standard errors leave room for a link.
    """
    dealt = _in_blocks(members, block, "component", "n_shingles", "hashes")
    similarity = percent / 100

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node")
        node, component, n = (group[c].to_numpy() for c in ("node", "component", "n_shingles"))
        sets, level = [np.frombuffer(h, dtype=np.uint64) for h in group["hashes"]], _level(n)
        found = []
        for top in np.unique(level):
            at = np.flatnonzero((level == top) | (level == top - 1))
            if len(np.unique(component[at])) < 2:
                continue
            cut = [sets[i][: np.searchsorted(sets[i], MOST >> np.uint64(top), "right")] for i in at]
            size = np.array([len(s) for s in cut], dtype=np.float64)
            shared = shared_counts(cut)
            union = np.maximum(size[:, None] + size - shared, 1)
            error = np.sqrt(similarity * (1 - similarity) / union) if top else 0.0
            linked = 100 * shared >= (percent - 500 * error) * union
            i, j = np.nonzero(np.triu(linked & (component[at][:, None] != component[at]), 1))
            i, j = at[i], at[j]
            new = np.maximum(level[i], level[j]) == top
            links = pd.DataFrame({"a": node[i], "b": node[j], "x": component[i], "y": component[j], "sure": not top})[new]
            found.append(links if top else links.drop_duplicates(["x", "y"]))
        return pd.concat(found)[["a", "b", "sure"]] if found else pd.DataFrame({"a": [], "b": [], "sure": []})

    return dealt.groupBy("key", "x", "y").applyInPandas(compare, "a long, b long, sure boolean").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, width: int = 5, block: int = 512
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles share ``percent`` of their union.

    Returns one row per document: ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (the
    document stands for its component).

    1. Each text becomes a HyperMinHash sketch. Documents with equal shingle sets
       collapse into one class at once, however many they are.
    2. Four registers make a band; classes that agree in a band share a bucket. A
       pair at 75 % misses all 32 bands about once in 200,000.
    3. In each bucket every class is compared with the lowest one only. The sketch
       estimate drops hopeless pairs, the full sets decide the others, and
       the links that hold are joined into components.
    4. Buckets of three or more that still hold several components are compared
       throughout, across components only, by sketches and then on shingle
       sets, so that no link between them is lost.

    A text without words (or null) has no shingles and is linked with nothing. A
    row without id takes no part in links: its ``component_id`` is null and it is
    kept. Rows that repeat an id are judged each by its own text: they are first
    written with row numbers, which stand in for the ids. An
    empty table gives an empty result. Ids are whole numbers.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows, ids = named.agg(F.count("id"), F.count_distinct("id")).first()
    if rows == ids:
        return _linked(docs, id_col, text_col, percent, width, block)
    numbered = written(named.withColumn("row", F.monotonically_increasing_id()), "numbered")
    linked = _linked(numbered.where("id is not null"), "row", "text", percent, width, block).join(numbered.select("row", "id"), "row")
    lowest = linked.groupBy("component_id").agg(F.min("id").alias("lowest"))
    known = linked.join(lowest, "component_id").select("id", "n_shingles", F.col("lowest").alias("component_id"), (F.col("id") == F.col("lowest")).alias("kept"))
    unnamed = sketches(numbered.where("id is null"), "id", "text", width).select("id", "n_shingles", F.lit(None).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    return known.union(unnamed).withColumnRenamed("id", id_col)


def _linked(docs: DataFrame, id_col: str, text_col: str, percent: int, width: int, block: int) -> DataFrame:
    """``near_duplicates`` of rows whose ids do not repeat."""
    similarity = percent / 100
    sketched = written(sketches(docs, id_col, text_col, width), "sketches")
    classes = written(
        sketched.where("n_shingles > 0")
        .groupBy("content")
        .agg(F.min(F.col(id_col).cast("long")).alias("node"), F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch"))
        .where("node is not null"),
        "classes",
    )
    step = 2 * BAND_REGISTERS
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("sketch", i * step + 1, step)) for i in range(BANDS)])
    banded = classes.select("node", F.explode(keys).alias("key"))
    shared = written(
        banded.groupBy("key").agg(F.min("node").alias("lowest"), F.count(F.lit(1)).alias("size")).where("size > 1"), "buckets"
    )
    members = written(banded.join(shared, "key"), "members")
    to_lowest = members.where("node <> lowest").select(F.col("lowest").alias("a"), F.col("node").alias("b")).distinct()
    likely = written(_likely(to_lowest, classes, similarity), "likely")
    links = written(_confirmed(likely, docs, id_col, text_col, width, percent), "confirmed")
    found = written(connected_components(links, "a", "b"), "components")

    placed = written(
        members.where("size > 2").join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed"
    )
    apart = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi").select("key")
    split = written(placed.join(apart, "key", "left_semi").join(classes.select("node", "n_shingles", "sketch"), "node"), "split")
    split = written(split.join(_hopeful(split, similarity, block), ["key", "node"], "left_semi").drop("sketch"), "hopeful")
    samples = written(_samples(docs, split.select("node").distinct(), id_col, text_col, width), "samples")
    rest = written(_across(split.join(samples, "node"), percent, block), "rest")
    unsure = rest.where("not sure").select("a", "b")
    more = rest.where("sure").select("a", "b").union(_confirmed(unsure, docs, id_col, text_col, width, percent))
    joined = found.select(F.col("component").alias("a"), F.col("node").alias("b")).union(more)
    final = connected_components(joined, "a", "b")

    named = classes.join(final, "node", "left").select("content", F.coalesce("component", "node").alias("_component"))
    out = sketched.join(named, "content", "left").select(
        id_col, "n_shingles", F.coalesce("_component", F.when(F.col("n_shingles") == 0, F.col(id_col).cast("long"))).alias("component_id")
    )
    out = out.withColumn("component_id", F.when(F.col(id_col).isNotNull(), F.col("component_id")))
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
