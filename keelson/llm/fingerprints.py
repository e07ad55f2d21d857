"""Document fingerprints: the shingle hashes below a fixed fraction of all hashes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.storage import written

# Every fourth hash is kept.
FRACTION = 0.25


def sketch(text: Column, width: int = 5, fraction: float = FRACTION) -> Column:
    """The sorted distinct hashes of ``width``-word shingles that lie below ``fraction`` of the hash range.

    The bound is the same for every text, so ``merged`` sketches of parts are that
    of the whole, and a short text's sketch is still found within a
    long one's. Where no hash lies below the bound the lowest one stands in: a text with words never
    has an empty sketch. Hashes have 32 bits. A text of fewer words is one shingle.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    bound = int(2**32 * fraction)

    def hashes(held: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(held) - width, F.lit(0)))
        shingles = F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(held, i + k) for k in range(width)]), 32))
        return F.when(F.size(held) > 0, shingles).otherwise(F.array().cast("array<bigint>"))

    def lowest(held: Column) -> Column:
        least = F.filter(F.array(F.array_min(held)), lambda x: x >= bound)
        return F.array_sort(F.array_distinct(F.concat(F.filter(held, lambda x: x < bound), least)))

    # Going through a one-element array gives a value a name, so that it is worked out once.
    return F.get(F.transform(F.transform(F.array(words), hashes), lowest), F.lit(0))


def merged(a: str | Column, b: str | Column, fraction: float = FRACTION) -> Column:
    """The sketch of all shingles of two sketches made with the same ``fraction``."""
    both = F.array_sort(F.array_union(a, b))
    below = F.filter(both, lambda x: x < int(2**32 * fraction))
    return F.when(F.size(below) > 0, below).otherwise(F.slice(both, 1, 1))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated Jaccard similarity of two sketches; two empty ones are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(a: str | Column, b: str | Column) -> Column:
    """Estimated share of the smaller document's shingles that the other one holds; an empty sketch is within any."""
    least = F.least(F.size(a), F.size(b))
    return F.when(least == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / least)


def written_out(hashes: str | Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, ascending, parted by blanks."""
    return F.array_join(F.transform(hashes, lambda x: F.lower(F.hex(x))), " ")


def with_next(docs: DataFrame, order: list[str], values: dict[str, str]) -> DataFrame:
    """Add values of the next row in ``order`` (after the last row: of the first).

    Rows are cut into about as many runs as each run has rows, and ``lead`` works
    within a run. A hash of its ``order`` columns decides whether a row opens a run, so runs are
    alike in size however the values are spread; only rows alike in all of ``order``
    never part. The row that opens a run also goes to the run before it,
    so texts move once.
    """
    key = F.struct(*order)
    rows_per_run = max(256, math.isqrt(docs.count()))
    opens = F.pmod(F.xxhash64(F.lit("run"), *order), F.lit(rows_per_run)) == 0
    cuts = docs.agg(F.min(key).alias("_first"), F.collect_set(F.when(opens, key)).alias("_cuts"))
    # The first row opens run 0 without a cut.
    cuts = cuts.select("_first", F.array_sort(F.filter("_cuts", lambda c: c != F.col("_first"))).alias("_cuts"))
    cuts = written(cuts, "runs")
    last = cuts.select(F.size("_cuts")).first()[0]
    # A row's run is the number of cuts up to it, found by halving steps.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(last.bit_length() + 1))])
    run = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get("_cuts", at + step - 1) <= F.col("_key"), at + step).otherwise(at)
    )
    before = F.when(F.col("_key") == F.col("_first"), F.lit(last)).when(opens, F.col("_run") - 1)
    # ``cuts`` is a single row.
    own = docs.withColumn("_key", key).join(F.broadcast(cuts)).withColumn("_run", run).withColumn("_before", before)
    own = own.drop("_cuts", "_first", "_key")
    places = F.filter(F.array("_run", "_before"), lambda r: r.isNotNull())
    placed = own.select(*docs.columns, F.posexplode_outer(places).alias("_extra", "_run"))
    within = Window.partitionBy("_run").orderBy("_extra", *order)
    led = placed.withColumns({name: F.lead(value).over(within) for value, name in values.items()})
    return led.where("_extra = 0").drop("_run", "_extra")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited one whose second half comes from the next document.

    The last half of the characters (rounded down) gives way to as many from the
    start of the next document by ascending id, or all it has; the first document
    follows the last. Returns ``id_col``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the edited text
    and to the next document) and ``within_edited`` and ``within_next``
    (containment). A null text counts as empty. Null ids come first; rows that
    repeat an id follow each other in a fixed order. A lone document follows itself.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), text.alias("_text")).withColumn("_sketch", sketch(F.col("_text")))
    rows = with_next(rows.withColumn("_tie", F.xxhash64("_text")), [id_col, "_tie"], {"_text": "_next", "_sketch": "_next_sketch"})
    half = F.call_function("div", F.length("_text"), F.lit(2)).cast("int")
    kept = F.substring("_text", F.lit(1), F.length("_text") - half)
    edited = rows.withColumn("_edited", F.concat(kept, F.substring("_next", F.lit(1), half)))
    edited = edited.withColumn("_edited_sketch", sketch(F.col("_edited")))
    return edited.select(
        id_col,
        F.length("_text").cast("long").alias("n_chars"),
        F.sha2(F.col("_edited").cast("binary"), 256).alias("edited_sha256"),
        written_out("_sketch").alias("fingerprint"),
        written_out("_edited_sketch").alias("edited_fingerprint"),
        likeness("_sketch", "_edited_sketch").alias("near_edited"),
        likeness("_sketch", "_next_sketch").alias("near_next"),
        containment("_sketch", "_edited_sketch").alias("within_edited"),
        containment("_sketch", "_next_sketch").alias("within_next"),
    )
