"""Raw documents to training sequences: filter, deduplicate, mix and encode.

``run(spark, tables_dir)`` sends the documents table through ``STAGES``. Each stage
writes its result as Parquet in the cluster's shared folder, and the next one
reads it from there. All but the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.jobs import tokenizer_file
from keelson.llm.mixing import mix_sources
from keelson.llm.near_duplicates import near_duplicates
from keelson.llm.pieces import encode_pieces
from keelson.llm.quality import score_quality
from keelson.llm.storage import written
from keelson.llm.toxicity import score_toxicity
from keelson.sources.tables import read_table


def _judged(score: Callable, docs: DataFrame, labels: DataFrame, wanted: int) -> DataFrame:
    """The rows that a classifier predicts to be ``wanted``; columns are renamed meanwhile, so that its own cannot clash."""
    own = docs.toDF(*[f"own_{c}" for c in docs.columns])
    others = [c for c in own.columns if c != "own_doc_id"]
    scored = score(own, labels.withColumnRenamed("doc_id", "own_doc_id"), id_col="own_doc_id", text_col="own_text", keep=others)
    return scored.where(F.col("predicted") == wanted).select(*[F.col(f"own_{c}").alias(c) for c in docs.columns])


def _keyed(docs: DataFrame) -> DataFrame:
    """The rows as ``document``, each with a ``row`` number of its own: ids can repeat or be missing."""
    return written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")), "keyed")


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of low quality; a null or empty text is judged like any other."""
    return _judged(score_quality, docs, read_table(spark, tables_dir, "labels"), 1)


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents; a null or empty text is not toxic."""
    return _judged(score_toxicity, docs, read_table(spark, tables_dir, "labels"), 0)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that of lowest id; one without id only if none has any.

    Texts without words, null and empty ones included, are near copies of nothing and stay.
    """
    keyed = _keyed(docs)
    groups = near_duplicates(keyed.select("row", "document.text"), id_col="row").select("row", "component_id")
    ranked = groups.join(keyed.select("row", "document.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    chosen = ranked.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return keyed.join(chosen, "row", "left_semi").select("document.*")


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay documents out so that sources keep their target weights; smaller sources come more than once."""
    keyed = _keyed(docs)
    order = mix_sources(keyed.select("row", "document.source"), id_col="row").select("row", "position")
    return keyed.join(order, "row").orderBy("position").select("document.*")


def piece_encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn texts into SentencePiece ids, in the order of the mixture."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", quality_classifier),
    ("toxicity", toxicity),
    ("MinHash near-dedup", near_duplicate_removal),
    ("mixing sources to target weights", source_mixing),
    ("SentencePiece encoding and decoding", piece_encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send the documents under ``tables_dir`` through all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = written(stage(spark, docs, tables_dir), f"stage_{number}")
    return docs
