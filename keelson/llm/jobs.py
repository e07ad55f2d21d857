"""The corpus operators applied to whole tables: functions of (spark, tables_dir).

``tables_dir`` holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet.
Tokenizer files are read from the folder that TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.fingerprints import fingerprint_documents
from keelson.llm.mixing import mix_sources
from keelson.llm.near_duplicates import near_duplicates
from keelson.llm.packing import pack_documents
from keelson.llm.pieces import encode_pieces
from keelson.llm.quality import score_quality
from keelson.llm.sharding import shard_by_packing
from keelson.llm.token_counts import count_tokens
from keelson.llm.toxicity import score_toxicity
from keelson.llm.url_rules import judge_urls
from keelson.llm.vector_search import top_inner_products
from keelson.sources.tables import read_table

# (verdict, host, path)
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Documents dealt into shards of near equal bytes, tokens and rows, with their place in the shard."""
    sharded = shard_by_packing(read_table(spark, tables_dir, "documents"), shards)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens"
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, and which one to keep."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of each document under a byte-level BPE vocabulary, and which ones overrun a context of 1,024."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training order of all documents in which every source keeps its target weight."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document by a lexicon learned from labelled ones."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Each document as SentencePiece ids, with the scores of its best segmentations and a round-trip check."""
    return encode_pieces(read_table(spark, tables_dir, "documents"), model or tokenizer_file("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by boosted trees over its statistics."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    return fingerprint_documents(read_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to allow or block, by url rules that also reach a page's aliases."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents cut and packed into sequences of 1,024 tokens, each piece with a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
