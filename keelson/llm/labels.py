"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import written


def fold_of(id_column: str | Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary") if isinstance(id_column, str) else id_column) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """About ``rows`` labelled texts from outside fold ``held_out``: columns ``text`` and ``label``.

    Ids are chosen by hash before texts are read, so the table of chosen ids has
    a bounded size and the texts never move. Rows without id or label are left out.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("label")).dropna()
    known = known.where(fold_of("_id", folds) != held_out)
    share = F.pmod(F.xxhash64("_id"), F.lit(max(known.count(), 1))) < rows
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    return written(texts.join(F.broadcast(known.where(share)), "_id").select("text", "label"), "labelled")
