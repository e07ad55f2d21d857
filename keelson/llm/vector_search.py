"""Exact search for the highest inner products, by norm order and Cauchy-Schwarz bounds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.best_scores import HIGHEST, LOWEST, best_scores, hold_vectors, whole_vectors
from keelson.llm.storage import written


def _rotation(vectors: DataFrame, width: int, total: int, sample: int) -> np.ndarray:
    """Orthogonal axes by falling variance, from about ``sample`` vectors.

    Any rotation leaves inner products as they are; a good one only lets the
    first few coordinates hold most of them.
    """
    chosen = vectors.where(F.pmod(F.xxhash64("id"), F.lit(total)) < sample).select("vector").toPandas()["vector"]
    matrix = np.zeros((len(chosen), width))
    for row, values in zip(matrix, chosen, strict=True):
        row[: len(values)] = values
    return np.linalg.svd(matrix.T @ matrix)[0]


def top_inner_products(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", every: int = 100, k: int = 10,
    scale: int = 1024, block_rows: int = 4096, query_rows: int = 262_144, sample: int = 10_000,
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, exactly.

    Queries are the rows whose id is divisible by ``every``; every other row is a
    candidate. Components become floor(``scale`` * x), so scores are whole numbers.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id. Fewer than ``k`` candidates give fewer rows.

    Vectors are dealt by falling length into spans of ``block_rows`` or more. The
    longest are searched first and give each query a floor for its ``k``-th best
    score; a span, or what is left of one, is skipped where the product of lengths stays below the floor.
    Nothing is collected but the ``sample`` vectors that fit the rotation, which has no say in the result.

    Rows without id, and vectors that are null or hold a null or non-finite
    component, take no part. A shorter vector counts as padded with zeros. Rows
    that repeat an id are separate candidates and separate queries, none a
    candidate for another of its id. An empty table gives an empty result.
    """
    clean = whole_vectors(vectors, id_col, vector_col, scale)
    held = hold_vectors(clean, block_rows)
    if held is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    limits = {"floors": F.array(F.lit(LOWEST)), "caps": F.array(F.lit(HIGHEST))}
    asked = written(clean.where(F.col("id") % every == 0).withColumn("query", F.monotonically_increasing_id()), "queries")
    axes = _rotation(clean, held.width, held.total, sample)
    best = best_scores(asked.withColumns(limits), held, k, asked_rows=query_rows, axes=axes)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
