"""Functions over texts as Spark UDFs that hold one text at a time."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType


def hand_back_memory() -> None:
    """Return what the allocator keeps of freed memory: Spark's Python workers live on after a task."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def arrow_type(ddl: str) -> pa.DataType:
    kind = DataType.fromDDL(ddl)
    return to_arrow_type(kind if not isinstance(kind, StructType) else StructType([StructField(f.name, f.dataType) for f in kind]))


def of_texts(function: Callable, ddl: str) -> Callable:
    """A UDF that gives ``function(text)`` for each text, of the type ``ddl``.

    Texts come in Arrow batches of up to thousands of rows. They are turned into Python
    strings one by one, not all at once, and freed memory is handed back after the last batch.
    """
    kind = arrow_type(ddl)

    @F.arrow_udf(ddl)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((function(text.as_py()) for text in texts), kind)
        hand_back_memory()

    return run
