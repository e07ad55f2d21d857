"""Packing of tokenised documents into full training sequences by minimum bin slack."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.token_counts import SPLIT, byte_symbols

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def encoding_of(tokenizer: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary in a tokenizer file's text; merge ranks must rise with token ids."""
    spec = json.loads(tokenizer)
    split, special = spec["pre_tokenizer"], {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = {piece: i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    merges = [pair if isinstance(pair, str) else " ".join(pair) for pair in spec["model"]["merges"]]
    made = [vocabulary[pair.replace(" ", "")] for pair in merges]
    if split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"] or made != sorted(made):
        raise ValueError("only plain byte-level BPE vocabularies in order of their merges are supported")
    byte = {symbol: b for b, symbol in enumerate(byte_symbols())}
    ranks = {bytes(byte[c] for c in piece): i for piece, i in vocabulary.items()}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def fullest(held: list[list], room: int) -> tuple[list[int], int]:
    """Lengths to take from ``held`` (pieces by length) that fill ``room`` best, and the slack that stays.

    Bit s of a whole number says that some pieces sum to s. Each length, longest
    first, shifts the sums reached so far by 1, 2, 4 ... of its pieces; going back
    over the shifts tells how many of each the best sum takes. The search ends
    once ``room`` is reached, which leaves short pieces for later windows.
    """
    sums, within, shifts = 1, (1 << room + 1) - 1, []
    for length in range(room, 0, -1):
        left, times = min(len(held[length]), room // length), 1
        while left:
            times = min(times, left)
            shifts.append((length, times, sums))
            sums |= sums << length * times & within
            left, times = left - times, 2 * times
        if sums >> room:
            break
    best = sums.bit_length() - 1
    slack, taken = room - best, []
    for length, times, before in reversed(shifts):
        if not before >> best & 1:
            taken += [length] * times
            best -= length * times
    return taken, slack


def pack(lengths: list[int], window: int, finish: bool = True) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Sequences that hold items of ``lengths``, each as its pieces (item, start, length), and pieces left over.

    What an item has beyond a full window is cut off first. Then each sequence
    takes the longest piece and the ones that ``fullest`` finds for the rest. Any
    slack is closed by a cut from the longest piece still there, so a sequence
    is always full. When less than a window is left, it is returned, or with
    ``finish`` laid out in sequences whose lengths are falling powers of two.
    """
    held: list[list[tuple[int, int]]] = [[] for _ in range(window + 1)]
    sequences = []
    for item, length in enumerate(lengths):
        whole = length - length % window
        sequences += [[(item, start, window)] for start in range(0, whole, window)]
        if length > whole:
            held[length - whole].append((item, whole))
    left, longest = sum(length * len(pieces) for length, pieces in enumerate(held)), window
    while left and (left >= window or finish):
        size = min(window, 1 << left.bit_length() - 1) if left < window else window
        left -= size
        while not held[longest]:
            longest -= 1
        taken, slack = ([], size) if longest > size else fullest_with(held, longest, size)
        pieces = [(*held[length].pop(), length) for length in taken]
        if slack:
            while not held[longest]:
                longest -= 1
            item, start = held[longest].pop()
            pieces.append((item, start, slack))
            held[longest - slack].append((item, start + slack))
            held[0].clear()
        sequences.append(pieces)
    return sequences, [(item, start, length) for length, pieces in enumerate(held) for item, start in pieces]


def fullest_with(held: list[list], longest: int, size: int) -> tuple[list[int], int]:
    """``fullest`` for a window of ``size`` in which one piece of length ``longest`` is set."""
    piece = held[longest].pop()
    taken, slack = fullest(held, size - longest)
    held[longest].append(piece)
    return [longest, *taken], slack


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", window: int = 1024, end: int = 0, pool: int = 2_000_000
) -> DataFrame:
    """Cut and pack every document into sequences of ``window`` tokens without padding.

    ``tokenizer`` is a tokenizer file's path, read on Spark's driver. A document is the token
    ids of its whole text and then the id ``end``. Returns one row for each piece:
    ``id_col``, ``start`` and ``length`` (its place in the document), ``ids`` (32-bit
    little-endian token ids), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in
    the sequence). A document is cut where it passes a window, and else only
    where no choice of documents fills one.

    Each task packs the documents it reads, about ``pool`` tokens at a time, and takes
    what fills no window on to the next ones. So nothing is shuffled, memory has
    a bound, and only a task's last tokens lie in shorter sequences, whose
    lengths are powers of two. Which documents share a sequence depends on how the
    table is split. A null or empty text is the end id alone; null and repeated
    ids are rows like any other; an empty table gives an empty result.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    result = T.StructType([rows.schema[0], *T.StructType.fromDDL(PIECES)])

    def packed(items: list[tuple], first: int, finish: bool) -> tuple[pa.RecordBatch, int, list[tuple]]:
        sequences, rest = pack([len(ids) for _, _, ids, _ in items], window, finish)
        out = []
        for number, pieces in enumerate(sequences, first):
            offset = 0
            for item, start, length in pieces:
                name, before, ids, total = items[item]
                out.append((name, before + start, length, ids[start : start + length].tobytes(), total, number, offset))
                offset += length
        columns = zip(*out, strict=True) if out else [[]] * len(result)
        kinds = [batch_type, *(pa.binary() if f.name == "ids" else pa.int64() for f in result[1:])]
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], result.names)
        left = [(items[i][0], items[i][1] + start, items[i][2][start : start + length], items[i][3]) for i, start, length in rest]
        return batch, first + len(sequences), left

    batch_type = None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal batch_type
        encoding, items, held = encoding_of(spec.value), [], 0
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            batch_type = batch.schema.types[0]
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), np.uint32(end)).astype("<u4")
                items.append((name, 0, ids, len(ids)))
                held += len(ids)
                if held >= pool:
                    made, number, items = packed(items, number, finish=False)
                    held = sum(len(ids) for _, _, ids, _ in items)
                    yield made
        if items:
            yield packed(items, number, finish=True)[0]

    return rows.mapInArrow(run, result)
