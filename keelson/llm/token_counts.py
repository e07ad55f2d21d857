"""Token counts under a byte-level BPE vocabulary, without making the tokens."""

from __future__ import annotations

import heapq
import json

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a byte-level vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class TokenCounter(dict):
    """Counts tokens; as a dictionary it holds the counts of pieces seen before, up to ``memory`` of them."""

    def __init__(self, merges: list[tuple[str, str]], special: list[str], memory: int = 500_000):
        super().__init__()
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.special = special
        self.memory = memory
        self.symbols = byte_symbols()

    @classmethod
    def from_json(cls, text: str) -> TokenCounter:
        """Read a tokenizer file; one with other steps than byte-level splitting and BPE is refused."""
        spec = json.loads(text)
        model, split = spec["model"], spec["pre_tokenizer"]
        plain = split["type"] == "ByteLevel" and not split["add_prefix_space"] and split.get("use_regex", True)
        odd = any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
        if model["type"] != "BPE" or not plain or odd or spec["normalizer"] or model.get("ignore_merges"):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        return cls(merges, [t["content"] for t in spec["added_tokens"]])

    def __reduce__(self) -> tuple:
        return TokenCounter, (list(self.ranks), self.special, self.memory)

    def __missing__(self, piece: str) -> int:
        count = self.merged_length(piece)
        if len(piece) < 64:
            self[piece] = count
        return count

    def merged_length(self, piece: str) -> int:
        """Tokens of one piece: its bytes less the merges that apply.

        Symbols form a linked list; a heap gives the adjacent pair of lowest
        rank, leftmost first. A pair whose ends have changed since it was
        pushed is skipped.
        """
        symbols = [self.symbols[b] for b in piece.encode("utf-8", "surrogatepass")]
        count = len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := self.ranks.get((a, b))) is not None]
        heapq.heapify(heap)
        size = count
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= size or symbols[j] != b:
                continue
            symbols[i], symbols[j] = a + b, ""
            count -= 1
            after[i] = after[j]
            if after[j] < size:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if 0 <= x and y < size and (r := self.ranks.get((symbols[x], symbols[y]))) is not None:
                    heapq.heappush(heap, (r, x, symbols[x], symbols[y]))
        return count

    def count(self, text: str | None) -> int:
        """Tokens of ``text``; a special token written out in it counts as one, null as none."""
        if not text:
            return 0
        total = 0
        parts = [text]
        if any(s in text for s in self.special):
            parts = regex.split("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))), text)
            total = len(parts) - 1
        if len(self) > self.memory:
            self.clear()
        for part in parts:
            total += sum(map(self.__getitem__, regex.findall(SPLIT, part)))
        return total


def count_tokens(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024
) -> DataFrame:
    """Tokens of every whole text under the tokenizer file ``tokenizer`` (a path that Spark's driver reads).

    Returns ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more
    than ``limit`` tokens). A null text counts as empty. Rows are independent, so
    repeated ids and null ids are counted like any other row.
    """
    with open(tokenizer, encoding="utf-8") as file:
        counter = docs.sparkSession.sparkContext.broadcast(TokenCounter.from_json(file.read()))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([counter.value.count(text) for text in texts], dtype="int64")

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    counted = docs.select(F.col(id_col), size.alias("n_bytes"), count(text_col).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
