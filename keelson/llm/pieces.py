"""N-best segmentation of texts into the pieces of a SentencePiece model, and back."""

from __future__ import annotations

import gc
import heapq
import re
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.texts import hand_back_memory

BLANK = "▁"
# Longer segments are not remembered.
LONGEST = 31


# Texts are encoded about so many bytes at a time, which bounds a task's memory.
TOGETHER = 200_000


def parts_of(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` where the texts of its second column pass each multiple of ``size`` bytes."""
    passed = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)) // size
    cuts = [0, *(np.flatnonzero(np.diff(passed)) + 1).tolist(), len(passed)]
    return (batch.slice(start, end - start) for start, end in zip(cuts[:-1], cuts[1:], strict=True) if end > start)


def packed(ids: Iterable[int]) -> bytes:
    """Piece ids as 32-bit numbers in a row: far smaller than a tuple, and quick to join."""
    return np.fromiter(ids, dtype=np.int32).tobytes()


class Path(NamedTuple):
    score: float
    ids: tuple[int, ...] | np.ndarray


class PieceModel(dict):
    """Pieces with log-probabilities; as a dictionary it holds the best path of word segments seen before."""

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: list[int], best: int = 3, memory: int = 100_000):
        super().__init__()
        self.pieces, self.byte_ids, self.best, self.memory = pieces, byte_ids, best, memory
        special = {i for i, (_, score) in enumerate(pieces) if score == -np.inf} | set(byte_ids)
        self.scores = {p: (s, (i,)) for i, (p, s) in enumerate(pieces) if i not in special}
        # Every piece, and None for what only begins one.
        self.begun = dict.fromkeys(p[:i] for p in self.scores for i in range(1, len(p))) | self.scores
        self.longest = max(map(len, self.scores), default=0)
        self.lowest = min((s for s, _ in self.scores.values()), default=0.0)
        self.trie = self._trie()
        self.shown = np.array([p.encode() for p, _ in pieces], dtype=object)
        self.shown[byte_ids] = [bytes([b]) for b in range(len(byte_ids))]
        inner = {c for p in self.scores for c in p[1:] + p[:-1]}
        # Characters that stand in no longer piece cut the text into independent segments, as does a blank after a word.
        alone = "".join(re.escape(c) for c in "\n\t\r" if c not in inner)
        self.segment = re.compile(f"{BLANK}+[^{BLANK}{alone}]*|[{alone or BLANK}]|[^{BLANK}{alone}]+")
        if any(BLANK in p.lstrip(BLANK) for p in self.scores):
            raise ValueError("pieces that run over several words are not supported")

    @classmethod
    def from_file(cls, path: str, best: int = 3) -> PieceModel:
        """Read a model with a plain normaliser and all byte pieces.

        A BPE model holds merge ranks, not probabilities. They fall with a piece's
        frequency, so a piece of rank r weighs 1 / (r + 2), as Zipf's law has it.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        scores = [model.get_score(i) for i in ids]
        usual = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        if all(scores[i] == -at for at, i in enumerate(usual[:1000], round(-scores[usual[0]]))) or min(scores[i] for i in usual) < -1000:
            ranked = sorted(usual, key=lambda i: (-scores[i], i))
            scores = dict(zip(ranked, -np.log(np.arange(2, len(ranked) + 2)), strict=True))
        held = set(usual)
        byte_ids = [i for i in ids if model.is_byte(i)]
        if len(byte_ids) != 256 or model.normalize("ａ  b") != f"{BLANK}ａ{BLANK}{BLANK}b":
            raise ValueError("only models with byte pieces and without normalisation are supported")
        return cls([(model.id_to_piece(i), float(scores[i]) if i in held else -np.inf) for i in ids], byte_ids, best)

    def __reduce__(self) -> tuple:
        return PieceModel, (self.pieces, self.byte_ids, self.best, self.memory)

    def _trie(self) -> tuple[np.ndarray, ...]:
        """Beginnings of pieces, numbered from 1 (0: the empty one), for walks of many segments at once.

        Sorted keys (number of a beginning, next character), the numbers they lead
        to, and the score and piece id of each number (no piece: -inf and -1).
        """
        number = {start: i for i, start in enumerate(self.begun, 1)} | {"": 0}
        keys = np.array([number[start[:-1]] << 21 | ord(start[-1]) for start in self.begun], dtype=np.int64)
        order = np.argsort(keys)
        found = [(-np.inf, (-1,)), *(piece or (-np.inf, (-1,)) for piece in self.begun.values())]
        return keys[order], order + 1, np.array([score for score, _ in found]), np.array([ids[0] for _, ids in found], dtype=np.int32)

    def learn(self, segments: Iterable[str]) -> None:
        """Remember the best path of each of ``segments``, as ``__missing__`` finds it, by one Viterbi pass over all.

        Segments stand side by side, longest first. From each place on, all of them
        walk the trie together. Those with a character that no piece spells are left out.
        """
        words = sorted((w for w in segments if len(w) <= LONGEST), key=len, reverse=True)
        if not words:
            return
        keys, leads, own, piece_of = self.trie
        size = np.fromiter(map(len, words), dtype=np.int64)
        width, everyone = int(size[0]), np.arange(len(words))
        letters = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width).T.astype(np.int64)
        best, second = np.full((2, width + 1, len(words)), -np.inf)
        origin, piece = np.zeros((2, width + 1, len(words)), dtype=np.int32)
        best[0] = 0
        spelled = np.ones(len(words), dtype=bool)
        for start in range(width):
            row = everyone[: np.searchsorted(-size, -start)]
            node = np.zeros(len(row), dtype=np.int64)
            for end in range(start + 1, width + 1):
                wanted = node << 21 | letters[end - 1, row]
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                on = keys[at] == wanted
                node = leads[at[on]]
                if end == start + 1:
                    spelled[row[~on]] = False
                    spelled[row[on][own[node] == -np.inf]] = False
                row = row[on]
                through, before = best[start, row] + own[node], best[end, row]
                better = (through >= before) & (own[node] > -np.inf)
                second[end, row] = np.where(better, before, np.maximum(second[end, row], through))
                won = row[better]
                best[end, won], origin[end, won], piece[end, won] = through[better], start, piece_of[node[better]]
                longer = size[row] > end
                row, node = row[longer], node[longer]
                if not len(row):
                    break
        # Back along the best paths; their ids fill each row from the right.
        live, place = np.flatnonzero(spelled), size[spelled]
        ids, loss = np.full((len(words), width), -1, dtype=np.int32), np.full(len(words), np.inf)
        for column in range(width - 1, -1, -1):
            loss[live] = np.minimum(loss[live], best[place, live] - second[place, live])
            ids[live, column] = piece[place, live]
            place = origin[place, live]
            live, place = live[place > 0], place[place > 0]
        ends = 4 * np.cumsum((ids >= 0).sum(axis=1))
        data = ids[ids >= 0].tobytes()
        first = 0
        for word, known, score, lost, last in zip(words, spelled.tolist(), best[size, everyone].tolist(), loss.tolist(), ends.tolist(), strict=True):
            if known:
                self[word] = (score, lost, data[first:last])
            first = last

    def forward(self, segment: str) -> array:
        """Viterbi scores: that of the best way from the start of ``segment`` to each place."""
        size = len(segment)
        best = array("d", [-np.inf]) * (size + 1)
        best[0] = 0.0
        begun = self.begun
        for start in range(size):
            here = best[start]
            if segment[start] not in self.scores:
                best[start + 1] = max(best[start + 1], here + self.spelled(segment[start])[0])
            for end in range(start + 1, size + 1):
                found = begun.get(segment[start:end], False)
                if found:
                    if here + found[0] > best[end]:
                        best[end] = here + found[0]
                elif found is False:
                    break
        return best

    def spelled(self, letter: str) -> tuple[float, tuple[int, ...]]:
        """Score and ids of a letter that is no piece, as its bytes."""
        data = letter.encode("utf-8", "replace")
        return (self.lowest - 1) * len(data), tuple([self.byte_ids[b] for b in data])

    def ending(self, segment: str, forward: array, end: int) -> list[tuple[float, int, tuple[float, tuple[int, ...]]]]:
        """The lattice at one place: the pieces that end there as (score, start, (own score, ids)), best first.

        ``score`` is that of the best way from the start through the piece.
        """
        ways = []
        for start in range(max(0, end - self.longest), end):
            found = self.scores.get(segment[start:end])
            if found:
                ways.append((forward[start] + found[0], start, found))
        if segment[end - 1] not in self.scores:
            own = self.spelled(segment[end - 1])
            ways.append((forward[end - 1] + own[0], end - 1, own))
        ways.sort(reverse=True)
        return ways

    def paths(self, segment: str, count: int) -> list[Path]:
        """The ``count`` best ways through the lattice of ``segment``, best first.

        Forward, Viterbi scores give the best way from the start to each place.
        Backward, A* extends partial ways from the end; what is left of a way
        scores exactly the Viterbi score of its place, so ways come out in order.
        The pieces that end at a place are looked up when a way first gets there and tried from the best on, the
        next one only when the one before has been taken. Ties go to the way found first.
        """
        if len(segment) == 1 and segment in self.scores:
            return [Path(*self.scores[segment])]
        forward, met = self.forward(segment), {}

        def ending(end: int) -> list:
            if end not in met:
                met[end] = self.ending(segment, forward, end)
            return met[end]

        found: list[Path] = []
        turn, end = 0, len(segment)
        # What lies behind a way is a chain of (ids, the chain after them), which ways share.
        heap = [(-ending(end)[0][0], 0, end, 0, 0.0, None)]
        while heap and len(found) < count:
            _, _, end, rank, behind, chain = heapq.heappop(heap)
            if rank + 1 < len(ending(end)):
                turn += 1
                heapq.heappush(heap, (-ending(end)[rank + 1][0] - behind, turn, end, rank + 1, behind, chain))
            _, start, (own, piece) = ending(end)[rank]
            behind, chain = behind + own, (piece, chain)
            if not start:
                ids: list[int] = []
                while chain:
                    piece, chain = chain
                    ids += piece
                found.append(Path(behind, tuple(ids)))
                continue
            turn += 1
            heapq.heappush(heap, (-ending(start)[0][0] - behind, turn, start, 0, behind, chain))
        return found

    def __missing__(self, segment: str) -> tuple[float, float, bytes]:
        """Score of the best way, what the second one loses, and the packed ids of the best way.

        The second way leaves the best one at some place, by the second best piece
        that ends there, so Viterbi scores tell its loss before any search for it.
        """
        forward = self.forward(segment)
        end, loss, pieces = len(segment), np.inf, []
        while end:
            ways = self.ending(segment, forward, end)
            if len(ways) > 1:
                loss = min(loss, ways[0][0] - ways[1][0])
            _, end, (_, piece) = ways[0]
            pieces.append(piece)
        known = (forward[-1], loss, packed(i for piece in reversed(pieces) for i in piece))
        if len(segment) <= LONGEST:
            self[segment] = known
        return known

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[list[Path]]:
        """``encode`` each text, after learning the new words of all."""
        if len(self) > self.memory:
            self.clear()
        segments = [self.segment.findall(BLANK + text.replace(" ", BLANK)) if text else [] for text in texts]
        self.learn([word for word in set().union(*segments) if word not in self])
        return map(self._joined, segments)

    def encode(self, text: str | None) -> list[Path]:
        """The ``best`` segmentations of a whole text, best first; an empty or null text has one, without pieces."""
        return next(self.encode_all([text]))

    def _joined(self, segments: list[str]) -> list[Path]:
        """The ``best`` ways through all of ``segments``.

        Segments are independent, so the n-th best way differs from the best one
        in at most n - 1 segments, those whose second way loses least.
        """
        if not segments:
            return [Path(0.0, np.empty(0, dtype=np.int32))]
        scores, losses, ids = zip(*map(self.__getitem__, segments), strict=True)
        loose = [i for i in heapq.nsmallest(self.best - 1, range(len(losses)), key=losses.__getitem__) if losses[i] < np.inf]
        others = {i: [way for way in self.paths(segments[i], self.best) if packed(way.ids) != ids[i]] for i in loose}
        ways: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
        for i in loose:
            choices = [0.0, *(scores[i] - way.score for way in others[i])]
            ways = heapq.nsmallest(self.best, [(lost + own, (*picks, k)) for lost, picks in ways for k, own in enumerate(choices)])
        total, out = sum(scores), []
        for lost, picks in ways:
            chosen = list(ids)
            for i, k in zip(loose, picks, strict=True):
                if k:
                    chosen[i] = packed(others[i][k - 1].ids)
            out.append(Path(total - lost, np.frombuffer(b"".join(chosen), dtype=np.int32)))
        return out

    def decode(self, ids) -> str:
        """The text that ``ids`` spell; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(self.shown[np.asarray(ids, dtype=np.int64)].tolist()).decode("utf-8", "replace")
        return text.replace(BLANK, " ")[1:]


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", best: int = 3) -> DataFrame:
    """Segment every whole text by the model file ``model`` (a path that Spark's driver reads).

    Returns ``id_col``, ``pieces`` (ids of the best segmentation), ``n_pieces``, ``scores``
    (log-probabilities of the ``best`` segmentations, best first), ``restored``
    (decoding each of them gives the text back) and ``others`` (ids of the segmentations after the best one). A null or empty text has no pieces, one
    score of 0 and is restored. A text that itself holds the blank sign of the
    model decodes to blanks there and is not. Rows are independent.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel.from_file(model, best))
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    made = T.StructType.fromDDL("pieces array<int>, n_pieces int, scores array<double>, restored boolean, others array<array<int>>")
    result = T.StructType([rows.schema[0], *made])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words are millions of small objects without cycles; the collector would only walk them again and again.
        gc.disable()
        try:
            for batch in batches:
                for part in parts_of(batch, TOGETHER):
                    texts = part.column(1).to_pylist()
                    found = list(shared.value.encode_all(texts))
                    ids = [ways[0].ids for ways in found]
                    sizes = np.array([len(x) for x in ids], dtype=np.int32)
                    pieces = pa.ListArray.from_arrays(np.append(np.int32(0), np.cumsum(sizes, dtype=np.int32)), np.concatenate(ids))
                    scores = pa.array([[way.score for way in ways] for ways in found], pa.list_(pa.float64()))
                    restored = pa.array([all(shared.value.decode(way.ids) == (text or "") for way in ways) for ways, text in zip(found, texts, strict=True)])
                    others = pa.array([[way.ids for way in ways[1:]] for ways in found], pa.list_(pa.list_(pa.int32())))
                    yield pa.RecordBatch.from_arrays([part.column(0), pieces, pa.array(sizes), scores, restored, others], result.names)
        finally:
            gc.enable()
            hand_back_memory()

    return rows.mapInArrow(encode, result)


def decode_pieces(encoded: DataFrame, model: str, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """``id_col`` and ``text``, the texts that arrays of piece ids spell; null stays null."""
    shared = encoded.sparkSession.sparkContext.broadcast(PieceModel.from_file(model, 1))

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else shared.value.decode(x) for x in ids], dtype=object)

    return encoded.select(F.col(id_col), decode(pieces_col).alias("text"))
