"""Document quality by histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.labels import fold_of, labelled_sample
from keelson.llm.texts import hand_back_memory, of_texts

STATISTICS = (
    "log_bytes", "log_words", "lower", "upper", "digits", "white", "stops", "bars", "marks", "beyond_ascii",
    "word_length", "distinct_words", "line_length", "distinct_lines", "marked_words",
)
_KINDS = np.zeros((256, 8))
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n", b".,;:", b"|")):
    _KINDS[list(_bytes), _kind] = 1
_KINDS[:128, 6] = _KINDS[:128].sum(axis=1) == 0
_KINDS[128:, 7] = 1


def statistics(text: str | None) -> np.ndarray:
    """The ``STATISTICS`` of a text; all zero but for empty or null texts' constant ratios."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    kinds = np.bincount(data, minlength=256) @ _KINDS / max(len(data), 1)
    words, lines = text.split(), text.split("\n")
    count = max(len(words), 1)
    marked = sum(not w[-1].isalnum() for w in words) / count
    return np.array([
        np.log1p(len(data)), np.log1p(len(words)), *kinds, len(text) / count, len(set(words)) / count,
        np.log1p(len(text) / len(lines)), len(set(lines)) / len(lines), marked,
    ])


class BoostedTrees:
    """Trees of one depth, flattened: node i of a tree has the children 2i + 1 and 2i + 2."""

    def __init__(self, depth: int, base: float):
        self.depth, self.base = depth, base
        self.feature = np.zeros((0, 2**depth - 1), dtype=np.int64)
        self.cut = np.zeros((0, 2**depth - 1))
        self.leaf = np.zeros((0, 2**depth))

    def add(self, feature: np.ndarray, cut: np.ndarray, leaf: np.ndarray) -> None:
        self.feature, self.cut, self.leaf = (np.vstack([a, b]) for a, b in ((self.feature, feature), (self.cut, cut), (self.leaf, leaf)))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row, all trees walked at once."""
        tree, row = np.arange(len(self.feature)), np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), len(tree)), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.cut[tree, node])
        return 1 / (1 + np.exp(-self.base - self.leaf[tree, node - 2**self.depth + 1].sum(axis=1)))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, ridge: float = 1.0
) -> BoostedTrees:
    """Boost ``trees`` trees on the logistic loss, splitting on histograms of ``bins`` quantiles.

    A level is grown at once: one histogram of gradients and curvatures over
    (node, bin) for each column gives the best cut of every node. With one kind
    of label, or none, the trees stay empty and the base rate is the answer.
    """
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    model = BoostedTrees(depth, float(np.log(mean / (1 - mean))))
    if len(np.unique(labels)) < 2:
        return model
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f], "left") for f in range(rows.shape[1])])
    margin = np.full(len(rows), model.base)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        feature, cut = np.zeros(2**depth - 1, dtype=np.int64), np.full(2**depth - 1, np.inf)
        for level in range(depth):
            width = 2**level
            best = np.full(width, 1e-6)
            at = np.full((width, 2), -1)
            for f, column in enumerate(binned):
                place = node * bins + column
                g, h = (np.bincount(place, x, width * bins).reshape(width, bins).cumsum(axis=1) for x in (slope, bend))
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
                top = gain[:, :-1].argmax(axis=1)
                better = gain[np.arange(width), top] > best
                best[better] = gain[np.arange(width), top][better]
                at[better] = np.stack([np.full(width, f), top], axis=1)[better]
            split = at[:, 0] >= 0
            first = width - 1
            feature[first : first + width][split] = at[split, 0]
            cut[first : first + width][split] = cuts[at[split, 1], at[split, 0]]
            right = split[node] & (binned[at[node, 0], np.arange(len(rows))] > at[node, 1])
            node = 2 * node + right
        g, h = (np.bincount(node, x, 2**depth) for x in (slope, bend))
        leaf = rate * g / (h + ridge)
        margin += leaf[node]
        model.add(feature, cut, leaf)
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "quality",
    folds: int = 4, held_out: int = 2, sample_rows: int = 20_000, threshold: float = 0.7,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Quality of every whole text, by trees fitted on about ``sample_rows`` labelled ones.

    Returns ``id_col``, the columns ``keep``, ``held_out`` (the document's fold gave no labels), ``score``
    (0 to 1) and ``predicted`` (1 from ``threshold`` on). Only statistics of the
    text decide; a null text counts as empty, and both get a score. Without
    labelled rows every text scores one half. A null id is not held out; repeated
    rows score alike.
    """

    measured = of_texts(lambda text: statistics(text).tolist(), "array<double>")
    sample = labelled_sample(docs, labels, label, folds, held_out, sample_rows, id_col, text_col)
    known = sample.select(measured("text").alias("x"), "label").toPandas()
    rows = np.array(known["x"].tolist()).reshape(-1, len(STATISTICS))
    trees = docs.sparkSession.sparkContext.broadcast(fit_trees(rows, known["label"].to_numpy(dtype=float)))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([statistics(text.as_py()) for text in texts]).reshape(-1, len(STATISTICS))
            yield pa.array(trees.value.predict(found))
        hand_back_memory()

    held = F.coalesce(fold_of(id_col, folds) == held_out, F.lit(False))
    scored = docs.select(F.col(id_col), *keep, held.alias("held_out"), score(text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
