"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.labels import fold_of, labelled_sample
from keelson.llm.shingles import mix, word_hashes
from keelson.llm.texts import of_texts

# Cyrillic and Greek letters that look like Latin ones, and the Latin ones.
LOOKALIKES = ("авекмнорстухіјѕԁһɡαβεικνορτυχ", "abekmhopctyxijsdhgabeiknoptux")
# Digits that stand for letters. One stands for i and for l, so l counts as i throughout.
DIGITS = ("0134578l", "oieastbi")
_FOLDED = str.maketrans("".join([LOOKALIKES[0], DIGITS[0]]), "".join([LOOKALIKES[1].replace("l", "i"), DIGITS[1]]))
_SIGNS = str.maketrans("@$", "as")
_BREAKS = re.compile(r"[\W_]+")
# A sign stands for a letter where one follows it.
_SIGNED = re.compile(r"[@$](?=[^\W\d_])")
# Letters of scripts that write no blanks between words: Thai, Lao, Burmese, Khmer, kana, Han.
UNSPACED = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff]"
_UNSPACED_RUN = re.compile(f"{UNSPACED}+")
# Beginnings of up to so many letters are learned; a longer word is learned as a whole besides.
LONGEST = 24


def folded(text: str | None) -> str:
    """Lower-case words of ``text`` with disguises undone, each between single blanks."""
    text = (text or "").lower().translate(_FOLDED)
    if "@" in text or "$" in text:
        text = _SIGNED.sub(lambda m: m[0].translate(_SIGNS), text)
    return f" {_BREAKS.sub(' ', text).strip()} "


def word_count(words: str) -> float:
    """Words of folded text; two letters of a script without blanks count as one."""
    unspaced = 0 if words.isascii() else sum(map(len, _UNSPACED_RUN.findall(words)))
    return max(words.count(" ") - 1 + unspaced / 2, 1)


def wholes(word: str, shortest: int) -> list[str]:
    """Entries that a word gives as they stand, beside its beginnings: itself, with a blank at the end, if it is short
    or very long, and all that two to four letters in a row spell where a script has no blanks."""
    out = [f"{word} "] if not shortest <= len(word) <= LONGEST else []
    if not word.isascii():
        for run in _UNSPACED_RUN.findall(word):
            out += [run[i : i + n] for n in (2, 3, 4) for i in range(len(run) - n + 1)]
    return out


class Lexicon:
    """Entries with weights, and phrases in which they are harmless.

    An entry is the beginning of a word, or with a blank at its end a whole word. One in a script without
    blanks between words is found anywhere.
    """

    def __init__(self, weights: dict[str, float], exceptions: list[str] = (), middle: float = 1.0):
        self.weights, self.exceptions, self.middle = weights, list(exceptions), middle
        self.automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None}

    def hits(self, words: str) -> list[tuple[int, str]]:
        """(place, entry) of each entry in folded ``words`` that no exception phrase covers."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for entry in self.weights:
                self.automaton.add_word(entry if _UNSPACED_RUN.match(entry) else f" {entry}", (False, entry))
            for phrase in self.exceptions:
                self.automaton.add_word(f" {phrase} ", (True, phrase))
            self.automaton.make_automaton()
        if not self.weights:
            return []
        found, covered = [], []
        for end, (harmless, entry) in self.automaton.iter(words):
            start = end - len(entry) + (0 if harmless else 1)
            (covered if harmless else found).append((start, entry))
        return [(at, entry) for at, entry in found if not any(s <= at < s + len(p) for s, p in covered)]

    def density(self, words: str) -> float:
        """Weight of all hits for each word of folded ``words``."""
        return sum(self.weights[entry] for _, entry in self.hits(words)) / word_count(words)

    def score(self, text: str | None) -> float:
        """0 without hits, one half at the density ``middle``, rising towards 1."""
        density = self.density(folded(text))
        return density / (density + self.middle)


def distinct_texts(documents: list[list[str]]) -> list[list[str]]:
    """One of each group of near copies, by two equal minima of word hashes in any of six bands."""
    seeds = np.arange(1, 13, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    seen: set[tuple] = set()
    kept = []
    for words in documents:
        hashes = word_hashes(" ".join(words))
        if not len(hashes):
            continue
        lowest = mix(hashes ^ seeds).min(axis=1).reshape(6, 2).tolist()
        bands = {(i, *pair) for i, pair in enumerate(lowest)}
        if not bands & seen:
            kept.append(words)
        seen |= bands
    return kept


def choose_entries(found: dict[str, int], clean: dict[str, int], least: float, keep: float = 0.9) -> dict[str, int]:
    """Word beginnings that mark toxic texts, none within another.

    ``found`` has the toxic texts with each beginning, ``clean`` the others. The
    shortest beginnings found ``least`` times are taken, each made longer as long
    as one continuation has ``keep`` of its texts: so an insult is kept as a whole
    word, and a stem with many endings as a stem.
    """
    longer = defaultdict(list)
    for entry in found:
        longer[entry[:-1]].append(entry)
    chosen = {}
    for start in sorted(e for e, n in found.items() if n >= least):
        if any(start[:i] in chosen for i in range(1, len(start))) or found.get(start[:-1], 0) >= least:
            continue
        entry = start
        while nexts := [e for e in longer[entry] if found[e] >= keep * found[entry]]:
            entry = max(nexts, key=lambda e: (found[e], e))
        chosen[entry] = found[entry]
    return {e: float(np.log((n + 0.5) / (clean.get(e, 0) + 0.5))) for e, n in chosen.items()}


def middle_density(density: np.ndarray, toxic: np.ndarray) -> float:
    """The density that parts toxic from other texts with the fewest errors, halfway between its neighbours."""
    order = np.argsort(density, kind="stable")
    density, toxic = density[order], toxic[order]
    errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum((1 - toxic)[::-1])[::-1], 0)
    between = np.append(density, np.inf) > np.append(-1.0, density)
    at = int(np.flatnonzero(between)[np.argmin(errors[between])])
    low = density[at - 1] if at else 0.0
    high = density[at] if at < len(density) else 2 * low + 1.0
    return max((low + high) / 2, 1e-6)


def learn_lexicon(sample: DataFrame, shortest: int = 4, least: int = 3, purity: float = 0.95) -> Lexicon:
    """Learn entries, weights, exception phrases and the middle density from ``text`` and ``label`` (1: toxic).

    Candidates are beginnings of ``shortest`` to ``LONGEST`` letters of folded words, shorter and longer words as
    a whole, and runs of two to four letters in scripts without blanks. They are
    counted by Spark over the whole sample; at least ``purity`` of them must lie in
    toxic texts. Near copies of a toxic text count once, and an entry must be
    found so often that chance would hardly bring about one such entry among
    all. ``choose_entries`` takes the entries; each weighs the logarithm of its odds. A phrase of two words around an entry that ``least`` clean texts
    and no toxic one hold is an exception. The sample's size bounds what
    reaches Spark's driver. Without toxic texts the lexicon is empty.
    """

    def words(text: str | None) -> list[str]:
        held = dict.fromkeys(folded(text).split())
        return list(dict.fromkeys([*(w[:LONGEST] for w in held if len(w) >= shortest), *(e for w in held for e in wholes(w, shortest))]))

    def entries_of(word: str) -> list[str]:
        return [word] if word[-1] == " " or _UNSPACED_RUN.match(word) else [word[:i] for i in range(shortest, len(word) + 1)]

    words_of = of_texts(words, "array<string>")
    worded = sample.select("label", F.monotonically_increasing_id().alias("doc"), words_of("text").alias("words"))
    toxic = F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0))
    by_word = worded.select("label", F.explode("words").alias("word")).groupBy("word", "label").agg(F.count(F.lit(1)).alias("n"))
    beginnings = F.transform(F.sequence(F.lit(shortest), F.length("word")), lambda i: F.substring("word", F.lit(1), i))
    fixed = F.col("word").endswith(" ") | F.col("word").rlike(f"^{UNSPACED}")
    entries = by_word.select("label", "n", F.explode(F.when(fixed, F.array("word")).otherwise(beginnings)).alias("entry")).groupBy("entry").agg(
        toxic.alias("toxic"), F.sum("n").alias("all")
    )
    total, share = entries.count(), sample.agg(F.avg("label")).first()[0] or 0.5
    pure = entries.where((F.col("toxic") >= least) & (F.col("toxic") >= purity * F.col("all"))).collect()
    clean = {r["entry"]: r["all"] - r["toxic"] for r in pure}
    bad = distinct_texts([r["words"] for r in worded.where("label = 1").select("words").toLocalIterator()])
    found = Counter(e for words in bad for e in {e for w in words for e in entries_of(w)} & clean.keys())
    rare = np.log(max(total, 1)) / -np.log(min(max(share, 0.01), 0.5))
    lexicon = Lexicon(choose_entries(found, clean, max(least, rare)))

    def context(text: str | None) -> dict:
        words = folded(text)
        hits = lexicon.hits(words)
        around = [[" ".join(words[:at].split()[-1:] + words[at:].split(" ", 1)[:1]), " ".join(words[at:].split(" ", 2)[:2])] for at, _ in hits]
        return {"words": word_count(words), "entries": [e for _, e in hits], "phrases": around}

    contexts = of_texts(context, "struct<words: double, entries: array<string>, phrases: array<array<string>>>")
    seen = sample.select("label", contexts("text").alias("c")).select("label", "c.*").collect()
    held = {k: Counter(p for r in seen if r["label"] == k for p in {p for pair in r["phrases"] for p in pair if " " in p}) for k in (0, 1)}
    lexicon.exceptions = sorted(p for p, n in held[0].items() if n >= least and p not in held[1])
    harmless = set(lexicon.exceptions)
    density = [sum(lexicon.weights[e] for e, p in zip(r["entries"], r["phrases"], strict=True) if not harmless & {*p}) / r["words"] for r in seen]
    if seen:
        lexicon.middle = middle_density(np.array(density), np.array([r["label"] for r in seen]))
    return lexicon


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "toxic",
    folds: int = 5, held_out: int = 0, sample_rows: int = 20_000, threshold: float = 0.5,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Toxicity of every whole text, by a lexicon learned from about ``sample_rows`` labelled ones.

    Returns ``id_col``, the columns ``keep``, ``held_out`` (the document's fold gave no labels), ``score``
    (0 to 1) and ``predicted`` (1 from ``threshold`` on). Only words decide: the
    weight of all matches for each word of the text. Null and empty texts score
    0. A null id belongs to no fold and is not held out; repeated rows score alike.
    """
    sample = labelled_sample(docs, labels, label, folds, held_out, sample_rows, id_col, text_col)
    lexicon = docs.sparkSession.sparkContext.broadcast(learn_lexicon(sample))

    score = of_texts(lambda text: lexicon.value.score(text), "double")
    held = F.coalesce(fold_of(id_col, folds) == held_out, F.lit(False))
    scored = docs.select(F.col(id_col), *keep, held.alias("held_out"), score(text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
