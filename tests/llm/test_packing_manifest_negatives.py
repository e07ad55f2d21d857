"""Packing, the Merkle manifest and hard negatives on small tables with odd rows, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from keelson.llm.manifest import build_manifest, folded
from keelson.llm.packing import fullest, pack, pack_documents

# Columns named like those that the operators make.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids binary, digest string, place int, size int, tree string"
VALUES = ["doc_id", "source", "lang", "n_chars", "text"]


def docs(spark, rows):
    """(id, text, lang) rows with clashing extra columns."""
    return spark.createDataFrame([(i, t, lang, None, None if t is None else len(t), None, "x", 1, 2, "y") for i, t, lang in rows], SCHEMA)


def odd_rows():
    """Invented texts: null, empty, copies, repeated and missing ids, an end mark inside a text and one very long text."""
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["rain", "stone", "roof", "Nächte", "\U0001f600", "12"]) for _ in range(n))
    rows = [(0, None, "en"), (1, "", "en"), (2, "a <|endoftext|> b\n\n", "de"), (3, text(9000), None), (None, "no id", "en"), (None, None, None), (7, "x", "é")]
    rows += [(10 + i, text(rng.randint(1, 300)), rng.choice(["en", "en", "de", None])) for i in range(700)]
    return [*rows, *[(2000 + i, "the same copy " * 30, "en") for i in range(300)], (2000, "a repeated id", "en"), (2001, "the same copy " * 30, "en")]


@pytest.fixture(scope="module")
def odd(spark):
    return docs(spark, odd_rows()).repartition(3)


def test_the_fullest_choice_is_that_of_all_choices():
    rng = random.Random(1)
    for _ in range(300):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        room = rng.randint(0, 60)
        held = [[None] * lengths.count(n) for n in range(max(room, 30) + 1)]
        taken, slack = fullest(held, room)
        assert not Counter(taken) - Counter(lengths) and sum(taken) + slack == room
        assert sum(taken) == max(sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k) if sum(c) <= room)


@pytest.mark.parametrize("finish", [True, False])
def test_sequences_are_full_and_hold_everything_once(finish):
    rng = random.Random(2)
    for _ in range(60):
        lengths = [rng.choice([1, 40, 44, 45, rng.randint(1, 200)]) for _ in range(rng.randint(0, 60))]
        sequences, rest = pack(lengths, 64, finish)
        held = defaultdict(list)
        for item, start, length in [piece for pieces in [*sequences, rest] for piece in pieces]:
            held[item].append((start, length))
        assert len(held) == len(lengths)
        for item, pieces in held.items():
            at = 0
            for start, length in sorted(pieces):
                assert start == at and length > 0
                at += length
            assert at == lengths[item]
        sizes = [sum(length for _, _, length in pieces) for pieces in sequences]
        assert sum(n < 64 for n in sizes) == len({n for n in sizes if n < 64}) and all(n.bit_count() == 1 for n in sizes)
        assert sum(length for _, _, length in rest) < (1 if finish else 64)


def test_packed_pieces_are_the_documents(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = pack_documents(odd, path, window=128, pool=20_000).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, r.doc_tokens, np.frombuffer(r.ids, dtype="<u4").tolist()))
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces).bit_count() == 1
    assert sum(sum(n for _, n in pieces) < 128 for pieces in sequences.values()) <= 7 * 3
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t, _ in odd_rows() if i not in (None, 2000, 2001)}
    for i, ids in want.items():
        assert sum((part for _, _, part in sorted(texts[i])), []) == ids and {total for _, total, _ in texts[i]} == {len(ids)}
    assert texts.keys() == {i for i, _, _ in odd_rows()}
    assert pack_documents(odd.limit(0), path).count() == 0


def manifest_by_hand(rows):
    """Proofs of (id, text, lang) rows: digest, subroot, root and siblings, from whole trees in memory."""
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    shown = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"

    def tree(leaves):
        levels = [leaves]
        while len(levels[-1]) > 1:
            levels.append([digest("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
        return levels[-1][0], [[level[i >> k ^ 1] for k, level in enumerate(levels[:-1]) if i >> k ^ 1 < len(level)] for i in range(len(leaves))]

    parts = defaultdict(list)
    for i, text, lang in rows:
        parts[lang].append((i is not None, i or 0, digest("".join(map(shown, (i, None, lang, None if text is None else len(text), text))))))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(parts[p])]) for p in order]
    root, onward = tree([subroot for subroot, _ in trees])
    return sorted(
        (leaf, subroot, root, *own, *after)
        for p, (subroot, paths), after in zip(order, trees, onward, strict=True)
        for (*_, leaf), own in zip(sorted(parts[p]), paths, strict=True)
    )


def test_proofs_match_whole_trees(odd, spark):
    rows = odd_rows()
    for part in (rows, rows[:1], rows[:7], rows[7:264] * 2):
        table = docs(spark, part).repartition(3)
        forged = F.when(F.col("doc_id") % 5 == 0, F.sha2("text", 256))
        proofs = build_manifest(table, VALUES, keep={"forged": forged}).proofs()
        found = proofs.withColumn("folded", folded("digest", "path")).withColumn("refused", folded("forged", "path") != F.col("root")).collect()
        assert sorted((r.digest, r.subroot, r.root, *(s.sibling for s in r.path if s.sibling)) for r in found) == manifest_by_hand(part)
        assert all(r.folded == r.root and r.refused in (None, True) for r in found)
    empty = build_manifest(odd.limit(0), VALUES)
    assert empty.root is None and empty.proofs().count() == 0


def negatives_by_hand(rows):
    usable = [(i, np.floor(256 * np.array(v, dtype=float)).astype(int), k) for i, v, k in rows if None not in (i, v, k) and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, anchor, label in usable:
        if a % 50:
            continue
        scored = sorted((-int(v @ anchor), i, k) for i, v, k in usable if i != a)
        for own, positive, _ in [r for r in scored if r[2] == label][:5]:
            fits = [r for r in scored if r[2] != label and -50 * own <= -100 * r[0] <= -95 * own][:3]
            out += [(a, positive, rank, i, -own, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)
