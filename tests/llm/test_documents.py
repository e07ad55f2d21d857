"""The document operators on small tables with odd rows, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.llm.components import connected_components
from keelson.llm.fingerprints import fingerprint_documents, merged, sketch, with_next
from keelson.llm.mixing import fair_order, mix_sources
from keelson.llm.near_duplicates import near_duplicates, registers, shared_counts
from keelson.llm.pieces import PieceModel, decode_pieces, encode_pieces
from keelson.llm.quality import STATISTICS, fit_trees, score_quality, statistics
from keelson.llm.sharding import TOKEN_PATTERN, pack, shard_by_packing
from keelson.llm.shingles import shingle_set
from keelson.llm.token_counts import count_tokens
from keelson.llm.toxicity import Lexicon, folded, score_toxicity

# Columns named like those that the operators make.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, component_id long, shard int, _text string, label int"
WORDS = "the cat sat on a mat while rain fell over old stone roofs and nobody in town slept well that night".split()


def table(spark, rows):
    """(id, text, source) rows with clashing extra columns."""
    return spark.createDataFrame([(i, t, None, s, None, 1.0, 7, 1, "x", None) for i, t, s in rows], SCHEMA)


def odd_rows():
    """Invented texts: nulls, blanks, copies, near copies, a repeated id, emoji and one very long text."""
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", "ing"]) for _ in range(n))
    base = text(80).split()
    rows = [(0, None, "a"), (1, "", "a"), (2, " \n\t ", None), (3, "Two words", "b"), (4, "two\x0bWORDS", "b"), (5, "ünï \U0001f600 ▁ x\x00y", "b")]
    rows += [(10 + i, " ".join(base), "a") for i in range(40)]
    for i in range(12):
        changed = base.copy()
        changed[5 * i] = f"word{i}"
        rows.append((60 + i, " ".join(changed), "a"))
    rows += [(80 + i, text(rng.randint(4, 60)), rng.choice("abc")) for i in range(60)]
    return [*rows, (150, text(20_000), "c"), (150, "a repeated id", "c"), (None, "no id at all", "c"), (None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, odd_rows()).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return table(spark, [])


def test_shards_are_even_and_keep_copies_together(odd, none):
    rows = shard_by_packing(odd, 4).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r["size"]) for r in rows) == sorted(
        (i is None, i or 0, len((t or "").encode()) + 1) for i, t, _ in odd_rows()
    )
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    crc = {i: zlib.crc32((t or "").encode()) for i, t, _ in odd_rows() if i not in (None, 150)}
    assert all(r.text_crc32 == crc[r.doc_id] for r in rows if r.doc_id in crc)
    assert shard_by_packing(none).count() == 0


def test_a_group_larger_than_a_shard_is_cut(spark):
    rows = shard_by_packing(table(spark, [(i, "copy" if i % 2 else f"text {i:04}", "a") for i in range(4000)]), 8).collect()
    sizes = np.bincount([r.shard for r in rows], [r["size"] for r in rows])
    assert sizes.max() < 1.05 * sizes.mean() and len({r.shard for r in rows if r.doc_id % 2}) > 3


def test_packing_balances_every_resource():
    demands = np.random.default_rng(1).pareto(2, (3000, 3)) + 0.1
    placed = pack(demands, 8)
    loads = np.array([demands[placed == b].sum(axis=0) for b in range(8)])
    assert (loads.max(axis=0) < 1.02 * loads.mean(axis=0)).all()


def components_by_brute_force(rows):
    """(id, smallest id of the component) of each row with an id; rows that repeat an id stand for themselves."""
    sets = [(i, set(shingle_set(t).tolist())) for i, t, _ in rows if i is not None]
    group = list(range(len(sets)))
    for (x, (_, a)), (y, (_, b)) in combinations(enumerate(sets), 2):
        if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[x] != group[y]:
            old, new = group[x], group[y]
            group = [new if g == old else g for g in group]
    return sorted((i, min(sets[y][0] for y, other in enumerate(group) if other == g)) for (i, _), g in zip(sets, group, strict=True))


def test_near_duplicates_match_all_pairs(odd, none):
    rows = near_duplicates(odd, block=5).collect()
    assert len(rows) == len(odd_rows())
    assert sorted((r.doc_id, r.component_id) for r in rows if r.doc_id is not None) == components_by_brute_force(odd_rows())
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in rows)
    assert all(r.component_id is None for r in rows if r.doc_id is None)
    assert near_duplicates(none).count() == 0


def test_a_repeated_id_does_not_link_its_texts(spark, odd):
    base = next(t for i, t, _ in odd_rows() if i == 10)
    rows = [(1, base, "a"), (2, base + " more", "a"), (2, "nothing of the kind " * 3, "a"), (3, "nothing of the kind " * 3, "a")]
    got = near_duplicates(table(spark, rows)).select("doc_id", "component_id", "kept").collect()
    assert sorted(map(tuple, got)) == [(1, 1, True), (2, 1, False), (2, 2, True), (3, 2, False)]
    unique = [(i, t, s) for i, t, s in odd_rows() if i != 150]
    got = near_duplicates(table(spark, unique), block=5).collect()
    assert sorted((r.doc_id, r.component_id) for r in got if r.doc_id is not None) == components_by_brute_force(unique)


def test_shingles_and_registers():
    assert len(shingle_set(None)) == len(shingle_set(" \n")) == 0 and len(shingle_set("A b")) == 1
    assert (shingle_set("A b\x0cc D e f") == shingle_set("a B c d E  f")).all() and len(shingle_set("a b c d e f")) == 2
    rng = np.random.default_rng(0)
    for union in (40, 400, 4000):
        values = rng.integers(0, 2**64, union, dtype=np.uint64)
        a, b = np.sort(values[: union * 9 // 10]), np.sort(values[union // 10 :])
        assert abs((registers(a) == registers(b)).mean() - 0.8) < 0.2
    sets = [np.unique(rng.integers(0, 50, 30, dtype=np.uint64)) for _ in range(6)]
    assert (shared_counts(sets, columns=7) * (1 - np.eye(6)) == [[len(np.intersect1d(a, b)) * (i != j) for j, b in enumerate(sets)] for i, a in enumerate(sets)]).all()


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(50, 50), (None, 7), (7, 8), (8, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)} | {50: 50}
    assert connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0


def test_token_counts_match_the_library(odd, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    count = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    got = sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(odd, path).collect())
    assert got == sorted((len((t or "").encode()), n := count(t), n > 1024) for _, t, _ in odd_rows())
    assert count_tokens(none, path).count() == 0
    special = table(none.sparkSession, [(1, "a<|endoftext|><|endoftext|> b'll  c\n\n", "a")])
    assert count_tokens(special, path).first().n_tokens == count("a<|endoftext|><|endoftext|> b'll  c\n\n")


def test_fair_order_stays_within_one_block():
    rng = random.Random(5)
    cases = [[rng.random() ** 3 + 1e-6 for _ in range(rng.randint(1, 12))] for _ in range(40)]
    for weights in [*cases, [1 / 3, 2 / 3], [1 / 100_000, 1 / 3, 2 / 3 - 1 / 100_000]]:
        heaviest = max(range(len(weights)), key=weights.__getitem__)
        blocks = [200_000 if len(weights) < 4 and i == heaviest else 120 * (i == heaviest) for i in range(len(weights))]
        order = fair_order(weights, blocks)
        assert (np.bincount(order, minlength=len(weights)) >= blocks).all()
        for s, w in enumerate(weights):
            share = np.arange(1, len(order) + 1) * (w / sum(weights))
            assert np.abs(np.cumsum(order == s) - share).max() < 1


def test_a_single_document_is_not_repeated_beyond_its_weight(spark):
    docs = spark.range(100_001).selectExpr("id AS doc_id", "if(id = 0, 'small', 'large') AS source")
    mixed = mix_sources(docs)
    assert mixed.where("source = 'small'").count() in (8, 16)
    assert mixed.select("doc_id").distinct().count() == 100_001


def test_a_long_order_has_larger_blocks_and_keeps_its_weights(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'a', 'b') AS source")
    rows = sorted(mix_sources(docs, {"a": 0.75, "b": 0.25}, max_blocks=500).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(len(rows))) and len({r.doc_id for r in rows}) == 30_000
    size = 1 + max(i for i, r in enumerate(rows) if (r.source, r.block) == (rows[0].source, 0))
    assert len(rows) / size <= 502
    for t in range(0, len(rows), size):
        assert abs(sum(r.source == "a" for r in rows[:t]) / size - 0.75 * t / size) < 1


def test_mixture_holds_every_document_at_its_weight(odd, none):
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    rows = sorted(mix_sources(odd, weights, block_rows=2).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(len(rows)))
    assert {(r.doc_id, r.source) for r in rows} == {(i, s) for i, _, s in odd_rows() if s}
    for t in range(0, len(rows), 2):
        for s, w in weights.items():
            assert abs(sum(r.source == s for r in rows[:t]) / 2 - w * t / 2) < 1
    assert len({r.doc_id for r in mix_sources(odd).collect()}) == len({i for i, _, _ in odd_rows()})
    assert mix_sources(none).count() == 0


def test_segmentations_come_in_order_of_score():
    pieces = [("▁", -2.0), ("a", -1.5), ("b", -1.7), ("ab", -2.1), ("▁a", -2.3), ("ba", -3.3), ("aba", -4.2)]
    model = PieceModel(pieces + [(f"<{i}>", -np.inf) for i in range(256)], list(range(7, 263)), best=6)
    scores = dict(pieces)

    def ways(text):
        if not text:
            yield 0.0
        for i in range(1, len(text) + 1):
            if text[:i] in scores:
                yield from (scores[text[:i]] + rest for rest in ways(text[i:]))

    for text in ["abab", "a", "ab ba", "aba abab b", "  a"]:
        found = model.encode(text)
        assert np.allclose([p.score for p in found], sorted(ways("▁" + text.replace(" ", "▁")), reverse=True)[:6])
        assert all(model.decode(p.ids) == text for p in found)
        assert len({tuple(p.ids) for p in found}) == len(found)
    assert model.decode(model.encode("é\n")[0].ids) == "é\n"


def test_pieces_restore_texts(odd, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(odd, path)
    assert sorted(r.restored for r in encoded.collect()) == [False] + [True] * (len(odd_rows()) - 1)
    texts = sorted(r.text for r in decode_pieces(encoded, path).collect())
    assert texts == sorted((t or "").replace("▁", " ") for _, t, _ in odd_rows())
    assert encode_pieces(none, path).count() == 0


def test_a_very_long_run_needs_little_memory():
    model = PieceModel.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "rain\U0001f600fell" * 10_000
    tracemalloc.start()
    ways = model.encode(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [model.decode(way.ids) for way in ways] == [text] * 3 and peak < 1000 * len(text)


def test_three_segmentations_are_scored(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = "rain fell over old stone roofs"
    scores = encode_pieces(table(spark, [(1, text, "a")]), path).first().scores
    assert np.allclose(scores, [way.score for way in PieceModel.from_file(path, 5).encode(text)[:3]]) and len(scores) == 3


def test_every_segmentation_is_returned(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = "rain fell over old stone roofs"
    row = encode_pieces(table(spark, [(1, text, "a")]), path).first()
    ways = [way.ids.tolist() for way in PieceModel.from_file(path).encode(text)]
    assert [row.pieces, *row.others] == ways and len(ways) == 3 and row.restored


def test_fingerprints_follow_the_edit(spark, none):
    rows = [(i, t, s) for i, t, s in odd_rows() if i is not None and i != 150]
    got = {r.doc_id: r for r in fingerprint_documents(table(spark, rows).repartition(3)).collect()}
    texts = [t or "" for _, t, _ in rows]
    for (i, t, _), following in zip(rows, texts[1:] + texts[:1], strict=True):
        t = t or ""
        edited = t[: len(t) - len(t) // 2] + following[: len(t) // 2]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
    assert got[10].fingerprint == got[11].fingerprint and got[10].near_next == 1
    assert got[80].near_next < 0.2 and got[0].fingerprint == "" != got[3].fingerprint
    assert fingerprint_documents(none).count() == 0
    assert fingerprint_documents(table(spark, odd_rows())).count() == len(odd_rows())


def test_next_rows_of_any_spread_of_ids(spark):
    rng = random.Random(1)
    ids = [-(2**63), 2**63 - 1, 10**15, None, None, 7, 7, 7] + rng.sample(range(5000), 3000)
    df = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "i long, n int").repartition(5)
    got = {r.n: r.following for r in with_next(df, ["i", "n"], {"n": "following"}).collect()}
    order = sorted(range(len(ids)), key=lambda n: (ids[n] is not None, ids[n] or 0, n))
    assert got == dict(zip(order, order[1:] + order[:1], strict=True))


def test_sketches_of_parts_merge_into_that_of_the_whole(spark):
    rng = random.Random(2)
    rows = []
    for n in (0, 3, 5, 6, 7, 9, 40, 300):
        words = [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n)]
        cut = n // 2
        # Parts overlap by four words, so that together they have the shingles of the whole.
        rows.append((" ".join(words), " ".join(words[: cut + 4]), " ".join(words[cut:]) if n - cut >= 5 else " ".join(words[-5:])))
    df = spark.createDataFrame(rows, "whole string, a string, b string")
    both = df.select(sketch(F.col("whole")).alias("w"), merged(sketch(F.col("a")), sketch(F.col("b"))).alias("m"))
    assert all(r.w == r.m for r in both.collect())


def test_tokens_of_any_script(spark):
    texts = {"hello world": 2, "привет, мир!": 4, "你好 ab": 3, "": 0, "naïve_1 +": 2}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.regexp_count("t", F.lit(TOKEN_PATTERN))).collect()
    assert dict(map(tuple, got)) == texts


def labelled(spark, column):
    """Invented texts: every third one bears insults made up for this test, every fourth is junk."""
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(900):
        words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(40)]
        toxic, junk = i % 3 == 0, i % 4 == 0
        if toxic:
            words[7] = rng.choice(["zorgle", "z0rgle", "blimf" + rng.choice(["a", "o", "ish", "ed"])])
        elif i % 100 == 1:
            words[7:9] = ["zorgle", "cheese"]
        rows.append((i, " ".join(w.upper() + "!!" if junk else w for w in words), "a"))
        labels.append((i, int(toxic) if column == "toxic" else int(not junk)))
    labels += [(None, 1), (5000, None)]
    return table(spark, rows), spark.createDataFrame(labels, f"doc_id long, {column} int")


@pytest.mark.parametrize(("score", "column", "folds", "held"), [(score_toxicity, "toxic", 5, 0), (score_quality, "quality", 4, 2)])
def test_classifiers_on_held_out_texts(spark, odd, none, score, column, folds, held):
    docs, labels = labelled(spark, column)
    truth = {r.doc_id: r[column] for r in labels.collect()}
    rows = score(docs, labels).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held) for r in rows)
    out = [r for r in rows if r.held_out]
    assert sum(r.predicted == truth[r.doc_id] for r in out) >= 0.97 * len(out)
    scored = score(odd, labels).collect()
    assert len(scored) == len(odd_rows()) and all(0 <= r.score <= 1 for r in scored)
    assert score(none, labels).count() == 0
    assert score(odd, labels.limit(0)).count() == len(odd_rows())


def test_folding_and_exceptions():
    assert folded("An 1D10T, їdiоt!") .split()[1] == folded("idiot").strip()
    lexicon = Lexicon({"zorg": 2.0}, ["zorg cheese"], 0.5)
    assert lexicon.score("zorgs") > 0.5 and lexicon.score("zorg cheese") == lexicon.score(None) == lexicon.score("azorg") == 0
    assert lexicon.score("zorg " + "calm " * 50) < 0.1


def test_insults_of_any_length_and_script_are_learned(spark):
    """Made-up insults: one of three letters, two that differ after 24 letters only, one inside a run without blanks."""
    rng = random.Random(4)
    stem, run = "unspeakablylongcompoundwordof", "今天天气很好我们去公园散步然后回家吃饭看书"
    rows, labels = [], []
    for i in range(900):
        words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(30)]
        calm = "".join(rng.sample(run, 20))
        toxic = i % 2
        words[5] = [["zax", stem + "zzz", calm[:9] + "笨蛋" + calm[9:]], ["zaxen", stem + "xyz", calm]][not toxic][i // 2 % 3]
        rows.append((i, " ".join(words), "a"))
        labels.append((i, toxic))
    scored = score_toxicity(table(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert all(r.predicted == r.doc_id % 2 for r in scored.where("held_out").collect())
    lexicon = Lexicon({"笨蛋": 2.0, "zax ": 2.0}, [], 0.1)
    assert lexicon.score("我们笨蛋去") > 0.5 and lexicon.score("a zax!") > 0.5 and lexicon.score("zaxen azax") == 0


def test_marked_words_are_counted_over_the_whole_text():
    for count in (1, 255, 511, 20_000):
        text = " ".join("word," if i % 5 == 3 else "word" for i in range(count))
        assert statistics(text)[STATISTICS.index("marked_words")] == text.count(",") / count


def test_trees_learn_a_joint_rule():
    rows = np.array([(a / 9, b / 9, 0.5) for a, b in product(range(10), repeat=2)] * 8)
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    assert ((fit_trees(rows, labels).predict(rows) > 0.5) == labels).mean() > 0.97
    assert np.allclose(fit_trees(rows, np.ones(len(rows))).predict(rows[:2]), 1, atol=0.01)
