"""Row proofs, balanced mixes and hard negatives against brute-force versions, on small made-up rows."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailflow.llm import hard_negatives, hash_tree, mixing


def digest(text):
    return sha256(text.encode()).hexdigest()


def climbed(nodes):
    """The root over a list of nodes, and for each node its siblings before and after on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            run = k // 3 * 3
            path += ["".join(nodes[run:k]), "".join(nodes[k + 1 : run + 3])]
        at = [k // 3 for k in at]
        nodes = [digest("".join(nodes[k : k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def test_proofs_match_a_plain_tree(spark):
    # The large source spans several blocks; others have one row, no name, an empty name, or repeated and missing ids.
    rows = [(k, "large") for k in range(5000)] + [(9000, None), (9002, None), (9001, "é"), (7, ""), (7, ""), (None, ""), (3, "z")]
    rows = [(i, s, digest(f"{i} {s}"), digest("changed") if i == 4321 else None) for i, s in rows]
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, received string")
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    below = [climbed([r[2] for r in sources[s]]) for s in names]
    root, above = climbed([subroot for subroot, _ in below])
    want = sorted(
        (r[0] if r[0] is not None else -1, r[2], subroot, root, own + top, r[3] is None)
        for s, (subroot, paths), top in zip(names, below, above) for r, own in zip(sources[s], paths)
    )
    got = hash_tree.prove(table).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.leaf, r.subroot, r.root, r.proof, r.verified) for r in got) == want
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_row_digest_spells_lengths_and_nulls(spark):
    row = spark.createDataFrame([(12, "é:", None, "")], "a long, b string, c string, d string").select(hash_tree.row_digest(*map(F.col, "abcd")))
    assert row.first()[0] == digest("2:123:é:-0:")


def test_mix_reaches_its_targets(spark):
    own = random.Random(3)
    # Source a would get more than three times its words, so others share the rest; c has a very long document; d has no words.
    sizes = {"a": [3] * 20, "b": [own.randint(0, 90) for _ in range(3000)], "c": [own.randint(1, 50) for _ in range(500)] + [9000], "d": [0, 0], None: [40] * 300}
    rows = [(s, size) for s, all_sizes in sizes.items() for size in all_sizes]
    docs = [(k, s, " \t".join(["w"] * size) if size or k % 2 else None, "x") for k, (s, size) in enumerate(rows)]
    table = spark.createDataFrame(docs + docs[:1], "doc_id long, source string, text string, size string").repartition(7)
    got = mixing.mix(table)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, mixing.mix(table.repartition(3)).collect()), key=repr)
    got = got.collect()
    assert len(got) == len(docs) + 1 and all(0 <= r.copies <= 3 for r in got)
    weight, size, target = dict(zip(["a", "b", "c", "d", None], (5, 2, 1, 5, 2))), {}, {}
    for r in got:
        size[r.source] = size.get(r.source, 0) + r.size
    left, open_ = sum(size.values()), set(size)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * share >= 3 * size[s]}
        target |= {s: 3 * size[s] if s in full else weight[s] * share for s in full or open_}
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    for s in size:
        mine = [r for r in got if r.source == s]
        taken, count = sum(r.size * r.copies for r in mine), sum(r.copies for r in mine)
        assert {(r.source_size, round(r.target, 6)) for r in mine} == {(size[s], round(target[s], 6))}
        assert abs(taken - target[s]) <= 1 + 0.005 * target[s], s
        assert s == "c" or abs(count - len(mine) * target[s] / max(1, size[s])) <= 2 + 0.01 * len(mine), s


def test_balancing_keeps_both_sums_and_expected_values():
    own = random.Random(1)
    sizes = np.array([own.randint(1, 60) for _ in range(40)])
    drawn = np.array([mixing.balance(np.full(40, 0.3), sizes, random.Random(k), True) for k in range(2000)])
    assert set(np.unique(drawn)) == {0.0, 1.0}
    assert np.abs(drawn @ sizes - 0.3 * sizes.sum()).max() <= 40
    left_open = np.array([mixing.balance(np.full(40, 0.3), sizes, random.Random(k), False) for k in range(2000)])
    assert np.abs(left_open.mean(0) - 0.3).max() < 0.05 and (((left_open > 0) & (left_open < 1)).sum(1) <= 2).all()


def plain_negatives(rows, anchors, band):
    wanted = []
    for a, label, vector in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != a)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, -n) for n, i, other in scored if other != label and band[0] * -positive <= -100 * n <= band[1] * -positive][:3]
            wanted += [(a, p, rank, i, -positive, n) for rank, (i, n) in enumerate(near, 1)]
    return wanted


@pytest.mark.parametrize("bucket", [16, 4096])
def test_hard_negatives_match_all_scores(spark, bucket):
    own = random.Random(8)
    centres = [[own.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = [(k, k % 4, [own.choice([0.3, 1, 2]) * (c + own.gauss(0, 0.6)) for c in centres[own.choice([k % 4, 0])]]) for k in range(300)]
    rows += [(k, 1, rows[5][2]) for k in range(300, 340)]  # ties
    rows += [(400, 2, [0.0] * 8), (401, 2, rows[6][2][:5])]
    odd = [(500, None, [1.0] * 8), (501, 1, None), (502, 1, [float("nan")] * 8), (503, 1, [float("inf")] + [0.0] * 7), (504, 1, [None] * 8), (None, 1, [1.0] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:9]], "vec_id long, label int, embedding array<double>, tile string")
    whole = [(i, label, [int(np.floor(64 * x)) for x in v]) for i, label, v in rows]
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, scale=64, band=(40, 90)).collect()
    assert sorted(map(tuple, got)) == sorted(plain_negatives(whole, {i for i, *_ in rows if i % 10 == 0}, (40, 90)))
    # Buckets leave out only rows that can't reach the needed score.
    matrix = np.array([v + [0] * (8 - len(v)) for *_, v in whole], float)
    parts = hard_negatives._Bucket(matrix[:bucket])
    scores = matrix @ parts.matrix.T
    for share in (0.5, 0.9, 0.99):
        least = np.quantile(scores, share, axis=1)
        left = {k: set(range(len(parts.matrix))) if some is None else set(some) for group, some in parts.candidates(matrix, least) for k in group}
        assert all(set(np.flatnonzero(scores[k] >= least[k])) <= left.get(k, set()) for k in range(len(matrix)) if least[k] > 0)


def test_hard_negatives_when_every_tile_has_its_own_task(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 10)
    own = random.Random(4)
    rows = [(k, k % 3, [own.gauss(1, 1) for _ in range(6)]) for k in range(300)]
    whole = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows]
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        got = hard_negatives.mine(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), F.col("vec_id") % 10 == 0).collect()
    finally:
        spark.conf.set(merging, before)
    assert sorted(map(tuple, got)) == sorted(plain_negatives(whole, {i for i, *_ in rows if i % 10 == 0}, (50, 95)))


def test_empty_tables(spark):
    empty = lambda schema: spark.createDataFrame([], schema)
    assert hash_tree.prove(empty("doc_id long, source string, leaf string, received string")).count() == 0
    assert mixing.mix(empty("doc_id long, source string, text string")).count() == 0
    assert hard_negatives.mine(empty("vec_id long, label int, embedding array<float>"), F.lit(True)).count() == 0
