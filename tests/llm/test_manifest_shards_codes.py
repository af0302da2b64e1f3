import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import manifest, sharding, vector_codes


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root and proofs, as lists of left and right siblings."""
    proofs, nodes = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    proofs[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
        nodes = [(sha(*[d for d, _ in run]), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], proofs


@pytest.mark.parametrize("block_levels", [0, 1, 4])
def test_manifest_matches_a_plain_tree(spark, block_levels):
    """Groups of 1, 8, 9, 74 and 150 rows, one of them null, with null and repeated keys; a few rows are changed afterwards."""
    sizes = {None: 9, "a": 150, "é": 1, "b": 8, "": 74}
    rows = [(g, None if i == 3 else i // 2, sha(str(g), str(i)), sha("changed") if i % 7 == 5 else sha(str(g), str(i)))
            for g, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    got = manifest.build_manifest(spark.createDataFrame(rows, "group string, key long, leaf string, claimed string"),
                                  keep_proofs=True, block_levels=block_levels).collect()
    want, subroots = {}, []
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    for g in groups:
        own = sorted((r[1:] for r in rows if r[0] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        subroot, proofs = plain_tree([r[1] for r in own])
        subroots.append((subroot, own, proofs))
    root, tops = plain_tree([s for s, _, _ in subroots])
    for (subroot, own, proofs), top in zip(subroots, tops):
        for (key, leaf, claimed), proof in zip(own, proofs):
            folded = claimed
            for left, right in proof + top:
                folded = sha(left, folded, right)
            want[leaf] = (key, leaf, subroot, root, sha(*[a + b for a, b in proof + top]), folded, claimed == leaf, proof + top)
    assert len(got) == len(rows) and {r["leaf"]: (*r[:7], [tuple(s) for s in r["proof"]]) for r in got} == want


def test_row_digests_tell_nulls_and_fields_apart(spark):
    row = spark.sql("SELECT 12 AS n, 'é' AS t, '-' AS dash, CAST(NULL AS string) AS none, '' AS empty")
    got = row.select(*[manifest.row_digest(*[F.col(c) for c in cols]) for cols in (["n", "t", "none"], ["dash"], ["none"], ["empty"])]).first()
    assert list(got) == [sha("2:12", "2:é", "-"), sha("1:-"), sha("-"), sha("0:")]


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([("g", 1, "aa", "aa")], "group string, key long, leaf string, claimed string")
    assert list(manifest.build_manifest(one).first()) == [1, "aa", "aa", "aa", sha(), "aa", True]
    assert manifest.build_manifest(one.limit(0)).count() == 0


def shares(rows, shards):
    sizes, slots = [0] * shards, [[] for _ in range(shards)]
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    return sizes


def test_shards_are_even_and_keep_small_groups(spark, monkeypatch):
    """A third of the rows is one group, which has to be split; groups of ten rows stay whole."""
    monkeypatch.setattr(sharding, "CELL_ROWS", 100)
    draw = random.Random(2)
    rows = [(None if i % 3 == 0 else i // 10, draw.randint(16, 200), "kept") for i in range(12_000)]
    df = spark.createDataFrame(rows, "group long, size long, shard string").repartition(7)
    got = sharding.split_evenly(df, F.col("size"), F.col("group"), shards=6, tolerance=0.02).collect()
    assert sorted((r["group"] or -1, r["size"]) for r in got) == sorted((r[0] or -1, r[1]) for r in rows)
    sizes = shares(got, 6)
    assert max(sizes) - min(sizes) <= 0.04 * sum(sizes) / 6
    homes = {}
    for r in got:
        homes.setdefault(r["group"], set()).add(r["shard"])
    assert len(homes.pop(None)) >= 2 and all(len(s) == 1 for s in homes.values())


def test_shards_of_few_equal_rows(spark):
    """Equal rows are spread too, and an empty table stays empty."""
    df = spark.createDataFrame([(1, 5)] * 10, "group long, size long")
    assert shares(sharding.split_evenly(df, F.col("size"), F.col("group"), shards=5).collect(), 5) == [10] * 5
    assert sum(shares(sharding.split_evenly(df.limit(2), F.col("size"), F.col("group"), shards=5).collect(), 5)) == 10
    assert sharding.split_evenly(df.limit(0), F.col("size"), F.col("group")).count() == 0


def test_bounds_never_change_an_assignment():
    """Entries that wander and turn back: the bounded assignment equals a full scan in each round, with fewer comparisons."""
    draw = np.random.default_rng(3)
    centres = draw.integers(-400, 400, (3, 12, 4))
    x = np.stack([centres[p, draw.integers(0, 12, 3000)] for p in range(3)], axis=1) + draw.integers(-30, 30, (3000, 3, 4))
    history, state, compared = [centres.copy()], None, []
    for n in range(6):
        state, squares, count = vector_codes.assign_parts(x, history, state)
        full = ((x[:, :, None] - history[-1][None]) ** 2).sum(axis=3)
        assert (state[0] == full.argmin(axis=2)).all() and (squares == full.min(axis=2)).all()
        compared.append(count)
        history.append(centres + (n % 2) * draw.integers(-20, 20, centres.shape))
    assert compared[0] == 9000 and max(compared[1:]) < 4500


def test_vector_codes_match_plain_rounds(spark):
    draw = random.Random(4)
    rows = [(i // 2, i % 3 or None, [draw.choice([-1.5, -0.3, 0.0, 0.7]) + draw.random() / 9 for _ in range(6)]) for i in range(200)]
    bad = [(900, 1, None), (901, 1, [0.1] * 5 + [None]), (902, 1, [float("nan")] * 6), (903, 1, [float("inf")] * 6), (904, 1, []), (905, 1, [1.0] * 3), (906, 1, [1e30] * 6)]
    df = spark.createDataFrame(rows + bad, "vec_id long, label int, embedding array<double>").repartition(5)
    coded, codebooks = vector_codes.compress_vectors(vector_codes.whole_components(df), parts=3, entries=7, rounds=3)
    x = np.array([np.floor(np.array(v) * 256) for _, _, v in rows], int).reshape(-1, 3, 2)
    first = sorted(range(200), key=lambda i: (rows[i][0], x[i].ravel().tolist()))[:7]
    plain = x[first].transpose(1, 0, 2).copy()
    nearest = lambda: ((x[:, :, None] - plain[None]) ** 2).sum(axis=3)
    for _ in range(3):
        code = nearest().argmin(axis=2)
        for p in range(3):
            for e in set(code[:, p]):
                plain[p, e] = np.floor_divide(x[code[:, p] == e, p].sum(axis=0), (code[:, p] == e).sum())
    assert (codebooks == plain).all()
    got = sorted((r["vec_id"], r["v"], r["code"], r["error"]) for r in coded.collect())
    assert got == sorted((r[0], v.ravel().tolist(), c.tolist(), int(e)) for r, v, c, e in
                         zip(rows, x, nearest().argmin(axis=2), nearest().min(axis=2).sum(axis=1)))
    assert vector_codes.compress_vectors(vector_codes.whole_components(df.limit(0)))[0].count() == 0
