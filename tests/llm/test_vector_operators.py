"""Top-k search, hard negatives and whitening against plain versions, on small rows made up for the tests."""

import numpy as np
import pytest

from fulltime.llm import cover_search, hard_negatives, whitening

COLUMNS = "id long, label int, vector array<int>, score string, rank string"


def clustered(seed, n=700, width=12, spread=3):
    """Vectors in tight clusters, with repeated vectors and equal scores."""
    g = np.random.default_rng(seed)
    centres = g.integers(-100, 100, (9, width))
    found = [centres[g.integers(9)] + g.integers(-spread, spread + 1, width) for _ in range(n)]
    found[n // 2:n // 2 + 80] = [found[0]] * 80
    return [(i * 3, int(g.integers(4)), v.tolist(), "own", None) for i, v in enumerate(found)]


ODD = [(1, 1, None, None, None), (None, 1, [5] * 12, None, None), (4, None, [9] * 12, None, None),
       (7, 2, [3, 4], None, None), (10, 2, [], None, None)]


def padded(rows, width=12):
    return {r[0]: np.array(r[2] + [0] * (width - len(r[2]))) for r in rows if r[0] is not None and r[2] is not None}


def by_score(vectors, own):
    scores = {i: int(v @ vectors[own]) for i, v in vectors.items() if i != own}
    return sorted(scores.items(), key=lambda s: (-s[1], s[0]))


@pytest.mark.parametrize("spread", [3, 90])
def test_top_matches_are_exact(spark, spread):
    rows = clustered(1, spread=spread) + ODD
    table = spark.createDataFrame(rows, COLUMNS)
    vectors = padded(rows)
    asked = [i for i in vectors if i % 5 == 0]
    expected = {(q, rank, i, s) for q in asked for rank, (i, s) in enumerate(by_score(vectors, q)[:5], 1)}
    found = cover_search.top_matches(table.union(table), table.where("id % 5 = 0"), 5)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    found = list(map(tuple, found.collect()))
    assert len(found) == len(expected) and set(found) == expected


def test_search_of_few_or_no_rows(spark):
    table = spark.createDataFrame(clustered(2, n=300)[:3], COLUMNS)
    assert cover_search.top_matches(table, table, 5).count() == 6
    assert cover_search.top_matches(table.limit(0), table, 5).count() == 0
    assert cover_search.top_matches(table, table.limit(0), 5).count() == 0
    with pytest.raises(OverflowError):
        cover_search.top_matches(spark.createDataFrame([(1, [1 << 30])], "id long, vector array<int>"), table, 5)


def test_cover_tree_leaves_out_most_of_clustered_points(monkeypatch):
    points = np.array([r[2] for r in clustered(3, n=4000)], np.float64)
    tree = cover_search.Node(points, np.arange(len(points)))

    def check(node):
        for child in node.children:
            assert child.radius <= node.radius / 2
            check(child)
        apart = [np.linalg.norm(a.centre - b.centre) for a in node.children for b in node.children if a is not b]
        assert not apart or min(apart) > node.radius / 2
        assert not node.children or sorted(np.concatenate([c.members for c in node.children])) == sorted(node.members)

    check(tree)
    compared, compare = [], cover_search.compare
    monkeypatch.setattr(cover_search, "compare",
                        lambda *args: (compared.append(len(args[3]) * len(args[6])), compare(*args)))
    ids = np.arange(len(points))
    cover_search.search(points[:200], ids[:200], points, ids, tree, 5)
    assert sum(compared) < 0.5 * 200 * len(points)


def test_hard_negatives_are_exact(spark):
    rows = clustered(4) + ODD
    table = spark.createDataFrame(rows, COLUMNS)
    labels = {r[0]: r[1] for r in rows if r[1] is not None}
    vectors = {i: v for i, v in padded(rows).items() if i in labels}
    expected = set()
    for anchor in (i for i in vectors if i % 5 == 0):
        ordered = by_score(vectors, anchor)
        for positive, best in [p for p in ordered if labels[p[0]] == labels[anchor]][:5]:
            fitting = [n for n in ordered if labels[n[0]] != labels[anchor] and 80 * best <= 100 * n[1] <= 100 * best]
            expected |= {(anchor, positive, rank, i, best, s) for rank, (i, s) in enumerate(fitting[:5], 1)}
    found = hard_negatives.mine_negatives(table.union(table), table.where("id % 5 = 0"))
    found = list(map(tuple, found.collect()))
    assert len(found) == len(expected) > 100 and set(found) == expected
    assert hard_negatives.mine_negatives(table.limit(0), table).count() == 0
    assert hard_negatives.mine_negatives(table, table.limit(0)).count() == 0


def test_lookups_give_inner_products():
    g = np.random.default_rng(5)
    rows, anchors = g.integers(-300, 300, (50, 19)), g.integers(-300, 300, (7, 19))
    planes = hard_negatives.bit_planes(rows, -300, 10)
    found = hard_negatives.score(hard_negatives.subset_sums(anchors, np.int64), planes) - 300 * anchors.sum(1)
    assert (found == rows @ anchors.T).all()


def test_bit_planes_give_sums_of_products():
    rows = np.random.default_rng(6).integers(-9, 500, (131, 7)).astype(np.int32)
    sums, products = whitening.block_sums(rows)
    assert (sums == rows.sum(0)).all() and (products == np.triu(rows.T @ rows)).all()


def test_whitened_vectors(spark):
    g = np.random.default_rng(7)
    mixed = (g.normal(size=(300, 6)) @ g.normal(size=(6, 6)) * 40).astype(int)
    rows = [(i, v.tolist(), "n") for i, v in enumerate(mixed)] + [(300 + i, mixed[0].tolist(), "n") for i in range(500)]
    rows += [(900, None, "n"), (None, [1, 2], "n"), (901, [], "n")]
    found = whitening.whiten(spark.createDataFrame(rows, "id long, vector array<int>, n string"), 4).collect()
    vectors = {i: np.array(v + [0] * (6 - len(v))) for i, v, _ in rows if v is not None}
    distinct = np.unique(np.stack(list(vectors.values())), axis=0)  # a very common vector counts once
    n, sums = len(distinct), distinct.sum(0)
    spread, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(found) == 4 * len(vectors)
    signs = {}
    for r in found:
        assert r.n == n and r.deviation == int(((n * vectors[r.id] - sums) ** 2).sum()) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(spread[-r.component] / spread.sum())
        value = (vectors[r.id] - sums / n) @ axes[:, -r.component] / np.sqrt(spread[-r.component])
        sign = signs.setdefault(r.component, np.sign(value * r.whitened))
        assert r.whitened == pytest.approx(sign * value, abs=1e-9)


def test_whitening_of_constant_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [3, 5]), (2, [3, 5]), (3, [4, 5])], "id long, vector array<int>")
    found = {(r.id, r.component): r for r in whitening.whiten(rows, 4).collect()}
    assert len(found) == 6 and found[1, 2].whitened is None and found[1, 2].explained is None
    assert abs(found[3, 1].whitened) == pytest.approx(1)
    alike = whitening.whiten(rows.where("id < 3"), 1).collect()
    assert [(r.whitened, r.deviation, r.identity_error) for r in alike] == [(None, 0, None)] * 2
    assert whitening.whiten(rows.limit(0), 4).count() == 0
