"""Hard negatives against a comparison of all pairs."""

import numpy as np
import pytest

from starlane.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score string, part int"


def _plain(vectors, labels, anchors):
    """(anchor, positive, rank, negative, positive score, negative score) by scoring everything."""
    out = []
    for a in anchors:
        order = sorted((-int(vectors[a] @ v), i) for i, v in vectors.items() if i != a)
        for ps, p in [x for x in order if labels[x[1]] == labels[a]][:5]:
            hard = [(s, i) for s, i in order if labels[i] != labels[a] and 80 * -ps <= 100 * -s <= 100 * -ps][:5]
            out += [(a, p, k, i, -ps, -s) for k, (s, i) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("width", [1, 12, 70])
def test_hard_negatives_match_all_pairs(spark, width, monkeypatch):
    # Small blocks and lanes, so that anchors and others are dealt out several times.
    monkeypatch.setattr(H, "BLOCK_NUMBERS", 4 * width)
    monkeypatch.setattr(H, "SHORT_LANE", 60)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(3, width))
    rows = [(i, [float(x) for x in centres[i % 3] * 2 + rng.normal(size=width)], int(rng.integers(4)), "s", 1) for i in range(400)]
    rows += [(400 + i, rows[10][1], i % 3, "s", 1) for i in range(40)]  # a popular vector: ties go to smaller ids
    rows += [(440, [0.0] * width, 0, "s", 1), (441, rows[1][1], 77, "s", 1)]  # no length; a label of its own
    odd = [(500, None, 0, "s", 1), (510, [None] * width, 1, "s", 1), (520, [float("nan")] * width, 1, "s", 1),
           (530, rows[0][1], None, "s", 1), rows[20]]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    vectors = {r[0]: np.floor(256 * np.array(r[1], np.float32).astype(float)).astype(int) for r in rows}
    expected = _plain(vectors, {r[0]: r[2] for r in rows}, [i for i in vectors if i % 10 == 0 or i == 441])
    got = H.hard_negatives(table, "vec_id % 10 = 0 or vec_id = 441").collect()
    assert sorted(map(tuple, got)) == expected and len(expected) > 100


def test_intervals_hold_every_product_and_exclude_most():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 64)) * 300
    vectors = np.floor(centres[np.arange(800) % 8] + rng.normal(size=(800, 64)) * 60).astype(np.int64)
    turned = vectors @ H.rotation(64)
    along = np.abs(turned).sum(axis=1) / 8
    across = np.sqrt((turned ** 2).sum(axis=1) - along ** 2)
    starts = np.arange(41)
    block = H.Block(np.zeros(40), np.arange(40), vectors[:40], starts, np.zeros(40), np.zeros(40), 5, True)
    low, high = block.intervals(slice(0, 40), H._packed(turned > 0), along, across)
    products = vectors[:40] @ vectors.T
    assert (low <= products).all() and (products <= high).all()
    best = np.sort(products, axis=1)[:, -6]
    assert (high >= best[:, None]).mean() < 0.3


def test_no_vectors_and_no_anchors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert H.hard_negatives(none, "vec_id % 2 = 0").count() == 0
    one = spark.createDataFrame([(1, [1.0], 3, "", 0), (2, [], 3, "", 0)], SCHEMA)
    assert H.hard_negatives(one, "vec_id = 9").count() == 0
    assert H.hard_negatives(one, "vec_id = 1").count() == 0
