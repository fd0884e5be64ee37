"""Similarity groups against a comparison of all pairs of sets."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starlane.llm import minhash

SCHEMA = "doc_id long, text string, size string, node int, root int"
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _set(text):
    words = (text or "").translate(LOW).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(texts):
    sets, root = [_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and root[i] != root[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [len(s) for s in sets], root


def _texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Été", "é", "a\0", "a", "x" * 70, "X" * 70]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    out = [None, "", " \n\t", "one", "ONE ", "a b c d", "a b c", "a b c d\0", "a b c d e", "A\tb\nc d e"]
    passage = text(60)
    for _ in range(40):  # many documents share a passage, without being alike
        out.append(" ".join(text(90) + passage))
    for n in (30, 200, 2000):
        for _ in range(8):  # chains of copies, each a little further from the first
            copy = text(n)
            for _ in range(6):
                out.append(" ".join(copy))
                for _ in range(rng.randint(0, max(1, n // 60))):
                    copy[rng.randrange(n)] = rng.choice(words)
    out += [out[60]] * 30 + [" ".join(text(30_000))]
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("small", [False, True])
def test_groups_match_all_pairs(spark, small, monkeypatch):
    if small:  # lists and groups are dealt out in parts
        monkeypatch.setattr(minhash, "MOST_POSTED", 7)
        monkeypatch.setattr(minhash, "MOST_SHINGLES", 900)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "s", 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    sizes, roots = _groups(texts)
    got = {r.doc_id: r for r in minhash.minhash_groups(docs).collect()}
    assert len(got) == len(texts) and len(set(roots)) < len(texts) - 100
    for i in range(len(texts)):
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (sizes[i], roots[i], roots[i] == i)


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "A b c d e f"), (None, "z"), (5, "other text"), (3, None)]
    out = minhash.minhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, out), key=str) == sorted([
        (5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 1, None, True), (5, 1, 5, True), (3, 0, 3, True)], key=str)
    assert minhash.minhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(9)
    agree = []
    for _ in range(150):
        common, a, b = (rng.integers(1 << 63, size=n, dtype=np.uint64) for n in (170, 15, 15))
        agree.append((minhash.signature(np.concatenate([common, a])) == minhash.signature(np.concatenate([common, b]))).mean())
    assert abs(np.mean(agree) - 0.85) < 0.01
    assert [len(s) for s in minhash.shingle_sets(pa.array(["a\0 b", "a b", None]))] == [1, 1, 0]
    first, second, _ = minhash.shingle_sets(pa.array(["a\0 b", "a b", None]))
    assert first != second
