"""Linked vectors against a comparison of all pairs."""

import numpy as np

from stockpulse.llm import vectors


def brute_force(rows, cosine):
    good = {}
    for k, (i, v) in enumerate(rows):
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            full = np.zeros(8)
            full[:len(v)] = np.array(v, np.float32)
            good[k] = full / np.linalg.norm(full)
    root, links = list(range(len(rows))), [0] * len(rows)
    label = [i for i, _ in rows]

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in good:
        for b in good:
            if a < b and good[a] @ good[b] >= cosine:
                links[a] += 1
                links[b] += 1
                x, y = find(a), find(b)
                root[max(x, y, key=lambda k: label[k])] = min(x, y, key=lambda k: label[k])
    return sorted((i, links[k], label[find(k)], label[find(k)] == i) for k, (i, _) in enumerate(rows))


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 50)
    monkeypatch.setattr(vectors, "LEAF", 8)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = [(int(i) * 3, (centres[rng.integers(12)] * rng.uniform(0.1, 9) + rng.normal(size=8) * rng.choice([0, 0.1, 0.5])).tolist())
            for i in rng.permutation(400)]
    rows += [(5000 + i, rows[i % 3][1]) for i in range(40)]
    rows += [(6000, None), (6001, []), (6002, [0.0] * 8), (6003, [1.0, None]), (6004, [float("nan")] * 8),
             (6005, [float("inf"), 1.0]), (6006, [1.0, 2.0]), (6007, [2.0, 4.0])]
    out = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4), 0.9)
    assert sorted(map(tuple, out.collect())) == brute_force(rows, 0.9)


def test_no_usable_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.linked_vectors(empty).collect() == []
    one = spark.createDataFrame([(None, None), (4, [0.0])], "vec_id long, embedding array<float>")
    assert sorted(map(str, map(tuple, vectors.linked_vectors(one).collect()))) == ["(4, 0, 4, True)", "(None, 0, None, True)"]
