"""Vector codes against plain integer loops."""

import hashlib

import numpy as np

from stockpulse.llm import codes, jobs


def plain(rows, parts, entries, rounds, width):
    """Codes, errors and codebooks with Python's integers."""
    good = sorted((i, [int(np.floor(1024 * np.float64(np.float32(x)))) for x in v] + [0] * (width - len(v)), label) for i, v, label in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    each = width // parts
    cut = [[v[p * each:(p + 1) * each] for p in range(parts)] for _, v, _ in good]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def assigned(p):
        out = []
        for v in cut:
            far = [sum((a - b) ** 2 for a, b in zip(v[p], e)) for e in books[p]]
            out.append((far.index(min(far)), min(far)))
        return out

    for _ in range(rounds):
        for p in range(parts):
            near = assigned(p)
            for e in range(len(books[p])):
                own = [v[p] for v, (index, _) in zip(cut, near) if index == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    near = [assigned(p) for p in range(parts)]
    found = [(i, "".join(f"{near[p][k][0]:02x}" for p in range(parts)), sum(near[p][k][1] for p in range(parts)), label)
             for k, (i, _, label) in enumerate(good)]
    return found, books


def test_transform_keeps_distances_and_orders_by_sign_changes():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-99, 99, (2, 50, 5))
    one, two = codes.transformed(a), codes.transformed(b)
    assert (((one - two) ** 2).sum(1) == 8 * ((a - b) ** 2).sum(1)).all()
    signs = codes.transformed(np.eye(8, dtype=np.int64)).T
    assert (signs[:, 1:] != signs[:, :-1]).sum(1).tolist() == list(range(8))


def test_nearest_entry_is_the_first_of_the_nearest():
    rng = np.random.default_rng(2)
    rows, entries = rng.integers(-3, 4, (3000, 4)), rng.integers(-3, 4, (40, 4))
    index, distance = codes.nearest(codes.transformed(rows), codes.transformed(entries))
    far = ((rows[:, None] - entries) ** 2).sum(2)
    assert (index == far.argmin(1)).all() and (distance == 4 * far.min(1)).all()


def test_equals_plain_loops(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(int(i), rng.normal(size=11).astype(np.float32).tolist(), None if i % 5 == 0 else int(i % 3)) for i in rng.permutation(600)]
    rows += [(700 + i, rows[i][1], 1) for i in range(30)]
    rows += [(800, None, 1), (801, [None, 1.0], 1), (802, [float("nan")], 1), (803, [float("inf")], 1), (804, [], 2), (805, [0.5], None)]
    schema = "vec_id long, embedding array<float>, label int"
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    found, books = plain(rows, 4, 256, 4, 12)
    labels = {label: sum(e for _, _, e, x in found if x == label) for *_, label in found}
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    out = jobs.vector_codes(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, out)) == [(i, code, error, labels[label], digest) for i, code, error, label in found]


def test_no_usable_vectors(spark):
    rows = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    for some in (rows, rows.limit(0)):
        assert codes.with_label_error(codes.compressed(some)[0]).collect() == []


def test_large_components_are_limited(spark):
    rows = [(i, [3e38 * (-1) ** i, float(i)], 1) for i in range(5)]
    found, _ = codes.compressed(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), entries=2)
    assert all(row.error >= 0 for row in found.collect())
