"""The near-duplicate join against a comparison of all pairs."""

import random

import pytest

from stockpulse.llm import jaccard
from tests.llm.cases import SCHEMA, documents, edited, words


def shingles(text, n):
    low = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words(text)]
    return {tuple(low[i:i + n]) for i in range(max(1, len(low) - n + 1))} if low else set()


def brute_force(rows, percent, n):
    sets = [(r[0], shingles(r[1], n)) for r in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return sorted((i, len(s), find(i)) for i, s in sets)


def found(spark, rows, percent, n):
    out = jaccard.similar_documents(spark.createDataFrame(rows, SCHEMA), percent, n)
    return sorted(map(tuple, out.collect()))


@pytest.mark.parametrize("percent,n,seed", [(85, 4, 1), (80, 5, 2), (60, 1, 3)])
def test_equals_all_pairs(spark, percent, n, seed):
    rows = documents(seed, 70)
    assert found(spark, rows, percent, n) == brute_force(rows, percent, n)


def test_family_of_many_blocks(spark, monkeypatch):
    """A star of edited copies around one text, most of them too far from each other."""
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 8)
    monkeypatch.setattr(jaccard, "HUBS", 2)
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(90)]
    rows = [(i, " ".join(edited(rng, base, 1 + i % 4)), None, None, 0) for i in range(70)]
    rows += [(100, " ".join(base), None, None, 0), (101, " ".join(base), None, None, 0)]
    assert found(spark, rows, 85, 4) == brute_force(rows, 85, 4)


def test_a_passage_that_many_texts_share_makes_no_family(spark, monkeypatch):
    """Only near copies are compared, however many other texts hold the same passage."""
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(45)]
    rows = [(i, " ".join(passage + [f"w{rng.randrange(10**6)}" for _ in range(200)]), None, None, 0) for i in range(150)]
    rows.append((200, rows[7][1] + " more", None, None, 0))
    sizes, in_blocks = [], jaccard._in_blocks

    def spy(keys, families, percent):
        sizes.extend(r["count"] for r in families.groupBy("root").count().collect())
        return in_blocks(keys, families, percent)

    monkeypatch.setattr(jaccard, "_in_blocks", spy)
    assert found(spark, rows, 85, 4) == brute_force(rows, 85, 4)
    assert sizes == [1]


def test_no_rows_and_repeated_rows(spark):
    assert found(spark, [], 80, 5) == []
    rows = [(1, "a b c d e f", None, None, 0)] * 2
    assert found(spark, rows, 80, 5) == [(1, 2, 1)] * 2


def test_every_similar_pair_shares_a_probed_signature():
    """Whatever the sizes, two similar sets meet in a signature that one of them probes."""
    import numpy as np

    rng = np.random.default_rng(3)
    bands = jaccard.Bands(85)
    for n in [*range(7, 60), 100, 300, 1000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 2**48, n, dtype=np.uint64))
            cut = rng.integers(0, n * 15 // 100 + 1)
            more = rng.integers(0, 2**48, max(0, (100 * (n - cut)) // 85 - n), dtype=np.uint64)
            b = np.unique(np.r_[a[cut:], more[:rng.integers(0, len(more) + 1)]])
            common = len(np.intersect1d(a, b))
            if 100 * common < 85 * (len(a) + len(b) - common) or common == len(a) == len(b):
                continue
            row, sig = jaccard.signatures(np.r_[a, b], np.array([0, len(a), len(a) + len(b)]), bands)
            one, two = set(sig[row == 0].tolist()), set(sig[row == 1].tolist())
            probed = {s & ~1 for s in one | two if not s & 1}
            assert {s & ~1 for s in one} & {s & ~1 for s in two} & probed


def test_signatures_travel_in_few_rows():
    """A task hands on two rows for each bucket, not one for each signature."""
    import numpy as np
    import pyarrow as pa

    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(300)) for _ in range(40)]
    common = np.zeros(jaccard.COUNTERS, np.uint8)
    dealt = list(jaccard._signature_rows(4, 85, common, 3)(iter([pa.record_batch({"text": texts})])))
    assert sorted(zip(dealt[0]["bucket"].to_pylist(), dealt[0]["indexed"].to_pylist())) == [(b, i) for b in range(3) for i in (0, 1)]
    assert len(dealt) == 1


def test_all_sets_of_a_signature_meet_its_first_prober():
    """Links span batches; a signature that nobody probes links nothing, nor does one of another bucket."""
    import numpy as np
    import pyarrow as pa

    def row(bucket, indexed, pairs):
        sig, key = np.array(pairs, np.uint64).T
        bounds = np.array([0, len(pairs)])
        return pa.record_batch({"bucket": [bucket], "indexed": [indexed], "signatures": jaccard.tx.pack(sig, bounds),
                                "keys": jaccard.tx.pack(key, bounds)})

    rows = [row(0, 0, [(5, 1), (6, 2)]), row(0, 0, [(5, 3)]), row(0, 1, [(5, 4), (7, 4), (7, 8), (6, 2)]), row(1, 1, [(5, 9), (6, 9)])]
    links = [pair for out in jaccard._links_to_first(iter(rows)) for pair in zip(out["a"].to_pylist(), out["b"].to_pylist())]
    assert links == [(3, 1), (4, 1)]


def test_most_common_elements_are_the_sum_of_smaller_counts():
    import numpy as np

    counts = np.random.default_rng(2).poisson(1.5, (30, jaccard.COUNTS)).astype(np.uint8)
    expected = np.minimum(counts[:7, None], counts).sum(2)
    assert (jaccard._most_common(counts[:7], counts) == expected).all()
