"""Shards hold every row once, at gapless places, with near equal sizes."""

import zlib
from collections import defaultdict

from stockpulse.llm import shards
from tests.llm.cases import SCHEMA, documents


def test_every_row_has_a_place(spark, tmp_path):
    rows = documents(1, 150)
    rows += rows[:3] + [(None, "x", None, None, 1), (None, None, None, None, 0)]
    out = shards.sharded(spark.createDataFrame(rows, SCHEMA), 5, str(tmp_path)).collect()
    size = lambda t: len((t or "").encode()) + 16
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in out) == sorted(
        (str(i), size(t), zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    places, loads = defaultdict(list), defaultdict(int)
    for r in out:
        places[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert set(places) == set(range(5))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(loads.values()) < 1.02 * min(loads.values())


def test_no_rows(spark, tmp_path):
    assert shards.sharded(spark.createDataFrame([], SCHEMA), 40, str(tmp_path)).collect() == []


def test_rebalancing_moves_little_and_is_kept_as_a_new_version(spark, tmp_path):
    sizes = [100 + (i * 7919) % 50 for i in range(shards.SLOTS)]
    old = shards.balanced(sizes, 8)
    new = shards.rebalanced(old, sizes, 9)
    moved = [s for s in range(len(sizes)) if old.shard[s] != new.shard[s]]
    assert len(moved) < len(sizes) / 9 * 1.1 and {new.shard[s] for s in moved} == {8}
    loads = [sum(size for size, at in zip(sizes, new.shard) if at == shard) for shard in range(9)]
    assert max(loads) < 1.05 * sum(loads) / 9
    assert shards.rebalanced(old, sizes).shard == old.shard
    for each in (old, new):
        each.save(spark, str(tmp_path))
    assert shards.SlotMap.load(spark, str(tmp_path)) == new


def test_a_grown_table_edits_the_stored_map(spark, tmp_path):
    rows = [(i, "x" * (i * 7919 % 300), None, None, 0) for i in range(9000)]

    def placed(n):
        out = shards.sharded(spark.createDataFrame(rows[:n], SCHEMA), 5, str(tmp_path)).collect()
        return {r.doc_id: r.shard for r in out}, shards.SlotMap.load(spark, str(tmp_path))

    before, first = placed(6000)
    assert placed(6000) == (before, first) and first.version == 1
    after, second = placed(9000)
    assert second.version == 2 and sum(before[i] != after[i] for i in before) < 600
    loads = defaultdict(int)
    for i, text, *_ in rows:
        loads[after[i]] += len(text) + 16
    assert max(loads.values()) < 1.06 * min(loads.values())
