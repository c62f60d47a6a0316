"""Shards: shares by weight, movement confined to changed subtrees, slots without gaps."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from blotter.llm.sharding import Shard, grid, number_slots, shard_of


def placements(spark, rows: int, *layouts) -> list:
    keys = spark.range(rows)
    return keys.select(*[shard_of("id", shards).alias(f"s{i}") for i, shards in enumerate(layouts)]).collect()


def test_shares_follow_the_weights(spark):
    shards = [Shard("a", "a1", 0), Shard("a", "a1", 1, 3.0), Shard("a", "a2", 2), Shard("b", "b1", 3, 5.0), Shard("b", "b1", 4, 0.0)]
    found = Counter(r.s0 for r in placements(spark, 40_000, shards))
    assert set(found) == {0, 1, 2, 3}
    assert all(abs(found[s.number] - 4_000 * s.weight) < 400 for s in shards)


def test_a_new_region_takes_rows_only_into_itself(spark):
    rows = placements(spark, 20_000, grid(8), [*grid(8), Shard("new", "new", 8)])
    moved = [r for r in rows if r.s0 != r.s1]
    assert {r.s1 for r in moved} == {8} and 1_900 < len(moved) < 2_550


def test_rows_move_only_where_weights_change(spark):
    before = grid(12)  # three regions of two racks of two shards
    after = [Shard(s.region, s.rack, s.number, 3.0) if s.number == 5 else s for s in before]
    region, rack = ({s.number: value for s, value in ((s, getattr(s, name)) for s in before)} for name in ("region", "rack"))
    for r in placements(spark, 20_000, before, after):
        if r.s0 != r.s1:
            assert region[r.s1] == region[5]
            if region[r.s0] == region[5]:
                assert rack[r.s1] == rack[5]
            if rack[r.s0] == rack[5]:
                assert r.s1 == 5


def test_slots_have_no_gaps_whatever_repeats(spark):
    rows = [(None, "x", i) for i in range(50)] + [(7, "x", i) for i in range(200)] + [(i, "x", 0) for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, _text string, slot int").repartition(6)
    placed = number_slots(table.withColumn("shard", shard_of("doc_id", grid(4))))
    assert placed.columns == ["doc_id", "_text", "shard", "slot"]
    found = placed.collect()
    assert len(found) == 350 and len({r.shard for r in found if r.doc_id is None}) == 1
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_empty_tables_and_trees(spark):
    assert number_slots(spark.range(0).withColumn("shard", shard_of("id", grid(2)))).count() == 0
    assert spark.range(3).select(shard_of("id", []).alias("s")).filter(F.col("s").isNotNull()).count() == 0
