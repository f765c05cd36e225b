import numpy as np

from martlet.llm import sharding


def test_permutation_is_one_to_one_and_mixes():
    for n in (1, 2, 3, 10, 97, 1000, 4097):
        out = sharding.permute(np.arange(n), n, seed=3)
        assert sorted(out) == list(range(n))
    assert list(sharding.permute(np.arange(1000), 1000, 3)) != list(sharding.permute(np.arange(1000), 1000, 4))


def test_sizes_slots_and_reproducibility(spark):
    # repeated rows, repeated and null ids; `slot` clashes with an output column
    rows = [(i % 40 if i % 7 else None, f"t{i % 13}", i) for i in range(333)]
    df = spark.createDataFrame(rows, "id long, text string, slot long")
    placed = [tuple(r) for r in sharding.assign_shards(df, ["id", "text"], 16).collect()]
    again = [tuple(r) for r in sharding.assign_shards(df.repartition(5), ["id", "text"], 16).collect()]
    assert sorted(map(str, placed)) == sorted(map(str, again))
    assert sorted((r[0] is None, r[0] or 0, r[1]) for r in placed) == sorted((r[0] is None, r[0] or 0, r[1]) for r in rows)
    slots = {}
    for *_, shard, slot in placed:
        slots.setdefault(shard, []).append(slot)
    assert len(slots) == 16
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long")
    assert sharding.assign_shards(df, ["id"], 4).columns == ["id", "shard", "slot"]
    assert sharding.assign_shards(df, ["id"], 4).count() == 0


def test_written_shards_hold_every_row(spark, tmp_root):
    df = spark.range(100)
    sharding.write_shards(df, ["id"], 4, f"{tmp_root}/shards")
    back = spark.read.parquet(f"{tmp_root}/shards")
    assert {r["shard"]: r["count"] for r in back.groupBy("shard").count().collect()} == {0: 25, 1: 25, 2: 25, 3: 25}
    assert sorted(r.id for r in back.collect()) == list(range(100))


def test_numbering_needs_no_python_workers(spark):
    numbered, n = sharding.number_rows(spark.range(100).selectExpr("99 - id as id"), ["id"], "number")
    assert n == 100 and all(r.id == r.number for r in numbered.collect())
    # the first number of each partition comes as rows of the plan, not as an RDD that Python makes
    assert "LocalRelation" in numbered._jdf.queryExecution().optimizedPlan().toString()
