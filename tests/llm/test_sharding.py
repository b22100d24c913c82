"""Every document has one shard, shards keep to their limit, and only oversized prefixes are split."""

from __future__ import annotations

import random

from fallwatch.llm import sharding


def test_shards_cover_and_fit(spark, tmp_path):
    rng = random.Random(6)
    rows = [(k, "x" * rng.choice([0, 5, 100, 900]), 1) for k in range(800)] + [(900, "y" * 5000, 1), (901, None, None)]
    rows += [(None, "z", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard_bytes int")
    got = sharding.assign_shards(docs, shard_bytes=2000).collect()
    assert sorted((r.doc_id or -1, r.n_bytes) for r in got) == sorted((r[0] or -1, len(r[1] or "")) for r in rows)
    held = {}
    for r in got:
        held.setdefault(r.shard, []).append(r.n_bytes)
    shards = {r.shard: (r.shard_bytes, r.shard_docs) for r in got}
    assert shards == {s: (sum(n), len(n)) for s, n in held.items()}
    assert all(sum(n) <= 2000 or len(n) == 1 for n in held.values())
    # No shard is part of another, and every split was needed.
    assert not any(a != b and b.startswith(a) for a in shards for b in shards)
    for s in filter(None, shards):
        assert sum(sum(n) for t, n in held.items() if t.startswith(s[:-1])) > 2000
    sharding.write_shards(docs, str(tmp_path / "out"), shard_bytes=2000)
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert {(r.shard, r.shard_docs) for r in sharding.assign_shards(docs).collect()} == {("", 2)}
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_equal_rows_are_split(spark, tmp_path):
    rows = [(7, "x" * 500, "a")] * 100 + [(7, "x" * 500, None)] * 3 + [(8, "y" * 3000, "b")] * 2 + [(k, "z", "c") for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = sharding.assign_shards(docs, shard_bytes=2000, path=str(tmp_path / "out")).collect()
    assert sorted((r.doc_id, r.n_bytes) for r in got) == sorted((r[0], len(r[1])) for r in rows)
    held = {}
    for r in got:
        held.setdefault((r.shard, r.shard_bytes, r.shard_docs), []).append(r.n_bytes)
    assert all((size, n) == (sum(sizes), len(sizes)) and (size <= 2000 or n == 1) for (_, size, n), sizes in held.items())
    # The documents' own column called shard is kept.
    stored = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(map(repr, (tuple(r)[:3] for r in stored.select(docs.columns).collect()))) == sorted(map(repr, rows))
