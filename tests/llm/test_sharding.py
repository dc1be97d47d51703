import random
import zlib
from collections import defaultdict

from tripmart.llm import sharding
from tripmart.llm.queries import balanced_shards
from tests.llm import corpus


def test_groups_stay_whole_and_shards_are_equal(spark, tmp_path):
    rng = random.Random(6)
    data = corpus.rows(3, 300) + [(5000 + i, corpus.prose(rng, 40), "en", "s", 1) for i in range(1500)]
    data += [(9000 + i, "a hot text of very many copies " * 4, "en", "s", 1) for i in range(900)]
    root = corpus.written(spark, data, tmp_path)
    rows = balanced_shards(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(d[0] for d in data)
    texts = {d[0]: (d[1] or "") for d in data}
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        raw = texts[r.doc_id].encode()
        assert r.size == len(raw) + 8 and r.text_crc32 == zlib.crc32(raw) and r.law == "bytes"
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert set(sizes) == set(range(24))
    # The largest document is larger than a shard's even share of the rest.
    rest = sorted(sizes.values())[:-1]
    assert max(rest) < 1.03 * min(rest)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for t, s in homes.items() if not t.startswith("a hot"))


def test_fewest_shards_of_a_fixed_capacity():
    rng = random.Random(1)
    sizes = [rng.randint(1, 60) for _ in range(500)]
    where = sharding.best_fit_decreasing(sizes, 100)
    used = defaultdict(int)
    for size, b in zip(sizes, where):
        used[b] += size
    assert max(used.values()) <= 100 and len(used) <= -(-sum(sizes) // 100) + 1


def test_shards_never_exceed_their_capacity(spark, monkeypatch):
    rng = random.Random(8)
    texts = [corpus.prose(rng, rng.randint(1, 120)) for _ in range(1500)]
    texts += ["x" * 1800] * 25 + ["copy " * 20] * 200 + ["y" * 5000, None, "", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for per_region in (500, 20):
        monkeypatch.setattr(sharding, "SHARDS_PER_REGION", per_region)
        rows = sharding.fill_shards(docs, 2000).collect()
        assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
        shards = defaultdict(list)
        for r in rows:
            shards[r.shard].append(r)
        assert set(shards) == set(range(len(shards)))
        for held in shards.values():
            assert sum(r.size for r in held) <= 2000 or len(held) == 1
            assert sorted(r.slot for r in held) == list(range(len(held)))
        # The 25 long copies need a shard each and leave little room in it.
        assert len(shards) <= 1.06 * sum(r.size for r in rows) / 2000 + 3
    assert sharding.fill_shards(docs.limit(0), 2000).count() == 0


def test_empty_table(spark, tmp_path):
    assert balanced_shards(spark, corpus.written(spark, [], tmp_path)).count() == 0
