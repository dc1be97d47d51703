import random

import numpy as np

from tripmart.llm import near_duplicates, queries
from tripmart.llm.components import connected_components
from tests.llm import corpus


def shingles(text, size):
    words = [corpus.ascii_lower(w) for w in corpus.words(text)]
    size = min(size, len(words))
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if words else None


def components(data, size):
    sets = [shingles(t, size) for _, t, *_ in data]
    root = list(range(len(data)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and root[i] != root[j] and 100 * len(a & b) >= 80 * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    ids = [d[0] for d in data]
    least = {r: min(i for i, x in zip(ids, root) if x == r) for r in set(root)}
    return {i: (len(s or ()), least[r]) for i, s, r in zip(ids, sets, root)}


def edited(rng, text, share):
    return " ".join(rng.choice(corpus.VOCABULARY) + "x" if rng.random() < share else w
                    for w in text.split(" "))


def test_against_all_pairs(spark, tmp_path):
    """Chains of edits, groups around the similarity limit, copies and odd rows."""
    rng = random.Random(3)
    data = corpus.rows(2, 40)
    for group in range(12):
        text = corpus.prose(rng, rng.randint(30, 150))
        for k in range(12):
            text = edited(rng, text, 0.04) if group % 2 else text
            data.append((2000 + 20 * group + k, text if group % 2 else edited(rng, text, 0.05),
                         "en", "s", 1))
    root = corpus.written(spark, data, tmp_path)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           queries.near_duplicates(spark, root).collect()}
    assert got == components(data, 2)


def test_links_within_a_region_are_exact():
    rng = np.random.default_rng(5)
    base = rng.choice(10_000, 60, replace=False)
    sets = [np.unique(np.where(rng.random(60) < rng.uniform(0, .2), rng.integers(10_000, 10**6, 60),
                               base)).astype(np.uint64) for _ in range(150)]
    got = near_duplicates.link_sets(sets, 80)
    want = components([(i, " ".join(map(str, s)), 0) for i, s in enumerate(sets)], 1)
    assert {i: int(g) for i, g in enumerate(got)} == {i: c for i, (_, c) in want.items()}


def test_large_regions_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)
    rng = random.Random(9)
    text = corpus.prose(rng, 100)
    data = [(i, edited(rng, text, 0.03), "en", "s", 1) for i in range(40)] + [(None, text, "en", "s", 1)]
    groups = near_duplicates.near_duplicate_groups(
        corpus.table(spark, data).withColumnRenamed("lang", "set_id"), shingle_words=2).collect()
    want = components([(i if i is not None else 99, *x) for i, *x in data], 2)
    assert {r.doc_id if r.doc_id is not None else 99: r.component_id for r in groups} == {
        i: c for i, (_, c) in want.items()}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(70)] + [(100, 101), (5, 5)], "a int, b int")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(71)}, 100: 100, 101: 100}


def test_empty_table(spark, tmp_path):
    assert queries.near_duplicates(spark, corpus.written(spark, [], tmp_path)).count() == 0


def test_partners_are_found_in_a_crowd(spark, monkeypatch):
    """Every set is somewhat like all others, and nearly equal to one.

    With one neighbour on either side, strangers keep partners apart here as three do
    among hundreds of thousands of sets.
    """
    rng = np.random.default_rng(7)
    pool = rng.integers(0, 2**63, 200, dtype=np.uint64)
    first = rng.random((2500, 200)) < 0.62
    again = np.where(rng.random(first.shape) < 0.28, rng.random(first.shape) < 0.62, first)
    near = 100 * (first & again).sum(axis=1) >= 80 * (first | again).sum(axis=1)
    rows = [(f"{side}{i:015d}".encode(), near_duplicates.signature(pool[s]).tobytes())
            for side, sets in (("a", first), ("b", again)) for i, s in enumerate(sets)]
    sketches = spark.createDataFrame(rows, "set_id binary, signature binary").repartition(4)
    found = {(bytes(r.a), bytes(r.b)) for r in near_duplicates.candidate_links(sketches, reach=1).collect()}
    pairs = [(f"b{i:015d}".encode(), f"a{i:015d}".encode()) for i in np.flatnonzero(near)]
    assert len(pairs) > 1000
    assert sum(p in found for p in pairs) >= 0.99 * len(pairs)
    monkeypatch.setattr(near_duplicates, "_links_in_crowds", lambda sets: sets.selectExpr(
        "set_id a", "set_id b").limit(0))
    before = {(bytes(r.a), bytes(r.b)) for r in near_duplicates.candidate_links(sketches, reach=1).collect()}
    assert sum(p in before for p in pairs) < 0.98 * len(pairs)
