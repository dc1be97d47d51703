import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tripmart.llm import posting_lists, queries, ranked_search
from tests.llm import corpus

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [corpus.ascii_lower(t) for t in TERM.findall(text or "")]


def by_all_scores(data, items, best=20):
    """Every document's score for every item."""
    docs = {i: Counter(terms(t)) for i, t, *_ in data}
    total, words = sum(map(bool, docs.values())), sum(c.total() for c in docs.values())
    holders = Counter(t for c in docs.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, counts in docs.items():
            m = 75 + 25 * counts.total() * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if counts[t])
            scores.append((-score, i))
        found += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(x for x in scores if x[0])[:best])]
    return sorted(found)


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(posting_lists, "SHARD_ENTRIES", 20_000)
    monkeypatch.setattr(posting_lists, "BLOCK", 8)
    monkeypatch.setattr(ranked_search, "LOT", 50)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 100)


def test_against_all_scores(spark, tmp_path, small_parts):
    rng = random.Random(2)
    data = corpus.rows(3, 300) + [(7000 + i, f"{corpus.prose(rng, 9)} common-TERM 42", "en", "s", 1)
                                  for i in range(200)]
    items = [(k, " ".join(rng.choice(corpus.words(rng.choice(data)[1]) or ["none"]) for _ in range(12)))
             for k in range(25)] + [(90, "common term Term é"), (91, None), (92, "unheardof"), (93, "")]
    root = corpus.written(spark, data, tmp_path)
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    got = sorted(map(tuple, queries.benchmark_matches(spark, root).collect()))
    assert got == by_all_scores(data, items)


def test_poor_candidates_are_rejected_packed(monkeypatch):
    """A common term's blocks stay packed once better documents are known."""
    rng = np.random.default_rng(4)
    monkeypatch.setattr(ranked_search, "LOT", 100)
    lengths = np.full(4000, 50)
    own = ranked_search.Lists(lengths, 4000, 200_000)

    def held(docs, counts):
        parts = np.array_split(np.arange(len(docs)), -(-len(docs) // 128))
        steps = np.diff(docs, prepend=-1)
        data = [posting_lists.packed(np.column_stack([steps[p] - 1, counts[p] - 1]).ravel())[0].tobytes()
                for p in parts]
        return ranked_search.PostingList(own, np.array([docs[p[-1]] for p in parts]), np.array(
            [counts[p].max() for p in parts]), np.array([50] * len(parts)), data)

    rare = held(np.arange(0, 4000, 40), np.r_[np.full(10, 9), np.ones(90, int)])
    common = held(np.arange(4000), rng.integers(1, 3, 4000))
    docs, scores = ranked_search.best_of_shard([(rare, 3000), (common, 5)], np.arange(4000), 5)
    assert len(common.known) < len(common.blocks) / 2
    full = np.zeros(4000, np.int64)
    rare.add_all(full, 0, 3000)
    common.add_all(full, 0, 5)
    assert docs.tolist() == np.lexsort([np.arange(4000), -full])[:5].tolist()
    assert scores.tolist() == full[docs].tolist()


def test_numbers_survive_packing():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**21, 2**28, 2**31, 5])
    data, ends = posting_lists.packed(values)
    assert posting_lists.unpacked(data.tobytes()).tolist() == values.tolist() and ends[-1] == len(data)


def test_odd_rows(spark):
    """No id, repeated rows, a column named as a result, texts without terms, empty tables."""
    docs = spark.createDataFrame([(None, "one two", 1), (5, "one two", 2), (5, "one two", 2), (6, "-!", 3),
                                  (7, None, 4), (8, "three", 5), (9, "four", 5)],
                                 "doc_id long, text string, score long")
    items = spark.createDataFrame([(None, "two"), (1, "three - one")], "item_id long, text string")
    got = sorted((r.item_id or 0, r.rank, r.doc_id) for r in ranked_search.search(docs, items).collect())
    assert got == [(0, 1, 5), (0, 2, 5), (1, 1, 8), (1, 2, 5), (1, 3, 5)]
    assert ranked_search.search(docs.where("false"), items).count() == 0
    assert ranked_search.search(docs, items.where("false")).count() == 0
    assert ranked_search.search(docs.where("doc_id = 6"), items).count() == 0
