import math

import pytest

from tripmart.llm import mixing, queries
from tests.llm import corpus


def targets(sizes: dict, weights: dict, repeats: int = 3) -> dict:
    """Share all words by weight, again and again, until no source is above its limit."""
    left, open_, out = float(sum(sizes.values())), set(sizes), {}
    while open_:
        share = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if weights[s] * share > repeats * sizes[s]}
        if not over:
            return out | {s: weights[s] * share for s in open_}
        for s in over:
            out[s] = float(repeats * sizes[s])
            left -= out[s]
        open_ -= over
    return out


def test_mix_meets_its_targets(spark, tmp_path):
    data = corpus.rows()
    root = corpus.written(spark, data, tmp_path)
    got = {r.doc_id: r for r in queries.source_mix(spark, root).collect()}
    sizes: dict = {}
    for i, text, _, source, _ in data:
        sizes[source] = sizes.get(source, 0) + len(corpus.words(text))
    ranked = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = targets(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(ranked)})
    taken: dict = {}
    assert len(got) == len(data)
    for i, text, _, source, _ in data:
        row = got[i]
        assert row.size == len(corpus.words(text)) and row.source_size == sizes[source]
        assert math.isclose(row.target, want[source], abs_tol=1e-6)
        assert 0 <= row.taken <= 3 * row.size
        assert len(row.moments) == math.ceil(row.taken / max(row.size, 1))
        assert list(row.moments) == sorted(row.moments) and all(0 <= m <= 1 for m in row.moments)
        taken[source] = taken.get(source, 0) + row.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    again = {r.doc_id: r.taken for r in queries.source_mix(spark, root).collect()}
    assert again == {i: r.taken for i, r in got.items()}


def test_documents_follow_their_schedule(spark):
    """Of a source whose weight rises from nothing, a quarter comes in the first half."""
    data = [(i, "w " * 10, "en", "late" if i % 2 else "even", 20) for i in range(400)]
    docs = corpus.table(spark, data).selectExpr("*", "10 AS size", "'x' AS target")
    plans = docs.select("source").distinct().withColumn(
        "knots", mixing.F.when(mixing.F.col("source") == "late", mixing.schedule([(0, 0), (1, 2)]))
        .otherwise(mixing.schedule([(0, 1), (1, 1)])))
    mixed = mixing.mix_sources(docs, mixing.F.col("size"), "source", plans, ["doc_id"])
    first = mixed.where("document.source = 'late' AND moments[0] < 0.5").count()
    assert first == pytest.approx(50, abs=1)
    ordered = mixing.training_order(mixed)
    assert ordered.columns == docs.columns and ordered.count() == 400
    # 100 documents in: 200 t + 200 t^2 = 100, and 200 t^2 of them are late ones.
    assert sum(r.source == "late" for r in ordered.take(100)) == pytest.approx(27, abs=1)


def test_empty_table(spark, tmp_path):
    assert queries.source_mix(spark, corpus.written(spark, [], tmp_path)).count() == 0
