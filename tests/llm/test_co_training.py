import random

import numpy as np
import pytest

from tripmart.llm import co_training
from tests.llm import corpus


def made(rng, kind, i):
    """Prose; poor pages full of marks; toxic ones with a made-up insult."""
    text = corpus.prose(rng, rng.randint(20, 80))
    if kind == "poor":
        text = text.replace(" ", " ### ")
    if kind == "toxic":
        text += f" you {rng.choice(['blorgh', 'snarfel'])}!"
    return (i, text, "en", f"s{i % 3}", len(text))


def test_unseen_documents(spark):
    rng = random.Random(8)
    kinds = [rng.choice(["good", "good", "good", "poor", "toxic"]) for _ in range(900)]
    data = [made(rng, kind, i) for i, kind in enumerate(kinds)]
    odd = [(None, None, None, None, None), (5000, "", "xx", None, None), (5000, "", "xx", None, None)]
    docs = corpus.table(spark, data + odd).withColumnRenamed("n_chars", "score")
    labels = spark.createDataFrame(
        [(i, int(k != "poor"), int(k == "toxic")) for i, k in enumerate(kinds) if i % 2]
        + [(1, None, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = co_training.classify(docs, co_training.good_labels(labels)).collect()
    assert len(got) == len(data) + len(odd)
    unseen = {r.document.doc_id: r for r in got if r.document.doc_id is not None
              and r.document.doc_id < 900 and r.document.doc_id % 2 == 0}
    right = sum(r.kept == (kinds[i] == "good") for i, r in unseen.items())
    assert right > 0.97 * len(unseen)
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_to_learn_from(spark):
    docs = corpus.table(spark, corpus.rows(1, 10))
    labels = spark.createDataFrame([(1, 1.0)], "doc_id long, good double")
    assert all(r.kept for r in co_training.classify(docs, labels).collect())
    assert co_training.classify(docs.where("false"), labels.where("false")).count() == 0


def test_all_unlabelled_documents_take_part(spark):
    """Parts of the documents add up to the whole, and every unlabelled one counts.

    A column is named like a label, and some ids are repeated.
    """
    x, w = np.random.default_rng(3).random((5000, 4)), np.array([1.0, -1, 0, 2, 0])
    y = (x[:, 0] > 0.5).astype(float)
    parts = sum(co_training.newton_sums(x[i:i + 700], y[i:i + 700], w) for i in range(0, 5000, 700))
    np.testing.assert_allclose(parts, co_training.newton_sums(x, y, w), rtol=1e-3, atol=0.1)
    assert parts[0] == 5000

    rng = random.Random(5)
    data = [made(rng, rng.choice(["good", "poor"]), i) for i in range(400)]
    docs = corpus.table(spark, data + data[:50]).withColumnsRenamed({"n_chars": "good"})
    labels = spark.createDataFrame([(i, float("###" not in t)) for i, t, *_ in data[:200]], "doc_id long, good double")
    seen = []
    train = co_training._added

    def added(views, model, measure):
        seen.append(views.count())
        return train(views, model, measure)

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(co_training, "_added", added)
        got = co_training.classify(docs, labels).collect()
    assert set(seen) == {200} and len(got) == 450
    assert all(r.kept == ("###" not in r.document.text) for r in got)
