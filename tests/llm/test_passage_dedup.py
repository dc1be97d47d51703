import hashlib
import random

import numpy as np
import pytest

from tripmart.llm import passage_dedup, queries
from tripmart.llm.word_runs import run_hashes, sliding_least
from tests.llm import corpus


def by_windows(data, window):
    """Kept words of each document from a dictionary of all windows."""
    first, kept = {}, {}
    for i, text, *_ in data:
        words = corpus.words(text)
        for k in range(len(words) - window + 1):
            run = tuple(words[k:k + window])
            first[run] = min(i, first.get(run, i))
    for i, text, *_ in data:
        words = corpus.words(text)
        gone = {p for k in range(len(words) - window + 1) if first[tuple(words[k:k + window])] < i
                for p in range(k, k + window)}
        kept[i] = len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone)
    return kept


def shared_passages():
    """Passages of 45 to 400 words in several documents, at ends, side by side and overlapping."""
    rng = random.Random(8)
    data = corpus.rows(6, 60)
    passages = [corpus.prose(rng, n) for n in (45, 49, 50, 51, 60, 75, 99, 100, 101, 400)]
    for i in range(90):
        parts = []
        for _ in range(rng.randint(1, 3)):
            passage = rng.choice(passages).split()
            cut = rng.choice([0, 0, 5])
            parts += [corpus.prose(rng, rng.choice([0, 1, 30]))] * rng.randint(0, 1)
            parts.append(rng.choice([" ", "\n"]).join(passage[cut:]))
        data.append((rng.randint(200, 10**9) * 100 + i, "  ".join(parts), "en", "s", 1))
    return data + [(9 * 10**11, "a " * 300, "en", "s", 1), (9 * 10**11 + 1, "a " * 120, "en", "s", 1)]


def test_against_all_windows(spark, tmp_path):
    data = shared_passages()
    got = queries.repeated_passage_removal(spark, corpus.written(spark, data, tmp_path)).collect()
    want = by_windows(data, 50)
    assert {r[0]: tuple(r[1:]) for r in got} == {
        i: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, (n, gone, text) in want.items()}
    assert sum(gone > 0 for _, gone, _ in want.values()) > 50


@pytest.mark.parametrize("window", [40, 100, 170])
def test_other_lengths(spark, window):
    data = shared_passages()
    got = passage_dedup.drop_repeated_passages(corpus.table(spark, data), window).collect()
    assert {r.document.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == by_windows(data, window)


def test_odd_rows(spark):
    """No id, one id for several texts, a column named as a result, and an empty table."""
    text, other = " ".join(map(str, range(80))), " ".join(map(str, range(20, 110)))
    docs = spark.createDataFrame(
        [(None, text, 1), (5, text, 2), (5, text, 3), (5, other, 4), (6, other + " end", 5), (7, None, 6)],
        "doc_id long, text string, keep long")
    got = passage_dedup.drop_repeated_passages(docs).collect()
    assert sorted((r.document["keep"], r.n_removed) for r in got) == [
        (1, 0), (2, 0), (3, 0), (4, 0), (5, 90), (6, 0)]
    assert passage_dedup.drop_repeated_passages(docs.where("false")).count() == 0


def test_levels_double():
    assert passage_dedup.levels(50) == [25, 50]
    assert passage_dedup.levels(200) == [25, 50, 100, 200]
    assert passage_dedup.levels(170) == [22, 43, 85, 170]


def test_runs_and_least_values():
    values = np.random.default_rng(1).integers(0, 5, 60).astype(np.uint64)
    for length in range(1, 20):
        runs = run_hashes(values, length)
        texts = [tuple(values[i:i + length]) for i in range(61 - length)]
        assert len(runs) == len(texts) and len(set(zip(runs, texts))) == len(set(texts)) == len(set(runs))
        assert sliding_least(values, length).tolist() == [min(t) for t in texts]
