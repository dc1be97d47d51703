import random
import time
from collections import defaultdict

from pyspark.sql import functions as F

from tripmart.llm import packing
from tripmart.llm.queries import packed_sequences
from tripmart.llm.text import word_count
from tests.llm import corpus


def test_every_word_is_packed_once_without_conflicts(spark, tmp_path):
    data = corpus.rows(5, 400) + [(3000 + i, "one text of many copies " * 30, "en", "s9", 1) for i in range(60)]
    root = corpus.written(spark, data, tmp_path)
    texts = {d[0]: d for d in data}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed_sequences(spark, root).collect():
        pieces[r.doc_id].append((r.doc_start, r.n_words))
        if r.sequence_id is not None:
            sequences[r.sequence_id].append(r)
    assert pieces.keys() == texts.keys()
    for i, (_, text, *_) in texts.items():
        at = 0
        for start, n in sorted(pieces[i]):
            assert start == at
            at += n
        assert at == len(corpus.words(text))
    for rows in sequences.values():
        assert sum(r.n_words for r in rows) <= packing.CAPACITY
        assert sorted(r.place for r in rows) == list(range(len(rows)))
        contents = [" ".join(corpus.words(texts[r.doc_id][1])) for r in rows]
        assert len(set(contents)) == len(contents)


def test_tight_when_nothing_conflicts():
    sizes = [60, 40, 50, 50, 70, 30, 100, 20, 80]
    where = packing.best_fit(sizes, list("abcdefghi"), list(range(9)), 100)
    assert len(set(where)) == 5


def test_search_goes_on_past_conflicting_sequences():
    # The fourth would fit best beside the first, which is a copy of it.
    where = packing.best_fit([90, 80, 70, 10], list("abcd"), ["x", "y", "z", "x"], 100)
    assert where == [0, 1, 2, 1]


def test_empty_table(spark, tmp_path):
    assert packed_sequences(spark, corpus.written(spark, [], tmp_path)).count() == 0


def test_many_equal_short_texts_pack_in_seconds():
    began = time.monotonic()
    where = packing.best_fit([5] * 40_000 + [3] * 1000, ["a"] * 41_000, [1] * 40_000 + list(range(2, 1002)), 2048)
    assert len(set(where[:40_000])) == 40_000
    assert time.monotonic() - began < 20


def test_sequences_and_their_texts_follow_the_order_given(spark, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH_WORDS", 3000)
    rng = random.Random(2)
    texts = {i: " " * (i % 3) + corpus.prose(rng, rng.randint(1, 250)) + "\n" * (i % 2) for i in range(300)}
    docs = spark.createDataFrame([(i // 50, i % 50, i, t, f"s{i % 5}") for i, t in texts.items()],
                                 "part long, place long, doc_id long, text string, source string").repartition(7)
    got = packing.pack_documents(docs, word_count(F.col("text")), "source", F.col("doc_id"), 100,
                                 (F.col("part"), F.col("place")), F.col("text")).collect()
    pieces = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.doc_id, r.doc_start)):
        assert len(corpus.words(r.text)) == r.n_words
        pieces[r.doc_id].append(r.text)
    assert {i: "".join(p) for i, p in pieces.items()} == texts
    order = sorted(got, key=lambda r: (r.sequence_id, r.place))
    words = 0
    for r in order:
        # A document is never further off than a stretch of words.
        assert abs(words - sum(len(corpus.words(texts[i])) for i in range(r.doc_id))) <= 3500
        words += r.n_words
