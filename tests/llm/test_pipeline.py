import random

import corpus_pipeline
from tripmart.llm import packing
from tripmart.llm.near_duplicates import keep_one_of_each
from tests.llm import corpus


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(4)
    texts = [corpus.prose(rng, 60) for _ in range(80)]
    near = " ".join(texts[0].split(" ")[:-1] + ["changed"])
    data = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    data += [(200, texts[5], "en", "s1", 1), (201, near, "en", "s1", 1), (202, None, None, None, None)]
    root = corpus.written(spark, data, tmp_path)
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        columns, docs = docs.columns, stage(spark, docs, root)
        assert docs.columns == columns, name
    kept = {r.doc_id for r in docs.collect()}
    assert kept == set(range(80)) | {202}
    packed = corpus_pipeline.run(spark, root).where("n_words > 0").collect()
    assert {r.doc_id for r in packed} <= kept
    assert abs(sum(r.n_words for r in packed) - 80 * 60) < 3 * 60


def test_sequences_follow_the_schedule_and_hold_the_cleaned_texts(spark, tmp_path, monkeypatch):
    """Repeated lines are gone from the pieces; an early source comes before a late one."""
    monkeypatch.setattr(packing, "STRETCH_WORDS", 5000)
    rng = random.Random(6)
    line = "a line that stands at the foot of every page"
    own = [corpus.prose(rng, 100) for _ in range(600)]
    data = [(i, f"{t}\n{line}", "en", f"s{i % 3}", 1) for i, t in enumerate(own)]
    root = corpus.written(spark, data, tmp_path)
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    got = sorted(corpus_pipeline.run(spark, root).collect(), key=lambda r: (r.sequence_id, r.place))
    for r in got:
        assert r.text == own[r.doc_id] + f"\n{line}" * (r.doc_id == 599)
    places = {s: [i for i, r in enumerate(got) if r.doc_id % 3 == s] for s in range(3)}
    middle = [sum(p) / len(p) / len(got) for p in places.values()]
    # By their schedules the first source wanes and the third comes in the second half.
    assert middle[0] < 0.47 < 0.6 < middle[2]


def test_repeated_rows_stay_once(spark):
    text = corpus.prose(random.Random(1), 30)
    data = [(1, text, "en", "s", 1)] * 3 + [(2, text + " x", "en", "s", 1), (3, "", "en", "s", 1)]
    assert sorted(r.doc_id for r in keep_one_of_each(corpus.table(spark, data)).collect()) == [1, 3]
