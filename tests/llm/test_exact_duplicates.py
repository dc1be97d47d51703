import hashlib
import random
import re
from collections import defaultdict

from tripmart.llm import exact_duplicates, queries
from tests.llm import corpus


def test_against_plain_python(spark, tmp_path):
    data = corpus.rows() + [(2000 + i, "many copies\tof\n one", "en", "s0", 1) for i in range(50)] + [
        (None, "no id", "en", "s", 1), (None, "No id", "en", "s", 1), (1999, "No \x0b id", "en", "s", 1)]
    root = corpus.written(spark, data, tmp_path)
    groups = defaultdict(list)
    for i, text, *_ in data:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()].append(i)
    want = set()
    for sha, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want |= {(i, keep, len(ids), i == keep, sha) for i in ids}
    got = queries.exact_duplicates(spark, root).collect()
    assert len(got) == len(data) and {tuple(r) for r in got} == want


def test_spilling_tables_give_the_same_groups(tmp_path):
    rng = random.Random(2)
    records = [(f"text {rng.randint(0, 900)}".encode() * 5, rng.randint(0, 10**6), 1) for _ in range(4000)]
    want = {}
    for content, i, _ in records:
        least, n = want.get(content, (i, 0))
        want[content] = min(least, i), n + 1
    merged = list(exact_duplicates.merge(iter(records), tmp_path, table_bytes=600))
    assert {c: (i, n) for c, i, n in merged} == want and len(merged) == len(want)
    assert not list(tmp_path.iterdir())


def test_empty_table(spark, tmp_path):
    assert queries.exact_duplicates(spark, corpus.written(spark, [], tmp_path)).count() == 0
