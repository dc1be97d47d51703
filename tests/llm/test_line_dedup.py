import hashlib
from collections import defaultdict

from tripmart.llm import line_dedup, queries
from tests.llm import corpus

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return corpus.ascii_lower(line.strip(SPACE))


def expected(data):
    holders = defaultdict(set)
    for i, text, *_ in data:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text, *_ in data:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3
                or i == max(holders[key(x)])]
        out[i] = (len(lines), len(lines) - len(kept),
                  hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_against_plain_python(spark, tmp_path):
    data = corpus.rows() + [
        (1001, "É" * 10 + "abcdefghijk\nx", "fr", "s", 1), (1002, "É" * 10 + "ABCDEFGHIJK", "fr", "s", 1),
        (1003, "é" * 10 + "abcdefghijk", "fr", "s", 1), (1004, "x\n\t" + "É" * 10 + "abcdefghijK\r\nx", "fr", "s", 1)]
    root = corpus.written(spark, data, tmp_path)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256)
           for r in queries.repeated_line_removal(spark, root).collect()}
    assert got == expected(data)
    assert sum(x[1] for x in got.values()) > 10


def test_repeated_rows_and_missing_ids(spark):
    line = "a line that is long enough to count"
    data = [(1, line, "en", "s", 1), (1, line, "en", "s", 1), (2, line + "\nmore", "en", "s", 1),
            (None, "first\n" + line, "en", "s", 1)]
    docs = corpus.table(spark, data).withColumnRenamed("lang", "keep")
    got = sorted((r.document.doc_id or 0, r.kept_text)
                 for r in line_dedup.drop_repeated_lines(docs).collect())
    assert got == [(0, "first"), (1, ""), (1, ""), (2, line + "\nmore")]


def test_empty_table(spark, tmp_path):
    assert queries.repeated_line_removal(spark, corpus.written(spark, [], tmp_path)).count() == 0
