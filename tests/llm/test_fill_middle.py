import hashlib
import re

import numpy as np
import pytest

from tripmart.llm import fill_middle, queries
from tripmart.llm.wavelet import WaveletMatrix
from tests.llm import corpus

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SAYINGS = ["ends in space \n ", "  starts so", "é", "ß ß  x", "half <S", "> <P", "a <M> mark",
           "\n\n\n", "one", " "]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_tokens(doc_id, text):
    """The same result from a list of the text's tokens."""
    text = text or ""
    tokens = TOKEN.findall(text)
    n = len(tokens)
    h = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    one, two, chosen, order = (int(h[8 * i:8 * i + 8], 16) for i in range(4))
    low, high = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or chosen % 100 >= 50:
        return n, "plain", None, None, sha(text), sha(text)
    form = "spm" if order % 100 < 80 else "psm"
    output = (f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm"
              else f"<P>{prefix}<S>{suffix}<M>{middle}")
    return n, form, len(prefix), len(middle), sha(output), sha(text)


def test_against_lists_of_tokens(spark, tmp_path):
    data = corpus.rows(4, 150) + [
        (5000 + 100 * k + i, t, None, None, None) for i, t in enumerate(SAYINGS) for k in range(9)]
    got = queries.middles_to_fill(spark, corpus.written(spark, data, tmp_path)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {d[0]: by_tokens(*d[:2]) for d in data}
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_texts_longer_than_a_slice(spark, monkeypatch):
    monkeypatch.setattr(fill_middle, "SLICE_BYTES", 50)
    texts = [t.encode() for t in ["", "a b", "é " * 60, "", "x\ny  z", "w" * 70]]
    pa = fill_middle.pa
    draws = np.stack([np.arange(6) + 1, np.full(6, 2**32 - 1)])
    units, start, end = fill_middle._cut_batch(pa.array(texts, pa.binary()), draws, "word")
    assert units.tolist() == [len(TOKEN.findall(t.decode())) for t in texts]
    for text, draw, n, a, b in zip(texts, draws.T, units, start, end):
        tokens = TOKEN.findall(text.decode())
        assert [a, b] == sorted(len("".join(tokens[:d % (n + 1)])) for d in draw)


def test_cuts_between_lines(spark):
    text = "\n".join(f"line é {i}" for i in range(30)) + "\n"
    docs = corpus.table(spark, [(i, text, "en", "s", 1) for i in range(40)])
    got = fill_middle.move_middle(docs, unit="line", percent=100).select(
        "*", fill_middle.restore(fill_middle.F.col("output"), fill_middle.F.col("form")).alias("back"))
    ends = {0, *(m.end() for m in re.finditer("\n", text))}
    for r in got.collect():
        assert r.n == 30 and r.back == text and r.form != "plain"
        assert r.prefix_chars in ends and r.prefix_chars + r.middle_chars in ends


def test_odd_rows(spark):
    """No id, repeated rows, a column with the name of a result, and an empty table."""
    docs = spark.createDataFrame([(None, "a b c", 1), (7, "a b c", 2), (7, "a b c", 2), (8, None, 3)],
                                 "doc_id long, text string, form long")
    got = fill_middle.move_middle(docs, percent=100).collect()
    assert sorted((r.document.form, r.n) for r in got) == [(1, 3), (2, 3), (2, 3), (3, 0)]
    assert fill_middle.move_middle(docs.where("false")).count() == 0


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 1000])
def test_ranks(size):
    codes = np.random.default_rng(size).integers(0, 16, size).astype(np.uint8)
    matrix = WaveletMatrix(codes, 4)
    at = np.arange(size + 1)
    for code in range(16):
        assert matrix.rank(code, at).tolist() == [int((codes[:i] == code).sum()) for i in at]
