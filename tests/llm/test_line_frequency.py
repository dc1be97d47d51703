from collections import Counter

from tripmart.llm import line_frequency, queries
from tests.llm import corpus


def statistics(text):
    words = corpus.words(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    under = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if corpus.words(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(under))


def test_statistics(spark, tmp_path):
    data = corpus.rows() + [
        (1001, "a b c d e a b c d e a b c d e x", "en", "s1", 1), (1002, "<a>|b& " * 3, "en", "s1", 1),
        (1003, "q w e r t y q w e r t z", "en", "s1", 1), (1004, "a a a a a a", "en", "s1", 1)]
    root = corpus.written(spark, data, tmp_path)
    got = {r.doc_id: r for r in queries.quality_rules(spark, root).collect()}
    assert len(got) == len(data)
    for i, text, *_ in data:
        r = got[i]
        want = statistics(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, i
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_boilerplate_pages_are_rejected_and_copies_are_not(spark):
    menu = "home about contact imprint terms privacy help login cart search news jobs"
    rng = corpus.random.Random(4)
    pages = [(i, f"{menu}\n{menu.title()} more\n{rng.random()} own", "en", "host", 0) for i in range(30)]
    good = [(100 + i, f"{menu}\n{corpus.prose(rng, 80)}", "en", "host", 0) for i in range(10)]
    article = corpus.prose(rng, 60)
    copies = [(200 + i, article, "en", None, 0) for i in range(40)]
    docs = corpus.table(spark, pages + good + copies).withColumnRenamed("n_chars", "kept")
    kept = {r.doc_id: r.kept for r in line_frequency.judge_documents(
        docs, "source", ["doc_id"]).collect()}
    assert not any(kept[i] for i, *_ in pages)
    assert all(kept[i] for i, *_ in good + copies)


def test_every_line_that_pages_share_is_counted(spark):
    shared = [f"shared line number {k} of all pages" for k in range(5)]
    pages = [(i, "\n".join([*shared, f"page {i} has its own line"]), "en", "site", 0)
             for i in range(200)]
    # 20 documents with a line of their own beside the notice, and one without.
    notices = [(1000 + i, f"the notice\nonly here {i}", "en", "edge", 0) for i in range(20)]
    notices.append((1020, "The  notice", "en", "edge", 0))
    # Copies count once, so this line stands in 20 documents.
    below = [(2000 + i, f"a remark\nonly there {min(i, 19)}", "en", "below", 0) for i in range(40)]
    docs = corpus.table(spark, pages + notices + below)
    lost = {r.doc_id: r.boilerplate_words for r in line_frequency.judge_documents(
        docs, "source", ["doc_id"]).collect()}
    assert {lost[i] for i, *_ in pages} == {5 * 7}
    assert {lost[i] for i, *_ in notices} == {2}
    assert {lost[i] for i, *_ in below} == {0}


def test_what_is_left_without_boilerplate_is_judged(spark):
    menu = "home about contact imprint terms privacy help login cart search"
    rng = corpus.random.Random(6)
    rests = {
        1: "only eight words are left of this page",
        # 12 words are repeated: 18 % of the page, 22 % of what is left.
        2: "a b c d e f a b c d e f " + corpus.prose(rng, 43),
        3: "a page with twelve words of its own is long enough to stay",
    }
    pages = [(i, f"{menu}\n{rest}", "en", "host", 0) for i, rest in rests.items()]
    pages += [(100 + i, f"{menu}\nown line {i}", "en", "host", 0) for i in range(30)]
    # Elsewhere the same texts hold no boilerplate.
    pages += [(10 + i, text, "en", "other", 0) for i, text, *_ in pages[:len(rests)]]
    got = {r.doc_id: r for r in line_frequency.judge_documents(
        corpus.table(spark, pages), "source", ["doc_id"]).collect()}
    assert {i: got[i].kept_text for i in rests} == rests
    assert [got[i].kept for i in (1, 2, 3)] == [False, False, True]
    assert not any(got[i].base_failed for i in rests)
    assert all(got[10 + i].kept and got[10 + i].kept_text == f"{menu}\n{rests[i]}" for i in rests)


def test_texts_without_the_lines_that_pages_share(spark):
    rng = corpus.random.Random(9)
    menu = ["Home  About\tContact", "All rights reserved", "see also"]
    data = corpus.rows() + [(2000 + i, "\n".join(rng.sample(
        [*menu, f"own line {i}", "", " \t", f"end {i % 7}"], 6)), "en", [None, "a", "b"][i % 3], i)
        for i in range(90)]
    data += [(3000, menu[1].upper(), "en", "a", 0), (3000, menu[1].upper(), "en", "a", 0),
             (3001, menu[1], "en", "s1", 0)]

    def key(line):
        return " ".join(corpus.words(corpus.ascii_lower(line)))

    pages = {}
    for _, text, _, host, _ in data:
        content = tuple(key(x) for x in (text or "").split("\n") if key(x))
        pages.setdefault(host, set()).add(content)
    often = {h: Counter(x for page in p for x in set(page)) for h, p in pages.items()}
    want = []
    for i, text, _, host, _ in data:
        lines = None if text is None else text.split("\n")
        kept = lines and [x for x in lines if often[host][key(x)] <= 12]
        want.append((i, len(lines or []) - len(kept or []), None if lines is None else "\n".join(kept)))
    docs = corpus.table(spark, data).withColumnRenamed("n_chars", "n_dropped")
    got = line_frequency.drop_frequent_lines(docs, "source", max_documents=12).select(
        "document.doc_id", "n_dropped", "kept_text").collect()
    assert sum(n for _, n, _ in want) > 100
    assert Counter(map(tuple, got)) == Counter(want)


def test_empty_table(spark, tmp_path):
    assert line_frequency.drop_frequent_lines(corpus.table(spark, []), "source").count() == 0
    assert queries.quality_rules(spark, corpus.written(spark, [], tmp_path)).count() == 0
