from tripmart.llm.quoted_threads import rebuild_conversations

SCHEMA = "message_id long, role string, text string, depth string"


def rebuilt(spark, rows):
    return {r.message_id: r for r in rebuild_conversations(
        spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()}


def test_nested_quotes(spark):
    # Mails made up for the test.
    got = rebuilt(spark, [
        (1, "ann", "Shall we meet?\nOn Monday?"),
        (2, "bob", "> Shall  we meet?\n> on monday?\nYes, at ten."),
        (5000, "ann", ">> Shall we meet?\n> > On Monday?\n > Yes, at ten.\n\nFine."),
        (5001, "eve", "> On Monday?\nI can't."),
        (5002, "bob", "New matter"), (5003, "eve", "> never written by anyone\nWhat?"),
        (5004, "eve", None), (5005, None, "> New matter"), (None, "eve", "> New matter\nlost"),
    ])
    assert {i: (r.conversation_id, r.parent_id, r.depth, r.position) for i, r in got.items()} == {
        1: (1, None, 0, 0), 2: (1, 1, 1, 1), 5000: (1, 2, 2, 2), 5001: (1, 1, 1, 3),
        5002: (5002, None, 0, 0), 5003: (5003, None, 0, 0), 5004: (5004, None, 0, 0),
        5005: (5002, 5002, 1, 1), None: (None, None, None, None)}
    assert got[5000].text == "Fine." and got[2].text == "Yes, at ten." and got[5004].text == ""


def test_a_common_line_is_matched_with_its_latest_writer(spark):
    rows = []
    for i in range(0, 9000, 300):
        rows += [(i, "a", "Hello!"), (i + 1, "b", f"> Hello!\nHi {i}"), (i + 2, "a", f"> > Hello!\n> Hi {i}\nBye")]
    got = rebuilt(spark, rows)
    assert all(got[i + k].conversation_id == i and got[i + k].depth == k
               for i in range(0, 9000, 300) for k in range(3))


def test_whole_passages_come_before_common_lines(spark):
    # Mails made up for the test.
    got = rebuilt(spark, [
        (1, "ann", "Hi\nCan you come on Monday?\nThanks"),
        (2, "eve", "Hi\nNew topic\nThanks"),
        (3, "bob", "> Hi\n> Can you come on Monday?\n> Thanks\nYes"),
        (4, "joe", "Thanks"), (5, "eve", "Hi\nOld topic\nThanks"),
        (6, "bob", "> Hi\nHi Ann\n> Can you come on Monday?\n> Thanks\nNo"),
        (7, "ann", "> Thanks\nWelcome"),
        # Two passages: three lines of message 1, and one of message 4.
        (8, "eve", "> Hi\n> Can you come on Monday?\n> Thanks\nI can\n> Thanks\nFor what?"),
    ])
    assert {i: r.parent_id for i, r in got.items()} == {
        1: None, 2: None, 3: 1, 4: None, 5: None, 6: 1, 7: 4, 8: 1}


def test_long_threads_and_empty_tables(spark):
    rows = [(i, "a", f"> line {i - 1}\nline {i}") for i in range(40)]
    assert [r.depth for _, r in sorted(rebuilt(spark, rows).items())] == list(range(40))
    assert rebuilt(spark, []) == {}
