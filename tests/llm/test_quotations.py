"""Conversations rebuilt from quotes.  The messages are made up for the test."""

from __future__ import annotations

from pvlens.llm.quotations import conversations_from_quotes, first_messages

MESSAGES = [
    (10, 1, "Where is the log of Monday?\nI need it today."),
    (11, 2, "It is in the archive.\n> Where is the log of Monday?\n> I need it today."),
    (12, 3, "> It is in the archive.\n>> Where is the log of Monday?\n>> I need it today.\n\nThanks!"),
    (13, 4, "> > I NEED it,   today\nThe one it answers is lost, its quote is not."),
    (14, 5, "Thanks!"),
    (15, 6, ">Thanks!\r\nYou are welcome."),
    (16, 7, "> never written by anyone\nHello?"),
    (17, 8, None),
    (18, 9, ""),
    (None, 10, "> Hello?\nno id"),
    (19, None, "> Hello?\nno time"),
    (20, 11, "> Hello?\n" + "long " * 20_000),
    (20, 11, "> Hello?\nthe same id again"),
    (21, 12, ">" * 100_000 + " Thanks!\n" + "> " * 50_000),
]


def test_messages_find_what_they_answer(spark):
    frame = spark.createDataFrame([(*m, "x", 5) for m in MESSAGES], "message_id long, sent int, text string, root string, depth int")
    got = conversations_from_quotes(frame).collect()
    assert len(got) == len(MESSAGES)
    places = {r.message_id: (r.conversation_id, r.depth, r.reply_to) for r in got}
    assert places == {
        10: (10, 0, None), 11: (10, 1, 10), 12: (10, 2, 11), 13: (10, 1, 10), 14: (14, 0, None), 15: (10, 3, 12),
        16: (16, 0, None), 17: (17, 0, None), 18: (18, 0, None), None: (None, 0, None), 19: (19, 0, None), 20: (16, 1, 16), 21: (10, 3, 12),
    }
    assert not [r for r in got if ">" in r.text]
    assert {r.message_id: r.text for r in got}[12] == "Thanks!"


def test_the_context_tells_messages_with_the_same_text_apart(spark):
    """Two made-up conversations whose fifth turn is the same; each message quotes three turns."""
    talks = [[f"{name} says {i}" for i in range(7)] for name in ("ann", "bob")]
    for talk in talks:
        talk[4] = "The same long answer, word for word, in both of the conversations."
    rows = []
    for c, talk in enumerate(talks):
        for i, own in enumerate(talk):
            quotes = [">" * k + " " + talk[i - k] for k in range(1, min(i, 3) + 1)]
            rows.append((c * 10 + i, c * 10 + i, "\n".join([own, *quotes])))
    got = conversations_from_quotes(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.depth) for r in got} == {i: (i // 10 * 10, i % 10) for i, _, _ in rows}


def test_long_chains_and_circles(spark):
    links = [(0, None), *((i, i - 1) for i in range(1, 70)), (100, 101), (101, 100), (102, 101)]
    got = {r.message_id: (r.root, r.depth) for r in first_messages(spark.createDataFrame(links, "message_id long, reply_to long")).collect()}
    assert all(got[i] == (0, i) for i in range(70))
    assert got[100] == (100, 0) and got[101] == (101, 0) and got[102] == (102, 0)


def test_no_messages(spark):
    assert conversations_from_quotes(spark.createDataFrame([], "message_id long, sent int, text string")).count() == 0
