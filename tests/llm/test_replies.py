"""Reply linking on made-up mails."""

from growthlens.llm.replies import conversations, quote_levels

MAILS = [
    (1, "Shall we meet?\nI am free on Friday.\n\nAnn"),
    (2, "On Monday Ann wrote:\n> Shall  we meet?\n> I am free\nYes, at noon."),
    (3, "> > I am free on Friday.\n> Yes, at noon.\nFine."),
    (4, "Something else."),
    (5, ">Something ELSE.\nNo.\n> never written by anyone\nReally."),
    (6, ">> Yes, at noon.\nI read only part of this."),
    (7, None), (8, ""), (9, "> later words"), (10, "later words"), (4, "Something else."),
]


def test_levels():
    assert quote_levels("a\nOn Monday Ann wrote:\n> b\n>> c\n > > d\n\n>  \ne") == [(0, ["a"]), (1, ["b"]), (2, ["c", "d"]), (0, ["e"])]


def test_conversations(spark):
    df = spark.createDataFrame([(i, t, 0) for i, t in MAILS], "message_id long, text string, position int").repartition(4)
    got = {r.message_id: (r.conversation_id, r.position, r.parent_id, r.depth, r.text) for r in conversations(df).collect()}
    assert got == {
        1: (1, 0, None, 0, MAILS[0][1]), 2: (1, 1, 1, 1, "Yes, at noon."), 3: (1, 2, 2, 2, "Fine."),
        4: (4, 0, None, 0, "Something else."), 5: (4, 1, 4, 1, "No.\nReally."), 6: (1, 3, 2, 2, "I read only part of this."),
        7: (7, 0, None, 0, ""), 8: (8, 0, None, 0, ""), 9: (9, 0, None, 0, ""), 10: (10, 0, None, 0, "later words")}


def test_a_long_thread(spark):
    df = spark.createDataFrame([(0, "word 0")] + [(i, f"> word {i - 1}\nword {i}") for i in range(1, 40)], "message_id long, text string")
    assert {(r.conversation_id, r.position, r.depth, r.text) for r in conversations(df).collect()} == {(0, i, i, f"word {i}") for i in range(40)}


def test_shared_greetings_keep_conversations_apart(spark):
    """Made-up mails: many conversations start with the same words; each answer belongs to the last one before it."""
    df = spark.createDataFrame([(4 * i + j, t) for i in range(50) for j, t in enumerate(("Hello.", "> Hello.\nYes?", ">> Hello.\n> Yes?\nNo."))]
                               + [(None, "> Hello.")], "message_id long, text string").repartition(7)
    got = {(r.message_id, r.conversation_id, r.parent_id, r.position) for r in conversations(df).collect()}
    assert got == {(4 * i + j, 4 * i, 4 * i + j - 1 if j else None, j) for i in range(50) for j in range(3)}


def test_no_rows(spark):
    assert conversations(spark.createDataFrame([], "message_id long, text string")).count() == 0
