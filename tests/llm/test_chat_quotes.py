import random

from ordermill.llm import chat_quotes
from ordermill.llm.chat_quotes import passages, split_quotes, starts, threads

MESSAGES = "conv_id long, turn long, role string, text string"


def test_levels():
    assert split_quotes("> > deep\n> one\n>>> three\nown\n  > x") == ("own", [(2, "deep"), (1, "one"), (3, "three"), (1, "x")])
    assert split_quotes(None) == ("", [])
    assert split_quotes("> one\u2028still one\x0bhere\rtoo\r\nown") == ("own", [(1, "one\u2028still one\x0bhere\rtoo\r")])


def test_paragraphs():
    assert passages(["A  b", "c", "", "d"]) == ["a b", "c", "a b c", "d"]


def test_replies_find_what_they_quote(spark):
    """Made-up chat: two threads in one conversation."""
    rows = [(1, 0, "user", "How do I sort?\nThanks"), (1, 1, "user", "Another topic"), (1, 2, "assistant", "> how do  I SORT?\nUse a sorter."),
            (1, 3, "assistant", "> Another topic\nNoted."), (1, 4, "user", "> > How do I sort?\n> Use a sorter.\nWhich one?"),
            (1, 5, "user", "> nobody said this\nOdd."), (1, 6, None, None), (2, 0, "user", "How do I sort?"), (2, 0, "user", "How do I sort?"), (None, None, "user", "> x")]
    got = threads(spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, thread string")).collect()
    assert len(got) == len(rows)
    by = {(r.conv_id, r.turn): r for r in got}
    assert {t: (by[1, t].thread, by[1, t].reply_to) for t in range(7)} == {
        0: (0, None), 1: (1, None), 2: (0, 0), 3: (1, 1), 4: (0, 2), 5: (5, None), 6: (6, None)}
    assert by[1, 4].content == "Which one?" and by[1, 4].quoted_lines == 2 and by[1, 4].deepest == 2
    assert all(">" not in (r.content or "") for r in got)


def test_long_chain(spark):
    rows = [(1, 0, "user", "line 0")] + [(1, i, "user", f"> line {i - 1}\nline {i}") for i in range(1, 40)]
    got = threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.thread for r in got} == {0}


def test_no_messages(spark):
    assert threads(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_missing_message_and_new_wrapping(spark):
    """Made-up chat: turn 1 is lost, and turn 3 quotes turn 0 with other line breaks."""
    rows = [(1, 0, "user", "Where do the\nlogs go by default?"), (1, 2, "user", "> > logs go by default?\n> Into a folder.\nWhich folder?"),
            (1, 3, "user", "> Where do\n> the logs go by\n> default?\nNowhere.")]
    got = {r.turn: r for r in threads(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert {t: (r.reply_to, r.thread) for t, r in got.items()} == {0: (None, 0), 2: (0, 0), 3: (0, 0)}


def test_branches_in_reply_order(spark):
    """Made-up chat: two people answer turn 0, and both answers go on."""
    rows = [(1, 0, "user", "a0"), (1, 1, "user", "> a0\nb1"), (1, 2, "user", "> a0\nc2"), (1, 3, "user", "> b1\nd3"), (1, 4, "user", "> c2\ne4"), (1, 5, "user", "other")]
    got = threads(spark.createDataFrame(rows, MESSAGES)).orderBy("conv_id", "thread", "branch", "turn").collect()
    assert [(r.turn, r.thread, r.branch) for r in got] == [(0, 0, 0), (1, 0, 0), (3, 0, 0), (2, 0, 2), (4, 0, 2), (5, 5, 5)]


def test_chains_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(chat_quotes, "BLOCK", 4)
    rng = random.Random(5)
    back = {(c, t): rng.randrange(max(0, t - 6), t) for c in range(3) for t in range(1, 80) if rng.random() < 0.95}

    def start(c, t):
        while (c, t) in back:
            t = back[c, t]
        return t

    got = starts(spark.createDataFrame([(c, t, b) for (c, t), b in back.items()], "conv_id long, turn long, back long")).collect()
    assert {(r.conv_id, r.turn): r.start for r in got} == {(c, t): start(c, t) for c, t in back} and len(got) == len(back)
