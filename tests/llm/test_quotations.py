"""Tests for reconstructing conversations from quoted replies. All messages are synthetic."""

import pytest

from roadbook.llm import quotations
from roadbook.llm.corpus import read_corpus
from roadbook.llm.quotations import build_conversations, link_replies
from tests.helpers import assert_same_rows, collect_dicts, group_rows, load_rows
from tests.llm.samples import prose, table


@pytest.fixture(params=["in tasks", "distributed"], autouse=True)
def both_ways_of_linking(request, monkeypatch):
    """Run each test twice: with the defaults, and with distributed linking forced for all multi-message threads."""
    if request.param == "distributed":
        monkeypatch.setattr(quotations, "_SMALL_THREAD_MESSAGES", 1)


def chat(*turns):
    return "".join(f"<|{role}|>\n{content}<|end|>\n" for role, content in turns)


def summarize_conversations(conversations_df):
    columns = ("conv_id", "first_turn", "branches_from", "part")
    return [
        (*map(row.get, columns), [message["turn"] for message in row["messages"]])
        for row in collect_dicts(conversations_df)
    ]


def test_separates_interleaved_conversations_and_strips_quotes(spark):
    thread = [
        (1, 0, "ann", "Which tyres suit wet roads? Mine slip."),
        (1, 1, "bob", "Is the track open on Sunday"),
        (1, 2, "cyd", "Bob wrote:\r\n> IS THE TRACK OPEN ON SUNDAY\r\n\r\nUntil noon."),
        (
            1,
            3,
            "dee",
            "Soft ones. <|end|>\n\nOn Monday, Ann wrote:\n\n> Which tyres suit\n> wet roads?",
        ),
        (
            1,
            4,
            "ann",
            "> Ann wrote:\n>> Which tyres suit wet roads? Mine slip.\n > Soft ones.\nThanks!",
        ),
        (
            1,
            5,
            "eli",
            "> Mine slip.\nCheck the pressure.\n> Something nobody said.\nAnd the tread.",
        ),
        (1, 6, "bob", "> A lost message.\n> > Until noon.\nGood."),
        (2, 9, "fay", "> Mine slip.\nAnother thread."),
    ]
    conversations_df = build_conversations(table(spark, "conversations", thread))
    expected = [
        (
            1,
            0,
            None,
            chat(
                ("ann", thread[0][3]),
                ("dee", "Soft ones. < |end|>"),
                ("ann", "Thanks!"),
            ),
        ),
        (
            1,
            1,
            None,
            chat(("bob", thread[1][3]), ("cyd", "Until noon."), ("bob", "Good.")),
        ),
        (1, 5, 0, chat(("eli", "Check the pressure.\nAnd the tread."))),
        (2, 9, None, chat(("fay", "Another thread."))),
    ]
    assert_same_rows(
        conversations_df.select("conv_id", "first_turn", "branches_from", "chat"),
        expected,
    )


def test_selects_parent_by_longest_quote_then_latest_author(spark):
    texts = {
        0: "Hello. A rather long remark.",
        1: "Hello. Brief.",
        3000: "> Hello. A rather long remark.\nYes.",
    }
    texts |= {5000: "> Hello.\nHello.", 5001: "> Not said yet.", 5002: "Not said yet."}
    linked_df = link_replies(
        table(
            spark,
            "conversations",
            [(1, turn, "user", text) for turn, text in texts.items()],
        )
    )
    expected = [(0, None), (1, None), (3000, 0), (5000, 1), (5001, None), (5002, None)]
    assert_same_rows(
        linked_df.selectExpr("post.turn", "parent.turn AS answered"), expected
    )


def test_splits_long_conversations_into_parts_and_sibling_replies_into_branches(spark):
    chain_rows = [
        (1, 100 * n, "user", f"> remark {n - 1}\nremark {n}") for n in range(37)
    ]
    fan_out_rows = [
        (2, n, "user", "> question\nanswer" if n else "question") for n in range(50)
    ]
    expected_parts = [
        (1, 0, None, part, list(range(0, 3700, 100))[part * 16 :][:16])
        for part in range(3)
    ]
    expected_branches = [
        (2, 0, None, 0, [0, 1]),
        *((2, n, 0, 0, [n]) for n in range(2, 50)),
    ]
    conversations_df = build_conversations(
        table(spark, "conversations", chain_rows + fan_out_rows), max_messages=16
    )
    assert_same_rows(
        summarize_conversations(conversations_df), expected_parts + expected_branches
    )


def test_handles_nulls_duplicates_and_long_messages(spark):
    long_text = prose(1, 200_000)
    rows = [
        (None, None, None, long_text),
        (None, 0, "user", f">{long_text}"),
        (None, 0, "user", f">{long_text}"),
    ]
    rows += [
        (1, 0, "user", None),
        (1, 0, "user", "same turn"),
        (1, 1, None, ">" * 100_000),
    ]
    conversations = collect_dicts(
        build_conversations(table(spark, "conversations", rows))
    )
    actual = [
        [tuple(message.values()) for message in row["messages"]]
        for row in conversations
    ]
    expected = [[(None, "unknown", long_text), (0, "user", "")]]
    expected += [[(0, "user", "")], [(0, "user", "same turn")], [(1, "unknown", "")]]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_follow_on_links_turns_without_quotes_to_previous_turn(spark, sample_dir):
    threads = group_rows(load_rows(sample_dir, "conversations"), "conv_id", "turn")
    expected = [
        (conv_id, chat(*((turn["role"], turn["text"]) for turn in turns)))
        for conv_id, turns in threads.items()
    ]
    conversations_df = build_conversations(
        read_corpus(spark, sample_dir, "conversations"), follow_on=True
    )
    assert_same_rows(conversations_df.select("conv_id", "chat"), expected)


def test_handles_empty_input(spark):
    assert build_conversations(table(spark, "conversations", [])).isEmpty()
