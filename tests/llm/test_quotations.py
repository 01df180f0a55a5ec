"""Tests for quote parsing, reply linking and conversation formatting. All messages are synthetic."""

import random

from sendscope.llm.quotations import (
    format_conversations,
    link_replies,
    split_quote_levels,
)
from tests.llm.corpus import LONG_TEXT_WORDS, random_text, with_extra_columns
from tests.support import assert_same_rows, collect_rows

SCHEMA = "message_id long, sent_at int, role string, text string"
LINK_COLUMNS = ("message_id", "parent_id", "quote_depth", "conversation_id", "turn")


def link_ordered_texts(spark, *texts):
    rows = [(n, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)]
    return link_replies(spark.createDataFrame(rows, SCHEMA))


def test_splits_quote_levels_and_strips_attribution_lines():
    quoted = "> Lee wrote:\n>> one\n> > two\n >three"
    text = f"Hi.\r\n\r\nOn Monday, Kim wrote:\n\n{quoted}\n\n  a > b\nI wrote:"
    assert split_quote_levels(text) == {
        0: "Hi.\n\n  a > b\nI wrote:",
        1: "three",
        2: "one\ntwo",
    }
    assert split_quote_levels("See this:\n> quoted") == {0: "See this:", 1: "quoted"}
    assert split_quote_levels(None) == split_quote_levels(" \n>") == {}


def test_fenced_code_is_not_a_quotation():
    code = "```python\n>>> 1 + 1\n2\n```"
    quoted = code.replace("\n", "\n> ")
    assert split_quote_levels(f"Try:\n{code}\n> {quoted}") == {
        0: f"Try:\n{code}",
        1: code,
    }
    assert split_quote_levels("```\n> never closed") == {0: "```", 1: "never closed"}


def test_quote_of_duplicate_text_links_to_named_author_or_latest_message(
    spark, without_broadcast
):
    original_text = "Can we talk on Monday?"
    rows = [
        (n, n, name, original_text)
        for n, name in enumerate(["Kim", "Kim Lee", "Kim", None])
    ]
    attributions = enumerate(["Kim Lee", "kim", "Someone"], start=4)
    rows += [
        (n, n, "Sam", f"At 9, {name} wrote:\n> {original_text}")
        for n, name in attributions
    ]
    rows += [(7, 7, "Kim", original_text), (8, 8, "Sam", f"Yes.\n> {original_text}")]
    linked_df = link_replies(spark.createDataFrame(rows, SCHEMA)).filter(
        "parent_id IS NOT NULL"
    )
    assert_same_rows(
        linked_df.select("message_id", "parent_id"), [(4, 1), (5, 2), (6, 3), (8, 7)]
    )


def test_excerpt_of_duplicate_text_links_to_named_author_or_latest_message(
    spark, without_broadcast
):
    original_text = "Good morning. Can we talk on Monday? Any hour suits me."
    rows = [
        (n, n, name, original_text)
        for n, name in ((0, "Kim"), (1, "Lee"), (2, "Ash"), (5, "Lee"))
    ]
    rows += [(3, 3, "Sam", "Lee wrote:\n> Can we talk on Monday?\nYes.")]
    rows += [(4, 4, "Sam", "> Any hour suits me.\nAt noon, then.")]
    linked_df = link_replies(spark.createDataFrame(rows, SCHEMA)).filter(
        "parent_id IS NOT NULL"
    )
    assert_same_rows(linked_df.select("message_id", "parent_id"), [(3, 1), (4, 2)])


def test_deduplicates_by_message_id_keeping_latest_row(spark):
    rows = [
        (1, 0, "user", "Withdrawn."),
        (1, 1, "user", "Amended."),
        (2, 2, None, "> Withdrawn."),
    ]
    linked_df = link_replies(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(
        linked_df.select("parent_id", "body"), [(None, "Amended."), (None, "")]
    )


def test_links_reply_to_symbol_only_parent_with_same_timestamp(spark):
    rows = [(2, 0, "user", "👍 ?!"), (1, 0, "assistant", "Glad to help.\n> 👍\n> ?!")]
    linked_df = link_replies(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(linked_df.select("message_id", "parent_id"), [(1, 2), (2, None)])


def test_links_rewrapped_and_partial_quotes_and_preserves_branch_context(spark):
    linked_df = link_ordered_texts(
        spark,
        "Is the bridge open? I need to cross it today.",
        "> IS THE BRIDGE\n> open?  I need to cross\n> it, today\nYes, since noon.",
        "Good.\n\n> Yes, since noon.\n> > Is the bridge open?",
        "> I need to cross it today.\nTake the ferry.",
    )
    assert_same_rows(
        linked_df.select(*LINK_COLUMNS),
        [(0, None, None, 0, 0), (1, 0, 1, 0, 1), (2, 1, 1, 0, 2), (3, 0, 1, 3, 0)],
    )
    first_turn = "<|user|>\nIs the bridge open? I need to cross it today.\n"
    assert_same_rows(
        format_conversations(linked_df).select("message_ids", "text"),
        [
            (
                [0, 1, 2],
                f"{first_turn}<|assistant|>\nYes, since noon.\n<|user|>\nGood.\n",
            ),
            ([0, 3], f"{first_turn}<|assistant|>\nTake the ferry.\n"),
        ],
    )


def test_nested_quotes_disambiguate_duplicates_and_link_past_missing_messages(spark):
    linked_df = link_ordered_texts(
        spark,
        "The first question.",
        "Thanks.\n> The first question.",
        "The second question.",
        "Thanks.\n> The second question.",
        "Welcome.\n> Thanks.\n>> The second question.",
        "Agreed.\n> Thanks. This long message was never archived.\n>> The first question.",
        "> Written only later.\nA quotation cannot precede its source.",
        "Written only later.",
    )
    later_messages_df = linked_df.filter("message_id > 3").orderBy("message_id")
    parents = collect_rows(later_messages_df, "parent_id", "quote_depth")
    assert parents == [(3, 1), (0, 2), (None, None), (None, None)]


def test_partial_quote_prefers_largest_overlap_over_earliest_match(spark):
    rng = random.Random(0)
    sentences = [letter * (5 + i) for i, letter in enumerate("abcdefghijkl")]
    bodies = [[sentences[0]], [sentences[1]], [sentences[2]], sentences[:4], []]
    quotes = [[], [], [], [], sentences[:3]]
    bodies += [rng.sample(sentences, rng.randint(1, 4)) for _ in range(100)]
    quotes += [rng.choices(sentences, k=rng.randint(1, 6)) for _ in range(100)]
    texts = (
        f"Note {n}. {'. '.join(bodies[n])}\n> {'. '.join(quotes[n])}"
        for n in range(len(bodies))
    )

    def expected_parent(n):
        overlaps = [
            sum(len(sentence) for sentence in quotes[n] if sentence in body)
            for body in bodies[:n]
        ]
        max_overlap = max(overlaps, default=0)
        return (
            overlaps.index(max_overlap)
            if max_overlap and 2 * max_overlap >= sum(map(len, quotes[n]))
            else None
        )

    assert expected_parent(4) == 3
    linked_df = link_ordered_texts(spark, *texts).select("message_id", "parent_id")
    assert_same_rows(linked_df, [(n, expected_parent(n)) for n in range(len(bodies))])


def test_handles_long_thread_and_high_reply_fan_out(spark, without_broadcast):
    def make_message(n, parent):
        return (-n, n, "user", f"{random_text(n, 8)}\n> {random_text(parent, 8)}")

    rows = [make_message(n, n - 1) for n in range(150)] + [
        make_message(n, 0) for n in range(150, 1500)
    ]
    conversations_df = format_conversations(
        link_replies(spark.createDataFrame(rows, SCHEMA))
    )
    thread = [-n for n in range(150)]
    assert_same_rows(
        conversations_df.select("conversation_id", "part", "message_ids"),
        [(0, part, thread[64 * part : 64 * part + 64]) for part in range(3)]
        + [(-n, 0, [0, -n]) for n in range(150, 1500)],
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, LONG_TEXT_WORDS)
    rows = [
        (1, None, None, long_text),
        (1, None, None, long_text),
        (2, None, "user", f"> {long_text}"),
        (3, 5, "user", "ping\n> pong"),
        (4, 5, "user", "pong\n> ping"),
        (5, 6, None, None),
        (None, 7, "user", "no id"),
    ]
    messages_df = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "body", "turn", "place"
    )
    linked_df = link_replies(messages_df)
    assert_same_rows(
        linked_df.select("message_id", "parent_id", "body"),
        [
            (1, None, long_text),
            (2, 1, ""),
            (3, None, "ping"),
            (4, 3, "pong"),
            (5, None, ""),
        ],
    )
    single_message_df = format_conversations(linked_df).filter("conversation_id = 5")
    assert collect_rows(single_message_df, "text") == [("<|unknown|>\n\n",)]


def test_handles_empty_input(spark):
    assert format_conversations(
        link_replies(spark.createDataFrame([], SCHEMA))
    ).isEmpty()
