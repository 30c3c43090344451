"""Tests for reconstructing reply trees from quoted text alone. All messages are synthetic."""

import random
import textwrap

from ferryline.llm.quotations import format_chats, link_replies
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_dicts


def make_messages_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def collect_ordered(linked_df, *columns):
    return [
        tuple(row)
        for row in linked_df.orderBy("conv_id", "position", "text")
        .select(*columns)
        .collect()
    ]


def test_formats_thread_as_transcript_in_reply_order(spark):
    thread = [
        "Which port does it use? And is there a manual?",
        "An unrelated remark about lunch.",
        "On Monday, Kim wrote:\r\n\r\n> which PORT does\r\n> it use?\r\n\r\nIt uses the usual one.",
        "There is a manual in the drawer.",
        "Before.\n>> And is there a manual?\n> There is a manual in the drawer.\nAfter, if a > b.",
        "> Nobody here ever wrote this.\nThe source is unknown.",
    ]
    linked_df = link_replies(
        make_messages_df(
            spark, [(1, turn, "ab"[turn % 2], text) for turn, text in enumerate(thread)]
        )
    )
    first, second = collect_dicts(
        format_chats(linked_df, turns_per_chat=4, template="%s: %s|").orderBy("part")
    )
    assert (first["turns"], first["replies_to"]) == ([0, 2, 3, 4], [None, 0, 0, 3])
    assert (
        first["chat"]
        == f"a: {thread[0]}|a: It uses the usual one.|b: {thread[3]}|a: Before.\n\nAfter, if a > b.|"
    )
    assert (second["replies_to"], second["chat"]) == (
        [None, None],
        f"b: {thread[1]}|b: The source is unknown.|",
    )


def test_reconstructs_random_trees_in_depth_first_order(spark, configure):
    configure({"spark.sql.shuffle.partitions": "3"})
    rng = random.Random(0)
    parents = {}
    bodies = {}
    messages = {}
    for turn in range(120):
        parents[turn] = (
            rng.choice([None, *[turn - 1] * 6, *rng.choices(range(turn), k=4)])
            if turn
            else None
        )
        bodies[turn] = textwrap.fill(generate_text(25, turn) + ".", 60)
        quote = (
            ""
            if parents[turn] is None
            else textwrap.indent(messages[parents[turn]], "> ") + "\n"
        )
        messages[turn] = quote + bodies[turn]

    def get_descendants(parent):
        return [
            x
            for turn in parents
            if parents[turn] == parent
            for x in (turn, *get_descendants(turn))
        ]

    rows = [
        (conv_id, turn, "a", messages[turn]) for conv_id in (1, 2) for turn in messages
    ]
    linked_df = link_replies(make_messages_df(spark, rows))
    expected = [
        (position, turn, parents[turn], bodies[turn])
        for position, turn in enumerate(get_descendants(None))
    ]
    assert (
        collect_ordered(linked_df, "position", "turn", "reply_to", "text")
        == expected * 2
    )


def test_handles_edge_cases(spark):
    long_text = generate_text(100_000, 0)
    rows = [
        *[
            (None, 0, None, long_text),
            (None, 1, "a", None),
            (None, 2, "a", ""),
            (None, None, "a", f"> {long_text}\nlast"),
        ],
        *[
            (1, 0, "a", "first passage"),
            (1, 0, "a", "first passage"),
            (1, 0, "b", "same turn"),
        ],
        *[
            (1, 1, "a", "other passage"),
            (1, 2, "a", "> first passage\n> other passage\n> from the future\ntie"),
        ],
        (1, 3, "a", "from the future"),
    ]
    linked_df = link_replies(
        with_conflicting_columns(
            make_messages_df(spark, rows), "thread", "levels", "position"
        )
    )
    assert collect_ordered(
        linked_df, "conv_id", "position", "turn", "reply_to", "text"
    ) == [
        *[
            (None, 0, 0, None, long_text),
            (None, 1, None, 0, "last"),
            (None, 2, 1, None, ""),
            (None, 3, 2, None, ""),
        ],
        *[
            (1, 0, 0, None, "first passage"),
            (1, 0, 0, None, "same turn"),
            (1, 1, 1, None, "other passage"),
        ],
        *[(1, 2, 2, 1, "tie"), (1, 3, 3, None, "from the future")],
    ]
    assert (
        format_chats(linked_df)
        .filter("conv_id IS NULL")
        .first()
        .chat.startswith("<|unknown|>\n")
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(format_chats(link_replies(make_messages_df(spark, [])))) == []
