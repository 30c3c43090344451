"""Turning threads in which replies quote with ``>`` into chat transcripts.

A reply's quotes tell which message it answers. They are cut into sentences and lines, normalised, hashed
and joined to the messages that first wrote them. The thread is then read depth first, so that each reply
follows what it answers, and the quotes are left out.

No step gathers a thread in one task, and a passage that many messages quote has one original. All of it
runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    get,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    max_by,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ferryline.llm.expressions import bind_once, record, text_or_empty
from ferryline.operators.joins import skew_aware_join
from ferryline.operators.ordering import running_sum
from ferryline.storage.folders import materialize

QUOTE_PREFIX_PATTERN = r"^(?:[ \t]*+>)++ ?"

# The line with which mail programs introduce a quote, in English, German, French and Spanish.
ATTRIBUTION_PATTERN = r"(?md)^(?=.*+\n\s*+>).{0,200}(?:wrote|writes|schrieb.{0,80}|a écrit|escribió) ?:[ \t]*\n"

SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s++|\n\s*\n"

# Shorter passages, such as "Thanks", say nothing about who wrote them first.
MIN_PASSAGE_CHARS = 8

CHAT_TEMPLATE = "<|%s|>\n%s<|end|>\n"

_MAX_TURN = 2**63 - 1


def link_replies(
    messages: DataFrame,
    thread: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Each message as ``conv_id``, ``turn``, ``role``, ``text`` without quotes, ``reply_to`` and ``position``.

    ``reply_to`` is the earlier turn of the thread that wrote most of the message's outermost traceable
    quote; on a tie the later one. For a message without such a quote, it is what the nested quotes of
    other messages show it to have answered, and otherwise null. ``position`` counts from 0 in reply
    order: each message is followed by its replies, and equals go by turn.

    A null text is empty, a null thread is a thread, and a null turn comes after all others. Repeated
    rows count once; different rows with one turn share its link and position. No rows give no rows.
    Other columns are ignored.
    """
    # Inside a struct, a null thread joins like any other value.
    parsed = messages.select(
        record(id=col(thread)).alias("thread"),
        coalesce(col(turn).cast("long"), lit(_MAX_TURN)).alias("turn"),
        col(role).alias("role"),
        split_by_quote_depth(text).alias("levels"),
    )
    links = materialize(_infer_parents(materialize(_resolve_quote_origins(parsed))))
    ordered = _order_depth_first(parsed.select("thread", "turn").distinct(), links)
    own_words = get(F.filter("levels", lambda level: level["depth"] == 0), 0)["passage"]
    spoken = parsed.select(
        "thread", "turn", "role", text_or_empty(own_words).alias("text")
    ).distinct()
    return spoken.join(ordered, ["thread", "turn"]).select(
        col("thread.id").alias("conv_id"),
        nullif("turn", lit(_MAX_TURN)).alias("turn"),
        "role",
        "text",
        "reply_to",
        "position",
    )


def format_chats(
    linked: DataFrame, turns_per_chat: int = 128, template: str = CHAT_TEMPLATE
) -> DataFrame:
    """The result of :func:`link_replies` as ``conv_id``, ``part``, ``turns``, ``replies_to`` and ``chat``.

    ``template`` takes a role and a text; a null role is written as ``unknown``. A longer thread goes
    on in further parts of ``turns_per_chat`` turns, so nothing is cut off and no row grows without bound.
    """
    rendered = format_string(template, coalesce("role", lit("unknown")), "text").alias(
        "rendered"
    )
    parts = linked.groupBy(
        "conv_id", expr(f"position div {turns_per_chat}").alias("part")
    ).agg(
        sort_array(
            collect_list(struct("position", rendered, "turn", "reply_to"))
        ).alias("messages")
    )
    return parts.select(
        "conv_id",
        "part",
        col("messages.turn").alias("turns"),
        col("messages.reply_to").alias("replies_to"),
        array_join("messages.rendered", "").alias("chat"),
    )


def split_by_quote_depth(text: Column | str) -> Column:
    """A message as structs of ``depth`` and ``passage``, the text at that depth. Its own words have depth 0.

    Where other levels interrupt one, its passage has an empty line.
    """

    def parse(line: Column) -> Column:
        marks = regexp_extract(line, QUOTE_PREFIX_PATTERN, 0)
        return record(
            depth=regexp_count(marks, lit(">")),
            body=regexp_replace(line, QUOTE_PREFIX_PATTERN, ""),
        )

    def levels(lines: Column) -> Column:
        def passage(depth: Column) -> Column:
            def shown(line: Column, i: Column) -> Column:
                return when(line["depth"] == depth, line["body"]).when(
                    get(lines, i - 1)["depth"] == depth, ""
                )

            return btrim(array_join(transform(lines, shown), "\n"), lit("\n"))

        depths = sort_array(array_distinct(lines["depth"]))
        return transform(
            depths, lambda depth: record(depth=depth, passage=passage(depth))
        )

    plain = regexp_replace(
        replace(text_or_empty(text), lit("\r\n"), lit("\n")), ATTRIBUTION_PATTERN, ""
    )
    return bind_once(transform(split(plain, "\n"), parse), levels)


def _fingerprints(passage: Column) -> Column:
    """Sentences survive being wrapped anew, and lines being quoted alone, so both are hashed."""
    pieces = concat(split(passage, SENTENCE_BREAK_PATTERN), split(passage, "\n"))
    normal = transform(
        pieces, lambda piece: lower(regexp_replace(piece, r"[^\p{L}\p{N}]+", ""))
    )
    telling = F.filter(
        array_distinct(normal), lambda piece: length(piece) >= MIN_PASSAGE_CHARS
    )
    return transform(
        telling, lambda piece: record(hash=xxhash64(piece), chars=length(piece))
    )


def _resolve_quote_origins(parsed: DataFrame) -> DataFrame:
    """For each message and depth of quoting, the ``origin`` that wrote most of what is quoted there."""
    passages = materialize(
        parsed.select("thread", "turn", inline_outer("levels")).select(
            "thread", "turn", "depth", inline(_fingerprints(col("passage")))
        )
    )
    originals = (
        passages.filter("depth = 0")
        .groupBy("thread", "hash")
        .agg(F.min("turn").alias("origin"))
    )
    return (
        skew_aware_join(
            passages.filter("depth > 0").distinct(),
            originals,
            ["thread", "hash"],
            "inner",
        )
        .filter("origin < turn")
        .groupBy("thread", "turn", "depth", "origin")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("thread", "turn", "depth")
        .agg(F.max(struct("chars", "origin"))["origin"].alias("origin"))
    )


def _infer_parents(quoted: DataFrame) -> DataFrame:
    """A message's own quotes decide. Failing those, a quote of it shows what it quoted in turn."""
    direct = quoted.selectExpr(
        "thread", "turn", "false AS hearsay", "depth", "origin AS reply_to"
    )
    deeper = quoted.selectExpr(
        "thread", "turn", "depth - 1 AS depth", "origin AS reply_to"
    )
    reported = (
        quoted.join(deeper, ["thread", "turn", "depth"])
        .filter("reply_to < origin")
        .selectExpr("thread", "origin AS turn", "true AS hearsay", "depth", "reply_to")
    )
    best = max_by("reply_to", struct(~col("hearsay"), -col("depth"), "reply_to"))
    return (
        direct.unionByName(reported)
        .groupBy("thread", "turn")
        .agg(best.alias("reply_to"))
    )


def _order_depth_first(turns: DataFrame, links: DataFrame) -> DataFrame:
    """Number the turns depth first, by sorting their paths from the root.

    A last reply continues its parent's path and only the others add a step, so a path grows with the
    forks above a message and not with its depth. Each pass doubles the distance that has been climbed.
    """
    last_replies = links.groupBy("thread", "reply_to").agg(F.max("turn").alias("last"))
    step = "CASE WHEN reply_to IS NULL THEN array(turn) WHEN turn = last THEN array() ELSE array(reply_to, turn) END"
    paths = materialize(
        turns.join(
            skew_aware_join(links, last_replies, ["thread", "reply_to"]),
            ["thread", "turn"],
            "left",
        ).selectExpr(
            "thread", "turn", "reply_to", "reply_to AS above", f"{step} AS path"
        )
    )
    while not (climbing := paths.filter("above IS NOT NULL")).isEmpty():
        ancestors = paths.selectExpr(
            "thread", "turn AS above", "above AS further", "path AS lead"
        )
        climbed = climbing.join(ancestors, ["thread", "above"]).selectExpr(
            "thread",
            "turn",
            "reply_to",
            "further AS above",
            "concat(lead, path) AS path",
        )
        paths = materialize(paths.filter("above IS NULL").unionByName(climbed))
    complete = paths.withColumns(
        {"path": array_append("path", col("turn")), "one": lit(1)}
    )
    counted = running_sum(complete, ["thread"], ["path"], "one", "count")
    return counted.selectExpr("thread", "turn", "reply_to", "count - 1 AS position")
