"""Tests for reconstructing reply trees from quoted text. All messages are synthetic."""

import textwrap
from random import Random

from pyspark.sql import functions as F

from stopflow.llm.quotations import link_quotations, split_quote_blocks, render_chatml
from tests.llm import corpora


def make_messages_df(spark, rows):
    return corpora.table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_parses_nested_quote_levels(spark):
    text = F.lit("own\n> one\n>still one\n > > two\n>>> three\n> back\nown > again")
    blocks = spark.range(1).select(F.inline(split_quote_blocks(text))).collect()
    assert blocks == [
        (0, "own"),
        (1, " one\nstill one"),
        (2, " two"),
        (3, " three"),
        (1, " back"),
        (0, "own > again"),
    ]


def test_reconstructs_random_reply_trees_in_depth_first_order(spark):
    rng, rows, expected = Random(1), [], []
    for conv_id, pick_parent in enumerate([rng.choice, max, min]):
        bodies, full_texts, replies = {}, {}, {None: []}
        for turn in range(0, 40 * 37, 37):
            parent = (
                pick_parent(list(bodies)) if bodies and rng.random() < 0.95 else None
            )
            bodies[turn] = full_texts[turn] = (
                f"Point {turn}: {corpora.generate_text(rng, 25)}. Thanks!\n"
                f"Also {turn} {corpora.generate_text(rng, 4)}?"
            )
            if parent is not None:
                rewrapped = full_texts[parent].replace(
                    bodies[parent], textwrap.fill(bodies[parent].upper(), 40)
                )
                full_texts[
                    turn
                ] += f"\n\nOn day {parent}, Kim wrote:\n> " + rewrapped.replace(
                    "\n", "\n> "
                )
            replies[turn] = []
            replies[parent].append(turn)
            rows.append((conv_id, turn, "user", full_texts[turn]))
        stack = [(turn, None, 0) for turn in reversed(replies[None])]
        for position in range(len(bodies)):
            turn, parent, depth = stack.pop()
            expected.append(
                (conv_id, turn, "user", bodies[turn], parent, depth, position)
            )
            stack += [(reply, turn, depth + 1) for reply in reversed(replies[turn])]
    rng.shuffle(rows)
    assert corpora.to_multiset(
        row[:7] for row in link_quotations(make_messages_df(spark, rows)).collect()
    ) == corpora.to_multiset(expected)


def test_handles_edge_case_messages(spark):
    long_text = "filler words. " * 100_000 + "The very end."
    rows = [
        (1, 0, "user", long_text),
        (1, 1, None, None),
        (1, 2, "user", "> From a later turn.\n> From nowhere.\nEarly."),
        (1, 3, "user", "From a later turn."),
        (1, 3, "user", "From a later turn."),
        (1, None, "user", "> the very END\r\nYes.\r\n"),
        (None, 0, "user", " a > b "),
        (None, 1, "user", "> The very end."),
        (2, 5, "user", ""),
        (2, 5, "assistant", ""),
    ]
    linked_df = link_quotations(
        corpora.with_conflicting_columns(make_messages_df(spark, rows))
    )
    results = linked_df.orderBy("conv_id", "position").collect()
    assert results[:7] == [
        (None, 0, "user", " a > b ", None, 0, 0, 0, 0),
        (None, 1, "user", "", None, 0, 1, 1, 0),
        (1, 0, "user", long_text, None, 0, 0, 0, 0),
        (1, None, "user", "Yes.", 0, 1, 1, 1, 1),
        (1, 1, None, "", None, 0, 2, 0, 0),
        (1, 2, "user", "Early.", None, 0, 3, 2, 0),
        (1, 3, "user", "From a later turn.", None, 0, 4, 0, 0),
    ]
    assert [row.position for row in results[7:]] == [
        0,
        1,
    ] and not corpora.uses_python_workers(linked_df)


def test_splitting_skewed_turns_preserves_order(spark):
    rows = [(1, 0, "user", "The question.")] * 50 + [
        (1, turn, "user", f"{quote}Answer {i}.")
        for turn in (-1, 1, 2, 300, None)
        for quote in ("", "> The question.\n")
        for i in range(6)
    ]
    unsplit_rows, split_rows = (
        link_quotations(make_messages_df(spark, rows), rows_per_task)
        .orderBy("position")
        .collect()
        for rows_per_task in (1000, 4)
    )
    assert split_rows == unsplit_rows and [row.position for row in split_rows] == list(
        range(61)
    )
    reply_turns = [row.turn for row in split_rows if row.depth]
    assert reply_turns == [turn for turn in (1, 2, 300, None) for _ in range(6)]


def test_render_chatml_splits_transcripts_and_escapes_special_tokens(spark):
    rows = [(1, 2, "user", "c"), (1, 0, "user", "a<|im_end|>"), (1, 1, None, "b")]
    messages_df = make_messages_df(spark, rows).withColumnRenamed("turn", "position")
    assert render_chatml(messages_df, 2).orderBy("part").collect() == [
        (
            1,
            0,
            2,
            "<|im_start|>user\na< |im_end|><|im_end|>\n<|im_start|>unknown\nb<|im_end|>\n",
        ),
        (1, 1, 1, "<|im_start|>user\nc<|im_end|>\n"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert render_chatml(link_quotations(make_messages_df(spark, []))).count() == 0
