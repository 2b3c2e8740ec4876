"""Tests for reply tree path ranking and chat template round trips. All chats defined here are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from basketlens.llm.chat_template import (
    apply_chat_template,
    extract_loss_texts,
    parse_turns,
)
from basketlens.llm.corpus import read_corpus_table
from basketlens.llm.reply_trees import (
    select_best_paths,
    format_best_paths,
    format_conversations,
)
from basketlens.sources.small import create_small_dataframe
from tests.llm.support import LONG_TEXT, read_sample_rows, with_colliding_columns
from tests.support import collect_sorted_tuples

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_formatted_chats(formatted_df):
    turns = parse_turns(F.col("formatted"))
    loss_texts = extract_loss_texts(F.col("formatted"), F.col("loss_spans"))
    return {
        row[0]: (list(map(tuple, row[1])), row[2])
        for row in formatted_df.select("conv_id", turns, loss_texts).collect()
    }


@pytest.mark.parametrize("paths_per_tree", [2, None])
def test_path_ranking_matches_leaf_to_root_traversal(
    spark, tiny_limits, paths_per_tree
):
    rng, rows, expected = random.Random(5), [], []
    # Three random trees, one deep tree, and one star where every message replies to the root.
    parent_selectors = [rng.randrange] * 3 + [
        lambda n: max(n - rng.randint(1, 2), 0),
        lambda n: 0,
    ]
    for conv_id, choose_parent in enumerate(parent_selectors):
        parents = [None, *map(choose_parent, range(1, 40))]
        scores = [float(rng.randrange(4)) for _ in parents]
        rows += [
            (conv_id, message_id, parent_id, scores[message_id], "user", "")
            for message_id, parent_id in enumerate(parents)
        ]
        paths = [[leaf] for leaf in range(40) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        ranked_paths = sorted(
            (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
                path,
            )
            for path in paths
        )
        for rank, (neg_score, _, leaf, path) in enumerate(
            ranked_paths[:paths_per_tree], 1
        ):
            expected += [
                (conv_id, leaf, rank, -neg_score, *step) for step in enumerate(path)
            ]
    assert collect_sorted_tuples(
        select_best_paths(
            create_small_dataframe(spark, rows, MESSAGES_SCHEMA), paths_per_tree
        )
    ) == sorted(expected)


def test_format_best_paths_handles_orphans_cycles_and_duplicates(spark):
    rows = [
        (1, 1, None, None, "user", "Hi"),
        (1, 2, 1, 1.0, "assistant", "Go away"),
        *[(1, 3, 1, 5.0, "assistant", "Hello ##")] * 2,
        (2, 1, 99, float("nan"), None, None),
        (3, 1, 2, 0.0, "user", "round"),
        (3, 2, 1, 0.0, "user", "and round"),
        (3, 3, 2, 0.0, "user", "off the circle"),
        (None, 1, None, 0.0, "user", "no conversation"),
        (4, None, None, 0.0, "user", "no id"),
    ]
    assert collect_sorted_tuples(
        format_best_paths(
            with_colliding_columns(create_small_dataframe(spark, rows, MESSAGES_SCHEMA))
        )
    ) == [
        (
            1,
            3,
            1,
            2.5,
            "### user: Hi</turn>\n### assistant: Hello #\\#</turn>\n",
            [(35, 9)],
        ),
        (2, 1, 1, 0.0, "### : </turn>\n", []),
    ]


def test_template_escapes_turn_delimiters_in_roles_and_texts(spark):
    fragments = [
        "",
        "\\",
        "#",
        "### ",
        "</turn>",
        "<",
        "/turn>\n",
        ": ",
        ":",
        "\n",
        "\ufeff🌶",
    ]
    payloads = sorted({"".join(parts) for parts in product(fragments, repeat=3)})
    chats = {
        conv_id: [(text, text), ("assistant", text), ("assistant", "")]
        for conv_id, text in enumerate(payloads)
    }
    rows = [
        (conv_id, position, *turn)
        for conv_id, turns in chats.items()
        for position, turn in enumerate(turns)
    ]
    formatted_df = apply_chat_template(
        create_small_dataframe(spark, rows, TURNS_SCHEMA.replace("turn", "position")),
        ["conv_id"],
    )
    assert collect_formatted_chats(formatted_df) == {
        conv_id: (turns, [payloads[conv_id], ""]) for conv_id, turns in chats.items()
    }
    assert {
        (text.count("###"), text.count("</turn>"))
        for (text,) in collect_sorted_tuples(formatted_df, "formatted")
    } == {(3, 3)}


def test_preserves_turn_order_with_ties_nulls_and_long_texts(spark):
    turns = [
        (0, "user", LONG_TEXT),
        *[(2, "assistant", "again")] * 2,
        (2, "assistant", None),
        (None, None, "last"),
    ]
    turns_df = with_colliding_columns(
        create_small_dataframe(
            spark, [(1, *turn) for turn in reversed(turns)], TURNS_SCHEMA
        )
    )
    expected = [(role or "", text or "") for _, role, text in turns]
    assert collect_formatted_chats(format_conversations(turns_df)) == {
        1: (expected, ["again", "again", ""])
    }
    assert format_conversations(turns_df.limit(0)).isEmpty()


def test_sample_conversations_round_trip(spark, data_dir, built_in_only):
    expected = {}
    for row in sorted(
        read_sample_rows(data_dir, "conversations"), key=lambda row: row["turn"]
    ):
        turns, loss_texts = expected.setdefault(row["conv_id"], ([], []))
        turns.append((row["role"], row["text"]))
        loss_texts += [row["text"]] * (row["role"] == "assistant")
    formatted_df = format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )
    assert collect_formatted_chats(built_in_only(formatted_df)) == expected
