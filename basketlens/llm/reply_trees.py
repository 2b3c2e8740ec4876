"""Turn trees of replies into conversations, in built-in functions only.

Self-joins that double their reach each time give every message its depth and the score of its path
from the root. The best leaves are then unfolded along the same jumps. A tree of depth d takes
log d joins each way, moves no text, and is never gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.chat_template import apply_chat_template
from basketlens.llm.expressions import null_to_empty
from basketlens.operators.joins import salted_join
from basketlens.sources.scratch import materialize

_MESSAGE_KEYS = ["conv_id", "message_id"]
_BRANCH_COLUMNS = ["conv_id", "leaf_id", "branch_rank", "branch_score"]


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) as trees of one branch, in which each row replies to the one before.

    Every row is a message, also a repeated one. Null turns come last, and equal ones are ordered by
    role and then by the digest of their text. All else is as in ``format_best_paths``.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"))
    messages = turns.select(
        "conv_id", F.row_number().over(in_order).alias("message_id")
    )
    chained = messages.withColumns(
        {"parent_id": F.nullifzero(F.col("message_id") - 1), "score": F.lit(0.0)}
    )
    steps = F.collect_list(F.struct("position", "message_id")).alias("steps")
    paths = select_best_paths(chained).groupBy(*_BRANCH_COLUMNS).agg(steps)

    # The whole conversation is on its path and ends up in one row, so its texts can go straight there.
    said = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    ordered = F.expr(
        "sort_array(collect_list(struct(turn IS NULL, turn, role, md5(text), text))) AS said"
    )
    spoken = F.expr(
        "inline(transform(steps, step -> struct(step.position, said[step.message_id - 1] AS message)))"
    )
    chosen = (
        said.repartition("conv_id")
        .groupBy("conv_id")
        .agg(ordered)
        .join(paths, "conv_id")
        .select(*_BRANCH_COLUMNS, spoken)
    )
    return _format_branches(
        chosen.select(*_BRANCH_COLUMNS, "position", "message.role", "message.text")
    )


def format_best_paths(messages: DataFrame, paths_per_tree: int | None = 1) -> DataFrame:
    """A row per chosen path: conv_id, leaf_id, branch_rank, branch_score, ``formatted`` and ``loss_spans``.

    ``messages`` has conv_id, message_id, parent_id, score, role and text; further columns are ignored.
    ``best_paths`` chooses and ``format_turns`` writes. Of rows that share an id, the greatest role and
    text stand for the message. A path is one string in the end, so it has to fit into one row.
    """
    said = messages.groupBy(*_MESSAGE_KEYS).agg(
        F.max(F.struct("role", "text")).alias("said")
    )
    return _format_branches(
        select_best_paths(messages, paths_per_tree)
        .join(said, _MESSAGE_KEYS)
        .select(*_BRANCH_COLUMNS, "position", "said.*")
    )


def select_best_paths(messages: DataFrame, paths_per_tree: int | None = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths of each conv_id, or on all of them for None.

    Returns conv_id, leaf_id, branch_rank, branch_score, ``position`` from 0 and message_id. A branch
    scores the mean of its messages' scores, null and NaN counting as 0. Ties go to the longer branch,
    then to the lower leaf id. A message whose parent is null or unknown is a root. Messages that reach
    no root because replies run in a circle are on no path, and neither are rows without both ids. Of
    rows that share an id, the greatest parent and score count.
    """
    jumps = _build_jump_tables(_build_parent_links(messages))
    best_first = Window.partitionBy("conv_id").orderBy(
        F.desc("branch_score"), F.desc("depth"), "message_id"
    )
    ranked = (
        _collect_resolved_messages(jumps)
        .filter("is_leaf")
        .withColumn("branch_score", F.expr("total / depth"))
    )
    ranked = ranked.withColumn("branch_rank", F.row_number().over(best_first))
    if paths_per_tree is not None:
        ranked = ranked.filter(F.col("branch_rank") <= paths_per_tree)

    leaves = ranked.withColumn("leaf_id", F.col("message_id"))
    paths = materialize(
        leaves.selectExpr(*_BRANCH_COLUMNS, "depth - 1 AS position", "message_id")
    )
    # With the last 2^k messages of each path known, their jumps lead to the 2^k before them.
    for level, jump in enumerate(jumps[:-1]):
        unfinished = paths.filter(F.col("position") >= 2**level).join(
            jump.select(*_MESSAGE_KEYS, "above"), _MESSAGE_KEYS
        )
        earlier = unfinished.selectExpr(
            *_BRANCH_COLUMNS,
            f"position - {2**level} AS position",
            "above AS message_id",
        )
        paths = paths.unionByName(materialize(earlier))
    return paths


def _format_branches(turns: DataFrame) -> DataFrame:
    return apply_chat_template(
        turns, ["conv_id", "leaf_id"], facts=["branch_rank", "branch_score"]
    )


def _build_parent_links(messages: DataFrame) -> DataFrame:
    """A row per message, with the one ``above`` it. An unknown parent gets a row too, which counts for nothing."""
    mentions = messages.dropna(subset=_MESSAGE_KEYS).selectExpr(
        "conv_id",
        "stack(2, message_id, true, parent_id, nanvl(double(score), 0), parent_id, false, NULL, NULL)"
        " AS (message_id, is_own, above, score)",
    )
    return (
        mentions.dropna(subset="message_id")
        .groupBy(*_MESSAGE_KEYS)
        .agg(
            F.expr("max(above) AS above"),
            F.expr("bigint(any(is_own)) AS depth"),
            F.expr("zeroifnull(max(score)) AS total"),
            F.expr("every(is_own) AS is_leaf"),
        )
    )


def _build_jump_tables(replies: DataFrame) -> list[DataFrame]:
    """Table k gives the message 2^k steps ``above``, and the ``depth`` and score ``total`` short of that one.

    A message that has arrived at its root is in no later table, so one deep tree doesn't hold up the rest.
    In a tree each step brings further messages there. Once none arrives, the others go in circles.
    """
    jumps, n_before = [materialize(replies)], None
    while (
        n_climbing := (climbing := jumps[-1].filter("above IS NOT NULL")).count()
    ) not in (0, n_before):
        onward = climbing.unionByName(_collect_resolved_messages(jumps)).drop("is_leaf")
        onward = onward.toDF(
            "conv_id", "above", "next_above", "more_depth", "more_total"
        )
        doubled = salted_join(
            climbing, onward, ["conv_id", "above"], "inner"
        ).selectExpr(
            *_MESSAGE_KEYS,
            "next_above AS above",
            "depth + more_depth AS depth",
            "total + more_total AS total",
            "is_leaf",
        )
        jumps.append(materialize(doubled))
        n_before = n_climbing
    return jumps


def _collect_resolved_messages(jumps: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, jumps).filter("above IS NULL")
