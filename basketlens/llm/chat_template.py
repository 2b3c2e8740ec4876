r"""Write conversations as training text with a loss mask, and read them back, in built-in functions only.

A turn is written as ``### role: text</turn>`` and a line break. Inside roles and texts a backslash
breaks up whatever could pass for a marker, so ``###`` becomes ``#\#\#`` and ``</turn>`` becomes
``<\/turn>``. Backslashes are doubled, which makes the change reversible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.expressions import let, null_to_empty

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"
_UNSAFE_IN_TEXT = r"\\|#(?<=##)|/(?<=</)(?=turn>)"
_UNSAFE_IN_ROLE = _UNSAFE_IN_TEXT + r"| (?<=: )"
_UTF32_BYTES = 4


def apply_chat_template(
    turns: DataFrame,
    keys: Sequence[str],
    facts: Sequence[str] = (),
    trained_role: str = TRAINED_ROLE,
) -> DataFrame:
    """From rows of position, role and text, one row per conversation: its keys, ``formatted`` and ``loss_spans``.

    A span (start, length) counts code points from 0 and covers the escaped text of one turn of the
    trained role, without its markers. A null role or text is written as empty. ``facts`` names further
    columns to keep, which are alike within a conversation.
    """
    header = F.concat(
        F.lit(TURN_START), _escape("role", _UNSAFE_IN_ROLE), F.lit(ROLE_END)
    )
    body = _escape("text", _UNSAFE_IN_TEXT)
    parts = turns.select(
        *keys, *facts, "position", "role", header.alias("header"), body.alias("body")
    )
    so_far = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    tail = F.length("body") + len(TURN_END)
    parts = parts.withColumn(
        "start", F.sum(F.length("header") + tail).over(so_far) - tail
    )

    written = F.struct(
        "position", F.concat("header", "body", F.lit(TURN_END)).alias("turn")
    )
    span = F.when(
        F.col("role") == trained_role,
        F.struct("start", F.length("body").cast("long").alias("length")),
    )
    return parts.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in facts),
        F.array_join(F.sort_array(F.collect_list(written))["turn"], "").alias(
            "formatted"
        ),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), exactly as they were given."""

    def read(parts: Column) -> Column:
        role = F.substr(parts[0], F.lit(len(TURN_START) + 1))
        return F.struct(
            _unescape(role).alias("role"), _unescape(parts[1]).alias("text")
        )

    written = F.filter(F.split(formatted, TURN_END), lambda turn: turn != "")
    return F.transform(written, lambda turn: let(F.split(turn, ROLE_END, 2), read))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under each span. In UTF-32 a span is found without counting from the start."""

    def under(wide: Column, span: Column) -> Column:
        # The space before the text is decoded with it, lest a leading U+FEFF be taken for a byte order mark.
        cut = F.substr(
            wide,
            (span["start"] - 1) * _UTF32_BYTES + 1,
            (span["length"] + 1) * _UTF32_BYTES,
        )
        return _unescape(F.substr(F.decode(cut, "UTF-32"), F.lit(2)))

    return let(
        F.encode(formatted, "UTF-32"),
        lambda wide: F.transform(loss_spans, lambda span: under(wide, span)),
    )


def _escape(column: str, unsafe: str) -> Column:
    return F.regexp_replace(null_to_empty(column), unsafe, r"\\$0")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")
