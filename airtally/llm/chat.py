"""Chat formatting by prefix-target expansion, using only Spark built-in functions.

Each assistant turn produces one training example: the conversation up to and including that turn, with a
loss mask covering only that reply.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    replace,
    row_number,
    sha2,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from airtally.functions.totals import named_columns
from airtally.operators.frames import union_all
from airtally.session import get_shuffle_partitions

# Output is quadratic in conversation length, so long conversations are split across tasks in blocks of this size.
EXAMPLES_PER_BLOCK = 32

_ESCAPE = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Within roles and texts, these markers and the ``reserved`` tokens of other templates are escaped by encoding their
    first character as a numeric HTML entity, as in ``&#60;/s>``. ``&#`` is escaped too, so escaping is reversible.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        tokens = self._controls()
        inner_chars = set("&#;0123456789").union(*(token[1:] for token in tokens))
        has_prefix_conflict = any(
            token.startswith(other)
            for i, token in enumerate(tokens)
            for other in tokens[:i] + tokens[i + 1 :]
        )
        if has_prefix_conflict or any(
            token[0] in inner_chars or "&" in token for token in tokens
        ):
            raise ValueError(
                "No control string may begin another, hold '&', or start with a character found inside one"
            )

    def _controls(self) -> tuple[str, ...]:
        markers = (self.turn_start, self.text_start, self.turn_end)
        return (*markers, *(token for token in self.reserved if token not in markers))

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            (token, f"{_ESCAPE}{ord(token[0])};{token[1:]}")
            for token in (_ESCAPE, *self._controls())
        ]

    def escape(self, text: Column) -> Column:
        for token, escaped in self._escapes():
            text = replace(text, lit(token), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        for token, escaped in reversed(self._escapes()):
            text = replace(text, lit(escaped), lit(token))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with its original ``role`` and ``text``."""

        def parse_turn(formatted_turn: Column) -> Column:
            role = substr(
                substring_index(formatted_turn, self.text_start, 1),
                lit(len(self.turn_start) + 1),
            )
            text = substring_index(formatted_turn, self.text_start, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


def _number_turns(turns: DataFrame) -> DataFrame:
    """Add each turn's 1-based position (``n_turns``) and its conversation's turn count (``all_turns``)."""
    filled = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    full_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return filled.withColumns(
        {
            "n_turns": row_number().over(turn_window),
            "all_turns": count("*").over(full_window),
        }
    )


def _build_transcripts(
    numbered_turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Collect each conversation's formatted turns (``written``) and example end positions (``cuts``)."""
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.text_start)
    )
    boundary_sql = """struct(n_turns, n_turns = all_turns AS is_last, role = 'assistant' AS has_target,
                    IF(role = 'assistant', length(body), 0) AS target_chars)"""
    ends_example = f"role = 'assistant' OR n_turns = all_turns AND {keep_unanswered}"
    return (
        numbered_turns.withColumn("body", template.escape(col("text")))
        .withColumn("written", concat(header, "body", lit(template.turn_end)))
        .groupBy("conv_id")
        .agg(
            *named_columns(
                written="sort_array(collect_list(struct(n_turns, written))).written",
                cuts=f"sort_array(collect_list(IF({ends_example}, {boundary_sql}, NULL)))",
            )
        )
    )


def _split_into_blocks(transcripts: DataFrame) -> DataFrame:
    """Split ``cuts`` into blocks at offsets ``first`` and repartition, keeping only the turns each block needs."""
    return (
        transcripts.where("size(cuts) > 0")
        .selectExpr(
            "*", f"explode(sequence(0, size(cuts) - 1, {EXAMPLES_PER_BLOCK})) AS first"
        )
        .withColumn("cuts", expr(f"slice(cuts, first + 1, {EXAMPLES_PER_BLOCK})"))
        .withColumn("written", expr("slice(written, 1, element_at(cuts, -1).n_turns)"))
        .repartition(
            get_shuffle_partitions(transcripts.sparkSession), "conv_id", "first"
        )
    )


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one training example per assistant turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, a 0-based ``example_no``, the formatted ``text`` of its ``n_turns`` turns, and the
    loss mask ``text[loss_start:loss_stop]`` in code points, which covers only the last turn's text. ``is_last`` marks
    an example that contains the full conversation. With ``keep_unanswered``, a conversation that doesn't end in a reply
    gets an extra example, with an empty mask and ``has_target`` false, so that no turn is dropped. ``is_split`` marks
    examples from long conversations split across tasks; any other conversation's examples stay in one partition.

    Turns are ordered by ``turn``, nulls last, then by role and text. Null roles and texts are treated as empty,
    duplicate rows count as separate turns, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces empty output. Nothing is truncated, so a conversation must fit in a single
    string, as it does in its last example.
    """
    numbered_turns = _number_turns(turns)
    is_long = col("all_turns") > 2 * EXAMPLES_PER_BLOCK
    short_transcripts = _build_transcripts(
        numbered_turns.where(~is_long), template, keep_unanswered
    )
    blocks = _split_into_blocks(
        _build_transcripts(numbered_turns.where(is_long), template, keep_unanswered)
    )
    return (
        short_transcripts.selectExpr("*", "0 AS first", "false AS is_split")
        .unionByName(blocks.selectExpr("*", "true AS is_split"))
        .selectExpr("* EXCEPT (cuts)", "posexplode(cuts) AS (place, cut)")
        .withColumn("text", expr("concat_ws('', slice(written, 1, cut.n_turns))"))
        .withColumn("loss_stop", length("text").cast("long") - len(template.turn_end))
        .withColumn("loss_start", expr("loss_stop - cut.target_chars"))
        .selectExpr(
            "conv_id",
            "first + place AS example_no",
            "text",
            "cut.*",
            "loss_start",
            "loss_stop",
            "is_split",
        )
        .drop("target_chars")
    )


def compute_conversation_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute digests for validating examples built with ``keep_unanswered`` against their source conversations.

    Returns one row per ``conv_id``: ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline for each turn)
    parsed from the last example; ``loss_chars`` and ``loss_sha256`` over all unescaped target text, in order; and
    ``formatted_chars``, the total length of its ``n_examples`` examples.

    Split conversations are aggregated separately, so the rest need no shuffle after ``build_prefix_examples``.
    """
    return union_all(
        _compute_example_digests(examples.where(predicate), template)
        for predicate in ("NOT is_split", "is_split")
    )


def _compute_example_digests(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    turns = when(col("is_last"), template.parse(col("text")))
    target = template.unescape(
        expr("substr(text, INT(loss_start) + 1, INT(loss_stop - loss_start))")
    )
    plain_text_sql = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return (
        examples.select(
            "conv_id",
            "example_no",
            turns.alias("turns"),
            target.alias("target"),
            length("text").alias("chars"),
        )
        .selectExpr(
            "* EXCEPT (turns)",
            "BIGINT(array_size(turns)) AS n_turns",
            f"sha2({plain_text_sql}, 256) AS digest",
        )
        .groupBy("conv_id")
        .agg(
            *named_columns(
                n_turns="max(n_turns)",
                turns_sha256="max(digest)",
                loss="array_join(sort_array(collect_list(struct(example_no, target))).target, '')",
                formatted_chars="sum(chars)",
                n_examples="count(*)",
            )
        )
        .withColumns(
            {
                "loss_chars": length("loss").cast("long"),
                "loss_sha256": sha2("loss", 256),
            }
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "formatted_chars",
            "n_examples",
        )
    )
