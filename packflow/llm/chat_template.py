"""Render chat turns as training text with a loss mask, and parse them back, without Python UDFs.

Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
character of each control token. This prevents control token injection, and is reversed by removing
the added backslashes.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from packflow.functions.measures import concat_ordered
from packflow.llm.chat_layouts import LAYOUTS, ChatLayout, normalise_turns
from packflow.llm.corpus import let, with_struct_fields

# Strings that common tokenizers and chat templates treat as control tokens.
RESERVED_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|im_start|>",
    "<|im_end|>",
    "<|startoftext|>",
    "<|endoftext|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, ``middle``, text and ``end``."""

    start: str = "<|turn|>"
    middle: str = "<|text|>"
    end: str = "<|end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = RESERVED_TOKENS

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control tokens, which never appear in escaped text."""
        return self.start, self.middle, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(re.escape, self.controls))
        return regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Return a struct of ``formatted`` text and ``loss_spans`` (zero-based, in code points)."""

        def render_turn(turn: Column) -> Column:
            header = concat(lit(self.start), self.escape(turn.role), lit(self.middle))
            is_trained = turn.role.isin(*self.trained_roles).alias("trained")
            return struct(
                header.alias("head"), self.escape(turn.text).alias("text"), is_trained
            )

        def make_state(position: Column, spans: Column) -> Column:
            schema = (
                "struct<position: int, spans: array<struct<start: int, length: int>>>"
            )
            return struct(position, spans).cast(schema)

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.position + F.length(turn.head)
            length = F.length(turn.text)
            span = struct(start.alias("start"), length.alias("length"))
            spans = when(turn.trained, array_append(acc.spans, span)).otherwise(
                acc.spans
            )
            return make_state(start + length + len(self.end), spans)

        def concat_turns(rendered: Column) -> Column:
            texts = transform(
                rendered, lambda turn: concat(turn.head, turn.text, lit(self.end))
            )
            spans = aggregate(
                rendered, make_state(lit(0), array()), accumulate_spans
            ).spans
            return struct(
                array_join(texts, "").alias("formatted"), spans.alias("loss_spans")
            )

        return let(transform(turns, render_turn), concat_turns)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into its original turns."""
        rendered = F.filter(
            split(formatted, re.escape(self.end)), lambda turn: turn != ""
        )

        def parse_turn(turn: Column) -> Column:
            header = substring_index(turn, self.middle, 1)
            role = self.unescape(substr(header, lit(len(self.start) + 1)))
            text = self.unescape(substr(turn, F.length(header) + len(self.middle) + 1))
            return struct(role.alias("role"), text.alias("text"))

        return transform(rendered, parse_turn)

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss spans, concatenated and unescaped."""
        texts = transform(
            spans, lambda span: substr(formatted, span.start + 1, span.length)
        )
        return self.unescape(array_join(texts, ""))


def format_chats(
    records: DataFrame,
    column: str = "record",
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Add the ``normalise_turns`` columns, the ``formatted`` text and its ``loss_spans``.

    Spans cover the text of trained roles and exclude template markers. Roles may appear in any
    order, and turns with empty text are preserved. A record without turns yields an empty string;
    a null record or an unknown layout yields nulls. Rows are formatted independently, with no
    deduplication or truncation. Empty input returns no rows.
    """
    return with_struct_fields(
        normalise_turns(records, column, layouts), template.render(col("turns"))
    )


def conversation_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the formatted parts of each conversation and compute counts and digests of the result.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed.
    ``loss_sha256`` hashes all text covered by the loss spans.
    """
    formatted = col("formatted")
    parsed = struct(
        template.parse(formatted).alias("turns"),
        template.masked_text(formatted, col("loss_spans")).alias("loss"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    # SHA-256 is not mergeable, so this is the one step that reassembles very long conversations.
    conversations = with_struct_fields(chats, parsed).groupBy("conv_id")
    return conversations.agg(
        F.sum(size("turns")).alias("n_turns"),
        sha2(concat_ordered("part", array_join(lines, "")), 256).alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        sha2(concat_ordered("part", col("loss")), 256).alias("loss_sha256"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.min("layout").alias("layout"),
    )
