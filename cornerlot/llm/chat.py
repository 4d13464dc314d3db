"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cornerlot.llm.frames import let, text_or_empty

_SPANS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT, byte_start: INT, byte_end: INT>>"

# F.aggregate copies its accumulator at every step, so long conversations are rendered in chunks of this many turns.
_TURNS_PER_CHUNK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Chat message format: ``opening``, role, ``role_end``, the turn texts joined by ``joint``, then ``closing``.

    These four delimiters and the ``reserved`` strings never appear inside a formatted role or text.
    They are escaped with a backslash after the first character, so ``</s>`` becomes ``<\\/s>``. A string that
    already looks escaped gets another backslash, which keeps escaping reversible. All other text is unchanged.
    """

    opening: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    joint: str = "<|im_more|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        controls = self.controls
        forbidden = {control[:1] for control in controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or forbidden & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash and no control's first one inside"
            )
        if sum(
            control.startswith(prefix) for control in controls for prefix in controls
        ) > len(controls):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return (self.opening, self.role_end, self.joint, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        """``text`` without any control string."""
        return self._replace(text, self._first_characters(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return self._replace(text, self._first_characters(r"\\++") + r"\\", "$1")

    def _replace(self, text: Column, pattern: str, replacement: str) -> Column:
        """Most texts have no character that begins a control string, and looking for one is far cheaper."""
        may_match = reduce(
            or_,
            [
                text.contains(char)
                for char in sorted({control[0] for control in self.controls})
            ],
        )
        return F.when(
            may_match, F.regexp_replace(text, pattern, replacement)
        ).otherwise(text)

    def _first_characters(self, backslashes: str) -> str:
        return (
            "("
            + "|".join(
                f"{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})"
                for c in self.controls
            )
            + ")"
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Return one row per conversation with ``conv_id``, the ``formatted`` text and the ``loss_spans`` to train on.

    ``turns_df`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Consecutive
    turns with the same role are merged into one message. Each turn in ``loss_roles`` produces one span
    covering only its text, as zero-based, end-exclusive offsets in both code points and UTF-8 bytes.

    A NULL role or text is treated as empty. NULL turn numbers sort last, ties are broken by role and
    text, and duplicate rows are kept as separate turns. Rows with a NULL ``conv_id`` form one conversation.

    Each output row holds a whole conversation. If one may be too large for a row, set ``turns_per_part``
    to split it into ranges of that many turn numbers, each processed separately as its own ``part`` row.
    """
    turn_number = F.col("turn").cast("bigint")
    part_cols = (
        []
        if turns_per_part is None
        else [F.floor(turn_number / turns_per_part).alias("part")]
    )
    turn = F.struct(
        turn_number.isNull().alias("unnumbered"),
        turn_number.alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    grouped_df = turns_df.groupBy("conv_id", *part_cols).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    rendered = let(
        F.col("turns"), lambda sorted_turns: _render(sorted_turns, template, loss_roles)
    )
    return grouped_df.select("*", F.inline(F.array(rendered))).drop("turns")


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse a formatted conversation back into its original ``(role, text)`` turns."""

    def split_turns(role_and_body: Column) -> Column:
        role = template.unescape(role_and_body[0]).alias("role")
        texts = F.split(role_and_body[1], re.escape(template.joint))
        return F.transform(
            texts, lambda text: F.struct(role, template.unescape(text).alias("text"))
        )

    def parse_message(message: Column) -> Column:
        return let(
            F.split(
                F.substr(message, F.lit(len(template.opening) + 1)),
                re.escape(template.role_end),
            ),
            split_turns,
        )

    messages = F.filter(
        F.split(formatted, re.escape(template.closing)), lambda message: message != ""
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Extract and unescape the text covered by each span of the loss mask."""

    def extract_span(data: Column, span: Column) -> Column:
        return F.substr(
            data, span["byte_start"] + 1, span["byte_end"] - span["byte_start"]
        ).cast("string")

    return let(
        formatted.cast("binary"),
        lambda data: F.transform(
            loss_spans, lambda span: template.unescape(extract_span(data, span))
        ),
    )


def _render(turns: Column, template: ChatTemplate, loss_roles: Sequence[str]) -> Column:
    def render_chunk(start: Column) -> Column:
        initial = _render_state(
            F.get(turns, start - 1)["role"],
            F.lit(""),
            F.lit(0),
            F.array().cast(_SPANS_SCHEMA),
        )
        return F.aggregate(
            F.slice(turns, start + 1, _TURNS_PER_CHUNK),
            initial,
            lambda acc, turn: _add_turn(acc, turn, template, loss_roles),
        )

    def merge_chunks(chunks: Column) -> Column:
        formatted = F.concat(F.array_join(chunks["text"], ""), F.lit(template.closing))
        return F.struct(
            formatted.alias("formatted"), _shifted_spans(chunks).alias("loss_spans")
        )

    return let(
        F.transform(
            F.sequence(F.lit(0), F.size(turns) - 1, F.lit(_TURNS_PER_CHUNK)),
            render_chunk,
        ),
        merge_chunks,
    )


def _render_state(
    role: Column, text: Column, char_count: Column, spans: Column
) -> Column:
    """Build the accumulator: the current message's role, and the rendered text with its length and loss spans."""
    return F.struct(
        role.alias("role"),
        text.alias("text"),
        char_count.alias("chars"),
        spans.alias("spans"),
    )


def _add_turn(
    acc: Column, turn: Column, template: ChatTemplate, loss_roles: Sequence[str]
) -> Column:
    """Append the turn to the current message if the role matches; otherwise close it and start a new one."""
    header = F.concat(
        F.when(acc["role"].isNull(), template.opening).otherwise(
            template.closing + template.opening
        ),
        template.escape(turn["role"]),
        F.lit(template.role_end),
    )

    def append(prefix_and_text: Column) -> Column:
        prefix = prefix_and_text[0]
        text = prefix_and_text[1]
        start = acc["chars"] + F.length(prefix)
        byte_start = F.octet_length(acc["text"]) + F.octet_length(prefix)
        end = start + F.length(text)
        span = F.array(
            F.struct(start, end, byte_start, byte_start + F.octet_length(text))
        ).cast(_SPANS_SCHEMA)
        spans = F.when(
            turn["role"].isin(*loss_roles), F.concat(acc["spans"], span)
        ).otherwise(acc["spans"])
        return _render_state(
            turn["role"], F.concat(acc["text"], prefix, text), end, spans
        )

    prefix = F.when(acc["role"] == turn["role"], template.joint).otherwise(header)
    return let(F.array(prefix, template.escape(turn["text"])), append)


def _shifted_spans(chunks: Column) -> Column:
    """Return the spans of all chunks with offsets relative to the start of the conversation."""

    def append_offset(offsets: Column, chunk: Column) -> Column:
        last = F.element_at(offsets, -1)
        return F.concat(
            offsets,
            F.array(
                F.array(
                    last[0] + chunk["chars"], last[1] + F.octet_length(chunk["text"])
                )
            ),
        )

    def shift(span: Column, offset: Column) -> Column:
        char_offset, byte_offset = offset[0], offset[1]
        return F.struct(
            span["start"] + char_offset,
            span["end"] + char_offset,
            span["byte_start"] + byte_offset,
            span["byte_end"] + byte_offset,
        )

    def shift_all(offsets: Column) -> Column:
        return F.transform(
            chunks,
            lambda chunk, i: F.transform(
                chunk["spans"], lambda span: shift(span, offsets[i])
            ),
        )

    return F.flatten(
        let(F.aggregate(chunks, F.expr("array(array(0, 0))"), append_offset), shift_all)
    ).cast(_SPANS_SCHEMA)
