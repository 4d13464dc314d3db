"""Tests for chat formatting. All chat turns are synthetic."""

from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from cornerlot.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from cornerlot.llm.queries import conversation_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan, with_clashing_columns


def create_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )


def collect_decoded(formatted_df, template=DEFAULT_TEMPLATE):
    text = F.col("formatted")
    spans = F.col("loss_spans")
    decoded_columns = {
        "turns": parse_turns(text, template),
        "learned": extract_loss_texts(text, spans, template),
    }
    return formatted_df.withColumns(decoded_columns).collect()


def test_merges_consecutive_same_role_turns_into_one_message(spark):
    rows = [
        (1, 2, "assistant", "ß🙂"),
        (1, 0, "user", "hi </s>"),
        (1, 1, "assistant", "yes"),
        (1, 3, "user", ""),
    ]
    (row,) = format_conversations(create_turns_df(spark, rows)).collect()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>hi <\\/s><|im_end|>"
        "<|im_start|>assistant<|im_sep|>yes<|im_more|>ß🙂<|im_end|>"
        "<|im_start|>user<|im_sep|><|im_end|>"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "yes",
        "ß🙂",
    ]
    encoded = row.formatted.encode()
    assert [
        encoded[span.byte_start : span.byte_end].decode() for span in row.loss_spans
    ] == ["yes", "ß🙂"]


@pytest.mark.parametrize(
    "template",
    [
        DEFAULT_TEMPLATE,
        ChatTemplate("{role ", "{says}", "{and}", "{end}", ("$1", "<s>")),
    ],
)
def test_text_and_roles_round_trip_without_control_token_injection(spark, template):
    fragments = [
        *template.controls,
        "<",
        "\\",
        "|im_end|>",
        "/s>",
        "[",
        "{",
        "end}",
        "<\\/s>",
        "$1",
        "\n",
    ]
    texts = [
        "".join(parts) for parts in product(fragments, ["", "\\", "\\\\"], fragments)
    ] + list(EDGE_CASE_TEXTS)
    rows = [
        (1, n, ("user", "assistant", "assistant", text)[n % 4], text)
        for n, text in enumerate(texts)
    ]
    (row,) = collect_decoded(
        format_conversations(create_turns_df(spark, rows[::-1]), template), template
    )

    assert [tuple(turn) for turn in row.turns] == [
        (role or "", text or "") for _, _, role, text in rows
    ]
    assert row.learned == [
        text or "" for _, _, role, text in rows if role == "assistant"
    ]
    assert not any(control in row.formatted for control in template.reserved)
    assert row.formatted.count(template.opening) + row.formatted.count(
        template.joint
    ) == len(rows)
    encoded = row.formatted.encode()
    assert all(
        row.formatted[s.start : s.end].encode() == encoded[s.byte_start : s.byte_end]
        for s in row.loss_spans
    )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (None, 5, None, None),
    ]
    actual = collect_decoded(
        format_conversations(with_clashing_columns(create_turns_df(spark, rows)))
    )
    assert {row.conv_id: [turn.text for turn in row.turns] for row in actual} == {
        1: ["a", "a", "b", "last"],
        None: [""],
    }
    assert format_conversations(create_turns_df(spark, [])).collect() == []


def test_formats_large_conversation_in_parts(spark):
    turns_df = spark.range(20_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    parts = sorted(
        collect_decoded(format_conversations(turns_df, turns_per_part=3000)),
        key=lambda row: row.part,
    )
    (unsplit,) = collect_decoded(format_conversations(turns_df))
    assert len(parts) == 7
    assert (
        [text for part in parts for text in part.learned]
        == unsplit.learned
        == list(map(str, range(20_000)))
    )


def test_digests_use_one_shuffle_and_no_python_udfs(spark):
    digests_df = conversation_digests(
        create_turns_df(spark, [(4, 0, "user", "q"), (4, 1, "assistant", "é[INST]")])
    )
    (row,) = digests_df.collect()
    assert (row.n_turns, row.loss_chars) == (2, 7)
    assert (
        row.turns_sha256 == sha256("user\nq\nassistant\né[INST]\n".encode()).hexdigest()
    )
    assert row.loss_sha256 == sha256("é[INST]".encode()).hexdigest()
    assert get_physical_plan(digests_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(digests_df)


@pytest.mark.parametrize("closing", ["<", "<a<", "<a\\", "<s>x", "<s>"])
def test_rejects_ambiguous_templates(closing):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(closing=closing)
