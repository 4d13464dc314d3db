"""Tests for PII detection and redaction. All identifiers are synthetic; the card number is a standard test number."""

import re
import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cornerlot.llm import queries
from cornerlot.llm.deobfuscation import Deobfuscator
from cornerlot.llm.pii import PII_KINDS, find_pii, find_spans, redact_pii
from cornerlot.llm.tables import load
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, with_clashing_columns

DEOBFUSCATOR = Deobfuscator()


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits)) % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"ab_@.+- ()\n0129é",
    "255",
    "256",
    "007",
    ".1",
    "4111 1111 1111 1111",
    "+1 555 010 9999",
    "a@b.c",
    " at ",
    " dot ",
    "[at]",
    " (dot) ",
    "[.]",
    "one",
    "two ",
    "plus ",
    "com",
    "\u200b",
    "а",
    "１",
    "🙂",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_spans_match_brute_force_and_all_spans_are_in_bounds(text):
    spans = find_spans(text, DEOBFUSCATOR)
    assert [span[:3] for span in spans if not span.disguised] == brute_force(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo.doe [at] example [dot] org"),
        ("email", "jo(AT)example(.)co(dot)uk"),
        ("email", "jo at example dot com"),
        ("email", "jo dot doe AT mail DOT example DOT org"),
        ("email", "jo.doe42 at example.com"),
        ("email", "jo @ example . com"),
        ("email", "jo@example dot museum"),
        ("email", "jо＠ехаmрlе．соm"),
        ("email", "j\u200bo@\u200bexam\u00adple.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "192 dot 0 dot 2 dot 17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "١٩٢.٠.٢.١٧"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "４１１１\u00a0１１１１–１１１１–１１１１"),
        ("phone", "plus one five five five, zero one zero, nine nine nine nine"),
        ("phone", "＋1 (555) 010-𝟗𝟗𝟗𝟗"),
    ],
)
def test_obfuscated_identifiers_map_to_original_offsets(kind, disguised):
    prefix = "🙂 two\u200b (dot) саts wrote: "
    spans = find_spans(f"{prefix}{disguised}; seven [at] noon", DEOBFUSCATOR)
    assert spans == [(kind, len(prefix), len(prefix) + len(disguised), True)]


@pytest.mark.parametrize(
    "text",
    [
        "look at example.com",
        "meet at nine dot",
        "someone phoned at the dot of one",
        "one or two, three",
        "v 1.2.3 at home. In it",
    ],
)
def test_no_false_positives_in_ordinary_sentences(text):
    assert find_spans(text, DEOBFUSCATOR) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "+1 ",
        "a dot ",
        " at a.b",
        "one ",
        " ",
        "[at]",
        "a@",
        "@a.bc ",
        "а",
    ],
)
def test_long_repetitive_texts_take_linear_time(unit):
    start_time = time.process_time()
    assert find_spans(unit * 100_000 + " @ 1; a@b.c", DEOBFUSCATOR)[-1].kind == "email"
    assert time.process_time() - start_time < 20


def test_query_matches_brute_force(spark, data_dir):
    expected = []
    for doc_id, text in (
        load(spark, data_dir, "documents").select("doc_id", "text").collect()
    ):
        spans = brute_force(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert_same_rows(queries.personal_data(spark, data_dir), expected)


def test_redaction_preserves_non_pii_text_rows_and_columns(spark):
    redactions = {
        "é a@b.org, jo [at] b [dot] org and 192.0.2.1.": "é [EMAIL], [EMAIL] and [IP].",
        "+1 192.168.100.200 x": "[PHONE] x",
        "4111111111111111@b.org": "[EMAIL]",
    }
    rows = [(None, text) for text in (*EDGE_CASE_TEXTS, *redactions, *redactions)]
    redacted_df = redact_pii(with_clashing_columns(create_documents_df(spark, rows)))
    assert_same_rows(
        redacted_df.select("text", "_computed"),
        [(redactions.get(text, text), "own") for _, text in rows],
    )
    assert find_pii(create_documents_df(spark, [])).collect() == []
