import codecs
import random
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cornerlot.llm import queries
from cornerlot.llm.bpe import ByteBpe
from cornerlot.llm.tables import load, tokenizer_file
from cornerlot.llm.transducer import MergeTransducer
from cornerlot.llm.utf8 import Utf8Stream
from cornerlot.llm.words import SPLIT_PATTERN, WordCache
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_prose,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_rank_file(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def reference_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("seed", range(30))
def test_transducer_matches_tiktoken_for_random_ranks(seed):
    rng = random.Random(seed)
    tokens = rng.sample(
        [bytes(word) for size in (2, 3, 4, 5) for word in product(b"ab", repeat=size)],
        25,
    )
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([byte]) for byte in range(256)] + tokens)
    }
    transducer = MergeTransducer(ranks, max_states=5 if seed % 2 else 10_000)
    encode = reference_encoder(ranks, ".+")
    for _ in range(200):
        text = "".join(rng.choices("ab", k=rng.randint(0, 30)))
        assert transducer.encode(text.encode()) == encode(text)


def test_character_classes_match_tiktoken_for_all_assigned_code_points(spark):
    # Each marker merges with the next byte only if the split pattern puts both in the same pre-token.
    tokens = [
        bytes([*marker, byte])
        for marker in (b"", b"a", b"1", b"!")
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(0x110000)))
    )
    texts = [
        "".join(f"a{char}\n1{char}\n!{char}\n" for char in assigned_chars[offset::8])
        for offset in range(8)
    ]
    encoded_df = ByteBpe(ranks).encode(
        create_documents_df(spark, list(enumerate(texts)))
    )
    encode = reference_encoder(ranks)
    assert [row.token_ids == encode(row.text) for row in encoded_df.collect()] == [
        True
    ] * 8


def test_lookahead_is_bounded_for_long_inputs(vocabulary):
    transducer = MergeTransducer(vocabulary.ranks)
    for unit in ("a", "ab", " ", "=", "ha", generate_prose(1, 9).replace(" ", "")):
        assert len(transducer.encode((unit * 20_000).encode())) > 100
    assert transducer.longest_delay() < 4 * max(map(len, vocabulary.ranks))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(" \n\t'sltdE1.é\u00a0\u2003\x1c字", max_size=14), max_size=4))
def test_word_cache_splits_only_at_pattern_boundaries(texts):
    def get_pretoken_lengths(text):
        return list(map(len, regex.findall(SPLIT_PATTERN, text)))

    cache = WordCache(get_pretoken_lengths, max_bytes=100)
    for _ in range(2):
        assert cache.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
            map(get_pretoken_lengths, texts)
        )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"),
            max_size=4,
        ).map(bytes)
    )
)
def test_streaming_decoder_matches_one_shot_decoding(chunks):
    stream = Utf8Stream()
    reference_decoder = codecs.getincrementaldecoder("utf-8")("replace")
    text = ""
    reference_text = ""
    for chunk in chunks:
        text = text + stream.feed(chunk)
        reference_text = reference_text + reference_decoder.decode(chunk)
        assert text.startswith(reference_text)
    assert text + stream.close() == b"".join(chunks).decode(errors="replace")


def test_query_matches_tiktoken(spark, data_dir, vocabulary):
    encode = reference_encoder(vocabulary.ranks)
    expected = []
    for doc_id, text in (
        load(spark, data_dir, "documents").select("doc_id", "text").fillna("").collect()
    ):
        token_ids = encode(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        ]
        expected.append((doc_id, len(token_ids), *digests))
    result_df = queries.bpe_round_trip(spark, data_dir)
    assert_same_rows(result_df.collect(), expected)
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+\s?|\s"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, pattern):
    codec = ByteBpe(vocabulary.ranks, pattern)
    encode = reference_encoder(vocabulary.ranks, pattern)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "𠮷🙂" * 3000,
        "z" * 5000,
        generate_prose(2, 2000) * 400,
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    actual = (
        codec.decode(codec.encode(docs))
        .select("token_ids", "decoded")
        .toArrow()
        .to_pydict()
    )
    assert actual == {
        "token_ids": [encode(text or "") for text in texts],
        "decoded": [text or "" for text in texts],
    }


def test_handles_unknown_ids_truncated_utf8_and_empty_tables(spark, vocabulary):
    a_id = vocabulary.ranks[b"a"]
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    tokens_df = spark.createDataFrame(
        [(None,), ([a_id, -1, None, 2**40],), ([a_id, lead_byte_id],), ([a_id],)],
        "token_ids ARRAY<BIGINT>",
    )
    assert [row.decoded for row in vocabulary.decode(tokens_df).collect()] == [
        "",
        "a" + "�" * 3,
        "a�",
        "a",
    ]
    assert vocabulary.round_trip(create_documents_df(spark, [])).collect() == []
