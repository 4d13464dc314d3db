import json
import random
import zlib
from collections import defaultdict
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cornerlot.llm import packing, queries
from cornerlot.llm.packing import PackingConfig, choose_cuts, pack_documents
from cornerlot.llm.tables import load, tokenizer_file
from cornerlot.llm.tokenizing import equivalent_ranks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_clashing_columns,
)

SMALL_PLAN = PackingConfig(end_id=1, pad_id=7, length=48, shard_bytes=2000)


def reference_encoder(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assert_valid_packing(pieces, texts):
    """Assert that every token of ``texts`` is packed exactly once, in order, into contiguous, nearly full sequences."""
    encode = reference_encoder()
    token_ids = {n: encode(text) for n, text in texts.items()}
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for doc_id, start, length, checksum, doc_tokens, sequence_id, offset, *_ in pieces:
        assert (start, offset, doc_tokens) == (
            doc_offsets[doc_id],
            sequence_lengths[sequence_id],
            len(token_ids[doc_id]),
        )
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        doc_offsets[doc_id] += length
        sequence_lengths[sequence_id] += length
    assert list(doc_offsets.items()) == [
        (n, len(token_ids[n])) for n in sorted(token_ids)
    ]
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.98 * 2048 * len(sequence_lengths)


@pytest.mark.parametrize("seed", range(40))
def test_split_cost_matches_quadratic_dp_optimum(seed):
    rng, length = random.Random(seed), 20
    positions = np.cumsum(
        [0] + [rng.randint(1, rng.choice([3, 20])) for _ in range(60)]
    ).tolist()
    penalty = {position: rng.choice([0, 2, 9, 40]) for position in positions}
    min_cost = {0: 0}
    for end in positions[1:]:
        costs = [
            cost + length - (end - start)
            for start, cost in min_cost.items()
            if end - start <= length
        ]
        min_cost[end] = penalty[end] + min(costs)
    cuts = choose_cuts(positions, list(penalty.values()), length)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= length
    assert (
        sum(length - (end - start) + penalty[end] for start, end in pairwise(cuts))
        == min_cost[positions[-1]]
    )


def test_query_packs_every_token_exactly_once(spark, data_dir):
    texts = dict(load(spark, data_dir, "documents").select("doc_id", "text").collect())
    assert_valid_packing(queries.packed_documents(spark, data_dir).collect(), texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_sequences_preserve_token_order_for_edge_case_rows(spark, name):
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate([*EDGE_CASE_TEXTS, "z" * 3000, generate_prose(1, 4000)]),
    ]
    rows += [
        *[(50, generate_prose(2, 30))] * 40,
        (50, "~ sorts last"),
        (2**63 - 1, "greatest"),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows[::-1]))
    sequences = pack_documents(docs, tokenizer_file(name), SMALL_PLAN).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    packed_ids, encode = [], reference_encoder(name)
    for _, num_tokens, token_bytes, _ in sorted(sequences):
        token_ids = np.frombuffer(token_bytes, "<u4").tolist()
        assert token_ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [7] * (48 - num_tokens)
        )
        packed_ids += token_ids[:num_tokens]
    assert packed_ids == [token for _, text in rows for token in encode(text)]


def test_splits_at_sentence_boundaries_regardless_of_partitioning(spark, monkeypatch):
    docs = create_documents_df(
        spark,
        [(7 * n, "It is one sentence. " * (n % 13) + "The end.") for n in range(300)],
    )
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    config = replace(SMALL_PLAN, shard_bytes=1500)
    baseline_rows = sorted(pack_documents(docs, tokenizer_path, config).collect())
    monkeypatch.setattr(packing, "_TASK_BYTES", 3000)
    assert (
        sorted(pack_documents(docs.repartition(3), tokenizer_path, config).collect())
        == baseline_rows
    )
    last_tokens = {
        int(np.frombuffer(row.token_bytes, "<u4")[row.n_tokens - 1])
        for row in baseline_rows
    }
    assert last_tokens == set(reference_encoder()("."))


def test_rank_merging_is_used_only_when_equivalent():
    tokenizer_config = json.loads(
        Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    assert len(equivalent_ranks(json.dumps(tokenizer_config))) == 50_256
    tokenizer_config["model"]["merges"].reverse()
    assert equivalent_ranks(json.dumps(tokenizer_config)) is None


def test_empty_table(spark):
    assert queries.packed_pieces(create_documents_df(spark, [])).collect() == []
