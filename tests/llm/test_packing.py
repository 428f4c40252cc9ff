import os
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from halfstar.llm import tokens
from halfstar.llm.jobs import packed_pieces, resolve_vocabulary_file
from halfstar.llm.packing import (
    assemble_sequences,
    find_best_fill,
    pack_documents,
    plan_slots,
)
from tests.llm.support import DOCUMENTS_SCHEMA, documents, prose, load_sample_table
from tests.support import frame, get_sample_dir

get_encoder = cache(tokens.TextEncoder)


@cache
def library_tokenizer(file):
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text, file=None):
    return (
        library_tokenizer(file or resolve_vocabulary_file())
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def assert_matches_reference_tokenizer(texts, file):
    ids, offsets = get_encoder(file).encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(text, file) for text in texts]


def get_sequence_lengths(pieces):
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert (
        pieces.groupby("sequence_id").length.cumsum() - pieces.length == pieces.offset
    ).all()
    assert pieces.sequence_id.nunique() == pieces.sequence_id.max() + 1
    return pieces.groupby("sequence_id").length.sum().tolist()


FRAGMENTS = [
    *"aZé1٣ \n\t\r.'[@`\0\x1c\x85\xa0\u2003中😀",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_tokenization(texts):
    assert_matches_reference_tokenizer(texts, resolve_vocabulary_file())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cache_eviction_preserves_token_ids_for_each_vocabulary(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 100)
    for seed in (1, 2, 1):
        assert_matches_reference_tokenizer(
            [prose(400, seed), None], os.path.join(os.environ["TOKENIZER_DIR"], name)
        )


@given(st.dictionaries(st.integers(1, 40), st.integers(0, 9)), st.integers(0, 60))
def test_best_fill_is_optimal(counts, capacity):
    subset_sums = {0}
    for length in Counter(counts).elements():
        subset_sums |= {
            total + length for total in subset_sums if total + length <= capacity
        }
    fill = find_best_fill(counts, capacity)
    assert fill <= Counter(counts) and sum(fill.elements()) == max(subset_sums)


@given(
    st.dictionaries(st.integers(1, 32), st.integers(1, 20)), st.sampled_from([0, 3, 32])
)
def test_each_piece_gets_one_non_overlapping_slot(counts, max_slack):
    ranks, occupancy = Counter(), Counter()
    for length, start_rank, end_rank, base_offset, per_sequence in plan_slots(
        counts, 32, max_slack
    ):
        for rank in range(start_rank, end_rank):
            start = (
                base_offset
                + (rank - start_rank) // per_sequence * 32
                + (rank - start_rank) % per_sequence * length
            )
            assert max_slack < 32 or start % 32 + length <= 32
            ranks[length, rank] += 1
            occupancy.update(range(start, start + length))
    assert ranks == Counter(
        (length, rank) for length, count in counts.items() for rank in range(count)
    )
    assert set(occupancy.values()) <= {1}


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            plan_slots(
                {length: 10**12 // length for length in range(1, 1025)}, 1024, 20
            )
        )
        < 10_000
    )


def test_job_packs_every_token_once_with_little_padding(spark):
    pieces = packed_pieces(spark, get_sample_dir("sf0.01")).toPandas()
    texts = load_sample_table("documents", "sf0.01").set_index("doc_id").text
    assert set(pieces.doc_id) == set(texts.index)
    for doc_id, doc_pieces in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*reference_token_ids(texts[doc_id]), 0], "<u4")
        assert [*doc_pieces.start, len(ids)] == [
            0,
            *doc_pieces.length.cumsum(),
        ] and set(doc_pieces.doc_tokens) == {len(ids)}
        assert list(doc_pieces.ids_crc32) == [
            zlib.crc32(chunk) for chunk in np.split(ids, doc_pieces.start[1:])
        ]
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) == 1024 and np.mean(lengths) > 0.995 * 1024


def test_assembled_sequences_preserve_tokens_of_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(30_000, 1)),
        (None, "a b"),
        *[(4, "a" + " a" * 8)] * 20,
    ]
    name_collision_df = frame(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {"length": F.lit(0), "part": F.lit(0)}
    )
    pieces_df = pack_documents(
        name_collision_df,
        resolve_vocabulary_file(),
        capacity=16,
        end_id=7,
        max_padding=0,
    )
    assert set(get_sequence_lengths(pieces_df.toPandas())[:-1]) == {16}
    assembled = (
        assemble_sequences(pieces_df, 16, 99_999).orderBy("sequence_id").collect()
    )
    assert {len(row.ids) for row in assembled[:-1]} == {16 * 4}
    sequences = np.frombuffer(b"".join(row.ids for row in assembled), "<u4")
    expected = Counter(
        token_id for _, text in rows for token_id in [*reference_token_ids(text), 7]
    )
    assert Counter(sequences[sequences != 99_999].tolist()) == expected


def test_documents_are_not_split_when_padding_is_allowed(spark):
    pieces_df = pack_documents(
        documents(spark, ["a" + " a" * 8] * 3),
        resolve_vocabulary_file(),
        capacity=16,
        max_padding=1,
    )
    assert get_sequence_lengths(pieces_df.toPandas()) == [10, 10, 10]


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [
        (sequence_id, 0, length, bytes(4 * length))
        for sequence_id, length in enumerate((3, 4, 15, 16))
    ]
    pieces_df = frame(
        spark, rows, "sequence_id BIGINT, offset BIGINT, length BIGINT, ids BINARY"
    )
    assert [
        len(row.ids) // 4 for row in sorted(assemble_sequences(pieces_df, 16).collect())
    ] == [16, 4, 16, 16]


def test_empty_input(spark):
    assert (
        pack_documents(documents(spark, []), resolve_vocabulary_file()).collect() == []
    )
