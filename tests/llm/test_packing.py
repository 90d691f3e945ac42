"""Tests for tokenisation and packing: token IDs round-trip and sequences are packed efficiently."""

import os
from collections import defaultdict
from math import ceil
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from nearcast.llm import queries
from nearcast.llm.packing import _pack_best_fit, assemble_sequences, pack
from nearcast.llm.tokens import ID_TYPE, tokenize_into_pieces
from tests.helpers import make_df, collect_sorted
from tests.llm.samples import documents, make_text, with_clashing_columns

PIECE_SCHEMA = "doc_id long, piece int, length long"


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows, path, max_length):
    tokenizer, pieces = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece = ids[start : start + max_length]
            pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    return pieces


def count_sequences(packed_df, capacity):
    """Return the number of sequences, asserting that none has a gap or exceeds `capacity`."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "coalesce(length, 0)"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_encoding(spark, scattered, name, by_word):
    rng = Random(1)
    fragments = [
        *" \n\t\x0b\x1c\x85\u00a0\u0301\u200b\0eΣİ漢😀.'1",
        "'s",
        "Word",
        "<|endoftext|>",
        "\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    texts += [None, "", " ", "a " * 15, "a " * 16, "z" * 20_000, make_text(rng, 40_000)]
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    docs_df = with_clashing_columns(documents(spark, rows))
    path = get_tokenizer_path(name)
    assert collect_sorted(
        tokenize_into_pieces(docs_df, path, 1, 16, by_word)
    ) == reference_pieces(rows, path, 16)


def test_best_fit_selects_fullest_bin_with_capacity():
    lengths = Random(2).choices(range(101), k=500)
    bin_sizes = defaultdict(int)
    for length, bin_id, offset in zip(lengths, *_pack_best_fit(lengths, 100)):
        assert (
            offset
            == max(
                (size for size in bin_sizes.values() if size + length <= 100), default=0
            )
            == bin_sizes[bin_id]
        )
        bin_sizes[bin_id] += length


def test_pack_merges_underfull_bins_regardless_of_partitioning(spark, as_if_large):
    rows = [(i // 3, 0, 1 + i // 3 % 4) for i in range(120)]
    packed_df = pack(make_df(spark, rows, PIECE_SCHEMA), 100, node_items=8, fan_in=4)
    assert collect_sorted(packed_df, "doc_id", "piece", "length") == rows
    assert count_sequences(packed_df, 100) <= 4
    shuffled_df = make_df(spark, rows[::-1], PIECE_SCHEMA).repartition(5)
    assert collect_sorted(
        pack(shuffled_df, 100, node_items=8, fan_in=4)
    ) == collect_sorted(packed_df)


def test_pack_emits_unmerged_bins_as_sequences(spark):
    packed_df = pack(
        make_df(spark, [(7, 0, 60)] * 50, PIECE_SCHEMA), 100, node_items=8, fan_in=4
    )
    assert count_sequences(packed_df, 100) == packed_df.count() == 50


def test_handles_edge_cases_and_empty_input(spark):
    pieces_df = make_df(
        spark, [(None, None, None), (None, 0, 10), (1, 0, 0)], PIECE_SCHEMA
    )
    packed_df = pack(
        pieces_df.selectExpr("*", "1 AS row", "2 AS bin", "3 AS offset"), 10
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "row",
        "bin",
        "sequence_id",
        "offset",
    ]
    assert (packed_df.count(), count_sequences(packed_df, 10)) == (3, 1)
    assert pack(queries.tokenize_with_checksums(documents(spark, []))).collect() == []
    with pytest.raises(PythonException, match="from 0 to 9"):
        pack(pieces_df, 9)


def test_pieces_round_trip_through_assembled_sequences(spark):
    rng = Random(3)
    rows = [(i, make_text(rng, rng.randrange(60))) for i in range(60)]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(), 1, 64, by_word=True
    )
    actual = [
        (
            piece.doc_id,
            piece.piece,
            np.frombuffer(sequence.ids, ID_TYPE)[piece.offset :][
                : piece.length
            ].tobytes(),
        )
        for sequence in assemble_sequences(pack(pieces_df, 64)).collect()
        for piece in sequence.pieces
    ]
    assert sorted(actual) == [
        (*piece[:2], piece[4])
        for piece in reference_pieces(rows, get_tokenizer_path(), 64)
    ]


def test_packed_pieces_query_matches_reference_on_sample(spark, sample_dir):
    docs = collect_sorted(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*piece[:4], crc32(piece[4]))
        for piece in reference_pieces(docs, get_tokenizer_path(), 4096)
    ]
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert collect_sorted(packed_df.drop("sequence_id", "offset")) == expected
    assert count_sequences(packed_df, 4096) <= 1 + ceil(
        sum(piece[3] for piece in expected) / 4096
    )
