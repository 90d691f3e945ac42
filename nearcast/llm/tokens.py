"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from nearcast.llm.batches import Ragged, lengths_to_offsets, split_batches, split_words
from nearcast.llm.corpus import select_id_and_text

ID_TYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 256
_SLICE_BYTES = 1 << 20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Return `doc_id`, `piece` (0-based), `start`, `length` and `ids` (packed little-endian uint32) per piece.

    Each document is tokenized and terminated with `end_id`. Only documents longer than `max_length` ids
    are split, into full pieces and a remainder; `start` is the piece's token offset in the document.
    `tokenizer_path` is a JSON file from the `tokenizers` library and only needs to exist on the driver.

    `by_word` encodes each distinct word once per task, which is several times faster. Use it only
    with a tokenizer that is case-insensitive, splits on whitespace and between letters and punctuation,
    and has an end-of-word suffix.

    Null or empty text yields one piece containing only `end_id`. Every input row is a document, even
    with a null or duplicate id. Other columns are ignored, and empty input yields empty output.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    tokenize = partial(
        _tokenize_batches,
        definition=definition,
        end_id=end_id,
        max_length=max_length,
        by_word=by_word,
    )
    return select_id_and_text(docs).mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    max_length: int,
    by_word: bool,
) -> Iterator[pa.RecordBatch]:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in split_batches(batches, _SLICE_BYTES):
        # The tokenizer allocates outside Arrow's memory pool, so it cannot reuse memory the pool retains.
        pa.default_memory_pool().release_unused()
        encoder = encoder or (_CachedWordEncoder if by_word else _TextEncoder)(
            definition.value
        )
        tokens = encoder.encode(batch["text"])
        ids = np.insert(tokens.values, tokens.bounds[1:], end_id)
        doc_lengths = tokens.lengths + 1
        piece_counts = -(-doc_lengths // max_length)
        pieces = Ragged(
            np.repeat(doc_lengths, piece_counts), lengths_to_offsets(piece_counts)
        )
        piece_indices = pieces.positions()
        piece_lengths = np.minimum(
            pieces.values - piece_indices * max_length, max_length
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(pieces.rows()),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_length,
                "length": piece_lengths,
                "ids": _to_binary(Ragged(ids, lengths_to_offsets(piece_lengths))),
            }
        )


class _TextEncoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Ragged:
        return self._encode_all(texts.to_pylist())

    def _encode_all(self, texts: Sequence[str]) -> Ragged:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return Ragged(
            np.fromiter(chain.from_iterable(ids), ID_TYPE),
            lengths_to_offsets(np.fromiter(map(len, ids), np.int64)),
        )


class _CachedWordEncoder(_TextEncoder):
    """Looks words up in a bounded cache and encodes cache misses in batches."""

    def __init__(self, definition: str):
        super().__init__(definition)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError("by_word needs a tokenizer that marks the ends of words")
        vocabulary = map(
            self._tokenizer.id_to_token,
            range(self._tokenizer.get_vocab_size(with_added_tokens=False)),
        )
        self._ends_word = np.array(
            [token.endswith(suffix) for token in vocabulary] + [False]
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> Ragged:
        word_indices, vocabulary = split_words(texts.cast(pa.string()))
        # Splitting "Word," into "word" and "," leaves a third fewer words to encode. This is unsafe beyond
        # Latin-1: a letter can normalise to end in a combining mark, which would be grouped with the punctuation.
        stripped = pc.ascii_rtrim(vocabulary, punctuation)
        is_latin = pc.match_substring_regex(stripped, "^[A-Za-zÀ-ÖØ-öø-ÿ]+$")
        head = pc.if_else(is_latin, pc.ascii_lower(stripped), vocabulary)
        has_tail = pc.and_(is_latin, pc.not_equal(stripped, vocabulary))
        tail = pc.replace_substring_regex(
            pc.if_else(has_tail, vocabulary, None), "^[^[:punct:]]+", ""
        ).fill_null("")
        parts = self._look_up(pa.concat_arrays([head, tail]))
        encoded = pc.binary_join_element_wise(
            parts[: len(head)], parts[len(head) :], b""
        ).take(word_indices.values)
        offsets = (
            lengths_to_offsets(pc.binary_length(encoded).to_numpy())[
                word_indices.bounds
            ]
            // ID_TYPE.itemsize
        )
        return Ragged(
            np.frombuffer(encoded.buffers()[2] or b"", ID_TYPE, offsets[-1]), offsets
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._words, self._ids = self._words[:0], self._ids[:0]
        requested = words.dictionary_encode()
        # The cache is the larger array, so use it as the probe side of the hash lookup.
        match_indices = (
            pc.index_in(self._words, requested.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(requested.dictionary), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        is_alpha = pc.utf8_is_alpha(requested.dictionary).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_alpha, self._encode_plain),
            (~is_alpha, self._encode_all),
        ):
            is_miss = mask & (cache_indices < 0)
            if len(new_words := requested.dictionary.filter(is_miss)):
                cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
                self._words = pa.concat_arrays([self._words, new_words])
                self._ids = pa.concat_arrays(
                    [
                        self._ids,
                        _to_binary(encode(new_words.to_numpy(zero_copy_only=False))),
                    ]
                )
        return self._ids.take(cache_indices[requested.indices.to_numpy()])

    def _encode_plain(self, words: Sequence[str]) -> Ragged:
        """Encode alphabetic words as joined text, then split the ids after each word's single end-of-word token."""
        ids = self._encode_all(
            [" ".join(batch) for batch in batched(words, _WORDS_PER_CALL)]
        ).values
        word_ends = np.flatnonzero(self._ends_word.take(ids, mode="clip")) + 1
        return (
            Ragged(ids, np.concatenate(([0], word_ends)))
            if len(word_ends) == len(words)
            else self._encode_all(words)
        )


def _to_binary(ids: Ragged) -> pa.Array:
    offsets = (ids.bounds * ID_TYPE.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(ids.values)],
    )
