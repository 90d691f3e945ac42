"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share the same hash functions and are
interleaved, so each slot holds one bit per language, and ANDing an n-gram's slots gives a bitmask of
the languages that contain it. A text's hits are counted per language and corrected for each filter's
false positive rate, and the language with the highest count is predicted.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearcast.llm.batches import (
    Ragged,
    to_code_points,
    limit_arrow_batches,
    splitmix64,
    split_batches,
)
from nearcast.llm.corpus import select_id_and_text, sample_training_docs
from nearcast.scratch import materialize

UNDETERMINED = "und"
# Size limit for the broadcast filters, which use one bit per slot per language.
MAX_FILTER_BYTES = 128 << 20

_SPACE = ord(" ")
_SLICE_BYTES = 128 << 10
_PART_LETTERS = 512 << 10
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class BloomFilterConfig:
    """Bloom filter settings: n-gram lengths (`orders`), 2 ** `slot_bits` slots, and `probes` hashes per n-gram."""

    orders: Sequence[int] = (1, 3, 5)
    slot_bits: int = 21
    probes: int = 3

    def __post_init__(self):
        if self.slot_bits * self.probes > 64:
            raise ValueError("the probes are cut from one 64-bit hash")

    def slots(self, ngram_hashes: np.ndarray) -> Iterator[np.ndarray]:
        return (
            (ngram_hashes >> probe * self.slot_bits) & (2**self.slot_bits - 1)
            for probe in range(self.probes)
        )


@dataclass(frozen=True)
class LanguageFilters:
    """Language i uses bit i % 8 of each byte in `planes.value[i // 8]`, with error rate `false_positives[i]`."""

    languages: Sequence[str]
    shape: BloomFilterConfig
    planes: Broadcast
    false_positives: np.ndarray


def fit_language_filters(
    docs: DataFrame,
    per_language: int = 2_000,
    min_share: float = 0.2,
    shape: BloomFilterConfig = BloomFilterConfig(),
) -> LanguageFilters:
    """Fit Bloom filters on the `text` and `lang` of up to `per_language` full documents per language.

    An n-gram is added to a language's filter if its relative frequency is at least `min_share` times its
    highest in any language, which excludes quotations and foreign boilerplate. Rows with a null id or
    language, or without letters, are ignored. Duplicate ids are counted once.
    """
    spark = docs.sparkSession
    sample = sample_training_docs(
        docs,
        docs.select("doc_id", docs["lang"].cast("string").alias("label")),
        per_language,
    )
    batch_counts = sample.mapInArrow(
        partial(_count_ngrams, orders=shape.orders),
        "label string, gram long, uses long",
    )
    counts = materialize(
        batch_counts.groupBy("label", "gram").agg(F.sum("uses").alias("uses"))
    )

    max_languages = 8 * (MAX_FILTER_BYTES >> shape.slot_bits)
    totals = (
        counts.groupBy("label")
        .agg(F.sum("uses").alias("total"))
        .orderBy("label")
        .limit(max_languages + 1)
        .toArrow()
    )
    if totals.num_rows > max_languages:
        raise ValueError(
            f"filters of 2 ** {shape.slot_bits} slots allow at most {max_languages} languages"
        )
    indexed_totals = spark.createDataFrame(
        totals.append_column("number", pa.array(range(totals.num_rows), pa.int32()))
    )
    frequency = F.col("uses") / F.col("total")
    language_ngrams = (
        counts.join(F.broadcast(indexed_totals), "label")
        .withColumn(
            "belongs",
            frequency >= min_share * F.max(frequency).over(Window.partitionBy("gram")),
        )
        .where("belongs")
    )
    planes = _build_bit_planes(language_ngrams, totals.num_rows, shape)
    bits_set = np.ravel(
        [np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in planes]
    )[: totals.num_rows]
    false_positive_rates = (bits_set / (2**shape.slot_bits + 1)) ** shape.probes
    return LanguageFilters(
        totals["label"].to_pylist(),
        shape,
        spark.sparkContext.broadcast(planes),
        false_positive_rates,
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each document's language, returning `doc_id`, `lang_pred` and `score`.

    The score is the top language's margin, as a fraction of the n-grams the runner-up does not match.
    Ties score 0 and resolve to the first language by name. Null texts and texts without letters are
    labeled `und` with score 0, as are all texts if no language was fitted. Each input row produces one
    output row, even with a null or duplicate id, and empty input produces empty output. Predictions
    depend only on the text, which is never truncated.
    """
    limit_arrow_batches(docs.sparkSession)
    return select_id_and_text(docs).mapInArrow(
        partial(_classify_batches, filters),
        "doc_id long, lang_pred string, score double",
    )


def _build_bit_planes(
    language_ngrams: DataFrame, n_languages: int, shape: BloomFilterConfig
) -> np.ndarray:
    """Build the bit planes in Spark, packing eight slots into each 64-bit word, and collect them to the driver."""
    n_slots = 2**shape.slot_bits
    probes = [
        F.shiftright("gram", probe * shape.slot_bits).bitwiseAND(n_slots - 1)
        for probe in range(shape.probes)
    ]
    words = (
        language_ngrams.select("number", F.explode(F.array(*probes)).alias("slot"))
        .selectExpr(f"(number div 8 * {n_slots} + slot) * 8 + number % 8 AS bit")
        .groupBy(F.expr("bit div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros((n_languages + 7) // 8 * n_slots // 8, "<i8")
    bitset[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitset.view(np.uint8).reshape(-1, n_slots)


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    is_letter = _LetterTable()
    for batch in split_batches(batches):
        for label in batch["label"].unique():
            letters = _normalize_letters(
                batch["text"].filter(pc.equal(batch["label"], label)), is_letter
            )
            for ngrams in _hash_ngrams(letters, orders):
                distinct, counts = np.unique(ngrams.values, return_counts=True)
                yield pa.record_batch(
                    {
                        "label": pa.repeat(label, len(distinct)),
                        "gram": distinct,
                        "uses": counts,
                    }
                )


def _classify_batches(
    filters: LanguageFilters, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*filters.languages, UNDETERMINED])
    is_letter = _LetterTable()
    for batch in split_batches(batches, _SLICE_BYTES):
        hits, n_ngrams = _count_filter_hits(
            _normalize_letters(batch["text"], is_letter), filters
        )
        # Correct for n-grams that are absent from a language but still hit at its filter's false positive rate.
        corrected = np.maximum(
            (hits - n_ngrams[:, None] * filters.false_positives)
            / (1 - filters.false_positives),
            0,
        )
        corrected = np.pad(corrected, ((0, 0), (0, 2))).round(6)
        second_best, best = np.sort(corrected, axis=1)[:, -2:].T
        score = np.clip(
            (best - second_best) / np.maximum(n_ngrams - second_best, 1), 0, 1
        )
        label_idx = np.where(
            n_ngrams > 0, corrected.argmax(axis=1), len(filters.languages)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(label_idx),
                "score": score,
            }
        )


def _count_filter_hits(
    letters: Ragged, filters: LanguageFilters
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hit count per Bloom filter and its total n-gram count."""
    n_texts = len(letters.lengths)
    planes = filters.planes.value
    hits = np.zeros((n_texts, len(planes), 8))
    n_ngrams = np.zeros(n_texts)
    for ngrams in _hash_ngrams(letters, filters.shape.orders):
        n_ngrams += ngrams.lengths
        slots, bins = list(filters.shape.slots(ngrams.values)), ngrams.rows() * 256
        for i, plane in enumerate(planes):
            masks = np.bitwise_and.reduce([plane[probe_slots] for probe_slots in slots])
            hits[:, i] += (
                np.bincount(bins + masks, minlength=n_texts * 256).reshape(n_texts, 256)
                @ _BYTE_TO_BITS
            )
    return hits.reshape(n_texts, -1)[:, : len(filters.languages)], n_ngrams


class _LetterTable:
    """Lookup table that checks whether code points are letters, growing on demand."""

    def __init__(self):
        self._table = np.zeros(0, bool)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        if (max_code_point := int(code_points.max(initial=0))) >= len(self._table):
            characters = np.arange(
                min(2 * max_code_point, sys.maxunicode) + 1, dtype="<u4"
            ).view("<U1")
            self._table = np.strings.isalpha(characters)
        return self._table[code_points]


def _normalize_letters(texts: pa.Array, is_letter: _LetterTable) -> Ragged:
    """Normalize each text to lowercase letter runs surrounded by single spaces, or one space if it has no letters."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    code_points = to_code_points(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    letter_mask = is_letter(code_points.values)
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask[code_points.bounds[:-1]] = True
    return Ragged(
        np.where(letter_mask, code_points.values, _SPACE), code_points.bounds
    ).where(keep_mask)


def _hash_ngrams(letters: Ragged, orders: Sequence[int]) -> Iterator[Ragged]:
    """Yield each text's n-gram hashes in bounded chunks, one order at a time. Space unigrams are excluded."""
    for start in range(0, len(letters.values), _PART_LETTERS):
        overlap_start = max(start - max(orders) + 1, 0)
        code_points = letters.values[overlap_start : start + _PART_LETTERS].astype(
            np.uint64
        )
        offsets = np.clip(letters.bounds - overlap_start, 0, len(code_points))
        positions = Ragged(code_points, offsets).positions()
        # Skip n-grams that end in the overlap; the previous chunk already emitted them.
        positions[: start - overlap_start] = -1
        rolling_hash = np.ones(len(code_points), np.uint64)
        for order in range(1, max(orders) + 1):
            rolling_hash = (
                np.roll(rolling_hash, 1) * np.uint64(0x9E3779B97F4A7C15) + code_points
            )
            if order in orders:
                ngrams = Ragged(rolling_hash, offsets).where(
                    (positions >= order - 1) & ((order > 1) | (code_points != _SPACE))
                )
                yield Ragged(splitmix64(ngrams.values).view(np.int64), ngrams.bounds)
