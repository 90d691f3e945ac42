"""Toxicity classification by compression distance.

One Zstandard dictionary is trained on toxic text and one on ordinary text. Each text is split into
windows, and each window is compressed with both. A window's gain is the number of bytes that the toxic
dictionary saves. The gain threshold for a toxic window, and the logistic regression that maps a text's
windows to a probability, are calibrated on held-out documents.

Toxic text is mostly ordinary words, whose chance matches would outweigh the few informative ones. So
each word and each stem is hashed to an eight-byte code before compression, which prevents partial
matches, and words that are similarly frequent in both classes are removed from the training text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcast.llm.batches import (
    Ragged,
    lengths_to_offsets,
    hash_strings,
    limit_arrow_batches,
    to_ragged_array,
    release_memory,
    splitmix64,
    split_batches,
    split_words,
    iter_text_slices,
)
from nearcast.llm.corpus import select_id_and_text, text_or_empty, sample_training_docs
from nearcast.scratch import cached

_CODE_BYTES = 8
_STEM_LETTERS = 5
_NUM_FOLDS = 4
_TEXTS_PER_CALL = 256
_MIN_SAMPLES = 8
# A code is discriminative if it is this many times as frequent in one class and the difference is significant.
_MIN_FREQUENCY_RATIO = 8


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the two dictionaries, and the number of codes in a window."""

    toxic: bytes
    ordinary: bytes
    window: int

    def gains(self, codes: Ragged) -> Ragged:
        """Return, per text, each window's compressed size with the ordinary dictionary minus that with the toxic one."""
        offsets = lengths_to_offsets(-(-codes.lengths // self.window))
        window_indices, positions = np.divmod(codes.positions(), self.window)
        # Zstandard does not look for matches in the last bytes of its input, so zero-pad every window.
        windows = np.zeros((offsets[-1], self.window + 3), "<u8")
        windows[np.repeat(offsets[:-1], codes.lengths) + window_indices, positions] = (
            codes.values
        )
        frames = windows.view(f"V{windows.shape[1] * _CODE_BYTES}").ravel().tolist()
        return Ragged(
            _compressed_lengths(frames, self.ordinary)
            - _compressed_lengths(frames, self.toxic),
            offsets,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A window is toxic if its gain is at least `threshold` bytes; `weights` are the logistic regression coefficients."""

    dictionaries: CompressionDictionaries
    threshold: int
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for row_slice in iter_text_slices(texts):
            gains = self.dictionaries.gains(_encode_words(texts[row_slice]))
            scores[row_slice] = _sigmoid(
                _build_features(gains, self.threshold) @ self.weights
            )
        release_memory()
        return pa.array(scores)

    def score(self, text: Column) -> Column:
        """Return the probability that `text` is toxic. `text` must not be null."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return self.probabilities(texts)

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4_000,
    sample_bytes: int = 12 << 20,
    window_size: int = 32,
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has `toxic` 0 or 1 in `labels`.

    At most `sample_rows` whole documents and `sample_bytes` of text are sampled per class, then exact
    and near-duplicates are removed. Null ids and labels are ignored, and duplicate rows count once.
    Without examples of both classes, every text gets the same score.
    """
    labels = (
        labels.select("doc_id", labels["toxic"].cast("int").alias("label"))
        .where("label IN (0, 1)")
        .dropna()
    )
    class_counts = dict(labels.distinct().groupBy("label").count().collect())
    prior = (class_counts.get(1, 0) + 0.5) / (sum(class_counts.values()) + 2)
    model = _calibrate(
        *_deduplicate_sample(
            _collect_sample(
                sample_training_docs(docs, labels, sample_rows), sample_bytes
            )
        ),
        prior,
        window_size,
    )
    release_memory()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the document is toxic.

    The score depends only on the text and covers all of its windows. Null or empty text has no windows and
    gets the lowest possible score. There is exactly one output row per input row, even with null or duplicate ids.
    """
    limit_arrow_batches(docs.sparkSession)
    return select_id_and_text(docs).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below `threshold`, with all columns. Rows are scored independently."""
    limit_arrow_batches(docs.sparkSession)
    return docs.where(model.score(text_or_empty(docs)) < threshold)


def _collect_sample(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect, in `draw` order, the documents that fit a budget of `max_bytes` per label."""
    with cached(sample):
        remaining_bytes = {0: max_bytes, 1: max_bytes}
        selected = []
        for draw, label, size in sorted(
            sample.select("draw", "label", F.octet_length("text")).collect()
        ):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected.append({"draw": draw, "label": label})
        keys = pa.Table.from_pylist(
            selected, pa.schema({"draw": pa.int64(), "label": pa.int32()})
        )
        selected_docs = sample.join(
            F.broadcast(sample.sparkSession.createDataFrame(keys)),
            ["draw", "label"],
            "semi",
        )
        return selected_docs.toArrow().sort_by(
            [("draw", "ascending"), ("label", "ascending")]
        )


def _encode_words(texts: pa.Array) -> Ragged:
    """Hash each lowercased run of letters to a code; long words are followed by a code for their stem."""
    chunks, vocabulary = split_words(texts)
    letter_runs = pc.split_pattern_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM]+")
    words = letter_runs.flatten()
    stems = pc.utf8_slice_codeunits(words, 0, _STEM_LETTERS).dictionary_encode()
    hash_pairs = np.column_stack(
        [
            hash_strings(words),
            hash_strings(stems.dictionary, seed=1)[stems.indices.to_numpy()],
        ]
    )
    keep_mask = pc.utf8_length(words).to_numpy()[:, None] > [0, _STEM_LETTERS]
    chunk_codes = Ragged(
        hash_pairs.ravel(),
        2 * lengths_to_offsets(letter_runs.value_lengths().to_numpy()),
    ).where(keep_mask.ravel())
    codes = to_ragged_array(chunk_codes.to_arrow().take(chunks.values))
    return Ragged(codes.values, codes.bounds[chunks.bounds])


def _deduplicate_sample(
    sample: pa.Table, num_bands: int = 8
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the codes and labels of the first document in each cluster of near-duplicates.

    Words specific to a cluster would otherwise look toxic. Uses MinHash LSH with `num_bands` bands of two hashes.
    """
    multipliers = splitmix64(np.arange(1, 2 * num_bands + 1, dtype=np.uint64))[
        :, None
    ] | np.uint64(1)
    seen, texts, labels = set(), [], []
    for batch in split_batches(sample.to_batches()):
        for codes, label in zip(
            _encode_words(batch["text"]).split(), batch["label"].to_pylist()
        ):
            if len(codes):
                shingles = sum(
                    np.roll(codes, shift) * multipliers[shift] for shift in range(4)
                )
                minhashes = [
                    int((shingles * multiplier).min()) for multiplier in multipliers
                ]
                band_hashes = {
                    first ^ second for first, second in batched(minhashes, 2)
                }
                if seen.isdisjoint(band_hashes):
                    texts.append(codes)
                    labels.append(label)
                seen |= band_hashes
    return texts, np.array(labels, bool)


def _calibrate(
    texts: Sequence[np.ndarray], is_toxic: np.ndarray, prior: float, window_size: int
) -> ToxicityModel:
    """Fit the threshold and logistic regression on out-of-fold gains, then train the dictionaries on all texts."""
    trainer = _DictionaryTrainer(texts, is_toxic, window_size)
    folds = np.arange(len(texts)) * _NUM_FOLDS // max(len(texts), 1)
    out_of_fold_gains = []
    for fold in range(_NUM_FOLDS):
        dictionaries = trainer.train(folds != fold)
        for batch in batched(compress(texts, folds == fold), _TEXTS_PER_CALL):
            out_of_fold_gains += dictionaries.gains(
                _concat_to_ragged(batch, np.uint64)
            ).split()
    gains = _concat_to_ragged(out_of_fold_gains, np.int64)

    # Both classes are sampled up to the same size; these weights restore the true class proportions.
    sample_weights = len(texts) * np.where(
        is_toxic,
        prior / max(is_toxic.sum(), 1),
        (1 - prior) / max((~is_toxic).sum(), 1),
    )
    fits = {
        threshold: _fit_logistic(
            _build_features(gains, threshold), is_toxic, sample_weights, prior
        )
        for threshold in range(2, 2 * _CODE_BYTES)
    }
    threshold = min(fits, key=lambda candidate: fits[candidate][1])
    return ToxicityModel(trainer.train(folds >= 0), threshold, fits[threshold][0])


class _DictionaryTrainer:
    """Trains a pair of dictionaries on any subset of the sample."""

    def __init__(
        self, texts: Sequence[np.ndarray], is_toxic: np.ndarray, window_size: int
    ):
        encoded = pa.chunked_array(texts, pa.uint64()).dictionary_encode().chunks
        self._vocabulary = (
            encoded[-1].dictionary.to_numpy() if encoded else np.zeros(0, np.uint64)
        )
        self._used = _concat_to_ragged(
            [np.unique(text.indices.to_numpy()) for text in encoded], np.int32
        )
        self._toxic, self._window = is_toxic, window_size

    def train(self, train_mask: np.ndarray) -> CompressionDictionaries:
        toxic = train_mask & self._toxic
        ordinary = train_mask & ~self._toxic
        return CompressionDictionaries(
            self._dictionary(toxic, ordinary),
            self._dictionary(ordinary, toxic),
            self._window,
        )

    def _dictionary(
        self, target_mask: np.ndarray, other_mask: np.ndarray, dict_size: int = 4 << 10
    ) -> bytes:
        """Train a dictionary on the texts in `target_mask`, keeping only their discriminative codes."""
        in_target, in_other = (
            np.repeat(mask, self._used.lengths) for mask in (target_mask, other_mask)
        )
        target_counts, other_counts = (
            np.bincount(self._used.values[mask], minlength=len(self._vocabulary))
            for mask in (in_target, in_other)
        )
        discriminative = _is_discriminative(
            target_counts,
            other_counts,
            examples=min(target_mask.sum(), other_mask.sum()),
        )
        vocabulary = self._vocabulary.astype("<u8", copy=False)
        filtered_texts = self._used.where(in_target & discriminative[self._used.values])
        samples = [
            vocabulary[indices].tobytes()
            for indices in filtered_texts.split()
            if len(indices)
        ]
        trained = b""
        if len(samples) >= _MIN_SAMPLES and sum(map(len, samples)) > dict_size:
            trained = zstandard.train_dictionary(
                dict_size, samples, k=64, d=_CODE_BYTES, split_point=1.0
            ).as_bytes()
        # Append any missing codes: the trainer needs enough text, and truncates its best segments to fit a header.
        return trained + b"".join(
            code.tobytes()
            for code in vocabulary[discriminative]
            if code.tobytes() not in trained
        )


def _is_discriminative(
    target_counts: np.ndarray, other_counts: np.ndarray, examples: int
) -> np.ndarray:
    """Return a mask of the codes whose document frequency is much higher in the target class.

    More examples produce more false positives, so the G-test threshold grows with `examples`.
    """
    if not examples:
        return np.zeros(len(target_counts), bool)
    target_share = target_counts.sum() / (target_counts.sum() + other_counts.sum())
    total = np.maximum(target_counts + other_counts, 1)
    terms = (
        observed * np.log(np.maximum(observed, 1) / (total * share))
        for observed, share in (
            (target_counts, target_share),
            (other_counts, 1 - target_share),
        )
    )
    g_threshold = max(10, 3 * np.log(examples))
    return (
        target_counts * (1 - target_share)
        >= _MIN_FREQUENCY_RATIO * other_counts * target_share
    ) & (2 * sum(terms) >= g_threshold)


def _compressed_lengths(frames: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    # Load as raw content so a match costs the same under both dictionaries and only their contents differ.
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary + b"\xff" * 16, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compressor = zstandard.ZstdCompressor(level=5, dict_data=raw_dict)
    return np.fromiter(
        map(len, map(compressor.compress, frames)), np.int64, len(frames)
    )


def _build_features(gains: Ragged, threshold: int) -> np.ndarray:
    """Build each text's features: intercept, square root of the toxic-window fraction, and maximum toxic-window gain."""
    toxic_gains = gains.where(gains.values >= threshold)
    max_gains = np.zeros(len(gains.lengths))
    np.maximum.at(max_gains, toxic_gains.rows(), toxic_gains.values / _CODE_BYTES)
    return np.column_stack(
        [
            np.ones(len(max_gains)),
            np.sqrt(toxic_gains.lengths / np.maximum(gains.lengths, 1)),
            max_gains,
        ]
    )


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray, prior: float
):
    """Return the weights and loss of a logistic fit with non-negative slopes and a weak L2 penalty towards the prior."""
    l2_penalty = 0.01
    prior_weights = np.array([np.log(prior / (1 - prior)), 0.0, 0.0])

    def loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, np.where(is_toxic, -1, 1) * (features @ weights))
        return (
            sample_weights @ log_losses
            + l2_penalty * np.sum((weights - prior_weights) ** 2) / 2
        )

    weights = prior_weights
    for _ in range(30):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (
            sample_weights * (predicted - is_toxic)
        ) + l2_penalty * (weights - prior_weights)
        hessian = features.T * (
            sample_weights * predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(3)
        is_free = (np.arange(3) == 0) | (weights > 0) | (gradient < 0)
        step = np.zeros(3)
        step[is_free] = np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], gradient[is_free]
        )
        weights = min(
            (
                np.maximum(weights - step_size * step, [-np.inf, 0, 0])
                for step_size in (1, 0.3, 0.05, 0)
            ),
            key=loss,
        )
    return weights, loss(weights)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _concat_to_ragged(rows: Sequence[np.ndarray], dtype: type) -> Ragged:
    return Ragged(
        np.concatenate([np.zeros(0, dtype), *rows]),
        lengths_to_offsets(np.array([len(row) for row in rows], int)),
    )
