"""Batch-level toxicity model: windowing, feature extraction, training and scoring."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.gru import Adam, ForwardPass, Weights, init_weights, sigmoid
from tallyhouse.llm.words import (
    BYTE_MASKS,
    WHITESPACE,
    TokenizedTexts,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
)

WINDOW, STRIDE = 40, 32
# Number of top-scoring windows whose contributions are summed into a document's score.
NUM_CANDIDATE_WINDOWS = 4
_SEPARATORS = WHITESPACE + b'.,;:!?"()[]{}'
# Character n-gram lengths in UTF-8 bytes. Words are padded with a space on either side.
_NGRAM_BYTE_LENGTHS = (5, 6, 7, 8)
# Cap on the total weight of a word's n-grams, however many it has.
_MAX_FULL_WEIGHT_NGRAMS = 32
# Each word and n-gram is hashed to two candidate rows of the embedding table.
EMBEDDING_TABLE_SIZE = 1 << 21
_DIMENSIONS, _HIDDEN = 4, 12
_FIXED_POINT_SCALE = 4096
_SCORING_BATCH, _TRAINING_BATCH = 512, 32
_LEARNING_RATE = 0.03
_EMBEDDING_RATE = 0.01
_DROPOUT = 0.1


class WindowedBatch:
    """A batch of lowercased texts, encoded as overlapping windows of batch-local word IDs."""

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedTexts(texts, _SEPARATORS)
        self.codes, self.hashes = pd.factorize(words.hashes().view(np.int64))
        window_counts = (
            np.maximum(words.counts - WINDOW, 0) + STRIDE - 1
        ) // STRIDE + (words.counts > 0)
        self.first_window = counts_to_offsets(window_counts)
        self.rows = np.repeat(np.arange(len(window_counts)), window_counts)
        self.lengths = np.minimum(words.counts[self.rows], WINDOW)
        # Shift the last window back so that it ends at the end of the text.
        offsets = np.minimum(
            concat_ranges(0, window_counts) * STRIDE,
            words.counts[self.rows] - self.lengths,
        )
        self.starts = words.first[self.rows] + offsets
        self.overlaps = np.append(0, (self.starts + self.lengths))[:-1] - self.starts

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two candidate embedding indices and an input slot per distinct word and n-gram.

        Word w uses slot 2w, and its n-grams use slot 2w + 1.
        """
        occurrences = np.empty(len(self.hashes), np.int64)
        occurrences[self.codes] = np.arange(len(self.codes))
        starts = self.words.starts[occurrences] - 1
        padded_lengths = self.words.lengths[occurrences] + 2
        counts = np.maximum(padded_lengths - _NGRAM_BYTE_LENGTHS[0] + 1, 0)
        positions = concat_ranges(starts, counts)
        word_ids = np.repeat(np.arange(len(occurrences)), counts)
        blocks = self.words.eight_bytes(positions)
        remaining = (starts + padded_lengths)[word_ids] - positions
        ngrams = [
            blocks[remaining >= size] & BYTE_MASKS[size] for size in _NGRAM_BYTE_LENGTHS
        ]
        slots = [2 * word_ids[remaining >= size] + 1 for size in _NGRAM_BYTE_LENGTHS]
        hash_halves = splitmix64(
            np.concatenate([self.hashes.view(np.uint64), *ngrams])
        ).view(np.int32)
        embedding_indices = (hash_halves & EMBEDDING_TABLE_SIZE - 1).reshape(-1, 2)
        return embedding_indices, np.concatenate(
            [2 * np.arange(len(occurrences)), *slots]
        )

    def windows(self, window_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ID at each time step of the windows (-1 for padding) and an output mask.

        Words shared with the previous window are context only, and are masked so none counts twice.
        """
        steps = np.arange(WINDOW)[:, None]
        is_word = steps < self.lengths[window_slice]
        word_ids = self.codes.take(self.starts[window_slice] + steps, mode="clip")
        return np.where(is_word, word_ids, -1), is_word & (
            steps >= self.overlaps[window_slice]
        )

    def strongest(self, values: np.ndarray, count: int) -> np.ndarray:
        """Return the indices of each text's top `count` windows by value. Ties go to the first."""
        top_positions = concat_ranges(
            self.first_window[:-1], np.minimum(np.diff(self.first_window), count)
        )
        return np.lexsort((-values, self.rows))[top_positions]

    def window_texts(self, window_indices: np.ndarray) -> pa.Array:
        lengths = self.lengths[window_indices]
        return self.words.joined(
            concat_ranges(self.starts[window_indices], lengths), lengths
        )


@dataclass
class ToxicityModel:
    """A recurrent network over hashed word and character n-gram embeddings.

    A word's input concatenates its own embedding with the sum of its n-gram embeddings and applies
    tanh, so unseen spellings are scored by their subwords. Each word or n-gram uses whichever of
    its two candidate rows has lower `usage` in the training examples, so that a hash collision
    with a toxic term does not make it toxic.
    """

    embeddings: np.ndarray
    usage: np.ndarray
    network: Weights

    @classmethod
    def untrained(
        cls, features: np.ndarray, doc_counts: np.ndarray, log_odds: np.ndarray
    ) -> "ToxicityModel":
        """Create a model with the embeddings of `features` initialised from their toxicity log odds."""
        embeddings = np.zeros((EMBEDDING_TABLE_SIZE, _DIMENSIONS), np.float32)
        embeddings[features, 0], embeddings[features, 1] = (
            0.1 * log_odds,
            0.02 * log_odds,
        )
        usage = np.bincount(features, doc_counts, EMBEDDING_TABLE_SIZE).astype(np.int32)
        network = init_weights(2 * _DIMENSIONS, _HIDDEN, np.random.default_rng(0))
        return cls(embeddings, usage, network | {"hurdle": np.full(1, 4, np.float32)})

    def __getstate__(self) -> tuple:
        """Quantise the tables to 16-bit fixed point, which compresses to a few megabytes per task."""
        scaled = np.rint(self.embeddings.T * _FIXED_POINT_SCALE)
        tables = np.vstack([scaled, self.usage], dtype=np.float32)
        quantised = np.clip(tables, -(2**15), 2**15 - 1, out=tables).astype(
            np.int16, order="C"
        )
        return pa.compress(quantised, "zstd", asbytes=True), self.network

    def __setstate__(self, state: tuple) -> None:
        compressed, self.network = state
        decompressed = pa.decompress(
            compressed,
            2 * EMBEDDING_TABLE_SIZE * (_DIMENSIONS + 1),
            "zstd",
            asbytes=True,
        )
        tables = np.frombuffer(decompressed, np.int16).reshape(-1, EMBEDDING_TABLE_SIZE)
        self.embeddings, self.usage = (
            tables[:-1].T.astype(np.float32, order="C"),
            tables[-1].copy(),
        )
        self.embeddings /= _FIXED_POINT_SCALE

    def logits(self, windowed: WindowedBatch) -> np.ndarray:
        """Return the network's logit for each window."""
        inputs = self._inputs(windowed, *self._features(windowed))
        logits = np.empty(len(windowed.rows))
        for start in range(0, len(logits), _SCORING_BATCH):
            window_slice = slice(start, start + _SCORING_BATCH)
            word_ids, output_mask = windowed.windows(window_slice)
            logits[window_slice] = ForwardPass(
                self.network, inputs.take(word_ids, axis=0), output_mask
            ).logits
        return logits

    def scores(
        self, logits: np.ndarray, text_indices: np.ndarray, count: int
    ) -> np.ndarray:
        """Pool candidate window logits into a toxicity probability for each of `count` texts."""
        return sigmoid(
            np.bincount(text_indices, np.logaddexp(0, logits), count)
            - self.network["hurdle"]
        )

    def first_guess(self, windowed: WindowedBatch) -> np.ndarray:
        """Score each window heuristically from its words' log odds, for use before training."""
        features, slots = self._features(windowed)
        word_scores = np.zeros(len(windowed.hashes), np.float32)
        np.maximum.at(word_scores, slots // 2, self.embeddings[features, 0])
        prefix_sums = np.concatenate(
            [[0], np.cumsum(word_scores[windowed.codes] ** 4, dtype=float)]
        )
        return (
            prefix_sums[windowed.starts + windowed.lengths]
            - prefix_sums[windowed.starts]
        )

    def learn(self, candidates: pa.ListArray, labels: np.ndarray, steps: int) -> None:
        """Minimise cross-entropy on documents given as lists of candidate windows (text, overlap)."""
        rng = np.random.default_rng(len(labels))
        optimiser = Adam(self.network, _LEARNING_RATE, steps)
        # Oversample the minority class, without fully balancing the classes.
        sample_weights = np.bincount(labels)[labels] ** -0.5
        for batch_indices in rng.choice(
            len(labels),
            (steps, _TRAINING_BATCH),
            p=sample_weights / sample_weights.sum(),
        ):
            batch = candidates.take(batch_indices)
            text_indices, (texts, overlaps) = (
                batch.value_parent_indices(),
                batch.flatten().flatten(),
            )
            windowed = WindowedBatch(texts)
            windowed.overlaps = overlaps.to_numpy()
            features, slots = self._features(windowed)
            # Apply dropout to word and n-gram inputs independently, so each is predictive alone.
            keep_mask = (rng.random(2 * len(windowed.hashes)) > _DROPOUT)[slots]
            features = features[keep_mask]
            slots = slots[keep_mask]
            inputs = self._inputs(windowed, features, slots)
            word_ids, output_mask = windowed.windows(slice(None))
            forward = ForwardPass(
                self.network, inputs[word_ids], output_mask, learning=True
            )
            errors = (
                self.scores(forward.logits, text_indices, len(batch))
                - labels[batch_indices]
            ) / len(batch)
            grads, d_steps = forward.gradients(
                errors.astype(np.float32)[text_indices] * sigmoid(forward.logits)
            )
            d_inputs = _sum_by_group(
                word_ids[word_ids >= 0], d_steps[word_ids >= 0], len(inputs)
            ) * (1 - inputs**2)
            d_slots = d_inputs.reshape(-1, _DIMENSIONS)[
                slots
            ] * _compute_feature_weights(slots)
            optimiser.step(grads)
            # Use plain SGD: Adam would update a word seen once as much as a common one, and overfit.
            np.subtract.at(self.embeddings, features, _EMBEDDING_RATE * d_slots)

    def _features(self, windowed: WindowedBatch) -> tuple[np.ndarray, np.ndarray]:
        embedding_indices, slots = windowed.features()
        return (
            np.where(
                np.less_equal(*self.usage[embedding_indices].T), *embedding_indices.T
            ),
            slots,
        )

    def _inputs(
        self, windowed: WindowedBatch, features: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Return one input vector per distinct word, plus a final zero vector for padding."""
        sums = _sum_by_group(
            slots,
            self.embeddings[features] * _compute_feature_weights(slots),
            2 * len(windowed.hashes) + 2,
        )
        return np.tanh(sums).reshape(-1, 2 * _DIMENSIONS)


def _compute_feature_weights(slots: np.ndarray) -> np.ndarray:
    """Return each feature's weight in its slot, scaled down for very long words to limit noise."""
    return np.minimum(_MAX_FULL_WEIGHT_NGRAMS / np.bincount(slots)[slots], 1).astype(
        np.float32
    )[:, None]


def _sum_by_group(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    width = values.shape[1]
    sums = np.zeros(count * width, np.float32)
    np.add.at(
        sums, (groups[:, None] * width + np.arange(width)).ravel(), values.ravel()
    )
    return sums.reshape(count, width)
