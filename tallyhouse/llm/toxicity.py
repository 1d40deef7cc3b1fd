"""Document toxicity scoring with a recurrent network over overlapping text windows.

Labels apply to whole documents, not windows (multiple-instance learning), so training alternates:
executors select the top-scoring windows of each document, and the network trains on those. A score
depends only on a document's top windows, so a long benign text cannot dilute a toxic passage.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lower, xxhash64

from tallyhouse.llm.documents import select_texts
from tallyhouse.llm.gru import sigmoid
from tallyhouse.llm.toxicity_model import (
    EMBEDDING_TABLE_SIZE,
    NUM_CANDIDATE_WINDOWS,
    WindowedBatch,
    ToxicityModel,
)
from tallyhouse.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    split_batches,
)
from tallyhouse.sources.scratch import short_lived_scratch, stage

# Prior log odds that a word or n-gram is associated with the label.
_FEATURE_PRIOR_LOG_ODDS = -12.0
_MINHASH_SCHEMA = (
    "toxic int, least bigint, witnesses array<struct<text: string, overlap: bigint>>"
)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 3000,
    refinements: int = 3,
    steps: int = 100,
) -> ToxicityModel:
    """Fit the model to `labels` (doc_id, toxic 0 or 1), using the text as the only input.

    Samples at most `examples_per_class` labelled documents per class by hash. Each of the
    `refinements` rounds collects only a few windows per document to the driver and runs `steps`
    gradient steps. Null labels and documents without words or a doc_id are ignored, and conflicting
    labels resolve to toxic. If either class has no examples, the model flags nothing as toxic.
    """
    with short_lived_scratch(docs.sparkSession):
        examples = stage(
            _select_training_examples(docs, labels, examples_per_class),
            "toxicity-examples",
        )
        class_sizes = dict(examples.groupBy("toxic").count().collect())
        if len(class_sizes) < 2:
            return ToxicityModel.untrained(*np.zeros((3, 0), int))
        model = ToxicityModel.untrained(
            *_compute_feature_log_odds(examples, class_sizes)
        )
        for refinement in range(refinements):
            select_windows = partial(
                _select_top_windows, model=model, trained=refinement > 0
            )
            selected = examples.mapInArrow(select_windows, _MINHASH_SCHEMA).toArrow()
            selected = selected.sort_by(
                [("toxic", "ascending"), ("least", "ascending")]
            )
            model.learn(
                selected["witnesses"].combine_chunks(),
                selected["toxic"].to_numpy(),
                steps,
            )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score (0 to 1), n_windows and worst_window (top-scoring window) for each row.

    Texts are never truncated. A null text or one without words scores 0 and has a null
    worst_window. Ties go to the first window. Duplicate rows and rows without a doc_id are scored
    like any other. Other columns are ignored, and empty input gives empty output.
    """

    def score_batches(batches: Iterable) -> Iterator:
        for batch in split_batches(batches, 4 << 20):
            windowed = WindowedBatch(batch["text"])
            logits = model.logits(windowed)
            candidates = windowed.strongest(logits, NUM_CANDIDATE_WINDOWS)
            worst = windowed.strongest(logits, 1)
            scores = model.scores(
                logits[candidates], windowed.rows[candidates], len(batch)
            )
            is_empty = windowed.words.counts == 0
            worst_indices = pa.array(np.cumsum(~is_empty) - 1, mask=is_empty)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": np.where(is_empty, 0.0, scores),
                    "n_windows": np.diff(windowed.first_window),
                    "worst_window": windowed.window_texts(worst).take(worst_indices),
                }
            )

    schema = "doc_id bigint, score double, n_windows bigint, worst_window string"
    return _lowered(docs).mapInArrow(score_batches, schema)


def _lowered(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select("doc_id", lower("text").alias("text"))


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Sample labelled texts, dropping near-duplicates that would make all their words look toxic."""
    max_label = F.max((col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(max_label)
    )
    clean, toxic = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(per_class)
        for label in (0, 1)
    )
    labelled = select_texts(docs).join(broadcast(clean.union(toxic)), "doc_id")
    lowercased = labelled.select("toxic", lower("text").alias("text"))
    hashed = lowercased.mapInArrow(
        _add_min_shingle_hash, "toxic int, text string, least bigint"
    )
    return hashed.groupBy("toxic", "least").agg(F.min("text").alias("text"))


def _add_min_shingle_hash(batches: Iterable) -> Iterator:
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        min_hashes = np.zeros(len(batch), np.uint64)
        np.add.at(min_hashes, words.text_numbers(), words.hashes())
        shingle_starts, text_indices = words.windows(5)
        np.minimum.at(min_hashes, text_indices, words.gram_hashes(5)[shingle_starts])
        hashed = batch.append_column("least", pa.array(min_hashes.view(np.int64)))
        yield hashed.filter(pa.array(WindowedBatch(batch["text"]).words.counts > 0))


def _compute_feature_log_odds(
    examples: DataFrame, class_sizes: dict[int, int]
) -> tuple[np.ndarray, ...]:
    """Return the embedding indices in use, their document frequencies and their log odds.

    The result collected to the driver is bounded by the size of the embedding table.
    """
    counts = (
        examples.mapInArrow(_count_features, "feature int, toxic int, clean int")
        .groupBy("feature")
        .agg(*(F.sum(name).cast("int").alias(name) for name in ("toxic", "clean")))
        .toArrow()
    )
    features, toxic, clean = (column.to_numpy() for column in counts.columns)
    return (
        features,
        toxic + clean,
        expected_log_odds(toxic, clean, class_sizes[1], class_sizes[0]),
    )


def expected_log_odds(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, n_toxic: int, n_clean: int
):
    """Return each feature's smoothed log odds, weighted by the probability that it is informative."""

    def log_likelihood(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
        total = np.maximum(positives + negatives, 1)
        return sum(n * np.log(np.maximum(n, 1) / total) for n in (positives, negatives))

    gain = (
        log_likelihood(toxic_counts, clean_counts)
        + log_likelihood(n_toxic - toxic_counts, n_clean - clean_counts)
        - log_likelihood(n_toxic, n_clean)
    )
    smoothing = 1 / (n_toxic + n_clean)
    odds = (toxic_counts / n_toxic + smoothing) / (clean_counts / n_clean + smoothing)
    return np.log(odds) * sigmoid(gain + _FEATURE_PRIOR_LOG_ODDS)


def _count_features(batches: Iterable) -> Iterator:
    """Count the toxic and clean texts that use each embedding, per partition."""
    doc_counts = np.zeros((EMBEDDING_TABLE_SIZE, 2), np.int32)
    for batch in split_batches(batches):
        windowed = WindowedBatch(batch["text"])
        batch_size = len(batch)
        features, slots = windowed.features()
        features = features[np.argsort(slots)].ravel().astype(np.int64)
        counts = 2 * np.bincount(slots // 2)
        word_ids, text_indices = _deduplicate_pairs(
            windowed.codes, windowed.words.text_numbers(), batch_size
        )
        text_features = features[
            concat_ranges(counts_to_offsets(counts)[word_ids], counts[word_ids])
        ]
        text_features, text_indices = _deduplicate_pairs(
            text_features, np.repeat(text_indices, counts[word_ids]), batch_size
        )
        np.add.at(
            doc_counts.ravel(),
            2 * text_features + batch["toxic"].to_numpy()[text_indices],
            np.int32(1),
        )
    used = np.flatnonzero(doc_counts.any(axis=1)).astype(np.int32)
    yield pa.record_batch(
        {"feature": used, "toxic": doc_counts[used, 1], "clean": doc_counts[used, 0]}
    )


def _deduplicate_pairs(
    values: np.ndarray, text_indices: np.ndarray, batch_size: int
) -> tuple:
    pairs = np.sort(values * batch_size + text_indices)
    return np.divmod(pairs[find_run_starts(pairs)], batch_size)


def _select_top_windows(
    batches: Iterable, model: ToxicityModel, trained: bool
) -> Iterator:
    for batch in split_batches(batches, 4 << 20):
        windowed = WindowedBatch(batch["text"])
        window_scores = (
            model.logits(windowed) if trained else model.first_guess(windowed)
        )
        top_indices = windowed.strongest(window_scores, NUM_CANDIDATE_WINDOWS)
        fields = [windowed.window_texts(top_indices), windowed.overlaps[top_indices]]
        candidates = pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(windowed.rows[top_indices])),
            pa.StructArray.from_arrays(fields, ["text", "overlap"]),
        )
        yield batch.select(["toxic", "least"]).append_column("witnesses", candidates)
