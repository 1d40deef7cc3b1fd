"""Filters out documents whose text statistics are outliers for their language and source."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, sqrt, when

from tallyhouse.llm.documents import (
    null_safe_group_key,
    filter_by_verdicts,
    map_texts,
    row_key,
    text_or_empty,
)
from tallyhouse.llm.mcd import (
    GRID_RESOLUTION,
    fit_reweighted_mcd,
    squared_mahalanobis,
    squared_distance_threshold,
)
from tallyhouse.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    counts_to_offsets,
    to_byte_buffer,
    split_batches,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import stage

SYMBOLS = b"#*$%&|<>"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_REPEAT_WIDTH = 3


def _rate(count: str, denominator: str, step: int = 1) -> str:
    """Build SQL for the cube root of a rate, which makes a skewed rate approximately normal.

    Most texts have a count of 0, which would make the covariance matrix singular. To avoid this,
    a hash of the text adds uniform jitter of up to `step`, the gap to the next possible count.
    """
    jitter = f"pmod(xxhash64(row_key, '{count}'), 1024) / 1024"
    return f"cbrt(({count} + {step} * {jitter}) / ({denominator} + {step}))"


# A document's feature vector. Length is excluded so that long documents are not penalised.
_FEATURE_EXPRESSIONS = (
    "ln(word_chars / n_words)",
    _rate("n_symbols", "word_chars"),
    _rate("n_dup_lines", "n_lines"),
    _rate("n_repeat_words", "n_words", step=2 * _REPEAT_WIDTH),
)


@dataclass(frozen=True)
class QualityRules:
    """Applies two fixed rules, followed by outlier detection within each stratum.

    A document fails the base rules if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of them are in repeated trigrams. The remaining documents are used to fit a
    robust mean and covariance per stratum, tolerating an outlier fraction of up to 1 - `support`.
    A document is kept if its distance has a tail probability of at least `tail` under a normal
    distribution.

    Null or empty texts have no words and fail; long texts are never truncated. A null language or
    source forms its own group, and the only document in a stratum is that stratum's mean. Duplicate
    texts in a stratum count once in the fit and get the same verdict, regardless of doc_id. The
    threshold is inclusive. Other columns are ignored, and empty input gives empty output.
    """

    strata: tuple[str, ...] = ("lang", "source")
    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    tail: float = 1e-9

    def __post_init__(self):
        if self.min_words < 1 or not 0.5 <= self.support < 1:
            raise ValueError(
                "min_words must be at least 1, and the support from 0.5 to below 1"
            )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, row_key, STATISTIC_COLUMNS, base_failed, kept and Mahalanobis distance per row."""
        texts = docs.select(
            "doc_id",
            row_key("text", *self.strata),
            null_safe_group_key(*self.strata).alias("stratum"),
            text_or_empty().alias("text"),
        )
        schema = [
            texts.drop("text").schema.toDDL(),
            *(f"{name} bigint" for name in STATISTIC_COLUMNS),
        ]
        base_failed = expr(
            f"n_words < {self.min_words} "
            f"OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        )
        features = (
            expr(f"rint({feature} * {GRID_RESOLUTION}) / {GRID_RESOLUTION}")
            for feature in _FEATURE_EXPRESSIONS
        )
        text_stats = map_texts(
            texts, _compute_text_statistics, ", ".join(schema)
        ).withColumns(
            {"base_failed": base_failed, "point": when(~base_failed, array(*features))}
        )
        text_stats = stage(text_stats, "text-statistics")

        num_features = len(_FEATURE_EXPRESSIONS)
        points = text_stats.filter("NOT base_failed").select(
            "row_key", "stratum", "point"
        )
        points = stage(points.distinct().drop("row_key"), "quality-points")
        estimates = fit_reweighted_mcd(points, num_features, self.support)
        distance = when(~col("base_failed"), sqrt(squared_mahalanobis(num_features)))
        threshold = sqrt(squared_distance_threshold(self.tail, num_features))
        return lookup_join(text_stats, estimates, ["stratum"], "left").select(
            "doc_id",
            "row_key",
            *STATISTIC_COLUMNS,
            "base_failed",
            coalesce(distance <= threshold, lit(False)).alias("kept"),
            distance.alias("distance"),
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the quality rules, with all their columns."""
        return filter_by_verdicts(
            docs, self.judge(docs), once=False, judged=("text", *self.strata)
        )


def _compute_text_statistics(batches: Iterable) -> Iterator:
    symbol_byte_table = bytes(byte in SYMBOLS for byte in range(256))
    for batch in split_batches(batches):
        words, (data, offsets) = TokenizedTexts(batch["text"]), to_byte_buffer(
            batch["text"]
        )
        word_bytes = np.diff(counts_to_offsets(words.lengths)[words.first])
        statistics = (
            words.counts,
            word_bytes - _count_between(offsets, data & 0xC0 == 0x80),
            _count_between(
                offsets,
                np.frombuffer(data.tobytes().translate(symbol_byte_table), bool),
            ),
            *_count_lines(batch["text"]),
            _count_between(words.first, _repeated_word_mask(words)),
        )
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            [*passthrough.columns, *statistics],
            [*passthrough.column_names, *STATISTIC_COLUMNS],
        )


def _count_between(offsets: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of those duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pa.table(
        {"row": pc.list_parent_indices(line_lists), "line": line_lists.flatten()}
    )
    lines = lines.filter(
        pc.not_equal(pc.ascii_ltrim(lines["line"], WHITESPACE.decode()), "")
    )
    distinct_lines = lines.group_by(["row", "line"], use_threads=False).aggregate([])
    total_counts, distinct_counts = (
        np.bincount(table["row"].to_numpy(), minlength=len(texts))
        for table in (lines, distinct_lines)
    )
    return total_counts, total_counts - distinct_counts


def _repeated_word_mask(words: TokenizedTexts) -> np.ndarray:
    """Flag the words covered by an n-gram that occurs more than once in the same text."""
    ngram_starts, rows = words.windows(_REPEAT_WIDTH)
    keys = words.gram_hashes(_REPEAT_WIDTH)[ngram_starts] + rows.view(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = ngram_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return words.covered(repeated_starts, repeated_starts + _REPEAT_WIDTH)
