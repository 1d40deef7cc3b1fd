"""Resample sources to target mixture weights using entropy balancing.

Among all sampling rates (expected copies per document) that satisfy the word count constraints,
this picks the one closest to the prior in KL divergence. The solution is an exponential tilting
of the prior, with one intercept (`tilt`) per source and one slope per feature (`traits`):

    rate = min(max_copies, prior * exp(tilt of the source + slopes . traits))

Tilts and slopes minimise the convex dual, using Newton's method. Each iteration is one aggregation
by source. The per-source block of the Hessian is diagonal, so it is eliminated on the executors,
and the driver only solves a system with one equation per feature.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log1p,
    nullifzero,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import with_pushdown_barrier
from tallyhouse.llm.documents import null_safe_group_key, word_count
from tallyhouse.llm.rounding import copies, with_rounding
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import stage

_MAX_ITERATIONS, _TOLERANCE = 100, 1e-5
# L2 penalty on the slopes. It softens the feature constraints so source targets can always be met.
_RIDGE = 1e-3
# A tilt large enough to put every document of a source at the maximum rate.
_SATURATED = 100.0


@dataclass(frozen=True)
class SourceMixer:
    """Allocates `volume` times the corpus word count across sources in proportion to weight.

    `weigh` adds a `weight` column to a DataFrame of (source, source_size). Each source's target is
    capped at `max_copies` times its size; the excess is redistributed to the others by weight.
    `prior` sets the relative preference for documents within a source. The mix preserves the
    corpus's word-weighted mean of log document length and of any additional numeric features in
    `traits`, such as a language indicator.

    Null or empty text has size 0, and long texts are never truncated. A null source is treated as
    a separate source; a null weight, prior or feature is treated as 0. Rows with the same doc_id
    (including null), source and size are rounded the same way. Other input columns never collide
    with output columns, and empty input produces empty output. Results are deterministic for a
    given `seed`. Infeasible targets, such as when the prior excludes most of a source, raise an
    ArithmeticError.
    """

    weigh: Callable[[DataFrame], DataFrame]
    volume: float = 1.0
    max_copies: int = 2
    prior: Column | None = None
    traits: Sequence[Column] = ()
    seed: int = 0

    def allot(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, source, size, source_size, target, rate and copies for each row.

        source_size and target describe the row's source.
        """
        units = stage(self._units(docs).drop("row"), "mix-units")
        allocated = self._decide(units, units)
        return allocated.select(
            "doc_id", "source", "size", "source_size", "target", "rate", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the resampled corpus: each row, with all columns, repeated `copies` times."""
        full_rows = self._units(docs)
        allocated = self._decide(full_rows, stage(full_rows.drop("row"), "mix-units"))
        return allocated.select("row", explode(array_repeat(lit(0), "copies"))).select(
            "row.*"
        )

    def _units(self, docs: DataFrame) -> DataFrame:
        prior = lit(1.0) if self.prior is None else greatest(self.prior, lit(0.0))
        traits = (coalesce(trait.cast("double"), lit(0.0)) for trait in self.traits)
        units = docs.select(
            struct("*").alias("row"),
            "doc_id",
            "source",
            "text",
            null_safe_group_key("source").alias("key"),
            prior.alias("prior"),
            array(*traits).cast("array<double>").alias("traits"),
        )
        with_size = units.withColumn("size", with_pushdown_barrier(word_count())).drop(
            "text"
        )
        hash_bits = shiftrightunsigned(xxhash64(lit(self.seed), "doc_id", "size"), 12)
        return with_size.withColumns(
            {
                "traits": array_prepend("traits", log1p("size")),
                "luck": (hash_bits + 0.5) / 2.0**52,
            }
        )

    def _decide(self, rows: DataFrame, units: DataFrame) -> DataFrame:
        """Fit rates on the narrow `units`, then add `copies` to `rows` with a per-source lookup."""
        source_sizes = units.groupBy("key", "source").agg(
            F.sum("size").alias("source_size"), expr("sum(size * prior) AS prior_size")
        )
        weighted = self.weigh(stage(source_sizes, "mix-sizes")).drop("source")
        sources = stage(
            weighted.withColumn("weight", expr("greatest(weight, 0D)")), "mix-sources"
        )
        sources, rate = self._balance(units, self._with_targets(sources))
        sampling_plan = with_rounding(units, sources, rate)
        with_rate = lookup_join(rows, sampling_plan, ["key"], like=units).withColumn(
            "rate", rate
        )
        return with_rate.withColumn("copies", copies())

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """Add each source's `target` word count by water-filling.

        The words per unit of weight are raised until uncapped sources absorb the remaining budget.
        """
        cap = self.max_copies * col("source_size")
        weight = col("weight")
        level = 0.0
        while True:
            is_capped = level * weight >= cap
            remaining = self.volume * F.sum("source_size") - F.sum(
                when(is_capped, cap).otherwise(0)
            )
            next_level = sources.agg(
                try_divide(remaining, F.sum(when(~is_capped, weight)))
            ).first()[0]
            if next_level is None or next_level <= level * (1 + 1e-12):
                return sources.withColumn("target", least(level * weight, cap))
            level = next_level

    def _balance(
        self, units: DataFrame, sources: DataFrame
    ) -> tuple[DataFrame, Column]:
        """Return the sources with fitted tilts, and the rate column for units joined to them."""
        traits = _standardise_features(units, 1 + len(self.traits))
        initial_tilt = (
            f"CASE WHEN target >= {self.max_copies} * source_size THEN {_SATURATED} "
            f"ELSE coalesce(ln(try_divide(target, prior_size)), -{_SATURATED}) END AS tilt"
        )
        fixed_cols = ["key", "source_size", "target"]
        sources = sources.selectExpr(*fixed_cols, initial_tilt)
        slopes = np.zeros(len(traits))
        errors, step_size = [np.inf] * 2, 1.0
        for _ in range(_MAX_ITERATIONS):
            rate = self._rate(slopes, traits)
            expected_words = col("size") * rate
            uncapped = when(rate < self.max_copies, expected_words).otherwise(0.0)
            source_stats = (
                lookup_join(units, sources, ["key"])
                .groupBy(*fixed_cols, "tilt")
                .agg(
                    (F.sum(expected_words) - col("target")).alias("excess"),
                    # A fully capped source has zero curvature; fall back so its tilt can still update.
                    coalesce(
                        nullifzero(F.sum(uncapped)), F.sum(expected_words) + 1
                    ).alias("curvature"),
                    array(*(F.sum(expected_words * x) for x in traits)).alias("drift"),
                    array(*(F.sum(uncapped * x) for x in traits)).alias("coupling"),
                    array(
                        *(F.sum(uncapped * x * y) for x in traits for y in traits)
                    ).alias("spread"),
                )
            )
            source_stats = stage(source_stats, "mix-newton")
            slope_step, error = _newton_step(source_stats, slopes)
            if error < _TOLERANCE:
                return sources, rate
            # Full Newton steps can oscillate around the kink where rates reach their cap.
            step_size = (
                max(step_size / 2, 1 / 16)
                if error >= errors[-2]
                else min(step_size * 1.25, 1.0)
            )
            errors.append(error)
            cross_term = _dot(
                slope_step, [col("coupling")[i] for i in range(len(traits))]
            )
            tilt_step = (col("excess") - cross_term) / col("curvature")
            damped_step = step_size * greatest(lit(-1.0), least(tilt_step, lit(1.0)))
            # Round so that the result does not depend on floating-point summation order.
            sources = source_stats.select(
                *fixed_cols, F.round(col("tilt") - damped_step, 8).alias("tilt")
            )
            slopes = np.round(slopes - step_size * slope_step, 8)
        raise ArithmeticError(
            f"no rates were found that meet the targets; {error:.2%} is missing"
        )

    def _rate(self, slopes: np.ndarray, traits: list[Column]) -> Column:
        tilted = col("prior") * exp(col("tilt") + _dot(slopes, traits))
        return least(tilted, lit(float(self.max_copies)))


def _dot(coefficients: np.ndarray, columns: list[Column]) -> Column:
    return sum(float(coef) * column for coef, column in zip(coefficients, columns))


def _standardise_features(units: DataFrame, count: int) -> list[Column]:
    """Return the feature columns scaled to mean 0 and variance 1, weighted by word count."""
    traits = [col("traits")[i] for i in range(count)]
    size = col("size")
    moment_exprs = (
        try_divide(F.sum(size * x**n), F.sum(size)) for x in traits for n in (1, 2)
    )
    moments = (
        np.nan_to_num(np.array(units.agg(*moment_exprs).first(), float))
        .round(8)
        .reshape(-1, 2)
    )
    return [
        (x - mean) / max(mean_square - mean**2, 1e-4) ** 0.5
        for x, (mean, mean_square) in zip(traits, moments.tolist())
    ]


def _newton_step(
    source_stats: DataFrame, slopes: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the step to subtract from the slopes, and the maximum relative error.

    The per-source tilts are eliminated using the Schur complement.
    """
    indices = range(len(slopes))
    imbalance = ", ".join(f"sum(drift[{i}])" for i in indices)
    correction = ", ".join(f"sum(coupling[{i}] * excess / curvature)" for i in indices)
    schur_complement = ", ".join(
        f"sum(spread[{i * len(indices) + j}] - coupling[{i}] * coupling[{j}] / curvature)"
        for i in indices
        for j in indices
    )
    total_words, error, *arrays = source_stats.selectExpr(
        "sum(target)",
        "max(abs(excess) / (target + 1))",
        *(f"array({terms})" for terms in (imbalance, correction, schur_complement)),
    ).first()
    if not total_words:
        return np.zeros_like(slopes), 0.0
    imbalance, correction, schur_complement = (
        np.array(values) / total_words for values in arrays
    )
    gradient = imbalance + _RIDGE * slopes
    hessian = schur_complement.reshape(len(indices), -1) + _RIDGE * np.eye(len(indices))
    step = np.linalg.solve(hessian, gradient - correction)
    return step / max(1.0, 2 * np.abs(step).max()), max(error, np.abs(gradient).max())
