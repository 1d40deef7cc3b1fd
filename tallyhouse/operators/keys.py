"""Case-insensitive semi joins and anti joins against a set of keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, upper

from tallyhouse.concurrency import locked_cached_property
from tallyhouse.operators.bloom import BloomFilter
from tallyhouse.operators.skew import fits_broadcast, lookup_join


class KeySet:
    """The distinct values of a list of key expressions over a DataFrame. Null keys never match.

    Small sets are broadcast. Larger sets require a shuffle join, so a Bloom filter is applied
    map-side first and only possible matches are shuffled.
    """

    def __init__(self, rows: DataFrame, key_exprs: Sequence[Column]):
        self._names = [f"_key{i}" for i in range(len(key_exprs))]
        self._columns = [expr.alias(name) for expr, name in zip(key_exprs, self._names)]
        self._values = rows.select(self._columns).dropna()

    @classmethod
    def ignoring_case(
        cls, rows: DataFrame, key: Sequence[str], timestamp_col: str | None = None
    ) -> "KeySet":
        """Build a set keyed by the uppercased text columns and, optionally, a timestamp's date."""
        date_key = [col(timestamp_col).cast("date")] if timestamp_col else []
        return cls(rows, [*map(upper, key), *date_key])

    def among(self, rows: DataFrame) -> DataFrame:
        keyed = rows.select("*", *self._columns)
        candidates = self._filter.sift(keyed, self._names)[0] if self._filter else keyed
        return self._join(candidates, "left_semi")

    def apart_from(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows whose key is not in the set, as (unshuffled, shuffled) DataFrames."""
        keyed = rows.select("*", *self._columns)
        if not self._filter:
            return self._join(keyed, "left_anti"), rows.limit(0)
        candidates, unmatched = self._filter.sift(keyed, self._names)
        return unmatched.drop(*self._names), self._join(candidates, "left_anti")

    @locked_cached_property
    def _filter(self) -> BloomFilter | None:
        if fits_broadcast(self._values):
            return None
        return BloomFilter.of(self._values, self._values.count())

    def _join(self, keyed: DataFrame, how: str) -> DataFrame:
        return lookup_join(keyed, self._values.distinct(), self._names, how).drop(
            *self._names
        )
