"""Labels wallet movements by the first rule that matches their description."""

from collections.abc import Iterable
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    count,
    count_distinct,
    explode,
    expr,
    get,
    lower,
)

from tallyhouse.functions.columns import with_pushdown_barrier, sql_text, string_array
from tallyhouse.functions.money import total
from tallyhouse.functions.wording import wording_of

LABELS = ("simple_label", "english_label", "database_label")

# Rules are maintained by hand and compiled into one expression, so larger tables are rejected.
MAX_RULES = 2000


class MatchMode(Enum):
    STRICT = "the whole phrase occurs in the description"
    FLEXIBLE = "every word of the phrase occurs in the description, in any order"


class CategoryRule(NamedTuple):
    rule_no: int
    phrase: str
    simple_label: str
    english_label: str | None = None
    database_label: str | None = None

    def label(self, label_field: str) -> str:
        label = getattr(self, label_field)
        return self.simple_label if label is None else label

    def condition(self, lowercase_col: str, match: MatchMode) -> str:
        """Return a SQL predicate that tests this rule against a lowercased description column."""
        terms = self.phrase.split() if match is MatchMode.FLEXIBLE else [self.phrase]
        return " AND ".join(
            f"contains({lowercase_col}, {sql_text(term)})" for term in terms or [""]
        )


class RuleBook:
    """Rules in priority order, compiled into one CASE expression so labelling needs no shuffle."""

    def __init__(self, rules: Iterable[CategoryRule]):
        self.rules = sorted(rules, key=lambda rule: rule.rule_no)

    @classmethod
    def load(cls, wallet_rules: DataFrame) -> "RuleBook":
        rows = wallet_rules.select(*CategoryRule._fields).take(MAX_RULES + 1)
        if len(rows) > MAX_RULES:
            raise ValueError(f"a rule book holds at most {MAX_RULES} rules")
        return cls(CategoryRule(*row) for row in rows)

    @classmethod
    def in_order(cls, labelled_phrases: Iterable[tuple[str, str]]) -> "RuleBook":
        """Build rules from (phrase, simple label) pairs, listed from highest to lowest priority."""
        return cls(
            CategoryRule(rule_no, *pair)
            for rule_no, pair in enumerate(labelled_phrases, 1)
        )

    def covers(self, description: str, match: MatchMode = MatchMode.FLEXIBLE) -> Column:
        """Return whether any rule matches the named column. The result is never null."""
        conditions = (
            f"({rule.condition(f'lower({description})', match)})" for rule in self.rules
        )
        return expr(f"({' OR '.join(conditions) or 'false'}) IS TRUE")

    def categorize(
        self,
        rows: DataFrame,
        description: str = "description",
        match: MatchMode = MatchMode.FLEXIBLE,
    ) -> DataFrame:
        """Add `rule_no` and the three labels. Labels default to the description if unmatched."""
        branches = "".join(
            f"WHEN {rule.condition('_lowered', match)} THEN {index} "
            for index, rule in enumerate(self.rules)
        )
        rule_index = expr(
            f"cast(CASE WHEN _lowered IS NULL THEN NULL {branches}END AS int)"
        )
        columns = {
            "rule_no": get(
                _bigint_array(str(rule.rule_no) for rule in self.rules), "_winner"
            )
        }
        for label_field in LABELS:
            labels = string_array(rule.label(label_field) for rule in self.rules)
            columns[label_field] = coalesce(get(labels, "_winner"), description)
        lowercased = rows.withColumn(
            "_lowered", with_pushdown_barrier(lower(description))
        )
        labelled = lowercased.withColumn("_winner", rule_index).withColumns(columns)
        return labelled.drop("_lowered", "_winner")

    def matching(self, lowercase_col: str, match: MatchMode) -> Column:
        """Return an array of rule numbers, with null for each rule that does not match."""
        return _bigint_array(
            f"if({r.condition(lowercase_col, match)}, {r.rule_no}, NULL)"
            for r in self.rules
        )


def rule_coverage(wallet: DataFrame, wallet_rules: DataFrame) -> DataFrame:
    """Count how often each rule matches and how often it wins (is the first match).

    A rule that matches but never wins is flagged as shadowed.
    """
    rule_book = RuleBook.load(wallet_rules)
    match_patterns = (
        wallet.withColumn("lowered", with_pushdown_barrier("lower(description)"))
        .groupBy(
            rule_book.matching("lowered", MatchMode.STRICT).alias("strict"),
            rule_book.matching("lowered", MatchMode.FLEXIBLE).alias("flexible"),
        )
        .agg(count("*").alias("movements"), F.sum("amount").alias("amount"))
    )
    # Strict matches are a subset of flexible matches, so this covers both modes.
    matches = match_patterns.withColumn("rule_no", explode(array_compact("flexible")))
    count_conditions = {
        "strict_matches": "array_contains(strict, rule_no)",
        "strict_wins": "array_min(strict) = rule_no",
        "flexible_matches": "true",
        "flexible_wins": "array_min(flexible) = rule_no",
    }
    counts = [
        expr(f"coalesce(sum(movements) FILTER (WHERE {condition}), 0) AS {name}")
        for name, condition in count_conditions.items()
    ]
    return (
        wallet_rules.select("rule_no")
        .join(matches, "rule_no", "left")
        .groupBy("rule_no")
        .agg(
            *counts,
            total("amount", count_conditions["flexible_wins"]).alias("won_amount"),
        )
        .withColumn("shadowed", expr("flexible_matches > 0 AND flexible_wins = 0"))
    )


def uncategorized_descriptions(wallet: DataFrame, rules: RuleBook) -> DataFrame:
    """Summarize descriptions that match no rule, grouped by their text ignoring numbers."""
    return (
        rules.categorize(wallet.filter("description IS NOT NULL"))
        .filter("rule_no IS NULL")
        .groupBy(wording_of("description").alias("wording"))
        .agg(
            count("*").alias("movements"),
            count_distinct("folder_id").alias("store_count"),
            total("amount").alias("amount_total"),
            F.min("transaction_date").alias("first_seen"),
            F.max("transaction_date").alias("last_seen"),
        )
    )


def _bigint_array(expressions: Iterable[str]) -> Column:
    return expr(f"cast(array({', '.join(expressions)}) AS array<bigint>)")
