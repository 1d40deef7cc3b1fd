"""Applies new wallet rules to closed books, rewriting only the affected store-months."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.money import sum_columns
from tallyhouse.functions.wording import is_withdrawal
from tallyhouse.jobs.merge import (
    in_partitions,
    collect_partitions,
    plan_row_deletion,
    replace_periods,
)
from tallyhouse.operators import postings
from tallyhouse.operators.bookkeeping import BookkeepingPipeline
from tallyhouse.operators.carry import find_released_movements
from tallyhouse.operators.categories import RuleBook
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.report import (
    HAS_DASHBOARD_KEYS_SQL,
    to_report_schema,
    build_dashboard,
    fill_dates,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.books import PERIOD_KEY
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import PLACE
from tallyhouse.sources.warehouse import Warehouse

_ACCOUNT_KEY = [*PERIOD_KEY, "category_1", "category_3"]


class Reclassification(NamedTuple):
    """The report before and after reclassification, with the store-months and lines that changed."""

    before: DataFrame
    after: DataFrame
    restated: DataFrame
    removed: DataFrame
    added: DataFrame

    def summary(self) -> DataFrame:
        """Return before and after line counts and totals per store-month, category and account.

        Only the new report is scanned. The old figures are derived by reversing the changes.
        """
        count_cols = ["lines_before", "lines_after"]
        total_cols = ["total_before", "total_after"]
        before_exprs = ["1 AS lines_before", "value_total AS total_before"]
        after_exprs = ["1 AS lines_after", "value_total AS total_after"]
        reversal_exprs = ["-1 AS lines_before", "-value_total AS total_before"]
        lines = union_by_name(
            [
                self.after.selectExpr(*_ACCOUNT_KEY, *before_exprs, *after_exprs),
                self.removed.selectExpr(
                    *_ACCOUNT_KEY, *before_exprs, "0 AS lines_after"
                ),
                self.added.selectExpr(
                    *_ACCOUNT_KEY, *reversal_exprs, "0 AS lines_after"
                ),
            ]
        )
        account_totals = lines.groupBy(_ACCOUNT_KEY).agg(
            *(F.sum(c).alias(c) for c in count_cols), *sum_columns(total_cols)
        )
        flagged_df = account_totals.join(
            self.restated.withColumn("changed", lit(True)), PERIOD_KEY, "left"
        )
        return flagged_df.selectExpr(
            *_ACCOUNT_KEY, "changed IS NOT NULL AS restated", *count_cols, *total_cols
        )


def reclassify(
    warehouse: Warehouse, pipeline: BookkeepingPipeline, new_rules: RuleBook
) -> Reclassification:
    """Relabel the stored report and dashboard, giving the new rules precedence over all others.

    Lines are relabelled in place, so no other changes since the close reach the books. Only
    movements that were classified as order income have no line to relabel. If a new rule
    reclassifies them, they are posted from the journals of `pipeline`. The dashboard's wallet rows
    are re-aggregated, and its other rows keep their totals from the close.

    The report is written last because the remaining work is derived from it. A restart therefore
    completes the run, and a rerun writes nothing. Also add the rules to wallet_rules, or a later
    close of the same months will revert to the old labels.
    """
    report = warehouse.table("journal_report")
    dashboard = warehouse.table("journal_dashboard")
    before_df = report.read()
    matches_rule = postings.is_wallet_line() & new_rules.covers("w_description")
    # Other wallet lines are needed if they may share a dashboard row with a matching line.
    is_needed = matches_rule | (
        postings.is_wallet_line() & expr(HAS_DASHBOARD_KEYS_SQL)
    )
    wallet_lines = stage(report.read(placed=True).filter(is_needed), "wallet-lines")
    old_lines = wallet_lines.filter(matches_rule)
    relabelled_lines = to_report_schema(
        postings.relabel_wallet_lines(old_lines, new_rules)
    )
    new_lines = relabelled_lines.unionByName(
        _build_new_report_lines(pipeline, new_rules, old_lines)
    )

    restated_periods = stage(
        _find_changed_periods(old_lines, new_lines), "restated-periods"
    )
    restated_lines = stage(
        _filter_to_periods(restated_periods, union_by_name([wallet_lines, new_lines])),
        "restated-lines",
    )
    is_existing = col(PLACE[0]).isNotNull()
    removed_lines = restated_lines.filter(is_existing & matches_rule)
    added_lines = restated_lines.filter(~is_existing).drop(*PLACE)
    if partitions := collect_partitions(dashboard, restated_periods):
        if dashboard.exists():
            order_totals = dashboard.read(partitions).filter(
                ~postings.has_wallet_category()
            )
        else:
            order_totals = build_dashboard(before_df.filter(~postings.is_wallet_line()))
        wallet_totals = build_dashboard(
            restated_lines.filter(~(is_existing & matches_rule))
        )
        replace_periods(
            dashboard,
            wallet_totals.unionByName(
                _filter_to_periods(restated_periods, order_totals)
            ),
            restated_periods,
        )

        to_rewrite, row_deletes = plan_row_deletion(report, removed_lines)
        # Lines that match no new rule are kept in every period, so they need no join or shuffle.
        unaffected_lines = report.read(to_rewrite).filter(~matches_rule)
        matched_lines = old_lines.filter(in_partitions(report, to_rewrite)).drop(*PLACE)
        retained_lines = lookup_join(
            matched_lines, restated_periods, PERIOD_KEY, "left_anti"
        )
        merged_df = unaffected_lines.unionByName(
            report.arrange(retained_lines.unionByName(added_lines))
        )
        report.overwrite_partitions(
            merged_df, to_rewrite, arranged=True, strike=row_deletes
        )
    return Reclassification(
        before_df, report.read(), restated_periods, removed_lines, added_lines
    )


def _filter_to_periods(periods: DataFrame, rows: DataFrame) -> DataFrame:
    return lookup_join(rows, periods, PERIOD_KEY, "left_semi")


def _build_new_report_lines(
    pipeline: BookkeepingPipeline, rules: RuleBook, existing_lines: DataFrame
) -> DataFrame:
    """Build lines for movements that match the rules but whose description has no existing line."""
    description_key = [*PERIOD_KEY, "w_description"]
    matches_rule = rules.covers("w_description")
    # Include withdrawals, since they determine the months in which a movement is released.
    journal = stage(
        pipeline.history.filter(matches_rule | is_withdrawal("w_description")),
        "movements",
    )
    reported_movements = journal.filter(
        col("report_month").isin(*pipeline.calendar.report_months)
    )
    posted_descriptions = stage(
        existing_lines.select(description_key).distinct(), "posted-wordings"
    )

    def build_postings(income: DataFrame) -> DataFrame:
        released_movements = find_released_movements(
            journal, income, pipeline.carry_months, pipeline.hot_orders
        )
        postable_df = postings.build_postable_rows(
            reported_movements, released=released_movements
        ).filter(matches_rule)
        unposted_df = lookup_join(
            postable_df, posted_descriptions, description_key, "left_anti"
        )
        return postings.apply_posting_rules(unposted_df, postings.WALLET_RULES, rules)

    # A movement is posted with or without a payout, so read payouts only if there are lines to post.
    lines = build_postings(pipeline.books.income.limit(0))
    if lines.isEmpty():
        return to_report_schema(lines.limit(0))
    lines = build_postings(pipeline.books.income)
    dated_lines = fill_dates(
        lines, pipeline.order_dates, pipeline.hot_orders, pipeline.calendar.lookback
    )
    return stage(to_report_schema(dated_lines), "new-lines")


def _find_changed_periods(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the store-months whose lines differ.

    The description determines the label, so comparing line counts per group is sufficient.
    """
    group_cols = [*PERIOD_KEY, "w_description", "sort_index", "category_1"]
    signed_df = union_by_name(
        [
            old_lines.selectExpr(*group_cols, "-1 AS sign"),
            new_lines.selectExpr(*group_cols, "1 AS sign"),
        ]
    )
    count_diffs = signed_df.groupBy(group_cols).agg(F.sum("sign").alias("balance"))
    return count_diffs.filter("balance != 0").select(PERIOD_KEY).distinct()
