"""Posting rules, applied in a single pass to turn journal rows into debit and credit lines."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, expr, get, when

from tallyhouse.functions.columns import sql_text, string_array
from tallyhouse.functions.money import TOTAL_TYPE, row_sum_sql
from tallyhouse.operators.carry import HAS_PAYOUT_SQL
from tallyhouse.operators.categories import LABELS, RuleBook
from tallyhouse.operators.copies import with_default_copies
from tallyhouse.operators.frames import union_by_name
from tallyhouse.sources.books import PERIOD_KEY

CARRIED_PREFIX = "Previous Month - "
VALUE_COLUMNS = [
    "value_withdrawn",
    "value_pending",
    "value_total",
    "value_debit",
    "value_credit",
]
LINE_COLUMNS = [*PERIOD_KEY, "order_number", "sort_index", "category_1", *VALUE_COLUMNS]

# Order income is posted from the order and its payout, so it must not be posted again from the wallet.
_ORDER_INCOME_LABEL = "Penghasilan Dari Pesanan"
_WALLET_CATEGORY_SQL = "simple_label || ' (W)'"
_ORIGIN_FLAGS = ["this_month", "carried_payout", "carried_movement"]


@dataclass(frozen=True)
class PostingRule:
    """A rule that posts the sum of `amounts` for each row matching the SQL predicate `applies_to`.

    The line is pending if its row is receivable or `always_pending` is set, and withdrawn otherwise.
    If `by_wallet_label` is set, the wallet transaction's label is appended to the category.
    """

    sort_index: int
    category: str
    amounts: tuple[str, ...]
    applies_to: str
    negated: bool = False
    always_pending: bool = False
    by_wallet_label: bool = False

    @property
    def amount_sql(self) -> str:
        """SQL expression for the line amount, which is null if the rule does not apply to the row."""
        condition = self.applies_to
        if self.by_wallet_label:
            condition = (
                f"({condition}) AND simple_label != {sql_text(_ORDER_INCOME_LABEL)}"
            )
        return f"if({condition}, {'-' if self.negated else ''}{row_sum_sql(self.amounts)}, NULL)"


# Categories and their source payout columns, named as in the accounting records.
# The suffixes (O), (I) and (W) identify the source of an amount: order, income or wallet.

_IS_SOLD_SQL = "this_month AND sheet_omset = 1"
_IS_SETTLED_SQL = "this_month AND sheet_wp = 1"
_IS_WITHDRAWN_SQL = "this_month AND wp_has_been_withdrawn = 1"
_SHIPPING_COLUMNS = (
    "i_seller_borne_voucher_discount",
    "i_seller_borne_cashback_coins",
    "i_shipping_paid_by_buyer",
    "i_shipping_discount_borne_by_courier",
    "i_platform_free_shipping",
    "i_shipping_fees_forwarded_to_courier",
    "i_return_shipping_cost",
    "i_shipping_fee_refund",
)

GROSS_SALES = PostingRule(
    1, "Penjualan Kotor (O)", ("o_total_product_price",), _IS_SOLD_SQL
)
RECEIVABLE_OPENED = PostingRule(
    10,
    "Piutang (O)",
    GROSS_SALES.amounts,
    f"{_IS_SOLD_SQL} AND sheet_piutang = 1",
    negated=True,
)
RECEIVABLE_CLEARED = PostingRule(
    11,
    f"{CARRIED_PREFIX}Piutang (I)",
    ("i_original_product_price", "i_total_product_discount"),
    "carried_payout",
)

SALES_RULES = (GROSS_SALES, RECEIVABLE_OPENED)
SETTLEMENT_RULES = (
    PostingRule(
        2, "Pengembalian Dana (I)", ("i_buyer_refund_amount",), _IS_SETTLED_SQL
    ),
    PostingRule(
        3,
        "Diskon Produk Dari Platform (I)",
        ("i_platform_product_discount",),
        _IS_SETTLED_SQL,
    ),
    PostingRule(4, "Beban Ongkir (I)", _SHIPPING_COLUMNS, _IS_SETTLED_SQL),
    PostingRule(5, "Biaya AMS (I)", ("i_ams_commission_fee",), _IS_SETTLED_SQL),
    PostingRule(6, "Biaya Admin (I)", ("i_administration_fee",), _IS_SETTLED_SQL),
    PostingRule(
        7, "Biaya Layanan (I)", ("i_service_fee_incl_vat_11_percent",), _IS_SETTLED_SQL
    ),
    PostingRule(8, "Biaya Program (I)", ("i_program_fee",), _IS_SETTLED_SQL),
)
CARRIED_RULES = (
    RECEIVABLE_CLEARED,
    *(
        replace(
            rule,
            sort_index=rule.sort_index + 10,
            category=CARRIED_PREFIX + rule.category,
            applies_to="carried_payout",
        )
        for rule in SETTLEMENT_RULES
    ),
)
WALLET_RULES = (
    PostingRule(9, "", ("w_amount",), _IS_WITHDRAWN_SQL, by_wallet_label=True),
    PostingRule(
        19,
        CARRIED_PREFIX,
        ("w_amount",),
        "carried_movement",
        always_pending=True,
        by_wallet_label=True,
    ),
)
POSTING_RULES = (*SALES_RULES, *SETTLEMENT_RULES, *WALLET_RULES, *CARRIED_RULES)

# SQL predicate: true if the rules post the refunds and fees of a postable row's payout.
POSTS_PAYOUT_SQL = f"({_IS_SETTLED_SQL}) OR carried_payout"


def build_postable_rows(
    monthly: DataFrame | None = None,
    collected: DataFrame | None = None,
    released: DataFrame | None = None,
) -> DataFrame:
    """Union journal rows and carried-forward rows, adding the origin flags used by the posting rules.

    Each row has a `copies` count, which its posted lines inherit.
    """
    sources = (
        (monthly, {"this_month": "true"}),
        (collected, {"carried_payout": "true"}),
        (released, {"carried_payout": HAS_PAYOUT_SQL, "carried_movement": "true"}),
    )
    return union_by_name(
        [
            with_default_copies(df).withColumns(
                {c: expr(flags.get(c, "false")) for c in _ORIGIN_FLAGS}
            )
            for df, flags in sources
            if df is not None
        ]
    )


def apply_posting_rules(
    df: DataFrame,
    rules: Sequence[PostingRule] = POSTING_RULES,
    labels: RuleBook | None = None,
) -> DataFrame:
    """Return one line per row and rule with a non-zero amount. Credits remain negative.

    Each line retains the columns of its source row. `labels` is required if any rule sets
    `by_wallet_label`.
    """
    category = get(string_array(rule.category for rule in rules), "_rule")
    if wallet_rule_indexes := [
        index for index, rule in enumerate(rules) if rule.by_wallet_label
    ]:
        if labels is None:
            raise ValueError(
                "posting wallet movements needs a rule book for their labels"
            )
        df = labels.categorize(df, "w_description")
        label = when(col("_rule").isin(wallet_rule_indexes), expr(_WALLET_CATEGORY_SQL))
        category = concat_ws("", category, label)
    amounts = ", ".join(rule.amount_sql for rule in rules)
    sort_indexes = ", ".join(str(rule.sort_index) for rule in rules)
    always_pending = ", ".join(str(rule.always_pending) for rule in rules)
    is_pending_sql = f"sheet_piutang = 1 OR get(array({always_pending}), _rule)"
    return (
        df.selectExpr("*", f"posexplode(array({amounts})) AS (_rule, _amount)")
        .filter("_amount != 0")
        .withColumns(
            {"category_1": category, "value_total": col("_amount").cast(TOTAL_TYPE)}
        )
        .selectExpr(
            "*",
            f"get(array({sort_indexes}), _rule) AS sort_index",
            f"if({is_pending_sql}, 0, value_total) AS value_withdrawn",
            f"if({is_pending_sql}, value_total, 0) AS value_pending",
            "greatest(value_total, 0) AS value_debit",
            "least(value_total, 0) AS value_credit",
        )
        .drop("_rule", "_amount", "rule_no", *LABELS, *_ORIGIN_FLAGS)
    )


def is_wallet_line() -> Column:
    return col("sort_index").isin([rule.sort_index for rule in WALLET_RULES])


def has_wallet_category() -> Column:
    """Like `is_wallet_line`, but for aggregated lines, which have no sort_index."""
    return col("category_1").endswith(" (W)")


def relabel_wallet_lines(wallet_lines: DataFrame, labels: RuleBook) -> DataFrame:
    """Recompute category_1 using `labels` and drop lines labeled as order income."""
    prefixes = (
        when(col("sort_index") == r.sort_index, r.category) for r in WALLET_RULES
    )
    return (
        labels.categorize(wallet_lines, "w_description")
        .filter(col("simple_label") != _ORDER_INCOME_LABEL)
        .withColumn(
            "category_1", concat(coalesce(*prefixes), expr(_WALLET_CATEGORY_SQL))
        )
        .drop("rule_no", *LABELS)
    )
