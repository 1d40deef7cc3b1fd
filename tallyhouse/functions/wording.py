"""Expressions that classify marketplace text for accounting. Predicates never return null."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, expr, lit, lower, regexp_extract_all

from tallyhouse.functions.columns import sql_text

# Indonesian terms used in the exports: cancelled, withdrawal, and the two descriptions of
# order credits to the wallet (order income, compensation for a lost parcel).
CANCELLED_STATUS = "BATAL"
WITHDRAWAL_TYPE = "Penarikan Dana"
WITHDRAWAL_PHRASE = "penarikan dana"
ORDER_CREDIT_PHRASES = ("penghasilan dari pesanan", "kompensasi kehilangan")


def contains_any_phrase(column_name: str, *phrases: str) -> Column:
    """Return whether the lowercased column contains any of the phrases."""
    match_sql = " OR ".join(
        f"contains(lower({column_name}), {sql_text(phrase)})" for phrase in phrases
    )
    return expr(f"{column_name} IS NOT NULL AND ({match_sql})")


def is_withdrawal(description: str = "description") -> Column:
    return contains_any_phrase(description, WITHDRAWAL_PHRASE)


def is_order_credit(description: str = "description") -> Column:
    return contains_any_phrase(description, *ORDER_CREDIT_PHRASES)


def has_order_number() -> Column:
    """Return false if order_number is null, empty or a one-character placeholder like '-' or '0'."""
    return expr("order_number IS NOT NULL AND length(order_number) > 1")


def wording_of(description: str) -> Column:
    """Lowercase the description and remove words containing digits, such as order numbers."""
    words = regexp_extract_all(lower(description), lit("(?<![^ ])[^ 0-9]++(?![^ ])"), 0)
    return array_join(words, " ")
