"""Assign ledger load-order sequence numbers (txn_seq) to newly loaded wallet statements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.money import coalesce_zero
from tallyhouse.operators.ordered import OrderedGroups, running_sum


def with_first_seq(statements: DataFrame, order_by: str, after_seq: int) -> DataFrame:
    """Reserve a range of `last_row` sequence numbers above `after_seq` for each statement.

    Row r of a statement then gets txn_seq = first_seq - r, so the bottom row is the oldest.
    This sorts only the statements, never their rows.
    """
    ordered_statements = OrderedGroups.of(statements, ["kind"], [order_by])
    offsets = ordered_statements.scan(
        first_seq=running_sum(coalesce_zero("last_row"))
    ).rows
    return offsets.withColumn("first_seq", col("first_seq") + after_seq + 1)
