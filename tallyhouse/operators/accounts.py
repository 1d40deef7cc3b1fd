"""The chart of accounts, which maps a line's category_1 to its account and account class."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    replace,
    try_element_at,
    when,
)

from tallyhouse.functions.columns import string_array
from tallyhouse.operators.postings import CARRIED_PREFIX

INCOME = "Income"
EXPENSE = "Expense"
OTHERS = "Others"


def _with_carried_category(category: str) -> tuple[str, str]:
    return category, CARRIED_PREFIX + category


# Each account (category_3), its class (category_4), and the categories booked to it.
CHART_OF_ACCOUNTS = (
    (
        "Total Penjualan",
        INCOME,
        ("Penjualan Kotor (O)", f"{CARRIED_PREFIX}Piutang (I)"),
    ),
    ("Saldo Iklan", EXPENSE, _with_carried_category("Saldo Iklan (W)")),
    ("Beban Ongkir", EXPENSE, _with_carried_category("Beban Ongkir (I)")),
    ("Pengembalian Dana", EXPENSE, _with_carried_category("Pengembalian Dana (I)")),
    (
        "Diskon Produk Dari Platform",
        INCOME,
        _with_carried_category("Diskon Produk Dari Platform (I)"),
    ),
    ("Biaya AMS", EXPENSE, _with_carried_category("Biaya AMS (I)")),
    ("Biaya Admin", EXPENSE, _with_carried_category("Biaya Admin (I)")),
    ("Biaya Layanan", EXPENSE, _with_carried_category("Biaya Layanan (I)")),
    ("Biaya Program", EXPENSE, _with_carried_category("Biaya Program (I)")),
    ("Penarikan Dana", OTHERS, ("Penarikan Dana (W)",)),
    ("Piutang", OTHERS, ("Piutang (O)",)),
    ("Other Wallet Income", INCOME, ()),
    ("Other Wallet Expense", EXPENSE, ()),
)

ACCOUNT_COLUMNS = {
    account.lower().replace(" ", "_"): account for account, _, _ in CHART_OF_ACCOUNTS
}
CATEGORY_COLUMNS = ["category_1", "category_2", "category_3", "category_4"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add category_2 through category_4. Unmapped wallet lines are income or expense by sign."""
    account_by_category = {
        category: account
        for account, _, categories in CHART_OF_ACCOUNTS
        for category in categories
    }
    class_by_account = {
        account: account_class for account, account_class, _ in CHART_OF_ACCOUNTS
    }
    fallback_account = (
        when(~col("category_1").contains("(W)"), OTHERS)
        .when(col("value_total") > 0, "Other Wallet Income")
        .otherwise("Other Wallet Expense")
    )
    return lines.withColumns(
        {
            "category_2": replace("category_1", lit(CARRIED_PREFIX)),
            "category_3": coalesce(
                _map_lookup("category_1", account_by_category), fallback_account
            ),
        }
    ).withColumn(
        "category_4", coalesce(_map_lookup("category_3", class_by_account), lit(OTHERS))
    )


def pivot_accounts(df: DataFrame) -> DataFrame:
    """Add one column per account, holding value_total for the row's account and 0 otherwise."""
    amounts_sql = ", ".join(
        f"if(category_3 = '{account}', value_total, 0) AS {name}"
        for name, account in ACCOUNT_COLUMNS.items()
    )
    # The inline() generator makes Spark's codegen start a new method. Without it, the generated
    # code for a report line is too large to JIT-compile and runs at less than half the speed.
    return df.selectExpr("*", f"inline(array(struct({amounts_sql})))")


def _map_lookup(key_column: str, mapping: dict[str, str]) -> Column:
    map_column = map_from_arrays(string_array(mapping), string_array(mapping.values()))
    return try_element_at(map_column, key_column)
