import random
from datetime import datetime, timedelta

from tallyhouse.plans.audits import suggest_wallet_matches
from tests.support.tables import assert_same_rows, run_sql_definition, write_inputs


def inputs(folder, hours_by_amount: dict[int, tuple[list[float], list[float]]]) -> str:
    """Write payouts and credits without order numbers at the given hour offsets for each amount."""
    start, payouts, credits = datetime(2024, 3, 8), [], []
    for amount, (payout_hours, credit_hours) in hours_by_amount.items():
        row = {"folder_id": "A", "amount": amount, "total_income": amount}
        payouts += [
            row | {"fund_release_date": start + timedelta(hours=h)}
            for h in payout_hours
        ]
        credits += [
            row | {"transaction_date": start + timedelta(hours=h)} for h in credit_hours
        ]
    wallet_rows = [
        credit | {"txn_seq": n, "description": "Penghasilan dari Pesanan"}
        for n, credit in enumerate(credits)
    ]
    return write_inputs(folder, income_released=payouts, wallet_ledger=wallet_rows)


def test_suggests_only_one_to_one_matches_within_three_days(strained, tmp_path):
    matching = {1: ([0], [0]), 2: ([0], [72]), 3: ([0, 100], [99, 50])}
    non_matching = {
        4: ([0], [72.001]),
        5: ([1], [0]),
        6: ([0, 0], [1]),
        7: ([0], [1, 70]),
    }
    suggested_df = suggest_wallet_matches(
        strained, inputs(tmp_path, matching | non_matching)
    )
    assert sorted(row.amount for row in suggested_df.collect()) == list(matching)


def test_dense_time_ranges_match_all_pairs_comparison(strained, tmp_path):
    rng = random.Random(1)

    def make_clustered_hours() -> list[int]:
        start_hour = rng.randrange(200)
        return [start_hour + rng.randrange(60) for _ in range(rng.choice([1, 2, 7]))]

    folder = inputs(
        tmp_path,
        {
            amount: (make_clustered_hours(), make_clustered_hours())
            for amount in range(3000)
        },
    )
    expected = run_sql_definition("suggest_wallet_matches", folder)
    assert len(expected) > 200
    assert_same_rows(suggest_wallet_matches(strained, folder), expected)
