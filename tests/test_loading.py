"""Test the loaders against a reference implementation that processes one file and cell at a time."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime

import pytest

from tallyhouse.jobs import ingest
from tallyhouse.jobs.arrivals import load_new_exports
from tallyhouse.operators.overlaps import find_overlap_groups
from tallyhouse.plans import loading
from tallyhouse.plans.context import Context
from tallyhouse.plans.files import ignored_files
from tallyhouse.sources.layouts import LAYOUTS, ORDERS, WALLET, Dialect
from tests.support.exports import (
    csv_bytes,
    make_export_file,
    make_export_grid,
    make_store_slots,
    workbook_bytes,
)
from tests.support.failures import failing_commits
from tests.support.plain_loader import (
    read_headers,
    load_files,
    load_accepted_rows,
    merge_key,
    build_merged_inputs,
)
from tests.support.tables import (
    assert_same_rows,
    run_sql_definition,
    pick,
    read_inputs,
    collect_rows,
    write_inputs,
)

LOAD_FUNCTIONS = dict(
    zip(LAYOUTS, (loading.load_orders, loading.load_income, loading.load_wallet))
)
UPSERT_FUNCTIONS = dict(
    zip(LAYOUTS, (loading.upsert_orders, loading.upsert_income, loading.upsert_wallet))
)
parametrize_layouts = pytest.mark.parametrize(
    "layout", LAYOUTS, ids=lambda layout: layout.kind
)


@pytest.fixture(params=["sample", "tangled"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def make_export_tree(spark, path, files: list[dict]):
    folder = write_inputs(path, export_files=files, store_config=make_store_slots("A"))
    return Context(spark, folder).exports


def make_wallet_export(name: str, *amounts: str, day: int = 1) -> dict:
    records = [
        {"transaction_date": "2025-04-01", "amount": amount} for amount in amounts
    ]
    return make_export_file(
        f"raw/wallet/A/{name}.csv", csv_bytes(make_export_grid(WALLET, records)), day
    )


@parametrize_layouts
def test_load_matches_reference(spark, tangled, layout):
    assert_same_rows(
        LOAD_FUNCTIONS[layout](spark, tangled), load_accepted_rows(tangled, layout)
    )


@parametrize_layouts
def test_upsert_matches_reference(spark, tangled, layout):
    expected = pick(
        build_merged_inputs(tangled)[layout.table], ["folder_id", *layout.names()]
    )
    assert_same_rows(UPSERT_FUNCTIONS[layout](spark, tangled), expected)


def test_upsert_with_batch_too_large_to_broadcast(outgrown, tangled):
    expected = pick(
        build_merged_inputs(tangled)[WALLET.table], ["folder_id", *WALLET.names()]
    )
    assert_same_rows(loading.upsert_wallet(outgrown, tangled), expected)


def test_merge_preview(spark, folder):
    expected = defaultdict(lambda: (0, 0, 0))
    for layout in LAYOUTS:
        stored = defaultdict(list)
        incoming = defaultdict(list)
        for row in read_inputs(folder)[layout.table]:
            stored[merge_key(row, layout)].append(row)
        for row in load_accepted_rows(folder, layout):
            key_parts = (row[name] and row[name].upper() for name in layout.merge_key)
            incoming[
                *key_parts, row[layout.dated_by] and row[layout.dated_by].date()
            ].append(row)
        for key, new in incoming.items():
            old, amount_col = stored[key], layout.control_amount
            delta = sum(row[amount_col] or 0 for row in new) - sum(
                row[amount_col] or 0 for row in old
            )
            if old:
                columns = {"folder_id", *layout.names()} - {"row_index"}
                before, after = (
                    Counter(tuple(map(row.get, columns)) for row in rows)
                    for rows in (old, new)
                )
                effect = "same" if before == after else "changed"
            else:
                effect = "unkeyed" if None in key else "new"
            store = min(row["folder_id"] for row in new)
            group = (layout.kind, store, new[0][layout.month], effect)
            expected[group] = tuple(
                map(sum, zip(expected[group], (len(old), len(new), delta)))
            )
    assert len({effect for *_, effect in expected}) >= 3
    assert {
        row[:4]: row[4:] for row in loading.merge_preview(spark, folder).collect()
    } == expected


def test_export_validation(spark, folder):
    expected = [
        pick([file.listing], ["file_path", "kind", "folder_id"])[0]
        | {"verdict": file.verdict}
        | {"data_rows": len(file.rows) if file.verdict == "accepted" else None}
        for layout in LAYOUTS
        for file in load_files(folder, layout)
    ]
    assert len({row["verdict"] for row in expected}) >= 4
    assert_same_rows(loading.export_validation(spark, folder), expected)


def test_ingest_run(spark, folder):
    expected = []
    for layout in LAYOUTS:
        files = load_files(folder, layout)
        for store in pick(run_sql_definition("store_dimension", folder), ["folder_id"]):
            store_files = [
                file
                for file in files
                if file.listing["folder_id"] == store["folder_id"]
            ]
            amounts = [
                row[layout.control_amount] or 0
                for file in store_files
                for row in file.rows
            ]
            metrics = {
                "files_picked": len(store_files),
                "files_rejected": sum(
                    file.verdict != "accepted" for file in store_files
                ),
                "rows_loaded": len(amounts),
                "amount_total": sum(amounts),
            }
            expected.append(store | {"kind": layout.kind} | metrics)
    assert_same_rows(loading.ingest_run(spark, folder), expected)


def test_header_drift(spark, folder):
    expected = set()
    for layout in LAYOUTS:
        for file in load_files(folder, layout):
            for name, sheet in file.sheets.items():
                seen, known = Counter(filter(None, read_headers(sheet, layout))), set(
                    layout.headers
                )
                expected |= {(file.path, name, h, "missing") for h in known - set(seen)}
                expected |= {
                    (file.path, name, h, "unexpected") for h in set(seen) - known
                }
                expected |= {
                    (file.path, name, h, "repeated") for h in known if seen[h] > 1
                }
    assert len({problem for *_, problem in expected}) == 3
    assert sorted(loading.header_drift(spark, folder).collect()) == sorted(expected)


def test_overlap_groups(spark, folder):
    keys = {
        file.path: {
            key
            for row in file.rows
            if (key := merge_key(row, ORDERS)) and len(key[1]) > 1
        }
        for file in load_files(folder, ORDERS)
        if file.verdict == "accepted"
    }
    keys = {
        path: {(path.split("/")[2], *key) for key in file_keys}
        for path, file_keys in keys.items()
    }
    expected = []
    for path, file_keys in keys.items():
        group = {path}
        for _ in keys:
            group |= {
                other
                for other in keys
                for member in group
                if keys[other] & keys[member]
            }
        shared_keys = {
            key for other in keys if other != path for key in file_keys & keys[other]
        }
        expected.append(
            (path, min(group), len(group), len(file_keys), len(shared_keys))
        )
    assert sorted(loading.overlapping_export_groups(spark, folder).collect()) == sorted(
        expected
    )


def test_long_overlap_chain_forms_one_group(spark, tmp_path):
    def make_overlapping_export(n: int) -> dict:
        lines = [
            {"order_number": f"K{k}", "order_creation_time": "2025-04-01"}
            for k in (n, n + 1)
        ]
        shuffled_name = f"raw/order/A/{n * 37 % 1100:04}.csv"
        return make_export_file(
            shuffled_name, csv_bytes(make_export_grid(ORDERS, lines))
        )

    tree = replace(
        make_export_tree(
            spark, tmp_path, [make_overlapping_export(n) for n in range(1100)]
        ),
        files_per_folder=None,
    )
    groups_df = find_overlap_groups(tree.check(ORDERS)).select(
        "group_path", "group_files"
    )
    assert groups_df.collect() == [("raw/order/A/0000.csv", 1100)] * 1100


def test_rejected_exports_include_reason(spark, tmp_path):
    # The invalid exports are synthetic.
    renamed_grid = make_export_grid(WALLET, [])
    renamed_grid[-1][2] = "Deskripsi "
    files = [
        make_wallet_export("fine", "1"),
        make_wallet_export("comma", "1", "1,5", "x"),
        make_export_file("raw/wallet/A/renamed.csv", csv_bytes(renamed_grid)),
        make_export_file("raw/income/A/tabs.xlsx", workbook_bytes({"Summary": []})),
        make_export_file("raw/order/A/old.xls", b"x"),
        make_export_file(
            "raw/order/A/blank.csv",
            csv_bytes(make_export_grid(ORDERS, [{"quantity": "NA"}])),
        ),
    ]
    folder = write_inputs(
        tmp_path, export_files=files, store_config=make_store_slots("A")
    )
    rejected_df = loading.rejected_exports(spark, folder).select("verdict", "reason")
    assert sorted(rejected_df.collect()) == [
        ("bad_number", "amount in row 20"),
        ("bad_number", "quantity in row 2"),
        ("missing_column", "no header deskripsi"),
        ("no_sheet", "no sheet holds income rows"),
        ("unreadable", "the old .xls format is not supported"),
    ]


def test_loads_only_newest_files_and_preserves_statement_order(
    spark, warehouse, tmp_path
):
    files = [
        make_wallet_export("a", "9", day=1),
        make_wallet_export("b", "2", "1", day=2),
        make_wallet_export("c", "9", day=2),
        make_wallet_export("d", "5", "4", "3", day=3),
    ]
    tree = replace(make_export_tree(spark, tmp_path, files), files_per_folder=2)
    ingest.load_exports(warehouse, tree, WALLET)
    ledger_df = (
        warehouse.table(WALLET.table).read().orderBy("transaction_date", "txn_seq")
    )
    assert [row["amount"] for row in collect_rows(ledger_df)] == [1, 2, 3, 4, 5]


def test_table_is_unchanged_when_no_file_is_accepted(spark, warehouse, tmp_path):
    ingest.load_exports(
        warehouse,
        make_export_tree(spark, tmp_path / "1", [make_wallet_export("a", "7")]),
        WALLET,
    )
    ingest.load_exports(
        warehouse,
        make_export_tree(spark, tmp_path / "2", [make_wallet_export("a", "x")]),
        WALLET,
    )
    assert warehouse.table(WALLET.table).read().select("amount").collect() == [(7,)]


def test_new_rejected_file_does_not_remerge_loaded_files(spark, warehouse, tmp_path):
    valid = make_wallet_export("a", "7")
    invalid = make_wallet_export("b", "x")
    for name, files in {"before": [valid], "after": [valid, invalid]}.items():
        ingest.load_exports(
            warehouse, make_export_tree(spark, tmp_path / name, files), WALLET, "merge"
        )
    assert warehouse.table(WALLET.table).read().select("amount").collect() == [(7,)]


def test_incremental_load_reads_each_accepted_file_once(spark, warehouse, tmp_path):
    def load(name: str, *files: dict) -> tuple[str, list]:
        """Run an incremental load and return the initials of the files read and the ledger amounts."""
        tree = make_export_tree(spark, tmp_path / name, list(files))
        validation_df = (
            ingest.ingest(warehouse, tree, mode="incremental")
            .results[WALLET.table]
            .verdicts
        )
        initials = sorted(row.file_name[0] for row in validation_df.collect())
        return "".join(initials), sorted(
            row.amount for row in warehouse.source(WALLET).collect()
        )

    # These rows have nulls in their merge key, so loading a file twice would duplicate them.
    first = make_wallet_export("a", "1")
    second = make_wallet_export("b", "2")
    invalid = make_wallet_export("c", "x")
    with failing_commits("loaded_files"):
        assert load("stopped", first, invalid) == ("ac", [1])
    assert load("restarted", first, invalid) == ("ac", [1])
    assert load("next", first, second, invalid) == ("bc", [1, 2])
    ingest.adopt_table(warehouse, warehouse.source(WALLET).limit(0), WALLET)
    assert load("started_over", first, second) == ("ab", [1, 2])


def test_scheduled_loads_process_each_file_once_and_recover_from_failure(
    spark, warehouse, tmp_path
):
    def load(name: str, *files: dict) -> tuple:
        """Return files processed and rejected, rows deleted, added and stored, and the stored amount."""
        report_df = load_new_exports(
            warehouse, make_export_tree(spark, tmp_path / name, list(files))
        )
        return report_df.filter("kind = 'wallet' AND folder_id = 'A'").first()[2:]

    # These rows have nulls in their merge key, so loading a file twice would duplicate them.
    first = make_wallet_export("a", "1")
    invalid = make_wallet_export("c", "x")
    undated = make_wallet_export("b", "2") | {"modified_at": None}
    late = make_wallet_export("d", "4")
    assert load("first", first, invalid) == (2, 1, 0, 1, 1, 1)
    with failing_commits("loaded_files"), pytest.raises(RuntimeError):
        load("stopped", first, invalid, undated)
    assert load("restarted", first, invalid, undated, late) == (2, 0, 0, 1, 3, 7)
    assert load("idle", first, invalid, undated, late) == (0, 0, 0, 0, 3, 7)
    quarantine_df = warehouse.table("rejected_files").read()
    assert quarantine_df.select("file_path", "verdict").collect() == [
        (invalid["file_path"], "bad_number")
    ]


def test_two_scheduled_loads_match_one_full_load(spark, sample):
    runs = loading.incremental_ingest(spark, sample).collect()
    validation_results = loading.export_validation(spark, sample).collect()
    assert sum(run.files_taken for run in runs) == len(validation_results)
    assert sum(run.rows_added for run in runs) == sum(
        file.data_rows or 0 for file in validation_results
    )
    assert {run.run_no for run in runs if run.rows_deleted > 0} == {1, 2}
    assert min(run.rows_deleted for run in runs) >= 0


def test_dialect_sets_marketplace_name_and_timestamp_formats(strained, tmp_path):
    timestamps = ["10/03/2024 02:30", "2024-03-10 02:30", "31/02/2024 02:30"]
    grid = make_export_grid(
        ORDERS, [{"platform_discount": "1.500", "payment_time": t} for t in timestamps]
    )
    grid[0] = [header.replace("Platform", "Bazaar") for header in grid[0]]
    tree = make_export_tree(
        strained, tmp_path, [make_export_file("raw/order/A/a.csv", csv_bytes(grid))]
    )
    lines_df = (
        replace(tree, dialect=Dialect("Bazaar", ("dd/MM/yyyy HH:mm",)))
        .check(ORDERS)
        .records()
    )
    row_counts = Counter(lines_df.select("platform_discount", "payment_time").collect())
    assert row_counts == {(1500, datetime(2024, 3, 10, 2, 30)): 2, (1500, None): 1}


def test_rejects_unknown_write_mode(spark, warehouse, sample):
    with pytest.raises(ValueError):
        ingest.ingest(warehouse, Context(spark, sample).exports, mode="overwrite")


def test_files_over_limit_are_reported_and_loaded_in_next_run(
    spark, warehouse, tmp_path, caplog
):
    tree = make_export_tree(
        spark,
        tmp_path / "inputs",
        [make_wallet_export(f"{n:04}", str(n)) for n in range(1005)],
    )
    ignored = (
        ignored_files(spark, str(tmp_path / "inputs"))
        .select("file_path", "reason")
        .collect()
    )
    assert sorted(ignored) == [
        (f"raw/wallet/A/{n}.csv", "beyond_limit") for n in range(1000, 1005)
    ]
    for expected_count in (1000, 1005):
        ingest.ingest(warehouse, tree, mode="incremental").raise_if_failed()
        assert sorted(row.amount for row in warehouse.source(WALLET).collect()) == [
            *range(expected_count)
        ]
    assert "5 older wallet exports" in caplog.text


def test_file_arriving_before_restart_does_not_duplicate_rows(
    spark, warehouse, tmp_path
):
    def merge(name: str, *files: dict) -> list:
        ingest.load_exports(
            warehouse,
            make_export_tree(spark, tmp_path / name, [*files]),
            WALLET,
            "merge",
        )
        return sorted(row.amount for row in warehouse.source(WALLET).collect())

    # These rows have nulls in their merge key, so they never replace existing rows.
    first = make_wallet_export("a", "1")
    second = make_wallet_export("b", "2")
    third = make_wallet_export("c", "3")
    assert merge("committed", first) == [1]
    with failing_commits(WALLET.table), pytest.raises(OSError):
        merge("stopped", first, second)
    assert merge("restarted", first, second, third) == [1, 2, 3]
