import os
from datetime import datetime
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, spark_partition_id

from tallyhouse.operators.grids import distribute_files_by_size
from tallyhouse.operators.manifest import list_store_folders
from tallyhouse.plans import files
from tallyhouse.sources import decoding
from tallyhouse.sources.file_tree import list_files, read_file_contents, with_file_size
from tallyhouse.sources.workbook import Workbook
from tests.support.exports import (
    csv_bytes,
    make_export_file,
    build_workbook_from_xml,
    workbook_bytes,
)
from tests.support.plain_loader import parse_csv_sheet
from tests.support.tables import (
    assert_same_rows,
    make_input_df,
    read_inputs,
    collect_rows,
    write_inputs,
)

TEXTS = st.text(alphabet='a1 ,"\r\n\t<&_xé🙂', max_size=6)
GRIDS = st.lists(st.lists(st.none() | TEXTS, max_size=4), max_size=5)


def normalize_rows(rows) -> dict[int, list]:
    """Return non-empty rows keyed by row number, with trailing empty cells removed."""
    return {
        row_no: [
            cell or None for cell in row[: max(n for n, c in enumerate(row) if c) + 1]
        ]
        for row_no, row in enumerate(rows, start=1)
        if any(row)
    }


def decode(spark, contents: dict[str, bytes]) -> dict[str, dict | None]:
    """Map each file path to its rows keyed by row number, or to None if decoding fails."""
    files_df = make_input_df(
        spark, "export_files", [make_export_file(*item) for item in contents.items()]
    )
    grid = collect_rows(
        decoding.decode_workbooks(files_df).union(decoding.decode_csv(files_df))
    )
    eof_markers = (row for row in grid if row["row_no"] is None)
    decoded = {
        marker["file_path"]: None if marker["error"] else {} for marker in eof_markers
    }
    for row in grid:
        if row["row_no"] and (rows := decoded[row["file_path"]]) is not None:
            rows[row["row_no"]] = row["cells"]
    return decoded


def decode_first_row(cells_xml: str, **parts: str) -> list:
    ((_, rows),) = Workbook(
        build_workbook_from_xml({"Data": f"<row>{cells_xml}</row>"}, **parts)
    ).sheets()
    return dict(rows)[1]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(GRIDS, min_size=15, max_size=15))
def test_grids_round_trip_through_csv_and_xlsx(spark, grids):
    contents, expected = {}, {}
    for n, grid in enumerate(grids):
        contents |= {
            f"{n}.csv": csv_bytes(grid),
            f"{n}.xlsx": workbook_bytes({"Data": grid}),
        }
        expected |= dict.fromkeys([f"{n}.csv", f"{n}.xlsx"], normalize_rows(grid))
    assert decode(spark, contents) == expected


def test_csv_edge_cases(spark):
    # The malformed files are synthetic.
    cases = {
        b"\xef\xbb\xbfa,b": {1: ["a", "b"]},
        b'\n\r\n,,\n"",""\n,N/A, ,\n': {5: [None, "N/A", " "]},
        b'"two\nlines",""""\r\nnext': {1: ["two\nlines", '"'], 2: ["next"]},
        b"lone\rreturn,x\r": {1: ["lone\rreturn", "x\r"]},
        b'5" nail,b\nc': {1: ['5" nail', "b"], 2: ["c"]},
        b"": {},
        b'fine\n"never closed\nx': None,
        b'"closed by a doubled quote""': None,
        b"fine\n\xff": None,
    }
    contents = {f"{n}.csv": content for n, content in enumerate(cases)}
    assert decode(spark, contents) == dict(zip(contents, cases.values()))


def test_large_csv_is_read_without_truncation(spark):
    grid = [
        ['say ""\n' * 100_000, "x\ry" * 100_000],
        *([str(n)] * 3 for n in range(140_000)),
    ]
    # The unterminated quote at the end of the file is synthetic.
    contents = {"long.csv": csv_bytes(grid), "torn.csv": csv_bytes(grid) + b'"'}
    assert decode(spark, contents) == {
        "long.csv": normalize_rows(grid),
        "torn.csv": None,
    }


def test_sample_csv_exports_match_the_standard_library(spark, sample):
    expected = [
        {"file_path": file["file_path"], "row_no": row_no, "cells": cells}
        for file in read_inputs(sample)["export_files"]
        if file["file_path"].endswith(".csv")
        for row_no, cells in normalize_rows(
            parse_csv_sheet(file["file_bytes"]).values()
        ).items()
    ]
    assert_same_rows(files.csv_export_rows(spark, sample), expected)


@pytest.mark.parametrize(
    "stored, text",
    [
        ("1500.0", "1500"),
        ("1.5E3", "1500"),
        ("-3650.50", "-3650.5"),
        ("1E-7", "0.0000001"),
        ("1882257.1499999999", "1882257.15"),
        ("123456789012345678", "123456789012345678"),
        ("1234567890123456.75", "1234567890123456.75"),
        ("-0.0", "0"),
    ],
)
def test_numbers_decode_to_shortest_decimal_string(stored, text):
    assert decode_first_row(f"<c><v>{stored}</v></c>") == [text]


def test_decodes_all_cell_types():
    shared_strings = (
        "<si><r><t>Ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    cells_xml = (
        '<c r="B1" t="s"><v>0</v></c><c t="str"><f>A1</f><v>a_x000D_b</v></c><c t="b"><v>1</v></c>'
        '<c t="e"><v>#N/A</v></c><c r="AA1"><f>1+1</f><v>2</v></c><c t="s"><v>1</v></c><c/>'
    )
    expected = [None, "Rich", "a\rb", "TRUE", "#N/A", *[None] * 21, "2"]
    assert decode_first_row(cells_xml, strings=shared_strings) == expected


def test_unescapes_strings_and_rounds_iso_timestamps():
    raw_values = {
        "str": "a_x0020_b_xD83D__xDE42__x005F_x0041_",
        "d": "2025-04-06T23:59:59.5Z",
    }
    cells_xml = "".join(
        f'<c t="{cell_type}"><v>{text}</v></c>'
        for cell_type, text in raw_values.items()
    )
    assert decode_first_row(cells_xml) == ["a b🙂_x0041_", "2025-04-07 00:00:00"]


def test_detects_dates_by_number_format():
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    cells_xml = "".join(
        f'<c s="{style}"><v>45753.9999999</v></c>' for style in range(4)
    )
    number = "45753.9999999"
    timestamp = "2025-04-07 00:00:00"
    assert decode_first_row(cells_xml, styles=styles) == [
        number,
        timestamp,
        timestamp,
        number,
    ]
    date1904_xml = '<workbookPr date1904="1"/>'
    assert (
        decode_first_row(cells_xml, styles=styles, head=date1904_xml)[1]
        == "2029-04-08 00:00:00"
    )


def test_preserves_sheet_order_and_skips_corrupt_workbooks(spark, tmp_path, caplog):
    valid_workbook = workbook_bytes({"Notes": [], "Data": [[], ["x"]]})
    # The corrupt workbooks are synthetic.
    contents = {
        "good.xlsx": valid_workbook,
        "ignored.XLSX": valid_workbook,
        "cut.xlsx": valid_workbook[:-30],
        "late.xlsx": build_workbook_from_xml(
            {"Fine": "<row><c><v>1</v></c></row>", "Torn": "<row>"}
        ),
    }
    input_dir = write_inputs(
        tmp_path, export_files=[make_export_file(*item) for item in contents.items()]
    )
    assert files.workbook_rows(spark, input_dir).collect() == [
        ("good.xlsx", 2, "Data", 2, ["x"])
    ]
    assert "cut.xlsx" in caplog.text and "late.xlsx" in caplog.text


@pytest.mark.parametrize("ending", ["", "<row>", '<row r="4000000000"/>'])
def test_large_workbook_is_streamed_in_a_single_pass(ending):
    # The malformed endings are synthetic.
    sheet_xml = "<row><c><v>1</v></c></row>" * 70_000
    content = build_workbook_from_xml(
        {"Income": sheet_xml, "Income - 1": sheet_xml + ending}
    )
    input_batch = pa.record_batch(
        {"file_path": ["large.xlsx"], "file_bytes": [content]}
    )
    cells_read = []
    with patch.object(
        Workbook, "_cell_text", lambda _, cell: cells_read.append(1) or "1"
    ):
        batches = decoding.stream_workbooks([input_batch])
        first_batch = next(batches)
        assert len(cells_read) <= len(first_batch) < 10_000
        grid = pa.Table.from_batches([first_batch, *batches])
    assert len(cells_read) == 140_000 == len(grid) - 3
    (eof_marker,) = grid[-1:].to_pylist()
    assert eof_marker["row_no"] is None and bool(eof_marker["error"]) == bool(ending)


def test_files_are_balanced_across_partitions_by_size(spark):
    parallelism = spark.sparkContext.defaultParallelism
    sizes = [10_000, 100, 100, 0] * parallelism
    export_files = [
        make_export_file(str(n), b"x" * size) for n, size in enumerate(sizes)
    ]
    files_df = make_input_df(spark, "export_files", export_files)
    balanced_df = with_file_size(
        distribute_files_by_size(files_df, with_file_size(files_df), sum(sizes))
    )
    partition_stats = (
        balanced_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("size_bytes"))
        .collect()
    )
    assert [row[1:] for row in partition_stats] == [(4, 10_200)] * parallelism


def test_lists_and_reads_all_files_including_hidden_and_empty(strained, tmp_path):
    contents = {
        "top.txt": b"1",
        "raw/order/A/_first.csv": b"a,b",
        "raw/order/A/empty é.csv": b"",
        "raw/order/A/old/deep/.x.gz": b"22",
    }
    for path, content in contents.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
        os.utime(tmp_path / path, (0, 1700000000))
    (tmp_path / "raw/wallet/B").mkdir(parents=True)
    listing_df = list_files(strained, str(tmp_path))
    modified_at = datetime(2023, 11, 14, 22, 13, 20)
    expected = {(path, modified_at, len(content)) for path, content in contents.items()}
    assert (
        set(listing_df.select("file_path", "modified_at", "size_bytes").collect())
        == expected
    )
    assert dict(read_file_contents(listing_df).collect()) == contents


def test_each_directory_level_is_listed_in_parallel(spark, tmp_path):
    folders = [f"raw/{kind}/{n}" for kind in ("order", "wallet") for n in range(20)]
    folders += [f"raw/order/0/archive/{year}" for year in range(20)]
    for folder in folders:
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "a.csv").touch()
    (tmp_path / "raw/order/0/broken link.csv").symlink_to("nowhere")
    listing_df = list_files(spark, str(tmp_path))
    # Each task writes its listing to a separate file, so the input file name identifies the task.
    rows = listing_df.select("file_path", input_file_name()).collect()
    assert sorted(path for path, _ in rows) == sorted(
        f"{folder}/a.csv" for folder in folders
    )
    for is_archived in (False, True):
        tasks = {task for path, task in rows if ("archive" in path) == is_archived}
        assert len(tasks) >= min(spark.sparkContext.defaultParallelism, 4)


def test_listing_can_be_restricted_to_known_store_folders(spark, tmp_path):
    root = tmp_path / "the tree é"
    expected_paths = ["raw/income/A/old/b.csv", "raw/order/A/a.csv"]
    for path in [
        *expected_paths,
        "raw/order/unknown/a.csv",
        "raw/wallet/A",
        "raw/stray.csv",
    ]:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).touch()
    stores_df = spark.createDataFrame(
        [("A",), ("no folder yet",), ("..",), ("",)], "folder_id string"
    )
    listing_df = list_files(spark, str(root), below=list_store_folders(stores_df))
    assert sorted(row.file_path for row in listing_df.collect()) == expected_paths
    assert (
        list_files(
            spark, str(root), below=list_store_folders(stores_df.limit(0))
        ).collect()
        == []
    )
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "mistyped"))
