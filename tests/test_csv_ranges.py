"""CSV parsing returns the same numbered records regardless of byte range boundaries."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.sources.csv_records import parse_csv_records
from tallyhouse.sources.file_tree import list_files
from tests.support.exports import csv_bytes, make_export_file
from tests.support.tables import make_input_df


def reference_decode_csv(content: bytes) -> dict[int, list] | None:
    """Return non-empty records keyed by row number, or None if the file cannot be decoded."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    records, state = [[""]], "start"
    for token in re.findall(r"(?s)\r\n|.", text):
        if state == "quoted" and token == '"':
            state = "closed"
        elif state == "quoted" or (state, token) == ("closed", '"'):
            records[-1][-1], state = records[-1][-1] + token, "quoted"
        elif (state, token) == ("start", '"'):
            state = "quoted"
        elif token == ",":
            records[-1], state = [*records[-1], ""], "start"
        elif token in ("\n", "\r\n"):
            records, state = [*records, [""]], "start"
        else:
            records[-1][-1], state = records[-1][-1] + token, "plain"
    if state == "quoted":
        return None
    return {
        row_no: [
            cell or None
            for cell in cells[: max(n for n, c in enumerate(cells) if c) + 1]
        ]
        for row_no, cells in enumerate(records, 1)
        if any(cells)
    }


def decode_in_ranges(files_df, range_bytes: int) -> dict[str, dict | None]:
    records_df, status_df = parse_csv_records(files_df, range_bytes)
    decoded = {path: None if error else {} for path, error in status_df.collect()}
    for path, row_no, cells in records_df.collect():
        assert row_no not in decoded[path]
        decoded[path][row_no] = cells
    return decoded


def make_export_files_df(spark, contents: dict[str, bytes]):
    return make_input_df(
        spark, "export_files", [make_export_file(*item) for item in contents.items()]
    )


@pytest.mark.parametrize("range_bytes", [1, 3, 16, 1 << 20])
def test_range_parsing_matches_sequential_parser_on_random_files(spark, range_bytes):
    # The stray quotes and invalid UTF-8 bytes are synthetic.
    tokens = [
        b"a",
        b",",
        b'"',
        b'""',
        b',"',
        b"\n",
        b"\r\n",
        b"\r",
        "é🙂".encode(),
        b"\xef\xbb\xbf",
    ]
    rng = random.Random(range_bytes)
    contents = {
        str(n): b"".join(rng.choices(tokens + [b"\xff"] * (n % 25 == 0), k=n % 70))
        for n in range(600)
    }
    expected = {
        path: reference_decode_csv(content) for path, content in contents.items()
    }
    assert 100 < Counter(map(type, expected.values()))[dict] < 500
    assert (
        decode_in_ranges(make_export_files_df(spark, contents), range_bytes) == expected
    )


def test_large_file_is_read_once_and_parsed_in_parallel(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    long_cell = 'line\n""\n' * 5000
    grid = [
        [str(n), long_cell if n == 7 else "two\nlines" * (n % 2)] for n in range(20_000)
    ]
    records_df, _ = parse_csv_records(
        make_export_files_df(session, {"large.csv": csv_bytes(grid)}), 4096
    )
    with_task_df = records_df.withColumn("task", spark_partition_id())
    rows = with_task_df.collect()
    expected = [(n, [*filter(None, cells)]) for n, cells in enumerate(grid, 1)]
    assert sorted((row.row_no, row.cells) for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) < len(grid) / 2
    with_task_df.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("MapInArrow") == 1


def test_reads_listed_files_by_range_and_detects_modified_files(spark, tmp_path):
    content = b"\xef\xbb\xbf" + csv_bytes(
        [[str(n), "a\nb" * (n % 3), "x" * n] for n in range(300)]
    )
    contents = {"steady.csv": content, "growing.csv": content, "empty.csv": b""}
    contents["one line.csv"] = b"y" * 200_000
    for name, file_bytes in contents.items():
        (tmp_path / name).write_bytes(file_bytes)
    listing_df = list_files(spark, str(tmp_path))
    (tmp_path / "growing.csv").write_bytes(content + b"more")
    expected = {
        name: reference_decode_csv(file_bytes) for name, file_bytes in contents.items()
    }
    assert decode_in_ranges(listing_df, 1000) == expected | {"growing.csv": None}
