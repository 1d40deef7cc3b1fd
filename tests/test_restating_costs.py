"""Test optimizations that avoid redundant parsing and scans during restatement."""

import gc
from unittest.mock import patch

import pyarrow.compute as pc
import pyarrow.parquet as pq
from tallyhouse.jobs.ingest import bootstrap_source_tables
from tallyhouse.sources import decoding, workbook


def test_small_workbook_parsing_matches_streaming(sample):
    files = pq.read_table(f"{sample}/export_files.parquet")
    workbook_batches = files.filter(
        pc.ends_with(files["file_path"], decoding.WORKBOOK)
    ).to_batches()

    def decode_rows() -> list[dict]:
        return [
            row
            for batch in decoding.stream_workbooks(workbook_batches)
            for row in batch.to_pylist()
        ]

    with patch.object(workbook, "_SMALL_PART", -1):
        streamed_rows = decode_rows()
    assert streamed_rows and decode_rows() == streamed_rows and gc.isenabled()
