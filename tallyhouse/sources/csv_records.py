"""Parses CSV files into numbered records, splitting large files across tasks.

Spark's CSV source neither numbers records nor counts empty ones, and reads a file in one task if
fields can be multiline. This module splits a file into byte ranges that end at line feeds, so a
range starts either at a record boundary or inside a quoted field, and never mid-character.

1. For both start states, count the records that end in each range and check if it ends in quotes.
2. Run a prefix scan over these summaries to get each range's start state and first row number.
3. If a range starts in quotes, append the rest of that record to the range where it began.
4. Split each range into records, once.

Only reading the bytes runs in Python; the steps above are all Spark SQL.
"""

import sys
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    is_valid_utf8,
    lag,
    last,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    transform,
    when,
)

from tallyhouse.functions.columns import with_pushdown_barrier
from tallyhouse.sources.file_tree import open_files

RANGE_BYTES = 4 << 20

# A field is an optional quoted section followed by plain text, in which quotes are literal.
# All quantifiers are possessive, so matching takes linear time and constant stack for any field.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\n"
_QUOTED_SECTION_PATTERN = rf'"(?<![^,\n]"){_QUOTED_CONTENT_PATTERN}"?'
_EMPTY_RECORD_PATTERN = r'\A(?:"")?+(?:,(?:"")?+)*+\r?\n\z'

_RANGE_KEY = ["file_path", "range_no"]
# Nullable keys would add separate null filters for each join, which would stop Spark from reusing
# a single scan and shuffle of the bytes across all steps.
_RANGE_SCHEMA = "file_path string NOT NULL, range_no bigint NOT NULL, content binary"
_PROBE_BYTES = 1 << 16

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_csv_records(
    files: DataFrame, range_bytes: int = RANGE_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty records (file_path, row_no, cells) and each file's `error` or null.

    A file with an error has no records.
    """
    ranges = read_byte_ranges(files, range_bytes).repartition(*_RANGE_KEY)
    range_texts = ranges.select(
        *_RANGE_KEY, col("content").cast("string").alias("text")
    )
    start_states = _propagate_quote_state(_summarize_ranges(range_texts))
    valid_ranges = range_texts.join(start_states, _RANGE_KEY).filter("error IS NULL")
    requoted_text = concat(when(col("in_quotes"), '"').otherwise(""), "text")

    record_tail = regexp_extract(requoted_text, rf"\A{_RECORD_PATTERN}", 0)
    fragment = (
        when(record_tail == "", col("text"))
        .otherwise(substr(record_tail, lit(2)))
        .alias("text")
    )
    sorted_fragments = array_sort(collect_list(struct("range_no", fragment)))
    continuations = (
        valid_ranges.filter("in_quotes")
        .groupBy("file_path", "begun_in")
        .agg(array_join(sorted_fragments["text"], "").alias("continuation"))
        .withColumnRenamed("begun_in", "range_no")
    )

    full_text = concat_ws("", requoted_text, "continuation")
    exploded = posexplode(
        regexp_extract_all(full_text, lit(rf"\G{_RECORD_PATTERN}"), 0)
    )
    records = (
        valid_ranges.join(continuations, _RANGE_KEY, "left")
        .select(
            "file_path",
            "in_quotes",
            "records_before",
            exploded.alias("place", "record"),
        )
        .filter(
            expr("place > 0 OR NOT in_quotes")
            & ~col("record").rlike(_EMPTY_RECORD_PATTERN)
        )
        .select(
            "file_path", expr("int(records_before + place + 1) AS row_no"), "record"
        )
        .withColumn("cells", with_pushdown_barrier(_parse_cells(col("record"))))
        .select(
            "file_path",
            "row_no",
            _trim_trailing_empty_cells(col("cells")).alias("cells"),
        )
    )
    return records, start_states.filter("range_no = 0").select("file_path", "error")


def read_byte_ranges(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return the `content` of the lines that start in each byte range, by file_path and range_no.

    For files in a directory tree, the ranges are read by separate tasks. Their content is null if
    the file size has changed since it was listed.
    """
    if "file_bytes" in files.columns:
        contents = files.select("file_path", "file_bytes")
        return contents.mapInArrow(
            partial(_split_stored_files, range_bytes=range_bytes), _RANGE_SCHEMA
        )
    range_no_expr = f"explode(sequence(0, size_bytes div {range_bytes})) AS range_no"
    splits = files.selectExpr("tree", "file_path", "size_bytes", range_no_expr)
    # These rows are so small that Spark would otherwise coalesce them into one partition.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    read_ranges = partial(_read_listed_ranges, range_bytes=range_bytes)
    return splits.repartition(num_partitions, *_RANGE_KEY).mapInArrow(
        read_ranges, _RANGE_SCHEMA
    )


def _summarize_ranges(range_texts: DataFrame) -> DataFrame:
    """Get each range's record count and final quote state for a start `outside` and `inside` quotes."""
    text = col("text")
    error = when(text.isNull(), "the file changed while it was read")
    error = error.when(~is_valid_utf8(text), "the text is not UTF-8")

    def summarize_lines(lines: Column) -> Column:
        newline_count = octet_length(lines) - octet_length(replace(lines, lit("\n")))
        return struct(
            newline_count.alias("records"), (~lines.endswith("\n")).alias("open")
        )

    def summarize_text(csv_text: Column) -> Column:
        # Mask each quoted section with a letter so that every remaining line feed ends a record.
        return transform(
            array(regexp_replace(csv_text, _QUOTED_SECTION_PATTERN, "q")),
            summarize_lines,
        )[0]

    inside = when(col("range_no") > 0, summarize_text(concat(lit('"'), text)))
    return range_texts.select(
        *_RANGE_KEY,
        error.alias("damage"),
        summarize_text(text).alias("outside"),
        inside.alias("inside"),
    )


def _propagate_quote_state(summaries: DataFrame) -> DataFrame:
    """Compute each range's start state: `in_quotes`, `begun_in` and `records_before`.

    `begun_in` is the range where the record that continues into this one started.

    A range preserves the incoming quote state, toggles it, or resets it to a fixed value. The state
    after a range is therefore that of the last reset, inverted once for each toggle since. The
    windows process only one narrow row per few megabytes of a file.
    """
    file_window = Window.partitionBy("file_path").orderBy("range_no")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    toggles_state = expr("outside.open AND NOT inside.open")
    resets_state = expr("range_no = 0 OR outside.open = inside.open")
    base_state = when(resets_state, expr("outside.open != flipped"))
    record_start_range = expr("if(NOT in_quotes OR records > 0, range_no, NULL)")
    unclosed_quote_error = when(
        last("open").over(full_window), "a quote is never closed"
    )
    return (
        summaries.withColumn(
            "flipped", count_if(toggles_state).over(file_window) % 2 == 1
        )
        .withColumn(
            "open",
            last(base_state, ignorenulls=True).over(file_window) != col("flipped"),
        )
        .withColumn("in_quotes", lag("open", 1, False).over(file_window))
        .withColumn("records", expr("if(in_quotes, inside.records, outside.records)"))
        .select(
            *_RANGE_KEY,
            "in_quotes",
            F.max(record_start_range).over(preceding_window).alias("begun_in"),
            coalesce(F.sum("records").over(preceding_window), lit(0)).alias(
                "records_before"
            ),
            coalesce(F.min("damage").over(full_window), unclosed_quote_error).alias(
                "error"
            ),
        )
    )


def _parse_cells(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'
        unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(
                field.startswith('"'),
                concat(unescaped, regexp_extract(field, pattern, 2)),
            )
            .otherwise(field)
        )

    terminator_length = when(record.endswith("\r\n"), 2).otherwise(1)
    line = left(record, length(record) - terminator_length)
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    fields = when(record.contains('"'), regex_fields).otherwise(F.split(line, ","))
    return transform(fields, unquote)


def _trim_trailing_empty_cells(cells: Column) -> Column:
    width = array_max(transform(cells, lambda cell, i: when(cell.isNotNull(), i + 1)))
    return F.slice(cells, 1, width)


def _split_stored_files(
    batches: Iterable[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["file_bytes"]):
            stream = pa.BufferReader(content.as_buffer() or b"")
            for range_no in range(stream.size() // range_bytes + 1):
                yield from _to_range_batch(
                    path, range_no, _read_range_lines(stream, range_no, range_bytes)
                )


def _read_listed_ranges(
    batches: Iterable[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    for split, stream in open_files(batches):
        range_no = split["range_no"]
        size_unchanged = stream.size() == split["size_bytes"]
        lines = (
            _read_range_lines(stream, range_no, range_bytes) if size_unchanged else None
        )
        yield from _to_range_batch(split["file_path"], range_no, lines)


def _to_range_batch(
    path: str, range_no: int, lines: bytes | None
) -> Iterator[pa.RecordBatch]:
    if lines != b"":
        content = pa.array([lines], "binary")
        yield pa.record_batch(
            {"file_path": [path], "range_no": [range_no], "content": content}
        )


def _read_range_lines(stream: pa.NativeFile, range_no: int, range_bytes: int) -> bytes:
    """Read the lines that start in a range, stripping the BOM and terminating the last line."""
    size = stream.size()
    start = range_no * range_bytes
    end = min((range_no + 1) * range_bytes, size)
    if range_no and (start := _find_line_start(stream, start, end)) >= end:
        return b""
    lines = stream.read_at(_find_line_start(stream, end, size) - start, start)
    lines = lines if range_no else lines.removeprefix(BOM_UTF8)
    # Append CRLF: a bare LF would turn a trailing CR in the last field into part of the terminator.
    return lines if lines.endswith(b"\n") else lines + b"\r\n"


def _find_line_start(stream: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start at or after `offset`, or `limit` if there is none before it."""
    while offset < limit:
        chunk = stream.read_at(min(_PROBE_BYTES, limit - offset), offset - 1)
        if (newline_pos := chunk.find(b"\n")) >= 0:
            return offset + newline_pos
        offset += _PROBE_BYTES
    return limit
