"""Queries over exports that were pasted into online spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from tallyhouse.functions import epochs
from tallyhouse.jobs.ingest import adopt_table, append_sheets
from tallyhouse.operators import sheets
from tallyhouse.plans.context import Context
from tallyhouse.sources.layouts import WALLET, CellFormat


def sheet_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per non-empty cell below a sheet's header row, labelled with its header."""
    return sheets.sheet_records(Context(spark, folder).read("sheet_rows"))


def sheet_cell_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-column parse results for amounts, quantities and timestamps in pasted exports."""
    return sheets.audit_cells(Context(spark, folder).read("sheet_rows"))


def sheet_wallet_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the pasted wallet statements without checking keys, and return the ledger."""
    ctx = Context(spark, folder)
    adopt_table(ctx.warehouse, ctx.read(WALLET.table), WALLET)
    append_sheets(ctx.warehouse, ctx.read("sheet_rows"), WALLET)
    return ctx.warehouse.source(WALLET).select("folder_id", *WALLET.names())


def text_to_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the sheets' transaction times to epochs, flagging unsupported formats as rejected."""
    (transaction_date,) = WALLET.fields_of(CellFormat.TIME)
    return (
        sheet_records(spark, folder)
        .filter(lower("header") == transaction_date.header)
        .select(
            "sheet_id",
            "row_no",
            "column_no",
            "cell_text",
            epochs.text_to_epoch("cell_text", "seconds").alias("epoch_seconds"),
            epochs.text_to_epoch("cell_text", "milliseconds").alias("epoch_millis"),
        )
        .withColumn("rejected", col("epoch_seconds").isNull())
    )
