"""Split store CSV uploads into lines, validate them and parse them into rows.

Upload fields are neither quoted nor trimmed, and each matrix file defines its own day columns, so
they are parsed by position rather than with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import filter_by_label
from shelfcast.session import task_count
from shelfcast.sources.schemas import DAY_COLUMN_PREFIX, IDENTIFIERS

MATRIX, PRICES = "matrix", "prices"

# Field validation patterns. Units and prices may be empty, which means unknown.
UNITS_PATTERN = r"\A(-?[0-9]{1,9})?\z"
WEEK_PATTERN = r"\A[0-9]{6}\z"
PRICE_PATTERN = r"\A([0-9]{1,9}(\.[0-9]+)?)?\z"

LINES_PER_CHUNK = 256
QUARANTINE_SCHEMA = "upload_id bigint, line_no int, kind string, file_name string, reason string, line string"


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _get_field(position: Column | int) -> Column:
    return F.get("fields", position)


def _parse_number(text: Column, data_type: str) -> Column:
    # A failed cast throws and catches an exception internally, which is too slow to do for every empty cell.
    return F.nullif(text, F.lit("")).try_cast(data_type)


def _parse_day_names() -> Column:
    """Return an array with one entry per header field: its name if it is a day column, otherwise null."""
    header = F.split(_strip_carriage_return(F.substring_index("body", "\n", 1)), ",")
    return F.transform(
        header,
        lambda name, i: F.when(
            (i >= len(IDENTIFIERS)) & name.startswith(DAY_COLUMN_PREFIX), name
        ),
    )


def _select_day_cells() -> Column:
    return filter_by_label("fields", "day_names", F.isnotnull)


def _split_data_lines(uploads: DataFrame) -> DataFrame:
    """Return the non-empty lines after each header, repartitioned by chunk to spread large files across tasks."""
    metadata_cols = ["upload_id", "kind", "file_name", "day_names"]
    split_df = uploads.withColumns(
        {"day_names": _parse_day_names(), "lines": F.split("body", "\n")}
    )
    chunk_starts = F.sequence(F.lit(1), F.array_size("lines"), F.lit(LINES_PER_CHUNK))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("lines", start, LINES_PER_CHUNK)
    )
    return (
        split_df.select(*metadata_cols, F.posexplode(chunks).alias("chunk", "lines"))
        .repartition(task_count(uploads.sparkSession), "upload_id", "chunk")
        .select(*metadata_cols, "chunk", F.posexplode("lines").alias("offset", "line"))
        .select(
            *metadata_cols,
            (F.col("chunk") * LINES_PER_CHUNK + F.col("offset") + 1).alias("line_no"),
            _strip_carriage_return(F.col("line")).alias("line"),
        )
        .filter((F.col("line_no") > 1) & (F.col("line") != ""))
    )


def _get_rejection_reason(
    expected_field_count: Column | int, key_missing: Column, numbers_valid: Column
) -> Column:
    return (
        F.when(F.array_size("fields") != expected_field_count, "field_count")
        .when(key_missing, "missing_key")
        .when(~numbers_valid, "bad_number")
    )


def validate_lines(uploads: DataFrame, *kinds: str) -> DataFrame:
    """Validate every data line in uploads of the given kinds, setting ``reason`` on rejected lines."""
    reasons_by_kind = {
        MATRIX: _get_rejection_reason(
            F.array_size("day_names"),
            _get_field(0) == "",
            F.forall(_select_day_cells(), lambda cell: cell.rlike(UNITS_PATTERN)),
        ),
        PRICES: _get_rejection_reason(
            4,
            (_get_field(0) == "") | (_get_field(1) == ""),
            _get_field(2).rlike(WEEK_PATTERN) & _get_field(3).rlike(PRICE_PATTERN),
        ),
    }
    reason = F.coalesce(
        *(F.when(F.col("kind") == kind, reasons_by_kind[kind]) for kind in kinds)
    )
    lines = _split_data_lines(uploads.filter(F.col("kind").isin(*kinds)))
    return lines.withColumn("fields", F.split("line", ",")).withColumn("reason", reason)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines to quarantine, with their source location and rejection reason."""
    return lines.dropna(subset="reason").select(
        "upload_id", "line_no", "kind", "file_name", "reason", "line"
    )


def _get_accepted_lines(lines: DataFrame, kind: str) -> DataFrame:
    return lines.filter((F.col("kind") == kind) & F.col("reason").isNull())


def parse_matrix_cells(lines: DataFrame) -> DataFrame:
    """Unpivot accepted matrix lines into one row per day cell, with its source location."""
    identifiers = (
        F.nullif(_get_field(i), F.lit("")).alias(name)
        for i, name in enumerate(IDENTIFIERS)
    )
    cells = _get_accepted_lines(lines, MATRIX).select(
        "*", F.posexplode("day_names").alias("position", "d")
    )
    sales = _parse_number(_get_field(F.col("position")), "int").alias("sales")
    return cells.dropna(subset="d").select(
        *identifiers, "d", sales, "upload_id", "line_no", "position"
    )


def parse_price_rows(lines: DataFrame) -> DataFrame:
    """Parse each accepted price line into a row, with its source location."""
    return _get_accepted_lines(lines, PRICES).select(
        _get_field(0).alias("store_id"),
        _get_field(1).alias("item_id"),
        _parse_number(_get_field(2), "int").alias("wm_yr_wk"),
        _parse_number(_get_field(3), "double").alias("sell_price"),
        "upload_id",
        "line_no",
    )


def build_matrix_receipts(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Count day columns, accepted and rejected lines, and units for each matrix upload, including empty ones."""
    is_accepted = F.col("reason").isNull()
    line_units = F.aggregate(
        _select_day_cells(),
        F.lit(0).cast("long"),
        lambda acc, cell: acc + F.zeroifnull(_parse_number(cell, "int")),
    )
    totals = lines.groupBy("upload_id").agg(
        F.count_if(is_accepted).alias("good_lines"),
        F.count("reason").alias("bad_lines"),
        F.sum(F.when(is_accepted, line_units)).alias("units"),
    )
    return (
        uploads.filter(F.col("kind") == MATRIX)
        .select(
            "upload_id",
            "file_name",
            F.array_size(F.array_compact(_parse_day_names())).alias("day_columns"),
        )
        .join(totals, "upload_id", "left")
        .fillna(0, ["day_columns", "good_lines", "bad_lines", "units"])
    )
