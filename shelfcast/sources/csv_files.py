"""The three raw CSV sources: sales matrix, calendar and prices."""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from shelfcast.sources import files, schemas

# Standard CSV quoting, with maxColumns high enough for centuries of day columns.
_CSV_OPTIONS = {"header": True, "escape": '"', "maxColumns": 200_000}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, preserving leading and trailing whitespace."""
    df.write.options(**_CSV_OPTIONS).csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read CSV files, treating empty strings as null. Fail on malformed lines or a mismatched header."""
    reader = spark.read.options(**_CSV_OPTIONS)
    return reader.csv(
        path, schema, mode="FAILFAST", enforceSchema=False, multiLine=multiline
    )


def has_line_breaks(*dfs: DataFrame) -> bool:
    """Return whether any string value contains a line break, which would make the CSV files unsplittable."""

    def concat_strings(df: DataFrame) -> DataFrame:
        return df.select(
            F.concat_ws(
                "", *(quoted(name) for name, dtype in df.dtypes if dtype == "string")
            )
        )

    return (
        reduce(DataFrame.union, map(concat_strings, dfs))
        .toDF("text")
        .filter(F.col("text").rlike("[\r\n]"))
        .count()
        > 0
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or a directory of CSV files."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The source file {path} is missing.")
    first_row = spark.read.text(path).first()
    return (
        next(csv.reader([first_row.value.removeprefix("\N{BYTE ORDER MARK}")]))
        if first_row
        else []
    )


@dataclass(frozen=True)
class RawFiles:
    """Locations of the raw sources. Each is a single CSV file or a directory of CSV files.

    Set ``multiline`` if quoted fields in the matrix or prices may contain line breaks. Spark then reads each file
    in one task, so split large sources into many files. The calendar is small and always uses multiline mode.
    """

    folder: str = "data/raw"
    # The names under which these three files are usually distributed.
    matrix: str = "sales_train_evaluation.csv"
    calendar: str = "calendar.csv"
    prices: str = "sell_prices.csv"
    multiline: bool = False

    def path(self, name: str) -> str:
        """Return the full path of the named source."""
        return f"{self.folder}/{name}"

    def read_matrix(self, spark: SparkSession) -> DataFrame:
        """Read the six identifier columns and every day column in the sales matrix header."""
        return self._read(spark, self.matrix, schemas.IDENTIFIER_FIELDS, with_days=True)

    def read_calendar(self, spark: SparkSession) -> DataFrame:
        """Read the calendar, with one row per day."""
        return self._read(spark, self.calendar, schemas.CALENDAR_SCHEMA)

    def read_prices(self, spark: SparkSession) -> DataFrame:
        """Read raw weekly shelf prices, including duplicates."""
        return self._read(spark, self.prices, schemas.PRICES_SCHEMA)

    def write(
        self,
        matrix: DataFrame | None = None,
        calendar: DataFrame | None = None,
        prices: DataFrame | None = None,
    ) -> None:
        """Write the given DataFrames as raw CSV sources. Existing sources are never overwritten."""
        for name, df in (
            (self.matrix, matrix),
            (self.calendar, calendar),
            (self.prices, prices),
        ):
            if df is not None:
                write_csv(df, self.path(name))

    def _read(
        self, spark: SparkSession, name: str, schema_ddl: str, with_days: bool = False
    ) -> DataFrame:
        """Read only the required columns, matching header names case-insensitively and in any order."""
        path = self.path(name)
        header = read_header(spark, path)
        required = {field.name: field for field in StructType.fromDDL(schema_ddl)}
        day_columns = [
            column
            for column in header
            if with_days and column.startswith(schemas.DAY_COLUMN_PREFIX)
        ]
        missing = [
            column for column in required if column not in map(str.lower, header)
        ]
        if with_days and not day_columns:
            missing.append(f"{schemas.DAY_COLUMN_PREFIX}*")
        if missing:
            raise ValueError(
                f"The source file {path} lacks the columns {', '.join(missing)}."
            )
        types = dict.fromkeys(header, StringType()) | dict.fromkeys(
            day_columns, IntegerType()
        )
        fields = [
            required.get(column.lower()) or StructField(column, types[column])
            for column in header
        ]
        df = read_csv(
            spark, path, StructType(fields), self.multiline or name == self.calendar
        )
        output_columns = [*required, *day_columns]
        return (
            df
            if [field.name for field in fields] == output_columns
            else df.selectExpr(*map(quoted, output_columns))
        )


def quoted(column: str) -> str:
    """Backtick-quote a column name from a file header for safe use in a SQL expression."""
    return "`" + column.replace("`", "``") + "`"
