"""Time series operators: date ranges, latest rows, gap detection, gap filling and future dates."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

HORIZON = 28


def oldest_first() -> WindowSpec:
    """Return a per-series window ordered by date. At most one row per day means no hot partitions."""
    return Window.partitionBy("id").orderBy("date")


def newest_first() -> WindowSpec:
    """Return a per-series window ordered by date descending."""
    return Window.partitionBy("id").orderBy(F.desc("date"))


def get_date_range(df: DataFrame) -> tuple[Column, Column]:
    """Return the min and max dates as literals to allow predicate pushdown. Both are null for empty input."""
    min_date, max_date = df.agg(F.min("date"), F.max("date")).first()
    return F.lit(min_date).cast("date"), F.lit(max_date).cast("date")


def collect_distinct_dates(
    df: DataFrame, date_col: str = "date"
) -> list[datetime.date]:
    """Collect the distinct dates in ascending order. The result grows with the date range, not the row count."""
    return sorted(row[0] for row in df.select(date_col).dropna().distinct().collect())


def get_holdout_cutoff(df: DataFrame, horizon: int = HORIZON) -> Column:
    """Return the last training date, as a literal, when the final ``horizon`` days are held out."""
    return F.date_sub(get_date_range(df)[1], horizon)


def get_latest_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Return each series' latest ``n_rows`` rows, with row number ``age`` starting at 1 for the latest."""
    return df.withColumn("age", F.row_number().over(newest_first())).filter(
        F.col("age") <= n_rows
    )


def append_future(df: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Extend each series by ``horizon`` days with null sales and the identifiers from its last row.

    ``step`` is 0 for existing rows and numbers the appended days from 1.
    """
    step = F.col("step")
    return (
        df.withColumn("is_last", F.lead("date").over(oldest_first()).isNull())
        .withColumn(
            "step",
            F.explode(F.sequence(F.lit(0), F.col("is_last").cast("int") * horizon)),
        )
        .withColumns(
            {
                "date": F.date_add("date", step),
                "sales": F.when(step == 0, F.col("sales")),
            }
        )
        .drop("is_last")
    )


def gaps(df: DataFrame) -> DataFrame:
    """Return the ranges of missing dates within each series."""
    return (
        df.withColumn("previous", F.lag("date").over(oldest_first()))
        .select(
            "id",
            F.date_add("previous", 1).alias("gap_start"),
            F.date_sub("date", 1).alias("gap_end"),
            (F.datediff("date", "previous") - 1).alias("gap_days"),
        )
        .filter(F.col("gap_days") > 0)
    )


def fill_missing_days(df: DataFrame, min_date: Column, max_date: Column) -> DataFrame:
    """Zero-fill each series' missing sales from ``min_date`` to ``max_date``. The range must cover all rows.

    Each row is exploded into the days up to the next row, so no date spine is joined or shuffled.
    """
    start = F.when(F.lag("date").over(oldest_first()).isNull(), min_date).otherwise(
        F.col("date")
    )
    end = F.coalesce(F.date_sub(F.lead("date").over(oldest_first()), 1), max_date)
    observed_sales = F.when(F.col("day") == F.col("date"), F.col("sales"))
    return (
        df.withColumns({"start": F.unix_date(start), "end": F.unix_date(end)})
        .withColumn("day", F.explode(F.sequence("start", "end")))
        .withColumn("day", F.date_from_unix_date("day"))
        .select(
            "id",
            F.col("day").alias("date"),
            F.zeroifnull(observed_sales).alias("sales"),
            observed_sales.isNull().alias("is_filled"),
        )
    )
