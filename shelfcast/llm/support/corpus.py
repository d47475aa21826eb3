"""Normalize input tables to the schema that the corpus operators expect."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters that separate words.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD in a text column."""
    return F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)


def doc_id() -> Column:
    """Return the document id cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate by id, keeping the row whose text sorts last.

    Checks for duplicate ids first, to avoid shuffling the texts when there are none.
    """
    docs = docs.dropna(subset="doc_id")
    if docs.groupBy(doc_id()).count().filter("count > 1").isEmpty():
        return docs
    row = F.struct("*")
    return (
        docs.groupBy(doc_id())
        .agg(F.max_by(row, F.struct("text", F.to_json(row))).alias("row"))
        .select("row.*")
    )


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document with non-null ``doc_id`` and ``text``."""
    return one_row_per_id(_select_texts(docs))


def keep_documents(
    docs: DataFrame, choose: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row, with all columns, for each document that ``choose`` selects from the ``distinct_texts``."""
    docs = one_row_per_id(docs)
    # Force a sort-merge join: ids compress so well that Spark would underestimate millions of them and broadcast.
    ids = choose(_select_texts(docs)).select("doc_id").hint("merge")
    return docs.join(ids, "doc_id", "left_semi").select(*_quoted_column_names(docs))


def replace_texts(
    docs: DataFrame, rewrite: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``rewrite`` to the ``distinct_texts`` and keep the documents it returns, updating text and ``n_chars``."""
    docs = one_row_per_id(docs)
    joined = docs.drop("text").join(
        rewrite(_select_texts(docs)).select("doc_id", "text"), "doc_id"
    )
    return joined.withColumn("n_chars", F.length("text").cast("long")).select(
        *_quoted_column_names(docs)
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), sanitize_text())


def _quoted_column_names(df: DataFrame) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def draw(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**40)) / 2**40


def bounded_sample(df: DataFrame, bound: int, *by: str) -> DataFrame:
    """Deterministically sample the ``bound`` rows with the lowest ``draw(*by)``, or all rows if there are fewer.

    Rows are prefiltered to about twice the bound, so the final sort does not grow with the table.
    """
    fraction = (2 * bound + 100) / max(df.count(), 1)
    return df.filter(draw(*by) < fraction).orderBy(draw(*by), *by).limit(bound)


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and a 0/1 ``label`` for each labelled document. Conflicting labels resolve to 1."""
    labelled = labels.select(
        doc_id(), (F.col(column).cast("int") != 0).cast("int").alias("label")
    ).dropna()
    return labelled.groupBy("doc_id").agg(F.max("label").alias("label"))
