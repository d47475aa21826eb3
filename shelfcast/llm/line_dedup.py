"""Line-level deduplication using a suffix array, implemented entirely with DataFrame operations.

Every line that occurs more than once gets an integer id. A repeated run cannot span a unique line, so the suffix
array is built over contiguous segments of these ids. Each LCP interval contains all occurrences of one repeated run.
The deepest interval in which a line is not the first occurrence gives its longest previous factor, which is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.suffix_array import (
    ADDRESS,
    build_suffix_array,
    longest_previous_factors,
)
from shelfcast.llm.support.corpus import WHITE_SPACE, distinct_texts
from shelfcast.llm.support.ordering import assign_ordered_key_ids
from shelfcast.llm.support.skew import join_back
from shelfcast.sources.scratch import Workspace, materialize

_DIGEST = ["high", "low"]


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 1, min_lines: int = 1
) -> DataFrame:
    """Remove every run of lines that has an earlier occurrence, ordered by ``doc_id`` and then starting line.

    A run must have at least ``min_lines`` lines and ``min_chars`` characters. With higher thresholds, a short line
    such as a closing brace is only removed as part of a longer duplicate. Lines are split on ``\\n``, trimmed and
    compared by 128-bit digest. Blank lines are always kept and do not break a run.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``longest_run``
    (the line count of its longest duplicate run). Null or empty text returns an empty string with 0 lines.
    Rows are deduplicated by id, null ids are dropped and other columns are ignored. Empty input returns no rows.
    """
    if min(min_chars, min_lines) < 1:
        raise ValueError("A run has at least one line and one character.")
    split_lines = F.when(F.col("text") != "", F.split("text", "\n")).otherwise(
        F.array()
    )
    documents = distinct_texts(docs).select("doc_id", split_lines.alias("lines"))
    with Workspace(docs.sparkSession) as workspace:
        lines = workspace.stage(_hash_lines(documents))
        repeated = join_back(
            lines,
            assign_ordered_key_ids(workspace, lines, _DIGEST, at_least=2),
            _DIGEST,
        )
        symbols = workspace.stage(_with_run_lengths(repeated, min_chars, min_lines))
        deletions = materialize(
            _find_lines_to_remove(
                symbols,
                longest_previous_factors(
                    workspace, build_suffix_array(workspace, symbols)
                ),
            )
        )
    line_numbers = F.transform("lines", lambda _, i: i)
    removed = F.coalesce("removed", F.array())
    remaining_lines = F.transform(
        F.array_except(line_numbers, removed), lambda i: F.get("lines", i)
    )
    # Force a sort-merge join: deletions compress so well that Spark would otherwise broadcast millions of rows.
    return documents.join(deletions.hint("merge"), "doc_id", "left").select(
        "doc_id",
        F.array_join(remaining_lines, "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(removed).cast("long").alias("n_removed"),
        F.zeroifnull("longest_run").cast("long").alias("longest_run"),
    )


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Hash each non-blank line. ``place`` is its index among non-blank lines and ``number`` its original index."""
    trimmed = F.transform(
        "lines",
        lambda line, i: F.struct(
            F.btrim(line, F.lit(WHITE_SPACE)).alias("text"), i.alias("number")
        ),
    )
    non_blank = F.posexplode(F.filter(trimmed, lambda line: line["text"] != "")).alias(
        "place", "line"
    )
    digest_cols = (
        F.xxhash64(F.lit(col_name), "line.text").alias(col_name) for col_name in _DIGEST
    )
    return documents.select("doc_id", non_blank).select(
        *ADDRESS, "line.number", F.length("line.text").alias("chars"), *digest_cols
    )


def _with_run_lengths(lines: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Add ``room`` (lines left in the segment) and ``shortest`` (minimum qualifying run length from this line)."""
    segment_id = F.col("place") - F.row_number().over(
        Window.partitionBy("doc_id").orderBy("place")
    )
    segment_window = Window.partitionBy("doc_id", "stretch")
    ordered_window = segment_window.orderBy("place")
    with_sizes = lines.withColumn("stretch", segment_id).withColumns(
        {
            "room": F.max("place").over(segment_window) - F.col("place") + 1,
            "chars_before": F.sum("chars").over(ordered_window) - F.col("chars"),
            "chars_in_all": F.sum("chars").over(segment_window),
        }
    )
    lines_needed = F.count("*").over(
        segment_window.orderBy("chars_before").rangeBetween(0, min_chars - 1)
    )
    has_enough_chars = F.col("chars_in_all") - F.col("chars_before") >= min_chars
    min_run_length = F.when(
        has_enough_chars, F.greatest(lines_needed, F.lit(min_lines))
    ).otherwise(F.col("room") + 1)
    return with_sizes.select(
        *ADDRESS, "number", "name", "room", min_run_length.alias("shortest")
    )


def _find_lines_to_remove(symbols: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``removed`` line numbers and ``longest_run`` for each document with a duplicate run."""
    run_length = F.when(F.col("length") >= F.col("shortest"), F.col("length"))
    max_run_end = F.max(F.col("place") + run_length).over(
        Window.partitionBy("doc_id").orderBy("place")
    )
    duplicates = (
        symbols.join(matches.hint("merge"), ADDRESS)
        .withColumn("reach", max_run_end)
        .filter("reach > place")
    )
    return duplicates.groupBy("doc_id").agg(
        F.collect_list("number").alias("removed"),
        F.max(run_length).alias("longest_run"),
    )
