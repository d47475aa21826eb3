"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the source table directory. Every stage except
the last preserves its input columns. Each stage's output is materialized as Parquet under
``spark.checkpoint.dir``, so losing an executor never recomputes an earlier stage.

Null text is treated as empty, text is never truncated, extra columns pass through regardless of name, and
empty input produces empty output. From exact deduplication onward, rows that share a ``doc_id`` are merged
into one document with the maximum text value, and rows with a null ``doc_id`` are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.jaccard_join import drop_near_duplicates
from shelfcast.llm.queries import packing_plan, read_table, toxicity_model
from shelfcast.llm.substring_dedup import drop_repeated_passages
from shelfcast.llm.toxicity import drop_toxic
from shelfcast.sources.scratch import Workspace, expiring_stages, materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a model trained on the toxicity labels in ``sf_dir``. No-op if there are no labels."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by document order."""
    return drop_exact_duplicates(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 13+ words seen in an earlier document, update ``n_chars`` and drop emptied documents."""
    return drop_repeated_passages(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each tokenized document chunk a position in a sequence of at most 2,048 tokens."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("jaccard_join", jaccard_join),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Intermediate outputs are cleaned up on return."""
    with Workspace(spark) as workspace:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            with expiring_stages(spark):
                docs = workspace.stage(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
