"""Queries that run each corpus operator on a folder of tables, using its production settings.

The folder contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) and ``pages`` (page_id,
url, html), each stored at ``<name>.parquet``. Tokenizer files are read from the ``tokenizers`` directory, which
defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.exact_dedup import exact_duplicates
from shelfcast.llm.html_extraction import extract_main_text, fit_block_weights
from shelfcast.llm.jaccard_join import near_duplicates
from shelfcast.llm.language_id import fit_languages, identify_languages
from shelfcast.llm.line_dedup import remove_repeated_lines
from shelfcast.llm.packing import pack_pieces, token_pieces
from shelfcast.llm.periodic_runs import collapse_runs
from shelfcast.llm.prefix_trie import prefix_trie
from shelfcast.llm.quality_rules import (
    fit_quality_rules,
    apply_quality_rules,
    text_statistics,
)
from shelfcast.llm.sentence_pieces import encode_pieces, vocabulary
from shelfcast.llm.sketch_dedup import sketch_near_duplicates
from shelfcast.llm.substring_dedup import remove_repeated_passages
from shelfcast.llm.toxicity import THRESHOLD, FtrlTrainer, ToxicityModel, score_toxicity
from shelfcast.sources.scratch import materialize

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    """Return the path to a tokenizer file. The file only needs to exist on the machine that submits the job."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _in_fold(n_folds: int, fold: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _words_sha256() -> Column:
    """Return the SHA-256 hash of ``text`` after trimming and collapsing whitespace."""
    return F.sha2(F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " ")), 256)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 13-word sequence that also appears in an earlier document, and hash the remaining words."""
    deduped_df = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=13
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _words_sha256().alias("kept_sha256")
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, adverts, notices and comments."""
    pages = read_table(spark, folder, "pages")
    articles_df = extract_main_text(pages, fit_block_weights(pages))
    return articles_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_blocks",
        "n_kept",
    )


def language_id(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(4, 2)
    model = fit_languages(
        docs.filter(~is_held_out), vocabulary(tokenizer_file(PIECE_MODEL, tokenizers))
    )
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document against the base rules and the rules learned from the quality labels."""
    stats_df = materialize(text_statistics(read_table(spark, folder, "documents")))
    evaluated_df = apply_quality_rules(
        stats_df, fit_quality_rules(stats_df, read_table(spark, folder, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate line sequences of any length, keeping the first occurrence."""
    return remove_repeated_lines(read_table(spark, folder, "documents"), min_chars=1)


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 75%."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=75, width=5)


def toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``folder``, holding out a third of the documents."""
    return FtrlTrainer().fit(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~_in_fold(3, 1))
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. A third of the documents are held out of training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    scores_df = score_toxicity(docs, toxicity_model(docs, folder))
    return scores_df.select(
        "doc_id", _in_fold(3, 1).alias("held_out"), "score", predicted
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and select one per group to keep."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def packing_plan(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence, with a checksum of its token ids."""
    chunks_df = token_pieces(docs, tokenizer_file(WORD_TOKENIZER, tokenizers))
    return pack_pieces(chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def best_fit_packing(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences using the best-two-fit bin packing heuristic."""
    return packing_plan(read_table(spark, folder, "documents"), tokenizers)


def sentencepiece_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash its token ids, their byte spans and the decoded text."""
    encoded_df = encode_pieces(
        read_table(spark, folder, "documents"),
        tokenizer_file(PIECE_MODEL, tokenizers),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.xxhash64("bounds").alias("spans_xxhash64"),
    )


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose four-word shingles are at least 80% similar, and keep the first of each group."""
    return sketch_near_duplicates(
        read_table(spark, folder, "documents"), percent=80, width=4
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, longest run, and hashes of its runs and collapsed text."""
    longest_run = F.array_min(
        F.transform("runs", lambda run: F.struct(-run["length"], run.alias("run")))
    )["run"]
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        collapse_runs(docs, min_exponent=4, min_words=6)
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
            _words_sha256().alias("collapsed_sha256"),
        )
    )


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return every prefix trie node with a hash of the ids of the conversations that end there."""
    trie = prefix_trie(turns, conversations)
    node_key = ["conv_id", "depth"]
    # Partial SHA-256 hashes cannot be merged, so stream each node's ids in order, one size-bounded row at a time.
    sorted_df = trie.endings.repartition(*node_key).sortWithinPartitions(
        *node_key, F.get("members", 0)
    )
    ids = (
        F.concat_ws(",", F.col("members").cast("array<string>"))
        .cast("binary")
        .alias("ids")
    )
    digests_df = sorted_df.select(*node_key, ids).mapInArrow(
        _digest_ids, "conv_id long, depth long, digest string"
    )
    return trie.nodes.join(digests_df.hint("merge"), node_key, "left").select(
        *node_key,
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _digest_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (conv_id, depth), node_rows in groupby(rows, lambda row: row[:2]):
            digest = hashlib.sha256(next(node_rows)[2])
            for *_, ids in node_rows:
                digest.update(b"," + ids)
            yield {"conv_id": conv_id, "depth": depth, "digest": digest.hexdigest()}

    digest_rows = iter_digests()
    while batch := list(islice(digest_rows, 10_000)):
        yield pa.RecordBatch.from_pylist(batch)
