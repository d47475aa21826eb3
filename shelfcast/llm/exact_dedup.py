"""Exact deduplication using deterministic block IDs, implemented entirely with DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to give identical blocks the same integer ID. Adjacent
IDs are then paired and the pairs assigned IDs in the same way, until one pair remains per document. Two
documents have the same final pair at the same level if and only if their texts are equal. Hashes are used
only to partition blocks, never to test equality, so hash collisions cannot cause false matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.support.corpus import WHITE_SPACE, distinct_texts, keep_documents
from shelfcast.llm.support.ordering import assign_ordered_key_ids
from shelfcast.llm.support.skew import HotKeys, group_size, join_back
from shelfcast.sources.scratch import Workspace, materialize

BLOCK_BYTES = 2048
_PAIR = ["head", "tail"]
_DEDUP_KEY = ["level", *_PAIR]
_NO_TAIL = -1


def exact_duplicates(
    docs_df: DataFrame, ignored_chars: str = WHITE_SPACE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group documents whose texts are identical after removing ``ignored_chars``.

    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    (the hash of the normalized text). Each group keeps the longest original text, breaking ties by smallest ID.
    Null, empty and blank texts form one group. Rows are deduplicated by ID, and rows with a null ID are dropped.
    Other columns are ignored, and empty input produces no rows. Text of any length is shuffled once, in blocks.
    """
    return _find_duplicate_groups(distinct_texts(docs_df), ignored_chars, block_bytes)


def drop_exact_duplicates(
    docs_df: DataFrame, ignored_chars: str = WHITE_SPACE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the rows of the documents that ``exact_duplicates`` keeps, preserving all columns."""
    return keep_documents(
        docs_df,
        lambda texts_df: _find_duplicate_groups(
            texts_df, ignored_chars, block_bytes
        ).filter("kept"),
    )


def _find_duplicate_groups(
    texts_df: DataFrame, ignored_chars: str, block_bytes: int
) -> DataFrame:
    normalized_text = reduce(
        lambda text, character: F.replace(text, F.lit(character)),
        ignored_chars,
        F.col("text"),
    )
    contents_df = texts_df.select(
        "doc_id",
        F.length("text").alias("n_chars"),
        normalized_text.cast("binary").alias("content"),
    )
    blocks = _blocks(F.col("content"), block_bytes)
    with Workspace(texts_df.sparkSession) as workspace:
        digest = F.sha2("content", 256).alias("text_sha256")
        partition_hashes = F.transform(blocks, _partition_hash).alias("routes")
        metadata_df = workspace.stage(
            contents_df.select("doc_id", "n_chars", digest, partition_hashes)
        )
        hot_keys = HotKeys.counted(
            metadata_df.select(F.explode("routes").alias("route")), ["route"]
        )
        n_blocks = _block_count(F.col("content"), block_bytes).alias("width")
        blocks_df = contents_df.select(
            "doc_id", n_blocks, F.posexplode(blocks).alias("place", "block")
        )
        leaves_df = _assign_block_ids(workspace, blocks_df, hot_keys)
        members_df = workspace.stage(
            _compute_dedup_keys(workspace, leaves_df).join(
                metadata_df.drop("routes"), "doc_id"
            )
        )
        keep_id = F.min_by("doc_id", F.struct(-F.col("n_chars"), "doc_id")).alias(
            "keep_id"
        )
        groups_df = workspace.stage(
            members_df.groupBy(*_DEDUP_KEY).agg(keep_id, group_size())
        )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        joined_df = join_back(members_df, groups_df, _DEDUP_KEY)
        return materialize(
            joined_df.select(
                "doc_id",
                "keep_id",
                F.col("size").alias("group_size"),
                is_kept,
                "text_sha256",
            )
        )


def _block_count(content: Column, block_bytes: int) -> Column:
    return F.greatest(F.ceil(F.length(content) / block_bytes), F.lit(1)).cast("int")


def _blocks(content: Column, block_bytes: int) -> Column:
    def split_into_blocks(data: Column) -> Column:
        indices = F.sequence(F.lit(0), _block_count(data, block_bytes) - 1)
        return F.transform(
            indices,
            lambda index: F.substring(data, index * block_bytes + 1, block_bytes),
        )

    # Bind the content to a lambda variable so that it is read once per row instead of once per block.
    return F.transform(F.array(content), split_into_blocks)[0]


def _partition_hash(block: Column) -> Column:
    return F.xxhash64(block)


def _assign_block_ids(
    workspace: Workspace, blocks_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Assign each block the row ID of the first identical block in sort order, in the ``name`` column.

    Hot blocks are salted across several buckets. Only the first copy in each bucket retains its content,
    which is used to map the per-bucket IDs to one canonical ID.
    """
    group_keys = ["route", "salt", "block"]
    position_keys = ["doc_id", "place"]
    salted_df = hot_keys.salted(
        blocks_df.withColumn("route", _partition_hash(F.col("block")))
    ).repartition("route", "salt")
    sorted_df = salted_df.sortWithinPartitions(*group_keys, *position_keys).withColumn(
        "number", F.monotonically_increasing_id()
    )
    block_ids_df = sorted_df.withColumn(
        "name",
        F.min("number").over(Window.partitionBy(*group_keys).orderBy(*position_keys)),
    )
    is_first_in_salt_bucket = (F.col("salt") > 0) & (F.col("name") == F.col("number"))
    block_ids_df = workspace.stage(
        block_ids_df.select(
            *position_keys,
            "width",
            "name",
            F.when(is_first_in_salt_bucket, F.col("block")).alias("block"),
        )
    )
    representatives_df = block_ids_df.dropna(subset="block")
    canonical_ids_df = representatives_df.select(
        "name", F.min("name").over(Window.partitionBy("block")).alias("agreed")
    )
    joined_df = block_ids_df.drop("block").join(
        F.broadcast(canonical_ids_df), "name", "left"
    )
    return joined_df.select(
        *position_keys, "width", F.coalesce("agreed", "name").alias("name")
    )


def _compute_dedup_keys(workspace: Workspace, nodes_df: DataFrame) -> DataFrame:
    """Merge each document's node IDs pairwise and return the root pair's ``level``, ``head`` and ``tail``."""
    root_dfs = []
    while True:
        pairs_df = workspace.stage(_pair_adjacent_nodes(nodes_df))
        root_dfs.append(
            pairs_df.filter("width = 1").select(
                "doc_id", F.lit(len(root_dfs)).alias("level"), *_PAIR
            )
        )
        pending_df = pairs_df.filter("width > 1")
        if pending_df.isEmpty():
            return reduce(DataFrame.union, root_dfs)
        nodes_df = join_back(
            pending_df, assign_ordered_key_ids(workspace, pending_df, _PAIR), _PAIR
        )


def _pair_adjacent_nodes(nodes_df: DataFrame) -> DataFrame:
    is_head = F.col("place") % 2 == 0
    partial_pairs_df = nodes_df.select(
        "doc_id",
        F.shiftright("place", 1).alias("place"),
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.when(is_head, F.col("name")).alias("head"),
        F.when(is_head, _NO_TAIL).otherwise(F.col("name")).alias("tail"),
    )
    return partial_pairs_df.groupBy("doc_id", "place", "width").agg(
        *(F.max(column).alias(column) for column in _PAIR)
    )
