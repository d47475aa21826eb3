"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.frames import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "  two   Spaces\tand a tab \r\n\r\n",
    "no break and em space and \x1c separator \x85 next",
    "ΟΔΟΣ İstanbul ǅ ß ﬁ ① é ́lone Ａ　ｶﾞ",
    "\N{GRINNING FACE}\U0001fae8 日本語のテキスト \x00 � \U000e0041",
    "▁marked ▁▁twice▁ <s> </s> <unk> <0x41> <|endoftext|> it's 3.14",
    "x" * 5000,
]


def documents(
    spark: SparkSession, texts: Sequence[str | None] | Mapping[int, str | None]
) -> DataFrame:
    """Create a documents DataFrame, using mapping keys or sequence indices as ``doc_id``."""
    return create_df(
        spark,
        texts.items() if isinstance(texts, Mapping) else enumerate(texts),
        "doc_id long, text string",
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocab_size: int = 10**6) -> str:
    """Generate random words. With a large vocabulary, different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    values_by_id = {
        row[df.columns[0]]: (
            row[columns[0]] if len(columns) == 1 else tuple(map(row.get, columns))
        )
        for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
