"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.runtime import small_table

_SYLLABLES = "ka lo mi ne su ta ri vo pe da ñu çe über THE an ing".split()
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key twin id row data start count size position score label fingerprint spans n_tokens n_bytes n_words"
    " n_hit matches license lot pass shard name rank block statistics a.b"
).split()


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic text from synthetic words, with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=n_words)
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + sep
        for sep in separators
    ).strip()


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return (ID, text) rows covering nulls, blanks, a very long text, duplicate rows, and duplicate or extreme IDs."""
    return [
        (1, generate_text(1, 80)),
        (1, generate_text(1, 80)),
        (2, None),
        (3, ""),
        (4, " \t\n\r\x0b\x0c "),
        (5, "One"),
        (6, generate_text(6, long_text_words)),
        (7, generate_text(7, 60)),
        (7, generate_text(8, 70)),
        (None, generate_text(9, 50)),
        (None, None),
        (
            -(2**63),
            "nul\x00byte \N{GRINNING FACE} 漢字かな\u00a0no\u2003break <|endoftext|> İß",
        ),
        (2**63 - 2, generate_text(1, 80)),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with the operators' columns."""
    df = small_table(spark, rows, schema).repartition(3)
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def collect_row_multiset(df: DataFrame) -> Counter:
    """Collect rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.collect()))
