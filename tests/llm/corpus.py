"""Small test corpora and shared helpers. All text is synthetic, generated from made-up words."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "One  TWO\tthree",
    "ÉCOLE école İstanbul ΟΔΟΣ non breaking wide　space unit\x1fseparator nul\x00inside next\x85line",
    "漢字 😀😀 é ́e 🇫🇷 it's 2.50€ <|endoftext|> a<|endoftext|>b",
    "x" * 5000 + " " + "x" * 5001,
    "again " * 80,
    "line one\r\nline one\r\n\r\nline one",
)


def generate_text(
    seed: int, n_words: int, vocabulary: int = 5000, line_words: int = 12
) -> str:
    """Generate lines of random words, each line ending in a full stop."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]
    return "\n".join(
        " ".join(words[start : start + line_words]) + "."
        for start in range(0, n_words, line_words)
    )


def perturb_text(text: str, seed: int, n_edits: int) -> str:
    """Randomly replace or delete ``n_edits`` space-separated words."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["", f"edit{seed}x{index}"])
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split the text on ASCII whitespace, optionally lowercasing A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text) if lower else text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z only, returning an empty string for null input."""
    return (text or "").translate(_ASCII_LOWER_TABLE)


def sliding_windows(items: list[str], width: int) -> list[tuple[str, ...]]:
    """Return all windows of ``width`` consecutive items."""
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str | None = "site"
) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def sort_by_doc_id(df: DataFrame) -> list:
    """Collect the rows and sort them by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' intermediate and output columns."""
    names = """doc host page lines words positions kept clean_text N_Words n_hit n_dropped_lines contaminated doc_key
        terms phrase start length spans text_key row_key node copies count score draw train prompt partition a.b"""
    return df.select("*", *(F.lit("extra").alias(name) for name in names.split()))
