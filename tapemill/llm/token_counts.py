"""Count tokens by section or field, tokenizing each whole document once.

Tokenizing sections separately gives wrong counts because tokens can cross section boundaries. Instead, each token
is mapped back to its character span, and the spans are interval-joined to the sections within the same task, so
tokens are never shuffled.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapemill.llm.arrays import lengths_to_offsets, slice_batches, get_utf8_buffers
from tapemill.llm.expressions import sanitize_utf8, require_integer_id, or_empty
from tapemill.llm.vocabularies import ByteEncoder

# Each rule picks the anchor character in a token's span [start, end) that determines the token's section.
ALLOCATION_RULES = {
    "first": lambda start, end: start,
    "middle": lambda start, end: (start + end) // 2,
    "last": lambda start, end: end - 1,
}

_COUNT_COLUMNS = ("start", "end", "n_tokens", "n_inside", "n_crossing", "doc_tokens")
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "section": pa.string(),
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
    }
)


def section(
    name: str | Column | None, start: Column | int, end: Column | int
) -> Column:
    """Build a struct for the named text span ``[start, end)``, using zero-based code point offsets."""
    bounds = (
        F.lit(start).cast("long").alias("start"),
        F.lit(end).cast("long").alias("end"),
    )
    return F.struct(F.lit(name).cast("string").alias("name"), *bounds)


def split_into_sections(text: Column) -> Column:
    """Split a text into contiguous ``lead`` (first sentence or line), ``body`` and ``closing`` (last line) sections."""
    length = F.length(text)
    lead_end = F.length(F.regexp_extract(text, r"(?s)^.*?(?:[.!?] |\n|\z)", 0))
    last_line_length = F.when(
        text.contains("\n"), F.length(F.substring_index(text, "\n", -1))
    ).otherwise(0)
    return F.array(
        section("lead", 0, lead_end),
        section("body", lead_end, length - last_line_length),
        section("closing", length - last_line_length, length),
    )


def concat_fields_with_sections(
    columns: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate string columns, treating null as empty, and return the text with one section per column."""
    sections, start = [], F.lit(0)
    for column in columns:
        end = start + F.length(or_empty(column))
        sections.append(section(column, start, end))
        start = end + len(separator)
    return F.concat_ws(separator, *map(or_empty, columns)), F.array(*sections)


def count_section_tokens(
    docs: DataFrame, sections: Column, ranks_file: Path, rule: str = "middle"
) -> DataFrame:
    """Return one row of token counts per document and element of ``sections``, an array of ``section`` structs.

    * ``n_tokens``: tokens whose first, middle or last character, depending on ``rule``, is in the section. If a
      token has two middle characters, the later one is used. These counts sum to ``doc_tokens`` when the sections
      cover the text without gaps or overlaps.
    * ``n_inside``: tokens fully contained in the section.
    * ``n_crossing``: tokens that cross one of the section's boundaries.

    Sections may overlap or leave gaps. They are clipped to the text, and a null bound defaults to its start or end.
    A document with no sections gets one empty, unnamed section. Null text has no tokens, special token strings
    are treated as ordinary text, and duplicate rows are counted separately.
    """
    get_anchor = ALLOCATION_RULES[rule]
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(
        Path(ranks_file).read_text(encoding="ascii")
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(broadcast_ranks.value)
        for batch in slice_batches(batches):
            token_start, token_end, text_offsets = _compute_token_spans(
                batch["text"], encoder
            )
            spans = batch["sections"].flatten()
            row_indices = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["sections"])
            )
            doc_offset = text_offsets[row_indices]
            length = np.diff(text_offsets)[row_indices]
            start = doc_offset + np.clip(
                spans.field("start").fill_null(0).to_numpy(), 0, length
            )
            end = doc_offset + np.clip(
                spans.field("end").fill_null(length.max()).to_numpy(),
                start - doc_offset,
                length,
            )

            anchor = get_anchor(token_start, token_end)
            n_tokens = np.searchsorted(anchor, end) - np.searchsorted(anchor, start)
            n_inside = np.maximum(
                np.searchsorted(token_end, end, "right")
                - np.searchsorted(token_start, start),
                0,
            )
            n_overlapping = np.searchsorted(token_start, end) - np.searchsorted(
                token_end, start, "right"
            )
            n_crossing = np.where(start < end, n_overlapping - n_inside, 0)
            doc_tokens = np.diff(np.searchsorted(token_start, text_offsets))[
                row_indices
            ]
            counts = (
                start - doc_offset,
                end - doc_offset,
                n_tokens,
                n_inside,
                n_crossing,
                doc_tokens,
            )
            yield pa.record_batch(
                [batch["doc_id"].take(row_indices), spans.field("name"), *counts],
                schema=_RESULT_SCHEMA,
            )

    sections_or_null = F.nullif(F.array_compact(sections), F.array())
    return docs.select(
        require_integer_id(docs),
        sanitize_utf8("text").alias("text"),
        F.coalesce(sections_or_null, F.array(section(None, 0, 0))).alias("sections"),
    ).mapInArrow(count_tokens, from_arrow_schema(_RESULT_SCHEMA))


def _compute_token_spans(
    texts: pa.Array, encoder: ByteEncoder
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token starts, token ends and text offsets as code point positions in the concatenated texts.

    A token containing only part of a multibyte character spans the whole character.
    """
    data, byte_offsets = get_utf8_buffers(texts)
    char_offsets = lengths_to_offsets((data & 0b1100_0000) != 0b1000_0000)
    token_offsets = lengths_to_offsets(
        np.concatenate([encoder.token_sizes(text) for text in texts.to_pylist()])
    )
    return (
        char_offsets[token_offsets[:-1] + 1] - 1,
        char_offsets[token_offsets[1:]],
        char_offsets[byte_offsets],
    )
