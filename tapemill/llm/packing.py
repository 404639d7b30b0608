"""Pack examples into training sequences using vector bin packing.

A sequence is a bin with three capacities: tokens, segments and loss tokens. It is filled using the dot-product
heuristic (Panigrahy et al. 2011): among the pending examples that fit, pick the one whose demand vector best aligns
with the remaining capacity. Each task tokenizes and packs its own partition as a stream, so there is no shuffle and
no key skew.
"""

from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapemill.llm.arrays import slice_batches
from tapemill.llm.expressions import sanitize_utf8, require_integer_id
from tapemill.llm.vocabularies import WordEncoder

END_ID = 1
POOL_SIZE = 1024

_PIECES_PER_BATCH = 1000
_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "loss_tokens",
)
_RESULT_SCHEMA = pa.schema(
    {**dict.fromkeys(_INTEGER_COLUMNS, pa.int64()), "token_ids": pa.binary()}
)


class SequenceCapacity(NamedTuple):
    """Per-sequence limits on tokens, segments and loss tokens."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """A contiguous slice of an example's token ids. The first ``prompt_tokens`` are excluded from the loss."""

    doc_id: int | None
    doc_tokens: int
    start: int
    prompt_tokens: int
    ids: np.ndarray

    def demand(self) -> tuple[int, int, int]:
        """Return the capacity this piece uses, as ``(tokens, segments, loss_tokens)``."""
        return len(self.ids), 1, len(self.ids) - self.prompt_tokens

    def fitting(self, max_tokens: int, max_loss_tokens: int) -> int:
        """Return the length of the longest prefix that fits within the given limits."""
        return min(len(self.ids), max_tokens, self.prompt_tokens + max_loss_tokens)

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        head_prompt_tokens = min(self.prompt_tokens, length)
        head = self._replace(
            prompt_tokens=head_prompt_tokens, ids=self.ids[:length].copy()
        )
        tail = self._replace(
            start=self.start + length,
            prompt_tokens=self.prompt_tokens - head_prompt_tokens,
        )
        return head, tail._replace(ids=self.ids[length:])


def pack_examples(
    examples: DataFrame,
    tokenizer_file: Path,
    capacity: SequenceCapacity = SequenceCapacity(),
    prompt: Column | None = None,
    max_padding: int | None = None,
    eos_id: int = END_ID,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Tokenize and pack the examples, assigning every token to exactly one piece of one sequence.

    An example consists of its ``prompt`` tokens (excluded from the loss), its ``text`` tokens and ``eos_id``. It is
    split only if it exceeds the sequence capacity or, when ``max_padding`` is set, to fill a sequence that would
    otherwise need more padding than that. Up to ``pool_size`` pieces are buffered; ties go to the lowest slot.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the example's ``doc_tokens`` tokens,
    ``sequence_id`` (unique, not consecutive), ``offset`` in the sequence (contiguous from 0), ``loss_tokens`` (counted
    from the end of the piece) and ``token_ids`` as little-endian 32-bit integers. A null or empty text yields only
    the EOS token, and duplicate rows are each packed. The layout depends on the partitioning, and the last sequence
    of each partition may be underfilled.
    """
    if min(*capacity, pool_size) < 1:
        raise ValueError("Every capacity and the pool size must be at least 1")
    tokenizer_broadcast = examples.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition_id = WordEncoder(tokenizer_broadcast.value), 0

        def iter_pieces() -> Iterator[Piece]:
            nonlocal partition_id
            for batch in slice_batches(batches):
                partition_id = batch["partition"][0].as_py()
                for example in _tokenize_batch(batch, encoder, eos_id):
                    yield from _split_to_capacity(example, capacity)

        sequences = enumerate(
            fill_sequences(iter_pieces(), capacity, pool_size, max_padding)
        )
        rows = (
            row
            for index, sequence in sequences
            for row in _sequence_to_rows(sequence, (partition_id << 32) + index)
        )
        for batch_rows in batched(rows, _PIECES_PER_BATCH):
            yield pa.record_batch(list(zip(*batch_rows)), schema=_RESULT_SCHEMA)

    return examples.select(
        require_integer_id(examples),
        sanitize_utf8("text").alias("text"),
        (F.lit("") if prompt is None else sanitize_utf8(prompt)).alias("prompt"),
        F.spark_partition_id().alias("partition"),
    ).mapInArrow(pack_partition, from_arrow_schema(_RESULT_SCHEMA))


def fill_sequences(
    pieces: Iterable[Piece],
    capacity: SequenceCapacity,
    pool_size: int,
    max_padding: int | None,
) -> Iterator[list[Piece]]:
    """Pack pieces into sequences using the dot-product heuristic. Each piece must fit within ``capacity``."""
    piece_iter = iter(pieces)
    pending = {}
    free_slots = list(range(pool_size))
    limits = np.array(capacity, float)
    empty_slot_sentinel = limits + 1
    demands = np.repeat(empty_slot_sentinel[:, None], pool_size, axis=1)
    while True:
        for slot, piece in zip(free_slots, piece_iter):
            pending[slot], demands[:, slot] = piece, piece.demand()
        if not pending:
            return
        sequence = []
        remaining = limits.copy()
        free_slots = []
        while (
            scores := (remaining / limits**2)
            @ demands
            * (demands <= remaining[:, None]).all(axis=0)
        ).any():
            slot = int(scores.argmax())
            sequence.append(pending.pop(slot))
            remaining -= demands[:, slot]
            demands[:, slot] = empty_slot_sentinel
            free_slots.append(slot)

        tokens_left, segments_left, loss_tokens_left = map(int, remaining)
        if (
            max_padding is not None
            and tokens_left > max_padding
            and segments_left
            and pending
        ):
            slot, oldest_piece = next(iter(pending.items()))
            if length := oldest_piece.fitting(tokens_left, loss_tokens_left):
                head, pending[slot] = oldest_piece.cut(length)
                demands[:, slot] = pending[slot].demand()
                sequence.append(head)
        yield sequence


def _tokenize_batch(
    batch: pa.RecordBatch, encoder: WordEncoder, eos_id: int
) -> Iterator[Piece]:
    def encode_column(column: str) -> list[np.ndarray]:
        ids, offsets = encoder.encode(batch[column])
        return np.split(ids, offsets[1:-1])

    eos = np.array([eos_id], "<u4")
    for doc_id, prompt_ids, text_ids in zip(
        batch["doc_id"].to_pylist(), encode_column("prompt"), encode_column("text")
    ):
        ids = np.concatenate((prompt_ids, text_ids, eos))
        yield Piece(doc_id, len(ids), 0, len(prompt_ids), ids)


def _split_to_capacity(piece: Piece, capacity: SequenceCapacity) -> Iterator[Piece]:
    while (length := piece.fitting(capacity.tokens, capacity.loss_tokens)) < len(
        piece.ids
    ):
        head, piece = piece.cut(length)
        yield head
    yield piece._replace(ids=piece.ids.copy())


def _sequence_to_rows(sequence: list[Piece], sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for piece in sequence:
        length, _, loss_tokens = piece.demand()
        yield piece.doc_id, piece.start, length, piece.doc_tokens, sequence_id, offset, loss_tokens, piece.ids.tobytes()
        offset += length
