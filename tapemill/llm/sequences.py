"""Assemble packed examples into fixed-length training sequences."""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tapemill.llm.packing import END_ID, SequenceCapacity, pack_examples

PAD_ID = 0

_TOKENS_PER_BATCH = 1 << 20
_RESULT_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "segment_lengths": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int64()),
    }
)


def build_training_sequences(
    examples: DataFrame,
    tokenizer_file: Path,
    capacity: SequenceCapacity = SequenceCapacity(),
    prompt: Column | None = None,
    max_padding: int | None = None,
    end_id: int = END_ID,
    pad_id: int = PAD_ID,
) -> DataFrame:
    """Pack the examples and return one row per sequence. See ``pack_examples`` for edge cases.

    ``input_ids`` is padded with ``pad_id`` to the token capacity, and ``loss_mask`` is false for prompts and padding.
    ``segment_lengths`` defines attention boundaries; ``doc_ids`` and ``starts`` identify each segment's source.

    Sequences are assembled in the task that packed them. A retried task may pack its examples differently,
    so shuffling segments between the two steps could mix layouts from different attempts.
    """
    rows_per_batch = max(_TOKENS_PER_BATCH // capacity.tokens, 1)

    def assemble_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segments = (segment for batch in batches for segment in batch.to_pylist())
        rows = (
            _pad_sequence(list(group), capacity.tokens, pad_id)
            for _, group in groupby(segments, itemgetter("sequence_id"))
        )
        for batch_rows in batched(rows, rows_per_batch):
            yield pa.record_batch(list(zip(*batch_rows)), schema=_RESULT_SCHEMA)

    packed = pack_examples(
        examples, tokenizer_file, capacity, prompt, max_padding, end_id
    )
    return packed.mapInArrow(assemble_sequences, from_arrow_schema(_RESULT_SCHEMA))


def _pad_sequence(segments: list[dict], length: int, pad_id: int) -> tuple:
    input_ids = np.full(length, pad_id, np.int32)
    loss_mask = np.zeros(length, bool)
    for segment in segments:
        end = segment["offset"] + segment["length"]
        input_ids[segment["offset"] : end] = np.frombuffer(segment["token_ids"], "<u4")
        loss_mask[end - segment["loss_tokens"] : end] = True
    segment_metadata = (
        [segment[name] for segment in segments]
        for name in ("length", "doc_id", "start")
    )
    return segments[0]["sequence_id"], input_ids, loss_mask, *segment_metadata
