"""Packed sequences respect the token, segment and loss-token limits, and every example round-trips exactly."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapemill.llm import queries
from tapemill.llm.packing import (
    END_ID,
    SequenceCapacity,
    Piece,
    fill_sequences,
    pack_examples,
)
from tapemill.llm.sequences import PAD_ID, build_training_sequences
from tapemill.llm.vocabularies import WordEncoder, resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TEXT_FRAGMENTS = [
    *"aZsÉßÿЁжİΣ7.,!'_<| \n\x1c\xa0\u0301",
    "'ll",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return resolve_vocabulary_path(queries.PACKING_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return WordEncoder(tokenizer_file.read_text())


def validate_and_unpack(
    pieces: list, capacity: SequenceCapacity
) -> dict[int, list[int]]:
    """Return token ids per example, asserting that the pieces fit the capacity and have no gaps or overlaps."""
    usage_by_sequence = defaultdict(lambda: np.zeros(3, int))
    examples = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == usage_by_sequence[piece.sequence_id][0]
        usage_by_sequence[piece.sequence_id] += (piece.length, 1, piece.loss_tokens)
    assert all((usage <= capacity).all() for usage in usage_by_sequence.values())
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(examples[piece.doc_id])
        examples[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert all(piece.doc_tokens == len(examples[piece.doc_id]) for piece in pieces)
    return examples


@pytest.mark.parametrize("max_padding", [None, 0])
def test_packed_documents_round_trip(spark, tokenizer_file, ids_of, max_padding):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, seed) for seed in range(60)),
        *[""] * 30,
    ]
    capacity = SequenceCapacity(256, 5, 256)
    pieces = pack_examples(
        documents(spark, texts),
        tokenizer_file,
        capacity,
        max_padding=max_padding,
        pool_size=16,
    )
    pieces = pieces.coalesce(1).collect()
    assert validate_and_unpack(pieces, capacity) == {
        doc_id: [*ids_of(text), END_ID] for doc_id, text in enumerate(texts)
    }
    if max_padding is None:
        assert all(
            piece.length == piece.doc_tokens
            for piece in pieces
            if piece.doc_tokens <= capacity.tokens
        )


def test_only_responses_count_against_the_loss_limit(
    spark, data_dir, tokenizer_file, ids_of
):
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet").withColumnRenamed(
        "conv_id", "doc_id"
    )
    prompts = turns.filter("turn = 0").select("doc_id", F.col("text").alias("question"))
    examples = prompts.join(turns.filter("turn = 1"), "doc_id")
    capacity = SequenceCapacity(1024, 4, 400)
    pieces = pack_examples(
        examples, tokenizer_file, capacity, prompt=F.col("question")
    ).collect()
    rows = examples.collect()
    expected = {
        row.doc_id: [*ids_of(row.question), *ids_of(row.text), END_ID] for row in rows
    }
    assert validate_and_unpack(pieces, capacity) == expected
    assert sum(piece.loss_tokens for piece in pieces) == sum(
        len(ids_of(row.text)) + 1 for row in rows
    )


def test_training_rows_are_padded_and_mask_prompts_and_padding(
    spark, tokenizer_file, ids_of
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 3 * seed) for seed in range(40))]
    question = generate_text(99, 4)
    rows = build_training_sequences(
        documents(spark, texts),
        tokenizer_file,
        SequenceCapacity(128, 4, 100),
        F.lit(question),
    ).collect()
    segments, examples = [], defaultdict(list)
    for row in rows:
        tokens = np.column_stack((row.input_ids, row.loss_mask))
        *parts, padding = np.split(tokens, np.cumsum(row.segment_lengths))
        assert (
            len(tokens) == 128
            and len(parts) <= 4
            and sum(row.loss_mask) <= 100
            and (padding == (PAD_ID, 0)).all()
        )
        segments += zip(
            row.doc_ids, row.starts, (part.tolist() for part in parts), strict=True
        )
    for doc_id, _, tokens in sorted(segments):
        examples[doc_id] += tokens
    masked_prompt = [[token, 0] for token in ids_of(question)]
    assert examples == {
        n: masked_prompt + [[token, 1] for token in (*ids_of(text), END_ID)]
        for n, text in enumerate(texts)
    }


def test_empty_input_produces_no_training_rows(spark, tokenizer_file):
    assert (
        build_training_sequences(documents(spark, []), tokenizer_file).collect() == []
    )


def test_dot_product_heuristic_pairs_complementary_examples():
    loss_heavy, prompt_heavy = (
        Piece(doc_id, 50, 0, prompt_len, np.zeros(50))
        for doc_id, prompt_len in enumerate((5, 45))
    )
    sequences = fill_sequences(
        [prompt_heavy] * 4 + [loss_heavy] * 4, SequenceCapacity(100, 8, 50), 8, None
    )
    assert [[piece.doc_id for piece in sequence] for sequence in sequences] == [
        [0, 1]
    ] * 4


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 8), st.integers(1, 8)), max_size=25))
def test_packing_matches_reference_heuristic_and_breaks_ties_by_input_order(sizes):
    def score_alignment(piece):
        return sum(
            demand * available / limit**2
            for demand, available, limit in zip(piece.demand(), remaining, capacity)
        )

    capacity = SequenceCapacity(16, 4, 8)
    pieces = [
        Piece(n, n_prompt + n_loss, 0, n_prompt, np.zeros(n_prompt + n_loss))
        for n, (n_prompt, n_loss) in enumerate(sizes)
    ]
    pending, expected = dict(enumerate(pieces)), []
    while pending:
        remaining, sequence = np.array(capacity), []
        while candidates := [
            piece for piece in pending.values() if (piece.demand() <= remaining).all()
        ]:
            sequence.append(max(candidates, key=score_alignment).doc_id)
            remaining -= pending.pop(sequence[-1]).demand()
        expected.append(sequence)
    assert [
        [piece.doc_id for piece in sequence]
        for sequence in fill_sequences(pieces, capacity, 32, None)
    ] == expected


def test_conversation_packing_saturates_all_limits_and_includes_every_response(
    spark, data_dir, ids_of
):
    pieces = queries.packed_conversations(spark, data_dir)
    usage = np.array(
        pieces.groupBy("sequence_id")
        .agg(F.sum("length"), F.count("*"), F.sum("loss_tokens"))
        .collect()
    )
    assert all(
        0.99 < utilization <= 1
        for utilization in usage[:, 1:].max(axis=0) / queries.INSTRUCTION_CAPACITY
    )
    responses = (
        spark.read.parquet(f"{data_dir}/conversations.parquet")
        .filter("role = 'assistant'")
        .collect()
    )
    loss_token_counts = pieces.groupBy("conv_id", "turn").sum("loss_tokens").collect()
    assert sorted(loss_token_counts) == sorted(
        (row.conv_id, row.turn, len(ids_of(row.text)) + 1) for row in responses
    )


def test_document_packing_has_low_padding_overhead(spark, data_dir):
    pieces = queries.packed_sequences(spark, data_dir)
    n_sequences, n_tokens = pieces.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length)"
    ).first()
    assert 0.995 < n_tokens / (2048 * n_sequences) <= 1


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(resolve_vocabulary_path("byte_bpe_50k.json").read_text())
