"""Score texts with an n-gram model trained on the corpus itself, without pruning or broadcasting the model.

The model is as large as the corpus, so it stays distributed. Texts are encoded in blocks. Each block's distinct
n-grams and their training counts are hash-partitioned into shards, which sum the counts and return the totals to
each block (Brants et al. 2007). The block then builds and traverses its part of the backoff automaton.
N-grams are deduplicated within each block, so frequent words do not become hot keys.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.llm import parcels
from tapemill.llm.arrays import (
    combine_hashes,
    distinct,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    split_words,
)
from tapemill.llm.automaton import (
    BOUNDARY_TOKEN,
    BackoffAutomaton,
    Ngrams,
    DirichletSmoothing,
)
from tapemill.llm.expressions import require_integer_id, or_empty
from tapemill.llm.storage import materialize, materialize_result

ORDER = 3
BLOCK_BYTES = 4 << 20
SHARD_NGRAMS = 1_000_000

_BLOCKS = "doc_ids array<long>, trains array<boolean>, tokens binary, vocabulary binary, size long, train_tokens long"
_REQUESTS = "shard long, block long, ngrams binary, counts binary"
_ANSWERS = "shard long, block long, counts binary, types long"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def score_texts(
    docs: DataFrame,
    train: Column,
    order: int = ORDER,
    smoothing: DirichletSmoothing = DirichletSmoothing(),
) -> DataFrame:
    """Fit an n-gram model on the rows where ``train`` is true and score every row.

    Tokens are the ASCII-lowercased words followed by one end token. Returns one row per input row: ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the text's log10 probability under
    the unigram model (``base_score``) and the full model (``score``), and its ``perplexity`` under the full model.

    A null or empty text has only the end token. Duplicate rows each count in training and get the same score. With
    no training rows, the vocabulary has only the unknown token and every score is 0. N-grams are keyed by 64-bit hash.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    is_train = train.eqNullSafe(True).alias("train")
    texts = docs.select(
        require_integer_id(docs), or_empty("text").alias("text"), is_train
    )
    scores = materialize_result(
        docs.sparkSession, "scores", lambda: _compute_scores(texts, order, smoothing)
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _compute_scores(
    texts: DataFrame, order: int, smoothing: DirichletSmoothing
) -> DataFrame:
    blocks = materialize(
        texts.mapInArrow(_encode_blocks, _BLOCKS).withColumn(
            "block", F.monotonically_increasing_id()
        ),
        "blocks",
    )
    n_tokens, n_train_tokens = (
        blocks.agg(F.sum("size"), F.sum("train_tokens")).fillna(0).first()
    )
    n_shards = max(
        n_tokens // SHARD_NGRAMS, texts.sparkSession.sparkContext.defaultParallelism
    )

    # Materialize each n-gram order separately so that only one order's requests are on disk at a time.
    responses = [
        materialize(_lookup_corpus_counts(blocks, depth, n_shards), "ngram-counts")
        for depth in range(order)
    ]
    vocab_size = responses[0].agg(F.sum("types")).first()[0] or 0

    def score_block(block_row: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = _DecodedBlock(block_row.to_pylist()[0])
        ngrams_by_order, counts_by_order = [], []
        for depth, (ngrams, hashes, _) in zip(range(order), block.ngrams()):
            depth_responses = block_responses.filter(
                pc.equal(block_responses["depth"], depth)
            ).sort_by("shard")
            totals = np.empty(len(hashes), np.int64)
            totals[parcels.route_to_shards(hashes % n_shards).order] = (
                parcels.unpack_counts(depth_responses["counts"])
            )
            ngrams_by_order.append(ngrams)
            counts_by_order.append(totals)
        unigram_probs = smoothing.unigram(
            counts_by_order[0], n_train_tokens, vocab_size
        )
        log_probs = BackoffAutomaton(
            ngrams_by_order, counts_by_order, unigram_probs, smoothing
        ).traverse(block.tokens)
        return pa.table(
            {
                "doc_id": pa.array(block.doc_ids, pa.int64()),
                "n_tokens": block.lengths,
                "n_known": block.sum_by_text(
                    (counts_by_order[0] > 0).astype(np.int64)[block.tokens]
                ),
                "base_score": block.sum_by_text(np.log10(unigram_probs)[block.tokens]),
                "score": block.sum_by_text(log_probs),
            }
        )

    responses_by_block = reduce(DataFrame.unionByName, responses).groupBy("block")
    scores = (
        blocks.groupBy("block")
        .cogroup(responses_by_block)
        .applyInArrow(score_block, _SCORES)
    )
    return scores.withColumn("train_tokens", F.lit(n_train_tokens).cast("long"))


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of texts, encoding tokens as indices into a per-block vocabulary of word hashes."""
    for batch in slice_batches(batches, BLOCK_BYTES):
        all_words, offsets = split_words(pc.ascii_lower(batch["text"]))
        encoded = all_words.dictionary_encode()
        tokens = np.insert(encoded.indices.to_numpy() + 1, offsets[1:], BOUNDARY_TOKEN)
        is_train = batch["train"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "trains": pa.ListArray.from_arrays([0, len(batch)], batch["train"]),
                "tokens": [tokens.astype(np.int32).tobytes()],
                "vocabulary": [
                    np.insert(
                        hash_words(encoded.dictionary), BOUNDARY_TOKEN, 1
                    ).tobytes()
                ],
                "size": [len(tokens)],
                "train_tokens": [(np.diff(offsets) + 1)[is_train].sum()],
            }
        )


class _DecodedBlock:
    """A block of tokenized texts deserialized from its stored row."""

    def __init__(self, row: dict) -> None:
        self.doc_ids = row["doc_ids"]
        self.tokens = np.frombuffer(row["tokens"], np.int32).astype(np.int64)
        self.lengths = np.diff(
            np.flatnonzero(self.tokens == BOUNDARY_TOKEN), prepend=-1
        )
        self._vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        self._trains = np.repeat(row["trains"], self.lengths)

    def sum_by_text(self, token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, lengths_to_offsets(self.lengths)[:-1])

    def ngrams(self) -> Iterator[tuple[Ngrams, np.ndarray, np.ndarray]]:
        """Yield this block's distinct n-grams, their hashes and their training counts for orders 1, 2 and so on."""
        vocab_size = len(self._vocabulary)
        hashes = self._vocabulary
        ngram_ids_by_end = self.tokens
        zeros = np.zeros(vocab_size, np.int64)
        yield Ngrams(zeros, np.arange(vocab_size), zeros), hashes, np.bincount(
            ngram_ids_by_end[self._trains], minlength=vocab_size
        )

        tokens_before = concat_ranges(
            np.zeros(len(self.lengths), np.int64), self.lengths
        )
        while True:
            # Index -1 wraps to the block's last token, so the first text follows a boundary token like every other.
            end_positions = np.flatnonzero(tokens_before >= 0)
            keys, ngram_ids = distinct(
                ngram_ids_by_end[end_positions - 1] * vocab_size
                + self.tokens[end_positions]
            )
            ngrams = Ngrams(
                *np.divmod(keys, vocab_size), suffix=np.empty(len(keys), np.int64)
            )
            ngrams.suffix[ngram_ids] = ngram_ids_by_end[end_positions]
            hashes = combine_hashes(
                hashes[ngrams.history], self._vocabulary[ngrams.token]
            )
            yield ngrams, hashes, np.bincount(
                ngram_ids[self._trains[end_positions]], minlength=len(keys)
            )
            ngram_ids_by_end = np.empty_like(self.tokens)
            ngram_ids_by_end[end_positions] = ngram_ids
            tokens_before -= 1


def _lookup_corpus_counts(blocks: DataFrame, depth: int, n_shards: int) -> DataFrame:
    """Return corpus counts of n-grams with ``depth`` tokens of history, per block and shard, in request order."""
    requests = blocks.mapInArrow(
        partial(_ask, depth=depth, n_shards=n_shards), _REQUESTS
    )
    return (
        requests.groupBy("shard")
        .applyInArrow(_aggregate_shard_counts, _ANSWERS)
        .withColumn("depth", F.lit(depth))
    )


def _ask(
    batches: Iterator[pa.RecordBatch], depth: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for row in (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    ):
        _, hashes, counts = next(islice(_DecodedBlock(row).ngrams(), depth, None))
        sort_indices, shards, bounds = parcels.route_to_shards(hashes % n_shards)
        packed = parcels.pack_values(hashes[sort_indices], bounds), parcels.pack_counts(
            counts[sort_indices], bounds
        )
        block_ids = np.full(len(shards), row["block"])
        yield pa.record_batch(
            [shards, block_ids, *packed], ["shard", "block", "ngrams", "counts"]
        )


def _aggregate_shard_counts(shard: pa.Table) -> pa.Table:
    """Return total counts per request. The first row's ``types`` is the shard's distinct training n-gram count."""
    ngrams, bounds = parcels.unpack_values(shard["ngrams"], np.uint64)
    _, ngram_ids = np.unique(ngrams, return_inverse=True)
    totals = np.bincount(ngram_ids, parcels.unpack_counts(shard["counts"])).astype(
        np.int64
    )
    packed_counts = parcels.pack_counts(totals[ngram_ids], bounds)
    distinct_counts = np.zeros(len(shard), np.int64)
    distinct_counts[0] = np.count_nonzero(totals)
    return pa.table(
        {
            "shard": shard["shard"],
            "block": shard["block"],
            "counts": packed_counts,
            "types": distinct_counts,
        }
    )
