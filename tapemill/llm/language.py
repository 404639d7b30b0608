"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984).

Each language has a tree of byte contexts. A byte is coded in the longest known context. If the byte was never seen
in that context, an escape (Moffat's method C) backs off to the next shorter one, excluding the bytes already ruled
out. The model is static, so a byte's code length depends only on the n-gram ending at that byte, and each distinct
n-gram is scored once per batch. The predicted language is the one with the shortest code for the whole text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.llm.arrays import search_sorted_keys, slice_batches, get_utf8_buffers
from tapemill.llm.expressions import require_integer_id
from tapemill.llm.storage import materialize_lookup_table

UNDETERMINED = "und"
ORDER = 4
MAX_ORDER = 6
SAMPLE_BYTES = 32 << 20

# This byte never occurs in UTF-8, so it can safely pad the context at the start of a text.
_START_PADDING_BYTE = 0xFF


class ContextLevel(NamedTuple):
    """Statistics for all contexts of one length. An n-gram is a context and its next byte, packed oldest byte first."""

    ngrams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded: np.ndarray
    """For each context, the total count of its successor bytes in the next shorter context."""


class LanguageModel(NamedTuple):
    """A context tree per language, each a list of levels from the empty context up to ``order`` bytes."""

    order: int
    trees: dict[str, list[ContextLevel]]


def fit_language_model(
    labelled_docs: DataFrame, order: int = ORDER, sample_bytes: int = SAMPLE_BYTES
) -> LanguageModel:
    """Fit a model on the deduplicated rows that have a ``lang`` and a non-empty ``text``.

    Whole texts are sampled by hash, about ``sample_bytes`` in total, split evenly across languages with at least
    one text per language. The model stores every n-gram in the sample. There is one n-gram per byte, so the sample
    size bounds the amount of data collected and broadcast.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(
            f"order must lie between 0 and {MAX_ORDER}, so that an n-gram fits a long"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for language, rows in _group_by_language(batch["lang"]):
                ngram_counts = pc.value_counts(
                    _extract_ngrams(batch["text"].take(rows), order)[0]
                )
                yield pa.record_batch(
                    [pa.repeat(language, len(ngram_counts)), *ngram_counts.flatten()],
                    ["lang", "ngram", "n"],
                )

    counts_table = (
        _sample_training_texts(labelled_docs, sample_bytes)
        .mapInArrow(count_ngrams, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    ngrams = counts_table["ngram"].to_numpy()
    counts = counts_table["n"].to_numpy()
    language_groups = _group_by_language(counts_table["lang"].combine_chunks())
    return LanguageModel(
        order,
        {
            language: _build_context_tree(ngrams[rows], counts[rows], order)
            for language, rows in language_groups
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``bits_per_byte`` and ``margin`` for each input row.

    Predictions use only the text. ``score`` is the predicted language's posterior under a uniform prior; ties go to
    the first language by name. The score saturates at 1 within a few sentences, so filter on ``margin``, the bits
    per byte saved over the second-best language (null if there is none). The margin does not grow with length and
    is small for mixed or unsupported languages. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages.
    """
    broadcast_trees = docs.sparkSession.sparkContext.broadcast(
        [list(map(tuple, tree)) for tree in model.trees.values()]
    )
    order = model.order
    labels = np.array([*model.trees, UNDETERMINED], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [
            [ContextLevel(*level) for level in tree] for tree in broadcast_trees.value
        ]
        for batch in slice_batches(batches):
            ngrams, offsets = _extract_ngrams(batch["text"], order)
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            label_indices, scores, bits_per_byte = (
                np.full(len(batch), -1),
                np.zeros(len(batch)),
                np.full((2, len(batch)), np.nan),
            )
            if trees and len(nonempty_rows):
                bits = _compute_text_code_lengths(trees, ngrams, offsets[nonempty_rows])
                label_indices[nonempty_rows] = bits.argmin(axis=0)
                scores[nonempty_rows] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
                bits_per_byte[: len(trees), nonempty_rows] = (
                    np.sort(bits, axis=0)[:2] / np.diff(offsets)[nonempty_rows]
                )
            per_byte_columns = (
                pa.array(values, from_pandas=True)
                for values in (bits_per_byte[0], bits_per_byte[1] - bits_per_byte[0])
            )
            columns = [
                batch["doc_id"],
                pa.array(labels[label_indices]),
                pa.array(scores),
                *per_byte_columns,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "lang_pred", "score", "bits_per_byte", "margin"]
            )

    scorable_text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).otherwise("")
    return docs.select(
        require_integer_id(docs), scorable_text.alias("text")
    ).mapInArrow(
        predict,
        "doc_id long, lang_pred string, score double, bits_per_byte double, margin double",
    )


def compute_code_lengths(tree: list[ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
    bits = np.zeros(len(ngrams))
    excluded_counts = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for context_length, level in reversed(list(enumerate(tree))):
        suffixes = _last_bytes(ngrams[pending], context_length + 1)
        context_indices, context_found = search_sorted_keys(
            level.contexts, suffixes >> 8
        )
        ngram_indices, ngram_found = search_sorted_keys(level.ngrams, suffixes)
        counts = np.where(
            ngram_found, level.counts[ngram_indices], level.escapes[context_indices]
        )
        totals = (
            level.totals[context_indices]
            + level.escapes[context_indices]
            - excluded_counts[pending]
        )
        bits[pending[context_found]] += np.log2(
            totals[context_found] / counts[context_found]
        )
        excluded_counts[pending[context_found]] = level.excluded[
            context_indices[context_found]
        ]
        pending = pending[~ngram_found]
    bits[pending] += np.log2(256 - len(tree[0].ngrams))
    return bits


def _sample_training_texts(labelled_docs: DataFrame, sample_bytes: int) -> DataFrame:
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    texts = labelled_docs.where(
        F.col("lang").isNotNull() & (F.col("text") != "")
    ).select("lang", "text", uniform_hash.alias("draw"))
    language_stats = texts.groupBy("lang").agg(
        F.sum(F.octet_length("text")).alias("bytes"), F.min("draw").alias("lowest")
    )
    language_lookup = materialize_lookup_table(
        labelled_docs.sparkSession, "languages", lambda: language_stats
    )
    sample_fraction = sample_bytes / max(language_lookup.count(), 1) / F.col("bytes")
    sampled_texts = texts.join(language_lookup, "lang").where(
        F.col("draw") <= F.greatest(sample_fraction, "lowest")
    )
    return sampled_texts.select("lang", "text").distinct()


def _group_by_language(labels: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each language and its row indices, sorted by language name."""
    return (
        (name, pc.indices_nonzero(pc.equal(labels, name)).to_numpy())
        for name in sorted(labels.unique().tolist())
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte with the ``order`` preceding bytes and return the n-grams and text offsets."""
    data, offsets = get_utf8_buffers(texts)
    starts = offsets[np.flatnonzero(np.diff(offsets))]
    packed = np.zeros((len(data), 8), np.uint8)
    for lag in range(order + 1):
        packed[:, lag] = data
        data = np.roll(data, 1)
        data[starts] = _START_PADDING_BYTE
    return packed.view("<i8").ravel(), offsets


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)


def _build_context_tree(
    full_ngrams: np.ndarray, full_counts: np.ndarray, order: int
) -> list[ContextLevel]:
    tree: list[ContextLevel] = []
    for context_length in range(order + 1):
        ngrams, ngram_indices = np.unique(
            _last_bytes(full_ngrams, context_length + 1), return_inverse=True
        )
        counts = np.bincount(ngram_indices, full_counts)
        contexts, context_indices = np.unique(ngrams >> 8, return_inverse=True)
        backoff_counts = (
            tree[-1].counts[
                np.searchsorted(tree[-1].ngrams, _last_bytes(ngrams, context_length))
            ]
            if tree
            else counts
        )
        context_stats = (
            np.bincount(context_indices, counts),
            np.bincount(context_indices),
            np.bincount(context_indices, backoff_counts),
        )
        tree.append(ContextLevel(ngrams, counts, contexts, *context_stats))
    return tree


def _compute_text_code_lengths(
    trees: list[list[ContextLevel]], ngrams: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a matrix of code lengths with one row per language and one column per text."""
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    return np.array(
        [
            np.add.reduceat(compute_code_lengths(tree, unique_ngrams)[indices], starts)
            for tree in trees
        ]
    )
