"""Substring deduplication by compacting a de Bruijn graph of the corpus.

1. Represent each text as a walk whose edges are word k-mers, where k is about half the window size. Keep only each
   window's minimizer (the k-mer with the smallest hash). This shrinks the graph tenfold, while identical windows
   still share an edge and consecutive edges remain overlapping or adjacent.
2. Aggregate to find repeated edges and whether each has a unique successor. Join them back to the walks and compact
   runs of such edges into nonbranching paths, each representing the same word sequence wherever it occurs.
3. Verify the paths against the source texts by computing one digest per path, regardless of length, and one per
   window that extends past its ends. Spans whose digest occurs more than once are duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.llm.arrays import (
    hash_windows,
    hash_words,
    concat_ranges,
    slice_batches,
    split_words,
    get_utf8_buffers,
)
from tapemill.llm.expressions import (
    WORD_PATTERN,
    fingerprint,
    let,
    or_empty,
    total,
    unnest_doc,
    words,
    nest_doc,
)
from tapemill.llm.storage import hint_shuffle_join, materialize, materialize_result

WINDOW_WORDS = 35

_POSITION_MASK = np.uint64(0xFFFF_FFFF)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including the first and repeats within one text. Words are compared exactly,
    ignoring the whitespace between them. The remaining words in ``text`` keep their trailing whitespace.
    ``removed_spans`` lists the removed ``[start, end)`` word ranges, and ``n_removed`` is their total length.

    Null texts and texts shorter than the window are unchanged. Duplicate rows count as separate occurrences.
    """
    keyed_docs = nest_doc(docs, text_key=fingerprint(F.col("text")))
    repeats = materialize_result(
        docs.sparkSession, "repeats", lambda: _find_repeated_spans(docs, window)
    )
    text = F.col("doc.text")
    spans = F.coalesce("spans", F.array())
    remaining_text = let(
        words(text, WORD_PATTERN + r"\s*"),
        lambda tokens: _text_outside_spans(tokens, spans),
    )
    return unnest_doc(
        keyed_docs.join(hint_shuffle_join(repeats), "text_key", "left"),
        text=F.when(F.col("spans").isNull(), text).otherwise(remaining_text),
        removed_spans=spans,
        n_removed=total(F.transform(spans, lambda span: span["end"] - span["start"])),
    )


def _find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return ``text_key`` and the merged, sorted ``spans`` for each distinct text with duplicate passages."""
    texts = docs.select(
        fingerprint(F.col("text")).alias("text_key"),
        fingerprint(F.col("text"), F.col("doc_id")).alias("source"),
        or_empty("text").alias("text"),
    )
    walks = materialize(_build_distinct_walks(texts, window), "walks")
    paths = _find_nonbranching_paths(walks).join(
        hint_shuffle_join(walks.select("text_id", "source")), "text_id"
    )
    span_digests = materialize(
        texts.select("source", "text")
        .join(hint_shuffle_join(materialize(paths, "paths")), "source")
        .mapInArrow(
            partial(_hash_paths, window=window),
            "text_id long, start int, end int, high long, low long",
        ),
        "readings",
    )
    duplicate_digests = materialize(
        span_digests.groupBy("high", "low").count().filter("count > 1").drop("count"),
        "repeated-digests",
    )
    verified_spans = (
        span_digests.join(
            hint_shuffle_join(duplicate_digests), ["high", "low"], "left_semi"
        )
        .groupBy("text_id")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )
    full_text_span = F.array(
        F.struct(F.lit(0).alias("start"), F.col("n_words").alias("end"))
    )
    return (
        walks.join(hint_shuffle_join(verified_spans), "text_id", "left")
        .filter((F.col("copies") > 1) | F.col("spans").isNotNull())
        .select(
            "text_key",
            F.when(F.col("copies") > 1, full_text_span)
            .otherwise(_merge_spans(F.col("spans")))
            .alias("spans"),
        )
    )


def _build_distinct_walks(texts: DataFrame, window: int) -> DataFrame:
    """Build one walk per distinct text of at least ``window`` words, so exact duplicates enter the graph only once."""
    schema = "text_key binary, source binary, n_words int, edges array<long>, offsets array<int>"
    return (
        texts.mapInArrow(partial(_compute_walks, window=window), schema)
        .filter(F.col("n_words") >= window)
        .groupBy("text_key")
        .agg(
            F.count("*").alias("copies"),
            *(F.first(c).alias(c) for c in ("source", "n_words", "edges", "offsets")),
        )
        .withColumn("text_id", F.monotonically_increasing_id())
    )


def _find_nonbranching_paths(walks: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` edge offsets of each maximal repeated path, grouped by text.

    Two edges are merged if the first is always followed by the second and both have the same occurrence count.
    """
    step = F.col("step")
    offset = F.col("offsets")[F.col("step")]
    successor_hash = F.xxhash64(
        F.get("edges", step + 1), F.get("offsets", step + 1) - offset
    )
    steps = walks.select("*", F.posexplode("edges").alias("step", "edge")).select(
        "text_id",
        "step",
        "edge",
        offset.alias("offset"),
        successor_hash.alias("way_on"),
    )
    repeated_edges = (
        steps.groupBy("edge")
        .agg(
            F.count("*").alias("visits"),
            (F.min("way_on") == F.max("way_on")).alias("one_way_on"),
        )
        .filter("visits > 1")
    )
    window_spec = Window.partitionBy("text_id").orderBy("step")
    continues_path = (
        (F.lag("step").over(window_spec) == step - 1)
        & F.lag("one_way_on").over(window_spec)
        & (F.lag("visits").over(window_spec) == F.col("visits"))
    )
    return (
        steps.join(
            hint_shuffle_join(materialize(repeated_edges, "repeated-edges")), "edge"
        )
        .withColumn("opens_path", ~continues_path.eqNullSafe(True))
        .withColumn(
            "path",
            F.count_if("opens_path").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("text_id", "path")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        .groupBy("text_id")
        .agg(F.collect_list(F.struct("first", "last")).alias("paths"))
    )


def _words_per_edge(window: int) -> int:
    return window // 2 + 1


def _compute_minimizers(
    all_words: pa.Array, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window start positions, their minimizer positions (non-decreasing) and all k-mer hashes."""
    kmer_hashes = hash_windows(hash_words(all_words), _words_per_edge(window))
    rolling_min = (kmer_hashes & ~_POSITION_MASK) | np.arange(
        len(kmer_hashes), dtype=np.uint64
    )
    width = 1
    kmers_per_window = window - _words_per_edge(window) + 1
    while width < kmers_per_window:
        stride = min(width, kmers_per_window - width)
        rolling_min = np.minimum(rolling_min[:-stride], rolling_min[stride:])
        width = width + stride
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))
    return starts, (rolling_min[starts] & _POSITION_MASK).astype(np.int64), kmer_hashes


def _compute_walks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        all_words, offsets = split_words(batch["text"])
        _, minimizer_positions, kmer_hashes = _compute_minimizers(
            all_words, offsets, window
        )
        edge_positions = minimizer_positions[
            np.diff(minimizer_positions, prepend=-1) > 0
        ]
        list_offsets = np.searchsorted(edge_positions, offsets).astype(np.int32)
        relative_positions = edge_positions - np.repeat(
            offsets[:-1], np.diff(list_offsets)
        )
        yield pa.record_batch(
            {
                "text_key": batch["text_key"],
                "source": batch["source"],
                "n_words": np.diff(offsets).astype(np.int32),
                "edges": pa.ListArray.from_arrays(
                    list_offsets, kmer_hashes[edge_positions].view(np.int64)
                ),
                "offsets": pa.ListArray.from_arrays(
                    list_offsets, relative_positions.astype(np.int32)
                ),
            }
        )


def _hash_paths(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Compute a 128-bit digest for each path of at least ``window`` words and each window extending past a path."""
    for batch in slice_batches(batches):
        all_words, offsets = split_words(batch["text"])
        window_starts, minimizer_positions, _ = _compute_minimizers(
            all_words, offsets, window
        )
        paths = batch["paths"].flatten()
        base = np.repeat(offsets[:-1], pc.list_value_length(batch["paths"]))
        first = base + paths.field("first").to_numpy()
        last = base + paths.field("last").to_numpy()
        path_end = last + _words_per_edge(window)

        first_window = np.searchsorted(minimizer_positions, first)
        n_windows = np.searchsorted(minimizer_positions, last, "right") - first_window
        candidate_starts = window_starts[concat_ranges(first_window, n_windows)]
        is_contained = (candidate_starts >= np.repeat(first, n_windows)) & (
            candidate_starts + window <= np.repeat(path_end, n_windows)
        )
        meets_min_length = path_end - first >= window
        starts = np.concatenate(
            (first[meets_min_length], candidate_starts[~is_contained])
        )
        ends = np.concatenate(
            (path_end[meets_min_length], candidate_starts[~is_contained] + window)
        )

        data, byte_offsets = get_utf8_buffers(
            pc.binary_join_element_wise(all_words.cast(pa.string()), "", " ")
        )
        text_bytes = data.tobytes()
        digests = (
            xxhash.xxh3_128_digest(text_bytes[a:b])
            for a, b in zip(byte_offsets[starts].tolist(), byte_offsets[ends].tolist())
        )
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        start, end = (
            (bound - offsets[row_indices]).astype(np.int32) for bound in (starts, ends)
        )
        text_id = batch["text_id"].take(row_indices)
        yield pa.record_batch(
            {"text_id": text_id, "start": start, "end": end, "high": high, "low": low}
        )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["end"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["end"] < F.get(spans, i + 1)["start"]),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _text_outside_spans(tokens: Column, spans: Column) -> Column:
    """Concatenate the tokens that fall outside the sorted spans."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.size(tokens))
    return F.array_join(
        F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(tokens, a + 1, b - a))),
        "",
    )
