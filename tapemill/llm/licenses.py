"""License scanning using conditional compression.

Each template's word n-grams (cues) act as a prefilter: a template-sized window is a candidate block if it contains
the minimum number of cues required for a match. Each block is compressed once without a dictionary and once with
each template as a Zstandard raw dictionary. Templates are ranked by bytes saved and then compared word by word,
since a single changed word barely affects the compressed size but may change the license. Templates that cannot
outscore a confirmed match are pruned. This takes a single scan with no shuffle.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tapemill.llm.expressions import sanitize_utf8, require_integer_id
from tapemill.llm.license_mentions import LicenseNameIndex
from tapemill.llm.license_texts import TEMPLATES, LicenseTemplate
from tapemill.llm.wording import (
    FuzzyMatch,
    normalise_text,
    occurrences,
    get_token_spans,
    tokenize,
)

MIN_SIMILARITY = 0.75
MIN_FRAGMENT_WORDS = 10

_CUE_WORDS = 3
_NEGATION_PATTERN = re.compile(
    r"(?:\b(?:not|cannot|never|neither|nor|no\s+longer)|n['’]t)(?:\s+\w+){0,3}\s+\Z"
)
_RESTRICTION_PATTERN = re.compile(
    r"\b(?:(?:may|must|shall|can)\s*not|not\s+(?:be\s+used|permitted|allowed|for)|except\s+for|prohibit|forbid"
    r"|non-?commercial|no\s+(?:\w+\s+){0,3}(?:may|use|training))"
)
_SENTENCE_END_PATTERN = re.compile(r"[.!?](?!\S)")
_LIST_NUMBER_PATTERN = re.compile(r"\d\d?")

# Negative levels disable entropy coding of literals, which would obscure the few bytes that a short template saves.
_COMPRESSION_LEVEL = -1

_NOTICE_TYPE = pa.struct(
    {
        **dict.fromkeys(("start", "end"), pa.int64()),
        **dict.fromkeys(("license", "verdict", "closest", "form"), pa.string()),
        "saved_bytes": pa.int64(),
        "similarity": pa.float64(),
        **dict.fromkeys(("missing_words", "added_words"), pa.list_(pa.string())),
    }
)
_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "notices": pa.list_(_NOTICE_TYPE)})


class LicenseNotice(NamedTuple):
    """A license notice at code points ``[start, end)``, with its differences from the ``closest`` license.

    ``license`` is set only when ``verdict`` is 'exact'. A notice is 'modified' if it differs from its template
    outside the placeholders, or an adjacent sentence adds a restriction. A negated statement is 'denied'. A license
    fragment, or the name of a license with no template, is 'unknown'.
    """

    start: int
    end: int
    license: str | None
    verdict: str
    closest: str
    form: str
    saved_bytes: int | None = None
    similarity: float | None = None
    missing_words: Sequence[str] = ()
    added_words: Sequence[str] = ()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each input row's integer ``doc_id`` and ``notices``, an array of ``LicenseNotice`` in text order.

    Case, punctuation, line breaks and comment markers are ignored. Statements must match word for word; other
    templates, of any length, match wherever their edit similarity is at least ``min_similarity``. When matches
    overlap, the one with the highest score (word count minus twice the edits) is kept, with ties going to the earlier
    template. Null and empty texts have no notices.
    """
    if not 0.5 < min_similarity <= 1:
        raise ValueError("The similarity must be above one half and at most 1")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates, min_similarity)
        for batch in batches:
            notices = [scanner.notices(text.as_py()) for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], notices], schema=_RESULT_SCHEMA)

    return docs.select(
        require_integer_id(docs), sanitize_utf8("text").alias("text")
    ).mapInArrow(scan_partition, from_arrow_schema(_RESULT_SCHEMA))


class _CompiledTemplate:
    """A tokenized template with its placeholder mask, cue thresholds and dictionary compressor."""

    def __init__(self, template: LicenseTemplate, min_similarity: float) -> None:
        parts = [
            tokenize(normalise_text(part))
            for part in re.split("[«»]", template.wording)
        ]
        self.template = template
        self.words = [word for part in parts for word in part]
        self.is_free = [
            bool(index % 2) for index, part in enumerate(parts) for _ in part
        ]
        if not (n_words := len(self.words)):
            raise ValueError(f"The template of {template.license} has no words")
        self.max_edits = (
            0
            if template.form == "statement"
            else int(n_words - min_similarity * n_words)
        )
        # An edit affects only the cues that overlap it, so every match contains at least ``min_cues`` of them.
        self.cue_words = min(_CUE_WORDS, n_words // (self.max_edits + 1))
        self.min_cues = n_words + 1 - self.cue_words * (self.max_edits + 1)
        dictionary = zstandard.ZstdCompressionDict(
            " ".join(self.words).encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        self.primed = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)


class _TemplateMatch(NamedTuple):
    """A match of the template at index ``number``. Better matches sort first."""

    demerit: int
    number: int
    place: FuzzyMatch
    saved_bytes: int


class LicenseScanner:
    """Find license notices using templates compiled once per task."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        min_similarity: float = MIN_SIMILARITY,
    ) -> None:
        self._patterns = [
            _CompiledTemplate(template, min_similarity) for template in templates
        ]
        self._names = LicenseNameIndex(templates)
        self._plain = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self._cues: dict[int, dict[tuple, set[int]]] = defaultdict(dict)
        for template_index, pattern in enumerate(self._patterns):
            for ngram in _word_ngrams(pattern.words, pattern.cue_words):
                self._cues[pattern.cue_words].setdefault(ngram, set()).add(
                    template_index
                )

    def notices(self, text: str) -> list[LicenseNotice]:
        """Return the notices in a text. On overlap, prefer template matches, then fragments, then name mentions."""
        normalised_text = normalise_text(text)
        words = tokenize(normalised_text)
        cue_positions = self._cue_places(words)
        matches = self._matches(words, cue_positions)
        fragments = self._fragments(cue_positions, matches)
        token_spans = get_token_spans(normalised_text) if matches or fragments else []
        candidates = [self._described(match, words, token_spans) for match in matches]
        for start, end in fragments:
            saved_bytes = self._savings(words[start:end])
            span = (token_spans[start][0], token_spans[end - 1][1])
            closest_license = self._patterns[saved_bytes.argmax()].template.license
            candidates.append(
                LicenseNotice(
                    *span,
                    None,
                    "unknown",
                    closest_license,
                    "fragment",
                    int(saved_bytes.max()),
                )
            )
        for start, end, form, expression, is_known in self._names.mentions(
            text, normalised_text
        ):
            candidates.append(
                LicenseNotice(
                    start,
                    end,
                    None,
                    "exact" if is_known else "unknown",
                    expression,
                    form,
                )
            )
        selected = sorted(
            candidates[index]
            for index in _select_disjoint_spans(
                (notice[:2] for notice in candidates), len(text)
            )
        )
        context_bounds = zip(
            selected,
            [0, *(notice.end for notice in selected)],
            [*(notice.start for notice in selected[1:]), len(text)],
        )
        return [
            _apply_context_verdict(
                notice,
                normalised_text[start : notice.start],
                normalised_text[notice.end : end],
            )
            for notice, start, end in context_bounds
        ]

    def _cue_places(self, words: list[str]) -> dict[int, list[int]]:
        """Map each template index to the word positions where its cues start in the text."""
        positions = defaultdict(list)
        for ngram_size, templates_by_ngram in self._cues.items():
            if not templates_by_ngram.keys().isdisjoint(
                _word_ngrams(words, ngram_size)
            ):
                for pos, ngram in enumerate(_word_ngrams(words, ngram_size)):
                    for template_index in templates_by_ngram.get(ngram, ()):
                        positions[template_index].append(pos)
        return positions

    def _stretches(
        self, template_index: int, positions: list[int]
    ) -> list[tuple[int, int]]:
        """Return the word spans that could contain a match of the given template."""
        pattern = self._patterns[template_index]
        max_length = len(pattern.words) + pattern.max_edits
        dense_windows = (
            (first, last)
            for first, last in zip(positions, positions[pattern.min_cues - 1 :])
            if last - first < max_length
        )
        return _merge_spans(
            (max(last + pattern.cue_words - max_length, 0), first + max_length)
            for first, last in dense_windows
        )

    def _matches(
        self, words: list[str], cue_positions: dict[int, list[int]]
    ) -> list[_TemplateMatch]:
        candidates = sorted(
            (*span, index)
            for index, positions in cue_positions.items()
            for span in self._stretches(index, positions)
        )
        best_matches = []
        for block_start, block_end in _merge_spans(
            candidate[:2] for candidate in candidates
        ):
            block_candidates = candidates[
                bisect_left(candidates, (block_start,)) : bisect_left(
                    candidates, (block_end,)
                )
            ]
            best_matches += self._winners(
                words[block_start:block_end],
                [
                    (start - block_start, end - block_start, index)
                    for start, end, index in block_candidates
                ],
                block_start,
            )
        return best_matches

    def _winners(
        self, block: list[str], candidates: list[tuple[int, int, int]], offset: int
    ) -> list[_TemplateMatch]:
        """Return the best non-overlapping matches in a block, trying candidates in descending order of bytes saved.

        A candidate is deferred if higher-scoring matches cover too much of its span. It is rechecked on the next
        pass, since those matches may be discarded when overlaps are resolved.
        """
        saved_bytes, matches = self._savings(block), []
        pending = sorted(candidates, key=lambda candidate: -saved_bytes[candidate[2]])
        best_scores = np.zeros(len(block), np.int64)
        while True:
            deferred = []
            for start, end, index in pending:
                pattern = self._patterns[index]
                n_words = len(pattern.words)
                if (
                    np.count_nonzero(best_scores[start:end] <= n_words)
                    < n_words - pattern.max_edits
                ):
                    deferred.append((start, end, index))
                    continue
                for match_start, match_end, edits in occurrences(
                    pattern.words, block[start:end], pattern.max_edits
                ):
                    fuzzy_match = FuzzyMatch(
                        offset + start + match_start, offset + start + match_end, edits
                    )
                    matches.append(
                        _TemplateMatch(
                            2 * edits - n_words,
                            index,
                            fuzzy_match,
                            int(saved_bytes[index]),
                        )
                    )
                    span_scores = best_scores[start + match_start : start + match_end]
                    np.maximum(span_scores, n_words - 2 * edits, out=span_scores)
            matches.sort()
            spans = [
                (match.place.start - offset, match.place.end - offset)
                for match in matches
            ]
            selected_indices = _select_disjoint_spans(spans, len(block))
            if len(deferred) in (0, len(pending)):
                return [matches[index] for index in selected_indices]
            pending = deferred
            best_scores = np.zeros(len(block), np.int64)
            for index in selected_indices:
                best_scores[slice(*spans[index])] = -matches[index].demerit

    def _savings(self, words: list[str]) -> np.ndarray:
        """Return the bytes saved by each template. This is not a filter, since a short template may save nothing."""
        content = " ".join(words).encode()
        return len(self._plain.compress(content)) - np.array(
            [len(p.primed.compress(content)) for p in self._patterns]
        )

    def _fragments(
        self, cue_positions: dict[int, list[int]], matches: list[_TemplateMatch]
    ) -> list[tuple[int, int]]:
        """Return contiguous runs of a template's cues that no match covers, merged across small gaps."""
        matched_positions = {
            pos
            for match in matches
            for pos in range(match.place.start, match.place.end)
        }
        runs = []
        for template_index, positions in cue_positions.items():
            ngram_size = self._patterns[template_index].cue_words
            start_ranges = _merge_spans(
                (pos, pos + 1)
                for pos in positions
                if matched_positions.isdisjoint(range(pos, pos + ngram_size))
            )
            runs += [
                (start, end + ngram_size - 1)
                for start, end in start_ranges
                if end + ngram_size - start > MIN_FRAGMENT_WORDS
            ]
        runs = _merge_spans(sorted(runs))
        gaps = (
            (prev_run[1], next_run[0]) for prev_run, next_run in zip(runs, runs[1:])
        )
        small_gaps = [
            gap
            for gap in gaps
            if gap[1] - gap[0] <= 5 * MIN_FRAGMENT_WORDS
            and matched_positions.isdisjoint(range(*gap))
        ]
        return _merge_spans(sorted(runs + small_gaps))

    def _described(
        self,
        match: _TemplateMatch,
        words: list[str],
        token_spans: list[tuple[int, int]],
    ) -> LicenseNotice:
        pattern, (start, end, edits) = self._patterns[match.number], match.place
        matched_words = words[start:end]
        missing_words = []
        added_words = []
        verdict = "exact"
        for tag, i1, i2, j1, j2 in (
            SequenceMatcher(None, pattern.words, matched_words).get_opcodes()
            if edits
            else ()
        ):
            if tag != "equal":
                missing_words += pattern.words[i1:i2]
                added_words += matched_words[j1:j2]
                if i1 == i2:
                    is_allowed_edit = any(pattern.is_free[max(i1 - 1, 0) : i1 + 1])
                    is_allowed_edit = is_allowed_edit or _LIST_NUMBER_PATTERN.fullmatch(
                        " ".join(matched_words[j1:j2])
                    )
                else:
                    is_allowed_edit = all(pattern.is_free[i1:i2])
                if not is_allowed_edit or _RESTRICTION_PATTERN.search(
                    " ".join(matched_words[j1:j2])
                ):
                    verdict = "modified"
        license_id, form, _ = pattern.template
        match_details = (
            match.saved_bytes,
            1 - edits / len(pattern.words),
            missing_words,
            added_words,
        )
        return LicenseNotice(
            token_spans[start][0],
            token_spans[end - 1][1],
            None,
            verdict,
            license_id,
            form,
            *match_details,
        )


def _apply_context_verdict(
    notice: LicenseNotice, text_before: str, text_after: str
) -> LicenseNotice:
    """Return the notice with its final verdict, based on the text between it and the adjacent notices."""
    if notice.form == "statement" and _NEGATION_PATTERN.search(text_before[-200:]):
        return notice._replace(verdict="denied")
    if notice.verdict == "unknown":
        return notice
    adjacent_sentences = [
        *_SENTENCE_END_PATTERN.split(text_before)[-2:],
        *_SENTENCE_END_PATTERN.split(text_after, maxsplit=2)[:2],
    ]
    restriction_words = [
        word
        for sentence in adjacent_sentences
        if _RESTRICTION_PATTERN.search(sentence)
        for word in tokenize(sentence)
    ]
    if restriction_words and not notice.closest.startswith("LicenseRef-"):
        return notice._replace(
            verdict="modified", added_words=[*notice.added_words, *restriction_words]
        )
    return (
        notice._replace(license=notice.closest) if notice.verdict == "exact" else notice
    )


def _word_ngrams(words: list[str], ngram_size: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[offset:] for offset in range(ngram_size)))


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start position."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _select_disjoint_spans(spans: Iterable[tuple[int, int]], length: int) -> list[int]:
    """Greedily select non-overlapping spans in input order and return their indices."""
    is_covered = np.zeros(length, bool)
    selected_indices = []
    for index, (start, end) in enumerate(spans):
        if not is_covered[start:end].any():
            is_covered[start:end] = True
            selected_indices.append(index)
    return selected_indices
