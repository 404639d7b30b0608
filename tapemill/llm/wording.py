"""Text normalization, tokenization and fuzzy phrase matching by exact word-level edit distance."""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Words whose presence or absence does not change a license.
STOP_WORDS = frozenset({"a", "an", "of", "terms", "the", "v", "version"})

_WORD_PATTERN = re.compile(r"([^\W\d_]+|\d+(?:\.\d+)*)(?:__)?")
_POINT_ZERO_PATTERN = re.compile(r"\.0\b(?<=\d\.0)(?!\.\d)")


class FuzzyMatch(NamedTuple):
    """A token span ``[start, end)`` that differs from the pattern by ``edits`` insertions, deletions and substitutions."""

    start: int
    end: int
    edits: int


def normalise_text(text: str) -> str:
    """Lowercase the text, spell 'licence' as 'license' and rewrite versions like 2.0 as 2__, preserving offsets."""
    return _POINT_ZERO_PATTERN.sub(
        "__", text.replace("İ", "I").lower().replace("licence", "license")
    )


def tokenize(normalized_text: str) -> list[str]:
    """Split text into word tokens, ignoring punctuation, line breaks, comment markers and stop words."""
    return [
        word
        for word in _WORD_PATTERN.findall(normalized_text)
        if word not in STOP_WORDS
    ]


def get_token_spans(normalized_text: str) -> list[tuple[int, int]]:
    """Return the start and end character offsets of each token produced by ``tokenize``."""
    return [
        match.span()
        for match in _WORD_PATTERN.finditer(normalized_text)
        if match[1] not in STOP_WORDS
    ]


def occurrences(
    pattern: Sequence[str], tokens: Sequence[str], max_edits: int
) -> Iterator[FuzzyMatch]:
    """Yield non-overlapping matches within ``max_edits`` of ``pattern``, lowest edit distance first, then leftmost."""
    distances = np.array(list(_iter_edit_distances(pattern, tokens, anchored=False)))
    candidates = np.flatnonzero(distances <= max_edits)
    is_matched = np.zeros(len(tokens), bool)
    for last_index in candidates[distances[candidates].argsort(kind="stable")].tolist():
        end, edits = last_index + 1, int(distances[last_index])
        if is_matched[max(end - len(pattern) + edits, 0) : end].any():
            continue
        reverse_distances = _iter_edit_distances(
            pattern[::-1],
            reversed(tokens[max(end - len(pattern) - edits, 0) : end]),
            anchored=True,
        )
        start = next(
            end - length
            for length, distance in enumerate(reverse_distances, 1)
            if distance == edits
        )
        if not is_matched[start:end].any():
            is_matched[start:end] = True
            yield FuzzyMatch(start, end, edits)


def _iter_edit_distances(
    pattern: Sequence[str], tokens: Iterable[str], anchored: bool
) -> Iterator[int]:
    """Yield the edit distance from ``pattern`` to each prefix of ``tokens`` or, if not anchored, its closest suffix.

    Uses the bit-parallel algorithm of Myers (1999): each column of the dynamic programming table is stored as two
    bitmasks marking its positive and negative vertical deltas.
    """
    token_masks: dict[str, int] = {}
    for position, token in enumerate(pattern):
        token_masks[token] = token_masks.get(token, 0) | 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(pattern)
    for token in tokens:
        match_mask = token_masks.get(token, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        horiz_pos = horiz_pos << 1 | anchored
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & all_rows_mask
        vert_neg = horiz_pos & diag_zero & all_rows_mask
        yield distance
