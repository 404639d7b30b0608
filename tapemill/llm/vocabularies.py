"""Encode batches of text as token ids using pretrained vocabularies.

Vocabulary files are read on the driver and sent to the tasks, so executors do not need a local copy.
"""

import base64
import os
from itertools import batched, pairwise, repeat
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tapemill.llm.arrays import lengths_to_offsets, concat_ranges, split_words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
BYTE_LEVEL_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# ASCII, Latin-1 and basic Cyrillic letters. Each is unchanged by normalization and has a single lowercase form.
_PLAIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, (*range(0xC0, 0x100), *range(0x400, 0x460))))
)

_MAX_CACHED_WORDS = 750_000
_WORDS_PER_CALL = 500
_MAX_BACKTRACKED_SPACES = 100_000


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class WordEncoder:
    """Encoder for a ``tokenizers`` definition that caches token ids by word.

    The tokenizer must lowercase, drop whitespace and split letters from punctuation, so that each distinct word
    only needs to be encoded once. Most words are plain letters with optional trailing punctuation. Their letters
    are lowercased here and passed directly to the BPE model, skipping the tokenizer's expensive preprocessing.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merges_only = Tokenizer(self._tokenizer.model)
        self._merges_only.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._forget()
        probe = f"Two  words,\nthree... {_PLAIN_LETTERS}"
        if (
            self.encode(pa.array([probe]))[0].tolist()
            != self._tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(
                "This tokenizer encodes case or white space, so its words cannot be encoded one by one"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset. No special tokens are added."""
        if len(self._slots) > _MAX_CACHED_WORDS:
            self._forget()
        words, word_offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        slots = np.column_stack(
            [
                self._slots_of(part)
                for part in _split_trailing_punctuation(dict_encoded.dictionary)
            ]
        )
        ids, offsets = _gather(self._ids, self._offsets, slots.ravel())
        ids, offsets = _gather(ids, offsets[::2], dict_encoded.indices.to_numpy())
        return ids, offsets[word_offsets]

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._ids, self._offsets = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _slots_of(self, word_parts: pa.Array) -> np.ndarray:
        dict_encoded = word_parts.dictionary_encode()
        words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        slots = np.fromiter(
            map(self._slots.get, words, repeat(-1)), np.int64, len(words)
        )
        is_plain = (
            pc.binary_length(
                pc.utf8_ltrim(dict_encoded.dictionary, _PLAIN_LETTERS)
            ).to_numpy()
            == 0
        )
        for tokenizer, mask in (
            (self._merges_only, is_plain),
            (self._tokenizer, ~is_plain),
        ):
            if (is_cache_miss := mask & (slots < 0)).any():
                slots[is_cache_miss] = self._learn(
                    words[is_cache_miss].tolist(), tokenizer
                )
        return slots[dict_encoded.indices.to_numpy()]

    def _learn(self, words: list[str], tokenizer: Tokenizer) -> range:
        ids = []
        lengths = []
        slots = range(len(self._slots), len(self._slots) + len(words))
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        self._slots.update(zip(words, slots))
        self._ids = np.concatenate([self._ids, *ids])
        self._offsets = np.append(
            self._offsets, self._offsets[-1] + np.concatenate(lengths).cumsum()
        )
        return slots


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split plain-letter words into a lowercase stem and trailing punctuation. Other words give ``(word, '')``."""
    stems = pc.ascii_rtrim(words, punctuation)
    suffixes = pc.utf8_ltrim(words, _PLAIN_LETTERS)
    is_plain = pc.equal(
        pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
        pc.binary_length(words),
    )
    return pc.if_else(is_plain, pc.utf8_lower(stems), words), pc.if_else(
        is_plain, suffixes, ""
    )


def _gather(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the id sequences selected by ``indices`` and return them with their new offsets."""
    lengths = offsets[indices + 1] - offsets[indices]
    return ids[concat_ranges(offsets[indices], lengths)], lengths_to_offsets(lengths)


class ByteEncoder:
    """Byte-level encoder for ``tiktoken`` ranks. Tokens cover the text exactly, so their sizes determine their offsets."""

    def __init__(
        self, ranks_text: str, split_pattern: str = BYTE_LEVEL_SPLIT_PATTERN
    ) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, ranks_text.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "bytes", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def token_sizes(self, text: str) -> np.ndarray:
        """Return the size in UTF-8 bytes of each token in the text, in order."""
        ids = [
            self._encoding.encode_to_numpy(chunk, disallowed_special=())
            for chunk in _split_long_whitespace_runs(text)
        ]
        return self._sizes[np.concatenate(ids)]


def _split_long_whitespace_runs(text: str) -> list[str]:
    """Split the text at whitespace runs too long for regex backtracking, at the positions the split pattern would use."""
    if len(text) <= _MAX_BACKTRACKED_SPACES:
        return [text]
    runs = regex.finditer(r"\p{White_Space}{2,}", text)
    split_points = [
        run.end() - 1
        for run in runs
        if len(run[0]) > _MAX_BACKTRACKED_SPACES and run.end() < len(text)
    ]
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]
