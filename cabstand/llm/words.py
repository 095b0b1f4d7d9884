"""Vectorized tokenization and hashing of words and character n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from cabstand.llm import batches

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_ASCII_LOWER_CASE = bytes(range(256)).lower()
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize ``texts`` into a flat array of ASCII-lowercased words and per-text offsets."""
    data, text_offsets = batches.to_byte_buffer(texts)
    is_word_byte = ~byte_mask(data, separators)
    is_continuation = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=is_continuation[1:-1])
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
    word_bytes = data.translate(_ASCII_LOWER_CASE, separators)
    words = batches.from_byte_buffer(
        word_bytes, batches.lengths_to_offsets(ends - starts)
    )
    return words, np.searchsorted(starts, text_offsets)


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, computed once per distinct word."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()]


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit sequence hashes after appending one value to each sequence."""
    mixed = hashes * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed += values
    return mixed


def hash_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit hashes to ``2**bits`` buckets."""
    return ((hashes * _GOLDEN_RATIO_64) >> np.uint64(64 - bits)).view(np.int64)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def character_ngrams(
    words: list[str], lengths: range, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-grams of the lowercased ``words`` and per-word offsets.

    Words must not contain spaces, because each is padded with spaces to mark its boundaries.
    """
    chars = code_points("".join(f" {word} " for word in words).lower())
    word_index = (np.cumsum(chars == ord(" ")) - 1) // 2
    buckets = np.full((len(chars), len(lengths)), -1)
    hashes = np.ones(len(chars) + 1, np.uint64)
    for length in range(1, min(lengths.stop, len(chars) + 1)):
        hashes = extend_hashes(hashes[:-1], chars[length - 1 :])
        if length in lengths:
            in_same_word = word_index[: len(hashes)] == word_index[length - 1 :]
            column = lengths.index(length)
            buckets[: len(hashes), column] = np.where(
                in_same_word, hash_buckets(hashes, bits), -1
            )
    is_valid = buckets >= 0
    return buckets[is_valid], batches.lengths_to_offsets(
        np.bincount(word_index, is_valid.sum(axis=1)).astype(int)
    )
