"""Unicode script ranges and a tokenizer that splits text into runs of same-script letters."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cabstand.llm import batches
from cabstand.llm.words import code_points

# The main Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_LETTER, OTHER_SCRIPT = 0, 1
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2


def _build_script_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    return table * np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))


_SCRIPT_BY_CODE_POINT = _build_script_table()


@dataclass(frozen=True)
class TokenizedBatch:
    """The dictionary-encoded words of a batch of texts.

    ``spellings`` and ``scripts`` have one element per distinct word. ``entries`` (indices into
    those two) and the code point offsets ``starts`` and ``ends`` have one element per occurrence.
    ``bounds`` holds the offsets that delimit each text's occurrences.
    """

    spellings: list[str]
    scripts: np.ndarray
    entries: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def tokenize_by_script(texts: pa.Array) -> TokenizedBatch:
    """Split each full text into runs of letters from the same script."""
    decoded = batches.decode_strings(texts)
    chars = code_points(" ".join(["", *decoded, ""]))
    text_starts = batches.lengths_to_offsets([len(text) + 1 for text in decoded]) + 1
    scripts = _SCRIPT_BY_CODE_POINT.take(chars)
    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    starts = boundaries[scripts[boundaries] != NO_LETTER]
    ends = boundaries[scripts[boundaries - 1] != NO_LETTER]

    letters = chars[scripts != NO_LETTER]
    words = batches.from_byte_buffer(
        letters, letters.itemsize * batches.lengths_to_offsets(ends - starts)
    )
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    word_scripts = np.zeros(len(encoded.dictionary), np.int64)
    word_scripts[word_ids] = scripts[starts]

    bounds = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(bounds))
    vocab = " ".encode("utf-32-le").join(
        encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    vocab = vocab.decode("utf-32-le").split()
    return TokenizedBatch(
        vocab,
        word_scripts,
        word_ids,
        starts - base_offsets,
        ends - base_offsets,
        bounds,
    )
