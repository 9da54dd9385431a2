"""Tokenize texts within a task without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lapwise.llm.arrays import to_binary_array, text_bytes

# Lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps all other bytes to zero.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: flattened ``codes`` into a binary ``vocabulary``, with word ``counts`` per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into maximal runs of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased."""
    data, offsets = text_bytes(texts)
    normalized = np.frombuffer(
        data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8
    )
    is_word_byte = normalized != 0
    is_word_start = word_start_mask(is_word_byte, offsets)
    counts = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
    word_bytes = normalized[is_word_byte]
    encoded = to_binary_array(
        word_bytes,
        np.diff(np.flatnonzero(is_word_start[is_word_byte]), append=len(word_bytes)),
    ).dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def word_start_mask(is_word_byte: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a word, given the word-byte mask and the text boundary offsets."""
    follows_word_byte = np.append(False, is_word_byte)
    follows_word_byte[offsets] = False
    return is_word_byte & ~follows_word_byte[:-1]
