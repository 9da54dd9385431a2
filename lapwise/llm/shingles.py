"""Compute shingle (word n-gram) sets for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lapwise.llm.arrays import (
    ranges,
    run_bounds,
    iter_run_slices,
    splitmix64,
    start_offsets,
)

# Small enough for the hashes to stay in the CPU cache while all words of their shingles are mixed in.
_HASH_BATCH_SIZE = 8192


def shingle_sets(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as a flat array of 64-bit hashes, and the shingle count per text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``ngram_size`` words produces a
    single shingle, and a text with no words produces an empty set.
    """
    word_hashes, word_counts = _encode_words(texts)
    # Zero padding keeps shingles from crossing into the next text and completes the shingle of a short text.
    starts = start_offsets(word_counts + ngram_size)
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * ngram_size, np.uint64)
    padded[ranges(starts, word_counts)] = word_hashes
    grams = np.zeros(len(padded) - ngram_size, np.uint64)
    for batch_start in range(0, len(grams), _HASH_BATCH_SIZE):
        batch = grams[batch_start : batch_start + _HASH_BATCH_SIZE]
        for offset in range(batch_start, batch_start + ngram_size):
            batch[:] = splitmix64(batch + padded[offset : offset + len(batch)])
    sizes = np.where(word_counts > 0, (word_counts - ngram_size + 1).clip(1), 0)
    grams = grams[ranges(starts, sizes)].view(np.int64)
    text_idx = np.repeat(np.arange(len(texts)), sizes)
    for text_slice in iter_run_slices(text_idx):
        grams[text_slice].sort()
    distinct_idx = run_bounds(text_idx, grams)[:-1]
    return grams[distinct_idx], np.bincount(
        text_idx[distinct_idx], minlength=len(texts)
    )


def fingerprints(grams: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 128-bit hash of each shingle set as two 64-bit halves."""

    def sum_per_set(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(np.uint64(0), np.cumsum(values))
        starts = start_offsets(sizes)
        return (prefix_sums[starts + sizes] - prefix_sums[starts]).view(np.int64)

    return sum_per_set(splitmix64(grams.view(np.uint64))), sum_per_set(
        grams.view(np.uint64)
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    vocab_idx = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[vocab_idx]
    text_idx = pc.list_parent_indices(word_lists).to_numpy()
    return vocab_hashes[vocab_idx[is_word]], np.bincount(
        text_idx[is_word], minlength=len(texts)
    )
