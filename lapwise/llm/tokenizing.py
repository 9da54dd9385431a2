"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lapwise.errors import ConfigurationError
from lapwise.llm.arrays import (
    to_binary_array,
    ranges,
    start_offsets,
    text_bytes,
    chunk_text_batches,
    text_sizes,
)
from lapwise.llm.frames import select_id_and_text

TOKEN_DTYPE = np.dtype("<u4")
_CHUNK_BYTES = 4 << 20
_REMEMBERED_BYTES = 8 << 20
_WORDS_PER_CALL = 4096
# The pre-tokenization pattern used by byte-level BPE.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Words whose boundaries survive concatenation, in scripts whose character classes all regex engines agree on.
_PLAIN_WORD = r"^ [\n -~\x{C0}-\x{52F}]*[!-~\x{C0}-\x{52F}]$"
_MAX_PLAIN_WORD_LENGTH = 256


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a tokenizer file from ``folder`` (default: ``$TOKENIZER_DIR``). Executors do not need the file."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return Tokenizer.from_file(os.path.join(folder, name))


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text in full without adding special tokens, then append ``end_id``.

    A document longer than ``capacity`` tokens is split into pieces of exactly that length, except for the first, which
    holds the remainder. Each output row has the document id, the zero-based ``piece`` index, its ``start`` offset in
    the document, its ``length``, and its token ``ids`` as little-endian unsigned 32-bit integers.

    A null or empty text produces one piece containing only ``end_id``. Every input row is treated as a document, even
    if its id is null or duplicated. Other columns are ignored.
    """
    encoder = WordEncoder(tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
            ids, sizes = encoder.encode(chunk["text"])
            yield _build_piece_batch(
                chunk["id"],
                np.insert(ids, np.cumsum(sizes), end_id),
                sizes + 1,
                capacity,
            )

    texts = select_id_and_text(documents, id_col, text_col)
    pieces = texts.mapInArrow(
        tokenize_partition, "id long, piece int, start long, length long, ids binary"
    )
    return pieces.withColumnRenamed("id", id_col)


class WordEncoder:
    """Produces the same ids as the tokenizer several times faster by caching the encoding of each distinct word.

    Texts are split only at guaranteed token boundaries. If those are unknown, each text is treated as a single word.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._cuts_before_spaces = _cuts_before_spaces(tokenizer)
        self._bulk = (
            _BulkEncoder(tokenizer)
            if self._cuts_before_spaces and _has_ranks_as_ids(tokenizer)
            else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the token count per text."""
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_before_spaces:
            # Split at a space after a visible ASCII character or a two-byte one from U+00C0 up (never whitespace).
            is_word_end = ((data[1:-1] > 0x20) & (data[1:-1] < 0x7F)) | (
                (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
            )
            is_boundary[2:-1] = is_word_end & (data[2:] == 0x20)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, np.diff(boundaries)).dictionary_encode()
        encoded = self._look_up(words.dictionary.cast(pa.string())).take(words.indices)
        return encoded.values.to_numpy(), np.diff(
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _look_up(self, words: pa.StringArray) -> pa.LargeListArray:
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_idx = pc.fill_null(pc.index_in(words, self._words), -1).to_numpy().copy()
        use_bulk = (cache_idx < 0) & (
            self._bulk.accepts(words) if self._bulk else False
        )
        bulk = np.flatnonzero(use_bulk)
        fallback = np.flatnonzero((cache_idx < 0) & ~use_bulk)
        ids = [self._bulk.encode(words.take(bulk))] if len(bulk) else []
        ids += [
            self._ask(words.take(idx))
            for idx in np.array_split(fallback, len(fallback) // _WORDS_PER_CALL + 1)
        ]
        cache_misses = np.append(bulk, fallback)
        cache_idx[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
        self._ids = pa.concat_arrays([self._ids, *ids])
        return self._ids.take(cache_idx)

    def _ask(self, words: pa.StringArray) -> pa.LargeListArray:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.large_list(pa.uint32())
        )


class _BulkEncoder:
    """Encodes many plain words in a single call to tiktoken, which is five times as fast on the same vocabulary."""

    def __init__(self, tokenizer: Tokenizer):
        # In a byte-level vocabulary, visible bytes map to themselves and the rest to code points from U+0100, in order.
        alphabet = sorted(map(ord, ByteLevel.alphabet()))
        byte_decoder = dict(
            enumerate((byte for byte in range(256) if byte not in alphabet), 0x100)
        )
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = {
            token: token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token not in self._added
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocabulary.items()
        }
        self._engine = tiktoken.Encoding(
            "bulk", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(np.int32)

    def accepts(self, words: pa.StringArray) -> np.ndarray:
        is_plain = pc.and_(
            pc.match_substring_regex(words, _PLAIN_WORD),
            text_sizes(words) <= _MAX_PLAIN_WORD_LENGTH,
        )
        for added_token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, added_token))
        return is_plain.to_numpy(zero_copy_only=False)

    def encode(self, words: pa.StringArray) -> pa.LargeListArray:
        data, offsets = text_bytes(words)
        ids = self._engine.encode_to_numpy(data.tobytes().decode())
        return pa.LargeListArray.from_arrays(
            np.searchsorted(start_offsets(self._token_bytes[ids]), offsets), ids
        )


def _has_ranks_as_ids(tokenizer: Tokenizer) -> bool:
    """Return whether the vocabulary consists of the 256 byte tokens followed by the merged tokens in merge order."""
    model = json.loads(tokenizer.to_str())["model"]
    if (
        model["type"] != "BPE"
        or model["dropout"]
        or model["continuing_subword_prefix"]
        or model["end_of_word_suffix"]
    ):
        return False
    token_ids = sorted(model["vocab"].get(byte, -1) for byte in ByteLevel.alphabet())
    token_ids += [model["vocab"][left + right] for left, right in model["merges"]]
    return token_ids == list(
        range(tokenizer.get_vocab_size() - len(tokenizer.get_added_tokens_decoder()))
    )


def _cuts_before_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether a space after a visible character always starts a new token, as in byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space
            or tokenizer.normalizer
            or tokenizer.truncation
            or tokenizer.padding
        )
        and not any(
            " " in token.content or token.lstrip or token.rstrip
            for token in added_tokens
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // capacity)
    doc_idx = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_idx = ranges(0, piece_counts)
    lengths = np.where(piece_idx == 0, (sizes[doc_idx] - 1) % capacity + 1, capacity)
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start_offsets(lengths) - start_offsets(sizes)[doc_idx],
            "length": lengths,
            "ids": to_binary_array(ids.astype(TOKEN_DTYPE, copy=False), lengths),
        }
    )
