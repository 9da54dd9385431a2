"""Detect license notices with an exact set-similarity join between text blocks and templates.

A *token* is a word bigram. This makes matching robust to line breaks, comment markers and small edits, without matching
ordinary prose that uses the same words. A block matches a template if it contains enough of the template's tokens.
Tokens are sorted by ascending corpus frequency, and the prefix, length and positional filters of Xiao et al. (2008)
prune the candidate pairs with no false negatives.

The texts are scanned once and never shuffled. Each block retains only the tokens that occur in a template.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.llm.arrays import (
    to_list_array,
    lookup_positions,
    run_bounds,
    start_offsets,
    chunk_text_batches,
)
from lapwise.llm.frames import (
    select_id_and_text,
    long_array_literal,
    limit_arrow_batch_size,
)
from lapwise.llm.license_notices import PHRASES, TEMPLATES
from lapwise.llm.words import tokenize_words
from lapwise.sources.constants import create_literal_df
from lapwise.sources.workspace import keeps_only_result, materialize

# Templates and phrases are sent to every task, so their total size is capped.
MAX_TEMPLATE_WORDS = 1_000_000

_CHUNK_BYTES = 4 << 20
_SCAN_SCHEMA = (
    "id long, n_words long, mentions array<struct<word: long, label: string>>, "
    "blocks array<struct<block: long, tokens: array<int>>>"
)


@keeps_only_result
def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = tuple(TEMPLATES),
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, phrase matches (``mentions``) and template matches (``notices``).

    A template is a (label, text) pair. Words come from :func:`~lapwise.llm.words.tokenize_words` and are indexed from
    0. A mention holds the phrase's start position (``word``) and its ``label``. A notice is a block, spanning
    ``first_word`` to ``last_word``, whose ``containment`` of a ``template`` meets the threshold. Blocks overlap by 50%,
    so any passage up to 1.5 times the length of the longest template fits in one block, regardless of text length.

    Related licenses share most of their wording. A notice is ``superseded`` if a higher-ranked notice in the same or
    an adjacent block covers at least a ``threshold`` fraction of its tokens. Notices are ranked by most shared tokens,
    then highest containment, then template order, then position in the text.

    Null and empty texts produce zero words and empty lists. Each input row produces one output row, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    catalogue = _TemplateCatalogue(templates, phrases)
    with limit_arrow_batch_size(documents.sparkSession):
        scanned_df = select_id_and_text(documents, id_col, text_col).mapInArrow(
            catalogue.read, _SCAN_SCHEMA
        )
        keyed_df = materialize(
            scanned_df.withColumn("row", F.monotonically_increasing_id())
        )
    matches_df = _match_blocks_to_templates(
        keyed_df.select("row", "n_words", F.inline("blocks")), catalogue, threshold
    )
    notice = F.struct(
        (F.col("block") * catalogue.stride).alias("first_word"),
        F.least((F.col("block") + 2) * catalogue.stride, F.col("n_words") - 1).alias(
            "last_word"
        ),
        *("template", "label", "containment", "superseded"),
    )
    notices_df = (
        _mark_superseded(matches_df, threshold)
        .groupBy("row")
        .agg(F.collect_list(notice).alias("notices"))
    )
    return keyed_df.join(notices_df, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.sort_array("mentions").alias("mentions"),
        F.coalesce(F.sort_array("notices"), F.array()).alias("notices"),
    )


class _TemplateCatalogue:
    """Integer-encoded templates and phrases, with methods to scan texts for them."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], phrases: Mapping[str, str]
    ):
        words = tokenize_words(
            pa.array([*(text for _, text in templates), *phrases], pa.string())
        )
        if len(words.codes) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"templates and phrases may have {MAX_TEMPLATE_WORDS:,} words in all"
            )
        if (
            not templates
            or (words.counts[: len(templates)] < 2).any()
            or not words.counts.all()
        ):
            raise ValueError(
                "there must be a template, each of two words or more, and no phrase without a word"
            )
        self._vocabulary = words.vocabulary
        encoded_texts = np.split(
            words.codes.astype(np.int64), np.cumsum(words.counts)[:-1]
        )
        template_bigrams = [
            self._pair(codes[:-1], codes[1:])
            for codes in encoded_texts[: len(templates)]
        ]
        self._phrases = list(zip(encoded_texts[len(templates) :], phrases.values()))
        self.pairs = np.unique(np.concatenate(template_bigrams))
        self.labels = [label for label, _ in templates]
        self.tokens = [
            np.searchsorted(self.pairs, np.unique(bigrams))
            for bigrams in template_bigrams
        ]
        self.stride = math.ceil(1.5 * words.counts[: len(templates)].max())

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, _CHUNK_BYTES):
            words = tokenize_words(batch["text"])
            code_lookup = pc.fill_null(
                pc.index_in(words.vocabulary, self._vocabulary), -1
            ).to_numpy()
            # Append an out-of-vocabulary sentinel to each text so phrases and bigrams cannot cross document boundaries.
            codes = np.insert(code_lookup[words.codes], np.cumsum(words.counts), -1)
            doc_offsets = start_offsets(words.counts + 1)
            columns = [
                batch["id"],
                words.counts,
                self._mentions(codes, doc_offsets),
                self._blocks(codes, doc_offsets),
            ]
            yield pa.record_batch(
                columns, names=["id", "n_words", "mentions", "blocks"]
            )

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self._vocabulary) + second

    def _mentions(self, codes: np.ndarray, doc_offsets: np.ndarray) -> pa.Array:
        in_vocab_positions = np.flatnonzero(codes >= 0)
        match_positions = [np.empty(0, np.int64)]
        labels = []
        for phrase, label in self._phrases:
            positions = in_vocab_positions
            for offset, code in enumerate(phrase):
                positions = positions[codes[positions + offset] == code]
            match_positions.append(positions)
            labels += [label] * len(positions)
        order = np.argsort(positions := np.concatenate(match_positions))
        doc_indices = np.searchsorted(doc_offsets, positions[order], "right") - 1
        fields = [
            pa.array(positions[order] - doc_offsets[doc_indices]),
            pa.array(labels, pa.string()).take(order),
        ]
        mentions = pa.StructArray.from_arrays(fields, ["word", "label"])
        return to_list_array(
            mentions, np.bincount(doc_indices, minlength=len(doc_offsets))
        )

    def _blocks(self, codes: np.ndarray, doc_offsets: np.ndarray) -> pa.Array:
        """Group each text's template tokens into overlapping blocks.

        Block ``b`` holds the bigrams that start in strides ``b`` and ``b + 1``. A trailing block is omitted if the
        previous block fully covers it.
        """
        positions = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
        tokens = lookup_positions(
            self.pairs, self._pair(codes[positions], codes[positions + 1])
        )
        positions, tokens = positions[tokens >= 0], tokens[tokens >= 0]
        doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
        strides = (positions - doc_offsets[doc_indices]) // self.stride
        last_bigram = np.diff(doc_offsets, append=len(codes)) - 3
        last_block = (last_bigram // self.stride - 1).clip(0)[doc_indices]
        entries = np.hstack(
            [
                [doc_indices, (strides - lag).clip(0, last_block), tokens]
                for lag in (0, 1)
            ]
        )
        sorted_entries = entries[:, np.lexsort(entries[::-1])]
        doc_indices, blocks, tokens = sorted_entries[
            :, run_bounds(*sorted_entries)[:-1]
        ]
        bounds = run_bounds(doc_indices, blocks)
        fields = [
            pa.array(blocks[bounds[:-1]]),
            to_list_array(tokens.astype(np.int32), np.diff(bounds)),
        ]
        block_structs = pa.StructArray.from_arrays(fields, ["block", "tokens"])
        return to_list_array(
            block_structs,
            np.bincount(doc_indices[bounds[:-1]], minlength=len(doc_offsets)),
        )


def _match_blocks_to_templates(
    blocks_df: DataFrame, catalogue: _TemplateCatalogue, threshold: float
) -> DataFrame:
    """Return the (block, template) pairs that meet the containment threshold, with their ``shared`` token ranks.

    Prefix filter: if two sorted sets share ``needed`` tokens, at least one of those precedes the last ``needed - 1``
    tokens of each set.
    """
    token_ranks = _rank_tokens_by_frequency(blocks_df, len(catalogue.pairs))
    template_rows = [
        (
            template_id,
            label,
            sorted(token_ranks[tokens].tolist()),
            math.ceil(Fraction(str(threshold)) * len(tokens)),
        )
        for template_id, (label, tokens) in enumerate(
            zip(catalogue.labels, catalogue.tokens)
        )
    ]
    templates_df = create_literal_df(
        blocks_df.sparkSession,
        template_rows,
        "template int, label string, wanted array<int>, needed int",
    )
    min_overlap = F.col("needed")
    block_size = F.size("ranks")
    prefix = F.posexplode(
        F.slice("wanted", 1, F.size("wanted") - min_overlap + 1)
    ).alias("template_place", "rank")
    prefixes_df = templates_df.select(
        "template", "needed", F.size("wanted").alias("template_size"), prefix
    )

    rank_lookup = long_array_literal(token_ranks).cast("array<int>")
    ranked_df = blocks_df.withColumn(
        "ranks", F.sort_array(F.transform("tokens", lambda token: rank_lookup[token]))
    )
    max_remaining_overlap = (
        F.least(
            F.col("template_size") - F.col("template_place"),
            block_size - F.col("place"),
        )
        - 1
    )
    candidates_df = (
        ranked_df.select("*", F.posexplode("ranks").alias("place", "rank"))
        .join(F.broadcast(prefixes_df), "rank")
        .filter(
            (block_size >= min_overlap) & (F.col("place") <= block_size - min_overlap)
        )
        .groupBy("row", "n_words", "block", "ranks", "template")
        .agg((F.count("*") + F.min(max_remaining_overlap)).alias("most_shared"))
        .join(F.broadcast(templates_df), "template")
        .filter(F.col("most_shared") >= min_overlap)
    )
    verified_df = candidates_df.withColumn(
        "shared", F.array_intersect("wanted", "ranks")
    ).filter(F.size("shared") >= min_overlap)
    containment = (F.size("shared") / F.size("wanted")).alias("containment")
    return verified_df.select(
        "row", "n_words", "block", "template", "label", "shared", containment
    )


def _rank_tokens_by_frequency(blocks_df: DataFrame, num_tokens: int) -> np.ndarray:
    """Rank tokens by ascending frequency across all blocks. Only one count per template token is collected."""
    token_counts = (
        blocks_df.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .toArrow()
    )
    frequency = np.zeros(num_tokens, np.int64)
    frequency[token_counts["token"].to_numpy()] = token_counts["count"].to_numpy()
    return np.argsort(np.argsort(frequency, kind="stable"))


def _mark_superseded(matches_df: DataFrame, threshold: float) -> DataFrame:
    priority = F.struct(
        F.size("shared"), "containment", -F.col("template"), -F.col("block")
    )
    adjacent_window = Window.partitionBy("row").orderBy("block").rangeBetween(-1, 1)
    scored_df = matches_df.withColumn("merit", priority)
    scored_df = scored_df.withColumn(
        "rivals", F.collect_list(F.struct("merit", "shared")).over(adjacent_window)
    )
    better_matches = F.filter("rivals", lambda other: other.merit > F.col("merit"))
    overlap_ratios = F.transform(
        better_matches,
        lambda other: F.size(F.array_intersect("shared", other.shared))
        / F.size("shared"),
    )
    return scored_df.withColumn(
        "superseded", F.exists(overlap_ratios, lambda ratio: ratio >= threshold)
    )
