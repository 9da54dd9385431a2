"""Tests for the built-in reports and the corpus pipeline on the sample tables."""

import math
import re
import zlib
from collections.abc import Sequence
from hashlib import sha256
from pathlib import Path
from urllib.parse import urlsplit

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lapwise.llm import queries, sql
from lapwise.llm.tokenizing import TOKEN_DTYPE, load_tokenizer
from lapwise.sources.constants import create_literal_df
from lapwise.sources.workspace import materialize
from tests.llm import test_prefix_trie
from tests.llm.corpus import DOCUMENT_SCHEMA
from tests.llm.test_lexical_search import extract_terms
from tests.llm.test_license_scan import find_mentions
from tests.llm.test_passage_dedup import brute_force_dedup
from tests.support import assert_tables_equal, rows_of, sample_folder


@pytest.fixture(scope="module")
def folder() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="module")
def documents(folder) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/documents.parquet")


@pytest.fixture(scope="module")
def conversations(folder) -> dict[int, list[tuple[str, str]]]:
    return test_prefix_trie.group_turns_by_conversation(
        pd.read_parquet(f"{folder}/conversations.parquet").itertuples(index=False)
    )


def run_reference_sql(
    query: str, folder: Path, table_name: str, columns: dict[str, Sequence]
) -> pa.Table:
    """Write the columns to a Parquet table in the folder and run the query on it with DuckDB."""
    pq.write_table(pa.table(columns), path := f"{folder}/{table_name}.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(path).create(table_name)
        return conn.sql(query).to_arrow_table()


def test_embedding_duplicates_match_reference_sql(spark, folder, tmp_path):
    vectors = [
        vector.tolist()
        for vector in pd.read_parquet(f"{folder}/embeddings.parquet").embedding
    ]
    interpolated = np.linspace(vectors[0], vectors[1], 12).tolist()
    tail = vectors[0][1:]
    vectors += [
        *interpolated,
        None,
        [0.0] * len(vectors[0]),
        [None, *tail],
        [np.nan, *tail],
        [np.inf, *tail],
    ]
    columns = {"vec_id": range(len(vectors)), "embedding": vectors}
    expected = run_reference_sql(
        sql.EMBEDDING_DUPLICATES, tmp_path, "embeddings", columns
    )
    assert expected["component_id"].to_pylist().count(0) >= len(interpolated) + 2
    assert_tables_equal(queries.embedding_duplicates(spark, tmp_path), expected)


def test_document_classes_match_reference_sql(spark, documents, tmp_path):
    texts = [*documents.text, None, "", " \n", "One two", "one\x0bTWO", "É", "é"]
    expected = run_reference_sql(
        sql.DOCUMENT_CLASSES,
        tmp_path,
        "documents",
        {"doc_id": range(len(texts)), "text": texts},
    )
    assert expected["component_id"] != expected["doc_id"]
    assert_tables_equal(queries.document_classes(spark, tmp_path), expected)


def test_every_page_gets_a_verdict_and_rules_take_precedence(spark, folder):
    pages = pd.read_parquet(f"{folder}/pages.parquet")
    verdicts = pages.merge(
        queries.url_verdicts(spark, folder).toPandas(), validate="1:1"
    )
    assert list(zip(verdicts.host, verdicts.path)) == [
        (url.netloc.lower(), url.path) for url in map(urlsplit, pages.url)
    ]
    rule_matches = verdicts.dropna(subset="rule")
    assert set(zip(rule_matches.rule, rule_matches.verdict)) <= {
        (rule.name, rule.verdict) for rule in queries.URL_RULES
    }
    assert set(rule_matches.verdict) == set(verdicts.verdict) == {"allow", "block"}


def test_embedding_neighbours_recall_is_at_least_90_percent(spark, folder):
    embeddings = pd.read_parquet(f"{folder}/embeddings.parquet").sort_values("vec_id")
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(np.float64)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    top_k_ids = ids[np.argsort(-scores, axis=1, kind="stable")[:, :20]]
    expected = {
        (query_id, vec_id)
        for query_id, neighbours in zip(ids, top_k_ids)
        if query_id % 20 == 0
        for vec_id in neighbours
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.embedding_neighbours(spark, folder).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_packing_preserves_all_tokens_with_near_minimal_sequence_count(
    spark, folder, documents
):
    tokenizer = load_tokenizer(queries.TOKENIZER_FILE)
    chunks = queries.packed_pieces(spark, folder).toPandas()
    token_ids = {
        row.doc_id: np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 2], TOKEN_DTYPE
        )
        for row in documents.itertuples()
    }
    assert chunks.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in token_ids.items()
    }
    assert all(
        zlib.crc32(token_ids[row.doc_id][row.start :][: row.length]) == row.ids_crc32
        for row in chunks.itertuples()
    )
    end_offsets = chunks.sort_values("offset").groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - chunks.length - chunks.offset == 0
    ).all() and end_offsets.max() <= 1024
    assert chunks.sequence_id.nunique() <= 1.05 * chunks.length.sum() / 1024


def test_language_id_is_accurate_on_held_out_documents(spark, folder, documents):
    predictions = documents.merge(queries.document_languages(spark, folder).toPandas())
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in documents.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.95


def test_passage_digests_match_brute_force(spark, folder, documents):
    assert sorted(queries.repeated_passages(spark, folder).collect()) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(
            dict(zip(documents.doc_id, documents.text)), 50
        )
    ]


def test_secret_digest_covers_only_pattern_spans(spark, tmp_path):
    # This is a fake test credential.
    rows = [(1, "token = 9f3b07c1d2e84a6655f0ab17"), (2, None)]
    create_literal_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(queries.secret_spans(spark, tmp_path).collect()) == [
        (
            1,
            1,
            0,
            1,
            sha256(b"assign:0:32,hex:8:32").hexdigest(),
            "assign:0:32,hex:8:32,novel:8:32",
            1,
        ),
        (2, 0, 0, 0, sha256().hexdigest(), "", 0),
    ]


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark, tmp_path):
    # These are fake test credentials.
    rows = [(1, "é😀 PassWord : 'abc.12' api_key=short", "en", "src0", 36)]
    (documents_df := create_literal_df(spark, rows, DOCUMENT_SCHEMA)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spans_df = queries.secret_spans(spark, tmp_path)
    assert rows_of(spans_df, "n_assign", "base_sha256") == [
        (1, sha256(b"assign:3:21").hexdigest())
    ]
    redacted_df = corpus_pipeline.redact_secrets(spark, documents_df, tmp_path)
    assert rows_of(redacted_df, "text") == [
        ("é😀 PassWord : '<redacted>' api_key=short",)
    ]


def test_secret_counts_and_digests_match_reference_regexes(spark):
    folder, expected = sample_folder("sf0.01"), []
    patterns = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", r"(AKIA[A-Z0-9]+)", 20),
        ("hex", r"([0-9a-f]+)", 24),
    ]
    for row in pd.read_parquet(f"{folder}/documents.parquet").itertuples():
        spans_by_kind = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, row.text)
                if len(match[1]) >= min_length
            ]
            for kind, pattern, min_length in patterns
        ]
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span)
            for span in sorted(sum(spans_by_kind, []), key=lambda span: span[1])
        )
        expected.append(
            (
                row.doc_id,
                *map(len, spans_by_kind),
                sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert any(any(row[1:4]) for row in expected)
    assert rows_of(
        queries.secret_spans(spark, folder).drop("spans", "n_novel")
    ) == sorted(expected)


def test_mixed_document_copy_counts_match_inverse_poisson_cdf(spark, folder, documents):
    source_sizes = (documents.text.str.len() + 1).groupby(documents.source).sum()
    weights = pd.Series(
        {source: queries.SOURCE_WEIGHTS.get(source, 1) for source in source_sizes.index}
    )
    rates = weights / weights.sum() * source_sizes.sum() / source_sizes
    expected = []
    hashes_df = queries.read_table(spark, folder, "documents").selectExpr(
        "doc_id", "source", "xxhash64(0, doc_id, text)"
    )
    for doc_id, source, row_hash in hashes_df.collect():
        remaining_prob = (row_hash % 2**64 >> 11) / 2**53
        copy_index = 0
        rate = rates[source]
        while (
            remaining_prob := remaining_prob
            - math.exp(-rate) * rate**copy_index / math.factorial(copy_index)
        ) >= 0:
            expected.append((doc_id, copy_index))
            copy_index += 1
    assert rows_of(queries.mixed_documents(spark, folder), "doc_id", "copy") == sorted(
        expected
    )


def test_source_shares_match_skewed_weights_within_tolerance(spark):
    shares = queries.source_shares(spark, sample_folder("sf0.1")).toPandas()
    assert shares.rate.max() > 3 and shares.rate.min() < 0.2
    assert (shares.reached - shares.weight).abs().max() < 0.015


def test_top_documents_per_benchmark_item_match_reference_sql(spark, folder):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{folder}/{table_name}.parquet").create(table_name)
        expected = conn.sql(sql.BENCHMARK_MATCHES).to_arrow_table()
    assert expected.num_rows > 0
    assert_tables_equal(queries.benchmark_matches(spark, folder), expected)


def test_license_mentions_are_counted_and_notices_add_labels(spark, folder, documents):
    actual = {
        row.doc_id: row for row in queries.document_licenses(spark, folder).collect()
    }
    notices = {
        "All rights reserved.": "all-rights-reserved",
        "Licensed under CC BY-NC": "cc-by-nc",
    }
    assert len(actual) == len(documents) and any(
        row.labels != row.base_labels for row in actual.values()
    )
    for doc_id, text in zip(documents.doc_id, documents.text):
        positions = [pos for pos, _ in find_mentions(text)]
        base_labels = {label for _, label in find_mentions(text)}
        labels = base_labels | {
            label for notice, label in notices.items() if notice in text
        }
        stats = (
            doc_id,
            len(extract_terms(text)),
            len(positions),
            min(positions, default=None),
            max(positions, default=None),
        )
        assert actual[doc_id] == (
            *stats,
            ",".join(sorted(base_labels)),
            ",".join(sorted(labels)),
            float(bool(labels)),
        )


def test_conversation_prefixes_match_reference_trie(spark, folder, conversations):
    assert rows_of(
        queries.conversation_prefixes(spark, folder)
    ) == test_prefix_trie.build_reference_trie(conversations)


def test_every_conversation_round_trips(spark, folder, conversations):
    assert rows_of(queries.chat_digests(spark, folder), "conv_id", "turns_sha256") == [
        (
            conv_id,
            sha256(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            ).hexdigest(),
        )
        for conv_id, turns in sorted(conversations.items())
    ]


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, folder, documents
):
    clean_text = " ".join(
        reversed(documents.text[documents.n_chars.between(2000, 9000)].iloc[0].split())
    )
    # This is a fake test credential.
    text_with_secret = f"{clean_text[:300]} password = made-up-9f3b07c1"
    texts = [clean_text, f"{clean_text} x", text_with_secret, None, "", "123"]
    injected_rows = [(-i, text, None, None, None) for i, text in enumerate(texts, 1)]
    df = create_literal_df(
        spark, [*documents.itertuples(index=False), *injected_rows * 2], DOCUMENT_SCHEMA
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == list(documents.columns)
        df = materialize(stage(spark, df, folder))
        stage_outputs[name] = df.toPandas()

    identified, deduplicated, redacted, mixed, packed = stage_outputs.values()
    assert set(identified.doc_id[identified.doc_id < 0]) == {-1, -2, -3} and len(
        identified
    ) >= 0.97 * len(documents)
    assert (
        sorted(deduplicated.doc_id[deduplicated.doc_id < 0]) == [-3, -2]
        and deduplicated.text.is_unique
    )
    assert (
        redacted.set_index("doc_id").text[-3]
        == f"{clean_text[:300]} password = <redacted>"
    )
    assert (redacted.n_chars == redacted.text.str.len()).all() and redacted.text.isin(
        deduplicated.text
    ).mean() > 0.9
    assert mixed.text.isin(redacted.text).all() and not mixed.doc_id.is_unique
    tokenizer = load_tokenizer(queries.TOKENIZER_FILE)
    expected_ids = np.concatenate(
        [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
            for text in mixed.text
        ]
    )
    assert (
        np.sort(np.frombuffer(b"".join(packed.ids), TOKEN_DTYPE))
        == np.sort(expected_ids)
    ).all()
    assert (packed.ids.map(zlib.crc32) == packed.ids_crc32).all()
    assert packed.groupby("sequence_id").length.sum().max() == 1024


def test_pipeline_handles_empty_table(spark, tmp_path):
    create_literal_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
