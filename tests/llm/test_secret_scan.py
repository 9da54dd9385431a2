"""Tests for secret detection and redaction. All credentials in this file are fake."""

import base64
import random
import string
import textwrap

import pytest

from lapwise.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    find_common_identifiers,
)
from tests.llm.corpus import make_df, generate_text
from tests.support import rows_of

HEX_TOKEN = "9f3b07c1d2e84a6655f0ab17"
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
RANDOM_TOKEN = "Zq8Xv2LmT0pRw5YkB7nHc3Jd"


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("é😀 PassWord : 'abc.12'", [("assign", 15, 21)]),
        ('"apikey"="abcde" secret:\tabcdefgh', []),
        ("token=token = abcdefgh", []),
        ("ſecret=abcdefgh", []),
        (f"token={HEX_TOKEN}", [("assign", 6, 30), ("hex", 6, 30)]),
        (f"{HEX_TOKEN[1:]} {HEX_TOKEN.upper()} {ACCESS_KEY[:-1]}", []),
        (f"x{ACCESS_KEY}AKIAx", [("access", 1, 25)]),
    ],
)
def test_pattern_spans_use_code_point_offsets(text, spans):
    assert [
        span for span in SecretScanner().spans(text) if span.kind != "novel"
    ] == spans


@pytest.mark.parametrize("context_words", [0, 200])
def test_detects_random_tokens_but_not_identifiers_in_sensitive_context(context_words):
    scanner, rng = SecretScanner(), random.Random(0)

    def is_detected(prefix: str, candidate: str) -> bool:
        text = f"{generate_text(context_words, rng.random())}\n{prefix}{candidate}\n{generate_text(context_words, rng.random())}"
        return any(
            span.kind == "novel" and text[span.start : span.end] == candidate
            for span in scanner.spans(text)
        )

    tokens = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 60))
        )
        for _ in range(100)
    ]
    identifiers = [
        "get_user_access_token_from_cache",
        "defaultSessionManager",
        "DATABASE_CONNECTION_STRING",
        "x" * 40,
    ]
    assert sum(is_detected("Authorization: Bearer ", token) for token in tokens) >= 95
    assert sum(is_detected("", "ghp_" + token) for token in tokens) >= 95
    assert not any(is_detected("checksum ", token) for token in tokens)
    assert not any(is_detected("auth = ", identifier) for identifier in identifiers)


def test_repeated_secret_is_still_flagged_as_novel():
    spans = SecretScanner().spans(f"key {RANDOM_TOKEN} key {RANDOM_TOKEN}")
    assert spans == [("novel", 4, 28), ("novel", 33, 57)]


def test_allowlists_common_identifiers_but_not_duplicated_secrets(spark):
    identifier = "vexq_jwuz_kybf_zqoph"
    documents_df = make_df(
        spark,
        [
            (
                doc_id,
                f"call {identifier}() {RANDOM_TOKEN} {'only_once' * (doc_id == 0)}",
            )
            for doc_id in range(3)
        ],
    )
    identifiers = [row.name for row in find_common_identifiers(documents_df).collect()]
    assert identifiers == [identifier]
    assert SecretScanner().spans(f"key {identifier}") and not SecretScanner(
        identifiers
    ).spans(f"key {identifier}")


def test_common_identifiers_are_not_redacted_even_when_missing_from_dictionary(
    cluster_spark,
):
    rng = random.Random(0)
    identifiers = [
        "".join(
            "".join(rng.sample(string.ascii_lowercase, 4)).title() for _ in range(9)
        )
        for _ in range(2500)
    ]
    rows = [
        (doc_id, f"call {identifier}()")
        for identifier in identifiers
        for doc_id in range(2)
    ]
    rows += [
        (2, f"{generate_text(100, 0)} key {identifier}") for identifier in identifiers
    ] + [(3, f"key {identifiers[0]} {RANDOM_TOKEN}"), (4, None)]
    documents_df = make_df(cluster_spark, rows).selectExpr(
        "*", "1 AS digest", "2 AS known"
    )
    assert (
        sum(
            bool(SecretScanner(sorted(identifiers)[:2000]).spans(text))
            for _, text in sorted(rows)[-12:-2]
        )
        > 3
    )
    redacted_df = redact_secrets(
        documents_df, names=find_common_identifiers(documents_df), placeholder="#"
    )
    assert redacted_df.columns == documents_df.columns
    assert rows_of(redacted_df, "doc_id", "text") == [
        *sorted(rows[:-2]),
        (3, f"key {identifiers[0]} #"),
        (4, None),
    ]


@pytest.mark.parametrize("context_words", [0, 200])
@pytest.mark.parametrize("line_break", ["\n", "\r\n  ", "\\n"])
@pytest.mark.parametrize("ending", ["", "-----END RSA PRIVATE KEY-----"])
def test_redacts_every_line_of_private_key(context_words, line_break, ending):
    scanner = SecretScanner()
    context = generate_text(context_words, 0)
    for seed in range(20):
        lines = textwrap.wrap(
            base64.b64encode(
                random.Random(seed).randbytes(1154 if ending else 1190)
            ).decode(),
            64,
        )
        redacted = scanner.redact(
            line_break.join(
                [context, "-----BEGIN RSA PRIVATE KEY-----", *lines, ending]
            ),
            "#",
        )
        assert not any(line in redacted for line in lines) and redacted.startswith(
            context
        )


@pytest.mark.parametrize("lead", ["Authorization: Bearer ", "see "])
def test_redacts_jwt_signature(lead):
    scanner, rng = SecretScanner(), random.Random(0)
    for size in range(100):
        parts = [
            b'{"alg":"HS256"}',
            b'{"sub":"%s"}' % (b"x" * size),
            rng.randbytes(rng.choice([32, 256])),
        ]
        parts = [base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts]
        assert parts[-1][-12:] not in scanner.redact(
            f"{generate_text(size, size)}\n{lead}{'.'.join(parts)}", "#"
        )


@pytest.mark.parametrize(("length", "least"), [(8, 70), (12, 90), (15, 90)])
def test_detects_short_tokens_but_not_long_words(length, least):
    scanner = SecretScanner()
    rng = random.Random(length)
    tokens = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=length))
        for _ in range(100)
    ]
    assert (
        sum(
            bool(scanner.spans(f"{generate_text(100, token)} Bearer {token}"))
            for token in tokens
        )
        >= least
    )
    assert not SecretScanner(min_length=length + 1).spans(f"Bearer {tokens[0]}")
    assert not scanner.spans(
        "The key Anti-Circumvention provision, Wednesday's __quizzical__ OVERVIEW"
    )


def test_sensitive_keywords_match_only_whole_words_or_identifier_parts():
    scanner = SecretScanner()
    url = "https://www.example.com/watch/dQw4w9WgXcQ-2019/index"
    benign_prefixes = [
        "Turkey travel guide:",
        "TURKEY",
        "author",
        "AUTHORITY",
        "keyboard",
        "basalt",
        "possession",
        "ékey",
    ]
    sensitive_prefixes = [
        "API key",
        "x-api-key",
        "myAuthToken",
        "AWSSecretKey",
        "SESSIONID",
        "privatekey",
        "db_password2",
    ]
    assert [
        prefix
        for prefix in benign_prefixes + sensitive_prefixes
        if scanner.spans(f"{prefix} {url}")
    ] == sensitive_prefixes


def test_scans_and_redacts_full_text_and_preserves_edge_case_rows(spark):
    long_text = generate_text(200_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, "clean"),
        (4, f"{long_text} token='{HEX_TOKEN}' é"),
        *[(None, f"bearer {RANDOM_TOKEN}")] * 2,
    ]
    documents_df = make_df(spark, rows)
    secrets_df = find_secrets(documents_df.selectExpr("*", "0 AS secrets"))
    assert rows_of(secrets_df, "doc_id", "secrets.kind") == [
        *[(None, ["novel"])] * 2,
        *[(1, []), (2, []), (3, []), (4, ["assign", "hex", "novel"])],
    ]
    redacted_df = redact_secrets(documents_df, placeholder="#")
    assert redacted_df.columns == documents_df.columns
    assert rows_of(redacted_df, "doc_id", "text") == [
        *[(None, "bearer #")] * 2,
        *rows[:3],
        (4, f"{long_text} token='#' é"),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, [])
    assert find_common_identifiers(empty_df).collect() == []
    assert find_secrets(empty_df).collect() == redact_secrets(empty_df).collect() == []
