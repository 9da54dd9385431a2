"""Tests for the license scan against brute-force matching of blocks to templates. All documents are synthetic."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest

from lapwise.llm.license_notices import PHRASES, TEMPLATES
from lapwise.llm.license_scan import scan_licenses
from tests.llm.corpus import make_df, generate_text
from tests.llm.test_lexical_search import extract_terms


def find_mentions(text: str | None) -> list[tuple]:
    words = extract_terms(text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    return [
        (i, label)
        for i in range(len(words))
        for terms, label in phrases
        if words[i : i + len(terms)] == terms
    ]


def find_notices(
    text: str | None, templates: list[tuple], threshold: str
) -> list[tuple]:
    bigrams = list(pairwise(extract_terms(text)))
    template_bigrams = [set(pairwise(extract_terms(body))) for _, body in templates]
    stride = math.ceil(1.5 * max(len(extract_terms(body)) for _, body in templates))
    matches = []
    for start in range(0, max(len(bigrams) - stride, 1), stride):
        block = set(bigrams[start : start + 2 * stride])
        for template_id, template in enumerate(template_bigrams):
            if Fraction(len(template & block), len(template)) >= Fraction(threshold):
                matches.append(
                    (
                        start,
                        min(start + 2 * stride, len(bigrams)),
                        template_id,
                        len(template & block) / len(template),
                    )
                )
    return matches


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_filtered_scan_matches_brute_force(cluster_spark, threshold):
    rng = random.Random(threshold)

    def generate_skewed_text(count: int) -> str:
        return " ".join(rng.choices("abcdefgh", range(8, 0, -1), k=count))

    templates = [(f"t{i}", generate_skewed_text(rng.randint(2, 12))) for i in range(25)]
    rows = [
        (doc_id, generate_skewed_text(rng.randint(0, 120))) for doc_id in range(150)
    ]
    scanned = scan_licenses(
        make_df(cluster_spark, rows), templates, {}, float(threshold)
    ).collect()
    actual = {
        row.doc_id: [(*notice[:3], notice.containment) for notice in row.notices]
        for row in scanned
    }
    assert actual == {
        doc_id: find_notices(text, templates, threshold) for doc_id, text in rows
    }
    assert sum(map(len, actual.values())) > 100


def test_labels_distinguish_similar_licenses(spark):
    def format_as_comment(text: str) -> str:
        return "".join(
            f"{word}\n * " if i % 7 == 6 else f"{word} "
            for i, word in enumerate(text.upper().split())
        )

    by_label = dict(TEMPLATES)
    cases = [({label}, format_as_comment(text)) for label, text in TEMPLATES]
    cases += [
        (
            {"bsd-3-clause"},
            by_label["bsd-3-clause"].replace("the copyright holder", "Made Up Ltd"),
        ),
        ({"mit"}, by_label["mit"].replace("associated documentation", "other")),
        (
            {"mit", "apache"},
            f"{by_label['mit']} or, at your option, {by_label['apache']}",
        ),
        (
            set(),
            "Released under the Imaginary License. All seats are reserved, and the rights are public.",
        ),
    ]
    rows = [
        (i, f"{generate_text(90 + 9 * i, i)} {text} {generate_text(400, -i)}")
        for i, (_, text) in enumerate(cases)
    ]
    scanned = sorted(scan_licenses(make_df(spark, rows)).collect())
    labels = [
        {notice.label for notice in row.notices if not notice.superseded}
        for row in scanned
    ]
    assert labels == [expected for expected, _ in cases]


def test_first_template_supersedes_its_duplicate(spark):
    templates = [("b", "free for all"), ("a", "Free for all!")]
    (row,) = scan_licenses(make_df(spark, [(1, "free for all")]), templates).collect()
    assert [(notice.label, notice.superseded) for notice in row.notices] == [
        ("b", False),
        ("a", True),
    ]


def test_scans_full_text_of_edge_case_rows(cluster_spark):
    long_text = (
        f"MIT_license {generate_text(200_000, 1)} released under the mit\nLICENSE"
    )
    texts = [
        None,
        "",
        "mit",
        "license",
        "mit licenseé apache",
        "GENERAL public, license mit license",
        long_text,
    ]
    rows = [*enumerate(texts), (5, texts[5]), (5, "other"), (None, "Apache License")]
    scanned = scan_licenses(make_df(cluster_spark, rows).coalesce(1)).collect()
    actual = Counter(
        (row.doc_id, row.n_words, *map(tuple, row.mentions), len(row.notices))
        for row in scanned
    )
    assert actual == Counter(
        (
            doc_id,
            len(extract_terms(text)),
            *find_mentions(text),
            len(find_notices(text, TEMPLATES, "0.8")),
        )
        for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "options", [{"templates": []}, {"templates": [("x", "word")]}, {"threshold": 0}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        scan_licenses(make_df(spark, []), **options)
