"""Tests for language identification, using two pairs of closely related synthetic languages."""

import re

import numpy as np
import pyarrow as pa
import pytest

from lapwise.errors import ConvergenceError
from lapwise.llm.language_id import (
    OneVsOneClassifier,
    identify_languages,
    filter_by_language,
    extract_text_features,
    train,
)
from tests.llm.corpus import make_df, generate_text
from tests.support import rows_of

LABELLED_SCHEMA = "doc_id long, text string, lang string"
NORTHERN = "sk vor hed gen ur ban".split()
SOUTHERN = "la ri mo ce ti ón".split()
SYLLABLES = {
    "na": [*NORTHERN, "øy"],
    "nb": [*NORTHERN, "äck"],
    "sa": [*SOUTHERN, "ção"],
    "sb": [*SOUTHERN, "zzi"],
}


def make_labelled_examples(start_id: int, count: int) -> list[tuple]:
    labels = ["na", "na", "nb", "sa", "sb"]
    return [
        (i, generate_text(40, i, SYLLABLES[labels[i % 5]]), labels[i % 5])
        for i in range(start_id, start_id + count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "na"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
        *[make_labelled_examples(0, 1)[0]] * 100,
    ]
    return train(
        make_df(spark, make_labelled_examples(0, 400) + edge_cases, LABELLED_SCHEMA),
        sample_size=200,
    )


def test_learns_families_and_distinguishes_related_languages_on_held_out_data(
    spark, model
):
    held_out = identify_languages(
        make_df(spark, make_labelled_examples(1000, 300), LABELLED_SCHEMA), model
    ).toPandas()
    assert model.families == [["na", "nb"], ["sa", "sb"]]
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.99
    assert held_out.score.between(0, 1).all() and held_out.score.mean() > 0.9


def test_accepts_explicit_language_families(spark):
    custom_model = train(
        make_df(spark, make_labelled_examples(0, 200), LABELLED_SCHEMA),
        families={"na": 1, "nb": 1, "sa": 1},
    )
    assert custom_model.families == [["na", "nb", "sa"], ["sb"]]
    assert (
        identify_languages(
            make_df(spark, make_labelled_examples(1000, 100), LABELLED_SCHEMA),
            custom_model,
        )
        .where("lang_pred <> lang")
        .count()
        <= 1
    )


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    mostly_southern = generate_text(20_000, 0, SYLLABLES["na"]) + generate_text(
        300_000, 1, SYLLABLES["sb"]
    )
    documents_df = make_df(
        spark,
        [(1, mostly_southern), (2, None), (3, ""), (3, ""), (None, "12 + 3 € 😀")],
    )
    actual = rows_of(
        identify_languages(documents_df.selectExpr("*", "'x' AS score"), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert actual.pop(1)[:2] == (1, "sb")
    assert actual == [(None, "und", 0), (2, "und", 0), (3, "und", 0), (3, "und", 0)]


def test_features_are_independent_of_adjacent_rows():
    texts = pa.array(["ab", None, generate_text(100_000, 0), "Éa", "b"])
    batch_features = np.vstack(
        [features for _, features in extract_text_features(texts)]
    )
    assert (
        batch_features
        == np.vstack(
            [next(extract_text_features(texts[i : i + 1]))[1] for i in range(5)]
        )
    ).all()


def test_ngram_features_and_predictions_match_reference(model):
    def compute_features(text: str) -> np.ndarray:
        data = re.sub(rb"[^a-z\x80-\xff]", b" ", f"  {text.lower()}  ".encode())
        counts = np.zeros(4096)
        for ngram in (
            data[start : start + length]
            for start in range(len(data) - 2)
            for length in (1, 2, 3)
        ):
            counts[hash_ngram(ngram)] += 1
        counts[[hash_ngram(b" " * length) for length in (1, 2, 3)]] = 0
        return np.append(np.sqrt(counts / counts.sum()), 1)

    def hash_ngram(ngram: bytes) -> int:
        return int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 20

    for _, text, _ in make_labelled_examples(2000, 25):
        family = int(model.among.weights[0] @ compute_features(text) < 0)
        expected_lang = model.families[family][
            int(model.within[family].weights[0] @ compute_features(text) < 0)
        ]
        ((_, features),) = extract_text_features(pa.array([text]))
        assert features[0] == pytest.approx(
            compute_features(text)[:-1], abs=1e-6
        ) and model.predict(features)[0] == [expected_lang]


def test_tied_vote_selects_first_class():
    predictions, probabilities = OneVsOneClassifier(3, np.zeros((3, 2))).decide(
        np.ones((1, 1))
    )
    assert (predictions.tolist(), probabilities.tolist()) == ([0], [1 / 3])


def test_untrained_model_warns_and_keeps_all_texts_with_letters(spark, caplog):
    documents_df = make_df(
        spark, [(1, "word", None), (2, "123", None), (3, None, None)], LABELLED_SCHEMA
    )
    untrained_model = train(documents_df)
    assert (
        rows_of(filter_by_language(documents_df, untrained_model), "doc_id") == [(1,)]
        and "no labelled text" in caplog.text
    )
    with pytest.raises(ValueError, match="has not learned na"):
        filter_by_language(documents_df, untrained_model, ["na"])


def test_filter_keeps_only_requested_languages(spark, model):
    documents_df = make_df(
        spark, [*make_labelled_examples(1000, 5), (7, "...", None)], LABELLED_SCHEMA
    )
    assert filter_by_language(documents_df, model).count() == 5
    filtered_df = filter_by_language(documents_df, model, ["sa", "nb"])
    assert filtered_df.columns == documents_df.columns and rows_of(
        filtered_df, "lang"
    ) == [("nb",), ("sa",)]


@pytest.mark.parametrize(
    ("rows", "wanted"), [([], ("und", 0)), ([(1, "word", "na")], ("na", 1))]
)
def test_handles_zero_or_one_training_language(spark, rows, wanted):
    trivial_model = train(make_df(spark, rows, LABELLED_SCHEMA))
    assert rows_of(
        identify_languages(make_df(spark, [(1, "語")]), trivial_model),
        "lang_pred",
        "score",
    ) == [wanted]
    assert identify_languages(make_df(spark, []), trivial_model).collect() == []


def test_raises_if_training_does_not_converge(spark):
    with pytest.raises(ConvergenceError):
        train(
            make_df(spark, make_labelled_examples(0, 50), LABELLED_SCHEMA), max_epochs=1
        )
