"""Tests for chat formatting and round-trip parsing. All conversations are synthetic."""

import dataclasses
import random
from hashlib import sha256

import pytest

from lapwise.llm.chat_format import (
    CHATML,
    TurnParser,
    format_turns,
    compute_round_trip_digests,
)
from tests.llm.corpus import make_df
from tests.support import rows_of

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = dataclasses.replace(
    CHATML, turn_start="[turn]", turn_end="[/turn]", separator="", reserved=()
)
EDGE_CASE_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "[/turn]",
    "|im_end|>",
    "<\\|im_end|>",
    "assistant",
    "$1",
    *"<\\\né😀",
]


def test_formats_segments_with_loss_on_assistant_text_only(spark):
    turns_df = make_df(
        spark, [(7, 5, "assistant", "a\\b"), (7, 2, "user", "<|im_end|>?")], TURN_SCHEMA
    )
    assert rows_of(format_turns(turns_df), "position", "text", "loss", "fault") == [
        (0, "<|im_start|>user\n", False, None),
        (1, "<\\|im_end|>?", False, None),
        (2, "<|im_end|>\n", False, None),
        (3, "<|im_start|>assistant\n", False, None),
        (4, "a\\\\b", True, None),
        (5, "<|im_end|>\n", False, None),
    ]
    turn_end_loss_df = format_turns(
        turns_df, dataclasses.replace(CHATML, train_on_turn_end=True)
    )
    assert rows_of(turn_end_loss_df.filter("loss"), "position") == [(4,), (5,)]


def test_state_machine_flags_invalid_role_order(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    role_sequences = ["suattaua", "aua", "uuaa", "uasua", "u?a", "suau"]
    turns = [
        (conv_id, turn, roles[code], "")
        for conv_id, codes in enumerate(role_sequences)
        for turn, code in enumerate(codes)
    ]
    faults_df = (
        format_turns(make_df(spark, turns, TURN_SCHEMA))
        .dropna()
        .selectExpr("conv_id", "position div 3", "fault")
    )
    out_of_order = [(1, 0), (2, 1), (2, 3), (3, 2), (4, 1), (4, 2)]
    assert rows_of(faults_df) == [
        *((*turn_key, "out_of_order") for turn_key in out_of_order),
        (5, 3, "unfinished"),
    ]


@pytest.mark.parametrize(
    ("session", "template"), [("spark", BRACKET_TEMPLATE), ("cluster_spark", CHATML)]
)
def test_escaping_prevents_turn_injection_and_round_trips(request, session, template):
    rng = random.Random(0)

    def generate_edge_case_text() -> str:
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(6)))

    turns = [
        (
            *map(
                rng.choice,
                [
                    [0, 0, None, i],
                    [None, i, i % 5],
                    ["assistant", None, generate_edge_case_text()],
                ],
            ),
            text,
        )
        for i, text in enumerate(
            [None, "long " * 200_000, *(generate_edge_case_text() for _ in range(300))]
        )
    ]
    turns += turns[5:10]
    segments_df = format_turns(
        make_df(request.getfixturevalue(session), turns, TURN_SCHEMA), template
    )
    segments = rows_of(segments_df, "conv_id", "position", "text")
    digests = compute_round_trip_digests(segments_df, template).collect()
    assert sorted(str(row.conv_id) for row in digests) == sorted(
        {str(turn[0]) for turn in turns}
    )
    for row in digests:
        conv_turns = [
            (i is None, i or 0, role or "", text or "")
            for conv_id, i, role, text in turns
            if conv_id == row.conv_id
        ]
        expected_turns = [turn[2:] for turn in sorted(conv_turns)]
        formatted = "".join(
            text for conv_id, _, text in segments if conv_id == row.conv_id
        )
        assistant_text = "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert TurnParser(template).feed(formatted) == expected_turns
        assert (
            formatted.count(template.turn_start)
            == formatted.count(template.turn_end)
            == row.n_turns
            == len(expected_turns)
        )
        assert (
            row.turns_sha256
            == sha256(
                "".join(f"{role}\n{text}\n" for role, text in expected_turns).encode()
            ).hexdigest()
        )
        assert (row.loss_chars, row.loss_sha256) == (
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )
        assert row.formatted_chars == len(formatted)


@pytest.mark.parametrize("marker", ["#", "<a\\b>", "<a<b>"])
def test_rejects_unescapable_marker(marker):
    with pytest.raises(ValueError):
        dataclasses.replace(CHATML, turn_end=marker)


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_round_trip_digests(
            format_turns(make_df(spark, [], TURN_SCHEMA))
        ).count()
        == 0
    )
