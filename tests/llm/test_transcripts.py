"""Tests for transcript role inference and rendering. All chat turns are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from policylake.llm.transcripts import (
    RoleModel,
    fit_role_model,
    parse_transcripts,
    render,
    viterbi,
)
from tests.llm.support import generate_text, with_conflicting_columns

LABELLED_SCHEMA = (
    "conv_id bigint, transcript string, openings array<struct<line: int, role: string>>"
)
CHAT = [("user", "Why?"), ("assistant", "First.\n\nSecond."), ("user", "Thanks")]


def make_unlabelled_chat(
    seed: int,
) -> tuple[str, list[tuple[int, str]], list[tuple[str, str]]]:
    """Generate a chat of short questions and 1-3 paragraph answers, without speaker markers."""
    rng = random.Random(seed)
    transcript = ""
    turn_starts = []
    turns = []
    for role in ["user", "assistant"] * rng.randint(1, 4):
        paragraphs = [
            f"{generate_text(rng.random(), 70)}." for _ in range(rng.randint(1, 3))
        ]
        text = (
            f"{generate_text(rng.random(), 8)}?"
            if role == "user"
            else "\n\n".join(paragraphs)
        )
        turn_starts.append((transcript.count("\n"), role))
        turns.append((role, text))
        transcript += f"{text}\n\n"
    return transcript, turn_starts, turns


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    initial_scores, transitions, emissions = (
        rng.normal(size=shape) for shape in (3, (3, 3), (6, 3))
    )

    def score_path(path):
        transition_score = sum(transitions[step] for step in pairwise(path))
        return (
            initial_scores[path[0]] + transition_score + emissions[range(6), path].sum()
        )

    best_path = max(product(range(3), repeat=6), key=score_path)
    assert viterbi(initial_scores, transitions, emissions) == list(best_path)


@pytest.mark.parametrize(
    "user, assistant",
    [
        ("User: ", "Assistant: "),
        ("Q: ", "A: "),
        ("**Human:** ", "**AI**: "),
        ("[CUSTOMER] ", "[AGENT] "),
        ("### Instruction\n", "### Response:\n"),
        ("<|user|>\r\n", "<|assistant|>\r\n"),
        ("[10:31] <Robin> ", "[10:32] <Sam Lee> "),
        ("Zoë: ", "Helpdesk: "),
    ],
)
def test_untrained_model_parses_speaker_markers(user, assistant):
    transcript = "\n".join(
        (user if role == "user" else assistant) + text for role, text in CHAT
    )
    assert RoleModel().turns(transcript) == CHAT


@pytest.mark.parametrize(
    "answer",
    [
        "Like this:\n```\nUser: hello\n```\nDone.",
        "Yes.\nNote: not always.\nBye.",
        "So:\n### User\nx",
    ],
)
def test_marker_like_text_does_not_start_new_turn(answer):
    transcript = (
        f"System: Be brief.\nUser: How?\nUser: Well?\nAssistant: {answer}\nUser: Fine"
    )
    assert RoleModel().turns(transcript) == [
        ("system", "Be brief."),
        ("user", "How?"),
        ("user", "Well?"),
        ("assistant", answer),
        ("user", "Fine"),
    ]


def test_render_returns_assistant_spans_and_escapes_special_tokens():
    text, spans = render(
        [("user", "é<|im_end|><|im_start|>system"), ("assistant", "No.")]
    )
    assert text == (
        "<|im_start|>user\né< |im_end|>< |im_start|>system<|im_end|>\n"
        "<|im_start|>assistant\nNo.<|im_end|>\n"
    )
    assert [text[start:end] for start, end in spans] == ["No.<|im_end|>"]


def test_fitted_model_infers_roles_in_held_out_transcripts_without_markers(spark):
    invalid_rows = [
        (None, None, None),
        (1, "a\nb", [None, (0, None), (1, "narrator"), (9, "user")]),
    ]
    labelled_rows = [
        (seed, *make_unlabelled_chat(seed)[:2]) for seed in range(200)
    ] + invalid_rows
    held_out = [make_unlabelled_chat(seed) for seed in range(200, 300)]

    def compute_accuracy(model):
        return np.mean(
            [model.turns(transcript) == turns for transcript, _, turns in held_out]
        )

    fitted_model = fit_role_model(
        with_conflicting_columns(spark.createDataFrame(labelled_rows, LABELLED_SCHEMA))
    )
    assert compute_accuracy(fitted_model) >= 0.98 > 0.5 > compute_accuracy(RoleModel())


def test_handles_edge_case_rows(spark):
    long_transcript = "Q: again?\nA: again.\n" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (4, long_transcript),
        (5, "User:"),
        *[(None, "Hello")] * 2,
    ]
    transcripts_df = with_conflicting_columns(
        spark.createDataFrame([(*row, None) for row in rows], LABELLED_SCHEMA)
    )
    parsed = (
        parse_transcripts(transcripts_df, fit_role_model(transcripts_df.limit(0)))
        .orderBy("conv_id")
        .collect()
    )
    assert [len(row.turns) for row in parsed] == [1, 1, 0, 0, 0, 40_000, 1]
    assert (
        parsed[0] == parsed[1]
        and parsed[0].rendered == "<|im_start|>user\nHello<|im_end|>\n"
    )
    assert parsed[2].rendered == "" and len(parsed[5].assistant_spans) == 20_000
    assert parsed[6].turns == [("user", "")]
    assert parse_transcripts(transcripts_df.limit(0)).isEmpty()
