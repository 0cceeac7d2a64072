"""Parse plain-text transcripts into a canonical chat format.

A hidden Markov model assigns each non-blank line a state: a role, and whether the line starts or
continues a turn. The observations are the line's speaker marker and layout, so the model also
handles named speakers, transcripts without markers, and quoted markers. It is fitted from counts
over all labelled transcripts, and each transcript is decoded with the Viterbi algorithm.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from policylake.llm.frames import (
    annotate_text,
    iter_rows,
    column,
    map_batches,
    sanitize_text,
)

# Canonical roles and their common speaker markers.
ROLE_ALIASES = {
    "system": ("system", "context", "developer"),
    "user": ("user", "human", "customer", "q", "question", "instruction", "prompt"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "a",
        "answer",
        "response",
    ),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(ROLE_ALIASES)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Supported marker formats: Name: | **Name:** | [Name] | <Name> or <|name|> | ### Name
_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w.-]{0,23}(?: [\w.-]{1,23})?)"
_MARKER_PATTERN = re.compile(
    r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?"
    rf"(?:{_SPEAKER_NAME_PATTERN}:(?: |$)|\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:) ?|\[{_SPEAKER_NAME_PATTERN}\]:? ?|<\|?{_SPEAKER_NAME_PATTERN}\|?> ?"
    rf"|#{{1,6}} {_SPEAKER_NAME_PATTERN}(?:: ?|$))"
)
_ROLE_BY_ALIAS = {
    alias: role for role, aliases in ROLE_ALIASES.items() for alias in aliases
}
# Personal names map, in order of appearance, to whichever of these roles have no explicit marker.
_NAME_CUE_BY_ROLE = {"user": "first name", "assistant": "second name"}
_NAME_CUES = (*_NAME_CUE_BY_ROLE.values(), "further name")

# Per-line features. Marker and layout are not independent, so they form one joint feature.
_CUES = (
    *ROLES,
    *_NAME_CUES,
    "other form",
    "fenced",
    "no marker",
    "unmarked transcript",
)
FEATURES = (
    tuple(product(_CUES, ("after gap", "after text"))),
    tuple(("line", bucket) for bucket in range(12)),
    tuple(("paragraph", bucket) for bucket in range(14)),
    tuple(("ending", ending) for ending in ("?", ".", ":", "other")),
)
_FEATURE_INDEX = {value: index for index, value in enumerate(sum(FEATURES, ()))}

# State 2 * r starts a turn for role r, and state 2 * r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)
_START_STATE = _NUM_STATES
_PARSED_SCHEMA = (
    "turns array<struct<role: string, text: string>>, rendered string,"
    " assistant_spans array<struct<start: bigint, end: bigint>>"
)


class LineObservation(NamedTuple):
    """A line's zero-based number, observation symbols and speaker marker length."""

    number: int
    symbols: tuple[int, ...]
    marker_length: int


def extract_observations(lines: Sequence[str]) -> list[LineObservation]:
    """Return an observation for each non-blank line."""
    markers, fenced_lines = _find_markers(lines)
    marker_format = _detect_marker_format(lines, markers)
    speaker_cues = _assign_speaker_cues(
        [_extract_speaker(m) for m in markers.values() if m.lastindex == marker_format]
    )
    observations = []
    for has_text, line_indices in groupby(
        range(len(lines)), lambda i: bool(lines[i].strip())
    ):
        line_indices = list(line_indices) if has_text else []
        paragraph_length = sum(len(lines[i]) for i in line_indices)
        for i in line_indices:
            line = lines[i]
            marker = markers.get(i)
            marker_length = 0
            if i in fenced_lines:
                cue = "fenced"
            elif marker_format is None:
                cue = "unmarked transcript"
            elif marker is None or marker.lastindex != marker_format:
                cue = "other form" if marker else "no marker"
            else:
                cue = speaker_cues[_extract_speaker(marker)]
                marker_length = marker.end()
            features = (
                (cue, "after gap" if i == line_indices[0] else "after text"),
                ("line", min(len(line).bit_length(), 11)),
                (
                    "paragraph",
                    (
                        min(paragraph_length.bit_length(), 13)
                        if marker_format is None
                        else 0
                    ),
                ),
                (
                    "ending",
                    last_char if (last_char := line.rstrip()[-1]) in "?.:" else "other",
                ),
            )
            observations.append(
                LineObservation(
                    i, tuple(_FEATURE_INDEX[value] for value in features), marker_length
                )
            )
    return observations


def _extract_speaker(marker: re.Match) -> str:
    return marker[marker.lastindex].lower()


def _assign_speaker_cues(speakers: list[str]) -> dict[str, str]:
    roles = {speaker: _ROLE_BY_ALIAS.get(speaker) for speaker in speakers}
    available_cues = (
        cue for role, cue in _NAME_CUE_BY_ROLE.items() if role not in roles.values()
    )
    return {
        speaker: role or next(available_cues, "further name")
        for speaker, role in roles.items()
    }


def _find_markers(lines: Sequence[str]) -> tuple[dict[int, re.Match], set[int]]:
    """Return candidate markers by line number, and the line numbers inside closed code fences."""
    fences = [i for i, line in enumerate(lines) if line.count("```") % 2]
    fenced_lines = {
        i
        for start, end in zip(fences[::2], fences[1::2])
        for i in range(start + 1, end + 1)
    }
    matches = ((i, _MARKER_PATTERN.match(line)) for i, line in enumerate(lines))
    return {
        i: match for i, match in matches if match and i not in fenced_lines
    }, fenced_lines


def _detect_marker_format(
    lines: Sequence[str], markers: dict[int, re.Match]
) -> int | None:
    """Return the regex group index of the transcript's marker format, or None if unmarked."""
    first_marker = markers.get(
        next((i for i, line in enumerate(lines) if line.strip()), None)
    )
    format_counts = Counter(marker.lastindex for marker in markers.values())
    if first_marker and (
        _extract_speaker(first_marker) in _ROLE_BY_ALIAS
        or format_counts[first_marker.lastindex] > 1
    ):
        return first_marker.lastindex
    alias_format_counts = Counter(
        m.lastindex for m in markers.values() if _extract_speaker(m) in _ROLE_BY_ALIAS
    )
    return next(
        (fmt for fmt, count in alias_format_counts.most_common(1) if count > 1), None
    )


def viterbi(
    initial: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Return the most likely state sequence given log probabilities. Ties go to the lower state."""
    if not len(emissions):
        return []
    best_scores = initial + emissions[0]
    backpointers = []
    for emission in emissions[1:]:
        path_scores = best_scores[:, None] + transitions
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0) + emission
    states = [int(best_scores.argmax())]
    for prev_states in reversed(backpointers):
        states.append(int(prev_states[states[-1]]))
    return states[::-1]


def render(turns: Sequence[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Return the canonical chat text and the zero-based character span of each assistant turn.

    Spans include the end delimiter. Delimiters within a turn's text are escaped with a space to
    prevent turn injection.
    """
    parts, spans, offset = [], [], 0
    for role, text in turns:
        for delimiter in (TURN_START, TURN_END):
            text = text.replace(delimiter, f"< {delimiter[1:]}")
        header = f"{TURN_START}{role}\n"
        body = f"{text}{TURN_END}"
        if role == "assistant":
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts.append(f"{header}{body}\n")
        offset += len(parts[-1])
    return "".join(parts), spans


class RoleModel:
    """Hidden Markov model holding start, transition and emission log probabilities.

    Small pseudocounts encode the usual meaning of markers, so the model also works without labels.
    """

    def __init__(
        self,
        transition_counts: np.ndarray | int = 0,
        emission_counts: np.ndarray | int = 0,
    ):
        prior_transitions, prior_emissions = _build_prior_counts()
        transitions = np.where(
            prior_transitions > 0, prior_transitions + transition_counts, 0
        )
        emissions = prior_emissions + emission_counts
        for block in np.split(
            emissions, np.cumsum([len(values) for values in FEATURES[:-1]]), 1
        ):
            block /= block.sum(axis=1, keepdims=True)
        # Smooth the length and ending features so that a rare value never outweighs a marker.
        emissions[:, len(FEATURES[0]) :] += 0.01
        with np.errstate(divide="ignore"):
            self.moves = np.log(transitions / transitions.sum(axis=1, keepdims=True))
        self.emissions = np.log(emissions).T

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        """Return (role, text) for each turn, stripping its marker and surrounding blank lines."""
        lines = _split_lines(transcript)
        observations = extract_observations(lines)
        symbols = np.array([line.symbols for line in observations], int).reshape(
            -1, len(FEATURES)
        )
        states = viterbi(
            self.moves[_START_STATE],
            self.moves[:_START_STATE],
            self.emissions[symbols].sum(1),
        )
        turn_starts = [
            (line, state) for line, state in zip(observations, states) if state % 2 == 0
        ]
        turn_ends = [line.number for line, _ in turn_starts[1:]] + [len(lines)]
        return [
            (ROLES[state // 2], "\n".join(lines[start:end])[marker_length:].strip("\n"))
            for ((start, _, marker_length), state), end in zip(turn_starts, turn_ends)
        ]

    def parse(self, transcripts: pa.Array) -> tuple[list, tuple, tuple]:
        turns = [self.turns(transcript) for transcript in transcripts.to_pylist()]
        return turns, *zip(*map(render, turns))


def fit_role_model(
    labelled_df: DataFrame,
    text_col: str = "transcript",
    turn_starts_col: str = "openings",
) -> RoleModel:
    """Fit the model on all labelled transcripts, collecting only a bounded set of total counts.

    `turn_starts_col` is an array of (line, role) giving the zero-based first line of each turn.
    Null labels and turns with a null or unknown role are ignored. Duplicate rows are each counted.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts: Counter[tuple[bool, int, int]] = Counter()
        for transcript, turn_starts in iter_rows(batches):
            role_by_line = {
                turn["line"]: turn["role"] for turn in turn_starts or () if turn
            }
            counts.update(
                _iter_transitions_and_emissions(
                    extract_observations(_split_lines(transcript)), role_by_line
                )
            )
        if counts:
            yield [*zip(*counts), list(counts.values())]

    input_df = labelled_df.select(sanitize_text(text_col), column(turn_starts_col))
    counts_df = map_batches(
        input_df,
        count_partition,
        "is_move boolean, state int, outcome int, count bigint",
    )
    transitions, emissions = (np.zeros_like(prior) for prior in _build_prior_counts())
    totals = counts_df.groupBy("is_move", "state", "outcome").sum("count")
    for is_transition, state, outcome, total in totals.collect():
        (transitions if is_transition else emissions)[state, outcome] = total
    return RoleModel(transitions, emissions)


def parse_transcripts(
    transcripts: DataFrame,
    model: RoleModel | None = None,
    id_cols: Sequence[str] = ("conv_id",),
    text_col: str = "transcript",
) -> DataFrame:
    """Return `id_cols`, the parsed turns, the rendered chat and the assistant spans for each row.

    Each transcript is parsed independently and in full, without a shuffle. Null, empty or blank
    transcripts have no turns and render as an empty string. Ties between roles follow the order of
    ROLES. Null and duplicate IDs pass through, other columns are ignored, and empty input produces
    empty output.
    """
    ids = struct(*map(column, id_cols)).alias("ids")
    input_df = transcripts.select(ids, sanitize_text(text_col).alias("text"))
    parsed_df = annotate_text(
        input_df, col("text"), (model or RoleModel()).parse, _PARSED_SCHEMA
    )
    return parsed_df.select("ids.*", "turns", "rendered", "assistant_spans")


def _split_lines(transcript: str) -> list[str]:
    return transcript.replace("\r\n", "\n").split("\n")


def _iter_transitions_and_emissions(
    observations: list[LineObservation], role_by_line: dict[int, str]
) -> Iterator[tuple[bool, int, int]]:
    """Yield (is_transition, state, outcome) for each transition and emission on a labelled path."""
    prev_state, role = _START_STATE, None
    for line in observations:
        role = role_by_line.get(line.number, role)
        state = (
            2 * ROLES.index(role) + (line.number not in role_by_line)
            if role in ROLES
            else None
        )
        if state is not None:
            if prev_state is not None:
                yield True, prev_state, state
            yield from ((False, state, symbol) for symbol in line.symbols)
        prev_state = state


def _build_prior_counts() -> tuple[np.ndarray, np.ndarray]:
    turn_start_states = {role: 2 * index for index, role in enumerate(ROLES)}
    transitions = np.zeros((_NUM_STATES + 1, _NUM_STATES))
    transitions[:, ::2] = 0.5
    transitions[
        _START_STATE, [turn_start_states["system"], turn_start_states["user"]]
    ] = (2, 8)
    emissions = np.ones((_NUM_STATES, len(_FEATURE_INDEX)))
    emissions[:, : len(FEATURES[0])] = 0.01

    def set_emission_prior(
        state: int, cue: str, after_gap: float, after_text: float
    ) -> None:
        emissions[state, _FEATURE_INDEX[cue, "after gap"]] = after_gap
        emissions[state, _FEATURE_INDEX[cue, "after text"]] = after_text

    for role, state in turn_start_states.items():
        reply_state = turn_start_states[
            "assistant" if role in ("user", "tool") else "user"
        ]
        transitions[state : state + 2, [state + 1, reply_state]] = 8
        set_emission_prior(state, role, 5, 5)
        set_emission_prior(state, "unmarked transcript", 2, 0.01)
        for cue in _NAME_CUES:
            set_emission_prior(state, cue, 0.1, 0.1)
        set_emission_prior(state + 1, "no marker", 2, 8)
        set_emission_prior(state + 1, "unmarked transcript", 0.2, 4)
        for cue in ("fenced", "other form", "further name"):
            set_emission_prior(state + 1, cue, 0.5, 0.5)
    set_emission_prior(turn_start_states["user"], "first name", 2, 2)
    set_emission_prior(turn_start_states["assistant"], "second name", 2, 2)
    return transitions, emissions
