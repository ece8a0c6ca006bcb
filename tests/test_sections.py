"""Tests for Q&A boundary detection, checked against a brute-force search. All turns are synthetic."""

import math
from itertools import product

import pytest

from calltone import schemas
from calltone.jobs import repairs
from calltone.operators.exchanges import question_answer_exchanges
from calltone.operators.sections import qa_boundaries
from calltone.operators.turns import extract_turns
from calltone.sources.tables import InputError
from tests.builders import (
    BROKER,
    CEO,
    GUEST,
    make_assets,
    append_parquet_file,
    make_df,
    make_turn,
    make_transcript,
    values,
)
from tests.compare import assert_same_rows


def find_best_split(question_flags):
    def log_likelihood(segment):
        return sum(
            count * math.log(count / len(segment))
            for count in (sum(segment), len(segment) - sum(segment))
            if count
        )

    splits = [
        (question_flags[:idx], question_flags[idx:])
        for idx in range(1, len(question_flags))
    ]
    candidates = [
        (-round(log_likelihood(a) + log_likelihood(b), 9), len(a))
        for a, b in splits
        if sum(b) * len(a) > sum(a) * len(b)
    ]
    return min(candidates)[1] if candidates else 0 if any(question_flags) else None


def compound_score(total):
    return round(total / math.sqrt(total**2 + 15), 4)


def test_qa_boundary_matches_brute_force_for_all_patterns_up_to_ten_turns(spark):
    patterns = [
        flags for length in range(11) for flags in product([0, 1], repeat=length)
    ]
    turns = [make_turn("gain", words=1), make_turn("loss", BROKER, 1)]
    calls = [
        make_transcript(transcript_id, [turns[is_question] for is_question in flags])
        for transcript_id, flags in enumerate(patterns)
    ]
    boundaries_df = qa_boundaries(
        make_df(spark, schemas.NESTED_TRANSCRIPTS, calls)
    ).orderBy("transcript_id")
    assert values(boundaries_df, "turns", "qa_start_idx") == [
        (len(flags), find_best_split(flags)) for flags in patterns
    ]


def test_repair_recovers_answers_and_preserves_indices_across_skipped_turns(
    spark, tmp_path
):
    question = make_turn("question", GUEST)
    answer = make_turn("gain")
    turns = [
        make_turn("question"),
        None,
        answer,
        {"text": " "},
        question,
        answer,
        question,
        answer,
    ]
    source = append_parquet_file(
        tmp_path / "in",
        schemas.NESTED_TRANSCRIPTS,
        [make_transcript(1, turns), make_transcript(2, None)],
    )
    result = repairs.find_qa_boundaries(
        spark, source, str(tmp_path / "out"), nested=True
    )
    assert_same_rows(
        result.table.data.collect(), [(1, 6, 4, 4, 2, 3), (2, 0, None, 0, 0, 0)]
    )
    assert list(result.figures.values()) == [2, 1, 4, 1, 3]


def test_speaker_title_from_later_call_backfills_earlier_call_metrics(spark, tmp_path):
    untitled_turns = [
        make_turn("gain", "Ada Lane"),
        make_turn("gain", "Lee Park", 3),
        make_turn("loss", "Ada Lane"),
    ]
    untitled_turns += [make_turn("loss", "Lee Parc")]
    source = append_parquet_file(
        tmp_path / "in",
        schemas.TRANSCRIPTS,
        [make_transcript(1, repr(untitled_turns), quarter=1)],
    )

    def run_repair():
        return repairs.repair_metrics(
            spark, source, str(tmp_path / "work"), make_assets(spark)
        )

    assert run_repair().table.data.first()[5:] == (3, 0, 0, 0, None, None, None, None)
    titled_turns = repr([make_turn("gain", CEO), make_turn("gain", BROKER, 3)])
    append_parquet_file(
        tmp_path / "in",
        schemas.TRANSCRIPTS,
        [make_transcript(2, titled_turns), make_transcript(3, titled_turns, year=None)],
    )
    result = run_repair()
    gain_score = compound_score(60)
    loss_score = compound_score(-45)
    assert_same_rows(
        [row[5:] for row in result.table.data.collect()],
        [
            (
                3,
                2,
                1,
                2,
                (gain_score - loss_score) / 2,
                1.0,
                loss_score - gain_score,
                -2.0,
            ),
            (1, 1, 0, 0, None, None, None, None),
        ],
    )
    assert result.figures == dict(
        calls=2, with_gap=1, with_qa=1, with_gap_before=0, with_qa_before=0
    )


def test_repair_fails_before_writing_if_column_is_missing(spark, tmp_path):
    source = append_parquet_file(
        tmp_path / "in", schemas.SERIALISED_CALL, [make_transcript(1, "[]")]
    )
    with pytest.raises(InputError, match="transcript_id"):
        repairs.repair_metrics(
            spark, source, str(tmp_path / "work"), make_assets(spark)
        )
    assert not (tmp_path / "work").exists()


def test_exchanges_match_hand_calculated_values(spark):
    turns = [
        ("gain", CEO),
        ("loss", BROKER),
        ("gain", CEO),
        ("meh", GUEST),
        ("gain gain", CEO),
    ]
    turns += [("next", "Operator"), ("loss", CEO), ("gain", BROKER)]
    call = make_transcript(
        1, [{"speaker": speaker, "text": text} for text, speaker in turns]
    )
    turns_df = extract_turns(make_df(spark, schemas.NESTED_TRANSCRIPTS, [call]))
    assets = make_assets(spark)
    answer_score = (compound_score(2) + compound_score(4)) / 2
    assert_same_rows(
        question_answer_exchanges(
            turns_df, assets.lemmatizer, assets.lexicon
        ).collect(),
        [
            (
                1,
                1,
                BROKER,
                compound_score(-1.5),
                2,
                3,
                answer_score,
                answer_score - compound_score(-1.5),
                True,
            ),
            (1, 7, BROKER, compound_score(2), 0, 0, None, None, False),
        ],
    )
