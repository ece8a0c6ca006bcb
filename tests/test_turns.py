"""Tests for decoding payloads into turns, using synthetic turns and malformed payloads."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from calltone import schemas
from calltone.operators.turns import audit_payloads, extract_turns, nest_turns
from calltone.plans.text_steps import decode_payloads
from tests.builders import append_parquet_file, make_df, make_transcript, values

# Each case is (payload, encoding, container, turns); each turn is (block_idx, speaker, text).
PARSE_CASES = [
    ('[{"speaker":"A","text":"x"}]', "json", "list", [(0, "A", "x")]),
    ("[{'speaker': None, 'text': 'x'}]", "python", "list", [(0, "Unknown", "x")]),
    (r"[{'speaker': 'A', 'text': 'x\xa0y'}]", "python", "list", [(0, "A", "x\xa0y")]),
    (
        r"""[{'text': 'it\'s "true"\n'}]""",
        "python",
        "list",
        [(0, "Unknown", 'it\'s "true"\n')],
    ),
    (r"[{'text': 'a\/b'}]", "python", "list", [(0, "Unknown", r"a\/b")]),
    (
        "[{'text': 'yes, true, no'}]",
        "python",
        "list",
        [(0, "Unknown", "yes, true, no")],
    ),
    ("[{'text': 'first', 'text': 'last'}]", "python", "list", [(0, "Unknown", "last")]),
    (r"""[{"text": "it\'s"}]""", "python", "list", [(0, "Unknown", "it's")]),
    (r"[{'text': 'a\d'},]", "python", "list", [(0, "Unknown", r"a\d")]),
    (
        '[{"speaker":"","name":"B","text":"","content":"y"}]',
        "json",
        "list",
        [(0, "B", "y")],
    ),
    (
        '[{"speaker":0,"name":[],"text":false,"content":"y"}]',
        "json",
        "list",
        [(0, "Unknown", "y")],
    ),
    (
        '[{"speaker":{},"name":"0","text":0.0,"content":"[]"}]',
        "json",
        "list",
        [(0, "0", "[]")],
    ),
    (r'[{"text":"half \ud83d"}]', "json", "list", [(0, "Unknown", "half ?")]),
    ('[{"speaker":2,"text":"x"}]', "json", "list", [(0, "2", "x")]),
    ('[{"speaker":" ","name":"B","text":" x "}]', "json", "list", [(0, " ", " x ")]),
    (
        '[1, null, ["x"], "x", {"speaker":"A","text":"x"}]',
        "json",
        "list",
        [(4, "A", "x")],
    ),
    ('[{"text":"first","text":"last"}]', "json", "list", [(0, "Unknown", "last")]),
    ('[{"text":"x","score":NaN}]', "json", "list", [(0, "Unknown", "x")]),
    ('\n [\n{"Speaker":"A","text":"x"}\n]\n', "json", "list", [(0, "Unknown", "x")]),
    (
        '{"segments":"no","dialogue":[{"text":"x"}]}',
        "json",
        "dialogue",
        [(0, "Unknown", "x")],
    ),
    (
        "{'dialogue': [1], 'blocks': [{'text': 'x'}]}",
        "python",
        "blocks",
        [(0, "Unknown", "x")],
    ),
    ('{"segments":[],"blocks":[{"text":"x"}]}', "json", "segments", []),
    ('[{"text":" ","content":"y"}]', "json", "list", []),
    (r'[{"text":" \u00a0\u001c\t"}]', "json", "list", []),
    ('[{"text":5,"content":"y"}, {"text":["x"]}]', "json", "list", []),
    (
        "[{'text': b'x', 'content': 'y'}, {'text': {1: 2}, 'content': 'y'}]",
        "python",
        "list",
        [],
    ),
    ('{"speaker":"A","text":"x"}', "json", None, []),
    ("({'text': 'x'},)", "python", None, []),
    (r'"[{\"text\":\"x\"}]"', "json", None, []),
    ("null", "json", None, []),
    ("None", "python", None, []),
    ('[{"text":"x"}] junk', "unreadable", None, []),
    ('[{"text":"x"}], 1] junk', "unreadable", None, []),
    ("[{'text': 'x', 'flag': true}]", "unreadable", None, []),
    ("[{'text': 'x', 'score': NaN}]", "unreadable", None, []),
    ("[{'text': 'x'}], 1]]", "unreadable", None, []),
    ('[{"text":"x"', "unreadable", None, []),
    ("[" * 5000, "unreadable", None, []),
    ("\x00", "unreadable", None, []),
    (" ", "unreadable", None, []),
    ("", "missing", None, []),
    (None, "missing", None, []),
]


def create_transcripts_df(spark, payloads):
    return make_df(
        spark,
        schemas.TRANSCRIPTS,
        [make_transcript(*pair) for pair in enumerate(payloads)],
    )


def collect_turns(transcripts_df):
    turns = values(
        extract_turns(transcripts_df), "transcript_id", "block_idx", "speaker", "text"
    )
    return sorted(turns)


def test_extracts_turns_from_edge_case_payloads(spark):
    expected = [
        (transcript_id, *turn)
        for transcript_id, case in enumerate(PARSE_CASES)
        for turn in case[3]
    ]
    assert (
        collect_turns(create_transcripts_df(spark, [case[0] for case in PARSE_CASES]))
        == expected
    )


def test_nesting_preserves_turns_of_edge_case_payloads(spark):
    expected = [
        (transcript_id, *turn)
        for transcript_id, case in enumerate(PARSE_CASES)
        for turn in case[3]
    ]
    nested_df = nest_turns(
        create_transcripts_df(spark, [case[0] for case in PARSE_CASES])
    )
    assert nested_df.count() == len(PARSE_CASES)
    assert collect_turns(nested_df) == expected


def test_audit_reports_encoding_and_container(spark):
    audit_df = audit_payloads(
        create_transcripts_df(spark, [case[0] for case in PARSE_CASES])
    ).orderBy("transcript_id")
    expected = [
        (encoding, container, len(turns))
        for _, encoding, container, turns in PARSE_CASES
    ]
    assert values(audit_df, "encoding", "container", "turns") == expected


def test_nested_turns_allow_missing_fallback_fields_and_transcript_id(spark):
    schema = f"{schemas.CALL.toDDL()}, structured_content array<struct<speaker:string,text:string>>"
    calls_df = make_df(
        spark, schema, [make_transcript(0, [None, {"speaker": "", "text": "x"}])]
    )
    assert values(extract_turns(calls_df), "block_idx", "speaker", "text") == [
        (1, "Unknown", "x")
    ]


def test_decoded_payloads_preserve_all_values(spark, tmp_path):
    value = {
        "turns": [{"text": 'it\'s "\xe9"\n\U0001f4c8\\'}, [], {}],
        "sizes": [1, -2.5, 10**30],
    }
    with_constants = {**value, "flags": [True, None]}
    payloads = [
        serialize(v)
        for v in (value, with_constants)
        for serialize in (repr, json.dumps)
    ] + ["junk"]
    calls = [make_transcript(*pair) for pair in enumerate(payloads)]
    append_parquet_file(tmp_path / "transcripts.parquet", schemas.TRANSCRIPTS, calls)
    decoded = values(
        decode_payloads(spark, str(tmp_path)).orderBy("transcript_id"), "payload"
    )
    actual = [payload and json.loads(payload) for (payload,) in decoded]
    assert actual == [value, value, with_constants, with_constants, None]


FIELD_STRATEGY = st.none() | st.text(max_size=8)
TURNS_STRATEGY = st.lists(
    st.none() | st.fixed_dictionaries(dict.fromkeys(schemas.TURN.names, FIELD_STRATEGY))
)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(TURNS_STRATEGY, min_size=8, max_size=20))
def test_all_encodings_yield_same_turns(spark, calls):
    nested_df = make_df(
        spark,
        schemas.TRANSCRIPT_FEED,
        [make_transcript(*pair) for pair in enumerate(calls)],
    )
    expected = collect_turns(nested_df)
    assert collect_turns(create_transcripts_df(spark, map(repr, calls))) == expected
    assert (
        collect_turns(
            create_transcripts_df(
                spark, [json.dumps({"content": turns}) for turns in calls]
            )
        )
        == expected
    )


def test_decodes_turn_with_21_million_characters(spark):
    turns = [
        {"speaker": "A", "text": "x" * 21_000_000},
        5,
        {"name": 7, "content": "short"},
    ]
    transcripts_df = make_df(
        spark, schemas.TRANSCRIPTS, [make_transcript(1, json.dumps({"blocks": turns}))]
    )
    actual = (
        extract_turns(transcripts_df)
        .selectExpr("block_idx", "speaker", "length(text)")
        .collect()
    )
    assert actual == [(0, "A", 21_000_000), (2, "7", 5)]
