"""Tests for role and section labelling. All speakers are fictional."""

from calltone.operators.roles import compare_raw_and_clean, keyword_role, relabel
from calltone.vocabulary import RoleKeywords
from tests.builders import GUEST, make_df, values

# Speaker, then the expected role from substring matching, whole-word matching and relabelling.
SPEAKER_ROLE_CASES = [
    ("Operator", "operator", "operator", "operator"),
    ("Event Coordinator", "operator", "operator", "operator"),
    ("Conference Call Host", "other", "other", "operator"),
    ("Ada Lane - CEO", "management", "management", "management"),
    ("EVP, Finance", "management", "management", "management"),
    ("Bo Reyes - Director, Barclays", "management", "analyst", "management"),
    ("Sam Cooper", "management", "other", "management"),
    ("\xc9ceo ceo2", "management", "other", "management"),
    ("Kim Ito - Head of Sales", "other", "other", "management"),
    ("Lee Park_BARCLAYS", "analyst", "analyst", "analyst"),
    ("Jo Marsh - Analyst", "analyst", "analyst", "other"),
    ("Max Hale - Stifel", "other", "other", "analyst"),
    ("Ira Wolf - Acme Ltd", "other", "other", "analyst"),
    ("J.P. Oak", "other", "other", "analyst"),
    ("Jupe Oak", "other", "other", "other"),
    (None, "other", "other", "other"),
]


def test_roles_are_derived_from_speaker_column(spark):
    speakers_df = make_df(
        spark,
        "speaker string, clean_text string",
        [row[:1] for row in SPEAKER_ROLE_CASES],
    )
    roles_df = relabel(speakers_df).select(
        "speaker",
        keyword_role("speaker"),
        keyword_role("speaker", whole_words=True),
        "speaker_role_v2",
    )
    assert [tuple(row) for row in roles_df.collect()] == SPEAKER_ROLE_CASES


def test_qa_cue_always_sets_section_but_analyst_role_requires_21_words(spark):
    texts = [
        "Questionable",
        " question" + "\xa0word" * 19 + " ",
        "question" + "\x1fword" * 20,
    ]
    blocks_df = make_df(
        spark, "speaker string, clean_text string", [(GUEST, t) for t in [*texts, None]]
    )
    assert values(relabel(blocks_df), "speaker_role_v2", "section") == [
        ("other", "Q&A"),
        ("other", "Q&A"),
        ("analyst", "Q&A"),
        ("other", "Prepared Remarks"),
    ]


def test_custom_keywords_are_matched_literally(spark):
    keywords = RoleKeywords(
        operator=(), management=("o'neil", "a\\b"), analyst=("(x)",)
    )
    speakers_df = make_df(
        spark, "speaker string", [("O'Neil",), ("A\\B",), ("(X)",), ("x",)]
    )
    for whole_words in (False, True):
        roles = speakers_df.select(
            keyword_role("speaker", keywords, whole_words)
        ).collect()
        assert [role for (role,) in roles] == [
            "management",
            "management",
            "analyst",
            "other",
        ]


def test_raw_text_retains_qa_cues_removed_by_cleaning(spark):
    turn = (GUEST, "Can you discuss margins?", "discuss margin")
    turns_df = make_df(spark, "speaker string, text string, clean_text string", [turn])
    actual = values(
        compare_raw_and_clean(turns_df), "section_raw", "section_clean", "differs"
    )
    assert actual == [("Q&A", "Prepared Remarks", True)]
