"""Tests for speaker entity resolution, checked against all-pairs matching. All speakers are synthetic."""

import random
from itertools import combinations

from calltone import schemas
from calltone.jobs import repairs
from calltone.operators.identities import link_speakers, one_edit_links
from tests.builders import make_block, append_parquet_file, make_df, values
from tests.compare import assert_same_rows


def make_speakers_df(spark, rows):
    return make_df(spark, "symbol string, speaker string", rows)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_linked_speakers_match_transitive_closure_of_one_edit_pairs(spark):
    rng = random.Random(3)

    def make_word():
        return "".join(rng.choices("ab😀", k=rng.randrange(1, 4)))

    rows = [
        (rng.choice([*"ABCDEFGH", None]), f"{make_word()} {make_word()}")
        for _ in range(400)
    ]
    person_by_name = {name: name for _, name in rows}
    for (left_symbol, left_name), (right_symbol, right_name) in combinations(
        set(rows), 2
    ):
        if (
            left_symbol
            and left_symbol == right_symbol
            and edit_distance(left_name, right_name) == 1
        ):
            canonical, alias = sorted(
                [person_by_name[left_name], person_by_name[right_name]]
            )
            person_by_name = {
                name: canonical if person == alias else person
                for name, person in person_by_name.items()
            }
    assert 20 < len(set(person_by_name.values())) < 0.7 * len(person_by_name)
    assert (
        dict(values(link_speakers(make_speakers_df(spark, rows)), "speaker", "person"))
        == person_by_name
    )


def test_linking_normalises_names_skips_placeholders_and_propagates_roles(spark):
    cases = [
        ("A", "Ada Lane - CEO", 2, "ada lan", "management", "management"),
        ("B", " ADA\xa0 Lane\nBarclays", 2, "ada lan", "analyst", "analyst"),
        ("A", "Ada Lan", 1, "ada lan", "other", "management"),
        ("C", "Ada Lanes", 1, "ada lanes", "other", "other"),
        (None, "Lee Park; UBS", 2, "lee park", "analyst", "analyst"),
        ("A", "Lee Park – CFO", 1, "lee park", "management", "management"),
        ("B", "Lee Park, guest", 1, "lee park", "other", "analyst"),
        (None, "Lee Parks", 1, "lee parks", "other", "other"),
        ("A", "Mia Roy-Day -x", 1, "mia roy-day -x", "other", "other"),
        ("A", "Ada Lane, Moderator", 1, None, "operator", "operator"),
        ("A", "Unknown Speaker", 1, None, "other", "other"),
        ("A", "Unknown Speaker - CEO", 1, None, "management", "management"),
        ("A", "Ada", 1, None, "other", "other"),
        ("A", "Ada, CEO", 1, None, "management", "management"),
        ("A", "", 1, None, "other", "other"),
    ]
    rows = [case[:2] for case in cases for _ in range(case[2])] + [("A", None)]
    assert_same_rows(
        link_speakers(make_speakers_df(spark, rows)).collect(),
        [case[1:] for case in cases],
    )
    assert link_speakers(make_speakers_df(spark, [])).collect() == []


def test_long_chain_resolves_to_one_person_and_clique_link_count_is_linear(spark):
    chain = [
        (f"S{n}", "x " + "y" * length) for n in range(1, 120) for length in (n, n + 1)
    ]
    assert set(values(link_speakers(make_speakers_df(spark, chain)), "person")) == {
        ("x y",)
    }
    clique_df = make_df(
        spark,
        "symbol string, name string",
        [("A", f"li {chr(0x4E00 + n)}") for n in range(3000)],
    )
    assert one_edit_links(clique_df).count() == 2999


def test_job_counts_calls_with_both_roles_before_and_after_linking(spark, tmp_path):
    with_titles = [
        make_block(speaker="Ada Lane - CEO"),
        make_block(speaker="Lee Park, UBS"),
    ]
    without_titles = [
        make_block(speaker=name, quarter=1) for name in ("Ada Lane", "Lee Parc", None)
    ]
    source = append_parquet_file(
        tmp_path / "in",
        schemas.BLOCK,
        [
            *with_titles,
            *without_titles,
            make_block(quarter=2),
            make_block(quarter=None),
        ],
    )
    result = repairs.link_speakers(spark, source, str(tmp_path / "out"))
    assert result.figures == {
        "calls": 3,
        "with_both_by_own_role": 1,
        "with_both_by_linked_role": 2,
    }
