"""Tests for conversation repair against an exhaustive search over edits. All turns are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import groupby, pairwise, product

import pytest

from calltone.llm import turn_edits
from calltone.llm.conversation_repair import audit_repairs, repair_conversations
from tests.compare import assert_same_rows

EDIT_COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
ROLES = ("user", "assistant")


def make_conversations_df(spark, rows, extra_ddl=""):
    return spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, text string{extra_ddl}"
    )


def find_faults(turns):
    for index, (role, text) in enumerate(turns):
        last_char = text.strip(" \t\n\v\f\r")[-1:]
        yield (
            "b"
            if not last_char
            else (
                "d"
                if (role, text) in turns[:index]
                else "." if last_char in ".!?" else "t"
            )
        )


def find_min_cost_repair(turns, faults, costs=EDIT_COSTS, truncation_cost=5):
    """Find the minimum-cost repair by uniform-cost search, breaking ties lexicographically by edits."""
    heap, seen = [(0, "", 0, ())], set()
    while True:
        cost, edits, position, result = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in result)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials, edits[-1:] == "I") in seen
        ):
            continue
        seen.add((position, initials, edits[-1:] == "I"))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, list(result)
        options = [("I", 0, [(role, "")]) for role in ROLES]
        if position < len(turns):
            options.append(("D", 0, []))
            if faults[position] not in "bd":
                penalty = truncation_cost * (faults[position] == "t")
                options.append(("K", penalty, [turns[position]]))
                options += [
                    ("R", penalty, [(role, turns[position][1])]) for role in ROLES
                ]
        for edit, penalty, added in options:
            next_state = (
                cost + costs[edit] + penalty,
                edits + edit,
                position + (edit != "I"),
                (*result, *added),
            )
            heapq.heappush(heap, next_state)


def reference_repair(rows):
    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    sorted_rows = sorted(
        filled_rows,
        key=lambda row: (str(row[0]), row[1] is not None, row[1] or 0, row[2:]),
    )
    for conv_id, group in groupby(sorted_rows, key=lambda row: row[0]):
        conv_rows = list(group)
        turns, turn_numbers = [row[2:] for row in conv_rows], {
            row[1] for row in conv_rows
        } - {None}
        faults = "".join(find_faults(turns))
        cost, edits, repaired = find_min_cost_repair(turns, faults)
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        illegal_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        yield (
            conv_id,
            gaps,
            *map(faults.count, "bdt"),
            illegal_transitions,
            cost,
            edits,
            digest,
        ), repaired


def make_malformed_rows():
    rng, rows = random.Random(5), []
    for conv_id, length in [
        *((n, n % 9 + 1) for n in range(150)),
        (None, 12),
        (1000, 40),
        (1001, 60),
    ]:
        for turn in range(length):
            role = rng.choice(
                [ROLES[turn % 2]] * 5
                + [*ROLES, "system", "tool", "admin", "User", None]
            )
            valid_texts = [f"Line {turn}.", f"Line {turn}? \n"]
            faulty_texts = ["Again!", "cut", "é.\xa0", " \t", None]
            text = rng.choice(valid_texts * 3 + faulty_texts)
            rows.append(
                (conv_id, rng.choice([turn] * 8 + [turn + 1, None]), role, text)
            )
    return rows + rows[::17]


def test_short_conversations_get_min_cost_repair_with_lexicographic_tie_break():
    turn_types = list(product(("system", "user", "assistant", "?"), ".bt"))
    rng = random.Random(1)
    cases = [case for length in range(4) for case in product(turn_types, repeat=length)]
    for case in cases + [
        rng.choices(turn_types, k=rng.randrange(4, 14)) for _ in range(400)
    ]:
        turns, faults = [(role, "") for role, _ in case], "".join(
            fault for _, fault in case
        )
        steps = turn_edits.build_steps(
            "".join(role[0] for role, _ in turns), faults, closes=True
        )
        assert (
            turn_edits.find_optimal_edits(steps)[:2]
            == find_min_cost_repair(turns, faults)[:2]
        )


def test_repair_matches_reference_for_random_costs():
    rng = random.Random(2)
    for _ in range(500):
        rerole, delete, insert, truncated = (
            rng.randrange(min_cost, 5) for min_cost in (0, 0, 1, 0)
        )
        roles = rng.choices(("system", *ROLES, "?"), k=rng.randrange(8))
        faults = "".join(rng.choices("...bt", k=len(roles)))
        costs = turn_edits.EditCosts(rerole, delete, insert, truncated)
        steps = turn_edits.build_steps(
            "".join(role[0] for role in roles), faults, True, costs
        )
        costs_by_edit = {"K": 0, "R": rerole, "D": delete, "I": insert}
        expected = find_min_cost_repair(
            [(role, "") for role in roles], faults, costs_by_edit, truncated
        )
        assert turn_edits.find_optimal_edits(steps)[:2] == expected[:2]
    with pytest.raises(ValueError, match="insert from 1"):
        turn_edits.EditCosts(insert=0)


def test_high_rerole_cost_preserves_original_roles(spark):
    roles_by_conv = {1: ["user"] * 2, 2: ["user"] * 3 + ["assistant"] * 3}
    rows = [
        (conv_id, n, role, f"Line {n}.")
        for conv_id, roles in roles_by_conv.items()
        for n, role in enumerate(roles)
    ]
    audits_df = audit_repairs(
        make_conversations_df(spark, rows), 2, turn_edits.EditCosts(rerole=100)
    )
    assert sorted(audits_df.select("conv_id", "cost", "audit").collect()) == [
        (1, 4, "DD"),
        (2, 8, "DDKDDK"),
    ]


@pytest.mark.parametrize("segment_rows", [256, 5, 1])
def test_audits_match_reference_for_any_segment_size(spark, segment_rows):
    rows = make_malformed_rows()
    audits_df = audit_repairs(make_conversations_df(spark, rows), segment_rows)
    assert_same_rows(
        audits_df.collect(), [audit for audit, _ in reference_repair(rows)]
    )


def test_repaired_turns_match_reference_in_order(spark):
    rows = make_malformed_rows()
    result = (
        repair_conversations(make_conversations_df(spark, rows), 7)
        .orderBy("conv_id", "turn")
        .collect()
    )
    actual = {
        key: [row[2:4] for row in group]
        for key, group in groupby(result, lambda row: row.conv_id)
    }
    assert actual == {
        audit[0]: repaired for audit, repaired in reference_repair(rows) if repaired
    }


def test_repair_matches_worked_example(spark):
    long_text = "word " * 400_000 + "end."
    turns = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("user", long_text),
        ("assistant", "cut"),
    ]
    turns_df = make_conversations_df(
        spark,
        [(1, 2 * n, *turn, "x") for n, turn in enumerate(turns)],
        ", segment string",
    )
    assert sorted(repair_conversations(turns_df).collect()) == [
        (1, 0, "system", "Be brief.", 0, "K"),
        (1, 1, "user", "Hi?", 2, "K"),
        (1, 2, "assistant", long_text, 6, "R"),
    ]
    assert audit_repairs(turns_df).first()[:8] == (1, 4, 0, 1, 1, 2, 5, "KKDRD")
    assert audit_repairs(turns_df.limit(0)).collect() == []


def test_repairs_long_conversation_split_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    role_expr = "if(id % 2 = 0 OR id = 40001, 'user', 'assistant') AS role"
    turns_df = spark.range(60_000).selectExpr(
        "1L AS conv_id", "id AS turn", role_expr, "id || '.' AS text"
    )
    result = audit_repairs(turns_df, segment_rows=64).first()
    assert (result.cost, result.illegal, result.audit) == (
        1,
        2,
        "K" * 40_001 + "R" + "K" * 19_998,
    )
