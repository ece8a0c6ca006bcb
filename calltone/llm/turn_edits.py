"""Minimum-cost edits that make roles alternate, using Hirschberg's divide-and-conquer algorithm (1975).

A four-state automaton accepts an optional system turn followed by user/assistant pairs, as well as
an empty conversation. A *step* is a weighted transition table for one row, the end of the
conversation, or a sequence of rows. For each state, it lists the best ``Transition`` to every
reachable state.

The audit string of a repair lists its edits, and cost ties go to the lexicographically smallest
one. A row's transition is zero or more inserts followed by the row's own edit, so no transition is
a prefix of another, and audit strings can be compared by their first differing transition.
"""

import math
from collections.abc import Sequence
from itertools import product

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
DELETE, INSERT, KEEP, REROLE = "DIKR"

# A row is encoded as its role initial and a one-character fault code.
INITIALS = "sua"
OTHER_INITIAL = "?"
SOUND, BLANK, DUPLICATE, TRUNCATED = ".bdt"

# (target state, cost, sort key). The key orders the transitions from one state by audit string.
Transition = tuple[int, int, str | int]
Step = Sequence[Sequence[Transition]]

# The next state when a row has the expected role, indexed by the current state.
_EXPECTED_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_ROLES = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}


class EditCosts:
    """The cost of each edit, plus the penalty for retaining a ``truncated`` row. ``KEEP`` costs 0.

    Costs are integers so that ties are exact. Inserts must have a positive cost, because otherwise
    there would be no lexicographically smallest audit string.
    """

    def __init__(
        self, rerole: int = 1, delete: int = 2, insert: int = 5, truncated: int = 5
    ):
        if not all(
            isinstance(cost, int) and cost >= 0
            for cost in (rerole, delete, insert - 1, truncated)
        ):
            raise ValueError(
                "Costs must be whole numbers from 0, and that of an insert from 1"
            )
        self._of_edit = {KEEP: 0, REROLE: rerole, DELETE: delete, INSERT: insert}
        self._truncated = truncated
        self.row_steps = {
            row: [self._row_moves(state, *row) for state in STATES]
            for row in product(
                INITIALS + OTHER_INITIAL, SOUND + BLANK + DUPLICATE + TRUNCATED
            )
        }
        self.closing_step = [
            [(START, num_missing * insert, INSERT * num_missing)]
            for num_missing in (0, 2, 1, 0)
        ]

    def _row_moves(
        self, state: int, role_initial: str, fault_code: str
    ) -> list[Transition]:
        best: dict[int, tuple[int, str]] = {}
        # A third insert would lead to the same state as the first.
        for inserts in ("", INSERT, INSERT * 2):
            targets = {DELETE: state}
            if fault_code not in (BLANK, DUPLICATE):
                targets[REROLE] = _EXPECTED_NEXT_STATE[state]
                if role_initial == _ROLES[_EXPECTED_NEXT_STATE[state]][0]:
                    targets[KEEP] = _EXPECTED_NEXT_STATE[state]
                elif (state, role_initial) == (START, "s"):
                    targets[KEEP] = AFTER_SYSTEM
            for edit, target in targets.items():
                penalty = self._truncated * (fault_code == TRUNCATED and edit != DELETE)
                candidate = (
                    sum(map(self._of_edit.get, inserts + edit)) + penalty,
                    inserts + edit,
                )
                best[target] = min(candidate, best.get(target, candidate))
            state = _EXPECTED_NEXT_STATE[state]
        return [(target, *candidate) for target, candidate in best.items()]


COSTS = EditCosts()


def build_steps(
    role_initials: str, fault_codes: str, closes: bool, costs: EditCosts = COSTS
) -> list[Step]:
    """Build one step per row, plus a final step back to ``START`` if the rows end their conversation."""
    return [costs.row_steps[row] for row in zip(role_initials, fault_codes)] + [
        costs.closing_step
    ] * closes


def as_one_step(steps: Sequence[Step]) -> Step:
    """Compose a sequence of steps into one equivalent step for use in a larger search."""
    return [
        [
            (*path, rank)
            for rank, path in enumerate(_compute_forward_costs(steps, state))
        ]
        for state in STATES
    ]


def find_optimal_states(
    steps: Sequence[Step], start_state: int = START, end_state: int = START
) -> list[int]:
    """Return the state after each step on the minimum-cost path from ``start_state`` to ``end_state``.

    Ties go to the smallest audit string. Forward and backward costs determine the midpoint state,
    and each half is then solved recursively. Apart from the steps themselves, this only needs memory
    for a few vectors of four costs.
    """
    if len(steps) <= 1:
        return [end_state] * len(steps)
    left = steps[: len(steps) // 2]
    right = steps[len(steps) // 2 :]
    backward_costs = _compute_backward_costs(right, end_state)
    # On a tie, ``min`` returns the first path, which has the smallest audit string so far.
    mid_state, _ = min(
        _compute_forward_costs(left, start_state),
        key=lambda path: path[1] + backward_costs[path[0]],
    )
    return find_optimal_states(left, start_state, mid_state) + find_optimal_states(
        right, mid_state, end_state
    )


def find_optimal_edits(
    steps: Sequence[Step], start_state: int = START, end_state: int = START
) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Return the cost, audit string and resulting turns of the optimal repair.

    Each turn is a pair of its row index (None if inserted) and its new role (None if unchanged).
    """
    total_cost, audit, turns, state = 0, [], [], start_state
    for row_index, target in enumerate(
        find_optimal_states(steps, start_state, end_state)
    ):
        _, cost, edits = next(
            transition
            for transition in steps[row_index][state]
            if transition[0] == target
        )
        total_cost += cost
        audit.append(edits)
        for edit in edits:
            if edit in (INSERT, REROLE):
                state = _EXPECTED_NEXT_STATE[state]
                turns.append((None if edit == INSERT else row_index, _ROLES[state]))
            elif edit == KEEP:
                turns.append((row_index, None))
        state = target
    return total_cost, "".join(audit), turns


def _compute_forward_costs(
    steps: Sequence[Step], start_state: int
) -> list[tuple[int, int]]:
    """Return each reachable end state with its minimum cost, ordered by audit string."""
    paths = [(start_state, 0)]
    for step in steps:
        best = {}
        for rank, (state, path_cost) in enumerate(paths):
            for target, cost, sort_key in step[state]:
                candidate = (path_cost + cost, rank, sort_key)
                if target not in best or candidate < best[target]:
                    best[target] = candidate
        paths = [
            (target, best[target][0])
            for target in sorted(best, key=lambda target: best[target][1:])
        ]
    return paths


def _compute_backward_costs(steps: Sequence[Step], end_state: int) -> list[float]:
    """Return the minimum cost of reaching ``end_state`` from each state through the given steps."""
    costs = [0 if state == end_state else math.inf for state in STATES]
    for step in reversed(steps):
        costs = [
            min(cost + costs[target] for target, cost, _ in transitions)
            for transitions in step
        ]
    return costs
