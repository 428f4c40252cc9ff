"""Reference conversation repair by uniform-cost search over role sequences, used to verify the block tables."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

from halfstar.llm.edit_tables import EditCosts

LEGAL = re.compile("(s?(ua)+)?")
LEGAL_START = re.compile("s?(ua)*u?")


def find_turn_violations(rows):
    """Yield the first violation for each ``(turn, role, text)`` row, or None if it has none."""
    for i, (_, role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        checks = (
            not non_whitespace,
            (role, text) in [row[1:] for row in rows[:i]],
            non_whitespace and non_whitespace[-1] not in ".!?",
        )
        yield next(
            (
                name
                for name, applies in zip(("blank", "duplicate", "truncated"), checks)
                if applies
            ),
            None,
        )


def find_min_cost_repair(rows, costs=EditCosts()):
    """Return the cost, edit script and turns of the minimum-cost repair, breaking ties alphabetically by script."""
    violations = list(find_turn_violations(rows))
    heap = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, script, pos, role_initials, turns = heapq.heappop(heap)
        if not LEGAL_START.fullmatch(role_initials) or (pos, role_initials) in visited:
            continue
        if pos == len(rows) and LEGAL.fullmatch(role_initials):
            return cost, script, turns
        visited.add((pos, role_initials))
        edits = [(costs.insert, "I", 0, role, "") for role in ("user", "assistant")]
        if pos < len(rows):
            heapq.heappush(
                heap, (cost + costs.delete, f"{script}D", pos + 1, role_initials, turns)
            )
            (_, original_role, text), truncation_cost = rows[pos], costs.truncated * (
                violations[pos] == "truncated"
            )
            if violations[pos] in (None, "truncated"):
                edits += [
                    (truncation_cost + costs.rerole, "R", 1, role, text)
                    for role in ("user", "assistant")
                ]
                edits.append((truncation_cost, "K", 1, original_role, text))
        for edit_cost, op, rows_consumed, role, text in edits:
            next_output = role_initials + (role[:1] or "?"), (*turns, (role, text))
            heapq.heappush(
                heap, (cost + edit_cost, script + op, pos + rows_consumed, *next_output)
            )


def group_by_conversation(rows):
    """Group ``(conv_id, turn, role, text)`` rows by conversation and sort each group by turn, nulls first."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(conv_rows, key=lambda row: (row[0] is not None, *row))
        for key, conv_rows in grouped.items()
    }


def build_report_row(conv_id, rows, costs=EditCosts()):
    """Return the expected report row for one conversation."""
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    violations = list(find_turn_violations(rows))
    cost, script, turns = find_min_cost_repair(rows, costs)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(rows)
        ),
        cost,
        script,
        hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )
