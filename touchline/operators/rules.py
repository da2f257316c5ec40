"""Ordered validation rules. The first rule that a row fails determines its rejection reason."""

from collections.abc import Sequence
from typing import NamedTuple

from touchline.functions import array_of


class Rule(NamedTuple):
    """A validation rule. A row fails when the SQL condition ``broken_when`` is true; null counts as passing."""

    rule_id: str
    failed_column: str
    reason: str
    broken_when: str


def first_failed_rule(rules: Sequence[Rule]) -> str:
    """Build SQL for the index of the first failed rule, or null. Rows store this index instead of three strings."""
    branches = " ".join(
        f"WHEN {rule.broken_when} THEN {index}" for index, rule in enumerate(rules)
    )
    return f"CASE {branches} END"


def describe_failed_rule(rules: Sequence[Rule], index: str) -> list[str]:
    """Build SQL that maps a :func:`first_failed_rule` index to ``rule_id``, ``failed_column`` and ``reason``."""
    return [
        f"get({array_of(getattr(rule, name) for rule in rules)}, {index}) AS {name}"
        for name in ("rule_id", "failed_column", "reason")
    ]
