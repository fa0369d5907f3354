"""Conditions written as text, such as ``motor_temperature > 150 and speed < 5``."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARTS = re.compile(
    r"\s*(?:(?P<column>[a-z_]\w*)\s*(?P<sign>>=|<=|>|<)\s*(?P<number>[+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?)(?![\w.])"
    r"|(?P<link>and|or)\b|(?P<open>\()|(?P<close>\)))", re.IGNORECASE)


class ConditionError(ValueError):
    """Text that isn't a condition; ``position`` counts its characters from 0."""

    def __init__(self, rule: str, position: int, reason: str):
        super().__init__(f"rule {rule!r}, position {position}: {reason}")
        self.rule, self.position = rule, position


def condition(rule: str, text: str, columns: Iterable[str]) -> Column:
    """The condition in ``text`` as a column; comparisons with null are false.

    Comparisons of a column in ``columns`` with a number are joined by ``and``, ``or`` and parentheses; ``and`` binds tighter.
    Case and white space don't matter. Other text raises a ``ConditionError``.
    """
    known, at, depth, complete, checked = {c.lower() for c in columns}, 0, 0, False, []
    end = len(text.rstrip())
    while at < end:
        here = at + len(text[at:]) - len(text[at:].lstrip())
        part = _PARTS.match(text, at)
        if not part:
            raise ConditionError(rule, here, "expected 'and', 'or' or ')'" if complete else "expected a comparison of a column with a number")
        if complete != bool(part["link"] or part["close"]) or part["close"] and not depth:
            raise ConditionError(rule, here, f"unexpected {part[0].strip()!r}")
        if part["column"]:
            if part["column"].lower() not in known:
                raise ConditionError(rule, here, f"unknown column {part['column']!r}")
            checked.append(f"coalesce({part['column']} {part['sign']} double('{part['number']}'), false)")
        else:
            checked.append(part[0].strip())
        depth += bool(part["open"]) - bool(part["close"])
        complete, at = bool(part["column"] or part["close"]), part.end()
    if not complete or depth:
        raise ConditionError(rule, end, "')' is missing" if complete else "the text ends too early")
    return F.expr(" ".join(checked))
