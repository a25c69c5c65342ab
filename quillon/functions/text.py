"""Text labelling rules and cleaning.

An ordered rule list maps free text to a small set of labels: the first rule that matches wins,
and text that matches none gets the default. Each rule matches when the text equals one of its
exact values or contains a match of one of its regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    label: str
    equals: Sequence[str] = field(default_factory=tuple)
    contains: Sequence[str] = field(default_factory=tuple)  # regular expressions, searched anywhere


# Survey gender answers. Matching is on the lower-cased, untrimmed answer. "f.m" and "w.m" catch
# female / woman / femme, "ma" and "m.l" catch male / man / msle; the order matters because
# "female" and "woman" also contain "ma".
GENDER_RULES: tuple[Rule, ...] = (
    Rule("Female", equals=("f",), contains=("f.m", "w.m")),
    Rule("Male", equals=("m",), contains=("ma", "m.l")),
)
GENDER_DEFAULT = "Unknown"


def _pattern(rule: Rule) -> str | None:
    if not rule.contains:
        return None
    # (?s) lets "." stand for any one character, line breaks included.
    return "(?s)" + "|".join(f"(?:{p})" for p in rule.contains)


def label_by_rules(text: Column, rules: Sequence[Rule], default: str, lower: bool = True) -> Column:
    """First matching rule's label, else ``default`` (also for null text)."""
    subject = F.lower(text) if lower else text
    expr = None
    for rule in rules:
        conds = []
        if rule.equals:
            conds.append(subject.isin(*rule.equals))
        pat = _pattern(rule)
        if pat is not None:
            conds.append(subject.rlike(pat))
        cond = conds[0]
        for c in conds[1:]:
            cond = cond | c
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def gender_label(text: Column) -> Column:
    """Standard gender label (Female, Male or Unknown) of a free-text answer."""
    return label_by_rules(text, GENDER_RULES, GENDER_DEFAULT)


def python_labeller(rules: Sequence[Rule], default: str, lower: bool = True):
    """The same ordered rules as a plain Python function of one string, for use as a UDF."""
    compiled = [
        (r.label, frozenset(r.equals), re.compile(_pattern(r)) if r.contains else None) for r in rules
    ]

    def label(text: str | None) -> str:
        if text is None:
            return default
        subject = text.lower() if lower else text
        for name, exact, pat in compiled:
            if subject in exact or (pat is not None and pat.search(subject)):
                return name
        return default

    return label


python_gender_label = python_labeller(GENDER_RULES, GENDER_DEFAULT)


def strip_space(text: Column) -> Column:
    """Text with white space (spaces, tabs, line breaks) removed from both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
