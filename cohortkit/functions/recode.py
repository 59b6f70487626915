"""Rule-based recoding of free text into a small set of classes."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.text import standardize_missing


@dataclass(frozen=True)
class Rule:
    """One recode rule, tested on lower-cased text.

    The rule fires when the text equals one of ``equals``, or contains one of
    ``contains_any`` (when given) and none of ``contains_none``.
    """

    label: str
    equals: tuple[str, ...] = ()
    contains_any: tuple[str, ...] = ()
    contains_none: tuple[str, ...] = field(default=())

    def condition(self, x: Column) -> Column:
        cond = F.lit(False)
        if self.equals:
            cond = cond | x.isin(list(self.equals))
        if self.contains_any:
            hit = F.lit(False)
            for word in self.contains_any:
                hit = hit | x.contains(word)
            for word in self.contains_none:
                hit = hit & ~x.contains(word)
            cond = cond | hit
        return cond


def recode(x: Column, rules: tuple[Rule, ...], default: str) -> Column:
    """First matching rule wins; ``default`` when none matches."""
    out = None
    for rule in rules:
        out = (F.when if out is None else out.when)(rule.condition(x), F.lit(rule.label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


SMOKING_DEFAULT = "Passive / Not Assessed"

# Smoking-history rules, in order. "never" and "former" must match the whole
# answer, so "Never Smoker" and "Former Smoker" fall through to the default.
SMOKING_RULES = (
    Rule("Never", equals=("never",)),
    Rule("Former", equals=("former",)),
    Rule("Current", contains_any=("every day", "some days", "heavy smoker", "light smoker")),
    Rule("Current", contains_any=("smoker",), contains_none=("never smoker", "former", "passive")),
)


def recode_smoking(c: Column | str, rules: tuple[Rule, ...] = SMOKING_RULES) -> Column:
    """Smoking group of a raw answer: Never, Former, Current or the default.

    The answer is cleaned like other categories first (so a missing answer
    becomes 'missing', which no rule matches), then lower-cased.
    """
    x = F.lower(standardize_missing(c))
    return recode(x, rules, SMOKING_DEFAULT)
