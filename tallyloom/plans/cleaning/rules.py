"""Declarative cleaning rules, shared so quality reports and cleaning jobs apply the same logic."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CleaningRule:
    """A transformation from one raw column to one cleaned column."""

    source: str
    convert: Callable[[Column], Column]

    def value(self) -> Column:
        """Return the expression that cleans the source column."""
        return self.convert(F.col(self.source))


def apply_rules(rules: Mapping[str, CleaningRule]) -> dict[str, Column]:
    """Map each output column name to its cleaning expression."""
    return {name: rule.value() for name, rule in rules.items()}


def get_source_columns(rules: Mapping[str, CleaningRule]) -> list[str]:
    """Return the names of the raw columns that the rules read."""
    return [rule.source for rule in rules.values()]
