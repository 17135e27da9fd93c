"""DataFrame operators: standardize, rules, summaries, checks and comparisons."""

from terrace.operators.compare import bag_fingerprint, keyed_mismatches
from terrace.operators.merge import replace_keys
from terrace.operators.quality import (
    ChecksFailed,
    CheckSuite,
    not_null_report,
    raise_on_failures,
    run_checks,
)
from terrace.operators.rules import Rule, apply_rules, first_failed_rule, require_non_negative, require_not_null
from terrace.operators.standardize import (
    DayOf,
    Field,
    MissingColumnsError,
    resolve_column,
    standardize,
)
from terrace.operators.summarize import Measure, order_report, summarize

__all__ = [
    "CheckSuite",
    "ChecksFailed",
    "DayOf",
    "Field",
    "Measure",
    "MissingColumnsError",
    "Rule",
    "apply_rules",
    "bag_fingerprint",
    "first_failed_rule",
    "keyed_mismatches",
    "not_null_report",
    "order_report",
    "raise_on_failures",
    "replace_keys",
    "require_non_negative",
    "require_not_null",
    "resolve_column",
    "run_checks",
    "standardize",
    "summarize",
]
