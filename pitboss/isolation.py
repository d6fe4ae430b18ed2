"""Fault isolation: a failed rule or deferrable maintenance task does not stop the other rules."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame

from pitboss.rulebook import AlertRule
from pitboss.session import materialize

_log = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    """The materialized output of a group of rules, or the error message if evaluation failed."""

    rules: Sequence[AlertRule]
    rows: DataFrame | None
    error: str | None


def evaluate_with_isolation(
    rules: Sequence[AlertRule], evaluate: Callable[[Sequence[AlertRule]], DataFrame]
) -> list[EvaluationResult]:
    """Evaluate rules together to share a scan. On failure, retry each rule individually to isolate the error."""
    try:
        return [EvaluationResult(rules, materialize(evaluate(rules)), None)]
    except Exception as exc:
        if len(rules) > 1:
            return [
                result
                for rule in rules
                for result in evaluate_with_isolation([rule], evaluate)
            ]
        _log.exception("%s failed", rules[0].log_name)
        return [EvaluationResult(rules, None, f"{type(exc).__name__}: {exc}")]


@contextmanager
def postponable(work: str) -> Iterator[None]:
    """Log and suppress exceptions raised in the block. Use for tasks that are retried on every run."""
    try:
        yield
    except Exception:
        _log.exception("%s failed and is left to the next run", work)
