"""Row checks for record completeness, as column expressions."""
from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlab.schema import FeatureSpec, DEFAULT_SPEC


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def value_missing(name: str, spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """Null, NaN (numbers) or empty (text); infinities count as values."""
    c = F.col(name)
    if name in spec.categorical or name == spec.label:
        return c.isNull() | (c == F.lit(""))
    return c.isNull() | F.isnan(c)


def features_complete(spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """True when no feature is null, NaN or empty.

    The planner rewrites each condition for every renamed column in it, so one
    condition over all features would grow without bound; one each does not.
    """
    return _all([~value_missing(c, spec) for c in spec.features])


def record_complete(spec: FeatureSpec = DEFAULT_SPEC, require_label: bool = True) -> Column:
    """The cleaning rule: every feature, and the label when required, is present."""
    cond = features_complete(spec)
    if require_label:
        cond = cond & ~value_missing(spec.label, spec)
    return cond


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def first_true(cases: list[tuple[str, Column]], default: str) -> Column:
    """Name of the first case whose condition holds, else ``default``."""
    expr = None
    for name, cond in cases:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def any_of(conds: list[Column]) -> Column:
    return _any(conds)


def all_of(conds: list[Column]) -> Column:
    return _all(conds)
