"""Cleaning: which records a detector may learn from or score, and why others are dropped."""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlab.functions.quality import first_true, record_complete, value_missing, any_of
from flowlab.schema import DEFAULT_SPEC, FeatureSpec, RECORD_FIELDS


def drop_score(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Remove the difficulty score (it is not a feature) before completeness checks."""
    return df.drop(*[c for c in spec.extra if c in df.columns])


def drop_incomplete(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                    require_label: bool = True) -> DataFrame:
    """Keep rows whose features (and label, when required) are all present."""
    return df.filter(record_complete(spec, require_label))


def clean_records(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                  require_label: bool = True) -> DataFrame:
    """Drop the score first, so a missing score never drops a row, then incomplete rows."""
    return drop_incomplete(drop_score(df, spec), spec, require_label)


def drop_reason(spec: FeatureSpec = DEFAULT_SPEC):
    """First reason a training record is dropped, or 'kept'."""
    return first_true([
        ("null_feature", any_of([F.col(c).isNull() | (F.col(c) == F.lit("")) if c in spec.categorical
                                 else F.col(c).isNull() for c in spec.features])),
        ("nan_feature", any_of([F.isnan(F.col(c)) for c in spec.numeric])),
        ("no_label", value_missing(spec.label, spec)),
    ], "kept")


def cleaning_report(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows kept and dropped by the cleaning rule, by first reason (counts sum to all rows)."""
    return (df.select(drop_reason(spec).alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))


def null_profile(df: DataFrame, columns: tuple[str, ...] = RECORD_FIELDS) -> DataFrame:
    """One row: per column, how many rows hold null (NaN and empty text are not null).

    A single aggregation pass over the table.
    """
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def message_status(spec: FeatureSpec = DEFAULT_SPEC, value_col: str = "__raw"):
    """Validation status of a parsed topic message, first match wins."""
    return first_true([
        ("null_value", F.col(value_col).isNull() | (F.length(F.col(value_col)) == 0)),
        ("bad_number", any_of([F.col(c).isNull() | F.isnan(F.col(c)) for c in spec.numeric])),
        ("bad_category", any_of([F.col(c).isNull() for c in spec.categorical])),
        ("no_label", F.col(spec.label).isNull()),
    ], "ok")


def with_share(counts: DataFrame, group_cols: list[str], count_col: str, share_col: str) -> DataFrame:
    """Add ``count / total of its group`` to an already aggregated (small) table."""
    total = F.sum(count_col).over(Window.partitionBy(*group_cols)) if group_cols \
        else F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(share_col, F.col(count_col) / total)
