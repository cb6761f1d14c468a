"""The ordered feature vector and label that the learners take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfolio import config as C
from panelfolio.functions.columns import nan_to_null


class LabelLeakError(ValueError):
    """Raised when the label is asked for among the features without consent."""


def check_features(features, label: str = C.LABEL, allow_label_feature: bool = False) -> list[str]:
    features = list(features)
    if label in features and not allow_label_feature:
        raise LabelLeakError(
            f"the label {label!r} is among the features; pass allow_label_feature=True "
            "only to reproduce a hindsight result"
        )
    if len(set(features)) != len(features):
        raise ValueError("a feature is listed twice")
    return features


def feature_columns(allow_label_feature: bool = False) -> list[str]:
    return list(C.FEATURES_WITH_LABEL if allow_label_feature else C.FEATURES)


def assemble_features(
    df: DataFrame,
    features=None,
    label: str = C.LABEL,
    allow_label_feature: bool = False,
    keep=("gvkey", "datadate", "yr", "mo", "sample"),
) -> DataFrame:
    """Add ``features`` (array<double>, NaN as null), ``label`` and ``complete``.

    ``complete`` is true when the label and every feature are present.
    """
    features = check_features(features or feature_columns(allow_label_feature), label, allow_label_feature)
    values = [nan_to_null(F.col(c).cast("double")) for c in features]
    out = df.select(
        *[F.col(c) for c in keep if c in df.columns],
        F.array(*values).alias("features"),
        nan_to_null(F.col(label).cast("double")).alias("label"),
    )
    return out.withColumn(
        "complete",
        F.col("label").isNotNull() & F.forall("features", lambda x: x.isNotNull()),
    )


def all_features_present() -> F.Column:
    return F.forall("features", lambda x: x.isNotNull())
