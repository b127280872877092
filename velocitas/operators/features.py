"""The 39-column feature table and the model's input vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocitas.columns import COMPONENTS, FEATURE_TABLE_COLUMNS, FIRST_GAP, GAP_CAP, MODEL_FEATURES
from velocitas.operators.velocity import velocity_features
from velocitas.sources.tables import nan_to_null


def clean_label(col: str | Column = "label", fill: int = 0) -> Column:
    """Label as an int with unknown (null) labels counted as ``fill``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("int"), F.lit(fill))


def build_features(
    tx: DataFrame,
    *,
    first_gap: float = FIRST_GAP,
    gap_cap: float | None = GAP_CAP,
    bucket_seconds: int = 3600,
    keep_raw_label: bool = False,
) -> DataFrame:
    """One feature row per transaction: keys, label, amount, v1..v28 and velocity.

    NaN amounts and components become null, an unknown label becomes 0, and
    the velocity features follow :func:`velocity_features`.  Training uses the
    defaults; the drift report passes ``first_gap=0.0, gap_cap=None``.  With
    ``keep_raw_label`` the stored label (null when unknown) rides along as
    ``raw_label``, for jobs that must leave unknown labels out.
    """
    extra = ["raw_label"] if keep_raw_label else []
    tx = nan_to_null(tx.select("id", "ts", "card_id", "amount", *COMPONENTS, "label"))
    tx = tx.withColumns({"raw_label": F.col("label").cast("int"), "label": clean_label()})
    feats = velocity_features(tx, first_gap=first_gap, gap_cap=gap_cap, bucket_seconds=bucket_seconds)
    return feats.select(*FEATURE_TABLE_COLUMNS, *extra)


def feature_array(df: DataFrame, features: list[str] = MODEL_FEATURES) -> Column:
    """The model inputs as an array of doubles in saved order; null and NaN become 0.0."""
    return F.array(
        *[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(0.0)) for c in features]
    )


def fill_model_inputs(df: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Replace null and NaN in the model inputs by 0.0, as training and scoring expect."""
    return df.withColumns(
        {c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(0.0)) for c in features}
    )
