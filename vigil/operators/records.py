"""Shape judged points into anomaly records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.numeric import round2
from vigil.functions.timefmt import utc_hour
from vigil.functions.units import metric_unit
from vigil.schema import ANOMALY_COLUMNS


def _stat(name: str) -> Column:
    return F.coalesce(round2(F.col(name)), F.lit(0.0))


def anomaly_columns(judged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flat anomaly columns (plus ``keep``): two-decimal numbers, missing statistics as 0.0."""
    return judged.select(
        *keep,
        "metric", "device", "time",
        metric_unit(F.col("metric")).alias("unit"),
        "severity", "reason",
        round2(F.col("value")).alias("value"),
        _stat("mean").alias("baseline_mean"),
        _stat("s").alias("baseline_std"),
        _stat("z").alias("zscore"),
        utc_hour(F.col("time")).alias("hour"),
    )


def anomaly_struct() -> Column:
    """The eleven-field anomaly record of a flat anomaly row, context holding the hour."""
    fields = [F.col(c) for c in ANOMALY_COLUMNS if c != "hour"]
    return F.struct(*fields, F.struct(F.col("hour").cast("int").alias("hour")).alias("context"))


def flatten_records(records: DataFrame, column: str = "anomaly", keep: Sequence[str] = ()) -> DataFrame:
    """Flat anomaly columns from a struct column of anomaly records."""
    cols = [F.col(f"{column}.{c}").alias(c) for c in ANOMALY_COLUMNS if c != "hour"]
    return records.select(*keep, *cols, F.col(f"{column}.context.hour").alias("hour"))
