"""Field-record layout: one row per point field, as the point store returns them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.numeric import is_finite

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(text: Column) -> Column:
    """Finite double of a decimal number text (spaces trimmed), else null.

    Accepts an optional sign, digits with an optional point and an optional
    exponent; 'n/a', 'NaN', 'inf' and empty texts give null.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    number = F.when(trimmed.rlike(_NUMBER), trimmed.try_cast("double"))
    return F.when(is_finite(number), number)


def to_tall(records: DataFrame, keep_ip: bool = False) -> DataFrame:
    """(time, metric, device, value) from the ``value`` records with a usable number."""
    value = parse_number(F.col("_value"))
    cols = [F.col("_time").alias("time"), F.col("_measurement").alias("metric"), F.col("device")]
    if keep_ip:
        cols.append(F.col("ip"))
    return (records.where((F.col("_field") == F.lit("value")))
            .select(*cols, value.alias("value"))
            .where(F.col("value").isNotNull()))
