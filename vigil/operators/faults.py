"""Coverage of the detector: would it notice a typical fault, had it struck a given reading?

Every reading is tried with each fault of its metric.  In a trial that one row takes the faulty
value and is judged against its series, the faulty value included, while all other rows stay.  The
series' mean and deviation follow from those of the untouched series by the change of one
value, so a trial costs a few operations and moves no row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.catalog import DEFAULT_STD_FLOOR
from vigil.operators.baseline import SERIES_KEYS, compute_baselines, guard_std
from vigil.operators.ingest import clamp_value
from vigil.operators.rules import DEFAULT_RULES, Rule, fire_rules
from vigil.operators.score import zscore_columns
from vigil.operators.sizing import sized_join

#: The mildest typical faults: per metric, the factor and the offset that turn a reading into a faulty one.
FAULTS = {
    "spike": {
        "if_octets_in": (3.0, 0.0),
        "if_octets_out": (3.0, 0.0),
        "connections_active": (3.0, 0.0),
        "latency_ms": (2.0, 0.0),
        "cpu_utilization": (1.0, 30.0),
        "packet_loss": (0.0, 5.0),
    },
    "drop": {
        "if_octets_in": (0.2, 0.0),
        "if_octets_out": (0.2, 0.0),
        "connections_active": (0.2, 0.0),
        "latency_ms": (0.7, 0.0),
        "cpu_utilization": (0.5, 0.0),
    },
}

#: Squared deviations left after a change count as none below this share of those before it.
_NOISE = 1e-12


def _faulty_value(by_metric: Mapping[str, tuple[float, float]]) -> Column:
    """The reading as the fault would show it, within the metric's valid range; null without such a fault."""
    value = F.lit(None).cast("double")
    for metric, (factor, offset) in by_metric.items():
        value = F.when(F.col("metric") == F.lit(metric), F.col("value") * F.lit(factor) + F.lit(offset)).otherwise(value)
    return clamp_value(F.col("metric"), value)


def _changed_baseline(trials: DataFrame, floor: float) -> DataFrame:
    """Replace ``mean`` and ``std`` by those of the series in which ``value`` has become ``faulty``.

    If all other rows equal the faulty value, the changed series is constant.  Rounding
    would leave it a tiny deviation, so it is told by its extremes: the change then leads from one to the other.
    """
    value, faulty, mean, n = (F.col(c) for c in ("value", "faulty", "mean", "n"))
    shift = (faulty - value) / n
    before = F.col("std") * F.col("std") * (n - 1)
    after = before - (value - mean) * (value - mean) + (faulty - mean) * (faulty - mean) - n * shift * shift
    swapped = (F.least(value, faulty) == F.col("low")) & (F.greatest(value, faulty) == F.col("high"))
    constant = swapped & (after <= before * F.lit(_NOISE))
    std = F.when(n > 1, F.when(constant, F.lit(0.0)).otherwise(F.sqrt(F.greatest(after, F.lit(0.0)) / (n - 1))))
    return trials.select("metric", "time", "fault", faulty.alias("value"), (mean + shift).alias("mean"), guard_std(std, floor).alias("s"))


def fault_coverage(points: DataFrame, faults: Mapping[str, Mapping[str, tuple[float, float]]] = FAULTS,
                   floor: float = DEFAULT_STD_FLOOR, rules: Sequence[Rule] = DEFAULT_RULES, broadcast="auto") -> DataFrame:
    """(metric, fault, trials, found): how many trials there were, and in how many a rule fired.

    ``points`` has (time, metric, device, value) with finite values.  Repeated rows are tried one
    by one.  Rows without a device have no baseline and meet the fixed limits only.
    """
    extremes = points.where("device IS NOT NULL").groupBy(*SERIES_KEYS).agg(F.min("value").alias("low"), F.max("value").alias("high"))
    series = compute_baselines(points).join(extremes, list(SERIES_KEYS))
    tried = F.array(*(F.struct(F.lit(name).alias("fault"), _faulty_value(by_metric).alias("faulty")) for name, by_metric in faults.items()))
    trials = sized_join(points, series, list(SERIES_KEYS), "left", broadcast=broadcast).select(
        "*", F.inline(tried)).where("faulty IS NOT NULL")
    judged = fire_rules(zscore_columns(_changed_baseline(trials, floor)), rules)
    return judged.groupBy("metric", "fault").agg(
        F.count("*").alias("trials"), F.count_if(F.col("severity_rank").isNotNull()).alias("found"))
