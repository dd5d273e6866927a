"""Detection jobs: the full batch detection and each of its stages on its own."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.catalog import DEFAULT_STD_FLOOR
from vigil.functions.numeric import fmt2, is_finite, round2
from vigil.functions.timefmt import is_night, utc_hour
from vigil.functions.units import metric_unit
from vigil.operators.baseline import compute_baselines, guarded_baselines
from vigil.operators.records import anomaly_struct
from vigil.operators.rules import RULES_BY_NAME, anomalous, fire_rules
from vigil.operators.score import score_points
from vigil.plans import detect as detect_plan
from vigil.sources import points as point_ops
from vigil.sources.field_records import to_tall
from vigil.session import job_dir
from vigil.sources.tables import read_field_records, read_points, table_path


def points_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_points(spark, table_path(tables_dir, "points"))


def day_span(df: DataFrame, column: str = "time"):
    """[first UTC midnight at or before the earliest time, first midnight after the latest)."""
    from datetime import datetime, timezone
    row = df.agg(F.min(F.unix_micros(F.col(column))).alias("lo"),
                 F.max(F.unix_micros(F.col(column))).alias("hi")).first()
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    if row is None or row["lo"] is None:
        return epoch, epoch
    day = 86_400_000_000
    lo = row["lo"] - row["lo"] % day
    hi = row["hi"] - row["hi"] % day + day
    return epoch + timedelta(microseconds=lo), epoch + timedelta(microseconds=hi)


def whole_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection input over the whole day span with the default metrics."""
    points = points_table(spark, tables_dir)
    start, end = day_span(points)
    return point_ops.detection_input(points, start, end)


def detect_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch detection over the whole point table with the default metrics and floor.

    As a job it also writes the report document, replacing the previous one, and logs the
    count and the earliest twenty anomalies.
    """
    points = points_table(spark, tables_dir)
    start, end = day_span(points)
    return detect_plan.run_detection(points, start, end, report_target=job_dir(spark, "report", tables_dir))


def range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored points of the whole day span, columns unchanged."""
    points = points_table(spark, tables_dir)
    start, end = day_span(points)
    return point_ops.range_scan(points, start, end)


def metric_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of the default metric set, exact names only."""
    points = points_table(spark, tables_dir)
    return point_ops.metric_filter(points, None).select("time", "metric", "device", "value")


def valid_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points with a present, finite value."""
    return point_ops.valid_values(points_table(spark, tables_dir))


def metric_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit of every distinct metric name in the point table."""
    names = points_table(spark, tables_dir).select("metric").where(F.col("metric").isNotNull()).distinct()
    return names.select("metric", metric_unit(F.col("metric")).alias("unit"))


def round_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-decimal value (and its text) of every finite point value."""
    points = points_table(spark, tables_dir).where(is_finite(F.col("value")))
    v = round2(F.col("value"))
    return points.select("time", "metric", "device", "value", v.alias("v"), fmt2(v).alias("text"))


def night_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC hour and night flag of every point."""
    hour = utc_hour(F.col("time"))
    return points_table(spark, tables_dir).select("time", "metric", "device", hour.alias("hour"),
                                                  is_night(hour).alias("night"))


def baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of every series over the whole span."""
    return compute_baselines(whole_input(spark, tables_dir))


def std_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guarded deviation of every series with the default floor."""
    stats = guarded_baselines(compute_baselines(whole_input(spark, tables_dir)), DEFAULT_STD_FLOOR)
    return stats.select("metric", "device", "std", "s")


def zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detection input point with its series mean, guarded deviation and z-score."""
    scored = score_points(whole_input(spark, tables_dir))
    return scored.select("time", "metric", "device", "value", "mean", "s", "z")


def _rule_job(name: str, with_value: bool, fixed: bool = False):
    """A job for one rule; ``fixed`` limits look at the value alone and need no baselines."""
    rule = RULES_BY_NAME[name]

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        points = whole_input(spark, tables_dir)
        scored = points if fixed else score_points(points)
        number = (round2(F.col("value")).alias("value") if with_value
                  else round2(F.col("z")).alias("zscore"))
        return scored.where(rule.condition()).select(
            "time", "metric", "device", number,
            F.lit(rule.severity).alias("severity"), rule.reason().alias("reason"))

    job.__name__ = name
    job.__doc__ = f"Points of the whole span that fire {name}."
    return job


rule_z_critical = _rule_job("rule_z_critical", with_value=False)
rule_z_major = _rule_job("rule_z_major", with_value=False)
rule_z_drop = _rule_job("rule_z_drop", with_value=False)
rule_cpu_limit = _rule_job("rule_cpu_limit", with_value=True, fixed=True)
rule_loss_limit = _rule_job("rule_loss_limit", with_value=True, fixed=True)
rule_latency_limit = _rule_job("rule_latency_limit", with_value=True, fixed=True)
rule_bandwidth_limit = _rule_job("rule_bandwidth_limit", with_value=True, fixed=True)
rule_connections_limit = _rule_job("rule_connections_limit", with_value=True, fixed=True)
rule_night_traffic = _rule_job("rule_night_traffic", with_value=True)
rule_night_cpu = _rule_job("rule_night_cpu", with_value=True)


def severity_and_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fired rule names, severity and reason of every anomalous point."""
    judged = anomalous(fire_rules(score_points(whole_input(spark, tables_dir))))
    return judged.select("time", "metric", "device", "rules", "severity", "reason")


def anomaly_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anomaly of the whole span as one anomaly record struct."""
    points = points_table(spark, tables_dir)
    return detect_plan.detect_anomalies(points, *day_span(points)).select(anomaly_struct().alias("anomaly"))


def score_against_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole span judged against baselines of its first seven days."""
    points = points_table(spark, tables_dir)
    start, end = day_span(points)
    return detect_plan.score_against_baselines(points, start, end, start, min(end, start + timedelta(days=7)))


def detect_from_field_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch detection over the field-record export instead of the point table."""
    records = read_field_records(spark, table_path(tables_dir, "field_records"))
    tall = to_tall(records)
    start, end = day_span(tall)
    return detect_plan.detect(point_ops.detection_input(tall, start, end))


def field_records_to_tall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable value records of the field-record export as a tall frame."""
    return to_tall(read_field_records(spark, table_path(tables_dir, "field_records")))
