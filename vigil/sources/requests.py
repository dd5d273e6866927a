"""Detection requests: bound texts, default window and metric lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.catalog import DEFAULT_METRICS, DEFAULT_STD_FLOOR
from vigil.functions.timefmt import parse_bound

DEFAULT_WINDOW_HOURS = 24


def _parsed(requests: DataFrame) -> DataFrame:
    """``requests`` with the parsed bounds ``start`` and ``end``, and whether both texts were good."""
    start = parse_bound(F.col("start_text"))
    end = parse_bound(F.col("end_text"))
    bad_start = F.col("start_text").isNotNull() & start.isNull()
    bad_end = F.col("end_text").isNotNull() & end.isNull()
    return requests.select("*", start.alias("start"), end.alias("end"), (~(bad_start | bad_end)).alias("ok"))


def parse_bounds(requests: DataFrame) -> DataFrame:
    """(request_id, start, end, ok): parsed bound texts; ok is false when a non-null text fails."""
    return _parsed(requests).select("request_id", "start", "end", "ok")


def _windows(requests: DataFrame, hours: int) -> DataFrame:
    """``requests`` whose bounds parse, with the default for each missing bound."""
    end = F.coalesce(F.col("end"), F.col("requested_at"))
    start = F.coalesce(F.col("start"), end - F.make_dt_interval(hours=F.lit(hours)))
    return _parsed(requests).where("ok").withColumns({"start": start, "end": end})


def default_window(requests: DataFrame, hours: int = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """(request_id, start, end) for requests whose bounds parse.

    A missing end is the request time ("now"); a missing start is ``hours`` before the end.
    """
    return _windows(requests, hours).select("request_id", "start", "end")


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def metric_list(text: Column) -> Column:
    """Sorted set of metric names in a comma text; null or empty text selects the defaults.

    Pieces are trimmed, empty pieces dropped and case kept; a text of commas and
    blanks selects nothing.
    """
    pieces = F.filter(F.transform(F.split(text, ","), _strip), lambda x: x != F.lit(""))
    defaults = F.array(*[F.lit(m) for m in DEFAULT_METRICS])
    chosen = F.when(text.isNull() | (text == F.lit("")), defaults).otherwise(pieces)
    return F.array_sort(F.array_distinct(chosen))


def request_plan(requests: DataFrame) -> DataFrame:
    """(request_id, start, end, metrics, floor) for every request with parsable bounds."""
    return _windows(requests, DEFAULT_WINDOW_HOURS).select(
        "request_id", "start", "end", metric_list(F.col("metrics_text")).alias("metrics"),
        F.coalesce(F.col("std_floor"), F.lit(DEFAULT_STD_FLOOR)).alias("floor"))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests with a bound text that does not parse, with the offending texts."""
    return _parsed(requests).where(~F.col("ok")).select("request_id", "start_text", "end_text")
