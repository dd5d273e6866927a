"""Plan shape of batch detection: filters reach the scan and no Python runs in it."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from vigil.plans.detect import detect_anomalies
from vigil.sources.tables import read_points, table_path


def test_detection_pushes_filters_and_stays_in_the_jvm(spark, data_root):
    points = read_points(spark, table_path(str(data_root / "sf0.001"), "points"))
    df = detect_anomalies(points, dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 31))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    assert "PushedFilters" in plan and "In(metric" in plan and "GreaterThanOrEqual(time" in plan
    assert "ReadSchema: struct<time:timestamp,metric:string,device:string,value:double>" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "BroadcastHashJoin" in plan
