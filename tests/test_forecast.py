"""The forecast beats last week's average and knows nothing of later rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meldkamer.operators.common import MAIN_SERVICES
from meldkamer.operators.forecast import demand_forecast, forecast_errors
from meldkamer.sources import tables as S
from tests.pages import incidents_frame, ts


@pytest.mark.parametrize("last_day", ["2025-04-29", "2025-05-13"])
def test_smaller_errors_than_last_weeks_average(spark, data_root, last_day):
    incidents = S.read_incidents(spark, f"{data_root}/sf0.01")
    forecast = demand_forecast(incidents, last_day)
    errors = forecast_errors(forecast, incidents, last_day).agg(F.avg("forecast_error"), F.avg("average_error")).first()
    assert errors[0] <= 0.95 * errors[1]

    regions = incidents.where(F.col("timestamp") < F.date_add(F.lit(last_day).cast("date"), 1)).select("region").distinct().count()
    assert forecast.count() == 7 * 24 * regions * len(MAIN_SERVICES)
    assert forecast.where("expected is null or expected < 0 or isnan(expected)").count() == 0


def test_later_rows_change_nothing(spark):
    rows = [
        {"timestamp": ts("2025-03-01 10:00:00") + dt.timedelta(hours=7 * i), "service_type": "Politie", "region": f"r{i % 3}"}
        for i in range(200)
    ]
    known = [r for r in rows if r["timestamp"] < ts("2025-04-01 00:00:00")]
    got = [{tuple(r) for r in demand_forecast(incidents_frame(spark, part), "2025-03-31").collect()} for part in (rows, known)]
    assert got[0] == got[1] and len(got[0]) == 7 * 24 * 3 * 3
    # A service that never occurred is not expected.
    assert {e for _, service, _, _, e in got[0] if service == "Ambulance"} == {0.0}


def test_no_history(spark):
    assert demand_forecast(incidents_frame(spark, []).limit(0), "2025-03-31").count() == 0
