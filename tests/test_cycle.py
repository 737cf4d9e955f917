"""The daily cycle can run again at any time, and a store that is not filled yet hides nothing."""

from pyspark.sql import functions as F

from meldkamer.operators.analyses import AnalysisStore
from meldkamer.plans import reports
from meldkamer.plans.cycle import daily_cycle
from meldkamer.plans.insights import seeded_store
from meldkamer.sources import tables as S


def test_a_half_filled_store_hides_no_analysis(spark, data_root, tmp_path):
    tables = str(tmp_path)
    for name in ("incident_analysis", "incident_highlights", "incident_trends"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(S.table_path(tables, name))
    everything = {r.date: r.asDict(True) for r in reports.read_stored_analyses(spark, tables).collect()}
    # What a run leaves that stops while it fills the store.
    store = AnalysisStore(spark, S.analyses_path(tables))
    some = reports.read_stored_analyses(spark, tables).where(F.dayofmonth("date") < 5)
    store.upsert(some, stamp_now=False)
    assert {r.date for r in reports.read_stored_analyses(spark, tables).collect()} == everything.keys()
    seeded_store(spark, tables, store.path)
    assert store.is_filled()
    assert {r.date: r.asDict(True) for r in reports.read_stored_analyses(spark, tables).collect()} == everything
