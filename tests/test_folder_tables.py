"""Tables stored as folders of part files are read like single files, by batch jobs and streams."""

import time

import pytest

from meldkamer.plans import ingest, reports, streams
from meldkamer.sources.html_rows import table_rows
from meldkamer.sources.tables import appended_path, read_incidents

TABLES = ("listing_pages", "crawl_runs", "incidents", "incident_analysis", "incident_highlights", "incident_trends")


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("job", [streams.stream_service_day_counts, streams.stream_hourly_counts, streams.stream_short_pages])
def test_streams_read_folders_whole(spark, data_root, folder, job):
    single = job(spark, f"{data_root}/sf0.001").collect()
    assert (single or job is streams.stream_short_pages) and sorted(map(str, job(spark, folder).collect())) == sorted(map(str, single))


def test_stream_dedupe_reads_folders_whole(spark, data_root, folder):
    key = ("timestamp", "service_type", "region", "message")
    single = streams.stream_dedupe(spark, f"{data_root}/sf0.001").select(*key).collect()
    assert single and set(streams.stream_dedupe(spark, folder).select(*key).collect()) == set(single)


def test_reports_include_what_ingest_appended(spark, folder):
    before = reports.daily_totals(spark, folder).groupBy().sum().first()
    new = ingest.ingest_listing_pages(spark, folder, append_path=appended_path(folder)).count()
    after = reports.daily_totals(spark, folder).groupBy().sum().first()
    assert new > 0 and sum(after) - sum(before) == new
    assert ingest.ingest_listing_pages(spark, folder, append_path=appended_path(folder)).count() == 0
    ids = read_incidents(spark, folder).select("id")
    assert ids.distinct().count() == ids.count()


def test_missing_pages_are_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest.extract_table_rows(spark, str(tmp_path)).count()


def test_cut_off_tags_take_linear_time():
    row = "<table><tr><td>a</td></tr></table><p " + "long unquoted text " * 2000
    start = time.perf_counter()
    for cut in range(30, 90):
        table_rows(row[:cut])
    assert len(table_rows(row)) == 1 and time.perf_counter() - start < 2


def test_class_inside_another_attribute_does_not_count():
    cells = '<td title="my class=x">a</td>', "<td data-class='x'>a</td>", '<td class="">a</td>', '<td title=x CLASS = "y">a</td>'
    found = [table_rows(f"<table><tr>{cell}</tr></table>")[0]["has_class"] for cell in cells]
    assert found == [False, False, False, True]
