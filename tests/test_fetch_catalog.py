"""The catalog job on a made-up service of three pages."""

import json

from mesoframe.plans import run
from mesoframe.session import fresh_path
from mesoframe.sources.csv import read_station_csv

URL = "https://svc.example/stations"


def _service(broken=None):
    def page(ids, following):
        lines = [{"properties": {"stationIdentifier": i, "name": f"Station {i}"}} for i in ids]
        return 200, None, json.dumps({"features": lines, "pagination": {"next": following}})

    # The last page with stations still names one more, which is empty.
    pages = {URL: page(["a", "b"], URL + "?p=2"), URL + "?p=2": page(["c"], URL + "?p=3"), URL + "?p=3": page([], URL + "?p=3")}
    pages[broken] = (503, "busy", None)
    return pages.__getitem__


def test_all_pages_are_followed_and_saved(spark):
    pages, catalog = fresh_path(spark, "pages"), fresh_path(spark, "stations.csv")

    def names():
        return [r["station_id"] for r in read_station_csv(spark, catalog).orderBy("station_id").collect()]

    found = run.fetch_catalog(spark, "https://svc.example", _service(), pages, catalog)
    assert [(r["station_id"], r["station_name"]) for r in found.collect()] == [(i, f"Station {i}") for i in "abc"]
    assert names() == ["a", "b", "c"]
    # A run that fails halfway saves its pages and leaves the catalog alone.
    assert run.fetch_catalog(spark, "https://svc.example", _service(URL + "?p=2"), pages, catalog) is None
    assert names() == ["a", "b", "c"]
    saved = spark.read.parquet(pages).orderBy("response_seq").collect()
    assert [(r["response_seq"], r["status"]) for r in saved] == [(1, 200), (2, 200), (3, 200), (4, 200), (5, 503)]
    assert run.fetch_catalog(spark, "https://svc.example", _service(), pages, catalog, max_pages=1).count() == 2
