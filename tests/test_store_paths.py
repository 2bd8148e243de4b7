"""Path helpers of the table store and the raw readers."""

from __future__ import annotations

import fnmatch

from ovenstat.sources.raw import raw_path, stream_path
from ovenstat.sources.store import TableStore, dataset_namespace


def test_namespace_is_stable_and_distinct():
    a = dataset_namespace("/data/pizza/sf1")
    assert a == dataset_namespace("/data/pizza/sf1/")
    assert a != dataset_namespace("/other/pizza/sf1")
    assert a.startswith("sf1-")


def test_stream_path_matches_exactly_one_file():
    path = raw_path("/data/pizza", "customer_orders")
    glob = stream_path(path)
    assert fnmatch.fnmatchcase(path, glob)
    assert not fnmatch.fnmatchcase(path + "x", glob)
    assert stream_path("/data/pizza/feed/") == "/data/pizza/feed/"


def test_store_names(spark):
    store = TableStore(spark, "/shared/store/")
    assert store.path("lines") == "/shared/store/lines"
    assert store.stream_checkpoint("q") == "/shared/store/_streams/q"
    name = store.table_name("case lines")
    assert name.startswith("ovenstat_") and name.endswith("case_lines") and " " not in name
