"""Applying one batch of cases to the hub."""

import datetime as dt

from cargolens.operators.hub import merge_batch

SCHEMA = "sku string, row_id long, source_file string, seen timestamp_ntz, gw_kg double"


def test_batches_insert_replace_and_keep(spark):
    t = dt.datetime(2024, 1, 1, 8, 0, 0, 1)
    first = spark.createDataFrame([("same", 1, "a", t, None), ("later", 2, "a", t, 1.0), ("gone", 3, "a", None, 2.0)], SCHEMA)
    second = spark.createDataFrame([("same", 4, "b", t, None), ("later", 5, "b", t + dt.timedelta(microseconds=1), 1.0),
                                    ("new", 6, "b", None, None)], SCHEMA)
    one, two = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    hub = merge_batch(merge_batch(None, first, one, ["seen", "gw_kg"]), second, two, ["seen", "gw_kg"])
    got = {r.sku: (r.row_id, r.version, r.first_loaded, r.last_changed) for r in hub.collect()}
    assert got == {"same": (1, 1, one, one), "later": (5, 2, one, two), "gone": (3, 1, one, one), "new": (6, 1, two, two)}
    again = merge_batch(hub, second, dt.date(2024, 3, 1), ["seen", "gw_kg"])
    assert sorted(again.collect()) == sorted(hub.collect())
