"""Order-state records set aside by named faults, and the map layer's Features."""

import json
import os

from fieldpulse.operators import geo
from fieldpulse.operators.record_checks import checked_records, named_faults
from fieldpulse.plans import quality
from fieldpulse.schemas import ORDER_STATE
from fieldpulse.sources import read_map_features, read_table, write_map_features
from tests.builders import ts


def _record(number, state="OPEN", travel="60", site="60", **stamps):
    names = ("dispatch_at", "received_at", "acknowledged_at", "enroute_at", "onsite_at", "completed", "closed")
    return (number, 1, "WO1", state, 5, travel, site, *(stamps.get(n) for n in names), ts(1, "00:00"))


def test_each_fault_is_named(spark):
    early, late = ts(1, "08:00"), ts(1, "09:00")
    records = [
        _record(1, dispatch_at=early, received_at=early, closed=late),
        _record(2, dispatch_at=late, enroute_at=early, onsite_at=late, completed=early),
        _record(3, travel=" \t-1.5\n", site="n/a"), _record(4, travel="", site=None), _record(5, travel="-0.0", site="+.5"),
        _record(6, travel="1e5", site="1.2.3"), _record(7, state="COMPLETED"), _record(7, state="COMPLETED"), _record(8, state="completed"),
    ]
    got = {tuple(r) for r in named_faults(checked_records(spark.createDataFrame(records, ORDER_STATE))).collect()}
    assert got == {
        (2, "enroute_at", "out_of_order"), (2, "completed", "out_of_order"),
        (3, "total_time_en_route", "negative"), (3, "total_time_on_site", "not_a_number"),
        (4, "total_time_en_route", "not_a_number"),
        (6, "total_time_en_route", "not_a_number"), (6, "total_time_on_site", "not_a_number"),
        (7, "completed", "missing"),
    }


def test_clean_and_faulty_records_are_the_input(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    faults = quality.state_record_quarantine(spark, folder, str(tmp_path))
    clean, faulty = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("clean", "quarantine"))
    records = read_table(spark, folder, "order_state").distinct()
    assert clean.columns == faulty.columns == records.columns
    assert clean.count() and faulty.count()
    assert sorted(map(str, clean.unionAll(faulty).collect())) == sorted(map(str, records.collect()))
    assert {r[0] for r in faulty.select("order_state_id").collect()} == {r["order_state_id"] for r in faults.collect()}


def test_a_feature_keeps_all_its_values(spark, tmp_path):
    # Features made up for the test: nested properties, members of their own, no properties at all.
    features = [
        {"type": "Feature", "id": 7, "bbox": [1, 2.5], "geometry": {"type": "Point", "coordinates": [-117.1234567890123, 32.7]},
         "properties": {"ZCTA5CE10": "92101", "names": {"é": ["a", None]}, "total_jobs": "old"}},
        {"type": "Feature", "id": 8, "geometry": None, "properties": None},
        {"type": "Feature", "id": "x", "geometry": None, "properties": {"ZCTA5CE10": "99999"}},
    ]
    (tmp_path / "in.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": features}, indent=1))
    figures = spark.createDataFrame([("92101", 12.5, 3600.0, 4)], "zip5 string, daily_util_pct double, total_worked double, total_jobs long")
    layer = geo.zip_map_layer(figures, read_map_features(spark, f"{tmp_path}/in.geojson"))
    rows = {json.loads(r["feature"])["id"]: r for r in layer.collect()}
    assert [tuple(rows[i])[:5] for i in (7, 8, "x")] == [(7, "92101", 12.5, 3600.0, 4), (8, None, None, None, None), (None, "99999", None, None, None)]
    none = {"daily_util_pct": None, "total_worked": None, "total_jobs": None}
    added = {7: {"daily_util_pct": 12.5, "total_worked": 3600.0, "total_jobs": 4}, 8: none, "x": none}
    for feature in features:
        expected = {**feature, "properties": {**(feature["properties"] or {}), **added[feature["id"]]}}
        assert json.loads(rows[feature["id"]]["feature"]) == expected
    # The written layer holds one Feature per line and can be read again.
    path = write_map_features(layer, f"{tmp_path}/layer.geojsonl")
    assert read_map_features(spark, path).count() == 3
