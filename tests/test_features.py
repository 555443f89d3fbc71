"""FeatureCollections in the layouts that common writers use. All features are made up."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from blockwatch.sources.features import read_features
from blockwatch.sources.files import CONTRACT_ORDER, read_yearly_archive

PROPERTIES = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])


def features(n):
    return [{"type": "Feature", "id": str(k), "properties": {"name": f'é "type": "Feature", }} {k}', "n": k, "other": {"a": [k]}},
             "geometry": None if k % 7 == 0 else {"type": "Point", "coordinates": [k / 7, -k / 3]}} for k in range(n)]


def collection(items):
    return {"type": "FeatureCollection", "crs": {"type": "name", "properties": {"name": "x"}}, "features": items}


LAYOUTS = {
    "one line": lambda items: json.dumps(collection(items)),
    "compact": lambda items: json.dumps(collection(items), separators=(",", ":"), ensure_ascii=False),
    "indented": lambda items: json.dumps(collection(items), indent=2),
    "type last": lambda items: json.dumps({k: v for k, v in collection(items).items() if k != "crs"}, sort_keys=True),
    "one feature a line": lambda items: '{\n"type": "FeatureCollection",\n"features": [\n' + ",\n".join(map(json.dumps, items)) + "\n]\n}\n",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_several_tasks_read_one_file_in_any_layout(spark, tmp_path, layout):
    items = features(300)
    if layout == "type last":
        items = [{k: v for k, v in f.items() if k != "id"} for f in items]
    (tmp_path / "a.geojson").write_text(LAYOUTS[layout](items), encoding="utf-8")
    settings = {"spark.sql.files.maxPartitionBytes": "5000", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = read_features(spark, str(tmp_path), PROPERTIES)
        assert rows.rdd.getNumPartitions() > 5
        got = sorted((r.n, r.name, r.coordinates and json.loads(r.coordinates)) for r in rows.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == [(f["properties"]["n"], f["properties"]["name"], f["geometry"] and f["geometry"]["coordinates"]) for f in items]


def test_unclear_features_are_not_lost_in_silence(spark, tmp_path):
    first, second, third = features(3)
    second = {k: second[k] for k in ("geometry", "type", "properties")}
    third["properties"]["name"] = "Feature"
    for k, items in enumerate([[first, second], [first, third]]):
        path = tmp_path / str(k)
        path.mkdir()
        (path / "a.json").write_text(json.dumps(collection(items)))
        with pytest.raises(PySparkException, match="split=False"):
            read_features(spark, str(path), PROPERTIES).collect()
        assert read_features(spark, str(path), PROPERTIES, split=False).count() == 2


def test_archive_files_named_by_year(spark, tmp_path):
    for year in (2024, 2025):
        item = {"type": "Feature", "properties": {"dc_key": f"{year}01", "fatal": True, "age": 30.0}, "geometry": {"type": "Point", "coordinates": [-75.0, 40.0]}}
        (tmp_path / f"victims_{year}.json").write_text(json.dumps(collection([item] * 2), indent=1))
    rows = read_yearly_archive(spark, str(tmp_path))
    assert rows.columns == [*CONTRACT_ORDER, "year"]
    assert sorted((r.dc_key, r.fatal, r.age, r.geometry.x, r.year) for r in rows.collect()) == [(f"{y}01", True, 30.0, -75.0, y) for y in (2024, 2024, 2025, 2025)]
    assert read_yearly_archive(spark, str(tmp_path / "none")).count() == 0
