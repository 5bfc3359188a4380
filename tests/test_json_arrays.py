"""Large JSON arrays read by several tasks."""

import json
import random

from pyspark.sql import functions as F

from tessera.operators.vectors import distance_to_centroid
from tessera.plans.exchange import locate_rejects
from tessera.sources import json_arrays
from tessera.sources.json_arrays import read_json_array

SCHEMA = "id int, text string, inner struct<list:array<int>>"


def test_a_split_file_gives_the_rows_of_the_multi_line_reader(spark, tmp_path):
    """Made-up records whose texts hold brackets, quotes, commas and line breaks."""
    draw = random.Random(1)
    texts = ['}, {', '[', '"', '\\', '\\"', "two\nlines", "é漢", "", None, '"}]', ","]
    records = [{"id": i, "text": draw.choice(texts), "inner": {"list": [1, i], "more": {"deep": ["{"]}}} for i in range(3000)]
    for name, some in {"a": records, "b": records[:1], "c": []}.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(some, indent=2, ensure_ascii=name == "a"), encoding="utf-8")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(str(tmp_path / "a.json")).rdd.getNumPartitions() > 10
        got = read_json_array(spark, str(tmp_path), SCHEMA).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    plain = spark.read.schema(SCHEMA).option("multiLine", True).json(str(tmp_path)).collect()
    assert sorted(str(tuple(r)[2:]) for r in got) == sorted(str(tuple(r)) for r in plain)
    by_place = {r.record_number: r.id for r in got if r.file.endswith("a.json")}
    assert by_place == {i + 1: i for i in range(3000)}


def test_elements_are_joined_without_gathering_lines(spark, tmp_path, monkeypatch):
    """Made-up records of 50 lines, read in batches that end within a record."""
    records = [{"id": i, "text": "a", "inner": {"list": list(range(44))}} for i in range(1000)]
    (tmp_path / "a.json").write_text(json.dumps(records, indent=1))
    (tmp_path / "b.json").write_text(json.dumps(records[:2], indent=1))
    stored = []
    monkeypatch.setattr(json_arrays, "write_step", lambda *args, write=json_arrays.write_step: stored.append(write(*args)) or stored[-1])
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "777")
    try:
        got = read_json_array(spark, str(tmp_path), SCHEMA).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert sorted((r.file[-6:], r.record_number, r.id, len(r.inner.list)) for r in got) == [
        (name, i + 1, i, 44) for name, n in (("a.json", 1000), ("b.json", 2)) for i in range(n)]
    assert max(step.count() for step in stored) < 1200


def test_rejects_are_located_by_their_place_in_the_file(spark, tmp_path):
    """Made-up invoice lines, the second without a customer."""
    line = {"invoice_no": "1", "stock_code": "A", "description": "}\n{", "quantity": 1, "invoice_date": "1/2/2026 3:04",
            "unit_price": 1.5, "customer_id": "c", "country": "X"}
    (tmp_path / "x.json").write_text(json.dumps([line, line | {"customer_id": None}, line], indent=1))
    assert [tuple(r) for r in locate_rejects(spark, str(tmp_path)).collect()] == [("X", 2, "1", "A", ["missing_customer"])]


def test_distances_to_centroids_equal_numpy(spark):
    import numpy as np
    draw = np.random.default_rng(1)
    groups, vectors = draw.integers(0, 3, 60), draw.normal(size=(60, 5))
    rows = [(i, [None, "a", "b"][g], v.tolist()) for i, (g, v) in enumerate(zip(groups, vectors))]
    got = distance_to_centroid(spark.createDataFrame(rows, "id int, kind string, v array<double>"), "kind", "v", 5)
    means = np.array([vectors[groups == g].mean(axis=0) for g in range(3)])
    expected = np.linalg.norm(vectors - means[groups], axis=1)
    assert np.allclose([r.distance for r in got.orderBy("id").collect()], expected)
