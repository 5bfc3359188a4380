"""Readers, loaders and writers on small files written by the tests themselves."""

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import quality
from tessera.sources import files, writers


def test_csv_readers(spark, tmp_path):
    p = tmp_path / "users.csv"
    # Made-up rows for the test, including a deliberately malformed id and an unclosed quote.
    p.write_text('id,name,note\n1,Ann,"a, quoted"\n2,Bob,plain\nthree,Cy,bad id\n4,"Dee,\n')
    raw = files.read_csv(spark, str(p))
    assert [f.dataType for f in raw.schema.fields] == [T.StringType()] * 3
    typed = files.read_csv_dialect(spark, str(p), "id int, name string, note string")
    rows = {r["name"]: r for r in typed.collect()}
    assert rows["Ann"]["note"] == "a, quoted"
    assert rows["Cy"]["id"] is None and rows["Cy"]["_corrupt_record"] is not None
    good, bad = files.load_validated(spark, str(p), "id int, name string, note string")
    assert good.count() + bad.count() == typed.count()
    assert bad.count() >= 1


def test_json_readers(spark, tmp_path):
    lines = tmp_path / "events.json"
    lines.write_text("\n".join(json.dumps({"id": i, "user": {"name": f"u{i}"}}) for i in range(3)))
    df = files.read_json_lines(spark, str(lines), "id long, user struct<name string>")
    assert df.select("user.name").orderBy("id").first()[0] == "u0"
    doc = tmp_path / "films.json"
    doc.write_text(json.dumps([{"id": "a", "actors": ["x", "y"]}, {"id": "b", "actors": []}], indent=2))
    films = files.read_json_documents(spark, str(doc))
    assert films.count() == 2
    assert films.select(F.explode_outer("actors")).count() == 3


def test_parquet_orc_text_and_evolution(spark, tmp_path):
    a = spark.createDataFrame([(1, "x"), (2, None)], "id long, name string")
    a.write.parquet(str(tmp_path / "v1"))
    spark.createDataFrame([(3, "z", 9.5)], "id long, name string, extra double").write.parquet(str(tmp_path / "v2"))
    ev = files.read_evolved(spark, [str(tmp_path / "v1"), str(tmp_path / "v2")], "id long, name string, score double")
    assert ev.count() == 3 and ev.where(F.col("score").isNotNull()).count() == 0
    copied = files.parquet_copy(spark, str(tmp_path / "v1"), str(tmp_path / "copy"), "id > 1")
    assert [r.id for r in copied.collect()] == [2]
    back = files.write_for_lookups(a, str(tmp_path / "orc"), "name")
    assert sorted(back.collect()) == sorted(a.collect())
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "a.txt").write_text("  hello world \n\tsecond\n")
    lines = files.read_text_lines(spark, str(tmp_path / "t"))
    assert [r.line for r in lines.collect()] == ["hello world", "second"]


def test_loads_and_writers(spark, tmp_path):
    rows = spark.createDataFrame([("f1", 1), ("f1", 2), ("f2", 3)], "source_file string, v int")
    loaded = spark.createDataFrame([("f1",)], "source_file string")
    assert files.load_new_files(rows, loaded).count() == 1
    assert files.load_new_files(rows, loaded, force=True).count() == 3
    target = T.StructType([T.StructField("V", T.LongType()), T.StructField("missing", T.StringType())])
    by_name = files.load_by_name(rows, target)
    assert by_name.columns == ["V", "missing"] and by_name.where(F.col("missing").isNotNull()).count() == 0
    path = str(tmp_path / "ins")
    files.insert_rows(rows, path)
    assert files.insert_rows(rows, path).count() == 6
    assert files.insert_rows(rows, path, overwrite=True).count() == 3
    files.write_csv(rows, str(tmp_path / "csv"), codec="gzip", n_files=1)
    assert files.read_csv(spark, str(tmp_path / "csv")).count() == 3
    writers.write_partitioned(rows, str(tmp_path / "part"), ["source_file"])
    assert spark.read.parquet(str(tmp_path / "part")).count() == 3
    writers.write_partitioned(rows.where("source_file = 'f2'"), str(tmp_path / "part"), ["source_file"])
    assert spark.read.parquet(str(tmp_path / "part")).count() == 3
    writers.write_clustered(rows, str(tmp_path / "clu"), ["v"], 2)
    assert spark.read.parquet(str(tmp_path / "clu")).count() == 3


def test_quality_helpers(spark):
    df = spark.createDataFrame([(1, 1.0), (1, None), (2, 3.0), (None, 5.0), (None, 7.0)], "k int, x double")
    prof = quality.profile(df, ["x"]).first()
    assert prof["count"] == 4 and prof["null_share"] == 0.2 and prof["median"] == 4.0
    assert {(r.k, r["count"]) for r in quality.duplicate_keys(df, ["k"]).collect()} == {(1, 2), (None, 2)}
    assert quality.duplicate_rows(df, ["k"]).count() == 4
    parent = spark.createDataFrame([(1,)], "k int")
    assert quality.orphan_check(df, parent, "k").count() == 3
    good, bad = quality.split_rejects(df, [("missing_x", F.col("x").isNull()), ("no_key", F.col("k").isNull())])
    assert good.count() == 2 and bad.count() == 3


def test_tables_and_views(spark, tmp_path):
    rows = spark.createDataFrame([(i, i % 3) for i in range(20)], "id long, k long")
    bucketed = files.write_bucketed(rows, "tessera_test_bucketed", "k", 4, str(tmp_path / "bucketed"))
    assert bucketed.count() == 20
    made = files.create_table(spark, "tessera_test_table", rows.where("k = 1"), str(tmp_path / "tbl"))
    assert made.count() == 7
    external = files.create_table(spark, "tessera_test_external", location=str(tmp_path / "tbl"))
    assert external.count() == 7
    view = files.create_view(rows.where("k = 2").select("id"), "tessera_test_view")
    assert view.columns == ["id"] and spark.sql("SELECT count(*) FROM tessera_test_view").first()[0] == 6


def test_scan_files_by_pattern(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "films_2020.csv").write_text("id,title\n1,a\n2,b\n")
    (tmp_path / "in" / "films_2021.csv").write_text("id,title\n3,c\n")
    (tmp_path / "in" / "notes.csv").write_text("id,title\n9,z\n")
    got = files.scan_files(spark, str(tmp_path / "in"), r"^films_\d{4}\.csv$", options={"header": "true"})
    assert sorted((r.file_name, r.id) for r in got.collect()) == [
        ("films_2020.csv", "1"), ("films_2020.csv", "2"), ("films_2021.csv", "3")]


def test_load_transformed_projects_while_loading(spark):
    rows = spark.createDataFrame([("7", "a", 1)], "id string, name string, unused int")
    got = files.load_transformed(rows, ["upper(name) AS name", F.col("id").cast("long").alias("id")])
    assert got.dtypes == [("name", "string"), ("id", "bigint")] and got.first() == ("A", 7)
