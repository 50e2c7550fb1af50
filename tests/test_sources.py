"""Record readers over files, and generic profile operators on small made-up tables."""

import json
import os

import pytest
from pyspark.sql import functions as F

from reelclean.functions import casts
from reelclean.operators import profile
from reelclean.operators.records import key_presence, records_to_columns
from reelclean.operators.rows import dense_index
from reelclean.plans import metadata
from reelclean.plans.tables import RATINGS_SCHEMA
from reelclean.sources.delimited import read_dirty_csv, read_typed_csv
from reelclean.sources.records import parse_records, read_json_lines, read_record_arrays


def test_json_array_files_keep_order(spark, scratch):
    folder = f"{scratch}/arrays"
    os.makedirs(folder, exist_ok=True)
    # Made-up records.
    for name, items in (("b", [{"z": 1}]), ("a", [{"b": 1, "B": "x"}, {"a": None}, {"a": ["p", "q"]}])):
        with open(f"{folder}/{name}.json", "w") as f:
            json.dump(items, f)
    rows = read_record_arrays(spark, folder).orderBy("page_seq").collect()
    assert [json.loads(r["record"]) for r in rows] == [{"b": 1, "B": "x"}, {"a": None}, {"a": ["p", "q"]}, {"z": 1}]


def test_cut_json_array_raises(spark, scratch):
    with open(f"{scratch}/cut.json", "w") as f:
        f.write('[{"a": 1}, {"a":')  # deliberately cut off
    with pytest.raises(Exception, match="no JSON array"):
        read_record_arrays(spark, f"{scratch}/cut.json").collect()


def test_only_whole_objects_are_records(spark):
    # Deliberately broken records beside good ones.
    good = ['{"a":1}', ' {"a":[1,{"x":2}]} ', "{}", '{"a":1,"b":null,"a":"z"}']
    bad = ['{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', "{'a':1}", '{"a":NaN}', "[1]", "3", "null", "", '{"a":']
    df = spark.createDataFrame(list(enumerate(good + bad)), "page_seq long, record string")
    parsed = parse_records(df)
    assert [r["record"] for r in parsed.quarantine.orderBy("page_seq").collect()] == bad
    rows = [dict(r) for r in parsed.records.orderBy("page_seq").select(F.expr("transform_values(record, (k, v) -> to_json(v))").alias("r")).toPandas()["r"]]
    assert rows[3] == {"a": '"z"', "b": "null"} and rows[2] == {}
    presence = {r["key_name"]: r["records"] for r in key_presence(parsed.records).collect()}
    assert presence == {"a": 3, "b": 1}


def test_dirty_csv_keeps_text_and_short_rows(spark, scratch):
    with open(f"{scratch}/dirty.csv", "w") as f:
        f.write('x,y,z\n"a, ""b""\nc",NaN,1\nn/a\n NA ,null,nul\n')
    rows = [tuple(r) for r in read_dirty_csv(spark, f"{scratch}/dirty.csv", ["x", "y", "z"]).collect()]
    assert rows == [('a, "b"\nc', None, "1"), (None, None, None), (" NA ", None, "nul")]


def test_typed_csv(spark, scratch):
    with open(f"{scratch}/typed.csv", "w") as f:
        f.write("userId,movieId,rating,timestamp\n1,,4.5,7\n")
    assert tuple(read_typed_csv(spark, f"{scratch}/typed.csv", RATINGS_SCHEMA).first()) == (1, None, 4.5, 7)
    with pytest.raises(Exception):
        read_typed_csv(spark, f"{scratch}/no_such.csv", RATINGS_SCHEMA)


def test_columns_of_keys_that_differ_by_case(spark, scratch):
    df = spark.createDataFrame([(1, '{"Date": "x", "date": "y", "DATE": "z", "seq": 4}')], "seq long, t string")
    wide = records_to_columns(df.select("seq", F.from_json("t", "map<string,variant>").alias("record")), "seq")
    wide.write.parquet(f"{scratch}/wide")
    stored = spark.read.parquet(f"{scratch}/wide")
    values = {field.metadata["key"]: stored.first()[field.name] for field in stored.schema.fields[1:]}
    assert values == {"Date": "x", "date": "y", "DATE": "z", "seq": "4"}


def test_casts_reject_a_final_line_break(spark):
    df = spark.createDataFrame([("123\n", "1.5\n", "2000-01-02\n")], "i string, d string, t string")
    assert tuple(df.select(casts.integer_text(F.col("i")), casts.decimal_text(F.col("d")), casts.iso_date_text(F.col("t"))).first()) == (None,) * 3


def test_sample_does_not_depend_on_splits(spark, data_dir):
    def drawn(split):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        return sorted(map(repr, metadata.metadata_sample(spark, f"{data_dir}/sf0.1").collect()))

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    first, second = drawn("64k"), drawn(before)
    assert first == second and len(first) == 5


def test_dense_index_has_no_gaps(spark):
    df = spark.range(0, 3_000_000_000 * 50, 3_000_000_000).union(spark.range(3)).repartition(7)
    numbers = [r["n"] for r in dense_index(df, "id", "n").collect()]
    assert sorted(numbers) == list(range(52))


def test_json_lines(spark, scratch):
    path = f"{scratch}/lines.jsonl"
    with open(path, "w") as f:
        f.write('{"x": 1}\nnot json\n{"y": [1, 2]}\n')
    parsed = read_json_lines(spark, path)
    assert parsed.records.count() == 2
    assert [r["record"] for r in parsed.quarantine.collect()] == ["not json"]


def test_records_to_columns_first_seen_order(spark):
    df = spark.createDataFrame([(1, '{"b": "x", "a": [1]}'), (2, '{"c": null, "a": 2}')], "seq long, t string")
    recs = df.select("seq", F.from_json("t", "map<string,variant>").alias("record"))
    wide = records_to_columns(recs, "seq")
    assert wide.columns[0] == "seq" and set(wide.columns[1:3]) == {"a", "b"} and wide.columns[3] == "c"
    got = {r["seq"]: r.asDict() for r in wide.collect()}
    assert got[1]["a"] == "[1]" and got[1]["b"] == "x" and got[1]["c"] is None
    assert got[2]["a"] == "2" and got[2]["b"] is None


def test_pattern_coverage_and_profiles(spark):
    df = spark.createDataFrame([("a1", 1, None), ("b2", 1, None), (None, 1, None)], "s string, k int, n string")
    cov = {r["pattern"]: r["matches"] for r in profile.pattern_coverage(df, F.col("s"), {"has_a": "a", "digit": r"\d"}).collect()}
    assert cov == {"has_a": 1, "digit": 2}
    const = {r["column_name"]: r["all_null"] for r in profile.constant_columns(df).collect()}
    assert const == {"k": False, "n": True}
    nulls = {r["column_name"]: (r["position"], r["non_null"], r["nulls"]) for r in profile.null_profile(df).collect()}
    assert nulls == {"s": (1, 2, 1), "k": (2, 3, 0), "n": (3, 0, 3)}
    hist = profile.histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x", 10).collect()
    assert [r["count"] for r in hist] == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]
    assert (hist[0]["lower"], hist[9]["upper"]) == (1.5, 2.5)
