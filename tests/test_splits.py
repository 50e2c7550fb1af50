"""Files that are read in many splits give the same rows as a plain reader."""

import csv
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from reelclean.plans.tables import RATINGS_SCHEMA
from reelclean.sources.delimited import read_dirty_csv, read_typed_csv
from reelclean.sources.records import read_record_arrays

CELLS = ["plain", "", "a, b", 'say ""x"" twice', 'quote " inside', "two\nlines", 'odd "\n",\n"" end', "\n\n", "é語", "[{", "}", "\\", '5"', "\r\n"]


@pytest.fixture
def small_splits(spark):
    names = {"spark.sql.files.maxPartitionBytes": "200", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value) if value else spark.conf.unset(name)


def test_quoted_rows_cross_splits(spark, scratch, small_splits):
    draw = random.Random(2)
    folder = f"{scratch}/quoted rows"
    os.makedirs(folder)
    expected = []
    for name in ("b.csv", "a b.csv"):
        rows = [[f"{name}{at}", draw.choice(CELLS), draw.choice(CELLS) * draw.choice([1, 1, 1, 90])] for at in range(150)]
        with open(f"{folder}/{name}", "w", newline="") as file:
            csv.writer(file, lineterminator=draw.choice(["\n", "\r\n"])).writerows([["x", "y", "z"], *rows])
            file.write('stray,5" disc,ends\n\nshort\n')
        expected += [*rows, ["stray", '5" disc', "ends"], ["short", None, None]]
    got = read_dirty_csv(spark, folder, ["x", "y", "z"], null_texts=())
    assert spark.read.text(folder).rdd.getNumPartitions() > 50
    blank = lambda rows: sorted([cell or "" for cell in row] for row in rows)
    assert blank(got.collect()) == blank(expected)


def test_typed_rows_are_read_by_many_tasks(spark, scratch, small_splits):
    with open(f"{scratch}/ratings.csv", "w") as file:
        file.write("userId,movieId,rating,timestamp\n" + "".join(f"{at},{at % 7},4.5,{at}\n" for at in range(500)))
    got = read_typed_csv(spark, f"{scratch}/ratings.csv", RATINGS_SCHEMA)
    assert got.rdd.getNumPartitions() > 10
    assert sorted(map(tuple, got.collect())) == [(at, at % 7, 4.5, at) for at in range(500)]


def test_arrays_cross_splits(spark, scratch, small_splits):
    draw = random.Random(3)
    folder = f"{scratch}/long arrays"
    os.makedirs(folder)
    expected = []
    for name, indent in (("a.json", None), ("b c.json", 1), ("d.json", None)):
        items = [
            {"at": at, draw.choice(CELLS): [draw.choice(CELLS), {"in": draw.choice(CELLS) * draw.choice([1, 80])}]}
            if draw.random() < 0.8 else draw.choice([at, "}", [{}], {}])
            for at in range(120)
        ]
        items = [] if name == "d.json" else items
        with open(f"{folder}/{name}", "w") as file:
            json.dump(items, file, indent=indent, ensure_ascii=False)
            file.write("\n" * bool(indent))
        expected += items
    got = read_record_arrays(spark, folder).orderBy("page_seq")
    texts = [row["record"] for row in got.collect()]
    assert len(texts) == len(expected)
    for text, item in zip(texts, expected):
        assert text == item if isinstance(item, str) else json.loads(text) == item
    assert got.select("page_seq").distinct().count() == len(expected)


@pytest.mark.parametrize("content", ['[{"a": 1}', '{"a": 1}\n', '[{"a": 1}] ]', '[{"a": "}]', "", '[{"a": 1} {"a": 2}]'])
def test_damaged_arrays_raise(spark, scratch, content):
    path = f"{scratch}/damaged-{abs(hash(content))}.json"
    with open(path, "w") as file:
        file.write(content)  # deliberately damaged
    with pytest.raises(Exception, match="no JSON array"):
        read_record_arrays(spark, path).agg(F.count("record")).collect()
