"""Near matches of texts equal a plain edit distance over every pair."""

import random

import pytest

from reelclean.operators.spelling import similar_texts
from reelclean.plans import reconcile


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_equals_every_pair(spark, edits):
    draw = random.Random(edits)
    texts = ["".join(draw.choices("ab é😀", k=draw.randrange(12))) for _ in range(160)] + ["", "a", "the long title of a film"]
    rows = [(text, draw.choice([1, 2])) for text in texts] * 2 + [(None, 1), ("a", None)]
    left = spark.createDataFrame(rows[::2], "text string, year int")
    right = spark.createDataFrame(rows[1::2], "text string, year int")
    expected = {
        (a, b, year, edit_distance(a, b))
        for a, year in set(rows[::2]) for b, other in set(rows[1::2])
        if None not in (a, b, year) and year == other and edit_distance(a, b) <= edits
    }
    got = [tuple(row) for row in similar_texts(left, right, "text", ["year"], edits).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert similar_texts(left.limit(0), right, "text", ["year"], edits).count() == 0


@pytest.mark.parametrize("sf", ["odd", "sf0.1"])
def test_film_titles(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    meta = reconcile.metadata.clean_metadata(spark, folder)
    known = reconcile.metadata_titles(meta).dropna(subset=["plain", "year"]).collect()
    best = {}
    for film in reconcile.unmatched_titles(reconcile.tables.pages(spark, folder), meta).dropna(subset=["plain", "year"]).collect():
        for m in known:
            if m["year"] == film["year"] and abs(len(m["plain"]) - len(film["plain"])) <= 2:
                found = (edit_distance(film["plain"], m["plain"]), m["metadata_title"])
                key = film["page_seq"], m["kaggle_id"], film["title"]
                best[key] = min(best.get(key, found), found)
    expected = {(seq, film, distance, title, other) for (seq, film, title), (distance, other) in best.items() if 0 < distance <= 2}
    got = reconcile.film_title_near_matches(spark, folder)
    assert {tuple(row) for row in got.collect()} == expected
    exact = reconcile.film_title_matches(spark, folder)
    assert got.join(exact, ["page_seq", "kaggle_id"]).count() == 0
