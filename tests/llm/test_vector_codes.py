"""Codes, errors and codebooks equal a plain computation over all entries."""

import hashlib

import numpy as np

from reelclean.llm import vector_codes as codes


def plain_codes(vectors, parts, entries, rounds):
    cut = [np.array_split(row, parts) for row in vectors]
    books = [[cut[at][part].tolist() for at in range(min(entries, len(vectors)))] for part in range(parts)]

    def nearest(part, piece):
        return min((sum((int(a) - b) ** 2 for a, b in zip(piece, entry)), at) for at, entry in enumerate(books[part]))

    for _ in range(rounds):
        owned = [[[] for _ in book] for book in books]
        for row in cut:
            for part, piece in enumerate(row):
                owned[part][nearest(part, piece)[1]].append(piece)
        books = [
            [[int(sum(column)) // len(own) for column in zip(*own)] if own else entry for own, entry in zip(of, book)]
            for of, book in zip(owned, books)
        ]
    found = [[nearest(part, piece) for part, piece in enumerate(row)] for row in cut]
    return books, [bytes(at for _, at in row) for row in found], [sum(gap for gap, _ in row) for row in found]


def test_codes_equal_plain_computation(spark):
    draw = np.random.default_rng(5)
    for spread, seed in ((3, 1), (2**28, 2)):  # many ties; distances beyond what a float holds exactly
        vectors = draw.integers(-spread, spread + 1, (400, 8))
        vectors[50:120] = vectors[50]
        rows = [(at, row.tolist()) for at, row in enumerate(vectors)]
        table = spark.createDataFrame(rows, "id long, vector array<long>").repartition(5)
        books = codes.learn_codebooks(table, 4, 60, 3)
        expected_books, expected, errors = plain_codes(vectors, 4, 60, 3)
        assert books.tolist() == expected_books
        got = codes.encode_vectors(table, books).orderBy("id").collect()
        assert [(bytes(row["code"]), row["error"]) for row in got] == list(zip(expected, errors))


def test_tree_finds_the_nearest_of_many(monkeypatch):
    monkeypatch.setattr(codes, "BLOCK_ROWS", 100)
    draw = np.random.default_rng(6)
    for width in (1, 2, 16):
        entries, rows = draw.integers(-40, 40, (256, width)), draw.integers(-50, 50, (1000, width))
        found, best = codes.Codebook(entries).nearest(rows)
        gaps = ((rows[:, None] - entries) ** 2).sum(2)
        assert (found == gaps.argmin(1)).all() and (best == gaps.min(1)).all()


def test_odd_vectors(spark):
    rows = [(1, [1, 2, 3, 4, 5]), (2, None), (3, []), (None, [1, 2, 3, 4, 6]), (4, [7]), (1, [1, 2, 3, 4, 5])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    books = codes.learn_codebooks(table, 2, 4)
    assert books.shape == (2, 3, 3)
    got = codes.encode_vectors(table, books).collect()
    assert len(got) == len(rows)
    assert {row["id"] for row in got if row["code"] is None} == {2, 3, 4}
    assert {row["error"] for row in got if row["code"] is not None} == {0}
    empty = codes.learn_codebooks(table.limit(0))
    assert empty.size == 0 and codes.encode_vectors(table, empty).where("code IS NULL").count() == len(rows)


def test_embedding_codes_match_the_table(spark, data_dir):
    table = f"{data_dir}/sf0.001"
    got = codes.embedding_codes(spark, table).toPandas()
    rows = spark.read.parquet(f"{table}/embeddings.parquet").toPandas().sort_values("vec_id")
    whole = np.floor(np.stack(rows.embedding).astype(float) * 1024).astype(np.int64)
    books, expected, errors = plain_codes(whole, 4, 256, 4)
    got = got.sort_values("vec_id").reset_index(drop=True)
    assert got.code.tolist() == [code.hex() for code in expected] and got.error.tolist() == errors
    labels = rows.label.reset_index(drop=True)
    assert (got.label_error == got.error.groupby(labels, dropna=False).transform("sum")).all()
    text = ",".join(str(number) for book in books for entry in book for number in entry)
    assert set(got.codebooks_sha256) == {hashlib.sha256(text.encode()).hexdigest()}
