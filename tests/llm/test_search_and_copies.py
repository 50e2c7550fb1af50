"""Searches and groups equal brute force on small rows."""

import random
from collections import Counter

import numpy as np
import pytest

from reelclean.llm import near_duplicates as copies
from reelclean.llm import vector_search as search


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ROWS", 60)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(search, "LEAF_ROWS", 8)
    draw = np.random.default_rng(1)
    vectors = draw.integers(-4, 5, (300, 6))  # small numbers make many ties
    vectors[40:80] = vectors[40]
    rows = [(at, row.tolist()) for at, row in enumerate(vectors)]
    odd = [(None, [1] * 6), (900, None), (5, rows[5][1]), (901, [7, 7])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<long>")
    got = search.top_products(table, table.where("id % 5 = 0"), 4).toPandas()
    for query in range(0, 300, 5):
        scores = vectors @ vectors[query]
        best = [at for at in np.lexsort((np.arange(300), -scores)) if at != query][:4]
        own = got[got.query_id == query].sort_values("rank")
        assert own.id.tolist() == best and own.score.tolist() == scores[best].tolist()
    assert search.top_products(table.limit(0), table, 4).count() == 0
    assert search.top_products(table.limit(3), table.limit(1), 4).count() == 2


def test_large_numbers_stay_exact(spark):
    big = 2**30
    table = spark.createDataFrame([(1, [big, 1]), (2, [big, 3]), (3, [big, 2])], "id long, vector array<long>")
    got = search.top_products(table, table.where("id = 1"), 2).orderBy("rank").collect()
    assert [(row["id"], row["score"]) for row in got] == [(2, big * big + 3), (3, big * big + 2)]


def shingles(text):
    words = (text or "").split()
    return Counter(tuple(words[at : at + 5]) for at in range(max(len(words) - 4, 1))) if words else Counter()


def test_signature_estimates_weighted_similarity():
    draw = random.Random(2)
    base = [f"w{draw.randint(0, 300)}" for _ in range(900)]
    for share in (0.0, 0.01, 0.05, 0.2):
        other = [word if draw.random() >= share else "new" + str(draw.random()) for word in base]
        a, b = shingles(" ".join(base)), shingles(" ".join(other))
        true = sum((a & b).values()) / sum((a | b).values())
        one, two = copies.signatures([copies.strips(" ".join(base)), copies.strips(" ".join(other))])
        assert abs((one == two).mean() - true) < 0.17


def test_texts_just_similar_enough_share_a_band():
    strips = np.random.default_rng(5).integers(0, 2**63, (4_000, 222)).astype(np.uint64)
    # 178 of 222 strips in common: a similarity of 0.802.
    one, two = (copies.bands(copies.signatures(list(side))) for side in (strips[:, :200], strips[:, 22:]))
    assert (one == two).any(axis=1).all()


def test_groups_equal_brute_force(spark):
    draw = random.Random(3)
    texts = []
    for _ in range(40):
        words = [f"w{draw.randint(0, 5000)}" for _ in range(draw.choice([3, 60, 400]))]
        texts.append(" ".join(words))
        for _ in range(draw.choice([0, 0, 1, 4])):
            changed = list(words)
            for _ in range(draw.choice([0, 1, 2])):
                changed[draw.randrange(len(words))] = "other"
            texts.append(" ".join(changed))
    rows = [(at, text, "x") for at, text in enumerate(texts)]
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, " \n", "x"), (1002, " \n", "x"), (None, texts[0], "x"), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string").repartition(3)
    got = copies.group_copies(docs)
    assert got.count() == len(rows)

    sets, parent = [shingles(text) for text in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = sum((sets[a] & sets[b]).values())
            if both >= 0.8 * (sum(sets[a].values()) + sum(sets[b].values()) - both):
                low, high = sorted((parent[a], parent[b]))
                parent = [low if root == high else root for root in parent]
    found = {row["doc_id"]: row["class_id"] for row in got.where("doc_id BETWEEN 1 AND 999").collect()}
    start = {root for at, root in enumerate(parent) if at == 0}
    assert {at: found[at] for at in found if parent[at] not in start} == {
        at: parent[at] for at in found if parent[at] not in start
    }
    assert {row["class_id"] for row in got.where("doc_id >= 1000").collect()} == {1000, 1001, 1002}

    kept = copies.keep_one_copy(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(parent)) + 3
    assert copies.keep_one_copy(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [1_024, 7])
def test_copies_that_differ_from_the_smallest_are_linked(spark, monkeypatch, tile):
    monkeypatch.setattr(copies, "TILE_TEXTS", tile)
    draw = random.Random(4)
    base = [f"w{at}" for at in range(100)]
    texts = [" ".join(base)]
    for at in range(40):
        changed = list(base)
        for place in draw.sample(range(5, 95, 10), 2):
            changed[place] = f"other{at}"
        texts.append(" ".join(changed))
    # Each copy is similar to the first text, and hardly any two copies are similar.
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row["class_id"] for row in copies.group_copies(docs).collect()} == {0}


def test_texts_around_a_hub_are_compared_once_for_all_bands(spark):
    # Ten texts share 30 bands with the first one, and one of them is not similar to it.
    sketches = spark.createDataFrame([(bytes([at]), list(range(30))) for at in range(11)], "key binary, bands array<long>")
    links = copies.candidate_links(sketches)
    sizes = links.select("a").union(links.select("b")).distinct().selectExpr("a AS key", "80 AS size")
    assert copies.dealt_around_hubs(links, links.where("a != X'05'"), sizes).count() == 11
    assert copies.dealt_around_hubs(links, links, sizes).count() == 0


def test_spanning_links_connect_what_all_pairs_connect(monkeypatch):
    monkeypatch.setattr(copies, "CHUNK_CELLS", 64)
    texts = [copies.strips(text) for text in ("a b c d e f g h i j", "z", "a b c d e f g h i k", "x b c d e f g h i k", "z z")]
    assert copies.spanning_links(texts, 0.7) == [(0, 2), (2, 3)]


def test_one_copy_of_a_group_around_a_larger_text_is_kept(spark):
    base = [f"w{at}" for at in range(100)]
    texts = [base, *([*base[:at], f"other{at}", *base[at + 1 :]][: 100 - at % 3] for at in range(5, 95, 3))]
    docs = spark.createDataFrame([(at, " ".join(words)) for at, words in enumerate(texts)], "doc_id long, text string")
    assert [row["doc_id"] for row in copies.keep_one_copy(docs, similarity=0.88).collect()] == [0]
