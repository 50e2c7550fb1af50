"""Classifiers hold up on documents they never saw, and odd rows get a defined score."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from reelclean.llm import boosted_rules, quality, toxicity
from reelclean.llm.text_statistics import COUNTS, count, document_statistics

WORDS = [a + b + c for a in ("ba", "do", "ri", "lu") for b in ("n", "mi", "ska", "to") for c in ("", "r", "le", "ne")]


def prose(draw: random.Random, words: int) -> str:
    return "\n".join(" ".join(draw.choices(WORDS, k=12)).capitalize() + "." for _ in range(words // 12))


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose, junk and insults with labels, some of them null or repeated."""
    draw, rows, labels = random.Random(5), [], []
    for doc in range(900):
        text, good, toxic = prose(draw, 120), doc % 4 != 0, doc % 5 == 0
        if not good:
            text = " ".join(word + "$$$" for word in text.upper().split()) if doc % 8 else "spam spam " * 60
        if toxic:
            text += f" You {draw.choice(['blockhead', 'nincompoop', 'dimwit'])}!"
        rows.append((doc, text, "x"))
        labels.append((doc, int(good), int(toxic)))
    rows += [(2000, None, "x"), (2001, "", "x"), (2002, "a " * 40_000, "x"), (None, "word", "x"), (1, rows[1][1], "x")]
    labels += [(None, 1, 1), (3000, None, None), (1, 1, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def held_out(doc: int, folds: int = 4) -> bool:
    return zlib.crc32(str(doc).encode()) % folds == 2


def test_counts_match_plain_python():
    draw = random.Random(1)
    for text in [None, "", " \n", "one two", "a b c d e a b c d e", "x\n x\nx\n\n", *(
        " ".join(draw.choices("abc#*", k=draw.randint(1, 40))) for _ in range(200)
    ), "ä#b\t|c\x0bd\x1ce f"]:
        got = dict(zip(COUNTS, count(text)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[at : at + 5]) for at in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {at + i for at, window in enumerate(windows) if often[window] > 1 for i in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert got["n_words"] == len(words)
        assert got["word_chars"] == sum(map(len, words))
        assert got["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got["n_repeat_words"] == len(repeated)
        assert got["n_dup_lines"] == len(lines) - len(set(lines))


def test_quality_on_held_out_documents(corpus):
    docs, labels = corpus
    scores = quality.score_quality(docs, labels).toPandas()
    assert len(scores) == docs.count() and scores.score.between(0, 1).all()
    unseen = scores[scores.held_out & (scores.doc_id < 900)]
    assert len(unseen) > 100
    assert ((unseen.score >= 0.7) == (unseen.doc_id % 4 != 0)).mean() > 0.98
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert kept.where("doc_id % 4 != 0 AND doc_id < 900").count() >= 0.98 * 676


def test_quality_without_labels(corpus):
    docs, labels = corpus
    assert {row["score"] for row in quality.score_quality(docs, labels.limit(0)).collect()} == {1.0}
    assert quality.keep_good(docs, labels.limit(0)).count() == docs.count()
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_isotonic_is_sorted_and_keeps_the_mean():
    values, weights = np.array([0.1, 0.5, 0.3, 0.2, 0.9]), np.array([1.0, 2, 1, 3, 1])
    fitted = quality.isotonic(values, weights)
    assert (np.diff(fitted) >= 0).all()
    assert np.isclose(fitted @ weights, values @ weights)


def test_toxicity_on_held_out_documents(corpus):
    docs, labels = corpus
    scores = toxicity.score_toxicity(docs, labels).toPandas()
    assert len(scores) == docs.count() and scores.score.between(0, 1).all()
    unseen = scores[scores.held_out & (scores.doc_id < 900)]
    assert ((unseen.score >= 0.3) == (unseen.doc_id % 5 == 0)).mean() > 0.98
    assert set(scores[scores.doc_id.isin([2000, 2001])].score < 0.3) == {True}
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id % 5 != 0 AND doc_id < 900").count() >= 0.98 * 720


def test_toxicity_without_toxic_labels(corpus):
    docs, labels = corpus
    assert {row["score"] for row in toxicity.score_toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.limit(0), labels.limit(0)).count() == 0


def test_rules_on_held_out_documents(corpus):
    docs, labels = corpus
    verdicts = boosted_rules.judge_documents(docs, labels).toPandas()
    unseen = verdicts[verdicts.doc_id.map(lambda d: d < 900 and held_out(int(d)))]
    assert (unseen.kept == (unseen.doc_id % 4 != 0)).mean() > 0.98
    assert (verdicts.base_failed == ((verdicts.n_words < 10) | (100 * verdicts.n_repeat_words > 20 * verdicts.n_words))).all()
    assert not verdicts[verdicts.base_failed].kept.any()
    limits_only = boosted_rules.judge_documents(docs, labels.limit(0)).toPandas()
    assert (limits_only.kept == ~limits_only.base_failed).all()


def test_rules_keep_their_directions():
    random_ = np.random.default_rng(2)
    x = random_.random((2000, len(boosted_rules.DIRECTIONS)))
    label = (x[:, 2] + 0.5 * random_.random(2000) > 0.8).astype(float)  # more symbols look better here
    forest = boosted_rules.grow(x, label)
    for feature, direction in enumerate(boosted_rules.DIRECTIONS):
        if direction:
            more = x[:300].copy()
            more[:, feature] += 0.3
            assert (forest.score(more) <= forest.score(x[:300]) + 1e-12).all()


def test_statistics_carry_no_other_columns(corpus):
    docs, _ = corpus
    assert document_statistics(docs).columns == ["doc_id", *COUNTS]
