"""Text likelihood and preference formatting."""

import math
import random
import zlib
from collections import Counter

import numpy as np

from reelclean.llm.preference_format import format_preferences, gather_messages
from reelclean.llm.phrase_tree import PhraseTree
from reelclean.llm.suffix_tree import BYTES, SuffixTree
from reelclean.llm.text_likelihood import score_texts

MESSAGES = "array<struct<role: string, text: string>>"


def small_tree():
    draw = random.Random(6)
    words = list({"".join(draw.choices(["th", "er", "an", "ing"], k=draw.randint(1, 4))).encode() for _ in range(200)})
    counts = np.array([draw.randint(1, 50) for _ in words], float)
    tree = SuffixTree()
    for level in range(5):
        keys, sums = tree.longer_contexts(words, counts)
        if level:
            tree.add_level(keys, sums, counts.sum())
        else:
            tree.add_root(keys, sums)
    return tree


def test_every_state_is_a_distribution():
    tree = small_tree()
    assert len(tree.shorter) > 5

    def chance(state, symbol):
        at = np.searchsorted(tree.keys, state * BYTES + symbol)
        if at < len(tree.keys) and tree.keys[at] == state * BYTES + symbol:
            return tree.chances[at]
        return 10 ** tree.missing[state] * chance(tree.shorter[state], symbol)

    for state in range(len(tree.shorter)):
        assert math.isclose(sum(chance(state, symbol) for symbol in range(BYTES)), 1, abs_tol=1e-9)


def test_likely_words_score_higher():
    likely, unlikely = small_tree().score([b"thering", b"qzxkwvj"])
    assert likely > unlikely + 5


def test_words_without_a_longer_context_give_the_same_types():
    keys, counts = small_tree().longer_contexts([b"q"], np.ones(1))
    assert (len(keys), keys.dtype, counts.dtype) == (0, np.int64, float)


def test_likelihood_of_texts(spark):
    draw = random.Random(7)
    rows = [(at, " ".join(draw.choices(["The", "and", "rare" + str(at), "of,"], k=30)), "x") for at in range(80)]
    rows += [(500, None, "x"), (501, "", "x"), (None, "the", "x"), (3, rows[3][1], "x"), (502, "a " * 30_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    got = score_texts(docs, most_common=3).toPandas()
    assert len(got) == len(rows)

    tokens = lambda text: (text or "").lower().split() + [None]
    held = lambda doc: doc is not None and zlib.crc32(str(doc).encode()) % 7 == 2
    seen = Counter(token for doc, text, _ in rows if not held(doc) for token in tokens(text))
    total = sum(seen.values())
    for doc, text, _ in rows:
        row = got[got.doc_id.isna() if doc is None else got.doc_id == doc].iloc[0]
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens(text))
        assert (row.n_tokens, row.train_tokens, row.held_out) == (len(tokens(text)), total, held(doc))
        assert row.n_known == sum(t in seen for t in tokens(text))
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0
    assert score_texts(docs.limit(0)).count() == 0


def test_earlier_words_change_the_likelihood(spark):
    # Made-up text: after "red" comes "fox" and after "big red" comes "bus", among words in any order.
    draw = random.Random(8)
    parts = ["red fox", "big red bus", "fox", "bus", "big", "one", "two", "six"]
    rows = [(at, " ".join(draw.choices(parts, k=40))) for at in range(300)]
    rows += [(1000 + at, text) for at, text in enumerate(["one red fox", "one fox red", "big red bus", "big red fox"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {row["doc_id"]: row for row in score_texts(docs).where("doc_id >= 1000").collect()}
    assert math.isclose(got[1000]["base_score"], got[1001]["base_score"])
    assert got[1000]["score"] > got[1001]["score"] + 0.5
    assert got[1002]["score"] > got[1003]["score"] + 0.5


def test_contexts_of_words_equal_a_plain_count():
    draw = np.random.default_rng(9)
    sizes = draw.integers(1, 60, 400)
    words = draw.integers(0, 6, sizes.sum())
    for at in range(2, len(words)):
        if words[at - 1] == 1 and draw.random() < 0.9:
            words[at] = 2 if words[at - 2] == 3 else 4
    texts = [part.tolist() for part in np.split(words, np.cumsum(sizes)[:-1])]
    root = np.log10([0.2, 0.2, 0.2, 0.1, 0.1])  # the sixth word has no number of its own
    least, total, tree = 5, len(words), PhraseTree(root)
    while True:
        keys, counts = np.unique(tree.longer_phrases(words, sizes), return_counts=True)
        if tree.levels == 3 or not tree.add_level(keys[counts >= least], counts[counts >= least].astype(float), total):
            break
    assert tree.levels >= 2

    known = {}

    def chance(context, word):
        while context not in known and context:
            context = context[1:]
        if not context:
            return 10 ** root[word] if word < 5 else 0.2
        often, left = known[context]
        return often[word] if word in often else left * chance(context[1:], word)

    for length in range(1, tree.levels + 1):
        after = {}
        for text in texts:
            for at in range(length, len(text)):
                after.setdefault(tuple(text[at - length : at]), Counter())[text[at]] += 1
        found = {}
        for context, nexts in after.items():
            often = {word: n for word, n in nexts.items() if n >= least and word < 5}
            if 5 in context or not often or length > 1 and context[1:] not in known:
                continue
            size, kinds = sum(nexts.values()), len(often)
            before = {word: chance(context[1:], word) for word in often}
            rest, open_ = size - sum(often.values()), 1 - sum(before.values())
            told = sum(n * math.log(n / size / before[word]) for word, n in often.items())
            told += rest * math.log(rest / size / open_) if rest else 0
            if told > kinds * math.log(total):
                chances = {word: (n + kinds * before[word]) / (size + kinds) for word, n in often.items()}
                found[context] = chances, (1 - sum(chances.values())) / open_
        known.update(found)
    assert len(known) == len(tree.contexts) - 1
    # The chances after a known context sum to one over all words.
    assert all(math.isclose(sum(chance(context, word) for word in range(6)), 1) for context in known)
    alone = lambda word: 10 ** root[word] if word < 5 else 0.2
    expected = [
        sum(math.log10(chance(tuple(text[max(at - 3, 0) : at]), word) / alone(word)) for at, word in enumerate(text))
        for text in texts
    ]
    assert np.allclose(tree.text_gains(words, sizes), expected)


def test_preference_pairs_share_their_prompt(spark):
    # Made-up chat turns.
    talk = lambda *texts: [(("user", "assistant")[at % 2], text) for at, text in enumerate(texts)]
    rows = [
        (1, talk("a", "b", "c", "d"), talk("a", "b", "c", "e", "f", "g"), "x"),
        (2, talk("a"), talk("a"), "x"),
        (3, None, talk("q", "r"), "x"),
        (4, talk("a", "b"), talk("a"), "x"),
        (None, talk("a", None), talk("a", None, "c"), "x"),
    ]
    pairs = spark.createDataFrame(rows, f"id long, chosen {MESSAGES}, rejected {MESSAGES}, prompt string")
    got = {row["id"]: row for row in format_preferences(pairs.na.fill("", ["prompt"]), "id").collect()}
    assert [got[at]["prompt_turns"] for at in (1, 2, 3, 4)] == [3, 1, 0, 1]
    assert got[1]["prompt"] == "<|user|>\na<|end|>\n<|assistant|>\nb<|end|>\n<|user|>\nc<|end|>\n"
    assert got[1]["chosen"] == "<|assistant|>\nd<|end|>\n"
    trained = [got[1]["rejected"][start:end] for start, end in got[1]["rejected_spans"]]
    assert trained == ["e<|end|>\n", "g<|end|>\n"]
    assert (got[2]["chosen"], got[2]["rejected"], got[4]["rejected"]) == ("", "", "")


def test_messages_in_turn_order(spark):
    # Made-up chat turns, one repeated and some with nulls.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, None, None), (None, 0, "user", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {row["conv_id"]: [tuple(m) for m in row["messages"]] for row in gather_messages(turns).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b")], 2: [("", "")]}
