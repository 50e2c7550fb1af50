"""Divergences equal a plain computation, and perfect hashes find exactly the terms they hold."""

import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np

from reelclean.llm import source_divergence as audit
from reelclean.llm import term_slots

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, least):
    documents, uses, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = [re.sub("[A-Z]+", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]
        documents[lang].update(set(found))
        uses[lang, source].update(found)
        uses[lang, None].update(found)
        groups.add((lang, source))
    result = set()
    for lang, source in groups:
        kept = [term for term, n in documents[lang].items() if n >= least]
        total = lambda name: sum(uses[lang, name][term] for term in kept)
        share = lambda name: {
            term: 1 + 10**9 * (uses[lang, name][term] + 2) // (total(name) + 2 * len(kept)) for term in kept
        }
        own, whole = share(source), share(None)
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        pairs = []
        for other in {name for of, name in groups if of == lang and name != source}:
            theirs = share(other)
            pairs.append((-sum(apart(own[term], theirs[term]) for term in kept), other))
        terms = [(-apart(own[t], whole[t]), t) for t in kept if uses[lang, source][t] and own[t] > whole[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
            result |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return result


def test_audit_equals_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(audit, "SHARD_TERMS", 25)
    monkeypatch.setattr(audit, "PASS_BYTES", 400)
    monkeypatch.setattr(audit, "BLOCK_SOURCES", 3)
    monkeypatch.setattr(audit, "COUNTED_TERMS", 150)
    draw = random.Random(8)
    words = [f"{a}{b}" for a in ("Ab", "ab", "é", "x", "語", "Éa") for b in ("", "q", "ä", "zz", "Mn", "k", "o", "w", "ff", "y")]
    rows = []
    for at in range(400):
        text = " ".join(draw.choices(words, [1 / (n + 1) for n in range(len(words))], k=draw.randint(0, 30)))
        rows.append((text.replace("q ", "q-3_"), draw.choice(["en", "en", "de", None]), draw.choice([None, *"abcdefg"])))
    rows += [(None, "en", "silent"), ("", "it", "a"), ("one", "it", "b"), ("solo", "fr", "a"), ("  ", "", "")] + rows[:5]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "text string, lang string, source string, item string")
    got = audit.audit_sources(docs.repartition(3))
    assert {tuple(row) for row in got.collect()} == plain_audit(rows, 10)
    assert got.count() == got.distinct().count()
    assert audit.audit_sources(docs.limit(0)).count() == 0


def test_hashes_hold_every_term_once():
    for count in (1, 2, 3, 50, 3000):
        known = [f"term{at}".encode() for at in range(count)]
        shards = -(-count // 1000)
        dealt = defaultdict(list)
        for term in known:
            dealt[crc32(term) % shards].append(term)
        slots = term_slots.TermSlots.of(shards, {at: term_slots.place_terms(part) for at, part in dealt.items()})
        asked = [b"other", *known, b"unknown"]
        at, places = slots.find(asked)
        assert at.tolist() == list(range(1, count + 1)) and sorted(places) == list(range(count))
        for row in slots.by_shard(places, np.arange(count)).to_pylist():
            part = dealt[row["shard"]]
            assert sorted(row["slots"]) == list(range(len(part)))
            assert sorted(known[number] for number in row["uses"]) == sorted(part) and row["total"] == sum(row["uses"])


def test_shares_stay_exact_for_large_counts():
    for uses, total in ((10**13, 3 * 10**13 + 7), (0, 4), (5, 7), (10**14 - 3, 10**14)):
        assert audit.shares(np.array([uses]), np.array([total]))[0] == 1 + 10**9 * (uses + 2) // total
