"""Catalog parse jobs against a brute-force re-derivation in plain Python, record by record."""

import datetime as dt
import json
import re

import duckdb
import pytest

from reelclean.functions import text as T
from reelclean.plans import catalog
from reelclean.plans import film_rules as R

MONEY = f"({T.MONEY_WORDS})|({T.MONEY_DIGITS})"
DATES = "|".join(f"({f})" for f in T.DATE_FORMS)


def as_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, list):
        return " ".join(x if isinstance(x, str) else json.dumps(x) for x in v if x is not None)
    return None


def money(v, range_pattern, citations=False):
    t = as_text(v)
    if t is None:
        return (None, None)
    t = re.sub(range_pattern, "$", t)
    if citations:
        t = re.sub(T.CITATION, "", t)
    m = re.search(MONEY, t, flags=re.IGNORECASE)
    if not m:
        return (None, None)
    if m.group(1) is not None:
        g = m.group(1)
        scale = 1e6 if "m" in g.lower() else 1e9
        try:
            return (float(re.sub(r"\$|\s|[a-zA-Z]", "", g)) * scale, "W")
        except ValueError:
            return (None, "W")
    try:
        return (float(re.sub(r"\$|,|\s", "", m.group(2))), "D")
    except ValueError:
        return (None, "D")


def release(v):
    t = as_text(v)
    if t is None:
        return (None, None)
    m = re.search(DATES, t)
    if not m:
        return (None, None)
    form = next(i for i in range(1, 5) if m.group(i) is not None)
    g = re.sub(r"\s", " ", m.group(form))
    try:
        if form == 1:
            return (dt.datetime.strptime(g, "%B %d, %Y").date(), 1)
        if form == 2:
            return (dt.date(int(g[0:4]), int(g[5:7]), int(g[8:10])), 2)
        if form == 3:
            return (dt.datetime.strptime(g, "%B %Y").date(), 3)
        return (dt.date(int(g), 1, 1), 4)
    except ValueError:
        return (None, form)


def running(v):
    if v is None:
        return (None, None)
    t = as_text(v)
    if t is None:
        return (None, None)
    m = re.search(T.DURATION, t)
    if not m:
        return (0.0, None)
    if m.group(1) is not None:
        return (int(m.group(1)) * 60.0 + (int(m.group(2)) if m.group(2) else 0), "H")
    return (float(m.group(3)), "M")


def alias(rec, target):
    for k in R.ALIASES[target]:
        if k in rec:
            return k
    return None


def films(path):
    out = []
    for seq, raw in duckdb.sql(f"select page_seq, record from read_parquet('{path}/film_pages.parquet')").fetchall():
        try:
            rec = json.loads(raw)
        except ValueError:
            continue
        if not isinstance(rec, dict):
            continue
        if any(k in rec for k in R.DIRECTOR_KEYS) and R.LINK_KEY in rec and R.SERIES_KEY not in rec:
            out.append((seq, rec))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_parses_match_bruteforce(spark, data_dir, sf):
    d = f"{data_dir}/{sf}"
    recs = films(d)
    expected = {
        "box": {s: money(r.get("Box office"), T.RANGE_BOX_OFFICE) for s, r in recs},
        "budget": {s: money(r.get("Budget"), T.RANGE_BUDGET) for s, r in recs},
        "budget_nc": {s: money(r.get("Budget"), T.RANGE_BUDGET, True) for s, r in recs},
        "release": {s: release(r.get(alias(r, "Release date")) if alias(r, "Release date") else None) for s, r in recs},
        "running": {s: running(r.get(alias(r, "Running time")) if alias(r, "Running time") else None) for s, r in recs},
    }
    jobs = {
        "box": catalog.box_office_parse,
        "budget": catalog.budget_parse,
        "budget_nc": catalog.budget_parse_no_citations,
        "release": catalog.release_date_parse,
        "running": catalog.running_time_parse,
    }
    for name, job in jobs.items():
        got = {r[0]: (r[1], r[2]) for r in job(spark, d).collect()}
        assert got.keys() == expected[name].keys(), name
        bad = {k: (got[k], expected[name][k]) for k in got if got[k] != expected[name][k]}
        assert not bad, (name, list(bad.items())[:5])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_alias_sources_match_bruteforce(spark, data_dir, sf):
    d = f"{data_dir}/{sf}"
    expected = {s: tuple(alias(r, t) for t in R.ALIAS_REPORT_NAMES) for s, r in films(d)}
    got = {r[0]: tuple(r[1:]) for r in catalog.alias_key_merge(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_records_read_and_quarantine(spark, data_dir, sf):
    d = f"{data_dir}/{sf}"
    good, bad = {}, set()
    for seq, raw in duckdb.sql(f"select page_seq, record from read_parquet('{d}/film_pages.parquet')").fetchall():
        try:
            rec = json.loads(raw)
        except ValueError:
            rec = None
        if isinstance(rec, dict):
            good[seq] = (len(rec), sorted(rec))
        else:
            bad.add(seq)
    got = {r[0]: (r[1], list(r[2])) for r in catalog.catalog_records_read(spark, d).collect()}
    assert got == good
    assert {r[0] for r in catalog.catalog_quarantine(spark, d).collect()} == bad
