"""Every report against plain Python over the rows it is made from."""

import json
import re
import time
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from reelclean.plans import catalog, metadata, ratings, reconcile, tables
from reelclean.plans import film_rules as R


def rows_of(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def same(got, expected):
    """Equal rows in any order, numbers rounded."""
    def plain(row):
        return repr([round(v, 6) if isinstance(v, float) else v for v in row])

    assert sorted(map(plain, (tuple(row) for row in got.collect()))) == sorted(map(plain, expected))


class Inputs:
    def __init__(self, spark, folder):
        self.folder = folder
        self.pages = sorted((row["page_seq"], row["record"]) for row in tables.pages(spark, folder).collect())
        self.records = {}
        for seq, text in self.pages:
            try:
                record = json.loads(text)
            except ValueError:
                continue
            if isinstance(record, dict):
                self.records[seq] = record
        self.films = {
            seq: r for seq, r in self.records.items()
            if ("Director" in r or "Directed by" in r) and "imdb_link" in r and "No. of episodes" not in r
        }
        self.kept = {}
        for seq, record in self.films.items():
            self.kept.setdefault(self.key(record), (seq, record))
        self.catalog = rows_of(catalog.catalog_clean(spark, folder))
        self.raw_metadata = rows_of(tables.metadata(spark, folder))
        self.metadata = rows_of(metadata.metadata_clean(spark, folder))
        self.movies = rows_of(reconcile.films_reconcile(spark, folder))
        self.ratings = [r for r in rows_of(tables.ratings(spark, folder)) if None not in (r["movieId"], r["rating"])]
        self.joined = [(c, m) for c in self.catalog for m in self.metadata if c["imdb_id"] == m["imdb_id"]]
        self.bad = [
            (c, m) for c, m in self.joined
            if c["release_date"] and m["release_date"]
            and str(c["release_date"]) > "1996-01-01" and str(m["release_date"]) < "1965-01-01"
        ]

    @staticmethod
    def key(record):
        found = re.search(r"tt[0-9]{7}", record["imdb_link"] or "")
        return found and found[0]


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return Inputs(spark, f"{data_dir}/odd")


def test_key_presence(spark, data):
    total = len(data.records)
    cells = defaultdict(list)
    for record in data.records.values():
        for key, value in record.items():
            cells[key].append(value)
    same(catalog.catalog_key_presence(spark, data.folder), [
        (key, len(v), v.count(None), sum(isinstance(x, list) for x in v), total) for key, v in cells.items()
    ])


def canonical(record):
    """The record after alias renaming, without alternative titles."""
    out = {k: v for k, v in record.items() if k not in R.ALT_TITLE_KEYS}
    for target, sources in R.ALIASES.items():
        present = [key for key in sources if key in out]
        values = {key: out.pop(key) for key in present}
        if present:
            out[target] = values[present[0]]
    return out


def test_sparse_columns(spark, data):
    filled, fields = Counter(), set()
    for key, (_, record) in data.kept.items():
        cells = canonical(record) | {"imdb_id": key}
        cells["alt_titles"] = [k for k in record if k in R.ALT_TITLE_KEYS] or None
        fields |= {k for k in cells if k not in ("imdb_id", "alt_titles") or cells[k]}
        filled.update(k for k, v in cells.items() if v is not None)
    rows = len(data.kept)
    expected = [(f, rows, rows - filled[f], rows - filled[f] < 0.9 * rows) for f in fields]
    same(catalog.sparse_column_report(spark, data.folder), expected)
    stored = rows_of(catalog.catalog_drop_sparse_columns(spark, data.folder))
    assert Counter(cell["field"] for cell in stored) == {f: n - missing for f, n, missing, kept in expected if kept}
    values = {(cell["page_seq"], cell["field"]): cell["value"] for cell in stored}
    for seq, record in data.kept.values():
        titles = {k: record[k] for k in R.ALT_TITLE_KEYS if k in record}
        if titles and (seq, "alt_titles") in values:
            assert json.loads(values[seq, "alt_titles"]) == titles
        if isinstance(record.get("title"), str):
            assert values[seq, "title"] == record["title"]


def test_unkeyed_and_unmatched_films(spark, data):
    text = lambda value: value if isinstance(value, str) else None
    same(catalog.catalog_unkeyed_records(spark, data.folder), [
        (seq, text(r.get("title")), text(r["imdb_link"])) for seq, r in data.films.items() if not data.key(r)
    ])
    keys = {m["imdb_id"] for m in data.metadata}
    same(reconcile.catalog_unmatched_films(spark, data.folder), [
        (c["imdb_id"], c["page_seq"], c["title"]) for c in data.catalog if c["imdb_id"] not in keys
    ])


def test_type_violations(spark, data):
    expected = []
    for seq, record in data.films.items():
        for field in ("Box office", "Budget", "Language", "Release date", "Running time"):
            value = canonical(record).get(field)
            if value is not None and not isinstance(value, str):
                kind = "array" if isinstance(value, list) else "object" if isinstance(value, dict) else (
                    "boolean" if isinstance(value, bool) else "number")
                expected.append((seq, field, kind, len(value) if kind == "array" else None))
    same(catalog.catalog_type_violations(spark, data.folder), expected)


def joined_text(value):
    return value if isinstance(value, str) else " ".join(v for v in value if v is not None) if isinstance(value, list) else None


def test_running_time_residue(spark, data):
    expected = []
    for seq, record in data.films.items():
        value = joined_text(canonical(record).get("Running time"))
        if value is not None and not re.fullmatch(r"[0-9]*\s*minutes", value, re.IGNORECASE):
            expected.append((seq, value, bool(re.match(r"[0-9]*\s*m", value, re.IGNORECASE))))
    got = catalog.running_time_residue(spark, data.folder)
    same(got.drop("form"), expected)
    forms = {row["page_seq"]: row["form"] for row in catalog.running_time_parse(spark, data.folder).collect()}
    assert all(row["form"] == forms[row["page_seq"]] for row in got.collect())


def test_money_residue_and_form_coverage(spark, data):
    residue = rows_of(catalog.money_pattern_residue(spark, data.folder))
    coverage = {(r["field"], r["form"]): r["values"] for r in rows_of(catalog.parse_form_coverage(spark, data.folder))}
    for name, field, job in (("Box office", "box_office", catalog.box_office_parse), ("Budget", "budget", catalog.budget_parse)):
        texts = {seq: joined_text(r.get(name)) for seq, r in data.films.items()}
        forms = {row["page_seq"]: row["form"] for row in job(spark, data.folder).collect()}
        unread = {seq for seq, text in texts.items() if text is not None and forms[seq] is None}
        assert {r["page_seq"] for r in residue if r["field"] == name} == unread
        assert {form: n for (f, form), n in coverage.items() if f == field} == Counter(
            forms[seq] or "none" for seq, text in texts.items() if text is not None
        )


def test_record_slice_and_tail(spark, data):
    ranked = [(at, seq, text) for at, (seq, text) in enumerate(data.pages)]
    same(catalog.catalog_record_slice(spark, data.folder), ranked[100:120])
    same(catalog.catalog_record_tail(spark, data.folder), ranked[-5:])


def test_metadata_reports(spark, data):
    kept = [row for row in data.raw_metadata if row["adult"] == "False"]
    shapes = {"id": r"-?\d+", "budget": r"-?\d+", "vote_count": r"\d+(\.0)?", "release_date": r"\d{4}-\d\d-\d\d"}
    for row in metadata.metadata_cast_failures(spark, data.folder).collect():
        cells = [r[row["column_name"]] for r in kept if r[row["column_name"]] is not None]
        shape = shapes.get(row["column_name"], r"-?\d*\.?\d*([eE][-+]?\d+)?")
        failed = [cell for cell in cells if not re.fullmatch(shape, cell, re.ASCII)]
        assert (row["non_null"], row["failed"], row["example"]) == (len(cells), len(failed), min(failed, default=None))
    groups = defaultdict(list)
    for row in kept:
        groups[row["imdb_id"]].append(row)
    same(metadata.metadata_duplicate_keys(spark, data.folder), [
        (key, len(rows), len({r["id"] for r in rows} - {None}), all(r == rows[0] for r in rows))
        for key, rows in groups.items() if key is not None and len(rows) > 1
    ])
    same(metadata.metadata_missing_keys(spark, data.folder), [
        (r["id"], r["imdb_id"], r["title"]) for r in kept if not (r["imdb_id"] or "").strip()
    ])
    for row in metadata.metadata_cardinality_profile(spark, data.folder).collect():
        distinct = len({r[row["column_name"]] for r in data.metadata} - {None})
        assert (row["distinct_values"], row["not_two"]) == (distinct, distinct != 2)


PAIRS = {"title": ("title", "title"), "release_date": ("release_date", "release_date"), "runtime": ("running_time", "runtime"),
         "budget": ("budget", "budget"), "revenue": ("box_office", "revenue")}


def test_source_comparisons(spark, data):
    same(reconcile.source_mismatches(spark, data.folder), [
        (c["imdb_id"], c["page_seq"], m["id"], pair)
        for c, m in data.joined for pair, (x, y) in PAIRS.items() if c[x] is None or c[x] != m[y]
    ])
    good = [pair for pair in data.joined if pair not in data.bad]
    expected = []
    for field in ("runtime", "budget", "revenue"):
        zeros = [c[PAIRS[field][0]] for c, m in good if m[field] == 0]
        empty = sum(m[field] is None for _, m in good)
        expected.append((field, len(good), empty, len(zeros), len(zeros) - zeros.count(None), zeros.count(None)))
    same(reconcile.sentinel_fill_report(spark, data.folder), expected)
    keys = [{row["imdb_id"] for row in side} for side in (data.catalog, data.metadata)]
    same(reconcile.source_match_summary(spark, data.folder), [(
        len(data.catalog), len(data.metadata), len(data.joined), len(data.bad), len(data.movies),
        sum(c["imdb_id"] not in keys[1] for c in data.catalog), sum(m["imdb_id"] not in keys[0] for m in data.metadata),
    )])


def test_pair_density(spark, data):
    expected = []
    for pair in ("runtime", "budget", "revenue", "release_date"):
        x, y = PAIRS[pair]
        if pair == "release_date":
            points = [(c[x].toordinal(), m[y].toordinal()) for c, m in data.joined if c[x] and m[y]]
        else:
            points = [(c[x] or 0, m[y] or 0) for c, m in data.joined]
        def place(values):
            low, high = min(values), max(values)
            return [min(9, int(10 * (v - low) // (high - low))) if high > low else 0 for v in values]
        bins = Counter(zip(place([p[0] for p in points]), place([p[1] for p in points])))
        expected += [(pair, a, b, n) for (a, b), n in bins.items()]
    same(reconcile.source_pair_density(spark, data.folder), expected)


def test_language_reports(spark, data):
    values = Counter()
    for movie in data.movies:
        value = data.kept[movie["imdb_id"]][1].get("Language")
        values[tuple(value) if isinstance(value, list) else value] += 1
    same(reconcile.language_value_counts(spark, data.folder), [
        (v if isinstance(v, str) else None, list(v) if isinstance(v, tuple) else None, n) for v, n in values.items()
    ])
    counts = Counter(movie["original_language"] for movie in data.movies)
    same(reconcile.original_language_counts(spark, data.folder), list(counts.items()))
    order = sorted((item for item in counts.items() if item[0] is not None), key=lambda item: (-item[1], item[0]))
    same(reconcile.top_original_languages(spark, data.folder), [(at + 1, *item) for at, item in enumerate(order[:5])])
    per_film = defaultdict(list)
    for row in data.ratings:
        per_film[row["movieId"]].append(row["rating"])
    expected = []
    for language, films in counts.items():
        values = [v for m in data.movies if m["original_language"] == language for v in per_film.get(m["kaggle_id"], [])]
        expected.append((language, films, len(values), fmean(values) if values else None))
    same(ratings.language_rating_summary(spark, data.folder), expected)


def test_film_reports(spark, data):
    credits = [
        (m["imdb_id"], m["kaggle_id"], role, at, person)
        for m in data.movies for role in reconcile.CREDIT_ROLES
        for at, person in enumerate(m[role] or []) if person is not None
    ]
    same(reconcile.movies_credit_people(spark, data.folder), credits)
    directed = defaultdict(list)
    for movie in data.movies:
        for person in movie["director"] or []:
            directed[person].append(movie)
    average = lambda values: fmean(values) if values else None
    same(reconcile.director_film_counts(spark, data.folder), [
        (person, len({m["imdb_id"] for m in films} - {None}), len(films),
         average([m["vote_average"] for m in films if m["vote_average"] is not None]))
        for person, films in directed.items() if person is not None
    ])
    years = defaultdict(list)
    for movie in data.movies:
        years[movie["release_date"] and movie["release_date"].year].append(movie)
    expected = []
    for year, films in years.items():
        known = {field: [m[field] for m in films if m[field] and m[field] > 0] for field in ("budget", "revenue", "runtime")}
        expected.append((year, len(films), len(known["budget"]), average(known["budget"]),
                         float(sum(known["revenue"])) if known["revenue"] else None, average(known["runtime"])))
    same(reconcile.release_year_summary(spark, data.folder), expected)


def test_rated_films(spark, data):
    per_film = defaultdict(list)
    for row in data.ratings:
        per_film[row["movieId"]].append(row["rating"])
    same(ratings.films_without_ratings(spark, data.folder), [
        (m["imdb_id"], m["kaggle_id"], m["title"]) for m in data.movies if m["kaggle_id"] not in per_film
    ])
    best = sorted((-fmean(v), -len(v), film) for film, v in per_film.items() if len(v) >= 50)[:20]
    titles = defaultdict(list)
    for movie in data.movies:
        if movie["title"] is not None:
            titles[movie["kaggle_id"]].append(movie["title"])
    same(ratings.top_rated_films(spark, data.folder), [
        (at + 1, film, min(titles[film], default=None), -n, -mean) for at, (mean, n, film) in enumerate(best)
    ])
    rated = {f"rating_{row['rating']}" for row in data.ratings}
    wide = ratings.film_rating_counts(spark, data.folder)
    assert set(wide.columns[31:]) == rated
    for row in wide.collect():
        for column in rated:
            assert row[column] == per_film.get(row["kaggle_id"], []).count(float(column[7:]))


def test_validation_splits_every_row(spark, data):
    rejected = ratings.ratings_row_validation(spark, data.folder).count()
    accepted = spark.table(f"{ratings.CHECKED_DATABASE}.ratings").count()
    assert rejected > 0 and rejected + accepted == tables.ratings(spark, data.folder).count()


def test_first_range_and_scrape_changes(spark, data):
    texts = sorted((seq, joined_text(r.get("Box office"))) for seq, r in data.films.items())
    same(catalog.first_box_office_range(spark, data.folder), [(s, t) for s, t in texts if t and "-" in t][:1])
    expected, last = [], {}
    for seq, record in data.films.items():
        key = data.key(record)
        if key in last:
            before, old = last[key]
            for name in {*record, *old}:
                if name not in old or name not in record or old[name] != record[name]:
                    change = "added" if name not in old else "removed" if name not in record else "changed"
                    expected.append((key, seq, before, name, change))
        if key:
            last[key] = seq, record
    got = catalog.catalog_scrape_changes(spark, data.folder)
    same(got.drop("old_value", "new_value"), expected)
    for row in got.collect():
        value = data.records[row["page_seq"]].get(row["key_name"])
        assert row["new_value"] == value if value is None or isinstance(value, str) else json.loads(row["new_value"]) == value


def test_title_matches(spark, data):
    plain = lambda title: re.sub(r" ?\(film\)$", "", " ".join((title or "").lower().split())) or None
    keys, expected = {m["imdb_id"] for m in data.metadata} - {None}, []
    for seq, record in data.records.items():
        if not ("Director" in record or "Directed by" in record) or "No. of episodes" in record:
            continue
        if data.key({"imdb_link": record.get("imdb_link")}) in keys or not isinstance(record.get("title"), str):
            continue
        found = defaultdict(set)
        for m in data.metadata:
            if m["id"] is not None and m["release_date"] and m["release_date"].year == record.get("year"):
                if plain(m["title"]) and plain(m["title"]) == plain(record["title"]):
                    found[m["id"]].add(m["imdb_id"])
        expected += [(seq, i, min(k - {None}, default=None), record["title"], len(found)) for i, k in found.items()]
    same(reconcile.film_title_matches(spark, data.folder), expected)


def test_nested_values():
    read = lambda text, field="genres": [tuple(e.values()) for e in metadata.literal_entries(text, field)]
    assert read("[{'id': 3, 'name': \"It's \\u00e9\"}, {'name': None}]") == [(0, "3", "It's é"), (1, None, None)]
    assert read("[]") == read(None) == []
    assert read("cut off [{'id'") == read("3") == read("[1]") == [(None, None, None)]
    assert read("{'id': 1, 'name': 'x'}", "belongs_to_collection") == [(0, "1", "x")]


def test_genre_years(spark, data):
    genres = defaultdict(set)
    for row in metadata.metadata_nested_values(spark, data.folder).where("field = 'genres' AND name IS NOT NULL").collect():
        genres[row["kaggle_id"]].add(row["name"])
    assert len(genres) > 50
    groups = defaultdict(list)
    for row in data.ratings:
        for genre in genres.get(row["movieId"]) or {None}:
            groups[genre, time.gmtime(row["timestamp"]).tm_year].append(row)
    same(ratings.genre_yearly_ratings(spark, data.folder), [
        (genre, year, len(rows), len({r["movieId"] for r in rows}), len({r["userId"] for r in rows}), fmean(r["rating"] for r in rows))
        for (genre, year), rows in groups.items()
    ])
