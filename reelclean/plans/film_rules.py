"""Rules of the film job: which keys mean what, and which values count.

These values must match the film data's conventions exactly (key names are
case- and space-sensitive), so they are stated here as plain text.
"""

from __future__ import annotations

# A record is a film when it names a director, has a link, and is not a TV
# series (series carry an episode count).
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"

# Alternative-title keys, folded into one map per record.
ALT_TITLE_KEYS = (
    "Also known as", "Arabic", "Cantonese", "Chinese", "French",
    "Hangul", "Hebrew", "Hepburn", "Japanese", "Literally",
    "Mandarin", "McCune–Reischauer", "Original title", "Polish",
    "Revised Romanization", "Romanized", "Russian",
    "Simplified", "Traditional", "Yiddish",
)

# Alias renames: canonical key -> source keys, highest priority first.  The
# two production-company aliases end with a space.
ALIASES = {
    "Writer(s)": ("Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"),
    "Release date": ("Released", "Release Date", "Original release", "Release date"),
    "Composer(s)": ("Theme music composer", "Music by", "Composer(s)"),
    "Producer(s)": ("Producer", "Produced by", "Producer(s)"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies ", "Production company(s)"),
    "Country": ("Country of origin", "Country"),
    "Director": ("Directed by", "Director"),
    "Distributor": ("Distributed by", "Distributor"),
    "Editor(s)": ("Edited by", "Editor(s)"),
    "Running time": ("Length", "Running time"),
}

# Output name of each canonical field in the alias report.
ALIAS_REPORT_NAMES = {
    "Writer(s)": "writer_key",
    "Release date": "release_key",
    "Composer(s)": "composer_key",
    "Producer(s)": "producer_key",
    "Production company(s)": "company_key",
    "Country": "country_key",
    "Director": "director_key",
    "Distributor": "distributor_key",
    "Editor(s)": "editor_key",
    "Running time": "running_time_key",
}

# Credit and origin fields carried as lists: output name -> canonical key.
LIST_FIELDS = {
    "director": "Director",
    "writers": "Writer(s)",
    "producers": "Producer(s)",
    "composers": "Composer(s)",
    "editors": "Editor(s)",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "distributor": "Distributor",
    "country": "Country",
    "based_on": "Based on",
}

# Free-text fields that are parsed.
BOX_OFFICE_KEY = "Box office"
BUDGET_KEY = "Budget"
LANGUAGE_KEY = "Language"
YEAR_KEY = "year"
RELEASE_KEY = "Release date"
RUNNING_TIME_KEY = "Running time"

# Metadata rows are kept only when the adult flag is exactly this text.
ADULT_KEEP = "False"
ADULT_ALLOWED = ("True", "False")

# Bad matches: the catalog says released after the first date while the
# metadata says released before the second.
BAD_MATCH_CATALOG_AFTER = "1996-01-01"
BAD_MATCH_METADATA_BEFORE = "1965-01-01"

# Half-star rating scale.
RATING_SCALE = tuple(x / 2 for x in range(1, 11))

# The 31 columns of the movies table, in order.
MOVIES_COLUMNS = (
    "imdb_id", "kaggle_id", "title", "original_title", "tagline",
    "belongs_to_collection", "wikipedia_url", "imdb_link", "runtime", "budget",
    "revenue", "release_date", "popularity", "vote_average", "vote_count",
    "genres", "original_language", "overview", "spoken_languages", "country",
    "production_companies", "production_countries", "distributor", "producers", "director",
    "starring", "cinematography", "editors", "writers", "composers",
    "based_on",
)
