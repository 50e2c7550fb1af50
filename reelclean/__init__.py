"""reelclean: Spark jobs that clean, reconcile, profile and load messy film data.

The library reads scraped infobox records (one JSON object per row), a film
metadata export whose cells are all text, and user ratings.  It turns them
into typed tables with native Spark expressions, reconciles the two film
sources, builds per-film rating distributions, reports on data quality and
loads the results into catalog or JDBC tables, in batch or as streams.

Layout:

* ``functions``  column expressions (text parsing, casts, time conversion)
* ``operators``  generic ``DataFrame -> DataFrame`` building blocks
* ``sources``    readers for records and dirty CSV, table sinks
* ``plans``      the film jobs, one function per report or load
* ``streaming``  Structured Streaming versions of the ratings and catalog loads
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
