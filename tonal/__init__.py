"""tonal: a PySpark engine that measures the tone of published political articles.

Landed fetch responses (JSON search APIs, RSS feeds, an aggregator feed plus downloaded
publisher pages) become one canonical raw article table.  Raw sightings are loaded
incrementally into a bronze layer with per-outlet watermarks and keep-the-newest
deduplication, unified into silver, scored once per link by a pluggable tone model, and
reported as average tone per outlet and per day (gold).  Freshness and data-quality
checks gate the stages.

Every operator is a plain ``DataFrame -> DataFrame`` function planned by Catalyst; the
named jobs in :mod:`tonal.plans.jobs` wire them to tables.
"""

__version__ = "0.1.0"
