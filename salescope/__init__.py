"""salescope: a PySpark sales analytics engine.

Turns raw order, product and territory tables into a sales star schema,
profiles its data quality, reports revenue by category, territory, customer
and period, finds outliers and duplicates, gates a daily KPI snapshot, and
keeps the fact current in batch, incremental and streaming form.

Layout:

* ``sources``   - reading and validating the source tables (Parquet, JDBC).
* ``operators`` - DataFrame operators: marts, quality checks, reports, KPIs,
                  distributions, customers, baskets, enrichment, increments.
* ``functions`` - reusable column expressions and small distributed helpers.
* ``plans``     - end-to-end jobs (daily run, mart publishing, exports) and
                  one ``(spark, folder)`` job function per named query.
* ``streaming`` - Structured Streaming versions of the fact and daily revenue.
"""

__version__ = "0.1.0"
