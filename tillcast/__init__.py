"""tillcast: multi-tenant retail sales analytics and forecasting on Apache Spark.

Every operator is a DataFrame -> DataFrame function keyed by ``tenant_id`` so
that one Spark job serves every tenant at once.  Sub-packages:

* ``functions``  - column expressions (text cleaning, numbers, dates, money).
* ``sources``    - warehouse tables, landing files and workbook ingest.
* ``operators``  - reports, daily series, anomalies, quality, forecasting.
* ``plans``      - whole jobs over a warehouse folder: read, run, write.
* ``streaming``  - Structured Streaming versions of the loads and rollups.
"""

__version__ = "0.1.0"
