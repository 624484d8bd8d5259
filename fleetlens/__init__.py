"""fleetlens: predictive-maintenance and machine-fleet analytics on Spark.

The library turns tables (or streams) of industrial sensor readings into
features, fault models, maintenance decisions and fleet reports.  Every
operator is a function from DataFrame to DataFrame, so steps chain with
``df.transform`` and Catalyst plans the whole chain at once.

Layout:

* ``fleetlens.sources``   - reading tables and CSV, declared schemas, ingest,
  merge and export jobs, model persistence.
* ``fleetlens.functions`` - column expressions shared by operators (exact
  rounding, safety rules, risk tiers, number formatting).
* ``fleetlens.operators`` - the DataFrame operators: features, fleet reports,
  workflow suggestions, risk decisions, metrics, payload validation, training.
* ``fleetlens.plans``     - end-to-end jobs that read a folder of tables and
  return a result DataFrame.
* ``fleetlens.streaming`` - Structured Streaming versions of the live jobs.
"""

__version__ = "0.1.0"
