"""haulstar: a Spark-native warehouse for freight and fleet operations.

Raw operational tables (trips, loads, delivery scans, fuel receipts, repairs,
safety incidents and the fleet's master data) are cleaned, modelled as a star
schema, checked with data-quality rules and summarised into the measures a
fleet dashboard shows. Every step is a function over Spark DataFrames written
with Spark's built-in expressions, so Catalyst plans it and it scales out.

Layout:

* ``sources``    reading and writing tables with declared schemas
* ``functions``  column expressions (timestamp repair, text categories, NULL-aware arithmetic)
* ``operators``  reusable table operators (cleaning steps, dense keys, quality checks)
* ``plans``      the warehouse itself: cleaning jobs, staging, dimensions, facts, measures, reports
* ``streaming``  Structured Streaming versions of the scan and receipt jobs
* ``runs``       one entry point per job, taking a session and a folder of source tables

``python -m haulstar JOB FOLDER [--out PATH]`` runs any job from a shell or ``spark-submit``.
"""

from haulstar.rules import RULES, BusinessRules

__all__ = ["RULES", "BusinessRules"]
