"""trailspark: customer-journey analytics and synthetic-data jobs on Apache Spark.

The package is organised by role:

* ``sources``   - reading the input tables, ingesting per-type event sources, writing outputs.
* ``functions`` - column expressions shared by many jobs (journey keys, text parsing, keyed random
  numbers).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (event preparation, journey order,
  transitions, profiles, fines statistics, audits, fidelity metrics, SMOTE, the event flow).
* ``plans``     - jobs that read the named tables from a folder and return (and optionally write)
  their results; each takes ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the event-table maintenance jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
