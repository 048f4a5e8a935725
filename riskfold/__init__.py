"""riskfold: Spark-native feature engineering, profiling and default-risk scoring.

The package turns a consumer-credit data set (applicants, external loans and
their monthly statuses, earlier applications, instalment payments and monthly
card and cash-loan snapshots) into one wide feature row per applicant, profiles
the tables against the default label, and fits and applies a logistic-regression
risk model with Spark MLlib.

Sub-packages:

* ``sources``    -- declared schemas, readers and writers for the source tables.
* ``functions``  -- column-level helpers (IEEE division, 0/1 flags, row statistics).
* ``operators``  -- schema-agnostic ``DataFrame -> DataFrame`` building blocks.
* ``plans``      -- the credit feature pipelines and reports composed from them.
* ``jobs``       -- one function per named job, taking ``(spark, data_dir)``.
"""

__all__ = ["session"]
