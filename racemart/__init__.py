"""racemart: a Spark-native warehouse and analysis library for motor-racing results.

The library turns raw race-results exports into a validated star schema and computes the
analysis reports over it. Every step is a DataFrame transformation, so it runs unchanged on a
laptop or on a cluster:

* ``racemart.functions``  column expressions (duration parsing, dates, keyword rules, bins)
* ``racemart.operators``  table operators that work on any DataFrame (cleaning, dense keys,
  constraint checks, statistics)
* ``racemart.sources``    raw scans, sinks and catalog registration
* ``racemart.plans``      the domain jobs: cleaning, warehouse loading, views, reports, model
* ``racemart.streaming``  Structured Streaming versions of the incremental jobs
* ``racemart.jobs``       one callable per job taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
