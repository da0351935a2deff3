"""tallyframe: turn relational credit-history tables into one model-ready row per applicant, on Spark.

Layout:

* ``functions``  Column-to-Column helpers (safe ratios, row-wise statistics, portable key hashes).
* ``operators``  DataFrame-to-DataFrame building blocks: cleaning, encoders, aggregations, joins,
  splits, exact ranks, metrics and boosted-tree models.
* ``sources``    Typed table reading, CSV and Parquet sinks, and the feature-block store.
* ``plans``      The credit-risk feature blocks and the scoring workflows composed from operators.
* ``streaming``  Structured Streaming versions of the incremental blocks.
"""

__version__ = "0.1.0"
