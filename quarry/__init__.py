"""quarry: layered data curation, reporting, text preparation and ML on Spark.

Raw feeds are checked against configurable quality rules, split into curated
and rejected tables, repaired, audited and summarised, with the same column
functions in batch and in Structured Streaming. On top of the curated tables
sit profiling, feature engineering, text preparation and MLlib-based training,
evaluation and explanation.
"""

__version__ = "0.1.0"
