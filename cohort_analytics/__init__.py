"""Cohort analytics on Spark.

Distributed cleaning, profiling, cohort statistics, window reports, stream
ingestion and early-warning classifiers for tables of records that carry a
pass/fail outcome. Student records are the worked example: the ``plans``
package composes the generic operators into the jobs a data team runs over
the raw exports, the message stream and the clean zone.
"""

__all__ = ["schema", "session"]
