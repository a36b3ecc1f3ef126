"""dimcraft: change-data-capture events to analytics-ready dimensions on Spark.

The library turns an append-only change log (events that may be repeated, late,
partial or simultaneous) into a current-state dimension (SCD type 1) and a
full-history dimension (SCD type 2), keeps both up to date in batches or with
Structured Streaming, and answers lookup, ranking, timeline and point-in-time
questions over them.  Every operator is a ``DataFrame -> DataFrame``
transformation built from Spark SQL built-ins, so Catalyst plans and
distributes the work.
"""

from dimcraft.spec import CdcSpec, SkewPolicy, EMPLOYEE, EMPLOYEE_SPARSE, POSITION

__all__ = ["CdcSpec", "SkewPolicy", "EMPLOYEE", "EMPLOYEE_SPARSE", "POSITION"]
