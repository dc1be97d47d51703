"""tripmart: a PySpark warehouse for monthly taxi-trip feeds.

Land delivered feed files as month-partitioned Parquet, unify the two feeds,
attach pickup and drop-off zones, build the trip fact and the monthly revenue
report, publish it to a warehouse table, and run audits, analytics, models and
streaming versions of the same work.  Ready-to-run jobs live in
``tripmart.jobs``; the building blocks in the subpackages.
"""
