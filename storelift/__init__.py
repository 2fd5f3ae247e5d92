"""storelift: retail advertising-experiment analytics on Spark.

Turns retailer sales reports into tidy sales tables, matches stores to nearby
ZIP codes, splits stores into conflict-free test and control arms, measures
weekly and per-store sales lift, and tiers stores and ZIPs for targeting.

Every operator is a function of DataFrames (or Columns) that builds a lazy
Spark plan; I/O happens only in ``sources``, in the writers of ``plans`` and
in ``streaming``.
"""

__version__ = "0.1.0"
