"""shelfwise: retail stock and sales analytics as Spark DataFrame jobs.

The library turns a feed of daily store/product observations into a star
schema and computes revenue shares, seasonal sales, store scorecards, lost
sales, discount and competitor-price effects, inventory policy (reorder
points, safety stock, order quantities, service levels, turnover, ABC
classes) and forecast accuracy.  Every analysis is a lazy function from
DataFrames to a DataFrame built from Spark's own operators, so Catalyst plans
and distributes the work.

Layout:

- ``functions``: shared Column expressions (exact ratios, rounding, revenue,
  discount bands, seasons).
- ``operators``: reusable relational building blocks (shares of a total,
  distributed ranking, top-n per group, latest version per key, partition
  upserts).
- ``sources``: reading and validating the landed tables, work folders.
- ``plans``: the analyses, one module per subject.
- ``streaming``: Structured Streaming jobs over landing files.
"""

__version__ = "0.1.0"
