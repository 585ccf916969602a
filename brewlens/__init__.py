"""brewlens: sales analytics for café chains and other multi-branch retailers, on Spark.

The package turns raw point-of-sale exports, branch and menu sheets, loyalty-member
profiles, planner targets and a market sheet into the tables a chain uses to run its
branches and to plan expansion: branch performance, target attainment, key products,
revisits and retention, member value, and market comparisons.

Layout:
  sources     declared schemas, table readers and report writers
  functions   column expressions shared by every job (net revenue, safe ratios, periods)
  operators   reusable DataFrame building blocks (latest version per key, calendars,
              top-k, exact and approximate quantiles, sketches, regression, itemsets)
  plans       the analytics jobs, one function per report, each taking (spark, data)
  streaming   Structured Streaming jobs over arriving POS rows
"""

__version__ = "0.1.0"
