"""panelfolio: monthly return models and top-k portfolio backtests on Spark.

The library turns a company-by-month panel into a screened universe, fits tree
learners to the training years, holds each month's best-predicted companies at
equal weight and tests whether the portfolio's mean monthly return differs from
zero.  Every step is a Spark DataFrame job; only fitted trees, bin edges and
one-row-per-model statistics ever reach the Spark driver.
"""

__version__ = "0.1.0"
