"""volpanel: equity-volatility analytics on Spark.

Daily bars are split-adjusted, filtered to complete histories, enriched with
rolling technical indicators and market volatility indices, clustered by
their indicator profiles, and used to train and score cross-symbol
volatility forecasts.  Every step is a DataFrame-to-DataFrame function, so
the whole chain stays one lazy Spark plan until an action runs it.

Sub-packages:

* ``sources``   - schema-checked readers, the index-series reader, the
  table export and the model store.
* ``functions`` - column helpers: IEEE division and logs, rolling-window
  guards, quantiles from sorted arrays, the exponential-mean kernel.
* ``operators`` - the reusable operators (splits, cleaning, indicators,
  joins, panel utilities, profiles, clustering, forecasting, evaluation).
* ``plans``     - ready-made jobs that read the market tables from a folder
  and return the result DataFrame of one named analysis.
"""

__version__ = "0.1.0"
