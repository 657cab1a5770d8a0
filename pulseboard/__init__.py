"""pulseboard: customer-success analytics for subscription products on Spark.

From an account table and a product event log it derives per-account usage
features, health scores, renewal and churn risk (rules and Spark ML), cohort and
revenue retention, adoption, success-manager workload, journeys, segments and
data-quality profiles.  Every computation is a DataFrame-in, DataFrame-out
function built from Spark's own expressions, so the same code runs on a laptop
and on a cluster.

Layout:

* ``pulseboard.config``      constants: snapshot day, event names, bins, weights
* ``pulseboard.functions``   reusable column expressions (caps, steps, bins, ...)
* ``pulseboard.sources``     readers, CSV drop ingest, warehouse, exports, snapshots
* ``pulseboard.operators``   the analytics operators, grouped by subject
* ``pulseboard.plans``       runnable jobs ``(spark, data_dir) -> DataFrame`` and SQL files
* ``pulseboard.streaming``   Structured Streaming jobs over the event log
"""

__version__ = "0.1.0"
