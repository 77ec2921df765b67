"""Spark-native analytics for daily snapshots of property-marketplace listings.

The package turns raw daily search-feed snapshots of apartments and land plots into
clean listing dimensions, flags unit prices that stand out from their peer group,
applies area and price corrections read from sellers' descriptions, fills missing
attributes, and keeps versioned (type-2) price and market-summary histories. Every
operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans the work and it runs on a cluster as it does locally.

Layout:

* ``sources``    -- table schemas and readers, raw-feed parsing, versioned table storage
* ``functions``  -- reusable column expressions (type-choice numbers, JSON replies, ...)
* ``operators``  -- the data operators (cleaning, outliers, corrections, history, ...)
* ``plans``      -- jobs and reports: each takes ``(spark, data_dir, ...)``
* ``streaming``  -- folding snapshots into history as they land
"""

__version__ = "0.1.0"
