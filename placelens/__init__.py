"""placelens: location-audience analytics on Spark.

From geotagged ad requests, map-block polygons, store fences and a store
catalog, placelens detects store visits with distributed point-in-polygon
joins, rolls device activity up by block and time, scores the blocks that
characterise each store's visitors, ranks blocks for brand targeting by
affinity and cumulative reach, publishes a merged score feed, and reports ad
response by land use and local hour.

Every operator is a DataFrame-in, DataFrame-out function built on Spark's
public API; end-to-end jobs live in :mod:`placelens.plans`.
"""

__version__ = "0.1.0"
