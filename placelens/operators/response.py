"""Ad response by land use and local hour.

Impressions, per-request model output and located requests are joined on
the request id within one country and UTC day, localised through the zip
code's time zone, tagged with the first containing land-use area and
aggregated per category and local hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.functions.calendar import to_local, utc_slice_instant
from placelens.functions.jsonfields import json_number
from placelens.functions.zones import is_valid_zone
from placelens.operators.spatial import locate_first

LANDUSE_CELLS_PER_DEGREE = 64


def _on_day(df: DataFrame, country: str | None, dt: str | None) -> DataFrame:
    cond = F.lit(True) if country is None else F.col("country") == country
    if dt is not None:
        cond = cond & (F.col("dt") == F.lit(dt).cast("date"))
    return df.where(cond)


def impressions(tracking: DataFrame, country: str = "us", dt: str | None = None) -> DataFrame:
    """Impression rows of one country (``action_type`` exactly ``'AD_IMPRESSION'``),
    all dates or one UTC day ``dt``."""
    return (_on_day(tracking, country, dt).where(F.col("action_type") == "AD_IMPRESSION")
            .select(F.col("header.request_id").alias("request_id"), "prod_type", "country", "dt", "hour"))


def ad_metrics(details: DataFrame, country: str | None = "us", dt: str | None = None) -> DataFrame:
    """Per-request ``ctr`` and ``sar`` read from the model-output JSON; bad values become null.

    ``country`` None reads those of all countries.
    """
    info = F.col("science_info.info")
    return (_on_day(details, country, dt).where(F.col("science_info").isNotNull() & info.isNotNull())
            .select(F.col("header.request_id").alias("request_id"),
                    json_number(info, "ctr").alias("ctr"), json_number(info, "sar").alias("sar"),
                    "prod_type", "country", "dt", "hour"))


def located_requests(requests: DataFrame, country: str = "us", band: str = "95+",
                     dt: str | None = None) -> DataFrame:
    """Filled requests in a location-confidence band, flattened to latitude, longitude, zip."""
    loc = F.col("sl_location.location")
    return (_on_day(requests, country, dt).where((F.col("fill") == "fill")
                           & (F.col("location_score") == band)
                           & F.col("sl_location").isNotNull() & loc.isNotNull())
            .select(F.col("header.request_id").alias("request_id"),
                    loc["latitude"].alias("latitude"), loc["longitude"].alias("longitude"),
                    loc["zip"].alias("zipcode"), "prod_type", "country", "dt"))


def impression_facts(imps: DataFrame, metrics: DataFrame, located: DataFrame) -> DataFrame:
    """One fact per matching (impression, metrics, located request) combination.

    Impressions meet metrics on country, date, hour, product and request id;
    the located request matches on request id, country and date.  Repeats
    on any side multiply, as in any inner join.
    """
    first = imps.join(metrics.select("country", "dt", "hour", "prod_type", "request_id", "ctr", "sar"),
                      ["country", "dt", "hour", "prod_type", "request_id"])
    loc = located.select("request_id", "country", "dt", "latitude", "longitude", "zipcode")
    return (first.join(loc, ["request_id", "country", "dt"])
            .select("latitude", "longitude", "zipcode", "request_id", "ctr", "sar", "country", "dt", "hour"))


def usable_zones(zones: DataFrame) -> DataFrame:
    """Zip codes whose zone name the JVM can resolve."""
    return zones.where(is_valid_zone(F.col("timezone"))).select("zipcode", "timezone")


def unusable_zones(zones: DataFrame) -> DataFrame:
    """Zip codes whose zone is null or not a valid zone id: the rows a lookup drops."""
    return zones.where(~is_valid_zone(F.col("timezone"))).select("zipcode", "timezone")


def attach_timezone(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Facts with the time zone of their zip code; unknown zips and unusable zones drop."""
    return facts.join(usable_zones(zones), "zipcode").select(*facts.columns, "timezone")


def local_time(facts: DataFrame) -> DataFrame:
    """Add ``local_dt`` and ``local_hour``: the UTC slice start in the row's own zone."""
    local = to_local(utc_slice_instant(F.col("dt"), F.col("hour")), F.col("timezone"))
    return facts.select("*", F.to_date(local).alias("local_dt"), F.hour(local).alias("local_hour"))


def landuse_tagging(localized: DataFrame, landuse: DataFrame,
                    cells_per_degree: int = LANDUSE_CELLS_PER_DEGREE) -> DataFrame:
    """Tag each fact with the category of the lowest-id containing land-use area.

    Facts in no area, or whose chosen area has no category, drop; there is
    no fallback to another area.
    """
    tagged = locate_first(localized, landuse, lon="longitude", lat="latitude", out="_area",
                          cells_per_degree=cells_per_degree, payload=("cat",))
    return (tagged.where((F.col("_area") >= 0) & F.col("cat").isNotNull())
            .select("request_id", "ctr", "sar", "country", "dt", "hour", "local_dt", "local_hour", "cat"))


def landuse_response(tagged: DataFrame) -> DataFrame:
    """Impressions and mean ``ctr``/``sar`` per (country, local hour, category).

    Null metrics count in ``imps`` only.
    """
    return (tagged.groupBy("country", F.col("local_hour").alias("hour"), "cat")
            .agg(F.count(F.lit(1)).alias("imps"), F.avg("ctr").alias("ctr"), F.avg("sar").alias("sar")))


def landuse_partials(tagged: DataFrame) -> DataFrame:
    """Mergeable per-day partial sums of :func:`landuse_response`.

    Summing partials over days and dividing gives the same result as one
    aggregation over all days, so a day can be recomputed alone.
    """
    return (tagged.groupBy("country", "dt", F.col("local_hour").alias("hour"), "cat")
            .agg(F.count(F.lit(1)).alias("imps"), F.sum("ctr").alias("ctr_sum"),
                 F.count("ctr").alias("ctr_n"), F.sum("sar").alias("sar_sum"), F.count("sar").alias("sar_n")))


def response_from_partials(partials: DataFrame) -> DataFrame:
    """Combine :func:`landuse_partials` rows into the response summary."""
    return (partials.groupBy("country", "hour", "cat")
            .agg(F.sum("imps").alias("imps"),
                 F.try_divide(F.sum("ctr_sum"), F.sum("ctr_n")).alias("ctr"),
                 F.try_divide(F.sum("sar_sum"), F.sum("sar_n")).alias("sar")))


def predicted_clicks(tracking: DataFrame, details: DataFrame) -> DataFrame:
    """Each country's requests with an impression: whether they were ``clicked``, and the mean ``prediction`` of their ctr.

    Repeated log rows count once, repeated model outputs are averaged, and null request ids drop.
    """
    keys = ["country", "request_id"]
    seen = (tracking.where(F.col("action_type").isin("AD_IMPRESSION", "CLICK") & F.col("header.request_id").isNotNull())
            .groupBy("country", F.col("header.request_id").alias("request_id"))
            .agg(F.max((F.col("action_type") == "CLICK").cast("long")).alias("clicked"), F.max(F.col("action_type") == "AD_IMPRESSION").alias("shown"))
            .where("shown").drop("shown"))
    predictions = ad_metrics(details, None).where("ctr is not null").groupBy(*keys).agg(F.avg("ctr").alias("prediction"))
    return seen.join(predictions, keys, "left")


def ctr_calibration(units: DataFrame, ranges: int = 256) -> DataFrame:
    """Predicted against observed click rate per country and tenth of the predictions.

    A prediction's rank is the number of those that aren't larger, so equal ones share a
    ``decile``; units without one have a null decile.  Ranks are exact: distinct predictions are
    counted, cut into ``ranges`` by approximate quantiles, and numbered within each range after
    the totals of the ranges below.  So no country is sorted in one task.
    """
    values = units.where("prediction is not null").groupBy("country", "prediction").agg(F.count("*").alias("n"))
    edges = values.groupBy("country").agg(F.percentile_approx("prediction", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("edges"))
    ranged = values.join(F.broadcast(edges), "country").select(  # one row per country
        "country", "prediction", "n", F.size(F.filter("edges", lambda e: e < F.col("prediction"))).alias("range"))
    below = Window.partitionBy("country").orderBy("range")
    ranges_below = (ranged.groupBy("country", "range").agg(F.sum("n").alias("in_range"))
                    .select(F.col("country").alias("_country"), F.col("range").alias("_range"), (F.sum("in_range").over(below) - F.col("in_range")).alias("below"),
                            F.sum("in_range").over(Window.partitionBy("country")).alias("all")))
    rank = F.col("below") + F.sum("n").over(Window.partitionBy("country", "range").orderBy("prediction"))
    deciles = ranged.join(ranges_below, (F.col("country") == F.col("_country")) & (F.col("range") == F.col("_range"))).select(
        "country", "prediction", F.ceil(10 * rank / F.col("all")).cast("int").alias("decile"))
    counts = units.groupBy("country", "prediction").agg(F.count("*").alias("imps"), F.sum("clicked").alias("clicks"))
    return (counts.join(deciles, ["country", "prediction"], "left").groupBy("country", "decile")
            .agg(F.sum("imps").alias("imps"), F.sum("clicks").alias("clicks"), (F.sum(F.col("prediction") * F.col("imps")) / F.sum("imps")).alias("predicted"))
            .withColumn("observed", F.col("clicks") / F.col("imps")))
