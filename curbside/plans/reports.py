"""Reports on how the city keeps up: response times, backlog, surges, and a warehouse audit.

Appends have left some requests in the warehouse more than once, so every report first
reduces the copies of an id to one request.  That is a grouped aggregate, as are the
counts per value or day that the windows below run over: no task ever holds all
requests of a neighborhood.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions import calendar as cal
from curbside.functions.categories import service_category
from curbside.functions.validation import typed_timestamp
from curbside.operators.clean import TYPED_FEED_SQL
from curbside.plans.marts import MART_DAILY_BY_GEO_SQL
from curbside.plans.staging import staged_sql
from curbside.schemas import NEIGHBORHOOD

WEEKS = 16
SURGE_SCORE = 3.0
_HOUR = 3_600_000_000  # microseconds


def requests_once(warehouse: DataFrame) -> DataFrame:
    """One row a request: earliest opening, latest closing, greatest neighborhood and service name."""
    once = warehouse.groupBy("service_request_id").agg(
        F.min("requested_datetime").alias("opened_at"), F.max(typed_timestamp(F.col("closed_date"))).alias("closed_at"),
        F.max(NEIGHBORHOOD).alias(NEIGHBORHOOD), F.max("service_name").alias("service_name"),
    )
    return once.where(F.col("opened_at").isNotNull())


def _microseconds(start: Column, end: Column) -> Column:
    part = lambda unit: F.extract(F.lit(unit), end - start)
    whole = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return whole * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")


def response_times(warehouse: DataFrame) -> DataFrame:
    """Hours to close per month of request, neighborhood and service category.

    Open requests rank behind all closed ones, so a quantile that falls on one is
    NULL.  Exact ranks come from counts: first per whole hour, to find the hour that
    holds the rank, then per value within that hour.
    """
    keys = ["request_month", NEIGHBORHOOD, "service_categories"]
    took = F.greatest(_microseconds(F.col("opened_at"), F.col("closed_at")), F.lit(0))
    values = requests_once(warehouse).select(
        cal.month_start(F.col("opened_at")).alias("request_month"), NEIGHBORHOOD,
        service_category(F.col("service_name")).alias("service_categories"), F.when(F.col("closed_at").isNotNull(), took).alias("took"),
    ).groupBy(*keys, "took").agg(F.count("*").alias("n")).withColumn("hour", F.floor(F.col("took") / _HOUR))
    hours = values.groupBy(*keys, "hour").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys)
    upto = lambda window, order: F.sum("n").over(window.orderBy(F.col(order).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0))
    ranked = hours.withColumns({"requests": F.sum("n").over(group), "upto": upto(group, "hour")})
    rank = {q: F.ceil(F.col("requests") * q / 4) for q in (2, 3)}  # half and three quarters
    holds = lambda q: (F.col("upto") >= rank[q]) & (F.col("upto") - F.col("n") < rank[q])
    totals = ranked.groupBy(*keys).agg(
        F.first("requests").alias("requests"), F.coalesce(F.sum(F.when(F.col("hour").isNotNull(), F.col("n"))), F.lit(0)).alias("closed_requests"),
        *(F.max(F.when(holds(q), F.struct("hour", (rank[q] - F.col("upto") + F.col("n")).alias("rank")))).alias(f"at{q}") for q in (2, 3)),
    )
    t, v = totals.alias("t"), values.where("took is not null").alias("v")
    same = reduce(and_, (F.col(f"t.{k}").eqNullSafe(F.col(f"v.{k}")) for k in keys))
    near = t.join(v, same & F.col("v.hour").isin(F.col("t.at2.hour"), F.col("t.at3.hour")), "left")
    within = near.select("t.*", "v.took", "v.n", "v.hour")
    placed = within.withColumn("upto", upto(Window.partitionBy(*keys, "hour"), "took"))
    found = lambda q: (F.min(F.when((F.col("hour") == F.col(f"at{q}.hour")) & (F.col("upto") >= F.col(f"at{q}.rank")), F.col("took"))) / _HOUR)
    return placed.groupBy(*keys, "requests", "closed_requests").agg(found(2).alias("median_hours"), found(3).alias("p75_hours"))


def _on_calendar(daily: DataFrame, date: str, days: DataFrame) -> DataFrame:
    """``daily`` (neighborhood, date, counts) with a row for every date of ``days`` and neighborhood, gaps as zero."""
    first, last = days.agg(F.min(date), F.max(date)).first()
    if first is None:
        return daily.limit(0)
    counts = [c for c in daily.columns if c not in (date, NEIGHBORHOOD)]
    every = daily.select(NEIGHBORHOOD).distinct().withColumn(date, F.explode(F.sequence(F.lit(first), F.lit(last))))
    filled = every.select(NEIGHBORHOOD, date, *(F.lit(0).cast("long").alias(c) for c in counts)).unionByName(daily)
    return filled.where(F.col(date).between(F.lit(first), F.lit(last))).groupBy(NEIGHBORHOOD, date).agg(*(F.sum(c).alias(c) for c in counts))


def open_backlog(warehouse: DataFrame) -> DataFrame:
    """Per day and neighborhood: requests opened, closed, and still open at the day's end.

    Openings and closings are counted per day, and their running difference is the
    backlog, so no request is repeated for the days it stays open.
    """
    opened = F.to_date("opened_at")
    closed = F.greatest(F.to_date("closed_at"), opened)  # of no use while open, as greatest skips NULL
    events = F.array(F.struct(opened.alias("as_of_date"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                     F.struct(F.when(F.col("closed_at").isNotNull(), closed).alias("as_of_date"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    daily = requests_once(warehouse).select(NEIGHBORHOOD, F.inline(events)).where("as_of_date is not null").groupBy(NEIGHBORHOOD, "as_of_date").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    ).checkpoint(eager=True)
    filled = _on_calendar(daily, "as_of_date", daily.where("opened > 0"))
    so_far = Window.partitionBy(NEIGHBORHOOD).orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("as_of_date", NEIGHBORHOOD, "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_requests"))


def volume_levels(mart_by_geo: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Each neighborhood's daily requests against the same weekday in the ``weeks`` before."""
    daily = mart_by_geo.dropna(subset=["requested_date", NEIGHBORHOOD]).groupBy(NEIGHBORHOOD, "requested_date").agg(
        F.sum("daily_requests").alias("requests")
    ).checkpoint(eager=True)
    # Without gaps, the rows of a weekday are exactly a week apart.
    before = Window.partitionBy(NEIGHBORHOOD, F.dayofweek("requested_date")).orderBy("requested_date").rowsBetween(-weeks, -1)
    levels = _on_calendar(daily, "requested_date", daily).select(
        "requested_date", NEIGHBORHOOD, "requests", F.avg("requests").over(before).alias("usual_requests"),
        F.stddev_pop("requests").over(before).alias("spread"), F.count("*").over(before).alias("seen"),
    ).where(F.col("seen") == weeks).drop("seen")
    return levels.withColumn("score", F.when(F.col("spread") > 0, (F.col("requests") - F.col("usual_requests")) / F.col("spread")))


def reconcile(typed_feed: DataFrame, warehouse: DataFrame) -> DataFrame:
    """One row per request id on which feed and warehouse disagree, with the finding.

    pending: the next load by id brings it; skipped: no load by id will; stale: the
    feed has a later version; unknown: only the warehouse has it.
    """
    latest = lambda rows, name: rows.groupBy("service_request_id").agg(F.max("updated_datetime").alias(name), F.lit(True).alias(f"in_{name}"))
    top = warehouse.agg(F.max("service_request_id")).first()[0]
    both = latest(typed_feed, "feed_updated").join(latest(warehouse, "warehouse_updated"), "service_request_id", "full")
    above = F.lit(True) if top is None else F.col("service_request_id") > top
    feed, held = F.col("feed_updated"), F.col("warehouse_updated")
    finding = (
        F.when(F.col("in_warehouse_updated").isNull(), F.when(above, "pending").otherwise("skipped"))
        .when(F.col("in_feed_updated").isNull(), "unknown")
        .when(feed.isNotNull() & (held.isNull() | (feed > held)), "stale")
    )
    return both.select("service_request_id", finding.alias("finding"), "feed_updated", "warehouse_updated").where("finding is not null")


# Reference SQL (DuckDB) over the feed and warehouse views.
_REQUESTS_SQL = r"""
SELECT service_request_id, min(requested_datetime) AS opened_at,
    max(CASE WHEN regexp_full_match(closed_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(closed_date AS TIMESTAMP) END) AS closed_at,
    max(neighborhoods_analysis_boundaries) AS neighborhoods_analysis_boundaries, max(service_name) AS service_name
FROM loaded_requests GROUP BY service_request_id HAVING min(requested_datetime) IS NOT NULL
"""
_STAGED_REQUESTS_SQL = staged_sql(
    f"(SELECT w.* REPLACE (r.opened_at AS requested_datetime, r.service_name AS service_name, r.neighborhoods_analysis_boundaries AS neighborhoods_analysis_boundaries) "
    f"FROM (SELECT * FROM loaded_requests QUALIFY row_number() OVER (PARTITION BY service_request_id) = 1) w JOIN ({_REQUESTS_SQL}) r USING (service_request_id))"
)
RESPONSE_TIMES_SQL = f"""
WITH took AS (
    SELECT CAST(date_trunc('month', r.opened_at) AS DATE) AS request_month, r.neighborhoods_analysis_boundaries, s.service_categories,
        CASE WHEN closed_at IS NOT NULL THEN greatest(epoch_us(closed_at) - epoch_us(opened_at), 0) / 3600000000.0 END AS hours
    FROM ({_REQUESTS_SQL}) r JOIN ({_STAGED_REQUESTS_SQL}) s USING (service_request_id)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_month, neighborhoods_analysis_boundaries, service_categories ORDER BY hours NULLS LAST) AS rk,
        count(*) OVER (PARTITION BY request_month, neighborhoods_analysis_boundaries, service_categories) AS n FROM took
)
SELECT request_month, neighborhoods_analysis_boundaries, service_categories, count(*) AS requests, count(hours) AS closed_requests,
    max(hours) FILTER (WHERE rk = ceil(n * 0.5)) AS median_hours, max(hours) FILTER (WHERE rk = ceil(n * 0.75)) AS p75_hours
FROM ranked GROUP BY ALL
"""
OPEN_BACKLOG_SQL = f"""
WITH r AS (
    SELECT neighborhoods_analysis_boundaries, CAST(opened_at AS DATE) AS o,
        CASE WHEN closed_at IS NOT NULL THEN greatest(CAST(closed_at AS DATE), CAST(opened_at AS DATE)) END AS c FROM ({_REQUESTS_SQL})
),
days AS (SELECT CAST(unnest(generate_series(min(o), max(o), INTERVAL 1 DAY)) AS DATE) AS d FROM r),
areas AS (SELECT DISTINCT neighborhoods_analysis_boundaries AS a FROM r)
SELECT d AS as_of_date, a AS neighborhoods_analysis_boundaries, count(*) FILTER (WHERE o = d) AS opened, count(*) FILTER (WHERE c = d) AS closed,
    count(*) FILTER (WHERE o <= d AND (c IS NULL OR c > d)) AS open_requests
FROM days CROSS JOIN areas LEFT JOIN r ON r.neighborhoods_analysis_boundaries IS NOT DISTINCT FROM a AND o <= d GROUP BY d, a
"""
VOLUME_SURGES_SQL = f"""
WITH daily AS (
    SELECT neighborhoods_analysis_boundaries AS a, requested_date AS d, sum(daily_requests) AS n FROM ({MART_DAILY_BY_GEO_SQL})
    WHERE requested_date IS NOT NULL AND neighborhoods_analysis_boundaries IS NOT NULL GROUP BY ALL
),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d, min(d) AS first FROM daily),
filled AS (SELECT days.d, first, areas.a, coalesce(n, 0) AS n FROM days CROSS JOIN (SELECT DISTINCT a FROM daily) areas LEFT JOIN daily ON daily.d = days.d AND daily.a = areas.a),
levels AS (
    SELECT f.d, f.a, f.n, avg(p.n) AS usual, stddev_pop(p.n) AS spread FROM filled f
    JOIN filled p ON p.a = f.a AND p.d < f.d AND p.d >= f.d - {7 * WEEKS} AND (f.d - p.d) % 7 = 0
    WHERE f.d >= f.first + {7 * WEEKS} GROUP BY ALL
)
SELECT d AS requested_date, a AS neighborhoods_analysis_boundaries, CAST(n AS BIGINT) AS requests, usual AS usual_requests, spread,
    CASE WHEN spread > 0 THEN (n - usual) / spread END AS score FROM levels
"""
RECONCILE_WAREHOUSE_SQL = f"""
WITH f AS (SELECT service_request_id, max(updated_datetime) AS fu FROM ({TYPED_FEED_SQL}) GROUP BY 1),
w AS (SELECT service_request_id, max(updated_datetime) AS wu FROM loaded_requests GROUP BY 1),
found AS (
    SELECT coalesce(f.service_request_id, w.service_request_id) AS service_request_id,
        CASE WHEN w.service_request_id IS NULL THEN
                CASE WHEN f.service_request_id > (SELECT max(service_request_id) FROM loaded_requests) THEN 'pending' ELSE 'skipped' END
            WHEN f.service_request_id IS NULL THEN 'unknown' WHEN fu IS NOT NULL AND (wu IS NULL OR fu > wu) THEN 'stale' END AS finding,
        fu AS feed_updated, wu AS warehouse_updated
    FROM f FULL JOIN w ON f.service_request_id = w.service_request_id
)
SELECT * FROM found WHERE finding IS NOT NULL
"""
