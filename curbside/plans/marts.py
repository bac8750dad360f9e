"""Daily and weekly distinct-request count marts.

Each mart counts distinct request ids per group, so repeated warehouse
appends and repeated versions of a request count once.  ``countDistinct``
with grouping keys is planned by Spark as two aggregations with map-side
partial aggregation (first on keys plus id, then on keys), so a hot group is
pre-aggregated before it is shuffled and never lands whole in one task.

``build_marts`` stages the warehouse once, reduces it to the distinct
(fine keys, id) set that all three marts derive from, checkpoints that set
into the shared checkpoint folder, and replaces each mart table through its
landing.
"""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.schemas import NEIGHBORHOOD
from curbside.plans.staging import staged_sql
from curbside.session import checkpoint_root
from curbside.sources.landings import LandedTable

MEASURE = "daily_requests"

DAILY_TOTAL_KEYS = ["requested_date", "service_categories", "agency_categories", "day_of_week"]
DAILY_BY_GEO_KEYS = [
    "requested_date",
    "tractce",
    NEIGHBORHOOD,
    "service_categories",
    "day_of_week",
    "agency_categories",
]
WEEKLY_BY_GEO_KEYS = [
    "week_end_date",
    "tractce",
    NEIGHBORHOOD,
    "service_categories",
    "agency_categories",
]

MART_KEYS = {
    "daily_total": DAILY_TOTAL_KEYS,
    "daily_by_geo": DAILY_BY_GEO_KEYS,
    "weekly_by_geo": WEEKLY_BY_GEO_KEYS,
}


def count_requests(staged: DataFrame, keys: list[str], approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-NULL request ids per group; every group present is kept (NULL keys too)."""
    ids = F.col("service_request_id")
    if approximate:
        sketch = F.hll_sketch_agg(ids, F.lit(math.ceil(2 * math.log2(1.04 / rsd))))  # compact while a group is small
        measure = F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)).cast("bigint")
    else:
        measure = F.countDistinct(ids)
    return staged.groupBy(*keys).agg(measure.alias(MEASURE))


def mart_daily_total(staged: DataFrame) -> DataFrame:
    return count_requests(staged, DAILY_TOTAL_KEYS)


def mart_daily_by_geo(staged: DataFrame) -> DataFrame:
    return count_requests(staged, DAILY_BY_GEO_KEYS)


def mart_weekly_by_geo(staged: DataFrame) -> DataFrame:
    return count_requests(staged, WEEKLY_BY_GEO_KEYS)


def approx_daily_distinct(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """mart_daily_total with HyperLogLog sketch estimates instead of exact distinct counts."""
    return count_requests(staged, DAILY_TOTAL_KEYS, approximate=True, rsd=rsd)


def approx_weekly_by_geo(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    return count_requests(staged, WEEKLY_BY_GEO_KEYS, approximate=True, rsd=rsd)


def distinct_request_keys(staged: DataFrame) -> DataFrame:
    """The distinct (all mart keys, id) rows: the one shared input of the three marts."""
    keys = sorted(set(DAILY_TOTAL_KEYS) | set(DAILY_BY_GEO_KEYS) | set(WEEKLY_BY_GEO_KEYS))
    return staged.select(*keys, "service_request_id").where(
        F.col("service_request_id").isNotNull()
    ).distinct()


def marts_from_keys(fine: DataFrame) -> dict[str, DataFrame]:
    """Derive the three marts from the distinct key set (exact distinct counts)."""
    out = {}
    for name, keys in MART_KEYS.items():
        out[name] = fine.select(*keys, "service_request_id").distinct().groupBy(*keys).agg(
            F.count(F.lit(1)).alias(MEASURE)
        )
    return out


def build_marts(spark: SparkSession, staged: DataFrame, marts_root: str) -> DataFrame:
    """Rebuild daily_total, daily_by_geo and weekly_by_geo under ``marts_root``.

    Each mart is replaced by one landing, so readers see the old or the new one.  Returns one row
    per mart with the number of rows written and the sum of its measure.
    """
    checkpoint_root(spark)
    fine = distinct_request_keys(staged).checkpoint(eager=True)
    run = uuid.uuid4().hex[:12]

    def rebuild(item):
        name, mart = item
        table = LandedTable(spark, f"{marts_root.rstrip('/')}/{name}", mart.schema)
        table.land(mart, f"rebuild-{run}", replace_all=True)
        written = table.read()
        stats = written.agg(
            F.count(F.lit(1)).alias("row_count"), F.sum(MEASURE).alias("total_requests")
        ).first()
        return name, int(stats["row_count"]), int(stats["total_requests"] or 0)

    # The three marts are independent jobs over the same checkpointed key set;
    # submitting them together lets the scheduler fill the cluster with all three.
    with ThreadPoolExecutor(max_workers=len(MART_KEYS)) as pool:
        rows = list(pool.map(rebuild, marts_from_keys(fine).items()))
    return spark.createDataFrame(rows, "mart string, row_count bigint, total_requests bigint")


def read_mart(spark: SparkSession, marts_root: str, name: str, schema) -> DataFrame:
    return LandedTable(spark, f"{marts_root.rstrip('/')}/{name}", schema).read()


# Reference SQL (DuckDB) over a `loaded_requests` view, one statement per mart.
def mart_sql(keys: list[str], source: str = "loaded_requests") -> str:
    """A count mart's reference SQL over any relation with the warehouse columns."""
    key_list = ", ".join(keys)
    return (
        f"WITH staged AS ({staged_sql(source)})\n"
        f"SELECT {key_list}, CAST(COUNT(DISTINCT service_request_id) AS BIGINT) AS daily_requests\n"
        f"FROM staged GROUP BY {key_list}"
    )


MART_DAILY_TOTAL_SQL = mart_sql(DAILY_TOTAL_KEYS)
MART_DAILY_BY_GEO_SQL = mart_sql(DAILY_BY_GEO_KEYS)
MART_WEEKLY_BY_GEO_SQL = mart_sql(WEEKLY_BY_GEO_KEYS)
BUILD_MARTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS mart, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST(SUM(daily_requests) AS BIGINT) AS total_requests FROM ({mart_sql(keys)})"
    for name, keys in MART_KEYS.items()
)
