"""curbside: Spark jobs for geolocated city service requests.

The package ingests service-request records from a paged open-data API or
from landed files, validates and types them, repairs missing coordinates
from a gazetteer, assigns every request to the census tracts containing it
with a distributed point-in-polygon join, lands the result in an insert-only
Parquet lake, appends new requests to a warehouse, and rebuilds daily and
weekly count marts.  Dashboard panels (trend lines, weekday heatmap, map
totals, area rankings) are plain DataFrame functions over the marts.

Layout:
    functions/  column expressions (validation, calendar, categories, GeoJSON)
    operators/  DataFrame -> DataFrame building blocks (cleaning, geocoding,
                spatial join, de-duplication, aggregation, windows)
    sources/    readers and writers (tables, landings, CSV, JDBC,
                paged API data source, catalog registration)
    plans/      composed jobs (enrichment, staging, marts, dashboard panels,
                ingest and warehouse load, forecasting)
    streaming/  Structured Streaming versions of ingest, load and counts
    jobs.py     one entry point per job taking (spark, tables_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
