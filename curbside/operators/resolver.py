"""Coordinates of addresses from an outside geocoding service, asked once an address.

The executors call the service, each for its own addresses, and the answers are kept in
a landed table.  An address whose calls all fail stores nothing, so the next run asks
again; "not found" is an answer and is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.sources.landings import LandedTable

Service = Callable[[str], tuple[float, float] | None]
ANSWERS = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("first_run", T.IntegerType()),
        T.StructField("lookups", T.LongType()),
    ]
)


def _asked(service: Service, address: str, tries: int, wait: float) -> tuple[bool, tuple]:
    """Whether the service answered, and its answer; it is asked again after a failure, waiting longer each time."""
    for attempt in range(tries):
        try:
            return True, service(address) or (None, None)
        except Exception:  # any failure of an outside service is retried, and must not fail the job
            if attempt + 1 < tries:
                time.sleep(wait * 2**attempt)
    return False, (None, None)


def resolve_addresses(
    addresses: DataFrame, answers: LandedTable, service: Service, callers: int = 8, tries: int = 3, wait: float = 1.0
) -> int:
    """Ask for every address of ``addresses`` (address) without a stored answer; returns the number of this run.

    ``service`` takes an address and returns (lat, long) or None; it is sent to the
    executors.  ``callers`` tasks call it side by side, one address at a time each.
    """
    run = len(answers.finished()) + 1
    unknown = addresses.select("address").dropna().distinct().join(answers.read().select("address"), "address", "left_anti")

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(a, *answer) for a in batch.column(0).to_pylist() for ok, answer in [_asked(service, a, tries, wait)] if ok]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*found), (pa.string(), pa.float64(), pa.float64()))]
            if found:
                yield pa.RecordBatch.from_arrays(columns, ["address", "lat", "long"])

    # Answers are kept before the table is laid out, so that no later step asks twice.
    asked = unknown.repartition(callers, "address").mapInArrow(call, "address string, lat double, long double").checkpoint(eager=True)
    answers.land(asked.withColumns({"first_run": F.lit(run), "lookups": F.lit(1).cast("long")}), f"run-{run}")
    return run
