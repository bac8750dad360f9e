"""A Spark data source for the paged open-data request API.

Each page of the API's result becomes one input partition, so pages are
fetched in parallel by executors instead of serially by one process.  The
planner asks the transport how many pages the filtered result has; every
page is then requested with the same stable order, so no record is skipped
or returned twice.

Conditions are applied by the API, before download.  The optional ``since``
option is the time filter (``requested_datetime >= since``, inclusive); a record
whose requested time is missing or unreadable is excluded when it is set.  Filters on
the DataFrame that compare a text field with values or NULL are sent too with the option
``pushFilters``, which ``read_paged_api`` sets in sessions that push filters down to
Python sources; elsewhere Spark alone applies them.

As a stream, the source follows the API from its first record on.  The position is
kept in the query's checkpoint, and only what lies behind it is requested.

Records are JSON objects of text fields; a field absent from a record is
NULL.  The schema is declared, so an empty result keeps it.

Two transports are provided: ``http`` (a SODA-style endpoint with
``$limit``/``$offset``/``$order``/``$where`` parameters) and ``files`` (pages
saved as JSON-lines files in ``page=<n>`` folders, e.g. an archive of earlier
responses), read through ``pyarrow.fs`` so any cluster file system works.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    StringStartsWith,
)

from curbside import schemas

PAGE_SIZE = 40_000
DEFAULT_ORDER = "service_request_id"  # pages stay stable while they are read
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
_TS = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d+))?\Z")


def parse_wall_clock(text) -> dt.datetime | None:
    """yyyy-MM-ddTHH:mm:ss[.fraction] as a naive datetime; None when absent or malformed."""
    if not isinstance(text, str):
        return None
    m = _TS.match(text)
    if not m:
        return None
    try:
        base = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    frac = (m.group(2) or "")[:6].ljust(6, "0")
    return base.replace(microsecond=int(frac))


def _to_long(v):
    return None if v is None else int(v)


def _to_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _to_timestamp(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return parse_wall_clock(str(v).replace(" ", "T"))


_CONVERTERS = {"LongType": _to_long, "IntegerType": _to_long, "TimestampNTZType": _to_timestamp}


class Conditions(NamedTuple):
    """What the API is asked for: a least requested time, and (field, operation, value) for other fields."""

    since: dt.datetime | None = None
    others: tuple = ()

    def where(self) -> str | None:
        """The conditions in the API's query language."""
        quoted = lambda v: "'" + str(v).replace("'", "''") + "'"
        terms = [] if self.since is None else [f"requested_datetime >= '{self.since.isoformat(timespec='seconds')}'"]
        for field, operation, value in self.others:
            if operation == "in":
                terms.append(f"{field} in ({', '.join(map(quoted, value))})")
            elif operation == "starts":
                terms.append(f"starts_with({field}, {quoted(value)})")
            else:
                terms.append(f"{field} is {'' if value else 'not '}null")
        return " AND ".join(terms) or None

    def hold(self, record: dict) -> bool:
        """Whether a record fulfils them, for archives, which can't filter."""
        if self.since is not None:
            at = parse_wall_clock(record.get("requested_datetime"))
            if at is None or at < self.since:
                return False
        checks = {"in": lambda v, x: v in x, "starts": lambda v, x: v is not None and v.startswith(x), "null": lambda v, x: (v is None) == x}
        return all(checks[operation](record.get(field), value) for field, operation, value in self.others)


def condition(wanted) -> tuple | None:
    """A Spark filter as (field, operation, value), or None if the API can't apply it."""
    if len(wanted.attribute) != 1:
        return None
    field = wanted.attribute[0]
    if isinstance(wanted, (IsNull, IsNotNull)):
        return field, "null", isinstance(wanted, IsNull)
    values = [wanted.value] if isinstance(wanted, (EqualTo, StringStartsWith)) else list(wanted.value) if isinstance(wanted, In) else []
    if not values or not all(isinstance(v, str) for v in values):
        return None
    return (field, "starts", values[0]) if isinstance(wanted, StringStartsWith) else (field, "in", tuple(values))


class FilePageTransport:
    """Pages stored as JSON-lines files under ``<folder>/page=<n>/``; a page never changes once it is there."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def _files(self, folder: str = "") -> tuple:
        filesystem, root = pafs.FileSystem.from_uri(self.folder)
        return filesystem, filesystem.get_file_info(pafs.FileSelector(root + folder, allow_not_found=True))

    def page_count(self, conditions: Conditions = Conditions()) -> int:
        return sum(i.type == pafs.FileType.Directory and i.base_name.startswith("page=") for i in self._files()[1])

    def fetch(self, page: int, conditions: Conditions = Conditions()) -> Iterator[dict]:
        filesystem, infos = self._files(f"/page={page}")
        for info in sorted(infos, key=lambda i: i.path):
            if info.type != pafs.FileType.File or info.base_name.startswith((".", "_")):
                continue
            with filesystem.open_input_stream(info.path) as stream:
                lines = stream.read().decode("utf-8").split("\n")
            yield from filter(conditions.hold, (json.loads(line) for line in lines if line.strip()))

    end = page_count

    def parts(self, start: int, end: int) -> list:
        """Pieces of the records between two positions, which count pages here."""
        return list(range(start, end))

    def fetch_part(self, part: int) -> Iterator[dict]:
        return self.fetch(part)


class HttpPageTransport:
    """A SODA-style endpoint: count with ``$select=count(*)``, pages with offset paging.

    ``get`` takes the request's parameters and returns the parsed answer.
    """

    def __init__(
        self, url: str, page_size: int = PAGE_SIZE, order: str = DEFAULT_ORDER, timeout: float = 120.0, get: Callable[[dict], list] | None = None
    ):
        self.url = url
        self.page_size = page_size
        self.order = order
        self.timeout = timeout
        self.get = get or self._get

    def _get(self, params: dict) -> list:
        with urllib.request.urlopen(f"{self.url}?{urllib.parse.urlencode(params)}", timeout=self.timeout) as resp:
            return json.loads(resp.read().decode("utf-8"))

    def _ask(self, conditions: Conditions, **params) -> list:
        asked = {f"${k}": v for k, v in {**params, "where": conditions.where()}.items() if v is not None}
        return self.get(asked)

    def end(self, conditions: Conditions = Conditions()) -> int:
        """Number of records."""
        rows = self._ask(conditions, select="count(*) AS n")
        return int(rows[0]["n"]) if rows else 0

    def page_count(self, conditions: Conditions = Conditions()) -> int:
        return -(-self.end(conditions) // self.page_size)

    def fetch(self, page: int, conditions: Conditions = Conditions()) -> Iterator[dict]:
        yield from self._ask(conditions, limit=self.page_size, offset=page * self.page_size, order=self.order)

    def parts(self, start: int, end: int) -> list:
        """Pieces (offset, size) of the records between two positions."""
        return [(at, min(self.page_size, end - at)) for at in range(start, end, self.page_size)]

    def fetch_part(self, part: tuple) -> Iterator[dict]:
        yield from self._ask(Conditions(), limit=part[1], offset=part[0], order=self.order)


def make_transport(options: dict):
    kind = options.get("transport", "files")
    if kind == "files":
        return FilePageTransport(options["path"])
    if kind == "http":
        return HttpPageTransport(
            options["url"],
            page_size=int(options.get("pagesize", PAGE_SIZE)),
            order=options.get("order", DEFAULT_ORDER),
        )
    raise ValueError(f"unknown transport {kind!r}")


def _row(record: dict, schema) -> tuple:
    return tuple(_CONVERTERS.get(type(f.dataType).__name__, _to_text)(record.get(f.name)) for f in schema.fields)


class WholePagesReader(DataSourceReader):
    """Reads every page that meets the options; Spark applies all filters of the DataFrame."""

    def __init__(self, schema, options: dict):
        self.schema = schema
        # Data source options reach the reader with lower-cased names.
        self.options = {str(k).lower(): v for k, v in dict(options).items()}
        since = self.options.get("since")
        self.conditions = Conditions(parse_wall_clock(since) if since else None)
        if since and self.conditions.since is None:
            raise ValueError(f"since must be yyyy-MM-ddTHH:mm:ss, got {since!r}")
        self.stamp = {}
        if "pullid" in self.options:
            self.stamp = {"pull_id": int(self.options["pullid"]), "fetched_at": self.options["fetchedat"]}

    def partitions(self):
        n = make_transport(self.options).page_count(self.conditions)
        max_pages = self.options.get("maxpages")
        if max_pages is not None:
            n = min(n, int(max_pages))
        return [InputPartition(i) for i in range(n)] or [InputPartition(-1)]

    def read(self, partition):
        if partition.value < 0:
            return
        for record in make_transport(self.options).fetch(partition.value, self.conditions):
            if self.stamp:
                record = {**record, **self.stamp, "page_no": partition.value}
            yield _row(record, self.schema)


class PagedApiReader(WholePagesReader):
    """Also has the API apply filters of the DataFrame; Spark accepts it only in sessions that push filters down."""

    def pushFilters(self, filters):
        """Have the API apply what it can; Spark checks every filter again on the few records that come."""
        text = {f.name for f in self.schema.fields if f.dataType.typeName() == "string"}
        found = []
        for wanted in filters:
            made = condition(wanted) if isinstance(wanted, (EqualTo, In, IsNull, IsNotNull, StringStartsWith)) else None
            if made and made[0] in text:
                found.append(made)
            yield wanted
        self.conditions = self.conditions._replace(others=tuple(found))


class PagedApiStream(DataSourceStreamReader):
    """Follows the API; an offset is the transport's position up to which records have been read.

    The API must only ever add records behind those it has served, in the given order.
    """

    def __init__(self, schema, options: dict):
        self.schema = schema
        self.options = {str(k).lower(): v for k, v in dict(options).items()}

    def initialOffset(self):
        return {"position": 0}

    def latestOffset(self):
        return {"position": make_transport(self.options).end()}

    def partitions(self, start, end):
        return [InputPartition(p) for p in make_transport(self.options).parts(start["position"], end["position"])]

    def read(self, partition):
        for record in make_transport(self.options).fetch_part(partition.value):
            yield _row(record, self.schema)


class PagedApiSource(DataSource):
    """``spark.read.format("paged_api")``: the request API as a table, one partition per page."""

    @classmethod
    def name(cls):
        return "paged_api"

    def schema(self):
        return schemas.FEED_SCHEMA

    def reader(self, schema):
        options = {str(k).lower(): v for k, v in dict(self.options).items()}
        return (PagedApiReader if options.get("pushfilters") == "true" else WholePagesReader)(schema, options)

    def streamReader(self, schema):
        return PagedApiStream(schema, self.options)


def read_paged_api(
    spark: SparkSession,
    path: str | None = None,
    url: str | None = None,
    since: str | None = None,
    max_pages: int | None = None,
    pull_id: int | None = None,
) -> DataFrame:
    """Read request records from saved pages (``path``) or a live endpoint (``url``).

    Records straight from the API name no pull.  With ``pull_id`` they are stamped
    with it, their page and the time of this call, as landing them needs.
    """
    spark.dataSource.register(PagedApiSource)
    reader = spark.read.format("paged_api").option("pushFilters", spark.conf.get(PUSHDOWN, "false").lower())
    if url is not None:
        reader = reader.option("transport", "http").option("url", url)
    else:
        reader = reader.option("transport", "files").option("path", path)
    if since is not None:
        reader = reader.option("since", since)
    if max_pages is not None:
        reader = reader.option("maxPages", str(max_pages))
    if pull_id is not None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        reader = reader.option("pullId", str(pull_id)).option("fetchedAt", now.isoformat(timespec="microseconds"))
    return reader.load()


def stream_paged_api(spark: SparkSession, path: str | None = None, url: str | None = None, order: str = ":id") -> DataFrame:
    """All records of saved pages or a live endpoint, and those added later, as a stream.

    ``order`` is the endpoint's order of arrival.
    """
    spark.dataSource.register(PagedApiSource)
    reader = spark.readStream.format("paged_api")
    if url is not None:
        return reader.option("transport", "http").option("url", url).option("order", order).load()
    return reader.option("transport", "files").option("path", path).load()
