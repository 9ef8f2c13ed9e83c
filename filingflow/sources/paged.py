"""A paged record source read in parallel on the executors, as a Python data source.

The remote dataset is served in pages: page ``p`` (from 1) holds up to ``limit`` records starting
at offset ``(p - 1) * limit`` in a stable order, and the first empty page marks the end. With
``readers`` = P input partitions, partition ``i`` reads pages ``first + i``, ``first + i + P``, ...
until its own first empty page, so no count request is needed, every page is fetched by exactly one
task, and P bounds the load on the remote service. Records never pass through the driver.

Each page request is tried ``attempts`` times, ``retry_delay`` seconds apart, on any error; then the
task fails (and Spark's task retry applies). A failed page is never taken as the end of the data.

A transport answers ``fetch(offset, limit, where)`` with the records of one page as a PyArrow table
(or a list of dicts). ``where`` is a mapping of field to value that the transport applies as a
filter: a text asks for equal values, ``Later(text)`` for greater ones and records without the field.
Values are passed as data, never pasted into a query text.

Options of ``spark.read.format("paged")``:

- ``transport``: ``parquet`` (serve a Parquet dataset, option ``path``, in the order of
  ``order_by``; option ``index`` from ``number_records`` for large tables), ``http`` (a JSON API, options ``url`` and ``dataset``) or ``module:attribute``
  naming a factory that takes the options and returns a transport.
- ``limit`` (2000), ``readers`` (4), ``attempts`` (3), ``retry_delay`` (5 seconds).
- ``where_column`` and ``where_value``: the equality filter the source applies.
- ``later_column`` and ``later_than``: only records whose field is a greater text, or missing.
- ``first_page`` (1) and ``last_page`` (unbounded): the page range to read.
"""

from __future__ import annotations

import bisect
import importlib
import json
import time
import urllib.parse
import urllib.request
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, StructField, StructType

from filingflow._workers import ship_package
from filingflow.schema import RAW_SCHEMA

PAGE_COLUMN = "page"
DEFAULT_LIMIT = 2000
DEFAULT_READERS = 4
DEFAULT_ATTEMPTS = 3
DEFAULT_RETRY_DELAY = 5.0
#: Row groups of an index are small, so that a page decodes little beside its own records.
INDEX_GROUP_BYTES = 4 << 20

PAGED_SCHEMA = StructType([*RAW_SCHEMA.fields, StructField(PAGE_COLUMN, IntegerType())])


class PageFetchError(RuntimeError):
    """A page could not be fetched within the allowed attempts."""


@dataclass(frozen=True)
class Later:
    """A filter value that asks for texts greater than ``than``, and for records without the field."""

    than: str


# ------------------------------------------------------------------ transports


class ParquetPages:
    """Serves a Parquet file or directory as pages, in ascending ``order_by`` order.

    ``index`` is a folder written by ``number_records``, which holds the served records in their order:
    a page is then a run of neighbouring rows and opens only the row groups it lies in. Without it the
    order of the whole table is worked out in the reading process, which suits small tables only.
    """

    # Decoded row groups kept by one reader, so consecutive pages from one group read it once.
    CACHED_ROW_GROUPS = 4

    def __init__(self, path: str, order_by: str = "record_id", index: str | None = None) -> None:
        self.path = path
        self.order_by = order_by
        self.index = index
        self._groups: dict[tuple[str, int], pa.Table] = {}
        self._footers: dict[str, list[int]] = {}
        self._runs: tuple[list[tuple[str, int]], list[int]] | None = None
        self._orders: dict[tuple, pa.Table] = {}

    def _row_group(self, file: str, group: int) -> pa.Table:
        key = (file, group)
        if key not in self._groups:
            if len(self._groups) >= self.CACHED_ROW_GROUPS:
                self._groups.pop(next(iter(self._groups)))
            self._groups[key] = parquet_file(file).read_row_group(group)
        return self._groups[key]

    def _group_starts(self, file: str) -> list[int]:
        """Row numbers at which the row groups of a file start, and their end."""
        if file not in self._footers:
            footer = parquet_file(file).metadata
            self._footers[file] = [0, *accumulate(footer.row_group(g).num_rows for g in range(footer.num_row_groups))]
        return self._footers[file]

    def _run(self, offset: int, limit: int) -> list[pa.Table]:
        """The records from ``offset`` on, out of the row groups of the index that they lie in."""
        if self._runs is None:
            groups, sizes = [], [0]
            for file in parquet_files(self.index):
                starts = self._group_starts(file)
                groups += [(file, g) for g in range(len(starts) - 1)]
                sizes += [end - start for start, end in zip(starts, starts[1:])]
            self._runs = groups, list(accumulate(sizes))
        groups, starts = self._runs
        found, at, end = [], offset, min(offset + limit, starts[-1])
        while at < end:
            g = bisect.bisect_right(starts, at) - 1
            part = self._row_group(*groups[g]).slice(at - starts[g], end - at)
            found.append(part)
            at += part.num_rows
        return found

    def _ordered(self, where: Mapping[str, str | Later] | None) -> pa.Table:
        """File and row of all matching records in order."""
        key = tuple(sorted((where or {}).items(), key=lambda item: item[0]))
        if key not in self._orders:
            parts = []
            for file in parquet_files(self.path):
                t = parquet_file(file).read(columns=[self.order_by, *sorted(where or {})])
                part = pa.table({"key": t[self.order_by], "file": pa.array([file] * len(t), pa.string()), "row": pa.array(range(len(t)), pa.int64())})
                for c, v in (where or {}).items():
                    if isinstance(v, Later):
                        kept = pc.or_kleene(pc.is_null(t[c]), pc.greater(t[c], pa.scalar(v.than, t.schema.field(c).type)))
                    else:
                        kept = pc.equal(t[c], pa.scalar(v, t.schema.field(c).type))
                    part, t = part.filter(kept), t.filter(kept)
                parts.append(part)
            order = [("key", "ascending"), ("file", "ascending"), ("row", "ascending")]
            self._orders[key] = pa.concat_tables(parts).sort_by(order) if parts else pa.table({"file": [], "row": []})
        return self._orders[key]

    def fetch(self, offset: int, limit: int, where: Mapping[str, str | Later] | None = None) -> pa.Table:
        if self.index:
            run = self._run(offset, limit)
            return pa.concat_tables(run) if run else RAW_SCHEMA_ARROW.empty_table()
        page = self._ordered(where).slice(offset, limit)
        if page.num_rows == 0:
            return RAW_SCHEMA_ARROW.empty_table()
        places: dict[tuple[str, int], list[tuple[int, int]]] = {}
        for at, (file, row) in enumerate(zip(page["file"].to_pylist(), page["row"].to_pylist())):
            starts = self._group_starts(file)
            group = bisect.bisect_right(starts, row) - 1
            places.setdefault((file, group), []).append((at, row - starts[group]))
        parts = [self._row_group(*key).take(pa.array([row for _, row in held], pa.int64())) for key, held in places.items()]
        order = [at for held in places.values() for at, _ in held]
        return pa.concat_tables(parts).take(pc.sort_indices(pa.array(order, pa.int64())))


def parquet_files(path: str) -> list[str]:
    """The Parquet files at a path or URI, by name."""
    if "://" not in path and not path.startswith("file:"):
        return sorted(ds.dataset(path, format="parquet").files)
    system, inner = fs.FileSystem.from_uri(path)
    start = path.removesuffix(inner)
    return sorted(start + file for file in ds.dataset(inner, format="parquet", filesystem=system).files)


def parquet_file(file: str) -> pq.ParquetFile:
    if "://" not in file and not file.startswith("file:"):
        return pq.ParquetFile(file)
    system, inner = fs.FileSystem.from_uri(file)
    return pq.ParquetFile(inner, filesystem=system)


def number_records(spark: SparkSession, options: Mapping[str, str], index: str) -> dict[str, str]:
    """Write the records that a ``parquet`` source with ``options`` serves, in their order, to the folder ``index``.

    One Spark job sorts them by the key, then by their place in the table, so that every page is a run of
    neighbouring rows however the table itself is ordered. Returns ``options`` with the index. Options of
    other transports, or with an index, are returned as they are.
    """
    if options.get("transport", "parquet") != "parquet" or options.get("index"):
        return dict(options)
    key = options.get("order_by", "record_id")
    rows = spark.read.parquet(options["path"])
    for column, value in filters(options).items():
        wanted = F.col(column).isNull() | (F.col(column) > value.than) if isinstance(value, Later) else F.col(column) == value
        rows = rows.where(wanted)
    rows = rows.select(F.struct("*").alias("record"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    order = [F.col("record")[key].asc_nulls_last(), F.col("file").asc(), F.col("row").asc()]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("record.*")
    ordered.write.option("parquet.block.size", INDEX_GROUP_BYTES).parquet(index)
    return {**options, "index": index}


def filters(options: Mapping[str, str]) -> dict[str, str | Later]:
    """The filters that the options of a paged source ask for."""
    where: dict[str, str | Later] = {}
    if column := options.get("where_column"):
        where[column] = options.get("where_value", "")
    if column := options.get("later_column"):
        where[column] = Later(options["later_than"])
    return where


class HttpJsonPages:
    """A JSON API in the style of public open-data portals: ``GET <url>/resource/<dataset>.json``
    with ``$limit``, ``$offset``, ``$order`` and ``$where`` parameters.

    The filter value is written as a quoted string literal with quotes doubled, so it cannot change
    the meaning of the filter.
    """

    def __init__(self, url: str, dataset: str, order_by: str = ":id", timeout: float = 100.0, token: str | None = None):
        self.url = url.rstrip("/")
        self.dataset = dataset
        self.order_by = order_by
        self.timeout = timeout
        self.token = token

    @staticmethod
    def literal(value: str) -> str:
        return "'" + str(value).replace("'", "''") + "'"

    @classmethod
    def condition(cls, column: str, value: str | Later) -> str:
        if isinstance(value, Later):
            return f"({column} > {cls.literal(value.than)} OR {column} IS NULL)"
        return f"{column} = {cls.literal(value)}"

    def fetch(self, offset: int, limit: int, where: Mapping[str, str | Later] | None = None) -> list[dict]:
        params = {"$limit": str(limit), "$offset": str(offset), "$order": self.order_by}
        if where:
            params["$where"] = " AND ".join(self.condition(c, v) for c, v in where.items())
        request = urllib.request.Request(f"{self.url}/resource/{self.dataset}.json?{urllib.parse.urlencode(params)}")
        if self.token:
            request.add_header("X-App-Token", self.token)
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return json.loads(response.read().decode("utf-8"))


def _arrow_type(spark_type) -> pa.DataType:
    name = spark_type.typeName()
    if name == "long":
        return pa.int64()
    if name == "integer":
        return pa.int32()
    if name == "struct":
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in spark_type.fields])
    return pa.string()


RAW_SCHEMA_ARROW = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in RAW_SCHEMA.fields])


def _text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, ensure_ascii=False)
    return str(value)


def _integer(value) -> int | None:
    try:
        return None if value is None or isinstance(value, bool) else int(str(value).strip())
    except ValueError:
        return None


def records_to_arrow(records: list[dict], schema: pa.Schema = RAW_SCHEMA_ARROW) -> pa.Table:
    """Ragged records to an Arrow table of ``schema``: absent keys are NULL, unknown keys dropped,
    numbers in text fields become their decimal text, a bare document string becomes its url,
    and an integer field that does not read as one is NULL."""
    columns = {}
    for field in schema:
        values = [r.get(field.name) for r in records]
        if pa.types.is_struct(field.type):
            values = [{"url": v} if isinstance(v, str) else (v if isinstance(v, dict) else None) for v in values]
            values = [None if v is None else {"url": _text(v.get("url"))} for v in values]
        elif pa.types.is_integer(field.type):
            values = [_integer(v) for v in values]
        else:
            values = [_text(v) for v in values]
        columns[field.name] = pa.array(values, field.type)
    return pa.table(columns, schema=schema)


def make_transport(options: Mapping[str, str]):
    kind = options.get("transport", "parquet")
    if kind == "parquet":
        return ParquetPages(options["path"], options.get("order_by", "record_id"), options.get("index"))
    if kind == "http":
        return HttpJsonPages(
            options["url"],
            options["dataset"],
            options.get("order_by", ":id"),
            float(options.get("timeout", "100")),
            options.get("token"),
        )
    module, _, attr = kind.partition(":")
    return getattr(importlib.import_module(module), attr)(dict(options))


# ------------------------------------------------------------------ the data source


@dataclass
class PageStride(InputPartition):
    """Pages ``first + index``, ``first + index + stride``, ... up to ``last`` (0 = unbounded)."""

    index: int
    stride: int
    first: int
    last: int


def fetch_with_retry(transport, offset: int, limit: int, where, attempts: int, delay: float, page: int):
    error: BaseException | None = None
    for attempt in range(1, attempts + 1):
        try:
            return transport.fetch(offset, limit, where)
        except Exception as exc:
            error = exc
            if attempt < attempts:
                time.sleep(delay)
    raise PageFetchError(f"page {page} failed after {attempts} attempts: {error!r}") from error


def _align(page: pa.Table | list, page_no: int, arrow_schema: pa.Schema) -> pa.Table:
    table = records_to_arrow(page) if isinstance(page, list) else page
    cols = {}
    for field in arrow_schema:
        if field.name == PAGE_COLUMN:
            cols[field.name] = pa.array([page_no] * table.num_rows, pa.int32())
        elif field.name in table.column_names:
            cols[field.name] = table[field.name].cast(field.type)
        else:
            cols[field.name] = pa.nulls(table.num_rows, field.type)
    return pa.table(cols, schema=arrow_schema)


class PagedReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType, transport=None) -> None:
        self.options = dict(options)
        self.transport = transport
        self.schema = schema
        self.limit = int(self.options.get("limit", DEFAULT_LIMIT))
        self.readers = max(1, int(self.options.get("readers", DEFAULT_READERS)))
        self.attempts = max(1, int(self.options.get("attempts", DEFAULT_ATTEMPTS)))
        self.delay = float(self.options.get("retry_delay", DEFAULT_RETRY_DELAY))
        self.first = int(self.options.get("first_page", "1"))
        self.last = int(self.options.get("last_page", "0"))
        self.where = filters(self.options)

    def partitions(self):
        n = self.readers
        if self.last:
            n = max(1, min(n, self.last - self.first + 1))
        return [PageStride(i, n, self.first, self.last) for i in range(n)]

    def read(self, partition: PageStride) -> Iterator[pa.RecordBatch]:
        transport = self.transport if self.transport is not None else make_transport(self.options)
        arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in self.schema.fields])
        page = partition.first + partition.index
        while not partition.last or page <= partition.last:
            records = fetch_with_retry(
                transport, (page - 1) * self.limit, self.limit, self.where or None, self.attempts, self.delay, page
            )
            n = records.num_rows if isinstance(records, pa.Table) else len(records)
            if n == 0:
                return
            yield from _align(records, page, arrow_schema).to_batches()
            page += partition.stride


class PagedDataSource(DataSource):
    """``spark.read.format("paged")``: raw records of a paged source plus the page they came on."""

    @classmethod
    def name(cls) -> str:
        return "paged"

    def schema(self) -> StructType:
        return PAGED_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return PagedReader(self.options, schema)


def read_pages(spark: SparkSession, options: Mapping[str, str], transport=None) -> DataFrame:
    """Read the paged source with ``options``.

    ``transport``, when given, is a picklable object with a ``fetch(offset, limit, where)`` method
    used instead of the ``transport`` option.
    """
    ship_package()
    fmt = PagedDataSource.name()
    if transport is None:
        spark.dataSource.register(PagedDataSource)
    else:
        bound = transport

        class TransportPages(PagedDataSource):
            @classmethod
            def name(cls) -> str:
                return "paged_transport"

            def reader(self, schema: StructType) -> DataSourceReader:
                return PagedReader(self.options, schema, bound)

        spark.dataSource.register(TransportPages)
        fmt = TransportPages.name()
    return spark.read.format(fmt).options(**{k: str(v) for k, v in options.items()}).load()
