"""Read the schema and row count of each inbox entry from its Parquet footers.

The footer of every part file that a scan of the entry would read is inspected, so the result for
an entry never depends on the other entries or on how many there are.
"""

from __future__ import annotations

import dataclasses
import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.schemas import BIGINT, STRING, build_schema
from cabstand.sources import files, small_files

NANOS_AS_LONG_CONF = "spark.sql.legacy.parquet.nanosAsLong"

_CONCURRENT_LOOKUPS = 16
_MIN_NAMES_FOR_EXECUTORS = 64
# File names that a Spark scan never skips as hidden or in-progress files.
_VISIBLE_FILE_PATTERN = re.compile(r"[^._].*\.parquet")
_PARQUET_MAGIC_BYTES = (b"PAR1", b"PARE")
_NOT_PARQUET_MESSAGE = "is not a Parquet file"
_NANOSECOND_COLUMN_PATTERN = re.compile(r"(?m)^  \w+ int64 (.+) \(TIMESTAMP\(NANOS,")
_SPARK_ERROR_PATTERN = re.compile(r"\[[A-Z_.]+\] .*")


@dataclass(frozen=True)
class FileLayout:
    """The Spark schema of a set of files, or the ``error`` that prevents reading them.

    ``nanoseconds`` lists the nanosecond timestamp columns, such as those written by pandas. Spark
    has no matching type and reads them as longs.
    """

    schema: StructType | None = None
    nanoseconds: tuple[str, ...] = ()
    error: str | None = None

    @cached_property
    def schema_text(self) -> str | None:
        """The schema in ``simpleString`` format, or None if the files are unreadable."""
        return None if self.schema is None else self.schema.simpleString()

    def __hash__(self) -> int:
        return hash((self.schema_text, self.nanoseconds, self.error))

    def columns(self) -> list[tuple[str, str]] | None:
        """Return the name and type of each column, or None if the files are unreadable."""
        if self.schema is None:
            return None
        dtypes = ((field.name, field.dataType.simpleString()) for field in self.schema)
        return [
            (name, "timestamp" if name in self.nanoseconds else dtype)
            for name, dtype in dtypes
        ]


@dataclass(frozen=True)
class EntryMetadata:
    """Footer metadata for a single file or a directory of part files.

    ``is_small`` marks a file that was fully decoded and can be read in bulk with similar files.
    It also depends on the file system, so it is excluded from equality comparisons.
    """

    layout: FileLayout
    parts: int = 0
    rows: int = 0
    is_small: bool = dataclasses.field(default=False, compare=False)


class _Footer(NamedTuple):
    """A part file's footer summary, or its read ``error``. Equal digests imply equal layouts.

    ``decoded_as`` holds the decoded schema of a small part file that Arrow could read in full.
    """

    digest: str | None = None
    rows: int = 0
    error: str | None = None
    decoded_as: str | None = None


def inspect_entries(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    layout_cache: dict[str, FileLayout] | None = None,
) -> dict[str, EntryMetadata]:
    """Return metadata for the named entries in ``folder``.

    Executors read all footers in one job. Spark then infers one schema per distinct footer digest,
    so the job count scales with the number of layouts, not entries. Pass the same
    ``layout_cache`` to reuse inferred layouts across calls.
    """
    valid_names = [name for name in names if ":" not in name]
    parts_by_entry = defaultdict(list)
    part_metadata = inspect_parts(
        spark, folder, _list_parts(spark, folder, valid_names), layout_cache
    )
    for path, part in part_metadata.items():
        parts_by_entry[path.partition("/")[0]].append(part)
    entries = dict.fromkeys(
        names, EntryMetadata(FileLayout(error="Spark cannot open a name with a colon."))
    )
    for name in valid_names:
        entry_parts = parts_by_entry[name]
        layout = _merged(list(dict.fromkeys(part.layout for part in entry_parts)))
        is_small = name in part_metadata and part_metadata[name].is_small
        entries[name] = EntryMetadata(
            layout, len(entry_parts), sum(part.rows for part in entry_parts), is_small
        )
    return entries


def inspect_parts(
    spark: SparkSession,
    folder: str,
    parts: Sequence[str],
    layout_cache: dict[str, FileLayout] | None = None,
) -> dict[str, EntryMetadata]:
    """Return metadata for individual Parquet files, given their paths relative to ``folder``."""
    footers = _footers_from_executors(spark, folder, parts)
    footers |= _map_concurrently(
        partial(_footer_from_here, spark, folder), set(parts) - footers.keys()
    )
    layouts = _layouts(
        spark, folder, footers, {} if layout_cache is None else layout_cache
    )

    def build_metadata(footer: _Footer, layout: FileLayout) -> EntryMetadata:
        is_small = not layout.error and footer.decoded_as == layout.schema_text
        return EntryMetadata(layout, 1, footer.rows, is_small)

    return {part: build_metadata(footers[part], layouts[part]) for part in parts}


def list_scanned_parts(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[str]:
    """List the part files that Spark's own scan finds for these entries, relative to ``folder``."""
    if not names:
        return []
    patterns = [files.escape_glob(files.join(folder, name)) for name in names]
    scan_df = spark.read.schema(build_schema(any=STRING)).parquet(
        *patterns, recursiveFileLookup=True
    )
    root = unquote(urlsplit(files.to_url(spark, folder)).path).rstrip("/") + "/"
    paths = (
        unquote(urlsplit(url).path).removeprefix(root)
        for url in files.list_scanned_urls(scan_df)
    )
    return sorted(
        path for path in paths if not path.endswith(("/_metadata", "/_common_metadata"))
    )


def _list_parts(spark: SparkSession, folder: str, names: Sequence[str]) -> list[str]:
    """Like :func:`list_scanned_parts`, but detect single files on the executors for long lists."""
    if len(names) < _MIN_NAMES_FOR_EXECUTORS:
        return list_scanned_parts(spark, folder, names)
    url = small_files.to_arrow_url(spark, folder)

    def filter_single_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with suppress(OSError, pa.ArrowException):
            fs, root = FileSystem.from_uri(url)
            for batch in batches:
                paths = [f"{root}/{name}" for name in batch["part"].to_pylist()]
                yield batch.filter([info.is_file for info in fs.get_file_info(paths)])

    visible_df = small_files.distribute_parts(
        spark, list(filter(_VISIBLE_FILE_PATTERN.fullmatch, names))
    )
    single_files = {
        name
        for (name,) in visible_df.mapInArrow(
            filter_single_files, "part string"
        ).collect()
    }
    return sorted(
        [
            *single_files,
            *list_scanned_parts(spark, folder, sorted(set(names) - single_files)),
        ]
    )


def _footers_from_executors(
    spark: SparkSession, folder: str, parts: Sequence[str]
) -> dict[str, _Footer]:
    """Read footers on executors, omitting files Arrow cannot open (e.g. on unsupported storage)."""
    if not parts:
        return {}
    url = small_files.to_arrow_url(spark, folder)
    decode = small_files.make_decoder()
    max_bytes = small_files.MAX_BYTES
    max_rows = small_files.MAX_SMALL_FILE_ROWS
    schema = build_schema(part=STRING, digest=STRING, rows=BIGINT, decoded_as=STRING)
    arrow_schema = to_arrow_schema(schema)

    # Nested functions are serialized with the tasks, so executors don't need this package.
    def extract_metadata(file: pa.NativeFile) -> dict[str, object]:
        content = file.read_buffer() if file.size() <= max_bytes else None
        if (
            content is not None
            and content[-4:].to_pybytes() not in _PARQUET_MAGIC_BYTES
        ):
            return {}
        footer = pq.ParquetFile(
            file if content is None else pa.BufferReader(content)
        ).metadata
        parquet_schema = str(footer.schema).partition("\n")[2]
        spark_schema = (footer.metadata or {}).get(
            b"org.apache.spark.sql.parquet.row.metadata"
        )
        digest = hashlib.sha256(f"{parquet_schema}{spark_schema}".encode()).hexdigest()
        metadata = {"digest": digest, "rows": footer.num_rows}
        uncompressed_bytes = sum(
            footer.row_group(i).total_byte_size for i in range(footer.num_row_groups)
        )
        if (
            content is not None
            and footer.num_rows <= max_rows
            and uncompressed_bytes <= max_bytes
        ):
            with suppress(
                OSError, TypeError, ValueError, pa.ArrowException, PySparkException
            ):
                rows, decoded_schema = decode(content)
                if len(rows) == footer.num_rows:
                    metadata["decoded_as"] = decoded_schema
        return metadata

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            fs, root = FileSystem.from_uri(url)
        except (OSError, pa.ArrowException):
            return
        for batch in batches:
            records = []
            for part in batch["part"].to_pylist():
                with (
                    suppress(OSError, ValueError, pa.ArrowException),
                    fs.open_input_file(f"{root}/{part}") as file,
                ):
                    records.append({"part": part, **extract_metadata(file)})
            if records:
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    footers_df = small_files.distribute_parts(spark, parts).mapInArrow(
        read_footers, schema
    )
    return {
        part: (
            _Footer(digest, row_count, decoded_as=decoded_schema)
            if digest
            else _not_parquet_footer(part)
        )
        for part, digest, row_count, decoded_schema in footers_df.collect()
    }


def _footer_from_here(spark: SparkSession, folder: str, part: str) -> _Footer:
    try:
        parquet_schema, row_count = files.read_footer(spark, files.join(folder, part))
    except (PySparkException, Py4JJavaError) as error:
        if _NOT_PARQUET_MESSAGE in (message := _summarize_error(error)):
            return _not_parquet_footer(part)
        return _Footer(error=f"[UNREADABLE_FOOTER] {part}: {message}")
    return _Footer(hashlib.sha256(parquet_schema.encode()).hexdigest(), row_count)


def _not_parquet_footer(part: str) -> _Footer:
    return _Footer(
        error=f"[UNREADABLE_FOOTER] {part}: It {_NOT_PARQUET_MESSAGE}, or is cut off."
    )


def _layouts(
    spark: SparkSession,
    folder: str,
    footers: dict[str, _Footer],
    layout_cache: dict[str, FileLayout],
) -> dict[str, FileLayout]:
    # Enable nanosecond timestamps in a cloned session to leave the caller's config unchanged.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(NANOS_AS_LONG_CONF, "true")
    infer_layout = partial(_layout_of, cloned_session, folder)

    sample_by_digest = {
        footer.digest: part for part, footer in sorted(footers.items()) if footer.digest
    }
    layouts = _map_concurrently(
        infer_layout,
        (
            part
            for digest, part in sample_by_digest.items()
            if digest not in layout_cache
        ),
    )
    layout_cache |= {
        footers[part].digest: layout
        for part, layout in layouts.items()
        if not layout.error
    }
    for part, footer in footers.items():
        if footer.error:
            layouts[part] = FileLayout(error=footer.error)
        elif footer.digest in layout_cache:
            layouts[part] = layout_cache[footer.digest]
    # Errors are file-specific and may be transient, so infer the remaining parts individually.
    return layouts | _map_concurrently(infer_layout, footers.keys() - layouts.keys())


def _layout_of(spark: SparkSession, folder: str, part: str) -> FileLayout:
    path = files.join(folder, part)
    try:
        nanosecond_columns = _NANOSECOND_COLUMN_PATTERN.findall(
            files.read_footer(spark, path)[0]
        )
        return FileLayout(
            spark.read.parquet(files.escape_glob(path)).schema,
            tuple(nanosecond_columns),
        )
    except (PySparkException, Py4JJavaError) as error:
        return FileLayout(error=_summarize_error(error))


def _merged(layouts: Sequence[FileLayout]) -> FileLayout:
    """Merge the layouts of an entry's part files. Columns may be missing but must not conflict."""
    if not layouts:
        return FileLayout(error="Spark finds no part file to read.")
    if len(layouts) == 1 or any(layout.error for layout in layouts):
        return max(layouts, key=lambda layout: layout.error is not None)
    fields = {field.name: field for layout in layouts for field in layout.schema}
    columns = {column for layout in layouts for column in layout.columns()}
    if len(columns) > len({name.lower() for name in fields}):
        return FileLayout(error="The part files disagree on a column.")
    nanosecond_columns = sorted(
        {name for layout in layouts for name in layout.nanoseconds}
    )
    return FileLayout(build_schema(*fields.values()), tuple(nanosecond_columns))


def _map_concurrently[Result](
    lookup: Callable[[str], Result], parts: Iterable[str]
) -> dict[str, Result]:
    parts = list(parts)
    with ThreadPoolExecutor(_CONCURRENT_LOOKUPS) as pool:
        return dict(zip(parts, pool.map(lookup, parts), strict=True))


def _summarize_error(error: Exception) -> str:
    if error_match := _SPARK_ERROR_PATTERN.search(str(error)):
        return error_match[0]
    return str(getattr(error, "java_exception", error)).partition("\n")[0]
