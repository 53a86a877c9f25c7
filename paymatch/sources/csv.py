"""Raw CSV extracts: typed reads and faithful writes.

Reads bind columns by header name and start from strings, then cast: a
declared schema would bind by position and could silently swap columns.
Text is never altered: no trimming, and only an empty field is NULL, so a
literal ``NA`` stays text. Quoted fields may hold commas, doubled quotes and
line breaks; line breaks need multi-line parsing, which is the default and
is used for free-text tables. Spark parses such a file in one task, so large
ones are first cut into records by many tasks. Malformed records fail the read instead of
turning into NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymatch.functions.concurrency import run_all
from paymatch.sources.records import read_records

#: Bytes above which a file whose text may hold line breaks is read by several tasks.
LARGE_FILE = 64 * 1024 * 1024

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def _complete(file: str, header: Iterable[str], required: Iterable[str]) -> None:
    """Refuse a file that lacks required columns; an empty file has no header and no rows to lose."""
    missing = [c for c in required if c not in header]
    if header and missing:
        raise ValueError(f"{file} lacks columns {missing}")


def _by_header(spark: SparkSession, path: str | list[str], options: dict[str, str], required: list[str]) -> DataFrame:
    """All files read as text, each by its own header; columns a file lacks are NULL unless required."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    sizes = {r["path"]: r["length"] for r in found.collect() if not r["path"].rsplit("/", 1)[-1].startswith(("_", "."))}
    files = sorted(sizes)
    large = {f for f in files if options["multiLine"] == "true" and sizes[f] > LARGE_FILE}
    if len(files) < 2 and not large:
        rows = spark.read.options(**options).csv(path)
        _complete("".join(files), rows.columns, required)
        return rows
    headers = run_all([lambda f=f: tuple(spark.read.options(**options).csv(f).columns) for f in files])
    groups: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for file, header in zip(files, headers):
        _complete(file, header, required)
        groups.setdefault((header, file in large), []).append(file)
    parts = [read_records(spark, own, header, options) if is_large else spark.read.options(**options).csv(own)
             for (header, is_large), own in groups.items() if header or len(groups) == 1]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _strict_cast(text: Column, target: str, name: str) -> Column:
    """Cast text, failing on a value that does not parse, even with ANSI off."""
    typed = text.cast(target)
    bad = text.isNotNull() & typed.isNull()
    message = F.concat(F.lit(f"malformed {target} in column {name}: "), text)
    return F.when(bad, F.raise_error(message)).otherwise(typed)


def csv_scan_typed(spark: SparkSession, path: str | list[str], timestamp_cols: Iterable[str] = (),
                   types: dict[str, str] | None = None,
                   null_values: Iterable[str] = (), multi_line: bool = True,
                   required: Iterable[str] = ()) -> DataFrame:
    """Read CSV with a header; parse ``timestamp_cols`` as ``timestamp_ntz``
    and cast the columns named in ``types``. Other columns stay strings.

    ``null_values`` lists extra texts (such as ``NA``) to read as NULL; by
    default only an empty field is NULL. ``multi_line=False`` lets Spark
    split large files across tasks, for tables whose text never holds a line
    break. Several files may order their columns differently; each must have the
    ``required`` ones, unless it is empty.
    """
    raw = _by_header(spark, path, {**READ_OPTIONS, "multiLine": str(multi_line).lower()}, list(required))
    ts = set(timestamp_cols)
    types = types or {}
    nulls = list(null_values)
    cols = []
    for name in raw.columns:
        col = F.col(f"`{name}`")
        if nulls:
            col = F.when(col.isin(nulls), F.lit(None)).otherwise(col)
        target = "timestamp_ntz" if name in ts else types.get(name, "string")
        if target != "string":
            col = _strict_cast(col, target, name)
        cols.append(col.alias(name))
    return raw.select(cols)


def csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header and no index column.

    NULL becomes an empty field; text keeps its outer spaces, quotes are
    doubled and fields with separators or line breaks are quoted. The write
    fails rather than replace existing files at ``path``.
    """
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
