"""Read large CSV files in many tasks, though their quoted text may hold line breaks.

A line break ends a record only outside quoted fields, and a task that starts in the
middle of a file can't tell where it is. So a first pass finds for each stretch of a file
whether it ends inside a quoted field, for both ways in which it may start. That settles
every start. A second pass joins the lines of each record, and the few records that cross
from one stretch into the next are put together from their pieces.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_OPENING = re.compile(r'(?:^|,)"')
_CLOSING = re.compile(r'[^"]*(?:""[^"]*)*"(?!")')

_ENDS = "file string, start long, from_outside boolean, from_inside boolean, carriage_return boolean"
_PIECES = pa.schema([("record", pa.string()), ("file", pa.string()), ("start", pa.int64()), ("closes", pa.bool_())])


def _open_after(line: str, is_open: bool) -> bool:
    """Whether a quoted field is open after a line, given whether one was open before it."""
    if '"' not in line:
        return is_open
    at = 0
    while True:
        if not is_open:
            opening = _OPENING.search(line, at)
            if opening is None:
                return False
            at = opening.end()
        closing = _CLOSING.match(line, at)
        if closing is None:
            return True
        at, is_open = closing.end(), False


def _ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each stretch ends, and whether its first line has a carriage return."""
    ends: dict[tuple[str, int], tuple[bool, bool, bool]] = {}
    for batch in batches:
        for line, *stretch in zip(*[column.to_pylist() for column in batch.columns]):
            outside, inside, returns = ends.get(tuple(stretch), (False, True, line.endswith("\r")))
            ends[tuple(stretch)] = _open_after(line, outside), _open_after(line, inside), returns
    rows = [(*stretch, *end) for stretch, end in ends.items()]
    names = ["file", "start", "from_outside", "from_inside", "carriage_return"]
    if rows:
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows])


def _joined(open_after: dict[str, list[tuple[int, bool]]], returns: set[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that joins lines to records, given whether a quoted field is open after each stretch that has quotes.

    Whole records name no file. Pieces name their stretch, and whether they close the record.
    """

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, lines, is_open, is_piece, is_header = (None, None), [], False, False, False

        def rest() -> list[tuple]:
            # A header that goes on in the next stretch is marked by its start, to be left out with the rest of it.
            return [("\n".join(lines), here[0], -1 if is_header else here[1], False)] if lines else []

        for batch in batches:
            out = []
            for line, *stretch in zip(*[column.to_pylist() for column in batch.columns]):
                if tuple(stretch) != here:
                    out += rest()
                    here, lines = tuple(stretch), []
                    earlier = [end for end in open_after[here[0]] if end[0] < here[1]]
                    is_open = is_piece = bool(earlier) and earlier[-1][1]
                    is_header = here[1] == 0
                is_open = _open_after(line, is_open)
                if not is_open and here[0] in returns:
                    line = line.removesuffix("\r")
                lines.append(line)
                if is_open:
                    continue
                record, lines = "\n".join(lines), []
                if is_piece:
                    out.append((record, *here, True))
                elif record and not is_header:
                    out.append((record, None, None, None))
                is_piece, is_header = False, is_header and not record
            yield _pieces(out)
        yield _pieces(rest())

    return join


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(_PIECES)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES)], schema=_PIECES)


def _crossing(pieces: DataFrame) -> DataFrame:
    """Whole records from the pieces in neighbouring stretches; there are at most two for each stretch."""
    # In a stretch, the piece that closes a record comes before the one that begins the next.
    before = Window.partitionBy("file").orderBy("start", F.col("closes").desc()).rowsBetween(Window.unboundedPreceding, -1)
    numbered = pieces.withColumn("number", F.coalesce(F.count_if("closes").over(before), F.lit(0)))
    parts = F.array_sort(F.collect_list(F.struct("start", (~F.col("closes")).alias("last"), "record")))
    return numbered.groupBy("file", "number").agg(F.array_join(F.transform(parts, lambda p: p["record"]), "\n").alias("record"),
                                                  F.min("start").alias("start")).where("start >= 0").select("record")


def read_records(spark: SparkSession, files: list[str], header: Iterable[str], options: dict[str, str]) -> DataFrame:
    """The records of CSV files that share a header, all columns as text.

    Lines end with a line feed, after a carriage return if the file's first line has one.
    One row for each stretch that a task reads, of 128 MB by default, reaches the driver.
    """
    lines = spark.read.option("lineSep", "\n").text(files).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    telling = lines.where(F.col("value").contains('"') | (F.col("start") == 0))  # other lines leave quoted fields as they are
    open_after: dict[str, list[tuple[int, bool]]] = {}
    returns = set()
    for file, start, from_outside, from_inside, carriage_return in sorted(telling.mapInArrow(_ends, _ENDS).collect()):
        ends = open_after.setdefault(file, [])
        if start == 0 and carriage_return:
            returns.add(file)
        ends.append((start, from_inside if ends and ends[-1][1] else from_outside))
    pieces = lines.mapInArrow(_joined(open_after, returns), "record string, file string, start long, closes boolean")
    records = pieces.where("file IS NULL").select("record")
    if any(is_open for ends in open_after.values() for _, is_open in ends):
        records = records.unionByName(_crossing(pieces.where("file IS NOT NULL")))
    columns = list(header)
    schema = ", ".join(f"_c{i} string" for i in range(len(columns)))
    parsed = F.from_csv("record", schema, {**options, "lineSep": "\n"})
    return records.select(F.inline(F.array(parsed))).toDF(*columns)
