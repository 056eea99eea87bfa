"""Reading many spreadsheet workbooks (``.xlsx``) into one table.

Spark has no spreadsheet source, so the files are listed and read as binary
by Spark (``binaryFile``) and each file is parsed on an executor inside
``mapInPandas``: an ``.xlsx`` file is a zip of XML parts, read here with the
standard library (``zipfile`` and ``xml.etree``), covering shared and inline
strings, numbers, booleans and sparse cells.  Parallelism is one task per
file, so a folder of many workbooks is read by the whole cluster; nothing
passes through the driver except the header row of each distinct layout.

Every output row carries its file, sheet name and 1-based sheet row number.
Cells are text (as a spreadsheet shows them); callers cast with the column
functions.  Convert once to Parquet when the same workbooks are read again.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.names import clean_names
from civitas.sources.sinks import checkpoint_table

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")

ROW_SCHEMA = "file string, sheet string, row_number long, cells array<string>, first_row boolean"


def _tag(name: str) -> str:
    return f"{{{MAIN_NS}}}{name}"


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text_of(node) -> str:
    """All text runs of a string item (``<si>`` or ``<is>``) joined."""
    return "".join(t.text or "" for t in node.iter(_tag("t")))


def _number_text(raw: str) -> str:
    """Numbers as a sheet shows them: integers without a trailing ``.0``."""
    try:
        value = float(raw)
    except ValueError:
        return raw
    if value.is_integer() and abs(value) < 1e15:
        return str(int(value))
    return repr(value)


def _sheet_paths(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """``(sheet name, part path)`` in workbook order."""
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{PACKAGE_REL_NS}}}Relationship")}
    out = []
    for sheet in workbook.iter(_tag("sheet")):
        target = targets[sheet.get(f"{{{REL_NS}}}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), path))
    return out


def sheet_rows(content: bytes, sheet: int | str = 1) -> tuple[str, list[tuple[int, list]]]:
    """Rows of one sheet of an ``.xlsx`` file as ``(row number, cell texts)``.

    ``sheet`` is a 1-based position or a sheet name.  Empty cells inside a
    row are ``None``; rows with no cell at all are not returned.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        sheets = _sheet_paths(book)
        if isinstance(sheet, int):
            name, path = sheets[sheet - 1]
        else:
            matches = [s for s in sheets if s[0] == sheet]
            if not matches:
                raise ValueError(f"no sheet named {sheet!r}")
            name, path = matches[0]
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            strings = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in strings.iter(_tag("si"))]
        root = ElementTree.fromstring(book.read(path))
    rows = []
    for row in root.iter(_tag("row")):
        number = int(row.get("r"))
        values: dict[int, str | None] = {}
        for position, cell in enumerate(row.iter(_tag("c"))):
            ref = cell.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else position
            kind = cell.get("t", "n")
            v = cell.find(_tag("v"))
            if kind == "inlineStr":
                node = cell.find(_tag("is"))
                text = _text_of(node) if node is not None else None
            elif v is None or v.text is None:
                text = None
            elif kind == "s":
                text = shared[int(v.text)]
            elif kind == "b":
                text = "TRUE" if v.text == "1" else "FALSE"
            elif kind in ("str", "e"):
                text = v.text
            else:
                text = _number_text(v.text)
            values[col] = text
        if values:
            width = max(values) + 1
            rows.append((number, [values.get(i) for i in range(width)]))
    return name, rows


def _parse_files(sheet: int | str, skip: int):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name, rows = sheet_rows(bytes(content), sheet)
                kept = [(path, name, n, cells) for n, cells in rows if n > skip]
                first = [i == 0 for i in range(len(kept))]
                frame = pd.DataFrame(kept, columns=["file", "sheet", "row_number", "cells"])
                frame["first_row"] = first
                yield frame

    return parse


def workbook_files(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """``path`` and ``content`` of every workbook under ``path``."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    return reader.load(path).select("path", "content")


def workbook_rows(files: DataFrame, sheet: int | str = 1, skip: int = 0) -> DataFrame:
    """Raw rows of one sheet of every workbook in ``files(path, content)``.

    Columns: ``file``, ``sheet``, ``row_number``, ``cells`` and ``first_row``
    (true for the first kept row of each file).  Sheet rows ``1..skip`` are
    left out.  Each file is parsed whole in one task.
    """
    return files.select("path", "content").mapInPandas(_parse_files(sheet, skip), ROW_SCHEMA)


def read_workbooks(files: DataFrame, sheet: int | str = 1, skip: int = 0, header: bool = True, names=None) -> DataFrame:
    """One table over many workbooks: the chosen sheet, ``skip`` rows skipped, optional header.

    ``files`` has a ``path`` and a ``content`` for each (:func:`workbook_files`).
    They are parsed once, and their rows are saved in the shared folder.
    With ``header``, the first kept row of each file names its columns, and
    the names are passed through :func:`civitas.functions.clean_names`; all
    files must share one header.  Without it, ``names`` (or ``x1, x2, ...``)
    name the columns.  Output columns are ``file``, ``sheet``,
    ``row_number`` and then the cells as text.
    """
    rows = checkpoint_table(workbook_rows(files, sheet, skip))
    if header:
        # One header per distinct layout: a handful of short rows.
        layouts = rows.where("first_row").select("cells").distinct().limit(2).collect()
        if len(layouts) > 1:
            raise ValueError("workbooks under the path have different header rows")
        header_cells = list(layouts[0]["cells"]) if layouts else []
        columns = clean_names([c if c is not None else "" for c in header_cells])
        body = rows.where(~F.col("first_row"))
    else:
        body = rows
        if names is None:
            width = body.agg(F.max(F.size("cells"))).first()[0] or 0
            columns = [f"x{i + 1}" for i in range(width)]
        else:
            columns = list(names)
    return body.select(
        "file", "sheet", "row_number", *[F.get(F.col("cells"), i).alias(c) for i, c in enumerate(columns)]
    )
