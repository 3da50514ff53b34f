"""Rows of ``.xlsx`` workbooks as text, read cell by cell with the standard library alone.

Only cells with a value count, so a stray format far out in a sheet costs nothing.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that show a date, with or without a time.
DATE_FORMATS = {14, 15, 16, 17, 22}
def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _date_styles(styles: bytes) -> set[int]:
    """Numbers of the cell styles that show a number as a date."""
    root = ET.fromstring(styles)
    dates = set(DATE_FORMATS)
    for f in root.iterfind("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^]]*\]|\\.', "", f.get("formatCode", "")).lower()
        if "y" in code or "d" in code:
            dates.add(int(f.get("numFmtId")))
    return {i for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)) if int(xf.get("numFmtId") or 0) in dates}


def _as_date(serial: str) -> str:
    """ISO text of a day number of the 1900 date system; numbers beyond the calendar stay."""
    try:
        at = dt.datetime(1899, 12, 30) + dt.timedelta(seconds=round(float(serial) * 86400))
    except OverflowError:
        return serial
    return at.isoformat() if at.time() != dt.time() else at.date().isoformat()


def _elements(part, name: str) -> Iterator[ET.Element]:
    """Elements of one name in a part of the archive, each dropped once it is used."""
    for _, element in ET.iterparse(part):
        if element.tag == f"{{{NS['m']}}}{name}":
            yield element
            element.clear()


def _value(c: ET.Element, shared: list[str], dates: set[int]) -> str | None:
    kind, v = c.get("t"), c.findtext("m:v", None, NS)
    if kind == "inlineStr":
        inline = c.find("m:is", NS)
        return _text(inline) if inline is not None else None
    if not v:
        return None
    if kind == "s":
        return shared[int(v)]
    if kind == "b":
        return "TRUE" if v == "1" else "FALSE"
    return _as_date(v) if kind in (None, "n") and int(c.get("s") or 0) in dates else v


def first_sheet_rows(content: bytes) -> Iterator[list[str]]:
    """Rows of the sheet listed first, as cell texts up to the last one with a value.

    Cells without a value are empty texts; rows without any are left out.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            with z.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _elements(part, "si")]
        dates = _date_styles(z.read("xl/styles.xml")) if "xl/styles.xml" in names else set()
        sheet = ET.fromstring(z.read("xl/workbook.xml")).find("m:sheets/m:sheet", NS)
        links = ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("rel:Relationship", NS)
        targets = {x.get("Id"): x.get("Target") for x in links}
        target = targets[sheet.get(f"{{{NS['r']}}}id")]
        with z.open(target.lstrip("/") if target.startswith("/") else f"xl/{target}") as part:
            for row in _elements(part, "row"):
                cells = []
                for at, c in enumerate(row.findall("m:c", NS)):
                    value = _value(c, shared, dates)
                    if value:
                        place = _col_index(c.get("r").rstrip("0123456789")) if c.get("r") else at
                        cells += [""] * (place - len(cells)) + [value]
                if cells:
                    yield cells
