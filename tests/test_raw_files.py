"""Loading of made-up client files: the same cells as CSV and as a workbook."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from tillcast.plans import store
from tillcast.sources.landing import read_upload_csv
from tillcast.sources.raw_files import landing_from_raw, raw_files_in
from tillcast.sources.warehouse import read_table
from tillcast.sources.workbook import first_sheet_rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINK = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def text(value, at=""):
    return f'<c {at} t="inlineStr"><is><t>{value}</t></is></c>'


SALES = [[text("Date"), text("Product ID"), text("Amount")],
         ['<c s="1"><v>45292</v></c>', text("p1"), "<c><v>12.5</v></c>"],
         ['<c s="1"><v>45293</v></c>', text("p2"), "<c><f>1+1</f><v>2</v></c>"]]


def workbook(rows=SALES, shared=""):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{LINK}"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r1" Target="worksheets/sheet7.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {MAIN}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{shared}</sst>")
        z.writestr("xl/worksheets/sheet7.xml", f"<worksheet {MAIN}><sheetData>" + "".join(
            f"<row>{''.join(r)}</row>" for r in rows) + "</sheetData></worksheet>")
    return out.getvalue()


def test_odd_cells():
    rows = [['<c t="s"><v>1</v></c>', '<c t="s"><v></v></c>', '<c t="b"><v>1</v></c>', text("")],
            ['<c r="XFD1048575" s="1"/>'],
            ['<c r="A1048576" s="1"><v>99999999999</v></c>', '<c r="C1048576" s="1"><v>1.5</v></c>', '<c r="XFD1048576"/>']]
    found = list(first_sheet_rows(workbook(rows, "<si><t>no</t></si><si><r><t>a </t></r><r><t>b</t></r></si>")))
    assert found == [["a b", "", "TRUE"], ["99999999999", "", "1899-12-31T12:00:00"]]


def encrypted(content):
    """The same archive with its entries marked as encrypted."""
    out = bytearray(content)
    for mark, at in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        start = -1
        while (start := content.find(mark, start + 1)) >= 0:
            out[start + at] |= 1
    return bytes(out)


def test_files_of_a_folder_as_records(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.xlsx").write_bytes(workbook())
    (tmp_path / "in/b.csv").write_bytes(b"Date,Product ID,Amount\n2024-01-01,p1,12.5\n2024-01-02,p2,2\n")
    (tmp_path / "in/c.xlsx").write_bytes(encrypted(workbook()))
    raw = raw_files_in(spark, f"{tmp_path}/in", "t")
    files, lines, bad = landing_from_raw(raw)
    assert [r["file_name"] for r in bad.collect()] == ["c.xlsx"]
    by_file = {}
    for r in read_upload_csv(files, lines).orderBy("line_no", "position").collect():
        by_file.setdefault(r["upload_id"], []).append(tuple(r)[1:])
    first, second = by_file.values()
    assert first == second and first[:3] == [(1, 1, "date", "2024-01-01"), (1, 2, "product_id", "p1"), (1, 3, "amount", "12.5")]


def test_both_formats_give_the_same_facts(spark, tmp_path):
    csv = "\ufeffDate,Product ID,Amount\r\n2024-01-01,p1,12.5\r\n\r\n2024-01-02,p2,2\r\n".encode()
    book, at = workbook(), dt.datetime(2024, 2, 1)
    files = [(1, "t", "a.CSV", csv), (2, "u", "b.xlsx", book), (3, "t", "c.xls", book[:200]), (4, "t", "d.csv", b"Date,Amount\n\xff\xfe,1"),
             (5, "t", "e.csv", b""), (6, "t", "f.txt", csv), (7, "t", "g.xlsx", encrypted(book))]
    root, target = f"{tmp_path}/in", f"{tmp_path}/out"
    spark.createDataFrame([(i, t, n, at, c) for i, t, n, c in files],
                          "file_id long, tenant_id string, file_name string, received_at timestamp, content binary"
                          ).write.parquet(f"{root}/raw_files.parquet")
    for name in ("dim_products", "dim_customers", "fact_sales"):
        store._empty(spark, name).write.parquet(f"{root}/{name}.parquet")
    out = {r["file_id"]: (r["reason"], r["rows_read"], r["sales_added"], float(r["revenue"]))
           for r in store.load_raw_files(spark, root, target).collect()}
    assert out[1] == out[2] == (None, 2, 2, 14.5)
    assert [out[i][0] for i in (3, 4, 5, 6, 7)] == ["unreadable", "unreadable", "empty_file", "file_type", "unreadable"]
    facts = read_table(spark, target, "fact_sales").drop("sale_id", "loaded_at")
    first, second = (sorted(map(tuple, facts.where(F.col("tenant_id") == t).drop("tenant_id").collect())) for t in "tu")
    assert first == second and len(first) == 2
    again = store.load_raw_files(spark, root, target)
    assert again.agg(F.sum("sales_added")).first()[0] == 0
