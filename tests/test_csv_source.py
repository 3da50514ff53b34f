import csv
import os

from tillcast.sources.csv_files import landing_from_csv, read_csv_lines


def test_csv_files_round_trip(spark, tmp_path):
    # Made-up sales files for the test, with quotes, commas and an empty cell.
    files = {
        "a.csv": [["date", "product name", "amount"], ["2024-01-01", 'Desk, "XL"', "10.5"],
                  ["2024-01-02", "Chair", ""], ["2024-01-02", "", "3"], ["2024-01-03"]],
        "b.CSV": [["Order Date", "Total"], ["1/5/2024", "$1,234.00"]],
    }
    for name, rows in files.items():
        with open(os.path.join(tmp_path, name), "w", newline="", encoding="utf-8") as fh:
            csv.writer(fh).writerows(rows)
    lines = read_csv_lines(spark, str(tmp_path))
    header, data = landing_from_csv(lines)
    got = {(os.path.basename(r.file_path), r.line_no): list(r.cells) for r in data.collect()}
    assert got == {("a.csv", 1): ["2024-01-01", 'Desk, "XL"', "10.5"],
                   ("a.csv", 2): ["2024-01-02", "Chair"],
                   ("a.csv", 3): ["2024-01-02", "", "3"],
                   ("a.csv", 4): ["2024-01-03"],
                   ("b.CSV", 1): ["1/5/2024", "$1,234.00"]}
    heads = {os.path.basename(r.file_path): list(r.header) for r in header.collect()}
    assert heads == {"a.csv": ["date", "product name", "amount"], "b.CSV": ["Order Date", "Total"]}


def test_wide_files_keep_every_cell(spark, tmp_path):
    # Made-up cells: 200 columns, one cell with a line break, and a blank line.
    row = [f"c{i}" for i in range(200)]
    with open(os.path.join(tmp_path, "wide.csv"), "w", newline="", encoding="utf-8-sig") as fh:
        csv.writer(fh).writerows([row, ["a\nb", *row[1:]], [], row])
    got = {r.line_no: list(r.cells) for r in read_csv_lines(spark, str(tmp_path)).collect()}
    assert got == {0: row, 1: ["a\nb", *row[1:]], 2: row}
