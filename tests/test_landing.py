import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tillcast.functions.dates import date_or_null, parse_instant
from tillcast.functions.numbers import number_or_null, whole_or_null
from tillcast.operators import cleaning
from tillcast.plans import landing as P
from tillcast.sources import landing

from conftest import assert_matches_sql

FILES = ("upload_id long, tenant_id string, source string, file_name string, file_size long, "
         "received_at timestamp, header array<string>")
ROWS = "upload_id long, line_no long, cells array<string>"
T0 = dt.datetime(2026, 1, 1)


def files_df(spark, rows):
    return spark.createDataFrame(rows, FILES)


def rows_df(spark, rows):
    return spark.createDataFrame(rows, ROWS)


@pytest.mark.parametrize("name,job,sql", [
    ("admit_files", P.admit_files, P.ADMIT_FILES_SQL),
    ("keep_first", P.keep_first, P.KEEP_FIRST_SQL),
    ("warehouse_quality", P.warehouse_quality, P.WAREHOUSE_QUALITY_SQL),
])
def test_landing_job_matches_sql(spark, sf_mid, name, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)


def test_date_rules(spark):
    texts = ["2024-1-5", "2024-01-05T10:00:00Z", "1/5/2024", " 2024-01-05 ", "2024-02-30",
             "05.01.2024", "TBD", None, "2024-01-05 23:59", "13/1/2024"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(date_or_null(F.col("t"))).collect()]
    d = dt.date(2024, 1, 5)
    assert got == [d, d, d, d, None, None, None, None, d, None]


def test_number_rules(spark):
    texts = ["12", "-3.5", "1e3", " 7 ", "$1,234.00", "NaN", "", "1d", ".5", "12,50"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(number_or_null(F.col("t"))).collect()]
    assert got == [12.0, -3.5, 1000.0, 7.0, None, None, None, None, 0.5, None]
    whole = [r[0] for r in df.select(whole_or_null(F.col("t"))).collect()]
    assert whole[:4] == [12, None, 1000, 7]


def test_facts_keep_large_and_fine_numbers(spark):
    cells = [("10000000000", "2"), ("10000000000000", "9.5"), ("2.9999999999", "2"), ("-2.99999999999999999", "1"),
             (".5", "3"), ("1.5e3", "0.33335"), ("3", "0.00005"), ("99999999999999999999", "1"), ("2.5", "x")]
    f = files_df(spark, [(1, "a", "upload", "x.csv", 9, T0, ["date", "quantity", "unit_price"])])
    r = rows_df(spark, [(1, i, ["2024-01-01", *c]) for i, c in enumerate(cells)])
    facts = cleaning.derive_facts(cleaning.valid_upload_lines(f, r)).orderBy("line_no").collect()
    assert [(x.quantity, str(x.total_amount)) for x in facts] == [
        (10 ** 10, "20000000000.0000"), (10 ** 13, "95000000000000.0000"), (2, "6.0000"), (-2, "-3.0000"), (0, "1.5000"),
        (1500, "500.0250"), (3, "0.0002"), (1, "0.0000"), (2, "0.0000")]


def test_instant_rules(spark):
    texts = ["2026-12-01", "2026-12-01T10:00:00Z", "2026-12-01 10:00:00.5+01:00",
             "never", "", None, "2026-13-01T00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_instant(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2026, 12, 1)
    assert got[1] == dt.datetime(2026, 12, 1, 10)
    assert got[2] == dt.datetime(2026, 12, 1, 9, 0, 0, 500000)
    assert got[3:] == [None, None, None, None]


def test_admission_reasons(spark):
    f = files_df(spark, [
        (1, "a", "upload", "x.CSV", 10, T0, ["date"]),
        (2, "a", "adhoc", "x.xlsx", 10, T0, ["date"]),
        (3, "a", "upload", "x.csv", 20 * 1024 * 1024, T0, ["date"]),
        (4, "a", "upload", "x.xls", 0, T0, []),
        (5, "a", "upload", "noext", 10, T0, ["date"]),
    ])
    got = {r.upload_id: (r.extension, r.status, r.reason) for r in landing.admit_files(f).collect()}
    assert got == {1: ("csv", "admitted", None), 2: ("xlsx", "rejected", "file_type"),
                   3: ("csv", "rejected", "too_large"), 4: ("xls", "rejected", "empty_file"),
                   5: ("", "rejected", "file_type")}


def test_header_clash_and_profiles(spark):
    f = files_df(spark, [(1, "a", "upload", "x.csv", 10, T0, [" Order  Date", "order_date", "Amount"])])
    h = {(r.profile, r.position): (r.normalized, r.clash)
         for r in landing.normalize_headers(f).collect()}
    assert h[("upload", 1)] == ("order_date", True)
    assert h[("adhoc", 1)] == ("order  date", False)
    assert h[("quality", 3)] == ("amount", False)


def test_upload_derivation(spark):
    # Made-up upload lines for the test: a file without product or customer ids.
    f = files_df(spark, [(1, "a", "upload", "x.csv", 10, T0, ["Date", "Category", "Amount", "Quantity", "Region"]),
                         (2, "a", "upload", "y.csv", 10, T0, ["when", "amount"])])
    r = rows_df(spark, [(1, 1, ["2024-01-01", "Home Office", "10.50", "2.7", ""]),
                        (1, 2, ["bad", "Toys", "3", "1", "EU"]),
                        (1, 3, ["1/2/2024", None, "$4", "x", "US"]),
                        (1, 3, ["1/2/2024", None, "$4", "x", "US"]),
                        (2, 1, ["2024-01-01", "5"])])
    lines = cleaning.upload_lines(f, r)
    st = {x.upload_id: (x.status, x.reason, x.rows_read) for x in cleaning.file_status(lines, f).collect()}
    assert st == {1: ("loaded", None, 3), 2: ("rejected", "no_date_column", 1)}
    valid = cleaning.valid_upload_lines(f, r, lines)
    prods = {x.product_id: (x.name, x.category, float(x.unit_price))
             for x in cleaning.derive_products(valid).collect()}
    assert prods == {"PROD_HOME_OFF": ("PROD_HOME_OFF", "Home Office", 0.0),
                     "PROD_DEFAULT": ("PROD_DEFAULT", "General", 0.0)}
    custs = cleaning.derive_customers(valid).collect()
    assert [(c.customer_id, c.name, c.region, c.country, c.email) for c in custs] == \
        [("CUST_DEFAULT", "Default Customer", "Unknown", "Unknown", "")]
    facts = {x.line_no: x for x in cleaning.derive_facts(valid).collect()}
    assert sorted(facts) == [1, 3]
    assert (facts[1].quantity, float(facts[1].total_amount), facts[1].region) == (2, 10.5, "Unknown")
    assert (facts[3].quantity, float(facts[3].total_amount), facts[3].region) == (1, 0.0, "US")
    assert float(facts[1].unit_price) == 10.5


def test_seed_cleaning_and_sales_reasons(spark):
    # Made-up seed files for the test.
    f = files_df(spark, [
        (1, "a", "seed_products", "p.csv", 1, T0, ["product_id", "name", "category", "unit_price"]),
        (2, "a", "seed_customers", "c.csv", 1, T0, ["customer_id", "name", "email", "region", "country"]),
        (3, "a", "seed_sales", "s.csv", 1, T0, ["sale_id", "date", "product_id", "customer_id",
                                                "quantity", "unit_price", "total_amount"])])
    r = rows_df(spark, [
        (1, 1, ["P1", "  Widget ", "Tools", "abc"]),
        (1, 2, ["P1", "Widget 2", " Tools ", "5.5"]),
        (1, 3, ["P2", "Gadget", "Toys", "NA"]),
        (2, 1, ["C1", "Ann", " ANN@X.COM ", "EU", "FR"]),
        (2, 2, ["C2", "Bob", "N/A", "US", "US"]),
        (3, 1, ["S1", "2024-01-15", "P1", "C1", "2", "5.5", "11"]),
        (3, 2, ["S1", "2024-01-16", "P1", "C1", "1", "5.5", "5.5"]),
        (3, 3, ["S2", "2024-02-30", "P1", "C1", "1", "1", "1"]),
        (3, 4, ["S3", "2024-02-01", "P1", "C1", "1.5", "1", "1"]),
        (3, 5, ["S4", "2024-02-01", "P1", "C1", "-1", "1", "1"]),
        (3, 6, ["S5", "2024-02-01", "P9", "C1", "1", "1", "1"]),
        (3, 7, ["S6", "2024-02-01", "P1", "C9", "1", "1", "1"]),
        (3, 8, [None, "2024-02-01", "P1", "C1", "1", "1", "1"]),
    ])
    prods = cleaning.clean_products(f, r).collect()
    assert [(p.product_id, p.name, p.category, float(p.unit_price)) for p in prods] == \
        [("P1", "Widget 2", "Tools", 5.5)]
    custs = {c.customer_id: (c.email, c.region) for c in cleaning.clean_customers(f, r).collect()}
    assert custs == {"C1": ("ann@x.com", "EU"), "C2": (None, "US")}
    empty_p = spark.createDataFrame([], "tenant_id string, product_id string")
    empty_c = spark.createDataFrame([], "tenant_id string, customer_id string, region string")
    kp = cleaning.known_products(cleaning.clean_products(f, r), empty_p)
    kc = cleaning.known_customers(cleaning.clean_customers(f, r), empty_c)
    got = {x.line_no: (x.status, x.reason, x.region) for x in cleaning.clean_sales(f, r, kp, kc).collect()}
    assert got == {1: ("accepted", None, "EU"), 2: ("rejected", "duplicate_id", None),
                   3: ("rejected", "bad_date", None), 4: ("rejected", "bad_number", None),
                   5: ("rejected", "not_positive", None), 6: ("rejected", "unknown_product", None),
                   7: ("rejected", "unknown_customer", None), 8: ("rejected", "missing_field", None)}


def test_findings_add_up_to_the_score_of_stored_files(spark, sf_mid):
    lost = {}
    for x in P.quality_findings(spark, sf_mid).collect():
        lost[x.upload_id] = lost.get(x.upload_id, 0) + x.penalty
    scores = {x.upload_id: x.score for x in P.quality_report(spark, sf_mid).collect()}
    assert scores and scores == {k: max(0, 100 - lost.get(k, 0)) for k in scores}


def test_inactive_accounts_boundary(spark):
    from tillcast.operators.accounts import inactive_accounts
    users = spark.createDataFrame([
        (1, "a@x", "client", "approved", "2026-12-02T00:00:00Z"),
        (2, "b@x", "client", "approved", "2026-12-02T00:00:01Z"),
        (3, "c@x", "client", "approved", "2026-12-01T23:00:00-02:00"),
        (4, "d@x", "client", "approved", "2026-12-01"),
        (5, "e@x", "admin", "approved", "2020-01-01"),
        (6, "f@x", "client", "pending", "2020-01-01"),
        (7, "g@x", "client", "approved", "never"),
        (8, "h@x", "client", "approved", None),
        (9, "i@x", "client", "approved", "2026-11-01 10:00:00.25"),
    ], "id long, email string, role string, status string, last_activity_at string")
    got = {r.id: r.idle_days for r in inactive_accounts(users).collect()}
    assert got == {1: 30, 4: 31, 9: 60}


def test_parsing_code_is_short_enough_to_be_compiled(spark, capsys):
    # Java leaves methods of over 8,000 bytes uncompiled, which run many times slower.
    files, rows = files_df(spark, []), rows_df(spark, [])
    products = spark.createDataFrame([], "tenant_id string, product_id string")
    customers = spark.createDataFrame([], "tenant_id string, customer_id string, region string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows the code before a run
    try:
        for df in (cleaning.clean_products(files, rows), cleaning.clean_customers(files, rows),
                   cleaning.clean_sales(files, rows, products, customers), cleaning.upload_lines(files, rows)):
            df.explain("codegen")
            sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
            assert sizes and max(sizes) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
