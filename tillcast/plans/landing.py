"""Landing-file jobs: admission, header and record views, cleaning, derivation, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import cleaning, quality
from tillcast.sources import landing
from tillcast.sources.raw_files import landing_from_raw
from tillcast.session import reliable
from tillcast.sources.warehouse import Warehouse


def _landing(spark: SparkSession, root: str):
    wh = Warehouse(spark, root)
    return wh, wh.upload_files, wh.upload_rows


def admit_files(spark: SparkSession, root: str, max_bytes: int = landing.MAX_BYTES) -> DataFrame:
    return landing.admit_files(Warehouse(spark, root).upload_files, max_bytes)


ADMIT_FILES_SQL = """
WITH f AS (SELECT *, CASE WHEN strpos(file_name, '.') > 0
                          THEN lower(regexp_extract(file_name, '\\.([^.]*)$', 1)) ELSE '' END AS ext
           FROM upload_files),
r AS (SELECT *, CASE
   WHEN NOT (CASE WHEN source = 'adhoc' THEN ext IN ('csv') ELSE ext IN ('csv', 'xlsx', 'xls') END)
     THEN 'file_type'
   WHEN file_size > 10485760 THEN 'too_large'
   WHEN file_size = 0 OR coalesce(len(header), 0) = 0 THEN 'empty_file' END AS reason FROM f)
SELECT upload_id, tenant_id, source, ext AS extension,
       CASE WHEN reason IS NULL THEN 'admitted' ELSE 'rejected' END AS status, reason FROM r
"""


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    return landing.normalize_headers(Warehouse(spark, root).upload_files)


def read_seed_csv(spark: SparkSession, root: str) -> DataFrame:
    _, files, rows = _landing(spark, root)
    return landing.read_seed_csv(files, rows)


def read_upload_csv(spark: SparkSession, root: str) -> DataFrame:
    _, files, rows = _landing(spark, root)
    return landing.read_upload_csv(files, rows)


def read_upload_xlsx(spark: SparkSession, root: str) -> DataFrame:
    """Cells of all workbooks that clients sent, as text records named by the first row."""
    raw = spark.read.parquet(f"{root.rstrip('/')}/raw_files.parquet")
    files, lines, _ = landing_from_raw(raw.where(landing.extension(F.col("file_name")).isin("xlsx", "xls")))
    return landing.read_upload_csv(files, lines)


def keep_first(spark: SparkSession, root: str) -> DataFrame:
    _, files, rows = _landing(spark, root)
    return cleaning.keep_first_lines(files, rows)


KEEP_FIRST_SQL = """
WITH l AS (SELECT DISTINCT r.upload_id, r.line_no, r.cells,
                  nullif(regexp_replace(r.cells[1], '^[\\s\\p{Z}\\x{FEFF}]+|[\\s\\p{Z}\\x{FEFF}]+$', '', 'g'), '') AS key
           FROM upload_rows r JOIN upload_files f USING (upload_id) WHERE len(f.header) > 0),
m AS (SELECT upload_id, key, min(line_no) AS line_no FROM l WHERE key IS NOT NULL GROUP BY 1, 2)
SELECT DISTINCT m.upload_id, m.key, m.line_no, l.cells FROM m JOIN l USING (upload_id, line_no)
"""


def resolve_date(spark: SparkSession, root: str) -> DataFrame:
    _, files, rows = _landing(spark, root)
    return cleaning.resolve_date(files, rows)


def resolve_revenue(spark: SparkSession, root: str) -> DataFrame:
    _, files, rows = _landing(spark, root)
    return cleaning.resolve_revenue(files, rows)


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    _, files, rows = _landing(spark, root)
    return cleaning.clean_products(files, rows)


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    _, files, rows = _landing(spark, root)
    return cleaning.clean_customers(files, rows)


def seed_sales_checked(wh: Warehouse) -> DataFrame:
    files, rows = wh.upload_files, wh.upload_rows
    prods = cleaning.known_products(cleaning.clean_products(files, rows), wh.dim_products)
    custs = cleaning.known_customers(cleaning.clean_customers(files, rows), wh.dim_customers)
    return cleaning.clean_sales(files, rows, prods, custs)


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    return seed_sales_checked(Warehouse(spark, root))


def _valid(spark, root):
    _, files, rows = _landing(spark, root)
    # Parsed once, then used for the file decisions and the line rows.
    lines = reliable(cleaning.upload_lines(files, rows))
    return cleaning.valid_upload_lines(files, rows, lines)


def derive_products(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.derive_products(_valid(spark, root))


def derive_customers(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.derive_customers(_valid(spark, root))


def derive_facts(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.derive_facts(_valid(spark, root))


def new_rows(spark: SparkSession, root: str) -> DataFrame:
    """Derived product keys that loadable files would add, with the first file deriving each."""
    wh = Warehouse(spark, root)
    cands = cleaning.derive_products(_valid(spark, root))
    return (cands.groupBy("tenant_id", "product_id").agg(F.min("upload_id").alias("first_upload_id"))
            .join(wh.dim_products.select("tenant_id", "product_id"),
                  ["tenant_id", "product_id"], "left_anti"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    _, files, rows = _landing(spark, root)
    return quality.quality_report(files, rows, reliable(cleaning.quality_lines(files, rows)))


def quality_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every rule behind each file's quality score, with a warning and a suggestion."""
    _, files, rows = _landing(spark, root)
    return quality.quality_findings(files, rows, reliable(cleaning.quality_lines(files, rows)))


def quality_clean(spark: SparkSession, root: str) -> DataFrame:
    _, files, rows = _landing(spark, root)
    return cleaning.quality_clean(files, rows)


def warehouse_quality(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return quality.warehouse_quality(wh.fact_sales, wh.tenants())


WAREHOUSE_QUALITY_SQL = """
WITH d AS (SELECT tenant_id, date_id AS ds, sum(total_amount) AS tot FROM fact_sales GROUP BY 1, 2),
neg AS (SELECT tenant_id, count(*) FILTER (WHERE tot < 0) AS negd FROM d GROUP BY 1),
b AS (SELECT tenant_id, min(ds) AS lo, max(ds) AS hi FROM d GROUP BY 1),
s AS (SELECT tenant_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM b),
ser AS (SELECT s.tenant_id, s.ds, greatest(0.0, coalesce(CAST(d.tot AS DOUBLE), 0.0)) AS y
        FROM s LEFT JOIN d USING (tenant_id, ds)),
m AS (SELECT tenant_id, median(y) AS med, stddev_samp(y) AS sd FROM ser GROUP BY 1),
mad AS (SELECT ser.tenant_id, median(abs(y - med)) AS mad FROM ser JOIN m USING (tenant_id) GROUP BY 1),
st AS (SELECT m.*, CASE WHEN mad <> 0 THEN mad WHEN sd IS NOT NULL AND sd <> 0 THEN sd ELSE 1.0 END AS scale
       FROM m JOIN mad USING (tenant_id)),
z AS (SELECT ser.tenant_id, y, abs(y - med) / (scale + 1e-8) * 0.6745 AS zscore
      FROM ser JOIN st USING (tenant_id)),
agg AS (SELECT tenant_id, count(*) AS days, count(*) FILTER (WHERE y = 0) AS zero,
               count(*) FILTER (WHERE zscore > 5) AS ext FROM z GROUP BY 1),
pen AS (SELECT tenant_id,
          CASE WHEN zero * 100.0 / days > 50 THEN least(15, floor(zero * 100.0 / days * 0.2)) ELSE 0 END
          + CASE WHEN days < 14 THEN 15 ELSE 0 END
          + CASE WHEN days >= 7 THEN least(10, 2 * ext) ELSE 0 END AS p FROM agg),
t AS (SELECT tenant_id FROM app_clients UNION SELECT tenant_id FROM fact_sales)
SELECT t.tenant_id,
       CASE WHEN pen.p IS NULL THEN 0
            ELSE CAST(least(100, greatest(0, 100 - least(10, neg.negd) - pen.p)) AS INTEGER) END AS score
FROM t LEFT JOIN neg USING (tenant_id) LEFT JOIN pen USING (tenant_id) WHERE t.tenant_id IS NOT NULL
"""
