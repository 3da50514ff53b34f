"""Cleaning of landing files: seed files and sales uploads into star-schema rows.

Per-file decisions (which column is the date, where revenue comes from, whether
the file may be loaded at all) live on the small file table; lines pick their
cells by position.  "First line wins" rules are aggregations of
``min(struct(order, ...))`` per key, which Spark combines partially on the map
side, so a key repeated on a third of all lines never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import date_from_text, date_or_null
from tillcast.functions.numbers import (decimal_from_text, decimal_or_null, number_from_text, number_or_null,
                                        product_from_text, strip_currency, truncated_from_text, whole_or_null)
from tillcast.functions.text import cell_or_null, strip_ws, synthetic_product_id
from tillcast.sources.landing import (ADHOC_DATE_ALIASES, ADHOC_REVENUE_SOURCES,
                                      QUALITY_DATE_ALIASES, QUALITY_PRICE_ALIASES,
                                      QUALITY_QUANTITY_ALIASES, QUALITY_REVENUE_ALIASES,
                                      UPLOAD_DATE_ALIASES, UPLOAD_REVENUE_SOURCES, admit_files,
                                      cell, first_present, has_clash, known_cells, lines_of,
                                      normalized_header, position_of)

PRODUCT_PAIR = "quantity*unit_price"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               values: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` per key, as a partial-aggregating min of a struct."""
    s = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_first")
    return df.groupBy(*keys).agg(s).select(*keys, *[F.col(f"_first.{c}").alias(c)
                                                    for c in [*order, *values]])


def keep_first_lines(files: DataFrame, rows: DataFrame) -> DataFrame:
    """First line per file and key (the first cell, trimmed) in file order."""
    f = files.where(F.size("header") > 0).select("upload_id")
    k = strip_ws(F.get("cells", 0))
    lines = (rows.join(f, "upload_id", "left_semi")
             .select("upload_id", F.when(k != "", k).alias("key"), "line_no", "cells")
             .where(F.col("key").isNotNull()))
    return keep_first(lines, ["upload_id", "key"], ["line_no"], ["cells"])


# ---------------------------------------------------------------- seed files

def seed_lines(files: DataFrame, rows: DataFrame, source: str,
               columns: Sequence[str]) -> DataFrame:
    """Distinct lines of one seed source with the named cells (null when missing)."""
    h = normalized_header("plain")
    f = files.where(F.col("source") == source).select(
        "upload_id", "tenant_id", *[position_of(h, c).alias(f"p_{c}") for c in columns])
    return known_cells(lines_of(rows, f)).select(
        "upload_id", "tenant_id", "line_no", *[F.get("cells", F.col(f"p_{c}") - 1).alias(c) for c in columns])


def clean_products(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Complete seed product lines with a numeric price; first surviving line per product."""
    cols = ["product_id", "name", "category", "unit_price"]
    lines = seed_lines(files, rows, "seed_products", cols)
    price = decimal_or_null(F.col("unit_price"))
    ok = F.col("product_id").isNotNull() & F.col("name").isNotNull() & \
        F.col("category").isNotNull() & price.isNotNull()
    good = lines.where(ok).select("tenant_id", "product_id", "upload_id", "line_no",
                                  strip_ws("name").alias("name"),
                                  strip_ws("category").alias("category"),
                                  price.alias("unit_price"))
    return keep_first(good, ["tenant_id", "product_id"], ["upload_id", "line_no"],
                      ["name", "category", "unit_price"]).select(
        "tenant_id", "product_id", "name", "category", "unit_price")


def clean_customers(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Complete seed customer lines, trimmed, lower-case email; first line per customer."""
    cols = ["customer_id", "name", "email", "region", "country"]
    lines = seed_lines(files, rows, "seed_customers", cols)
    ok = F.col("customer_id").isNotNull() & F.col("name").isNotNull() & \
        F.col("region").isNotNull() & F.col("country").isNotNull()
    good = lines.where(ok).select("tenant_id", "customer_id", "upload_id", "line_no",
                                  strip_ws("name").alias("name"),
                                  F.lower(strip_ws("email")).alias("email"),
                                  strip_ws("region").alias("region"),
                                  strip_ws("country").alias("country"))
    return keep_first(good, ["tenant_id", "customer_id"], ["upload_id", "line_no"],
                      ["name", "email", "region", "country"]).select(
        "tenant_id", "customer_id", "name", "email", "region", "country")


def clean_sales(files: DataFrame, rows: DataFrame, products: DataFrame,
                customers: DataFrame) -> DataFrame:
    """Validate seed sales lines; accepted ones get the customer's region, rejected a reason.

    ``products`` and ``customers`` are the known keys of each tenant (cleaned seed
    rows together with the stored dimensions); ``customers`` carries ``region``
    with seed rows taking precedence.
    """
    cols = ["sale_id", "date", "product_id", "customer_id", "quantity", "unit_price",
            "total_amount"]
    lines = seed_lines(files, rows, "seed_sales", cols)
    lines = lines.select("*", *[strip_ws(c).alias(f"t_{c}") for c in ("date", "unit_price", "total_amount")])
    d = date_from_text(F.col("t_date"))
    q = whole_or_null(F.col("quantity"))
    p = decimal_from_text(F.col("t_unit_price"))
    t = decimal_from_text(F.col("t_total_amount"))
    prods = products.select("tenant_id", "product_id", F.lit(True).alias("_p")).distinct()
    custs = customers.select("tenant_id", "customer_id", F.lit(True).alias("_c"),
                             F.col("region").alias("_region"))
    j = (lines.select("upload_id", "tenant_id", "line_no", "sale_id", "product_id", "customer_id",
                      "date", d.alias("date_id"), q.alias("quantity_n"), p.alias("unit_price_n"),
                      t.alias("total_n"), "t_unit_price", "t_total_amount")
         .join(prods, ["tenant_id", "product_id"], "left")
         .join(custs, ["tenant_id", "customer_id"], "left"))
    missing = F.col("sale_id").isNull() | F.col("date").isNull() | \
        F.col("product_id").isNull() | F.col("customer_id").isNull()
    bad_number = F.col("quantity_n").isNull() | F.col("unit_price_n").isNull() | \
        F.col("total_n").isNull()
    # Judged as written: a price of 0.00004 is positive although it is stored as 0.
    not_positive = (F.col("quantity_n") <= 0) | (number_from_text(F.col("t_unit_price")) <= 0) | (
        number_from_text(F.col("t_total_amount")) <= 0)
    reason = (F.when(missing, "missing_field")
              .when(F.col("date_id").isNull(), "bad_date")
              .when(bad_number, "bad_number")
              .when(not_positive, "not_positive")
              .when(F.col("_p").isNull(), "unknown_product")
              .when(F.col("_c").isNull(), "unknown_customer"))
    checked = j.withColumn("reason", reason)
    # Among lines passing every other check, the first per sale id is accepted.  The
    # window holds the lines of one sale id (lines without an id get a key of their own).
    key = F.coalesce(F.col("sale_id"), F.format_string("#%d:%d", "upload_id", "line_no"))
    w = Window.partitionBy("tenant_id", key)
    order = F.struct("upload_id", "line_no")
    first_ok = F.min(F.when(F.col("reason").isNull(), order)).over(w)
    out = checked.withColumn("reason", F.when(F.col("reason").isNull() & (order != first_ok),
                                              F.lit("duplicate_id")).otherwise(F.col("reason")))
    accepted = F.col("reason").isNull()
    return out.select("upload_id", "line_no", "tenant_id",
                      F.when(accepted, "accepted").otherwise("rejected").alias("status"),
                      "reason", "sale_id", "date_id", "product_id", "customer_id",
                      F.col("quantity_n").alias("quantity"),
                      F.col("unit_price_n").alias("unit_price"),
                      F.col("total_n").alias("total_amount"),
                      F.when(accepted, F.col("_region")).alias("region"))


def known_products(seed_products: DataFrame, stored: DataFrame) -> DataFrame:
    return seed_products.select("tenant_id", "product_id").unionByName(
        stored.select("tenant_id", "product_id"))


def known_customers(seed_customers: DataFrame, stored: DataFrame) -> DataFrame:
    """Customer keys with region; the cleaned seed region wins over the stored one."""
    seed = seed_customers.select("tenant_id", "customer_id", "region", F.lit(0).alias("_o"))
    st = stored.select("tenant_id", "customer_id", "region", F.lit(1).alias("_o"))
    return keep_first(seed.unionByName(st), ["tenant_id", "customer_id"], ["_o"], ["region"]) \
        .select("tenant_id", "customer_id", "region")


# ---------------------------------------------------------------- sales uploads

UPLOAD_CELLS = ("product_id", "product_name", "category", "unit_price", "customer_id",
                "customer_name", "region", "country", "quantity")


def revenue_source(h: Column, sources: Sequence[str]) -> Column:
    """The first usable revenue source; a ``quantity*unit_price`` pair needs both columns."""
    opts = []
    for s in sources:
        if s == PRODUCT_PAIR:
            opts.append(F.when(F.array_contains(h, "quantity") & F.array_contains(h, "unit_price"),
                               F.lit(s)))
        else:
            opts.append(F.when(F.array_contains(h, s), F.lit(s)))
    return F.coalesce(*opts)


def upload_file_profile(files: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Per sales-upload file: normalised header, admission, date and revenue sources, reason."""
    adm = admit_files(files) if max_bytes is None else admit_files(files, max_bytes)
    h = normalized_header("upload")
    f = (files.where(F.col("source") == "upload")
         .select("upload_id", "tenant_id", "received_at", "file_name", h.alias("h"))
         .join(adm.select("upload_id", F.col("reason").alias("admit_reason")), "upload_id"))
    date_col = first_present(F.col("h"), UPLOAD_DATE_ALIASES)
    rev = revenue_source(F.col("h"), UPLOAD_REVENUE_SOURCES)
    reason = F.coalesce(F.col("admit_reason"),
                        F.when(has_clash(F.col("h")), "header_clash"),
                        F.when(date_col.isNull(), "no_date_column"),
                        F.when(rev.isNull(), "no_revenue_column"))
    return f.select("upload_id", "tenant_id", "received_at", "h", date_col.alias("date_column"),
                    rev.alias("revenue_source"), reason.alias("file_reason"))


def _revenue_from(source: Column, single: Column, qty: Column, price: Column) -> Column:
    """Revenue from parsed numbers: the single source, or quantity times unit price; else 0."""
    v = F.when(source == PRODUCT_PAIR, qty * price).otherwise(single)
    return F.coalesce(v, F.lit(0.0))


def _revenue(cells: Column, h: Column, source: Column, as_decimal: bool) -> Column:
    parse = decimal_or_null if as_decimal else number_or_null
    single = parse(cell(cells, position_of(h, source)))
    pair = parse(cell(cells, position_of(h, "quantity"))) * \
        parse(cell(cells, position_of(h, "unit_price")))
    if as_decimal:
        pair = F.round(pair, 4).try_cast("decimal(18,4)")
    v = F.when(source == PRODUCT_PAIR, pair).otherwise(single)
    return F.coalesce(v, F.lit(0).cast("decimal(18,4)" if as_decimal else "double"))


def upload_lines(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Every distinct line of a sales upload with its file's decision and parsed fields.

    Built in stages - cell positions per file, then raw cells, then trimmed text,
    then parsed values - so each cell is extracted and trimmed once per line.
    """
    h = F.col("h")
    prof = upload_file_profile(files).select(
        "upload_id", "tenant_id", "received_at", "file_reason", "date_column", "revenue_source",
        position_of(h, F.col("date_column")).alias("p_date"),
        position_of(h, F.col("revenue_source")).alias("p_rev"),
        *[F.array_contains(h, c).alias(f"has_{c}") for c in UPLOAD_CELLS],
        *[position_of(h, c).alias(f"p_{c}") for c in UPLOAD_CELLS])
    lines = known_cells(lines_of(rows, prof))
    keep = ["upload_id", "tenant_id", "received_at", "line_no", "file_reason", "date_column",
            "revenue_source", *[f"has_{c}" for c in UPLOAD_CELLS]]
    raw = lines.select(*keep, *[F.get("cells", F.col(f"p_{c}") - 1).alias(f"c_{c}")
                                for c in ("date", "rev", *UPLOAD_CELLS)])
    txt = raw.select("*", *[strip_ws(f"c_{c}").alias(f"t_{c}")
                            for c in ("date", "rev", "quantity", "unit_price")])
    src = F.col("revenue_source")
    dec_pair = product_from_text(F.col("t_quantity"), F.col("t_unit_price"))
    revenue_dec = F.coalesce(F.when(src == PRODUCT_PAIR, dec_pair)
                             .otherwise(decimal_from_text(F.col("t_rev"))),
                             F.lit(0).cast("decimal(18,4)"))
    revenue = _revenue_from(src, number_from_text(F.col("t_rev")),
                            number_from_text(F.col("t_quantity")),
                            number_from_text(F.col("t_unit_price")))
    return txt.select(
        "upload_id", "tenant_id", "received_at", "line_no", "file_reason", "date_column",
        "revenue_source", date_from_text(F.col("t_date")).alias("date_id"),
        revenue.alias("revenue"), revenue_dec.alias("revenue_dec"),
        *[f"has_{c}" for c in UPLOAD_CELLS], *[f"c_{c}" for c in UPLOAD_CELLS])


def resolve_date(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Parsed date of every line of a sales upload that has a date column; bad dates dropped."""
    h = normalized_header("upload")
    f = (files.where(F.col("source") == "upload")
         .select("upload_id", h.alias("h"))
         .withColumn("date_column", first_present(F.col("h"), UPLOAD_DATE_ALIASES))
         .where(F.col("date_column").isNotNull()))
    lines = lines_of(rows, f)
    d = date_or_null(cell(F.col("cells"), position_of(F.col("h"), F.col("date_column"))))
    return (lines.select("upload_id", "line_no", "date_column", d.alias("date"))
            .where(F.col("date").isNotNull()))


def resolve_revenue(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Revenue of every line of a sales upload, from the source chosen once per file."""
    h = normalized_header("upload")
    f = (files.where(F.col("source") == "upload")
         .select("upload_id", h.alias("h"))
         .withColumn("revenue_source", revenue_source(F.col("h"), UPLOAD_REVENUE_SOURCES))
         .where(F.col("revenue_source").isNotNull()))
    f = f.select("upload_id", "revenue_source",
                 position_of(F.col("h"), F.col("revenue_source")).alias("p_rev"),
                 position_of(F.col("h"), "quantity").alias("p_q"),
                 position_of(F.col("h"), "unit_price").alias("p_p"))
    lines = lines_of(rows, f)
    t = lines.select("upload_id", "line_no", "revenue_source",
                     *[strip_ws(cell(F.col("cells"), F.col(p))).alias(p.replace("p_", "t_"))
                       for p in ("p_rev", "p_q", "p_p")])
    return t.select("upload_id", "line_no", "revenue_source",
                    _revenue_from(F.col("revenue_source"), number_from_text(F.col("t_rev")),
                                  number_from_text(F.col("t_q")), number_from_text(F.col("t_p")))
                    .alias("revenue"))


def file_status(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per sales upload: status, reason, and distinct and valid line counts."""
    prof = upload_file_profile(files).select("upload_id", "tenant_id", "received_at", "file_reason")
    counts = lines.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("date_id").isNotNull()).alias("valid_rows"))
    j = prof.join(counts, "upload_id", "left")
    reason = F.coalesce(F.col("file_reason"),
                        F.when(F.coalesce("valid_rows", F.lit(0)) == 0, "no_valid_rows"))
    return j.select("upload_id", "tenant_id", "received_at",
                    F.when(reason.isNull(), "loaded").otherwise("rejected").alias("status"),
                    reason.alias("reason"),
                    F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"))


def valid_upload_lines(files: DataFrame, rows: DataFrame,
                       lines: DataFrame | None = None) -> DataFrame:
    """Lines with a valid date in files that can be loaded."""
    lines = lines if lines is not None else upload_lines(files, rows)
    ok = file_status(lines, files).where(F.col("status") == "loaded").select("upload_id")
    return lines.where(F.col("date_id").isNotNull()).join(ok, "upload_id", "left_semi")


def _line_product_id() -> Column:
    syn = synthetic_product_id(F.col("c_category"))
    return F.when(F.col("has_product_id"), F.coalesce("c_product_id", syn)).otherwise(syn)


def _line_customer_id() -> Column:
    return F.when(F.col("has_customer_id"),
                  F.coalesce("c_customer_id", F.lit("CUST_DEFAULT"))).otherwise(F.lit("CUST_DEFAULT"))


def derive_products(valid: DataFrame) -> DataFrame:
    """Product rows of each file from whatever product columns it has."""
    pid = _line_product_id()
    name = F.when(F.col("has_product_id"), F.coalesce("c_product_name", pid)).otherwise(pid)
    d = valid.select("upload_id", "tenant_id", "line_no", pid.alias("product_id"),
                     name.alias("name"),
                     F.coalesce("c_category", F.lit("General")).alias("category"),
                     F.coalesce(decimal_or_null(F.col("c_unit_price")),
                                F.lit(0).cast("decimal(18,4)")).alias("unit_price"))
    return keep_first(d, ["upload_id", "tenant_id", "product_id"], ["line_no"],
                      ["name", "category", "unit_price"]).select(
        "upload_id", "tenant_id", "product_id", "name", "category", "unit_price")


def derive_customers(valid: DataFrame) -> DataFrame:
    """Customer rows of each file; files without customers get one default customer."""
    cid = _line_customer_id()
    name = F.coalesce(F.when(F.col("has_customer_id"), F.col("c_customer_name")),
                      F.when(cid == "CUST_DEFAULT", F.lit("Default Customer")), cid)
    country = F.when(F.col("has_customer_id"), F.coalesce("c_country", F.lit("Unknown"))) \
        .otherwise(F.lit("Unknown"))
    d = valid.select("upload_id", "tenant_id", "line_no", cid.alias("customer_id"),
                     name.alias("name"), F.lit("").alias("email"),
                     F.coalesce("c_region", F.lit("Unknown")).alias("region"),
                     country.alias("country"))
    return keep_first(d, ["upload_id", "tenant_id", "customer_id"], ["line_no"],
                      ["name", "email", "region", "country"]).select(
        "upload_id", "tenant_id", "customer_id", "name", "email", "region", "country")


def upload_sale_id(upload_id: Column, line_no: Column) -> Column:
    """Stable sale id per file and line, so a replayed file maps onto the same ids."""
    return F.format_string("SALE_%x_%d", upload_id, line_no)


def derive_facts(valid: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Fact rows from valid lines: revenue as total, defaults for absent columns."""
    customers = customers if customers is not None else derive_customers(valid)
    cust = customers.select("upload_id", "customer_id", F.col("region").alias("_cregion"))
    q = truncated_from_text(strip_ws("c_quantity"))
    quantity = F.when(F.col("has_quantity"), F.coalesce(q, F.lit(1))).otherwise(F.lit(1))
    price = F.when(F.col("has_unit_price"),
                   F.coalesce(decimal_or_null(F.col("c_unit_price")), F.lit(0).cast("decimal(18,4)"))) \
        .otherwise(F.col("revenue_dec"))
    f = valid.select("upload_id", "line_no", "tenant_id", "date_id", "revenue_dec",
                     _line_product_id().alias("product_id"), _line_customer_id().alias("customer_id"),
                     quantity.cast("long").alias("quantity"),
                     price.cast("decimal(18,4)").alias("unit_price"), "c_region")
    f = f.join(cust, ["upload_id", "customer_id"], "left")
    return f.select("upload_id", "line_no", "tenant_id",
                    upload_sale_id(F.col("upload_id"), F.col("line_no")).alias("sale_id"),
                    "date_id", "product_id", "customer_id", "quantity", "unit_price",
                    F.col("revenue_dec").alias("total_amount"),
                    F.coalesce("c_region", "_cregion", F.lit("Unknown")).alias("region"))


# ---------------------------------------------------------------- ad-hoc files

def adhoc_daily(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per admitted CSV ad-hoc file: revenue summed per valid date (before gap filling)."""
    adm = admit_files(files).where(F.col("status") == "admitted").select("upload_id")
    h = normalized_header("adhoc")
    f = (files.where(F.col("source") == "adhoc").join(adm, "upload_id", "left_semi")
         .select("upload_id", "tenant_id", h.alias("h"))
         .withColumn("date_column", first_present(F.col("h"), ADHOC_DATE_ALIASES))
         .withColumn("revenue_source", revenue_source(F.col("h"), ADHOC_REVENUE_SOURCES))
         .where(F.col("date_column").isNotNull() & F.col("revenue_source").isNotNull()))
    lines = lines_of(rows, f)
    d = date_or_null(cell(F.col("cells"), position_of(F.col("h"), F.col("date_column"))))
    rev = _revenue(F.col("cells"), F.col("h"), F.col("revenue_source"), False)
    return (lines.select("upload_id", "tenant_id", d.alias("ds"), rev.alias("revenue"))
            .where(F.col("ds").isNotNull())
            .groupBy("upload_id", "tenant_id", "ds").agg(F.sum("revenue").alias("y")))


# ---------------------------------------------------------------- quality profile

def quality_file_profile(files: DataFrame) -> DataFrame:
    """Per sales or ad-hoc file: the quality-profile date and revenue columns."""
    h = normalized_header("quality")
    qty = first_present(F.col("h"), QUALITY_QUANTITY_ALIASES)
    price = first_present(F.col("h"), QUALITY_PRICE_ALIASES)
    rev_single = first_present(F.col("h"), QUALITY_REVENUE_ALIASES)
    f = (files.where(F.col("source").isin("upload", "adhoc") & (F.size("header") > 0))
         .select("upload_id", h.alias("h"))
         .select("upload_id", "h",
                 first_present(F.col("h"), QUALITY_DATE_ALIASES).alias("date_column"),
                 rev_single.alias("rev_single"), qty.alias("qty_col"), price.alias("price_col")))
    return f.withColumn("revenue_column", F.coalesce(
        "rev_single", F.when(F.col("qty_col").isNotNull() & F.col("price_col").isNotNull(),
                             F.concat("qty_col", F.lit("*"), "price_col"))))


def quality_lines(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Distinct lines of sales and ad-hoc files parsed under the quality profile.

    Revenue text loses currency marks and commas before parsing.
    """
    hh = F.col("h")
    prof = quality_file_profile(files).select(
        "upload_id", "date_column", "revenue_column", "rev_single",
        *[position_of(hh, F.col(c)).alias(f"p_{c}")
          for c in ("date_column", "rev_single", "qty_col", "price_col")])
    lines = lines_of(rows, prof)
    cells = F.col("cells")
    t = lines.select("upload_id", "line_no", "date_column", "revenue_column", "rev_single",
                     *[strip_ws(cell(cells, F.col(f"p_{c}"))).alias(f"t_{c}")
                       for c in ("date_column", "rev_single", "qty_col", "price_col")])

    def num(c):
        return number_from_text(strip_ws(strip_currency(F.col(f"t_{c}"))))
    value = F.when(F.col("rev_single").isNotNull(), num("rev_single")) \
        .otherwise(num("qty_col") * num("price_col"))
    return t.select("upload_id", "line_no", "date_column", "revenue_column",
                    date_from_text(F.col("t_date_column")).alias("date"), value.alias("value"))


def quality_clean(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows whose date and revenue both parse, negative revenue set to zero."""
    q = quality_lines(files, rows).where(F.col("date_column").isNotNull()
                                         & F.col("revenue_column").isNotNull())
    return (q.where(F.col("date").isNotNull() & F.col("value").isNotNull())
            .select("upload_id", "line_no", "date",
                    F.greatest(F.lit(0.0), F.col("value")).alias("revenue")))
