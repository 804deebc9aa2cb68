"""Flattening of grouped "sales by item" report exports.

An export is a CSV document landed one line per row (``file_name, line_no,
line, shop_code, landed_at``). It has preamble lines, a header, then groups:
a heading line naming a product in ``Item``, detail lines with an empty
``Item`` and a ``Total - <name>`` line; a bare ``Total`` line closes the file.

File rules:

* Only ``SalesbyItemDetail*.csv`` files are reports.
* A leading byte-order mark is dropped; blank lines are skipped; empty cells
  are null.
* The header is the first line containing ``item`` and ``date`` in any case.
  Cells bind to the trimmed, case-sensitive header names, in the file's own
  order; ``Type`` means ``Transaction Type``.
* A file is rejected whole when it has no header, lacks ``Item``, ``Date``,
  ``Qty. Sold``, ``Document Number`` or a type column, or has a line with more
  cells than its header (it cannot be bound).

Line rules:

* A heading has ``Item`` set, ``Date`` null and an ``Item`` not starting with
  ``Total -`` (so a bare ``Total`` is a heading). Subtotals do not reset the
  product; with nested headings the last one wins.
* A sale is a line whose ``Date`` parses as ``M/d/yyyy`` or ``yyyy-MM-dd``;
  its product is the latest heading above it, null if none.

Everything runs as one plan over all files: per-file facts (header, widths,
status) are small aggregates joined back, and the heading fill-down is a
block-wise ordered scan (``larder.operators.scan``), so no file is ever
gathered on a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.calendar import with_calendar_parts
from larder.functions.categories import CategoryRule, classify_product, display_name
from larder.functions.parse import parse_currency, parse_date, parse_number
from larder.functions.text import clean_text, strip_space
from larder.operators.joins import materialize
from larder.operators.scan import BLOCK_COLUMN, BLOCK_LINES, block_of, cluster_by_block, ordered_scan

REPORT_PREFIX = "SalesbyItemDetail"
REPORT_SUFFIX = ".csv"
TOTAL_PREFIX = "Total -"
TYPE_ALIASES = {"Type": "Transaction Type"}
REQUIRED_COLUMNS = ["Item", "Date", "Qty. Sold", "Document Number", "Transaction Type"]

CELL_COLUMNS = {
    "item": "Item",
    "date_text": "Date",
    "qty_text": "Qty. Sold",
    "revenue_text": "Revenue",
    "document_number": "Document Number",
    "transaction_type": "Transaction Type",
}

SALES_COLUMNS = [
    "category",
    "product_name",
    "qty_sold",
    "revenue",
    "date",
    "day",
    "month",
    "year",
    "weekday",
    "document_number",
    "transaction_type",
    "source_file",
    "shop_code",
]

SALE_VALUES = [
    "category",
    "product_name",
    "qty_sold",
    "revenue",
    "date",
    "document_number",
    "transaction_type",
]

AUDIT_COLUMNS = ["source_file", "shop_code", "status", "row_count", "reason"]

# One CSV cell, preceded by its separator: a quoted cell with doubled quotes
# inside, or unquoted text up to the next comma. A doubled quote belongs to the
# cell only if another quote follows to close it, so the possessive loop never
# has to give anything back and cells of any length match without recursion.
_CELL = r',("(?:[^"]|""(?=[^"]*+"))*+"|[^,]*)'


def csv_cells(line: Column) -> Column:
    """Split one CSV line into its cells, unquoting quoted cells.

    Returns an array with one element per cell; an empty line has one empty
    cell. Empty cells stay empty strings here.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), 1)

    def unquote(c: Column) -> Column:
        quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
        return F.when(quoted, F.regexp_replace(c.substr(F.lit(2), F.length(c) - 2), '""', '"')).otherwise(c)

    return F.when(line.contains('"'), F.transform(raw, unquote)).otherwise(F.split(line, ","))


def is_blank(text: Column) -> Column:
    """Whether a line has nothing but spaces and tabs; only lines that start like one are searched."""
    return ((text < "!") | (F.octet_length(text) <= 3)) & text.rlike(r"^[ \t]*$")


def report_files(lines: DataFrame, prefix: str = REPORT_PREFIX, suffix: str = REPORT_SUFFIX) -> DataFrame:
    """Lines of files named ``<prefix>*<suffix>``; other landed files are ignored."""
    name = F.col("file_name")
    return lines.where(name.startswith(prefix) & name.endswith(suffix))


def _text(lines: DataFrame) -> DataFrame:
    """Drop the file's leading byte-order mark and mark blank lines."""
    text = F.when(F.col("line_no") == 1, F.regexp_replace("line", "^\\ufeff", "")).otherwise(F.col("line"))
    return lines.withColumn("text", text).withColumn("is_blank", is_blank(F.col("text")))


def _is_header_like(text: Column) -> Column:
    low = F.lower(text)
    return low.contains("item") & low.contains("date")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per report file: shop, landing time, header line and columns.

    ``header_line_no`` is the first line containing ``item`` and ``date`` in
    any case (a leading byte-order mark ignored); ``header_columns`` are its
    cells, trimmed. Both are null when no line qualifies. Candidate header
    lines are filtered before aggregating, so only a handful of rows per file
    reach the per-file step.
    """
    reports = report_files(lines)
    files = reports.groupBy("file_name", "shop_code").agg(
        F.max("landed_at").alias("landed_at"), F.max("line_no").alias("last_line_no")
    )
    t = _text(reports)
    heads = (
        t.where(_is_header_like(F.col("text")))
        .groupBy("file_name")
        .agg(F.min(F.struct("line_no", "text")).alias("h"))
    )
    return files.join(heads, "file_name", "left").select(
        "file_name",
        "shop_code",
        "landed_at",
        "last_line_no",
        F.col("h.line_no").alias("header_line_no"),
        F.transform(csv_cells(F.col("h.text")), strip_space).alias("header_columns"),
    )


def header_lines(lines: DataFrame) -> DataFrame:
    """Per report file: header line, declared columns and preamble size.

    ``preamble_lines`` counts non-blank lines above the header; null when
    the file has no header.
    """
    files = file_headers(lines)
    t = _text(report_files(lines))
    preamble = (
        t.join(files.where(F.col("header_line_no").isNotNull()).select("file_name", "header_line_no"), "file_name")
        .where((F.col("line_no") < F.col("header_line_no")) & ~F.col("is_blank"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("preamble_lines"))
    )
    return files.join(preamble, "file_name", "left").withColumn(
        "preamble_lines",
        F.when(F.col("header_line_no").isNotNull(), F.coalesce(F.col("preamble_lines"), F.lit(0))).cast("bigint"),
    )


def _bound_names(header_columns: Column) -> Column:
    """Header names as cells bind to them: ``Type`` means ``Transaction Type``."""

    def rename(c: Column) -> Column:
        expr = c
        for src, dst in TYPE_ALIASES.items():
            expr = F.when(c == src, F.lit(dst)).otherwise(expr)
        return expr

    return F.transform(header_columns, rename)


def _places(names: Column) -> Column:
    """Where each used column stands in a file's lines; -1 when it is absent."""
    return F.struct(*[(F.array_position(names, F.lit(c)).cast("int") - 1).alias(k) for k, c in CELL_COLUMNS.items()])


def _cell(name: str) -> Column:
    """The line's cell ``name``; null when the column or the cell is absent or empty."""
    value = F.get("cells", F.col(f"places.{name}"))
    return F.when(value != "", value)


def body_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> tuple[DataFrame, DataFrame]:
    """Bound body lines, written once, and the per-file table; see ``parse_body``."""
    body, files = parse_body(lines, block_lines)
    return materialize(body, "report-lines"), files


def parse_body(lines: DataFrame, block_lines: int = BLOCK_LINES) -> tuple[DataFrame, DataFrame]:
    """Bind the body lines of every report file to its own header.

    Returns ``(body, files)``: ``body`` has one row per non-blank line below a
    header with the bound cells (``item``, ``date_text``, ``qty_text``,
    ``revenue_text``, ``document_number``, ``transaction_type``) and its cell
    count; ``files`` has one row per report file with its header facts.
    """
    headers = file_headers(lines).withColumn("bound_columns", _bound_names(F.col("header_columns")))
    files = materialize(headers, "report-files")
    last_block = block_of(F.col("last_line_no"), block_lines)
    headed = files.where(F.col("header_line_no").isNotNull()).select(
        "file_name",
        F.explode(F.sequence(F.lit(0).cast("bigint"), last_block)).alias(BLOCK_COLUMN),
        "shop_code",
        "header_line_no",
        (last_block > 0).alias("in_blocks"),
        F.size("bound_columns").alias("n_columns"),
        _places(F.col("bound_columns")).alias("places"),
    )
    raw = report_files(lines).select("file_name", "line_no", "line")
    unmarked = F.when(F.col("line_no") == 1, F.regexp_replace("line", "^\\ufeff", "")).otherwise(F.col("line"))
    raw = raw.where(~is_blank(unmarked))
    total = files.agg(F.sum("last_line_no")).first()[0] or 0
    body = cluster_by_block(raw, "file_name", "line_no", block_lines, total)
    body = body.join(headed, ["file_name", BLOCK_COLUMN]).where(F.col("line_no") > F.col("header_line_no"))
    body = body.withColumn("cells", csv_cells(unmarked))
    body = body.select(
        "file_name",
        "shop_code",
        "line_no",
        BLOCK_COLUMN,
        "in_blocks",
        "line",
        F.size("cells").alias("n_cells"),
        "n_columns",
        *[_cell(name).alias(name) for name in CELL_COLUMNS],
    )
    body = body.withColumns(
        {
            "sale_date": parse_date(F.col("date_text")),
            "is_heading": F.col("item").isNotNull()
            & F.col("date_text").isNull()
            & ~F.col("item").startswith(TOTAL_PREFIX),
        }
    )
    return body, files


def file_status(body: DataFrame, files: DataFrame) -> DataFrame:
    """Per report file: accepted or rejected with a reason, and sale rows.

    ``row_count`` counts lines whose date parses, before repeated rows are
    removed; it is null for rejected files.
    """
    stats = body.groupBy("file_name").agg(
        F.min(F.when(F.col("n_cells") > F.col("n_columns"), F.col("line_no"))).alias("first_wide_line"),
        F.count_if(F.col("sale_date").isNotNull()).cast("bigint").alias("sale_lines"),
    )
    return _judge_files(files, stats)


def _judge_files(files: DataFrame, stats: DataFrame) -> DataFrame:
    """The audit from header facts and each file's ``first_wide_line`` and ``sale_lines``."""
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.filter(required, lambda r: ~F.array_contains(F.col("bound_columns"), r))
    joined = files.join(stats, "file_name", "left")
    reason = (
        F.when(F.col("header_line_no").isNull(), F.lit("no header line containing 'item' and 'date'"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing columns: "), F.array_join(missing, ", ")))
        .when(
            F.col("first_wide_line").isNotNull(),
            F.concat(
                F.lit("line "),
                F.col("first_wide_line").cast("string"),
                F.lit(" has more cells than the header's "),
                F.size("bound_columns").cast("string"),
            ),
        )
    )
    out = joined.withColumn("reason", reason)
    accepted = F.col("reason").isNull()
    return out.select(
        F.col("file_name").alias("source_file"),
        "shop_code",
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        F.when(accepted, F.coalesce(F.col("sale_lines"), F.lit(0))).cast("bigint").alias("row_count"),
        "reason",
        "landed_at",
    )


def with_product_heading(
    body: DataFrame,
    rules: list[CategoryRule] | None = None,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Carry the latest heading down to every line of its file.

    Adds ``heading`` (the raw heading text) and, when ``rules`` are given,
    ``category`` and ``product_name``. Headings are classified where they
    occur, a small fraction of the lines, and the result is carried down
    with them; lines above any heading get the category of a missing name.
    """
    fields = [F.col("item").alias("heading")]
    if rules is not None:
        fields += [
            classify_product(F.col("item"), rules).alias("category"),
            display_name(F.col("item")).alias("product_name"),
        ]
    scanned = ordered_scan(
        body,
        "file_name",
        "line_no",
        lasts={"_heading": F.when(F.col("is_heading"), F.struct(*fields))},
        block_lines=block_lines,
    )
    out = scanned.withColumn("heading", F.col("_heading.heading"))
    if rules is not None:
        orphan = classify_product(F.lit(None).cast("string"), rules)
        out = out.withColumns(
            {
                "category": F.when(F.col("_heading").isNull(), orphan).otherwise(F.col("_heading.category")),
                "product_name": F.col("_heading.product_name"),
            }
        )
    return out.drop("_heading")


def accepted_lines(body: DataFrame, status: DataFrame) -> DataFrame:
    """Body lines of accepted files only.

    The files are spread over their blocks first, so that the lines of a large
    file are never brought together.
    """
    ok = status.where(F.col("status") == "accepted").select(F.col("source_file").alias("file_name"))
    blocks = body.select("file_name", BLOCK_COLUMN).distinct().join(ok, "file_name", "left_semi")
    return body.join(blocks, ["file_name", BLOCK_COLUMN], "left_semi")


def to_sales_rows(lines: DataFrame) -> DataFrame:
    """Sale lines (date parses) of filled lines as rows of the sales table."""
    sales = lines.where(F.col("sale_date").isNotNull()).select(
        "category",
        "product_name",
        parse_number(F.col("qty_text")).alias("qty_sold"),
        parse_currency(F.col("revenue_text")).alias("revenue"),
        F.col("sale_date").alias("date"),
        "document_number",
        "transaction_type",
        F.col("file_name").alias("source_file"),
        "shop_code",
    )
    return sales


def flatten_sales_report(
    lines: DataFrame, rules: list[CategoryRule], block_lines: int = BLOCK_LINES
) -> tuple[DataFrame, DataFrame]:
    """All sale rows of accepted files, repeats kept, and the per-file audit.

    Returns ``(sales_rows, audit)``.
    """
    rows, status = _sale_rows(lines, rules, block_lines)
    repeats = rows.where(F.col("copies") > 1).withColumn("copy", F.explode(F.sequence(F.lit(2), F.col("copies"))))
    return finish_sales_rows(rows.unionByName(repeats.drop("copy"))), status


def _sale_rows(
    lines: DataFrame, rules: list[CategoryRule], block_lines: int = BLOCK_LINES
) -> tuple[DataFrame, DataFrame]:
    """Distinct sale rows of accepted files with their number of ``copies``, and the audit.

    The lines are moved once, to the task of their block; there they get their
    product, and equal rows are counted. In longer files the first lines of a
    block get their product from the blocks before. Equal rows of different
    blocks can only be left where a product has sales in several blocks of its
    file, so only the rows of such products are moved again.
    """
    body, files = parse_body(lines, block_lines)
    block = ["file_name", BLOCK_COLUMN]
    above = Window.partitionBy(*block).orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    product = F.struct(
        classify_product(F.col("item"), rules, F.col("key")).alias("category"),
        display_name(F.col("item")).alias("product_name"),
    )
    body = body.withColumn("key", F.when(F.col("is_heading"), clean_text(F.col("item"))))
    body = body.withColumn("own", F.when(F.col("is_heading"), product)).drop("key")
    body = body.withColumn("product", F.last("own", ignorenulls=True).over(above))
    is_sale = F.col("sale_date").isNotNull()
    orphan = classify_product(F.lit(None).cast("string"), rules)
    counted = (
        body.select(
            *block,
            "shop_code",
            "in_blocks",
            F.col("product").isNotNull().alias("has_heading"),
            F.when(F.col("product").isNull(), orphan).otherwise(F.col("product.category")).alias("category"),
            F.col("product.product_name").alias("product_name"),
            F.when(is_sale, parse_number(F.col("qty_text"))).alias("qty_sold"),
            F.when(is_sale, parse_currency(F.col("revenue_text"))).alias("revenue"),
            F.col("sale_date").alias("date"),
            F.when(is_sale, F.col("document_number")).alias("document_number"),
            F.when(is_sale, F.col("transaction_type")).alias("transaction_type"),
            F.when(F.col("is_heading"), F.col("line_no")).alias("heading_line"),
            F.when(F.col("n_cells") > F.col("n_columns"), F.col("line_no")).alias("wide_line"),
        )
        .groupBy(*block, "shop_code", "in_blocks", "has_heading", *SALE_VALUES)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("heading_line").alias("heading_line"),
            F.min("wide_line").alias("first_wide_line"),
        )
    )
    counted = materialize(counted, "report-rows")
    stats = counted.groupBy("file_name").agg(
        F.min("first_wide_line").alias("first_wide_line"),
        F.sum(F.when(F.col("date").isNotNull(), F.col("copies"))).alias("sale_lines"),
    )
    status = materialize(_judge_files(files, stats), "report-status")
    ok = status.where(F.col("status") == "accepted").select(F.col("source_file").alias("file_name"))
    sales = counted.where(F.col("date").isNotNull()).join(ok, "file_name", "left_semi")
    long = counted.where("in_blocks")
    before = Window.partitionBy("file_name").orderBy(BLOCK_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    carried = long.groupBy(*block).agg(F.max("heading_line").alias("last"))
    carried = carried.select(*block, F.last("last", ignorenulls=True).over(before).alias("heading_line"))
    headings = long.where(F.col("heading_line").isNotNull()).select(
        "file_name", "heading_line", F.struct("category", "product_name").alias("carried")
    )
    carried = materialize(carried.join(headings, ["file_name", "heading_line"]).drop("heading_line"), "report-headings")

    def named(rows: DataFrame) -> DataFrame:
        rows = rows.join(carried, block, "left")
        inherits = ~F.col("has_heading") & F.col("carried").isNotNull()
        rows = rows.withColumns(
            {c: F.when(inherits, F.col(f"carried.{c}")).otherwise(F.col(c)) for c in ("category", "product_name")}
        )
        return rows.withColumn("product", F.xxhash64("category", "product_name"))

    sold = long.where(F.col("date").isNotNull()).select(*block, "has_heading", "category", "product_name").distinct()
    spread = named(sold).groupBy("file_name", "product").agg(F.min(BLOCK_COLUMN).alias("a"), F.max(BLOCK_COLUMN).alias("b"))
    spread = materialize(spread.where(F.col("a") < F.col("b")).select("file_name", "product"), "report-products")
    row = [*SALE_VALUES, "source_file", "shop_code"]
    sales = named(sales).withColumn("source_file", F.col("file_name"))
    settled = sales.join(spread, ["file_name", "product"], "left_anti").select(*row, "copies")
    apart = sales.where("in_blocks").join(spread, ["file_name", "product"], "left_semi")
    return settled.unionByName(apart.groupBy(*row).agg(F.sum("copies").alias("copies"))), status


def finish_sales_rows(rows: DataFrame) -> DataFrame:
    """Add the calendar parts and put the columns in table order."""
    return with_calendar_parts(rows, "date").select(*SALES_COLUMNS)


def combine_sales_reports(
    lines: DataFrame, rules: list[CategoryRule], block_lines: int = BLOCK_LINES
) -> tuple[DataFrame, DataFrame]:
    """The categorised sales table over all exports, and the per-file audit.

    ``block_lines`` is the number of consecutive lines scanned per task in
    the heading fill-down; results do not depend on it."""
    rows, status = _sale_rows(lines, rules, block_lines)
    return finish_sales_rows(rows), status


def require_accepted(status: DataFrame) -> None:
    """Fail when no report file was found or none was usable."""
    row = status.agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("status") == "accepted").alias("accepted")
    ).first()
    if row is None or row["files"] == 0:
        raise ValueError("no SalesbyItemDetail*.csv report file found")
    if row["accepted"] == 0:
        raise ValueError("no report file could be processed; see the ingest audit")


def sort_sales(sales: DataFrame) -> DataFrame:
    """Saved order: by date, then product name with nulls last."""
    return sales.orderBy(F.col("date").asc(), F.col("product_name").asc_nulls_last())


def preview_sales(sales: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in saved order (a top-n, not a full sort)."""
    return sort_sales(sales).limit(n)


def product_categories(lines: DataFrame, rules: list[CategoryRule]) -> DataFrame:
    """Category and display name of every heading text in accepted files."""
    body, files = body_lines(lines)
    status = file_status(body, files)
    heads = accepted_lines(body, status).where(F.col("is_heading"))
    per = heads.groupBy(F.col("item").alias("heading")).agg(F.count_distinct("file_name").alias("files"))
    return per.select(
        "heading",
        classify_product(F.col("heading"), rules).alias("category"),
        display_name(F.col("heading")).alias("product_name"),
        "files",
    )


def subtotal_check(lines: DataFrame) -> DataFrame:
    """Subtotal lines whose quantity disagrees with the detail lines above.

    The detail quantity of a ``Total -`` line is the sum of parsed quantities
    of sale lines between its nearest heading and itself, repeats included.
    It is a difference of two running sums, so no group is gathered whole.
    """
    body, files = body_lines(lines)
    status = file_status(body, files)
    ok = accepted_lines(body, status)
    sale_qty = F.when(F.col("sale_date").isNotNull(), F.coalesce(parse_number(F.col("qty_text")), F.lit(0)))
    scanned = ordered_scan(
        ok,
        "file_name",
        "line_no",
        sums={"qty_to_here": F.coalesce(sale_qty, F.lit(0)).cast("decimal(18,4)")},
        lasts={"heading_line": F.when(F.col("is_heading"), F.col("line_no"))},
    )
    headings = scanned.where(F.col("is_heading")).select(
        "file_name",
        F.col("line_no").alias("heading_line"),
        F.col("item").alias("heading_item"),
        F.col("qty_to_here").alias("qty_at_heading"),
    )
    totals = scanned.where(F.col("item").startswith(TOTAL_PREFIX)).join(
        headings, ["file_name", "heading_line"], "left"
    )
    detail = (F.col("qty_to_here") - F.coalesce(F.col("qty_at_heading"), F.lit(0))).cast("decimal(18,4)")
    out = totals.select(
        F.col("file_name").alias("source_file"),
        "line_no",
        strip_space(F.col("heading_item")).alias("product_name"),
        parse_number(F.col("qty_text")).alias("reported_qty"),
        detail.alias("detail_qty"),
    )
    return out.where(F.col("reported_qty").isNull() | (F.col("reported_qty") != F.col("detail_qty")))


def unparsed_lines(lines: DataFrame) -> DataFrame:
    """Body lines of accepted files that are neither heading, subtotal nor sale:
    a date cell that does not parse, or both item and date empty."""
    body, files = body_lines(lines)
    status = file_status(body, files)
    ok = accepted_lines(body, status)
    bad_date = F.col("date_text").isNotNull() & F.col("sale_date").isNull()
    empty = F.col("item").isNull() & F.col("date_text").isNull()
    return ok.where(bad_date | empty).select(F.col("file_name").alias("source_file"), "line_no", "line")


def duplicate_sale_lines(lines: DataFrame, rules: list[CategoryRule], block_lines: int = BLOCK_LINES) -> DataFrame:
    """Sale rows that repeat exactly inside one export, with their copies."""
    rows, _ = _sale_rows(lines, rules, block_lines)
    return with_calendar_parts(rows.where(F.col("copies") >= 2), "date").select(*SALES_COLUMNS, "copies")


def overlapping_exports(sales: DataFrame) -> DataFrame:
    """Pairs of exports of one shop that hold the same sales rows.

    Only sales of days that several exports of the shop cover are compared.
    Each distinct row content (all columns but the file) is mapped to the set
    of files holding it; identical file sets are counted together before
    pairs are formed, so pairs are emitted per distinct file set, never per
    row.
    """
    day = ["shop_code", "date"]
    covered = sales.select(*day, "source_file").distinct().groupBy(*day).agg(F.count("*").alias("files"))
    covered = materialize(covered.where(F.col("files") >= 2).select(*day), "covered-days")
    content = ["shop_code", *SALE_VALUES]  # the calendar parts follow from the date
    sets = (
        sales.join(covered, day, "left_semi")
        .groupBy(*content)
        .agg(F.array_sort(F.collect_set("source_file")).alias("files"))
        .where(F.size("files") >= 2)
        .groupBy("shop_code", "files")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    pairs = sets.select(
        "shop_code",
        "rows",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size("files") - 2),
                    lambda i: F.transform(
                        F.slice("files", i + 2, F.size("files")),
                        lambda b: F.struct(F.get("files", i).alias("file_a"), b.alias("file_b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy("shop_code", F.col("p.file_a").alias("file_a"), F.col("p.file_b").alias("file_b")).agg(
        F.sum("rows").cast("bigint").alias("shared_rows")
    )


def newest_per_shop_day(sales: DataFrame, status: DataFrame) -> DataFrame:
    """Sales of each shop and day from one export only: the one that landed last.

    Only exports with sales of that shop and day take part, so a rejected or
    empty newer export replaces nothing. If several landed at once, the
    greatest file name stays. All its rows of the day stay as they are.
    """
    day = ["shop_code", "date"]
    landed = status.select("source_file", "shop_code", "landed_at")
    newest = (
        sales.select(*day, "source_file")
        .distinct()
        .join(landed, ["source_file", "shop_code"])
        .groupBy(*day)
        .agg(F.max(F.struct("landed_at", "source_file")).alias("newest"))
        .select(*day, F.col("newest.source_file").alias("source_file"))
    )
    return sales.join(newest, [*day, "source_file"], "left_semi").select(*SALES_COLUMNS)


def unknown_category_sales(sales: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Sales above any product heading, per file."""
    return (
        sales.where(F.col("category") == unknown)
        .groupBy("source_file", "shop_code")
        .agg(
            F.count(F.lit(1)).alias("sale_lines"),
            F.coalesce(F.sum("qty_sold"), F.lit(0)).cast("decimal(18,4)").alias("qty_sold"),
        )
    )


def export_file_summary(sales: DataFrame, status: DataFrame) -> DataFrame:
    """One line per accepted export: dates covered, rows, units and revenue."""
    per = sales.groupBy("source_file").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("sale_rows"),
        F.coalesce(F.sum("qty_sold"), F.lit(0)).cast("decimal(18,4)").alias("qty_sold"),
        F.sum("revenue").cast("decimal(18,4)").alias("revenue"),
    )
    files = status.where(F.col("status") == "accepted").select("source_file", "shop_code", "landed_at")
    return files.join(per, "source_file", "inner").select(
        "source_file", "shop_code", "landed_at", "first_date", "last_date", "sale_rows", "qty_sold", "revenue"
    )
