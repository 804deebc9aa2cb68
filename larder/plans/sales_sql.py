"""Reference SQL (DuckDB) for the sales jobs in ``larder.plans.sales``.

The report rules are stated directly: each file's lines are split into
cells, bound to the file's own header, the latest heading is carried down
with a window over the whole file, and the product category is the lowest
numbered matching rule of ``category_keywords``.
"""

from __future__ import annotations

from larder.plans.sql_text import clean, date, dec, money, num, strip, week


def cells(x: str) -> str:
    return (
        f"list_transform(regexp_extract_all(',' || {x}, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
        "lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '\"') AND suffix(c, '\"') "
        "THEN replace(substr(c, 2, length(c) - 2), '\"\"', '\"') ELSE c END)"
    )


def cell(name: str) -> str:
    return f"nullif(cells[list_position(bound, '{name}')], '')"


REPORT_LINES = """rl AS (
  SELECT file_name, line_no, line, shop_code, landed_at,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS text
  FROM report_lines
  WHERE starts_with(file_name, 'SalesbyItemDetail') AND suffix(file_name, '.csv'))"""

FILES = f"""{REPORT_LINES},
file_list AS (SELECT file_name, shop_code, max(landed_at) AS landed_at FROM rl GROUP BY file_name, shop_code),
heads AS (
  SELECT file_name, min(line_no) AS header_line_no, arg_min(text, line_no) AS htext FROM rl
  WHERE contains(lower(text), 'item') AND contains(lower(text), 'date') GROUP BY file_name),
files AS (
  SELECT f.file_name, f.shop_code, f.landed_at, h.header_line_no,
         list_transform({cells('h.htext')}, lambda c: {strip('c')}) AS header_columns
  FROM file_list f LEFT JOIN heads h USING (file_name)),
bound_files AS (
  SELECT *, list_transform(header_columns, lambda c: CASE WHEN c = 'Type' THEN 'Transaction Type' ELSE c END) AS bound
  FROM files)"""

PARSED = f"""{FILES},
body AS (
  SELECT r.file_name, r.line_no, r.line, f.shop_code, f.bound, {cells('r.text')} AS cells
  FROM rl r JOIN bound_files f USING (file_name)
  WHERE f.header_line_no IS NOT NULL AND r.line_no > f.header_line_no
    AND NOT regexp_full_match(r.text, '[ \\t]*')),
bound_lines AS (
  SELECT file_name, line_no, line, shop_code, len(cells) AS n_cells, len(bound) AS n_columns,
         {cell('Item')} AS item, {cell('Date')} AS date_text, {cell('Qty. Sold')} AS qty_text,
         {cell('Revenue')} AS revenue_text, {cell('Document Number')} AS document_number,
         {cell('Transaction Type')} AS transaction_type
  FROM body),
parsed AS (
  SELECT *, {date('date_text')} AS sale_date,
         item IS NOT NULL AND date_text IS NULL AND NOT starts_with(item, 'Total -') AS is_heading
  FROM bound_lines),
file_stats AS (
  SELECT file_name, bool_or(n_cells > n_columns) AS has_wide,
         count(*) FILTER (WHERE sale_date IS NOT NULL) AS sale_lines
  FROM parsed GROUP BY file_name),
status AS (
  SELECT f.file_name AS source_file, f.shop_code, f.landed_at,
         CASE WHEN f.header_line_no IS NOT NULL
               AND list_has_all(f.bound, ['Item', 'Date', 'Qty. Sold', 'Document Number', 'Transaction Type'])
               AND NOT COALESCE(s.has_wide, false) THEN 'accepted' ELSE 'rejected' END AS status,
         s.sale_lines
  FROM bound_files f LEFT JOIN file_stats s USING (file_name)),
accepted AS (
  SELECT p.* FROM parsed p JOIN status s ON s.source_file = p.file_name AND s.status = 'accepted'),
filled AS (
  SELECT *, last_value(CASE WHEN is_heading THEN item END IGNORE NULLS)
              OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS heading
  FROM accepted),
flat AS (
  SELECT (SELECT k.category FROM category_keywords k
          WHERE (k.match_kind = 'null' AND f.heading IS NULL)
             OR (k.match_kind = 'prefix' AND starts_with({clean('f.heading')}, k.keyword))
             OR (k.match_kind = 'contains' AND contains({clean('f.heading')}, k.keyword))
             OR k.match_kind = 'any'
          ORDER BY k.rule_no LIMIT 1) AS category,
         {strip("regexp_replace(f.heading, '^[$]', '')")} AS product_name,
         {num('f.qty_text')} AS qty_sold, {money('f.revenue_text')} AS revenue,
         f.sale_date AS date, CAST(day(f.sale_date) AS INTEGER) AS day, CAST(month(f.sale_date) AS INTEGER) AS month,
         CAST(year(f.sale_date) AS INTEGER) AS year, dayname(f.sale_date) AS weekday,
         f.document_number, f.transaction_type, f.file_name AS source_file, f.shop_code
  FROM filled f WHERE f.sale_date IS NOT NULL),
sales AS (SELECT DISTINCT * FROM flat)"""

SALES_COLUMNS = """category, product_name, qty_sold, revenue, date, day, month, year, weekday,
  document_number, transaction_type, source_file, shop_code"""

PERIOD_SALES = f"""period_sales AS (
  SELECT shop_code, {week('date')} AS period_start, {dec('sum(COALESCE(qty_sold, 0))')} AS total_sold_qty,
         CAST(count(DISTINCT {clean('product_name')}) AS BIGINT) AS product_count
  FROM sales GROUP BY shop_code, {week('date')})"""

COMBINE_SALES_REPORTS_SQL = f"WITH {PARSED} SELECT {SALES_COLUMNS} FROM sales"

FLATTEN_SALES_REPORT_SQL = f"WITH {PARSED} SELECT {SALES_COLUMNS} FROM flat"

INGEST_STATUS_SQL = f"""WITH {PARSED}
SELECT source_file, shop_code, status,
       CASE WHEN status = 'accepted' THEN CAST(COALESCE(sale_lines, 0) AS BIGINT) END AS row_count
FROM status"""

REPORT_HEADER_LINES_SQL = f"""WITH {FILES},
pre AS (
  SELECT r.file_name, count(*) AS n FROM rl r JOIN files f USING (file_name)
  WHERE r.line_no < f.header_line_no AND NOT regexp_full_match(r.text, '[ \\t]*') GROUP BY r.file_name)
SELECT f.file_name AS source_file, f.header_line_no, f.header_columns,
       CASE WHEN f.header_line_no IS NOT NULL THEN CAST(COALESCE(p.n, 0) AS BIGINT) END AS preamble_lines
FROM files f LEFT JOIN pre p USING (file_name)"""

PRODUCT_CATEGORIES_SQL = f"""WITH {PARSED},
h AS (SELECT item AS heading, CAST(count(DISTINCT file_name) AS BIGINT) AS files FROM accepted WHERE is_heading GROUP BY item)
SELECT h.heading,
       (SELECT k.category FROM category_keywords k
        WHERE (k.match_kind = 'null' AND h.heading IS NULL)
           OR (k.match_kind = 'prefix' AND starts_with({clean('h.heading')}, k.keyword))
           OR (k.match_kind = 'contains' AND contains({clean('h.heading')}, k.keyword))
           OR k.match_kind = 'any'
        ORDER BY k.rule_no LIMIT 1) AS category,
       {strip("regexp_replace(h.heading, '^[$]', '')")} AS product_name, h.files
FROM h"""

REPORT_SUBTOTAL_CHECK_SQL = f"""WITH {PARSED},
marked AS (
  SELECT *, max(CASE WHEN is_heading THEN line_no END)
              OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS heading_line
  FROM accepted),
totals AS (SELECT * FROM marked WHERE starts_with(item, 'Total -'))
SELECT t.file_name AS source_file, t.line_no, {strip('h.item')} AS product_name,
       {num('t.qty_text')} AS reported_qty,
       {dec('COALESCE((SELECT sum(' + num('d.qty_text') + ') FROM marked d WHERE d.file_name = t.file_name AND d.sale_date IS NOT NULL AND d.line_no < t.line_no AND d.line_no > COALESCE(t.heading_line, 0)), 0)')} AS detail_qty
FROM totals t LEFT JOIN marked h ON h.file_name = t.file_name AND h.line_no = t.heading_line
WHERE {num('t.qty_text')} IS NULL
   OR {num('t.qty_text')} <> COALESCE((SELECT sum({num('d.qty_text')}) FROM marked d WHERE d.file_name = t.file_name
        AND d.sale_date IS NOT NULL AND d.line_no < t.line_no AND d.line_no > COALESCE(t.heading_line, 0)), 0)"""

REPORT_UNPARSED_LINES_SQL = f"""WITH {PARSED}
SELECT file_name AS source_file, line_no, line FROM accepted
WHERE (date_text IS NOT NULL AND sale_date IS NULL) OR (item IS NULL AND date_text IS NULL)"""

SALES_DUPLICATE_LINES_SQL = f"""WITH {PARSED}
SELECT {SALES_COLUMNS}, CAST(count(*) AS BIGINT) AS copies FROM flat
GROUP BY ALL HAVING count(*) >= 2"""

OVERLAPPING_EXPORTS_SQL = f"""WITH {PARSED}
SELECT a.shop_code, a.source_file AS file_a, b.source_file AS file_b, CAST(count(*) AS BIGINT) AS shared_rows
FROM sales a JOIN sales b
  ON a.shop_code = b.shop_code AND a.source_file < b.source_file
 AND a.category IS NOT DISTINCT FROM b.category AND a.product_name IS NOT DISTINCT FROM b.product_name
 AND a.qty_sold IS NOT DISTINCT FROM b.qty_sold AND a.revenue IS NOT DISTINCT FROM b.revenue
 AND a.date = b.date AND a.document_number IS NOT DISTINCT FROM b.document_number
 AND a.transaction_type IS NOT DISTINCT FROM b.transaction_type
GROUP BY a.shop_code, a.source_file, b.source_file"""

UNKNOWN_CATEGORY_SALES_SQL = f"""WITH {PARSED}
SELECT source_file, shop_code, CAST(count(*) AS BIGINT) AS sale_lines, {dec('COALESCE(sum(qty_sold), 0)')} AS qty_sold
FROM sales WHERE category = 'Unknown' GROUP BY source_file, shop_code"""

EXPORT_FILE_SUMMARY_SQL = f"""WITH {PARSED}
SELECT s.source_file, st.shop_code, st.landed_at, min(s.date) AS first_date, max(s.date) AS last_date,
       CAST(count(*) AS BIGINT) AS sale_rows, {dec('COALESCE(sum(s.qty_sold), 0)')} AS qty_sold,
       {dec('sum(s.revenue)')} AS revenue
FROM sales s JOIN status st USING (source_file)
GROUP BY s.source_file, st.shop_code, st.landed_at"""

PERIOD_SALES_SQL = f"WITH {PARSED}, {PERIOD_SALES} SELECT * FROM period_sales"

WEEKLY_SALES_BY_CATEGORY_SQL = f"""WITH {PARSED}
SELECT shop_code, {week('date')} AS period_start, category, {dec('COALESCE(sum(qty_sold), 0)')} AS qty_sold,
       {dec('sum(revenue)')} AS revenue, CAST(count(*) AS BIGINT) AS sale_lines
FROM sales GROUP BY ALL"""

DAILY_PRODUCT_SALES_SQL = f"""WITH {PARSED}
SELECT shop_code, date, product_name, {dec('COALESCE(sum(qty_sold), 0)')} AS qty_sold, {dec('sum(revenue)')} AS revenue,
       CAST(count(*) AS BIGINT) AS sale_lines,
       CAST(count(*) FILTER (WHERE transaction_type = 'Refund') AS BIGINT) AS refund_lines
FROM sales GROUP BY ALL"""

MONTHLY_SHOP_SALES_SQL = f"""WITH {PARSED}
SELECT shop_code, year, month, {dec('COALESCE(sum(qty_sold), 0)')} AS qty_sold, {dec('sum(revenue)')} AS revenue,
       CAST(count(DISTINCT document_number) AS BIGINT) AS documents,
       CAST(count(*) FILTER (WHERE transaction_type = 'Refund') AS BIGINT) AS refund_lines,
       {dec("COALESCE(sum(revenue) FILTER (WHERE transaction_type = 'Refund'), 0)")} AS refund_revenue
FROM sales GROUP BY ALL"""

SALES_BY_WEEKDAY_SQL = f"""WITH {PARSED}
SELECT shop_code, weekday, category, {dec('COALESCE(sum(qty_sold), 0)')} AS qty_sold,
       CAST(count(DISTINCT date) AS BIGINT) AS days
FROM sales GROUP BY ALL"""

TOP_PRODUCTS_WEEKLY_SQL = f"""WITH {PARSED},
per AS (
  SELECT shop_code, {week('date')} AS period_start, {clean('product_name')} AS product,
         {dec('COALESCE(sum(qty_sold), 0)')} AS qty_sold
  FROM sales WHERE product_name IS NOT NULL GROUP BY ALL)
SELECT shop_code, period_start, rank, product, qty_sold FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY shop_code, period_start ORDER BY qty_sold DESC, product) AS INTEGER) AS rank
  FROM per) WHERE rank <= 5"""

DOCUMENT_TOTALS_SQL = f"""WITH {PARSED}
SELECT shop_code, document_number, CAST(count(*) AS BIGINT) AS sale_lines,
       CAST(count(DISTINCT product_name) AS BIGINT) AS products, {dec('COALESCE(sum(qty_sold), 0)')} AS qty_sold,
       {dec('sum(revenue)')} AS revenue, min(date) AS first_date, max(date) AS last_date
FROM sales WHERE document_number IS NOT NULL GROUP BY ALL"""

CATEGORY_SHARE_WEEKLY_SQL = f"""WITH {PARSED},
per AS (SELECT shop_code, {week('date')} AS period_start, category, {dec('sum(COALESCE(qty_sold, 0))')} AS qty_sold
        FROM sales GROUP BY ALL)
SELECT shop_code, period_start, category, qty_sold,
       CASE WHEN sum(qty_sold) OVER w <> 0 THEN CAST(qty_sold AS DOUBLE) / CAST(sum(qty_sold) OVER w AS DOUBLE) END AS share
FROM per WINDOW w AS (PARTITION BY shop_code, period_start)"""

CHAIN_WEEKLY_SALES_SQL = f"""WITH {PARSED}
SELECT {week('date')} AS period_start, category, {dec('COALESCE(sum(qty_sold), 0)')} AS qty_sold,
       {dec('sum(revenue)')} AS revenue, CAST(count(DISTINCT shop_code) AS BIGINT) AS shops
FROM sales GROUP BY ALL"""

PRODUCT_UNIT_PRICES_SQL = f"""WITH {PARSED}
SELECT shop_code, product_name, year, month, min(CAST(revenue AS DOUBLE) / CAST(qty_sold AS DOUBLE)) AS min_price,
       max(CAST(revenue AS DOUBLE) / CAST(qty_sold AS DOUBLE)) AS max_price, CAST(count(*) AS BIGINT) AS lines
FROM sales WHERE qty_sold > 0 AND revenue IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL"""

SHOP_WEEKLY_RANKING_SQL = f"""WITH {PARSED},
per AS (SELECT {week('date')} AS period_start, shop_code, {dec('sum(revenue)')} AS revenue FROM sales GROUP BY ALL)
SELECT period_start, rank, shop_code, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY period_start ORDER BY revenue DESC, shop_code) AS INTEGER) AS rank
  FROM per WHERE revenue IS NOT NULL) WHERE rank <= 10"""

NEWEST_SALES = f"""{PARSED},
landed_days AS (
  SELECT s.shop_code, s.date, s.source_file, row_number() OVER (
    PARTITION BY s.shop_code, s.date ORDER BY f.landed_at DESC, s.source_file DESC) AS place
  FROM (SELECT DISTINCT shop_code, date, source_file FROM sales) s
  JOIN file_list f ON f.file_name = s.source_file AND f.shop_code = s.shop_code),
newest_sales AS (
  SELECT s.* FROM sales s JOIN landed_days d
    ON d.shop_code = s.shop_code AND d.date = s.date AND d.source_file = s.source_file AND d.place = 1)"""

SALES_WITHOUT_REEXPORTS_SQL = f"WITH {NEWEST_SALES} SELECT {SALES_COLUMNS} FROM newest_sales"

RECEIPTS = f"""{PARSED},
receipts AS (
  SELECT DISTINCT shop_code, document_number, {clean('product_name')} AS product
  FROM sales WHERE document_number IS NOT NULL AND product_name IS NOT NULL)"""

PRODUCT_PAIR_COUNTS_BOUNDED_SQL = f"""WITH {RECEIPTS}
SELECT shop_code, a.product AS product_a, b.product AS product_b, CAST(count(*) AS BIGINT) AS documents
FROM receipts a JOIN receipts b USING (shop_code, document_number)
WHERE a.product < b.product GROUP BY ALL"""
