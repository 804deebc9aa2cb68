"""Reference SQL (DuckDB) for the inventory jobs in ``larder.plans.inventory``.

Each constant is one SELECT over the raw tables ``stock_counts``,
``purchase_lines`` and ``stock_policy`` (and, for the period report, the
sales tables of ``larder.plans.sales_sql``). Intervals are paired with a
plain window per item and deliveries matched with a range join, the direct
statement of the rules that the Spark jobs compute in a scalable way.
"""

from __future__ import annotations

from larder.plans.sales_sql import NEWEST_SALES
from larder.plans.sql_text import clean, date, dec, month, num, strip, week

RAW_COUNTS = f"""raw_counts AS (
  SELECT shop_code, ingredient AS raw_ingredient, stock AS raw_stock, date AS raw_date,
         {clean('ingredient')} AS ingredient, {num('stock')} AS stock, {date('date')} AS date
  FROM stock_counts)"""

CLEAN_COUNTS = f"""{RAW_COUNTS},
clean_counts AS (
  SELECT shop_code, ingredient, stock, date FROM raw_counts
  WHERE ingredient IS NOT NULL AND stock IS NOT NULL AND date IS NOT NULL)"""

CLEAN_PURCHASES = f"""clean_purchases AS (
  SELECT shop_code, {date('date')} AS date, {clean('ingredient')} AS ingredient,
         COALESCE({num('ordered_qty')}, CAST(0 AS DECIMAL(18,4))) AS ordered_qty,
         {date('expected_delivery')} AS expected_delivery, {date('received_date')} AS received_date
  FROM purchase_lines WHERE ingredient IS NOT NULL)"""

POLICY = f"""policy AS (
  SELECT shop_code, {clean('ingredient')} AS ingredient, {dec('required_stock')} AS required_stock,
         {dec('order_multiple')} AS order_multiple
  FROM stock_policy)"""

INTERVALS = f"""{CLEAN_COUNTS},
paired AS (
  SELECT shop_code, ingredient, date, stock,
         lag(date) OVER w AS prev_date, lag(stock) OVER w AS prev_stock
  FROM clean_counts
  WINDOW w AS (PARTITION BY shop_code, ingredient ORDER BY date, stock)),
intervals AS (
  SELECT row_number() OVER () AS iid, shop_code, ingredient,
         prev_date AS previous_count_date, date AS current_count_date,
         prev_stock AS previous_stock, stock AS current_stock,
         CAST(greatest(date_diff('day', prev_date, date), 1) AS BIGINT) AS days_between_counts
  FROM paired WHERE prev_date IS NOT NULL)"""

RECEIPTS = f"""{INTERVALS},
{CLEAN_PURCHASES},
receipts AS (
  SELECT i.iid, any_value(i.shop_code) AS shop_code, any_value(i.ingredient) AS ingredient,
         any_value(i.previous_count_date) AS previous_count_date,
         any_value(i.current_count_date) AS current_count_date,
         any_value(i.previous_stock) AS previous_stock, any_value(i.current_stock) AS current_stock,
         any_value(i.days_between_counts) AS days_between_counts,
         {dec('COALESCE(sum(p.ordered_qty), 0)')} AS received_qty_between_counts
  FROM intervals i LEFT JOIN clean_purchases p
    ON p.shop_code = i.shop_code AND p.ingredient = i.ingredient
   AND p.received_date > i.previous_count_date AND p.received_date <= i.current_count_date
  GROUP BY i.iid)"""


def consumption_ctes(period: str = "week") -> str:
    bucket = week if period == "week" else month
    return f"""{RECEIPTS},
consumption AS (
  SELECT shop_code, ingredient, {bucket('current_count_date')} AS period_start,
         previous_count_date, current_count_date, previous_stock, current_stock,
         received_qty_between_counts,
         {dec('previous_stock + received_qty_between_counts - current_stock')} AS estimated_consumption,
         {dec('greatest(previous_stock + received_qty_between_counts - current_stock, 0)')} AS consumption_for_average,
         days_between_counts,
         CAST(greatest(previous_stock + received_qty_between_counts - current_stock, 0) AS DOUBLE)
           / days_between_counts AS avg_daily_consumption_interval,
         previous_stock + received_qty_between_counts - current_stock < 0 AS adjustment_flag
  FROM receipts),
periods AS (
  SELECT shop_code, period_start, ingredient,
         {dec('sum(estimated_consumption)')} AS estimated_consumption,
         {dec('sum(consumption_for_average)')} AS consumption_for_average,
         avg(avg_daily_consumption_interval) AS avg_daily_consumption,
         CAST(count(*) AS BIGINT) AS count_intervals,
         CAST(count(*) FILTER (WHERE adjustment_flag) AS BIGINT) AS adjustment_count
  FROM consumption GROUP BY shop_code, period_start, ingredient)"""


CONSUMPTION = consumption_ctes("week")

LATEST = """latest AS (
  SELECT shop_code, ingredient, arg_max(stock, (date, stock)) AS current_stock, max(date) AS stock_count_date
  FROM clean_counts GROUP BY shop_code, ingredient)"""

PENDING = """pending AS (
  SELECT shop_code, date, ingredient, ordered_qty, expected_delivery
  FROM clean_purchases WHERE received_date IS NULL)"""

PENDING_SUMMARY = f"""{PENDING},
pending_summary AS (
  SELECT shop_code, ingredient, {dec('sum(ordered_qty)')} AS pending_order_qty,
         min(expected_delivery) AS next_expected_delivery
  FROM pending GROUP BY shop_code, ingredient)"""

RECENT = f"""recent_periods AS (
  SELECT shop_code, period_start, CAST(recency AS INTEGER) AS recency FROM (
    SELECT shop_code, period_start, row_number() OVER (PARTITION BY shop_code ORDER BY period_start DESC) AS recency
    FROM (SELECT DISTINCT shop_code, period_start FROM periods)) WHERE recency <= 4),
recent AS (
  SELECT p.shop_code, p.ingredient,
         avg(p.avg_daily_consumption) AS avg_daily_consumption,
         avg(CAST(p.consumption_for_average AS DOUBLE)) AS avg_period_consumption,
         {dec('sum(p.consumption_for_average)')} AS total_recent_consumption,
         CAST(count(DISTINCT p.period_start) AS BIGINT) AS periods_used,
         CAST(sum(p.adjustment_count) AS BIGINT) AS adjustment_count_recent
  FROM periods p JOIN recent_periods r ON p.shop_code = r.shop_code AND p.period_start = r.period_start
  GROUP BY p.shop_code, p.ingredient)"""

SUGGESTION = f"""{CONSUMPTION},
{POLICY},
{LATEST},
{PENDING_SUMMARY},
{RECENT},
filled AS (
  SELECT pol.shop_code, pol.ingredient, pol.required_stock,
         COALESCE(l.current_stock, 0) AS current_stock, l.stock_count_date,
         COALESCE(ps.pending_order_qty, 0) AS pending_order_qty, ps.next_expected_delivery,
         COALESCE(r.avg_daily_consumption, 0.0) AS avg_daily_consumption,
         COALESCE(r.avg_period_consumption, 0.0) AS avg_period_consumption,
         COALESCE(r.total_recent_consumption, 0) AS total_recent_consumption,
         CAST(COALESCE(r.periods_used, 0) AS BIGINT) AS periods_used,
         CAST(COALESCE(r.adjustment_count_recent, 0) AS BIGINT) AS adjustment_count_recent,
         COALESCE(pol.order_multiple, 1) AS order_multiple
  FROM policy pol
  LEFT JOIN latest l ON l.shop_code = pol.shop_code AND l.ingredient = pol.ingredient
  LEFT JOIN pending_summary ps ON ps.shop_code = pol.shop_code AND ps.ingredient = pol.ingredient
  LEFT JOIN recent r ON r.shop_code = pol.shop_code AND r.ingredient = pol.ingredient),
decided AS (
  SELECT *, {dec('current_stock + pending_order_qty')} AS effective_stock,
         {dec('greatest(required_stock - (current_stock + pending_order_qty), 0)')} AS raw_order_suggestion
  FROM filled),
suggestion AS (
  SELECT shop_code, ingredient,
         CASE WHEN q > 0 THEN 'Order' ELSE 'OK' END AS order_status,
         q AS suggested_order_qty, {dec('current_stock')} AS current_stock,
         {dec('pending_order_qty')} AS pending_order_qty, effective_stock, required_stock,
         raw_order_suggestion, avg_daily_consumption, avg_period_consumption,
         {dec('total_recent_consumption')} AS total_recent_consumption, periods_used,
         stock_count_date, next_expected_delivery, adjustment_count_recent,
         {dec('order_multiple')} AS order_multiple
  FROM (
    SELECT *, {dec('''CASE WHEN raw_order_suggestion IS NULL OR raw_order_suggestion <= 0 THEN 0
                   WHEN order_multiple <= 0 THEN raw_order_suggestion
                   ELSE floor(ceil(raw_order_suggestion / order_multiple) * order_multiple) END''')} AS q
    FROM decided))"""

SUGGESTION_COLUMNS = """shop_code, ingredient, order_status, suggested_order_qty, current_stock, pending_order_qty,
  effective_stock, required_stock, raw_order_suggestion, avg_daily_consumption, avg_period_consumption,
  total_recent_consumption, periods_used, stock_count_date, next_expected_delivery,
  adjustment_count_recent, order_multiple"""

CLEAN_STOCK_COUNTS_SQL = f"WITH {CLEAN_COUNTS} SELECT shop_code, ingredient, stock, date FROM clean_counts"

STOCK_COUNT_REJECTS_SQL = f"""WITH {RAW_COUNTS}
SELECT shop_code, raw_ingredient AS ingredient, raw_stock AS stock, raw_date AS date,
       CASE WHEN raw_ingredient IS NULL THEN 'missing_ingredient'
            WHEN stock IS NULL THEN 'bad_stock' ELSE 'bad_date' END AS reason
FROM raw_counts WHERE raw_ingredient IS NULL OR stock IS NULL OR date IS NULL"""

CLEAN_PURCHASE_LINES_SQL = f"""WITH {CLEAN_PURCHASES}
SELECT shop_code, date, ingredient, ordered_qty, expected_delivery, received_date FROM clean_purchases"""

PURCHASE_LINE_ISSUES_SQL = f"""SELECT * FROM (
  SELECT shop_code, date, ingredient, ordered_qty, expected_delivery, received_date,
    CASE WHEN ingredient IS NULL THEN 'missing_ingredient'
         WHEN {num('ordered_qty')} IS NULL THEN 'bad_qty'
         WHEN {date('date')} IS NULL THEN 'bad_order_date'
         WHEN {date('expected_delivery')} IS NULL THEN 'bad_expected_delivery'
         WHEN received_date IS NOT NULL AND {date('received_date')} IS NULL THEN 'bad_received_date'
    END AS issue
  FROM purchase_lines) WHERE issue IS NOT NULL"""

COUNT_INTERVALS_SQL = f"""WITH {INTERVALS}
SELECT shop_code, ingredient, previous_count_date, current_count_date, previous_stock, current_stock,
       days_between_counts FROM intervals"""

RECEIPTS_BETWEEN_COUNTS_SQL = f"""WITH {RECEIPTS}
SELECT shop_code, ingredient, previous_count_date, current_count_date, previous_stock, current_stock,
       received_qty_between_counts FROM receipts"""

CONSUMPTION_COLUMNS = """shop_code, ingredient, period_start, previous_count_date, current_count_date,
  previous_stock, current_stock, received_qty_between_counts, estimated_consumption,
  consumption_for_average, days_between_counts, avg_daily_consumption_interval, adjustment_flag"""

STOCK_CONSUMPTION_SQL = f"WITH {CONSUMPTION} SELECT {CONSUMPTION_COLUMNS} FROM consumption"

PERIOD_COLUMNS = """shop_code, period_start, ingredient, estimated_consumption, consumption_for_average,
  avg_daily_consumption, count_intervals, adjustment_count"""

PERIOD_CONSUMPTION_SQL = f"WITH {CONSUMPTION} SELECT {PERIOD_COLUMNS} FROM periods"

STOCK_RECONCILIATION_SQL = f"""WITH {CONSUMPTION},
ends AS (
  SELECT shop_code, ingredient, arg_min(stock, (date, stock)) AS first_stock, min(date) AS first_date,
         arg_max(stock, (date, stock)) AS last_stock, max(date) AS last_date
  FROM clean_counts GROUP BY shop_code, ingredient HAVING count(*) >= 2),
rec AS (
  SELECT e.shop_code, e.ingredient, {dec('COALESCE(sum(p.ordered_qty), 0)')} AS received
  FROM ends e LEFT JOIN clean_purchases p ON p.shop_code = e.shop_code AND p.ingredient = e.ingredient
   AND p.received_date > e.first_date AND p.received_date <= e.last_date
  GROUP BY e.shop_code, e.ingredient),
use AS (SELECT shop_code, ingredient, sum(estimated_consumption) AS total FROM consumption GROUP BY 1, 2)
SELECT e.shop_code, e.ingredient, {dec('e.first_stock')} AS first_stock, {dec('e.last_stock')} AS last_stock,
       r.received, {dec('COALESCE(u.total, 0)')} AS total_consumption,
       COALESCE(u.total, 0) = e.first_stock + r.received - e.last_stock AS balanced
FROM ends e JOIN rec r USING (shop_code, ingredient) LEFT JOIN use u USING (shop_code, ingredient)"""

ROLLING_RECENT_CONSUMPTION_SQL = f"""WITH {CONSUMPTION},
sp AS (SELECT DISTINCT shop_code, period_start FROM periods),
ranked AS (SELECT shop_code, period_start, row_number() OVER (PARTITION BY shop_code ORDER BY period_start) AS k FROM sp),
win AS (
  SELECT a.shop_code, a.period_start AS window_end, b.period_start AS member
  FROM ranked a JOIN ranked b ON a.shop_code = b.shop_code AND b.k <= a.k AND b.k > a.k - 4)
SELECT w.shop_code, w.window_end AS period_start, p.ingredient,
       avg(CAST(p.consumption_for_average AS DOUBLE)) AS avg_period_consumption,
       avg(p.avg_daily_consumption) AS avg_daily_consumption,
       CAST(count(*) AS BIGINT) AS periods_used
FROM win w JOIN periods p ON p.shop_code = w.shop_code AND p.period_start = w.member
GROUP BY w.shop_code, w.window_end, p.ingredient"""

CHAIN_INGREDIENT_CONSUMPTION_SQL = f"""WITH {CONSUMPTION}
SELECT period_start, ingredient, {dec('sum(estimated_consumption)')} AS estimated_consumption,
       {dec('sum(consumption_for_average)')} AS consumption_for_average,
       CAST(count(*) AS BIGINT) AS shops, CAST(sum(adjustment_count) AS BIGINT) AS adjustment_count
FROM periods GROUP BY period_start, ingredient"""

CONSUMPTION_WEEK_OVER_WEEK_SQL = f"""WITH {CONSUMPTION}
SELECT shop_code, ingredient, period_start, consumption_for_average,
       lag(period_start) OVER w AS previous_period_start,
       lag(consumption_for_average) OVER w AS previous_consumption,
       {dec('consumption_for_average - lag(consumption_for_average) OVER w')} AS change
FROM periods WINDOW w AS (PARTITION BY shop_code, ingredient ORDER BY period_start)"""

LATEST_STOCK_SQL = f"""WITH {CLEAN_COUNTS}, {LATEST}
SELECT shop_code, ingredient, {dec('current_stock')} AS current_stock, stock_count_date FROM latest"""

PENDING_ORDERS_SQL = f"WITH {CLEAN_PURCHASES}, {PENDING} SELECT * FROM pending"

PENDING_SUMMARY_SQL = f"WITH {CLEAN_PURCHASES}, {PENDING_SUMMARY} SELECT * FROM pending_summary"

SAME_DAY_COUNTS_SQL = f"""WITH {CLEAN_COUNTS}
SELECT shop_code, ingredient, date, CAST(count(*) AS BIGINT) AS counts, min(stock) AS min_stock, max(stock) AS max_stock
FROM clean_counts GROUP BY shop_code, ingredient, date HAVING count(*) >= 2"""

COUNT_COVERAGE_SQL = f"""WITH {CLEAN_COUNTS},
days AS (SELECT DISTINCT shop_code, ingredient, date FROM clean_counts),
gaps AS (SELECT shop_code, ingredient, date_diff('day', lag(date) OVER (PARTITION BY shop_code, ingredient ORDER BY date), date) AS gap FROM days)
SELECT c.shop_code, c.ingredient, c.counts, c.count_days, c.first_date, c.last_date, g.max_gap_days
FROM (SELECT shop_code, ingredient, CAST(count(*) AS BIGINT) AS counts, CAST(count(DISTINCT date) AS BIGINT) AS count_days,
             min(date) AS first_date, max(date) AS last_date FROM clean_counts GROUP BY 1, 2) c
JOIN (SELECT shop_code, ingredient, CAST(max(gap) AS INTEGER) AS max_gap_days FROM gaps GROUP BY 1, 2) g
USING (shop_code, ingredient)"""

STALE_COUNTS_SQL = f"""WITH {CLEAN_COUNTS}, {LATEST},
shop AS (SELECT shop_code, max(stock_count_date) AS shop_last_count FROM latest GROUP BY 1)
SELECT l.shop_code, l.ingredient, l.stock_count_date, s.shop_last_count,
       CAST(date_diff('day', l.stock_count_date, s.shop_last_count) AS INTEGER) AS age_days
FROM latest l JOIN shop s USING (shop_code)
WHERE date_diff('day', l.stock_count_date, s.shop_last_count) > 14"""

PURCHASE_LEAD_TIMES_SQL = f"""WITH {CLEAN_PURCHASES}
SELECT shop_code, ingredient, CAST(count(*) AS BIGINT) AS received_lines,
       avg(CAST(date_diff('day', date, received_date) AS DOUBLE)) AS avg_lead_days,
       CAST(count(*) FILTER (WHERE expected_delivery IS NOT NULL AND received_date > expected_delivery) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE expected_delivery IS NOT NULL AND received_date < expected_delivery) AS BIGINT) AS early_lines
FROM clean_purchases WHERE date IS NOT NULL AND received_date IS NOT NULL
GROUP BY shop_code, ingredient"""

OVERDUE_ORDERS_SQL = f"""WITH {CLEAN_COUNTS}, {CLEAN_PURCHASES}, {PENDING},
shop_asof AS (SELECT shop_code, max(date) AS as_of FROM clean_counts GROUP BY 1)
SELECT p.shop_code, p.ingredient, p.date, p.ordered_qty, p.expected_delivery, a.as_of,
       CAST(date_diff('day', p.expected_delivery, a.as_of) AS INTEGER) AS days_overdue
FROM pending p JOIN shop_asof a USING (shop_code)
WHERE p.expected_delivery IS NOT NULL AND p.expected_delivery < a.as_of"""

RECEIPTS_AFTER_LAST_COUNT_SQL = f"""WITH {CLEAN_COUNTS}, {CLEAN_PURCHASES}, {LATEST}
SELECT p.shop_code, p.ingredient, p.ordered_qty, p.received_date, l.stock_count_date
FROM clean_purchases p JOIN latest l USING (shop_code, ingredient)
WHERE p.received_date IS NOT NULL AND p.received_date > l.stock_count_date"""

RECENT_PERIODS_SQL = f"WITH {CONSUMPTION}, {RECENT} SELECT shop_code, period_start, recency FROM recent_periods"

RECENT_CONSUMPTION_SQL = f"""WITH {CONSUMPTION}, {RECENT}
SELECT shop_code, ingredient, avg_daily_consumption, avg_period_consumption, total_recent_consumption,
       periods_used, adjustment_count_recent FROM recent"""

ORDER_SUGGESTION_SQL = f"WITH {SUGGESTION} SELECT {SUGGESTION_COLUMNS} FROM suggestion"

ORDER_SUGGESTION_TOP30_SQL = f"""WITH {SUGGESTION}
SELECT * FROM (
  SELECT shop_code, CAST(row_number() OVER (PARTITION BY shop_code
           ORDER BY order_status, suggested_order_qty DESC, ingredient) AS INTEGER) AS position,
         ingredient, order_status, suggested_order_qty FROM suggestion) WHERE position <= 30"""

UNCOUNTED_POLICY_ITEMS_SQL = f"""WITH {CLEAN_COUNTS}, {POLICY}
SELECT p.shop_code, p.ingredient, p.required_stock FROM policy p
WHERE NOT EXISTS (SELECT 1 FROM clean_counts c WHERE c.shop_code = p.shop_code AND c.ingredient = p.ingredient)"""

UNPOLICIED_ITEMS_SQL = f"""WITH {CLEAN_COUNTS}, {POLICY}
SELECT shop_code, ingredient, CAST(count(*) AS BIGINT) AS counts, max(date) AS last_count_date
FROM clean_counts c
WHERE NOT EXISTS (SELECT 1 FROM policy p WHERE p.shop_code = c.shop_code AND p.ingredient = c.ingredient)
GROUP BY shop_code, ingredient"""

CHAIN_ORDER_TOTALS_SQL = f"""WITH {SUGGESTION}
SELECT ingredient, {dec('sum(suggested_order_qty)')} AS suggested_order_qty,
       CAST(count(*) FILTER (WHERE order_status = 'Order') AS BIGINT) AS shops_ordering,
       CAST(count(*) AS BIGINT) AS shops
FROM suggestion GROUP BY ingredient"""

STOCK_DAYS_OF_COVER_SQL = f"""WITH {SUGGESTION}
SELECT shop_code, ingredient, effective_stock, avg_daily_consumption,
       CASE WHEN avg_daily_consumption <> 0 THEN CAST(effective_stock AS DOUBLE) / avg_daily_consumption END AS days_of_cover
FROM suggestion"""



def _period_report_sql(period: str) -> str:
    from larder.plans.sales_sql import PARSED

    bucket = week if period == "week" else month
    return f"""WITH {consumption_ctes(period)},
{PARSED},
period_sales AS (
  SELECT shop_code, {bucket('date')} AS period_start, {dec('sum(COALESCE(qty_sold, 0))')} AS total_sold_qty,
         CAST(count(DISTINCT {clean('product_name')}) AS BIGINT) AS product_count
  FROM sales GROUP BY shop_code, {bucket('date')}),
report AS (
  SELECT p.shop_code, p.period_start, p.ingredient, p.estimated_consumption, p.consumption_for_average,
         p.avg_daily_consumption, p.count_intervals, p.adjustment_count,
         {dec('COALESCE(s.total_sold_qty, 0)')} AS total_sold_qty, CAST(COALESCE(s.product_count, 0) AS BIGINT) AS product_count
  FROM periods p LEFT JOIN period_sales s ON s.shop_code = p.shop_code AND s.period_start = p.period_start)"""


PERIOD_REPORT_SQL = _period_report_sql("week") + "\nSELECT * FROM report"

PERIOD_REPORT_MONTHLY_SQL = _period_report_sql("month") + "\nSELECT * FROM report"

ADJUSTMENT_ALERTS_SQL = _period_report_sql("week") + "\nSELECT * FROM report WHERE adjustment_count > 0"

INVENTORY_PLANNING_RUN_SQL = ORDER_SUGGESTION_SQL

STOCKOUT_SPELLS_SQL = f"""WITH {CLEAN_COUNTS}, {CLEAN_PURCHASES},
days AS (SELECT shop_code, ingredient, date, max(stock) AS stock FROM clean_counts GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER item - row_number() OVER kind AS run, lead(date) OVER item AS next_date
  FROM days
  WINDOW item AS (PARTITION BY shop_code, ingredient ORDER BY date),
         kind AS (PARTITION BY shop_code, ingredient, stock <= 0 ORDER BY date)),
spells AS (
  SELECT shop_code, ingredient, min(date) AS start_date, max(date) AS last_zero_date,
         arg_max(struct_pack(d := next_date), date).d AS restocked_date, CAST(count(*) AS BIGINT) AS counted_days
  FROM numbered WHERE stock <= 0 GROUP BY shop_code, ingredient, run)
SELECT s.*, CAST(date_diff('day', start_date, restocked_date) AS INTEGER) AS days_out,
       {dec("""COALESCE((SELECT sum(p.ordered_qty) FROM clean_purchases p
         WHERE p.shop_code = s.shop_code AND p.ingredient = s.ingredient AND p.date <= s.start_date
           AND (p.received_date IS NULL OR p.received_date > s.start_date)), 0)""")} AS on_order_qty
FROM spells s"""

PLACED_ORDERS_VS_POLICY_SQL = f"""WITH {CLEAN_COUNTS}, {CLEAN_PURCHASES}, {POLICY},
placed AS (
  SELECT shop_code, ingredient, date AS order_date, {dec('sum(ordered_qty)')} AS ordered_qty
  FROM clean_purchases WHERE date IS NOT NULL GROUP BY ALL),
known AS (
  SELECT o.*, pol.required_stock, COALESCE(pol.order_multiple, 1) AS multiple,
         (SELECT max(struct_pack(d := c.date, s := c.stock)) FROM clean_counts c
          WHERE c.shop_code = o.shop_code AND c.ingredient = o.ingredient AND c.date < o.order_date) AS latest,
         {dec("""COALESCE((SELECT sum(p.ordered_qty) FROM clean_purchases p
           WHERE p.shop_code = o.shop_code AND p.ingredient = o.ingredient AND p.date < o.order_date
             AND (p.received_date IS NULL OR p.received_date >= o.order_date)), 0)""")} AS pending_order_qty
  FROM placed o JOIN policy pol ON pol.shop_code = o.shop_code AND pol.ingredient = o.ingredient),
needed AS (
  SELECT *, {dec('COALESCE(latest.s, 0)')} AS current_stock,
         {dec('greatest(required_stock - COALESCE(latest.s, 0) - pending_order_qty, 0)')} AS raw_qty
  FROM known),
suggested AS (
  SELECT *, {dec("""CASE WHEN raw_qty <= 0 THEN 0 WHEN multiple <= 0 THEN raw_qty
    ELSE floor(ceil(raw_qty / multiple) * multiple) END""")} AS suggested_order_qty
  FROM needed)
SELECT shop_code, ingredient, order_date, ordered_qty, current_stock, latest.d AS stock_count_date, pending_order_qty,
       required_stock, suggested_order_qty, {dec('ordered_qty - suggested_order_qty')} AS excess_qty
FROM suggested"""

INGREDIENT_USAGE_BENCHMARK_SQL = f"""WITH {CONSUMPTION}, {NEWEST_SALES},
weekly AS (
  SELECT shop_code, {week('date')} AS period_start, {dec('sum(COALESCE(qty_sold, 0))')} AS units
  FROM newest_sales GROUP BY ALL HAVING sum(COALESCE(qty_sold, 0)) > 0),
shops AS (
  SELECT shop_code, ingredient, CAST(count(*) AS BIGINT) AS weeks,
         {dec('sum(consumption_for_average)')} AS consumption, {dec('sum(units)')} AS units_sold,
         CAST(sum(consumption_for_average) AS DOUBLE) / CAST(sum(units) AS DOUBLE) AS usage_per_unit
  FROM periods JOIN weekly USING (shop_code, period_start) GROUP BY ALL)
SELECT *, CAST(count(*) OVER item AS BIGINT) AS shops, median(usage_per_unit) OVER item AS chain_median,
       usage_per_unit / nullif(median(usage_per_unit) OVER item, 0) AS usage_ratio
FROM shops WINDOW item AS (PARTITION BY ingredient)"""
