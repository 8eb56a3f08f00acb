"""Reference SQL of the clean model, for tests that compare jobs with DuckDB."""


# Reference SQL (DuckDB dialect) for the clean model over the raw feeds registered
# as views customers, products, purchases and invoice_items.  Each query's
# reference SQL appends its final SELECT to these common table expressions:
# rc/rp/rpu/ri are the feeds as read, pc/ic the consolidated facts, and
# C, D, P, I, lines the clean tables.  Unit prices are rounded in integer
# cents so that half-cent prices round the same way on every engine.  Load times are UTC wall-clock
# timestamps without a zone, as a Spark session in UTC returns them.
CLEAN_TABLES_SQL = r"""
WITH
rc AS (
  SELECT customer_id, customer_type, row_seq, timezone('UTC', load_at) AS load_at FROM customers
),
rp AS (
  SELECT product_id, item, category,
         TRY_CAST(NULLIF(price, 'NaN'::DOUBLE) AS DECIMAL(18,2)) AS price,
         row_seq, timezone('UTC', load_at) AS load_at
  FROM products
),
rpu AS (
  SELECT invoice_id,
         TRY_CAST(try_strptime(NULLIF(regexp_extract(
             regexp_replace("date", '^\s+|\s+$', '', 'g'),
             '^(\d{4}-\d{2}-\d{2})(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$', 1), ''), '%Y-%m-%d') AS DATE) AS invoice_date,
         customer_id, product_id, quantity, row_seq, timezone('UTC', load_at) AS load_at
  FROM purchases
),
ri AS (
  SELECT invoice_id, product_id, quantity,
         TRY_CAST(NULLIF(line_total, 'NaN'::DOUBLE) AS DECIMAL(18,2)) AS line_total,
         row_seq, timezone('UTC', load_at) AS load_at
  FROM invoice_items
),
pc AS (
  SELECT invoice_id, product_id, invoice_date, customer_id, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity
  FROM rpu
  WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL AND invoice_date IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY invoice_id, product_id, invoice_date, customer_id
),
ic0 AS (
  SELECT invoice_id, product_id,
         CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity,
         CAST(COALESCE(SUM(line_total), 0) AS DECIMAL(28,2)) AS line_total
  FROM ri
  WHERE invoice_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY invoice_id, product_id
),
ic AS (
  SELECT invoice_id, product_id, quantity, line_total,
         CAST(line_total AS DOUBLE) / CAST(NULLIF(quantity, 0) AS DOUBLE) AS price
  FROM ic0
),
C AS (
  SELECT customer_id, customer_type FROM rc
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_seq DESC) = 1
),
D AS (
  SELECT product_id, item, category, price FROM rp
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_seq DESC) = 1
),
P AS (
  SELECT invoice_id, product_id, invoice_date, customer_id, quantity FROM pc
  QUALIFY row_number() OVER (PARTITION BY invoice_id, product_id ORDER BY invoice_date DESC, customer_id DESC) = 1
),
I AS (
  SELECT ic.invoice_id, ic.product_id, ic.quantity, ic.line_total,
         TRY_CAST(CASE WHEN ic.quantity = 0 THEN NULL ELSE
           CAST(sign(ic.line_total) * sign(ic.quantity)
                * ((2 * abs(CAST(ic.line_total * 100 AS HUGEINT)) + abs(ic.quantity)) // (2 * abs(ic.quantity)))
                AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS price,
         CASE WHEN d.price IS NOT NULL AND (
                (ic.quantity > 0 AND ic.line_total > 0 AND ic.line_total <= d.price * ic.quantity) OR
                (ic.quantity < 0 AND ic.line_total < 0 AND ic.line_total >= d.price * ic.quantity))
              THEN 'valid' ELSE 'invalid' END AS price_flag
  FROM ic LEFT JOIN D d ON d.product_id = ic.product_id
),
lines AS (
  SELECT i.invoice_id, i.product_id, p.invoice_date, p.customer_id, p.quantity AS purchase_quantity,
         i.quantity, i.line_total, i.price, i.price_flag
  FROM I i JOIN P p ON p.invoice_id = i.invoice_id AND p.product_id = i.product_id
)
"""
