"""The flat tables written as plain SQL over the landed tables.

These common table expressions restate, in portable SQL, what the Spark
flatteners compute.  The per-query SQL constants next to each job build on
them, and the tests run both over the same landed tables (for example in
DuckDB) and compare the results row by row.
"""

# A day from the first ten characters of a date text, NULL unless yyyy-MM-dd.
_DAY = (
    "CASE WHEN regexp_full_match(substr({c}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN try_strptime(substr({c}, 1, 10), '%Y-%m-%d')::DATE END"
)

DAY_OF_DATE_SQL = _DAY.format(c="date")

SALES_LINES_SQL = f"""
sales_docs AS (
  SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY pass_id, start, pos) = 1
),
sales_lines AS (
  SELECT {_DAY.format(c="raw_date")} AS date,
         l.item.id AS item_id, l.item.name AS item_name,
         l.quantity AS quantity, l.shipped AS shipped, l.unitprice AS unit_price,
         department, closed,
         CASE WHEN closed IS TRUE THEN 0::DECIMAL(38,12)
              ELSE ((l.quantity - l.shipped) * l.unitprice)::DECIMAL(38,12) END AS open_amount
  FROM (SELECT date AS raw_date, coalesce(department.name, 'Not set') AS department, closed,
               unnest(lines) AS l
        FROM sales_docs) x
)"""

BUILD_LINES_SQL = f"""
build_docs AS (
  SELECT * FROM builds QUALIFY row_number() OVER (PARTITION BY pass_id, start, pos) = 1
),
build_lines AS (
  SELECT {_DAY.format(c="raw_date")} AS date, l.item.id AS item_id, l.item.name AS item_name,
         l.quantity AS quantity
  FROM (SELECT date AS raw_date, unnest(outputs) AS l FROM build_docs) x
)"""

SHIPMENT_LINES_SQL = f"""
shipment_docs AS (
  SELECT * FROM shipments QUALIFY row_number() OVER (PARTITION BY pass_id, start, pos) = 1
),
shipment_lines AS (
  SELECT {_DAY.format(c="raw_date")} AS date, l.item.id AS item_id, l.item.name AS item_name,
         l.quantity AS quantity
  FROM (SELECT date AS raw_date, unnest(lines) AS l FROM shipment_docs) x
)"""

ITEMS_SQL = """
item_docs AS (
  SELECT * FROM item_catalog QUALIFY row_number() OVER (PARTITION BY pass_id, start, pos) = 1
),
items AS (
  SELECT id AS item_id, name AS item_name, coalesce(category.name, 'Not Set') AS category
  FROM item_docs
)"""

WORK_ORDER_DOCS_SQL = """
wo_latest AS (
  SELECT * FROM workorder_pages
  QUALIFY row_number() OVER (PARTITION BY pass_id, start ORDER BY attempt DESC) = 1
),
wo_parsed AS (
  SELECT pass_id, archived, start, attempt,
         json_transform(body, '{"status":"VARCHAR","data":[{"id":"BIGINT","date":"VARCHAR","closed":"BOOLEAN"}]}') AS page
  FROM wo_latest WHERE json_valid(body)
),
wo_docs AS (
  SELECT pass_id, archived, start, attempt, (ord - 1)::INTEGER AS pos,
         d.id AS id, d.date AS date, d.closed AS closed
  FROM (SELECT pass_id, archived, start, attempt,
               unnest(page.data) AS d, generate_subscripts(page.data, 1) AS ord
        FROM wo_parsed) x
)"""

WORK_ORDERS_SQL = WORK_ORDER_DOCS_SQL + f""",
work_orders AS (
  SELECT {DAY_OF_DATE_SQL} AS date, id AS work_order_id,
         CASE WHEN closed IS TRUE THEN 0 ELSE 1 END AS is_open, closed
  FROM wo_docs
)"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause joining the given common table expressions."""
    return "WITH " + ",".join(ctes) + "\n"
