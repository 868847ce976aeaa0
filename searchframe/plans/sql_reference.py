"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a plain SQL restatement of one job over the raw tables, registered as views
under their table names. They serve as independent checks of the Spark plans; the Spark code
never uses them.
"""

from __future__ import annotations

# Lower-cased text split into runs of letters, marks, digits and underscores joined by ' or '.'.
TOKENS = r"regexp_extract_all(lower({col}), '[\p{{L}}\p{{M}}\p{{N}}_]+(?:[''.][\p{{L}}\p{{M}}\p{{N}}_]+)*')"

CATALOG_ROW_COUNT = "SELECT count(*) AS doc_count FROM products"

CATEGORY_TOP_TEN = """
SELECT CAST(row_number() OVER (ORDER BY doc_count DESC, key) AS INTEGER) AS rank, key, doc_count
FROM (SELECT category AS key, count(*) AS doc_count FROM products WHERE category IS NOT NULL
      GROUP BY category ORDER BY doc_count DESC, key LIMIT 10)
"""

PRICE_METRICS = """
SELECT avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       coalesce(sum(price), 0.0) AS sum_price FROM products
"""

PRICE_STATS = """
SELECT count(price) AS count, min(price) AS min, max(price) AS max, avg(price) AS avg,
       coalesce(sum(price), 0.0) AS sum FROM products
"""

PRICE_EXTENDED_STATS = """
SELECT count(price) AS count, min(price) AS min, max(price) AS max, avg(price) AS avg,
       coalesce(sum(price), 0.0) AS sum, coalesce(sum(price * price), 0.0) AS sum_of_squares,
       var_pop(price) AS variance, CASE WHEN count(price) >= 2 THEN var_samp(price) END AS variance_sample,
       stddev_pop(price) AS std_deviation,
       CASE WHEN count(price) >= 2 THEN stddev_samp(price) END AS std_deviation_sample,
       avg(price) + 2 * stddev_pop(price) AS std_upper, avg(price) - 2 * stddev_pop(price) AS std_lower
FROM products
"""

PRICE_RANGE_COUNTS = """
SELECT r.key, r.range_from, r.range_to,
       (SELECT count(*) FROM products p WHERE p.price IS NOT NULL
          AND (r.range_from IS NULL OR p.price >= r.range_from)
          AND (r.range_to IS NULL OR p.price < r.range_to)) AS doc_count
FROM (VALUES ('*-50.0', NULL::DOUBLE, 50.0::DOUBLE), ('50.0-200.0', 50.0, 200.0),
             ('200.0-1000.0', 200.0, 1000.0), ('1000.0-*', 1000.0, NULL)) AS r(key, range_from, range_to)
"""

MONTHLY_CREATED_COUNTS = """
WITH m AS (SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month FROM products
           WHERE created_at IS NOT NULL),
     c AS (SELECT month, count(*) AS doc_count FROM m GROUP BY month),
     cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM c)
SELECT cal.month, coalesce(c.doc_count, 0) AS doc_count FROM cal LEFT JOIN c USING (month)
"""

CATEGORY_TOP_TEN_METRICS = """
SELECT category AS key, count(*) AS doc_count, avg(price) AS avg_price, avg(rating) AS avg_rating
FROM products WHERE category IS NOT NULL GROUP BY category ORDER BY doc_count DESC, key LIMIT 10
"""

IN_STOCK_BUCKET = """
SELECT count(*) FILTER (WHERE in_stock) AS doc_count, avg(price) FILTER (WHERE in_stock) AS avg_price FROM products
"""

TWO_DEAREST_PER_TOP_CATEGORY = """
WITH top AS (SELECT category FROM products WHERE category IS NOT NULL GROUP BY category
             ORDER BY count(*) DESC, category LIMIT 10),
     ranked AS (SELECT p.category, p.doc_key, p.name, p.price,
                       row_number() OVER (PARTITION BY p.category ORDER BY p.price DESC NULLS LAST, p.doc_key) AS hit_rank
                FROM products p JOIN top USING (category))
SELECT category, CAST(hit_rank AS INTEGER) AS hit_rank, doc_key, name, price FROM ranked WHERE hit_rank <= 2
"""

DISTINCT_CATEGORIES = "SELECT count(DISTINCT category) AS distinct_categories FROM products"

KITCHEN_DOCUMENTS = "SELECT doc_key, category FROM products WHERE category = 'kitchen'"
KITCHEN_OR_GARDEN_DOCUMENTS = "SELECT doc_key, category FROM products WHERE category IN ('kitchen', 'garden')"
PRICED_100_TO_500 = "SELECT doc_key, price FROM products WHERE price BETWEEN 100 AND 500"
WITH_DESCRIPTION = "SELECT doc_key FROM products WHERE description IS NOT NULL"
CHEAP_KITCHEN_IN_STOCK = """
SELECT doc_key, category, price, in_stock FROM products
WHERE category = 'kitchen' AND price BETWEEN 50 AND 150 AND in_stock
"""
NOT_KITCHEN_NOR_OUT_OF_STOCK = """
SELECT doc_key, category, in_stock FROM products
WHERE NOT (coalesce(category = 'kitchen', false) OR coalesce(in_stock = false, false))
"""
NAME_AND_PRICE = "SELECT doc_key, name, price FROM products"
KITCHEN_KEYWORD_MATCH = "SELECT doc_key FROM products WHERE category = 'kitchen'"
PRODUCTS_TOUCHED_BY_FEED = """
SELECT * FROM products WHERE doc_key IN (SELECT doc_key FROM product_changes)
"""
PRICE_PAGE_THREE = """
SELECT position, doc_key, name, price FROM (
  SELECT row_number() OVER (ORDER BY price DESC NULLS LAST, doc_key) AS position, doc_key, name, price FROM products)
WHERE position BETWEEN 21 AND 30
"""

DESCRIPTION_TERM_STATS = f"""
WITH t AS (SELECT doc_key, unnest({TOKENS.format(col="description")}) AS term FROM products)
SELECT term, count(DISTINCT doc_key) AS doc_freq, count(*) AS term_freq FROM t GROUP BY term
"""

LAMP_HIT_CATEGORIES = f"""
SELECT category, count(*) AS doc_count FROM products
WHERE list_contains({TOKENS.format(col="description")}, 'lamp') AND category IS NOT NULL GROUP BY category
"""

WORKLOAD_ROW_COUNTS = """
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'product_changes', count(*) FROM product_changes
UNION ALL SELECT 'doc_bodies', count(*) FROM doc_bodies
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'log_lines', count(*) FROM log_lines
UNION ALL SELECT 'geo_ranges', count(*) FROM geo_ranges
UNION ALL SELECT 'search_queries', count(*) FROM search_queries
"""

DEPARTMENT_STATS = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT department, count(*) AS employee_count,
       CAST(round(CAST(avg(salary) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM e GROUP BY department ORDER BY avg_salary DESC NULLS LAST, department
"""

DEPARTMENT_TOTALS = """
WITH e AS (SELECT DISTINCT * FROM employees)
SELECT department, count(*) AS count, avg(salary) AS avg_salary, coalesce(sum(salary), 0.0) AS total_salary
FROM e GROUP BY department ORDER BY avg_salary DESC NULLS LAST, department
"""

HIRES_PER_YEAR = """
WITH e AS (SELECT DISTINCT * FROM employees),
     y AS (SELECT year(try_strptime(hire_date, '%Y-%m-%d')) AS hire_year FROM e
           WHERE regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
     c AS (SELECT hire_year, count(*) AS employee_count FROM y WHERE hire_year IS NOT NULL GROUP BY hire_year),
     cal AS (SELECT unnest(range(min(hire_year), max(hire_year) + 1)) AS hire_year FROM c)
SELECT CAST(cal.hire_year AS INTEGER) AS hire_year, coalesce(c.employee_count, 0) AS employee_count
FROM cal LEFT JOIN c USING (hire_year)
"""

SALES_BY_CATEGORY = """
WITH s AS (SELECT DISTINCT * FROM purchases)
SELECT category, count(*) AS num_transactions, CAST(sum(quantity) AS BIGINT) AS total_units,
       CAST(round(sum(CAST(price AS DECIMAL(18, 2)) * quantity), 2) AS DOUBLE) AS total_revenue,
       CAST(round(avg(CAST(price AS DECIMAL(18, 2))), 2) AS DOUBLE) AS avg_price
FROM s GROUP BY category ORDER BY total_revenue DESC, category
"""

SALES_BY_CITY = """
WITH s AS (SELECT DISTINCT * FROM purchases)
SELECT city, count(*) AS transactions,
       CAST(round(sum(CAST(price AS DECIMAL(18, 2)) * quantity), 2) AS DOUBLE) AS total_revenue
FROM s GROUP BY city ORDER BY total_revenue DESC, city
"""

SALES_SUMMARY = """
WITH s AS (SELECT DISTINCT *, CAST(price AS DECIMAL(18, 2)) * quantity AS amount FROM purchases)
SELECT count(*) AS total_transactions, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(round(sum(amount), 2) AS DOUBLE) AS total_revenue,
       CAST(round(CAST(avg(amount) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_transaction_value,
       CAST(round(min(amount), 2) AS DOUBLE) AS min_transaction,
       CAST(round(max(amount), 2) AS DOUBLE) AS max_transaction
FROM s
"""

TOP_FIVE_SALES = """
WITH s AS (SELECT DISTINCT *, CAST(price AS DECIMAL(18, 2)) * quantity AS amount FROM purchases)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, sale_id) AS INTEGER) AS rank, sale_id, product, category,
       quantity, CAST(round(amount, 2) AS DOUBLE) AS revenue
FROM s ORDER BY amount DESC, sale_id LIMIT 5
"""

LOG_LINE_DELIVERIES = """
SELECT source_file, line_no, min(message) AS message, min(ingest_time) AS first_ingest_time,
       count(*) AS deliveries
FROM log_lines GROUP BY source_file, line_no
"""

REFERENCE_SQL = {
    "agg_count": CATALOG_ROW_COUNT,
    "agg_terms": CATEGORY_TOP_TEN,
    "agg_metrics": PRICE_METRICS,
    "agg_stats": PRICE_STATS,
    "agg_extended_stats": PRICE_EXTENDED_STATS,
    "agg_range": PRICE_RANGE_COUNTS,
    "agg_date_histogram": MONTHLY_CREATED_COUNTS,
    "agg_terms_metrics": CATEGORY_TOP_TEN_METRICS,
    "agg_filter": IN_STOCK_BUCKET,
    "agg_top_hits": TWO_DEAREST_PER_TOP_CATEGORY,
    "agg_cardinality": DISTINCT_CATEGORIES,
    "product_filter_term": KITCHEN_DOCUMENTS,
    "product_filter_terms": KITCHEN_OR_GARDEN_DOCUMENTS,
    "product_filter_price_range": PRICED_100_TO_500,
    "product_filter_exists": WITH_DESCRIPTION,
    "product_filter_all_of": CHEAP_KITCHEN_IN_STOCK,
    "product_filter_none_of": NOT_KITCHEN_NOR_OUT_OF_STOCK,
    "product_select_fields": NAME_AND_PRICE,
    "product_get_by_ids": PRODUCTS_TOUCHED_BY_FEED,
    "product_paginate": PRICE_PAGE_THREE,
    "text_match_keyword": KITCHEN_KEYWORD_MATCH,
    "text_term_stats": DESCRIPTION_TERM_STATS,
    "search_hit_facets": LAMP_HIT_CATEGORIES,
    "table_counts": WORKLOAD_ROW_COUNTS,
    "employee_department_stats": DEPARTMENT_STATS,
    "employee_department_totals": DEPARTMENT_TOTALS,
    "employee_hire_year_histogram": HIRES_PER_YEAR,
    "log_replay_dedup": LOG_LINE_DELIVERIES,
}
