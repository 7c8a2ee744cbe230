"""The modelling steps stated in plain DuckDB SQL, for the tests to compare the queries with."""

from tillhouse.quality.sql import VALID_LINES

# Each id's first valid line.
FIRST_CUSTOMER_LINES = f"""(
    SELECT row_id, customer_id AS customerid, customer_name AS customername, segment, region, state,
        city
    FROM {VALID_LINES}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id) = 1
)"""
FIRST_PRODUCT_LINES = f"""(
    SELECT row_id, product_id AS productid, product_name AS productname, category,
        sub_category AS subcategory
    FROM {VALID_LINES}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_id) = 1
)"""

# Joins lines to the standing dimensions, where a repeated id stands for its lowest key.
DEDUPLICATED_DIMENSION_JOINS = """
    LEFT JOIN (SELECT DISTINCT ON (customerid) * FROM dimcustomer ORDER BY customerkey) dimcustomer
        ON customer_id IS NOT DISTINCT FROM customerid
    LEFT JOIN (SELECT DISTINCT ON (productid) * FROM dimproduct ORDER BY productkey) dimproduct
        ON product_id IS NOT DISTINCT FROM productid
"""

DIM_DATE = f"""
    SELECT DISTINCT strftime(day, '%Y%m%d')::BIGINT AS datekey, day AS fulldate,
        year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS monthofyear,
        monthname(day) AS monthname, dayname(day) AS dayofweek, isodow(day) >= 6 AS isweekend
    FROM {VALID_LINES}
"""

DIM_CUSTOMER = f"""
    SELECT row_number() OVER (ORDER BY row_id) AS customerkey, * EXCLUDE (row_id)
    FROM {FIRST_CUSTOMER_LINES}
"""

DIM_PRODUCT = f"""
    SELECT row_number() OVER (ORDER BY row_id) AS productkey, * EXCLUDE (row_id)
    FROM {FIRST_PRODUCT_LINES}
"""

FACT_SALES = f"""
    SELECT row_number() OVER (ORDER BY row_id) AS saleskey,
        strftime(day, '%Y%m%d')::BIGINT AS datekey, customerkey, productkey, order_id AS orderid,
        amount AS totalsales, NULL::INT AS quantitysold, NULL::DECIMAL(18, 2) AS unitprice,
        NULL::DECIMAL(5, 4) AS discount, NULL::DECIMAL(18, 2) AS totalprofit
    FROM {VALID_LINES}
    JOIN ({DIM_CUSTOMER}) ON customer_id IS NOT DISTINCT FROM customerid
    JOIN ({DIM_PRODUCT}) ON product_id IS NOT DISTINCT FROM productid
"""

FACT_KEY_LOOKUP = f"""
    SELECT row_id, datekey, customerkey, productkey, order_id AS orderid, amount AS totalsales
    FROM {VALID_LINES}
    LEFT JOIN dimdate ON day = fulldate
    {DEDUPLICATED_DIMENSION_JOINS}
"""

MERGE_NEW_CUSTOMERS = f"""
    SELECT *, false AS is_new FROM dimcustomer
    UNION ALL
    SELECT (SELECT coalesce(max(customerkey), 0) FROM dimcustomer)
            + row_number() OVER (ORDER BY row_id),
        * EXCLUDE (row_id), true
    FROM {FIRST_CUSTOMER_LINES} seen
    ANTI JOIN dimcustomer ON seen.customerid IS NOT DISTINCT FROM dimcustomer.customerid
"""

UPSERT_PRODUCTS = f"""
    WITH offers AS (
        SELECT product_id, min(row_id) AS first_row,
            arg_max([product_name, category, sub_category], row_id) AS offer
        FROM {VALID_LINES} GROUP BY product_id
    ),
    upserted AS (
        SELECT productkey, productid, coalesce(offer, [productname, category, subcategory]) AS now,
            if(now IS DISTINCT FROM [productname, category, subcategory], 'updated', 'unchanged')
                AS action
        FROM dimproduct LEFT JOIN offers ON productid IS NOT DISTINCT FROM product_id
        UNION ALL
        SELECT (SELECT coalesce(max(productkey), 0) FROM dimproduct)
                + row_number() OVER (ORDER BY first_row),
            product_id, offer, 'inserted'
        FROM offers ANTI JOIN dimproduct ON productid IS NOT DISTINCT FROM product_id
    )
    SELECT productkey, productid, now[1] AS productname, now[2] AS category, now[3] AS subcategory,
        action
    FROM upserted
"""

MONTHLY_REVENUE_UPSERT = f"""
    SELECT productid, date_trunc('month', fulldate)::DATE AS period_start,
        sum(totalsales)::DECIMAL(28, 2) AS revenue, count(*) AS line_count,
        count(*) FILTER (added) AS added_lines
    FROM (
        SELECT productid, fulldate, totalsales, false AS added
        FROM factsales JOIN dimproduct USING (productkey) JOIN dimdate USING (datekey)
        UNION ALL
        SELECT product_id, day, amount, true FROM {VALID_LINES}
    )
    GROUP BY ALL
"""

CUSTOMER_LOCATION_HISTORY = f"""
    WITH days AS (
        SELECT customer_id AS customerid, day, arg_min([region, state, city], row_id) AS place,
            sum(amount) AS revenue
        FROM {VALID_LINES} WHERE customer_id IS NOT NULL GROUP BY ALL
    ),
    moves AS (
        SELECT *, place IS DISTINCT FROM lag(place) OVER (PARTITION BY customerid ORDER BY day)
            AS moved
        FROM days
    ),
    versions AS (
        SELECT *, (sum(moved::INT) OVER (PARTITION BY customerid ORDER BY day))::INT AS version
        FROM moves
    )
    SELECT customerid, version, place[1] AS region, place[2] AS state, place[3] AS city,
        min(day) AS valid_from,
        lead(min(day)) OVER (PARTITION BY customerid ORDER BY version) AS valid_to,
        coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
    FROM versions
    GROUP BY customerid, version, place
"""

PUBLISHED_VIEW_TOTALS = """
    WITH dated AS (SELECT * FROM factsales JOIN dimdate USING (datekey))
    SELECT 'vw_mom_revenue' AS view_name,
        count(DISTINCT (year, monthofyear, monthname)) AS row_count,
        sum(totalsales)::DECIMAL(28, 2) AS total_revenue
    FROM dated WHERE year >= 2016
    UNION ALL
    SELECT 'vw_cumulative_revenue', count(DISTINCT fulldate), sum(totalsales)::DECIMAL(28, 2)
    FROM dated
    UNION ALL
    SELECT 'vw_rfm_segments', count(DISTINCT [customerkey]), sum(totalsales)::DECIMAL(28, 2)
    FROM dated
"""
