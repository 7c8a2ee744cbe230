"""DuckDB reference queries that the tests use to verify the Spark data quality checks."""

from tillhouse.schemas import DIMENSION_SCHEMAS, KEY_COLUMNS, SALES_COLUMNS

PARSED_DATE = """
    CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/(19|20)[0-9]{2}')
        THEN try_strptime(order_date, '%d/%m/%Y')::DATE END
"""
IS_VALID_AMOUNT = (
    "(sales IS NULL OR regexp_full_match(sales, '-?[0-9]{1,12}([.][0-9]{1,18})?'))"
)
PARSED_AMOUNT = "round(try_cast(sales AS DECIMAL(38, 18)), 2)::DECIMAL(18, 2)"

# Subqueries for the extract with `day`, `good_amount` and `amount` added, and for its valid rows.
TYPED_ROWS = f"""(
    SELECT *, {PARSED_DATE} AS day, {IS_VALID_AMOUNT} AS good_amount,
        CASE WHEN {IS_VALID_AMOUNT} THEN {PARSED_AMOUNT} END AS amount
    FROM raw_sales
)"""
VALID_LINES = f"(SELECT * FROM {TYPED_ROWS} WHERE day IS NOT NULL AND good_amount)"

# Subqueries for the CSV lines parsed into unquoted `cells`, and for each file's header.
CSV_CELLS = r"""(
    SELECT file_id, line_no, line_text, is_header,
        CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
            CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
            IF text <> ''
        ] END AS cells
    FROM (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
            if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text
        FROM raw_csv_lines
    )
)"""
CSV_HEADERS = rf"""(
    SELECT file_id,
        coalesce([
            translate(lower(regexp_replace(cell, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' -', '__')
            FOR cell IN cells
        ], []) AS names,
        [name FOR name IN {list(SALES_COLUMNS)} IF NOT list_contains(names, name)] AS missing,
        [name FOR name IN names IF len([n FOR n IN names IF n = name]) > 1] AS repeated,
        len(missing) + len(repeated) = 0 AS accepted
    FROM {CSV_CELLS}
    WHERE is_header
)"""

CSV_HEADER_CHECK = f"""
    SELECT file_id,
        coalesce(array_to_string(names, '|'), '') AS names,
        coalesce(array_to_string(missing, '|'), '') AS missing,
        coalesce(array_to_string(list_sort(list_distinct(repeated)), '|'), '') AS repeated,
        accepted, data_lines
    FROM {CSV_HEADERS}
    JOIN (
        SELECT file_id, count(*) FILTER (NOT is_header AND line_text <> '') AS data_lines
        FROM {CSV_CELLS} GROUP BY file_id
    ) USING (file_id)
"""

EXTRACT_QUARANTINE = f"""
    SELECT row_id, order_date, sales,
        CASE WHEN order_date IS NULL THEN 'missing_date' WHEN day IS NULL THEN 'bad_date'
            ELSE 'bad_amount' END AS reason
    FROM {TYPED_ROWS}
    WHERE day IS NULL OR NOT good_amount
"""

EXTRACT_BATCH_GATE = f"""
    SELECT exported_at::DATE AS batch_date, count(*) AS row_count,
        count(*) FILTER (day IS NULL) AS bad_dates,
        count(*) FILTER (NOT good_amount) AS bad_amounts,
        bad_dates + bad_amounts = 0 AS accepted,
        if(accepted, row_count, 0) AS loaded_rows,
        if(accepted, coalesce(sum(amount), 0), 0)::DECIMAL(28, 2) AS loaded_sales
    FROM {TYPED_ROWS}
    GROUP BY batch_date
"""

EXACT_EXTRACT_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        max(length({name}))::INT AS max_length, count(DISTINCT {name}) AS distinct_estimate
    FROM raw_sales
    """ for name in SALES_COLUMNS)

_ATTRIBUTES = {
    "customer": ("customer_name", "segment", "region", "state", "city"),
    "product": ("product_name", "category", "sub_category"),
}
DIMENSION_CONFLICTS = " UNION ALL ".join(f"""
    SELECT '{dimension}' AS dimension, {dimension}_id AS business_id, '{attribute}' AS attribute,
        kept_value, count(DISTINCT [{attribute}]) AS value_count,
        count(*) FILTER ({attribute} IS DISTINCT FROM kept_value) AS differing_rows
    FROM (
        SELECT *, first_value({attribute}) OVER (PARTITION BY {dimension}_id ORDER BY row_id)
            AS kept_value
        FROM {VALID_LINES}
    )
    GROUP BY business_id, kept_value
    HAVING value_count > 1
    """ for dimension, attributes in _ATTRIBUTES.items() for attribute in attributes)

REPEATED_LINES_AUDIT = f"""
    SELECT min(row_id) AS first_row_id, order_id, count(*) AS row_count,
        count(*) - count(DISTINCT row_id) AS resent_rows,
        if(day IS NULL, NULL, amount::DECIMAL(28, 2) * (row_count - 1))::DECIMAL(28, 2)
            AS excess_sales
    FROM {TYPED_ROWS}
    GROUP BY {", ".join(SALES_COLUMNS)}, day, amount
    HAVING row_count > 1
"""

REGION_ATTRIBUTION_GAP = f"""
    SELECT credited_region, region AS order_region, count(*) AS line_count,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM (
        SELECT *, first_value(region) OVER (PARTITION BY customer_id ORDER BY row_id)
            AS credited_region
        FROM {VALID_LINES}
    )
    GROUP BY ALL
"""

PRODUCT_IDENTITY_GROUPS = """
    WITH RECURSIVE namings AS (
        SELECT product_id, product_name, count(*) AS lines
        FROM raw_sales WHERE product_id IS NOT NULL GROUP BY ALL
    ),
    links AS (
        SELECT DISTINCT a.product_id AS a, b.product_id AS b
        FROM namings a JOIN namings b USING (product_name)
    ),
    reach (product_id, reached) AS (
        SELECT product_id, product_id FROM namings
        UNION
        SELECT product_id, b FROM reach JOIN links ON reached = a
    ),
    members AS (SELECT product_id, min(reached) AS group_id FROM reach GROUP BY ALL)
    SELECT product_id, group_id, count(*) OVER same_group AS group_size,
        (sum(sum(lines)) OVER same_group)::BIGINT AS group_lines
    FROM members JOIN namings USING (product_id)
    GROUP BY product_id, group_id
    WINDOW same_group AS (PARTITION BY group_id)
"""

WAREHOUSE_RECONCILIATION = " UNION ALL ".join(f"""
    SELECT '{name}' AS dimension, count(d.{KEY_COLUMNS[name]}) AS matched_facts,
        count(*) - count(f.{KEY_COLUMNS[name]}) AS null_key_facts,
        count(f.{KEY_COLUMNS[name]}) - matched_facts AS unknown_key_facts,
        coalesce(sum(totalsales) FILTER (d.{KEY_COLUMNS[name]} IS NOT NULL), 0)::DECIMAL(28, 2)
            AS matched_revenue,
        coalesce(sum(totalsales) FILTER (d.{KEY_COLUMNS[name]} IS NULL), 0)::DECIMAL(28, 2)
            AS dropped_revenue,
        (SELECT count(*) FROM {name} ANTI JOIN factsales USING ({KEY_COLUMNS[name]})) AS unused_members
    FROM factsales f LEFT JOIN {name} d ON f.{KEY_COLUMNS[name]} = d.{KEY_COLUMNS[name]}
    """ for name in DIMENSION_SCHEMAS)
