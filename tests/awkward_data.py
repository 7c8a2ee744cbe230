"""Edge-case input tables that satisfy only the documented input guarantees.

All names, amounts and corrupted values are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.helpers import date_row
from tillhouse.schemas import SALES_COLUMNS

EDGE_CASE_LABELS = [None, "", "North", "north", "North ", "Süd", "Su\u0308d"]
EDGE_CASE_NAMES = [
    *EDGE_CASE_LABELS,
    'Shelf, 24" wide',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\n",
    " padded\t",
    "#hash",
    "NA",
    "null",
    "\ufeffmarked",
    "\uff5e",
    "🌿",
    "long " * 2000,
]
CUSTOMER_IDS = [None, "", " C1", "c1", *(f"C{number}" for number in range(1, 60))]
PRODUCT_IDS = [
    None,
    "",
    "P1 ",
    "🌿",
    "\uff5e",
    *(f"P{number}" for number in range(1, 40)),
]
VALID_AMOUNTS = [
    None,
    "0",
    "-0",
    "10",
    "10",
    "1.005",
    "-1.005",
    "-0.004",
    "007.5",
    "2.4" + "9" * 17,
]
INVALID_AMOUNTS = [
    "",
    "tbd",
    "1,204.50",
    "1e-99999999",
    " 5",
    "5\n",
    "+5",
    ".5",
    "5.",
    "1" * 13,
    "٥",
]
VALID_DATES = [
    "29/2/2020",
    "29/02/2000",
    "1/1/1900",
    "31/12/2099",
    "30/12/2011",
    "5/1/2019",
]
INVALID_DATES = [
    None,
    "",
    "31/02/2020",
    "29/2/1900",
    "2020-03-04",
    "1/13/2020",
    "1/1/2020\n",
    "0/1/20",
]
FACT_AMOUNTS = [
    None,
    "0",
    "0.50",
    "1.50",
    "10",
    "10",
    "-10",
    "-0.30",
    "99.99",
    "1234.56",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the input tables, skewed so that one customer has about a third of the sales."""
    rng = random.Random(seed)
    extract = _generate_extract_rows(rng)
    tables = {
        "raw_sales": extract,
        "raw_csv_lines": _generate_csv_lines(rng, extract),
        **_generate_star_schema(rng),
    }
    return tables | {"sales_repairs": _repairs(rng, extract)}


def _repairs(rng: random.Random, extract: list[dict]) -> list[dict]:
    """Build repairs from random rows, valid or not, targeting existing, unknown or null row ids."""
    target_ids = [None, 10**9, *(row["row_id"] for row in extract)]
    repairs = [
        rng.choice(extract) | {"repair_id": repair_id, "row_id": rng.choice(target_ids)}
        for repair_id in rng.sample(range(5000), 900)
    ]
    return repairs + repairs[:30]


def _generate_extract_rows(rng: random.Random) -> list[dict]:
    rows = []
    for row_id in rng.sample(range(-50, 5000), 600):
        day = date(2018, 11, 1) + timedelta(rng.randrange(1250))
        is_dirty = day.day % 5 == 0
        dates = [
            f"{day:%d/%m/%Y}",
            f"{day.day}/{day.month}/{day.year}",
        ] * 20 + VALID_DATES
        product_id = rng.choice(PRODUCT_IDS)
        rows.append(
            {
                "row_id": row_id,
                "order_id": rng.choice([None, "", *map(str, range(20))]),
                "order_date": rng.choice(dates + INVALID_DATES * 3 * is_dirty),
                "customer_id": rng.choice(CUSTOMER_IDS + ["C1"] * 30),
                "customer_name": rng.choice(EDGE_CASE_NAMES),
                "product_id": product_id,
                "product_name": rng.choice(
                    [f"Article {product_id}"] * 400 + EDGE_CASE_NAMES
                ),
                "sales": rng.choice(VALID_AMOUNTS + INVALID_AMOUNTS * is_dirty),
                "exported_at": datetime(day.year, day.month, day.day)
                + timedelta(rng.choice([0, 0, 7, 14, 400]), rng.choice([0, -1])),
            }
            | {
                name: rng.choice(EDGE_CASE_LABELS)
                for name in ("segment", "region", "category")
            }
            | {
                name: rng.choice(EDGE_CASE_LABELS[:2])
                for name in ("city", "state", "sub_category")
            }
        )
    exact_duplicates = (
        rng.sample(rows, 30)
        + [rows[0] | {"row_id": 6000, "order_date": "6/1/2019"}] * 200
    )
    rekeyed_duplicates = [
        row | {"row_id": 7000 + i} for i, row in enumerate(rng.sample(rows, 30))
    ]
    rows += exact_duplicates + rekeyed_duplicates
    return rng.sample(rows, len(rows))


def _generate_csv_lines(rng: random.Random, extract: list[dict]) -> list[dict]:
    def format_field(text: str | None) -> str:
        text = text or ""
        skip_quoting = not set(text) & set(',"\r\n') and rng.random() < 0.8
        return text if skip_quoting else '"' + text.replace('"', '""') + '"'

    def generate_body(columns: list[str]) -> list[str]:
        sampled_rows = rng.sample(extract, 60)
        lines = [
            ",".join(format_field(row.get(name)) for name in columns)
            for row in sampled_rows
        ]
        line = lines[0]
        malformed = ["", " ", line + ",", line.rpartition(",")[0]]
        malformed += ['"' + line, 'x"y' + line, line + '"']
        return rng.sample(lines + malformed, len(lines) + len(malformed))

    header = list(SALES_COLUMNS)
    shuffled = rng.sample([*header, "remark"], len(header) + 1)
    files = {
        -3: [",".join(header), *generate_body(header), ",".join(header)],
        2: [
            "\ufeff" + ",".join(f'" {name.upper()}\t"' for name in shuffled),
            *generate_body(shuffled),
        ],
        10: [
            ",".join(header[::-1]).title().replace("_", "-"),
            *generate_body(header[::-1]),
        ],
        11: [",".join(header).replace("_", " ") + ",", *generate_body([*header, ""])],
        20: [",".join(header)],
        21: [",".join(header[1:]), *generate_body(header[1:])],
        22: [",".join([*header, "Sales", "City", "city"]), *generate_body(header)],
        23: [";".join(header), ""],
        24: ["", ",".join(header)],
        25: ['"' + ",".join(header), *generate_body(header)],
        26: [",".join(header) + ",,", *generate_body([*header, "", ""])],
        27: [",".join(header).replace("_", "  "), *generate_body(header)],
    }
    rows = [
        {"file_id": file_id, "line_no": 30_000 * i - 5, "line_text": text}
        for file_id, lines in files.items()
        for i, text in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_star_schema(rng: random.Random) -> dict[str, list[dict]]:
    days = {date(2014, 6, 1) + timedelta(rng.randrange(1750)) for _ in range(160)}
    days |= {date(2018, 12, 31), date(2019, 1, 1), date(2018, 7, 1), date(2017, 12, 31)}
    days -= {date(2019, 1, 5), date(2019, 1, 6)}
    # Key collision: one row uses the date key of a different date that appears in the extract.
    dates = [date_row(date(2013, 3, 3), key=2019_01_05), *map(date_row, sorted(days))]
    # The customer and product dimensions each have two duplicated natural keys.
    customers = [
        {
            "customerkey": 3 * i - 4,
            "customerid": customer_id,
            "customername": rng.choice(EDGE_CASE_NAMES),
        }
        | {
            name: rng.choice(EDGE_CASE_LABELS[:4])
            for name in ("segment", "region", "state", "city")
        }
        for i, customer_id in enumerate([None, "C1", *CUSTOMER_IDS[:38]])
    ]
    products = [
        {
            "productkey": 2 * i,
            "productid": product_id,
            "productname": EDGE_CASE_NAMES[i % len(EDGE_CASE_NAMES)],
        }
        | {
            name: rng.choice(EDGE_CASE_LABELS[:4])
            for name in ("category", "subcategory")
        }
        for i, product_id in enumerate([None, "P1", *PRODUCT_IDS[:26]])
    ]

    def get_foreign_keys(
        rows: list[dict], key_column: str, *orphan_keys: int
    ) -> list[int | None]:
        return [None, *orphan_keys, *(row[key_column] for row in rows[:-1])]

    facts = []
    for sales_key in rng.sample(range(10_000), 1200):
        customer_key = rng.choice(
            get_foreign_keys(customers, "customerkey", 114, 115) + [2] * 20
        )
        product_key = rng.choice(get_foreign_keys(products, "productkey", 55, 56))
        date_key = rng.choice(get_foreign_keys(dates, "datekey", 2019_01_06))
        has_no_amounts = (
            customer_key == 5 or product_key == 4 or (date_key or 0) // 100 == 2016_03
        )
        amount = None if has_no_amounts else rng.choice(FACT_AMOUNTS)
        facts.append(
            {
                "saleskey": sales_key,
                "datekey": date_key,
                "customerkey": customer_key,
                "productkey": product_key,
                "orderid": rng.choice(
                    [None, "", "#1", *["bulk"] * 20, *map(str, range(40))]
                ),
                "totalsales": amount and Decimal(amount),
                "totalprofit": Decimal("0.10") if product_key == 6 else None,
            }
        )
    return {
        "dimdate": dates,
        "dimcustomer": customers,
        "dimproduct": products,
        "factsales": facts,
    }
