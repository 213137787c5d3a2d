"""Small source tables covering edge cases. All people, keys and malformed lines are synthetic.

Every table has a hot key with about a third of the rows and some exact duplicates, and any value may be null.
"""

import random
from datetime import date

from starmill.schemas import (
    ARCHIVE,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

NAMES = [
    "Ada",
    " Ada ",
    "ADA",
    "Åse",
    "Bo\t",
    " Bo",
    "",
    " ",
    "NULL",
    'O"Neil, Jr',
    "a\\b",
    "～",
    "😀" * 50,
    None,
]
DAYS = [
    date(2020, 2, 29),
    date(2021, 1, 1),
    date(2022, 6, 30),
    date(2023, 3, 1),
    date(2024, 12, 31),
    None,
]
BIRTHDATES = [
    date(1900, 1, 1),
    date(1984, 2, 29),
    date(2023, 5, 5),
    date(2025, 1, 1),
    date(2025, 1, 2),
    None,
]
EDGE_CASE_SALES_DATES = [
    0,
    -1,
    5489,
    202001011,
    10000101,
    19891231,
    19900101,
    20500101,
    20500102,
    99991231,
    None,
]
CUSTOMER_IDS = [*range(-2, 40), 2**40, None]
CUSTOMER_NUMBERS = [
    *(f"QV{n}" for n in range(30)),
    "qv1",
    " QV1",
    "NASQV2",
    "QV00001000000",
    "",
    " ",
    None,
]
PRODUCT_NUMBERS = [*(f"P-{n}" for n in range(14)), "p-1", "P-1 ", ""]
LINE_CODES = ["M ", "r", "S", "T ", "X", None]
COSTS = ["12", "0", "-0", "-3", "+7", " 40 ", "\t5", "007", None]
COUNTRIES = [
    "US",
    " usa ",
    "United States of America",
    "de",
    "DE\t",
    " norway",
    "Korea, Republic of",
    "",
    " ",
    None,
]

# Malformed lines are rejected at ingestion; blocking lines are ingested but fail cleansing.
MALFORMED_LINES = {
    CUSTOMERS: [
        '1,"open',
        "",
        "1,2",
        "x,k,a,b,M,F,31/02/2020",
        f"1,k,{'x' * 51},b,M,F,bad",
        '"",k,a,b,M,F,',
    ],
    PRODUCTS: [
        "1,k,n,1,M,13/13/2020,",
        "1,k,n,1,M,2020-1-1,",
        "1,k,n,1,M,,0000-01-01",
        f"{2**63},k,n,1,M,,",
    ],
    SALES: [
        f"o,p,1,{2**31},,,1,1,1",
        "o,p,1,,,,1.0,1,1",
        "o,p,\t1,,,,1,1,1",
        "o,p,1,,,,1,1,1,",
        "o,p,١,,,,1,1,1",
    ],
    LOCATIONS: ["   ", "a,b,c"],
}
BLOCKING_LINES = {
    PRODUCTS: [
        '7,AA-BB-P-1,n,"",M,,',
        "8,AA-BB-P-1,n,12.5,M,,",
        f"9,AA-BB-P-2,n,{2**31},M,,",
    ],
    SALES: [
        "o,p,1,20210230,20211301,,,65536,65536",
        f"o,p,1,,,20230229,{-(2**31)},-1,",
        "o,p,1,20210100,,,1,1,1",
    ],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the six raw tables and an archive of extracts."""
    rng = random.Random(seed)
    return {**_raw_tables(rng, 90), ARCHIVE: _archive(rng)}


def _raw_tables(rng: random.Random, size: int) -> dict[str, list[tuple]]:
    pick = rng.choice

    def pick_skewed(values):
        return values[3] if rng.random() < 1 / 3 else pick(values)

    def format_key(key, patterns):
        return None if key is None else pick(patterns).format(key)

    def make_sales_date():
        if rng.random() < 0.15:
            return pick(EDGE_CASE_SALES_DATES)
        return pick([2021, 2023, 2024]) * 10_000 + pick([101, 228, 301, 630, 701, 1231])

    def make_customer():
        codes = pick(["M", "s", " S ", "Married", "", None]), pick(
            ["M", "f ", "Female", "X", None]
        )
        keys = pick_skewed(CUSTOMER_IDS), pick(CUSTOMER_NUMBERS)
        return *keys, pick(NAMES[:4] + NAMES), pick(NAMES[:5]), *codes, pick(DAYS)

    def make_product():
        key = pick(["AA-BB-"] * 6 + ["AA-CC-", "ZZ-ZZ-", "DD-EE-"]) + pick_skewed(
            PRODUCT_NUMBERS[:12]
        )
        key = pick([key] * 12 + ["AA-B", None])
        return (
            pick_skewed(CUSTOMER_IDS),
            key,
            pick(NAMES),
            pick(COSTS),
            pick(LINE_CODES),
            pick(DAYS),
            pick(DAYS),
        )

    def make_sale():
        quantity = pick([1, 1, 2, 3, 0, -2, None])
        price = pick([25, 25, 7, 900, 0, -25, None])
        amount = pick([(quantity or 0) * (price or 0)] * 4 + [7, -7, 0, None])
        order_number = pick_skewed([*(f"SO{n}" for n in range(60)), " SO1", "", None])
        keys = (
            order_number,
            pick_skewed([*PRODUCT_NUMBERS, None]),
            pick_skewed([*CUSTOMER_IDS, 999]),
        )
        return (
            *keys,
            make_sales_date(),
            make_sales_date(),
            make_sales_date(),
            amount,
            quantity,
            price,
        )

    def make_demographics():
        customer_number = format_key(
            pick_skewed(CUSTOMER_NUMBERS), ["{}", "NAS{}", "NAS{}", "nas{}", "NASNAS{}"]
        )
        return (
            customer_number,
            pick(BIRTHDATES),
            pick(["M", " male ", "F", "FEMALE", "F\t", "", None]),
        )

    def make_location():
        return format_key(
            pick_skewed(CUSTOMER_NUMBERS), ["{}", "-{}", "-{}-", "–{}"]
        ), pick(COUNTRIES)

    def make_category():
        return (
            pick(["AA_BB", "AA_CC", "DD_EE", "AA_B"]),
            pick(["Snow", "snow", None]),
            pick(NAMES),
            pick(["Yes", None]),
        )

    def generate_with_duplicates(make_record, count):
        records = [make_record() for _ in range(count)]
        return records + records[:3] + records[:1] * (count // 10)

    return {
        CUSTOMERS: generate_with_duplicates(make_customer, size),
        PRODUCTS: generate_with_duplicates(make_product, size),
        SALES: generate_with_duplicates(make_sale, size * 5),
        DEMOGRAPHICS: generate_with_duplicates(make_demographics, size // 2),
        LOCATIONS: generate_with_duplicates(make_location, size // 2),
        CATEGORIES: generate_with_duplicates(make_category, 4),
    }


def _archive(rng: random.Random) -> list[tuple]:
    """Generate seven extracts: two valid, one that fails cleansing, two malformed, and two with missing sources."""
    raw_tables = _raw_tables(rng, 30)
    bad_lines_by_month = {2: MALFORMED_LINES, 4: BLOCKING_LINES}
    lines = []
    for month in range(1, 7):
        for name, records in raw_tables.items():
            if (month, name) == (6, CATEGORIES):
                continue
            csv_lines = [
                _csv_line(rng, record) for record in records if rng.random() < 0.8
            ]
            csv_lines += bad_lines_by_month.get(month, {}).get(name, [])
            if (month, name) == (1, LOCATIONS):
                csv_lines = []
            if (month, name) == (5, LOCATIONS):
                csv_lines.append("")
            for part in range(2):
                numbered = enumerate(['any "header', *csv_lines[part::2]], start=1)
                lines += [
                    (f"{month}/{name}_{part}.csv", n, date(2024, month, 1), name, text)
                    for n, text in numbered
                ]
    lines += [
        (f"{month}/notes.csv", 2, date(2024, month, 1), "notes", '"not a source')
        for month in (3, 6, 7)
    ]
    rng.shuffle(lines)
    return lines


def _csv_line(rng: random.Random, record: tuple) -> str:
    return ",".join(_csv_field(rng, value) for value in record)


def _csv_field(rng: random.Random, value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, date):
        text = rng.choice([f"{value:%d/%m/%Y}", f"{value}", f" {value} "])
    elif isinstance(value, int):
        text = rng.choice([f"{value}", f" {value:+} "])
    else:
        text = value
    needs_quotes = text == "" or "," in text or '"' in text
    return (
        '"' + text.replace('"', '""') + '"'
        if needs_quotes or rng.random() < 0.2
        else text
    )
