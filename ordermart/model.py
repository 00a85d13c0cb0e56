"""Data model: the source order line schema and the star schema it is loaded into."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

MONEY_TYPE = "decimal(12,4)"
FRACTION_TYPE = "decimal(5,4)"

# Order line columns, in export order, mapped to their headers in the source files.
SOURCE_HEADERS = {
    "row_id": "Row ID",
    "order_id": "Order ID",
    "order_date": "Order Date",
    "ship_date": "Ship Date",
    "ship_mode": "Ship Mode",
    "customer_id": "Customer ID",
    "customer_name": "Customer Name",
    "segment": "Segment",
    "country": "Country",
    "city": "City",
    "state": "State",
    "postal_code": "Postal Code",
    "sales_region": "Region",
    "product_id": "Product ID",
    "category": "Category",
    "sub_category": "Sub-Category",
    "product_name": "Product Name",
    "sales_amount": "Sales",
    "quantity": "Quantity",
    "discount": "Discount",
    "profit": "Profit",
}
LINE_COLUMNS = tuple(SOURCE_HEADERS)

# Maximum length in characters of each string column, per the warehouse column definitions.
MAX_LENGTHS = {
    "order_id": 20,
    "order_date": 20,
    "ship_date": 20,
    "ship_mode": 30,
    "customer_id": 20,
    "customer_name": 100,
    "segment": 30,
    "country": 60,
    "city": 60,
    "state": 60,
    "postal_code": 10,
    "sales_region": 30,
    "product_id": 30,
    "category": 30,
    "sub_category": 30,
    "product_name": 300,
    "sales_amount": 30,
    "quantity": 10,
    "discount": 10,
    "profit": 30,
}

# Columns that are staged as strings and cast to these types on read.
VALUE_TYPES = {
    "order_date": "date",
    "ship_date": "date",
    "sales_amount": MONEY_TYPE,
    "quantity": "int",
    "discount": FRACTION_TYPE,
    "profit": MONEY_TYPE,
}
MEASURES = ("quantity", "sales_amount", "discount", "profit")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Sort key for feed messages about the same order line; the highest value is the latest version.
VERSION_ORDER = ("changed_at", "feed_id")

STAGED_LINE_SCHEMA = {
    name: "bigint" if name == "row_id" else "string" for name in LINE_COLUMNS
}
TYPED_LINE_SCHEMA = STAGED_LINE_SCHEMA | VALUE_TYPES


@dataclass(frozen=True)
class Link:
    """A fact table foreign key: ``column`` references ``key`` in ``table``."""

    column: str
    table: str
    key: str


@dataclass(frozen=True)
class Dimension:
    """A dimension built from the string columns of order lines."""

    name: str
    attributes: tuple[str, ...]
    natural_key: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def conflict_table(self) -> str:
        """Name of the table listing the conflicting natural keys excluded from a load."""
        return f"{self.name}_conflicts"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def fingerprint(self) -> str:
        """Name of the hash column used in place of the natural key during a load."""
        return f"{self.name}_fingerprint"

    @property
    def descriptions(self) -> tuple[str, ...]:
        """Attributes outside the natural key, which can conflict between order lines."""
        return tuple(name for name in self.attributes if name not in self.natural_key)

    @property
    def link(self) -> Link:
        return Link(self.key, self.table, self.key)


CUSTOMER = Dimension(
    "customer", ("customer_id", "customer_name", "segment"), ("customer_id",)
)
# Product IDs are reused across products, so the natural key needs all four attributes.
PRODUCT = Dimension(
    "product",
    ("product_id", "product_name", "category", "sub_category"),
    ("product_id", "product_name", "category", "sub_category"),
)
LOCATION = Dimension(
    "location",
    ("country", "city", "state", "postal_code", "sales_region"),
    ("city", "state", "postal_code", "sales_region"),
)
SHIP_MODE = Dimension("ship_mode", ("ship_mode",), ("ship_mode",))
DIMENSIONS = (CUSTOMER, PRODUCT, LOCATION, SHIP_MODE)

EXPORT = "order_export"
CSV_LINES = "export_csv_lines"
FEED = "order_feed"
FACT = "fact_sales"
CALENDAR = "dim_date"
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), CALENDAR, FACT)
# Latest version of each order line applied from the feed since the fact table's last full load.
APPLIED_FEED = "applied_feed_lines"

ORDER_DATE_FK = Link("order_date_key", CALENDAR, "date_key")
SHIP_DATE_FK = Link("ship_date_key", CALENDAR, "date_key")
FOREIGN_KEYS = (
    *(dimension.link for dimension in DIMENSIONS),
    ORDER_DATE_FK,
    SHIP_DATE_FK,
)

# The warehouse partitions the fact table by order year, so date-filtered reports and corrections
# touch few partitions. The year is null for lines with an unknown order date.
ORDER_YEAR = "order_year"

SCHEMAS: dict[str, dict[str, str]] = {
    EXPORT: STAGED_LINE_SCHEMA,
    CSV_LINES: {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    FEED: {"feed_id": "bigint", "changed_at": "timestamp_ntz", **TYPED_LINE_SCHEMA},
    **{
        dimension.table: {
            dimension.key: "bigint",
            **dict.fromkeys(dimension.attributes, "string"),
        }
        for dimension in DIMENSIONS
    },
    CALENDAR: {
        "date_key": "bigint",
        "full_date": "date",
        "day_number": "int",
        "day_name": "string",
        "month_number": "int",
        "month_name": "string",
        "quarter_number": "int",
        "year_number": "int",
        "week_number": "int",
        "is_weekend": "int",
    },
    FACT: {
        "sales_key": "bigint",
        "source_row_id": "bigint",
        "order_id": "string",
        "order_date_key": "bigint",
        "ship_date_key": "bigint",
        **{dimension.key: "bigint" for dimension in DIMENSIONS},
        **{name: VALUE_TYPES[name] for name in MEASURES},
    },
}

NATURAL_KEYS = {
    FACT: ("source_row_id",),
    **{dimension.table: dimension.natural_key for dimension in DIMENSIONS},
    CALENDAR: ("full_date",),
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a schema as a DDL column list for readers and ``CREATE TABLE``."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
