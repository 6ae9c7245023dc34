"""Declarations of the seven retail entities.

An :class:`Entity` says everything the operators need to know about a source:
its declared columns and types (in delivered order), its business key, how
history is kept, which columns hold personal data, how rows are partitioned,
and which rows are rejected on arrival.

History policies:

``history``
    Full version history (SCD type 2): every new fingerprint of a key opens a
    version with a half-open validity interval.
``current``
    Current state per key (SCD type 1) with first-load and last-change times.
``latest``
    Reference data: the newest row per key, corrections replace.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidemark.functions.dates import is_blank_or_iso_date, iso_date_or_null
from tidemark.functions.text import snake_case

#: Column stamped on every delivered row: when the snapshot was delivered.
DELIVERED_AT = "delivered_at"

# Spark type names used in the declarations.
_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "date": DateType(),
    "string": StringType(),
}


def declared_schema(ddl: str) -> StructType:
    """``"A bigint, B string"`` -> the StructType of nullable columns A and B."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


@dataclass(frozen=True)
class Entity:
    """One source entity: schema, key, policy and quality rules."""

    table: str
    label: str
    ddl: str
    key: tuple[str, ...]
    policy: str
    pii: tuple[str, ...] = ()
    renames: dict[str, str] = field(default_factory=dict)
    #: Derived partition column name and the source column it is computed from.
    partition: tuple[str, str] | None = None
    #: ``year`` (year of a date column) or ``range`` (source value // partition_width).
    partition_kind: str = "year"
    partition_width: int = 1
    #: Whether gold and serving carry the partition column.
    publish_partition: bool = True
    #: Columns of text that must be blank, NULL or a real yyyy-MM-dd date; cast to date when cleansed.
    date_text: tuple[str, ...] = ()

    def partition_value(self) -> Column:
        """The derived partition column's value; NULL when its source is NULL."""
        name, source = self.partition
        if self.partition_kind == "range":
            return F.floor(F.col(source) / F.lit(self.partition_width)).cast("bigint")
        return F.year(F.col(source))

    @property
    def schema(self) -> StructType:
        return declared_schema(self.ddl)

    @property
    def columns(self) -> list[str]:
        """Business columns in delivered order."""
        return self.schema.fieldNames()

    @property
    def fingerprint_columns(self) -> list[str]:
        """Key columns first, then the other business columns in delivered order."""
        return list(self.key) + [c for c in self.columns if c not in self.key]

    def clean_name(self, column: str) -> str:
        """snake_case name of a business column in the silver and gold layers."""
        return self.renames.get(column, snake_case(column))

    @property
    def clean_key(self) -> list[str]:
        return [self.clean_name(k) for k in self.key]

    def null_key(self) -> Column:
        """True when any key column is NULL."""
        cond = F.lit(False)
        for k in self.key:
            cond = cond | F.col(k).isNull()
        return cond

    def bad_value(self) -> Column:
        """True when a value cannot be typed as declared (the row is then rejected)."""
        cond = F.lit(False)
        for c in self.date_text:
            cond = cond | ~is_blank_or_iso_date(F.col(c))
        return cond

    def cleansed_value(self, column: str) -> Column:
        """Typed value of a business column for the silver layer; no trimming or defaults."""
        if column in self.date_text:
            return iso_date_or_null(F.col(column))
        return F.col(column)


CUSTOMERS = Entity(
    table="customer_snaps",
    label="customers",
    ddl=(
        "CustomerKey bigint, GeoAreaKey int, StartDT date, EndDT date, Continent string, Gender string, "
        "Title string, GivenName string, MiddleInitial string, Surname string, StreetAddress string, "
        "City string, State string, StateFull string, ZipCode string, Country string, CountryFull string, "
        "Birthday string, Age int, Occupation string, Company string, Vehicle string, Latitude double, "
        "Longitude double"
    ),
    key=("CustomerKey",),
    policy="history",
    pii=("GivenName", "MiddleInitial", "Surname", "StreetAddress", "City", "ZipCode", "Birthday", "Company"),
    date_text=("Birthday",),
)

PRODUCTS = Entity(
    table="product_snaps",
    label="products",
    ddl=(
        "ProductKey bigint, ProductCode string, ProductName string, Manufacturer string, Brand string, "
        "Color string, WeightUnit string, Weight double, Cost double, Price double, CategoryKey int, "
        "CategoryName string, SubCategoryKey int, SubCategoryName string"
    ),
    key=("ProductKey",),
    policy="history",
)

STORES = Entity(
    table="store_snaps",
    label="stores",
    ddl=(
        "StoreKey bigint, StoreCode string, GeoAreaKey int, CountryCode string, CountryName string, "
        "State string, OpenDate date, CloseDate date, Description string, SquareMeters double, Status string"
    ),
    key=("StoreKey",),
    policy="history",
)

CALENDAR = Entity(
    table="calendar_snaps",
    label="calendar",
    ddl=(
        "Date date, DateKey int, Year int, YearQuarter string, YearQuarterNumber int, Quarter int, "
        "YearMonth string, YearMonthShort string, YearMonthNumber int, Month string, MonthShort string, "
        "MonthNumber int, DayofWeek string, DayofWeekShort string, DayofWeekNumber int, WorkingDay int, "
        "WorkingDayNumber int, HolidayName string"
    ),
    key=("DateKey",),
    policy="latest",
    # 'DayofWeek' is one word in the source; split it like the other names.
    renames={
        "DayofWeek": "day_of_week",
        "DayofWeekShort": "day_of_week_short",
        "DayofWeekNumber": "day_of_week_number",
    },
)

RATES = Entity(
    table="rate_snaps",
    label="rates",
    ddl="Date date, FromCurrency string, ToCurrency string, Exchange double",
    key=("Date", "FromCurrency", "ToCurrency"),
    policy="latest",
)

ORDERS = Entity(
    table="order_snaps",
    label="orders",
    ddl=(
        "OrderKey bigint, CustomerKey bigint, StoreKey bigint, OrderDate date, DeliveryDate date, "
        "CurrencyCode string"
    ),
    key=("OrderKey",),
    policy="current",
    partition=("order_year", "OrderDate"),
)

ORDER_LINES = Entity(
    table="orderline_snaps",
    label="orderlines",
    ddl=(
        "OrderKey bigint, LineNumber int, ProductKey bigint, Quantity int, UnitPrice double, "
        "NetPrice double, UnitCost double"
    ),
    key=("OrderKey", "LineNumber"),
    policy="current",
)

#: All entities, in load order, by source table name.
ENTITIES: dict[str, Entity] = {
    e.table: e for e in (CUSTOMERS, PRODUCTS, STORES, CALENDAR, RATES, ORDERS, ORDER_LINES)
}
