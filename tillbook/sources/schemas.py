"""Schema definitions. All columns are nullable, and rows and ids may be duplicated."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillbook.errors import SchemaMismatchError
from tillbook.model import NAME_COLUMNS, BookingKind

TEXT_COLUMNS = frozenset(
    ["status", "reservation_code", "name", "title", "op", "ended_by", "report", "phone"]
).union(NAME_COLUMNS)


def schema_of(columns: Iterable[str]) -> StructType:
    """Build a schema with ``StringType`` for known text columns and ``LongType`` for the rest."""
    return StructType(
        [
            StructField(c, StringType() if c in TEXT_COLUMNS else LongType())
            for c in columns
        ]
    )


DEAL_BOOKING_COLUMNS = (
    "id",
    "business_id",
    "place_id",
    "deal_id",
    "user_id",
    "status",
    "created_at",
)
RESERVATION_COLUMNS = (
    "business_id",
    "place_id",
    "deal_reservation_id",
    "user_id",
    "reservation_code",
    "status",
    "created_at",
)

SCHEMAS = {
    "deal_bookings": schema_of(DEAL_BOOKING_COLUMNS),
    "reservation_bookings": schema_of(RESERVATION_COLUMNS),
    "businesses": schema_of(["id", "name"]),
    "places": schema_of(["id", "province_id", "name"]),
    "provinces": schema_of(["id", "name"]),
    "deals": schema_of(["id", "title", "expire_at"]),
    "reservation_offers": schema_of(["id", "title"]),
    "deal_booking_changes": schema_of(
        ["change_id", "op", *DEAL_BOOKING_COLUMNS, "changed_at"]
    ),
    "report_requests": schema_of(
        ["request_id", "report", "business_id", "requested_at"]
    ),
    "user_phones": schema_of(["user_id", "phone"]),
}

DIMENSIONS = ("businesses", "places", "provinces", "deals", "reservation_offers")
STAR_TABLES = ("deal_bookings", "reservation_bookings", *DIMENSIONS)

# (table, column, ticks per second) for each epoch timestamp column
TIME_COLUMNS = (
    ("deal_bookings", "created_at", 1000),
    ("reservation_bookings", "created_at", 1),
    ("deals", "expire_at", 1),
    ("deal_booking_changes", "created_at", 1000),
    ("deal_booking_changes", "changed_at", 1000),
    ("report_requests", "requested_at", 1),
)

# (table, foreign key column, referenced dimension table)
FOREIGN_KEYS = (
    ("deal_bookings", "business_id", "businesses"),
    ("deal_bookings", "place_id", "places"),
    ("deal_bookings", "deal_id", "deals"),
    ("reservation_bookings", "business_id", "businesses"),
    ("reservation_bookings", "place_id", "places"),
    ("reservation_bookings", "deal_reservation_id", "reservation_offers"),
    ("places", "province_id", "provinces"),
)


def fact_schema(kind: BookingKind) -> StructType:
    return schema_of(kind.fact_columns)


def place_schema(kind: BookingKind) -> StructType:
    """Return the element schema of a report entry's ``places`` array."""
    return schema_of(["place_id", *kind.metrics, *NAME_COLUMNS])


def entry_schema(kind: BookingKind) -> StructType:
    """Return the report schema: one entry per business, period and offer, with nested places."""
    key_schema = schema_of(["business_id", "created_at", kind.entry_id])
    return key_schema.add("places", ArrayType(place_schema(kind)))


def check_schema(table: str, actual_schema: StructType) -> None:
    """Validate a source table against its declared columns and types. Extra columns are allowed."""
    types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in types:
            errors.append(f"column {field.name} is missing")
        elif not _widens_to(types[field.name], field.dataType):
            actual = types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")


def _widens_to(actual: DataType, expected: DataType) -> bool:
    return actual == expected or (
        expected == LongType() and isinstance(actual, IntegralType)
    )
