"""Column names, types and the constants of the order data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 11 columns of an exported order, in file order.
ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "category",
    "product_name",
    "unit_price",
    "quantity",
    "country",
    "payment_method",
    "channel",
    "order_status",
]

# The raw export table adds the time a row landed in the export.
RAW_COLUMNS = ORDER_COLUMNS + ["exported_at"]

# Cleaned orders: the 11 order columns (order_date as a date) plus derived fields.
DERIVED_COLUMNS = ["revenue", "month", "quarter", "year"]
CLEAN_COLUMNS = ORDER_COLUMNS + DERIVED_COLUMNS

# Free-text label columns that cleaning trims and title-cases.
LABEL_COLUMNS = ["category", "country", "payment_method", "channel", "order_status"]

# Label text that means "missing" once labels are title-cased.
SENTINEL_LABELS = ["Nan", "None"]

# Country spellings that cleaning maps to full names (after title-casing).
COUNTRY_ALIASES = {"Usa": "United States", "Uk": "United Kingdom"}

# Fills for missing values after label cleaning.
FILL_VALUES = {"customer_id": "UNKNOWN", "quantity": 1.0, "payment_method": "Unknown"}
UNKNOWN_CUSTOMER = "UNKNOWN"

# Order statuses that count as completed revenue; returns stay positive revenue.
COMPLETED_STATUSES = ["Delivered", "Returned"]

# Outlier rule: a price strictly above FACTOR x the group's quantile Q becomes the median.
OUTLIER_QUANTILE = 0.99
OUTLIER_FACTOR = 5.0

# Default comparison periods: calendar quarters 2 and 3 (pooled over years) and the
# matching month lists of 2024.
BASE_QUARTER = 2
CURRENT_QUARTER = 3
BASE_MONTHS = ["2024-04", "2024-05", "2024-06"]
CURRENT_MONTHS = ["2024-07", "2024-08", "2024-09"]

# Spend segment labels, lowest spend first.
SEGMENT_LABELS = ["Low Value", "Mid Value", "High Value"]

# Dashboard slicer dimensions.
SLICER_COLUMNS = ["category", "country", "payment_method", "channel"]

# Columns a measure may be grouped by; quarter is excluded because the quarter
# measures fix the quarter themselves.
MEASURE_GROUP_COLUMNS = ["category", "country", "payment_method", "channel", "month", "year"]

_TYPES = {
    "order_id": T.StringType(),
    "customer_id": T.StringType(),
    "order_date": T.StringType(),
    "category": T.StringType(),
    "product_name": T.StringType(),
    "unit_price": T.DoubleType(),
    "quantity": T.DoubleType(),
    "country": T.StringType(),
    "payment_method": T.StringType(),
    "channel": T.StringType(),
    "order_status": T.StringType(),
    "exported_at": T.TimestampType(),
    "revenue": T.DoubleType(),
    "month": T.StringType(),
    "quarter": T.IntegerType(),
    "year": T.IntegerType(),
}


def struct_of(columns: list[str], **overrides: T.DataType) -> T.StructType:
    """Schema for the given column names, with per-column type overrides."""
    return T.StructType(
        [T.StructField(c, overrides.get(c, _TYPES[c]), True) for c in columns]
    )


ORDER_SCHEMA = struct_of(ORDER_COLUMNS)
RAW_SCHEMA = struct_of(RAW_COLUMNS)
CLEAN_SCHEMA = struct_of(CLEAN_COLUMNS, order_date=T.DateType())
