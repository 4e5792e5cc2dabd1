"""Declared schemas of the four raw inputs and of the two feature tables."""

from __future__ import annotations

from pyspark.sql import types as T

WEEKLY_DEPT_SALES = T.StructType([
    T.StructField("Store", T.LongType()),
    T.StructField("Dept", T.IntegerType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Weekly_Sales", T.DoubleType()),
    T.StructField("IsHoliday", T.BooleanType()),
])

STORE_PROFILES = T.StructType([
    T.StructField("Store", T.LongType()),
    T.StructField("Type", T.StringType()),
    T.StructField("Size", T.LongType()),
])

MARKDOWN_COLUMNS = ["MarkDown1", "MarkDown2", "MarkDown3", "MarkDown4", "MarkDown5"]

STORE_CONDITIONS = T.StructType(
    [
        T.StructField("Store", T.LongType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Temperature", T.DoubleType()),
        T.StructField("Fuel_Price", T.DoubleType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in MARKDOWN_COLUMNS]
    + [
        T.StructField("CPI", T.DoubleType()),
        T.StructField("Unemployment", T.DoubleType()),
        T.StructField("IsHoliday", T.BooleanType()),
    ]
)

INVOICE_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("Sheet", T.StringType()),
    T.StructField("Invoice", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("Price", T.DoubleType()),
    T.StructField("CustomerID", T.DoubleType()),
    T.StructField("Country", T.StringType()),
])

INPUTS = {
    "weekly_dept_sales": WEEKLY_DEPT_SALES,
    "store_profiles": STORE_PROFILES,
    "store_conditions": STORE_CONDITIONS,
    "invoice_lines": INVOICE_LINES,
}

# The joined store table: sales, then the profile, then the conditions without IsHoliday.
ENRICHED_STORE_SALES = T.StructType(
    list(WEEKLY_DEPT_SALES.fields)
    + [f for f in STORE_PROFILES.fields if f.name != "Store"]
    + [f for f in STORE_CONDITIONS.fields if f.name not in ("Store", "Date", "IsHoliday")]
)

STORE_WEEK_FEATURES = T.StructType(
    list(ENRICHED_STORE_SALES.fields)
    + [
        T.StructField("Month", T.IntegerType()),
        T.StructField("WeekOfYear", T.IntegerType()),
        T.StructField("TotalMarkDown", T.DoubleType()),
        T.StructField("HasPromotion", T.IntegerType()),
        T.StructField("HighSales", T.IntegerType()),
    ]
)

CLEAN_TRANSACTIONS = T.StructType(
    [f if f.name != "CustomerID" else T.StructField("CustomerID", T.LongType()) for f in INVOICE_LINES.fields]
    + [T.StructField("LineTotal", T.DoubleType())]
)

CUSTOMER_RFM = T.StructType([
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Recency", T.LongType()),
    T.StructField("Frequency", T.LongType()),
    T.StructField("Monetary", T.DoubleType()),
    T.StructField("DistinctProducts", T.LongType()),
    T.StructField("Country", T.StringType()),
    T.StructField("HighValue", T.IntegerType()),
])

STORE_FEATURE_COLUMNS = [
    "Size", "Temperature", "Fuel_Price", "CPI", "Unemployment", "TotalMarkDown",
    "HasPromotion", "Month", "WeekOfYear", "IsHoliday", "Type_B", "Type_C",
]

CUSTOMER_FEATURE_COLUMNS = ["Recency", "Frequency", "DistinctProducts", "IsUK"]
