"""Fixed schemas of the budget service's tables.

Every reader binds columns by name to these types; nothing is inferred from data.
Money is a two-place decimal; sums widen to ``TOTAL`` so no total can overflow.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)

BUDGET_COLUMNS = [
    "budget_id",
    "user_id",
    "category",
    "amount",
    "start_date",
    "end_date",
    "comments",
    "alert_threshold",
    "alert_preference",
]
# The six columns every budget must carry; the listing views show exactly these.
CORE_COLUMNS = BUDGET_COLUMNS[:6]
REQUIRED_COLUMNS = CORE_COLUMNS
OPTIONAL_COLUMNS = ["comments", "alert_threshold", "alert_preference"]

BUDGETS = StructType(
    [
        StructField("budget_id", LongType()),
        StructField("user_id", StringType()),
        StructField("category", StringType()),
        StructField("amount", MONEY),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("comments", StringType()),
        StructField("alert_threshold", IntegerType()),
        StructField("alert_preference", StringType()),
    ]
)

EXPENSES = StructType(
    [
        StructField("ids", StringType()),
        StructField("user_id", StringType()),
        StructField("amount", MONEY),
        StructField("category_id", StringType()),
        StructField("category_name", StringType()),
        StructField("expense_date", TimestampNTZType()),
        StructField("descriptions", StringType()),
        StructField("is_imported", IntegerType()),
        StructField("recorded_at", TimestampNTZType()),
    ]
)
EXPENSE_COLUMNS = [f.name for f in EXPENSES.fields]
EXPENSE_REQUIRED = ["ids", "user_id", "amount", "category_id", "category_name", "expense_date"]

# Uploaded CSV rows: every budget column as typed, plus where the row came from.
BUDGET_IMPORT = StructType(
    [StructField("source_file", StringType()), StructField("line_no", IntegerType())]
    + [StructField(c, StringType()) for c in BUDGET_COLUMNS]
)

BUDGET_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("submitted_at", TimestampNTZType()),
        StructField("request_type", StringType()),
    ]
    + [StructField(c, StringType()) for c in BUDGET_COLUMNS]
)

RATE_DOCUMENTS = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("base_currency", StringType()),
        StructField("published_on", DateType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)

# Everything the spending dashboard shows, one row per item of each dataset.
DASHBOARD = StructType(
    [
        StructField("dataset", StringType()),
        StructField("item", StringType()),
        StructField("category", StringType()),
        StructField("start_date", DateType()),
        StructField("budgeted", TOTAL),
        StructField("spent", TOTAL),
        StructField("share", DoubleType()),
        StructField("status", StringType()),
    ]
)

TABLES = {
    "budgets": BUDGETS,
    "expenses": EXPENSES,
    "budget_import": BUDGET_IMPORT,
    "budget_requests": BUDGET_REQUESTS,
    "rate_documents": RATE_DOCUMENTS,
}
