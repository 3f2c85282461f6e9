"""Declared schemas of the four ledger tables and of the invoice change feed.

Each table is read with its declared types rather than inferred ones, so a
file that stores a column with another type is cast on read and a file that
lacks an optional column gets the column's default.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QUANTITY = T.DecimalType(10, 2)

CLIENTS = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("payment_terms", T.IntegerType()),
    T.StructField("credit_limit", MONEY),
    T.StructField("contact_email", T.StringType()),
    T.StructField("contact_phone", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_date", T.TimestampNTZType()),
])

PROJECTS = T.StructType([
    T.StructField("project_id", T.LongType()),
    T.StructField("project_name", T.StringType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("sector", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("budget", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("project_manager", T.StringType()),
    T.StructField("created_date", T.TimestampNTZType()),
])

INVOICES = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("invoice_number", T.StringType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("invoice_amount", MONEY),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("paid_date", T.DateType()),
    T.StructField("paid_amount", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("created_date", T.TimestampNTZType()),
    T.StructField("last_modified_date", T.TimestampNTZType()),
])

WORK = T.StructType([
    T.StructField("work_id", T.LongType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("estimated_value", MONEY),
    T.StructField("log_date", T.DateType()),
    T.StructField("hours_worked", QUANTITY),
    T.StructField("hourly_rate", QUANTITY),
    T.StructField("employee_id", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("is_billed", T.BooleanType()),
    T.StructField("billed_date", T.DateType()),
    T.StructField("invoice_id", T.LongType()),
    T.StructField("created_date", T.TimestampNTZType()),
])

INVOICE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("invoice_id", T.LongType()),
    T.StructField("invoice_number", T.StringType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("invoice_amount", MONEY),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("paid_date", T.DateType()),
    T.StructField("paid_amount", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("last_modified_date", T.TimestampNTZType()),
])

# Table name -> declared schema, for the four ledger tables.
LEDGER_SCHEMAS = {
    "client_accounts": CLIENTS,
    "projects": PROJECTS,
    "invoices": INVOICES,
    "unbilled_work": WORK,
}

# Table name -> key column. Rows sharing the key are exact copies of one
# another in an export (a row delivered twice), so keeping one row per key
# keeps one copy of each set of identical rows.
COPY_KEYS = {
    "client_accounts": "client_id",
    "projects": "project_id",
    "invoices": "invoice_id",
    "unbilled_work": "work_id",
    "invoice_changes": "change_id",
}

# Defaults of optional columns, applied when a column is absent from a source.
# Columns not listed default to NULL.
DEFAULTS = {
    "client_accounts": {"payment_terms": 30, "credit_limit": 0, "is_active": True},
    "projects": {"budget": 0, "status": "Active"},
    "invoices": {"status": "Pending"},
    "unbilled_work": {"is_billed": False},
}

# Columns that the ledger schema allows to be NULL; every other column is required.
OPTIONAL_COLUMNS = {
    "client_accounts": {"industry", "contact_email", "contact_phone", "city", "country"},
    "projects": {"end_date", "project_manager"},
    "invoices": {"paid_date", "paid_amount", "notes", "last_modified_date"},
    "unbilled_work": {"hours_worked", "hourly_rate", "employee_id", "department",
                      "billed_date", "invoice_id"},
}
