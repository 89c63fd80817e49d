"""Declared schemas, value domains and column rules of the warehouse.

Raw files are always read with these schemas (no inference).  The same specs
drive the load-time checks: required columns, enum domains, string lengths
and foreign keys.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "dim_supplier": _struct(
        ("supplier_id", L), ("supplier_name", S), ("supplier_country", S),
        ("supplier_email", S), ("supplier_phone", S), ("rating", dec(3, 2)),
        ("created_at", TS)),
    "dim_product": _struct(
        ("product_id", L), ("product_name", S), ("product_category", S),
        ("product_subcategory", S), ("brand", S), ("supplier_id", L),
        ("unit_cost", dec(10, 2)), ("launch_date", D), ("is_active", B),
        ("created_at", TS), ("updated_at", TS)),
    "dim_store": _struct(
        ("store_id", L), ("store_name", S), ("store_type", S), ("region", S),
        ("country", S), ("city", S), ("manager_name", S), ("opening_date", D),
        ("store_size", S), ("created_at", TS), ("updated_at", TS)),
    "dim_sales_rep": _struct(
        ("sales_rep_id", L), ("rep_name", S), ("rep_email", S), ("hire_date", D),
        ("territory", S), ("manager_id", L), ("commission_rate", dec(4, 2)),
        ("performance_tier", S), ("is_active", B), ("created_at", TS),
        ("updated_at", TS)),
    "holiday_dates": _struct(("holiday_date", D), ("holiday_name", S)),
    "dim_customer": _struct(
        ("customer_id", L), ("customer_name", S), ("customer_type", S),
        ("industry", S), ("company_size", S), ("country", S), ("region", S),
        ("city", S), ("acquisition_date", D), ("customer_tier", S),
        ("created_at", TS), ("updated_at", TS)),
    "fact_sales": _struct(
        ("sale_id", L), ("product_id", L), ("customer_id", L), ("store_id", L),
        ("date_id", L), ("sales_rep_id", L), ("quantity_sold", I),
        ("unit_price", dec(10, 2)), ("discount_amount", dec(10, 2)),
        ("total_amount", dec(12, 2)), ("cost_of_goods", dec(10, 2)),
        ("profit_margin", dec(12, 2)), ("sale_timestamp", TS), ("created_at", TS)),
    "customer_updates": _struct(
        ("update_id", L), ("customer_id", L), ("customer_name", S),
        ("customer_type", S), ("industry", S), ("company_size", S), ("country", S),
        ("region", S), ("city", S), ("acquisition_date", D), ("customer_tier", S),
        ("changed_at", TS)),
    "fact_usage": _struct(
        ("event_id", L), ("customer_id", L), ("feature_id", I), ("event_type", S),
        ("event_ts", TS), ("received_ts", TS), ("platform", S), ("duration_ms", I)),
    "fact_upgrades": _struct(
        ("upgrade_id", L), ("customer_id", L), ("upgraded_at", TS),
        ("from_plan", S), ("to_plan", S)),
    "fact_payments": _struct(
        ("payment_id", L), ("customer_id", L), ("paid_at", TS),
        ("amount", dec(12, 2)), ("plan", S), ("status", S)),
    "fact_feedback": _struct(
        ("feedback_id", L), ("customer_id", L), ("feature_id", I), ("rating", I),
        ("submitted_at", TS), ("comment", S)),
}

DIM_DATE_SCHEMA = _struct(
    ("date_id", L), ("full_date", D), ("day_of_week", I), ("day_name", S),
    ("day_of_month", I), ("day_of_year", I), ("week_of_year", I), ("month", I),
    ("month_name", S), ("quarter", I), ("year", I), ("is_weekend", B),
    ("is_holiday", B), ("fiscal_year", I), ("fiscal_quarter", I))

# Warehouse tables in load order: parents before children.
WAREHOUSE_TABLES = ("dim_supplier", "dim_date", "dim_product", "dim_customer",
                    "dim_store", "dim_sales_rep", "fact_sales")

PRIMARY_KEYS = {
    "dim_supplier": "supplier_id",
    "dim_product": "product_id",
    "dim_customer": "customer_id",
    "dim_store": "store_id",
    "dim_sales_rep": "sales_rep_id",
    "fact_sales": "sale_id",
}

# Columns that may not be NULL in the warehouse.
REQUIRED_COLUMNS = {
    "dim_supplier": ("supplier_id", "supplier_name"),
    "dim_product": ("product_id", "product_name", "product_category", "brand"),
    "dim_customer": ("customer_id", "customer_name", "customer_type", "country",
                     "region", "city"),
    "dim_store": ("store_id", "store_name", "store_type", "region", "country", "city"),
    "dim_sales_rep": ("sales_rep_id", "rep_name", "rep_email", "hire_date", "territory"),
    "fact_sales": ("sale_id", "product_id", "customer_id", "store_id", "date_id",
                   "sales_rep_id", "quantity_sold", "unit_price", "total_amount",
                   "cost_of_goods"),
}

# Declared enum domains, in their declared order.
ENUM_DOMAINS = {
    ("dim_customer", "customer_type"): ("B2B", "B2C"),
    ("dim_customer", "company_size"): ("Small", "Medium", "Large", "Enterprise"),
    ("dim_customer", "customer_tier"): ("Bronze", "Silver", "Gold", "Platinum"),
    ("dim_store", "store_type"): ("Online", "Retail", "Partner", "Direct"),
    ("dim_store", "store_size"): ("Small", "Medium", "Large"),
    ("dim_sales_rep", "performance_tier"): ("Trainee", "Junior", "Senior", "Expert", "Master"),
}

# Enum columns whose incoming values are trimmed and matched ignoring case on load.
NORMALISED_ENUMS = (
    ("dim_customer", "customer_type"),
    ("dim_customer", "customer_tier"),
    ("dim_sales_rep", "performance_tier"),
)

# Declared maximum string lengths, in characters.
MAX_LENGTHS = {
    "dim_supplier": {"supplier_name": 255, "supplier_email": 255, "supplier_phone": 50,
                     "supplier_country": 100},
    "dim_product": {"product_name": 255, "product_category": 100,
                    "product_subcategory": 100, "brand": 100},
    "dim_customer": {"customer_name": 255, "industry": 100, "country": 100,
                     "region": 100, "city": 100},
    "dim_store": {"store_name": 255, "manager_name": 255, "region": 100,
                  "country": 100, "city": 100},
    "dim_sales_rep": {"rep_name": 255, "rep_email": 255, "territory": 100},
}

# Foreign keys: (child table, column) -> (parent table, parent column).
FOREIGN_KEYS = {
    ("dim_product", "supplier_id"): ("dim_supplier", "supplier_id"),
    ("dim_sales_rep", "manager_id"): ("dim_sales_rep", "sales_rep_id"),
    ("fact_sales", "product_id"): ("dim_product", "product_id"),
    ("fact_sales", "customer_id"): ("dim_customer", "customer_id"),
    ("fact_sales", "store_id"): ("dim_store", "store_id"),
    ("fact_sales", "sales_rep_id"): ("dim_sales_rep", "sales_rep_id"),
}

# Column defaults applied when a source omits the column.
DEFAULTS = {
    "dim_supplier": {"rating": "5.00"},
    "dim_product": {"is_active": True},
    "dim_customer": {"customer_tier": "Bronze"},
    "dim_store": {"store_size": "Medium"},
    "dim_sales_rep": {"commission_rate": "0.05", "performance_tier": "Junior",
                      "is_active": True},
    "fact_sales": {"quantity_sold": 1, "discount_amount": "0.00"},
}
AUDIT_COLUMNS = ("created_at", "updated_at")

# The business columns of a customer after its key, in table order.
CUSTOMER_BUSINESS_COLUMNS = ("customer_name", "customer_type", "industry",
                             "company_size", "country", "region", "city",
                             "acquisition_date", "customer_tier")
