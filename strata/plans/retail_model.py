"""The retail lake's cleaning rules, layer by layer, as DataFrame-to-DataFrame functions.

Raw text (bronze keeps it unchanged) becomes typed silver rows; silver customers and
profiles are combined into the gold profile table.  The same functions serve the batch
jobs, the streaming job and every analytical query, so all of them share one definition
of a clean row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleaning import (
    blank_to_null,
    parse_date_loose,
    parse_date_strict,
    parse_int,
    parse_money,
    split_full_name,
    trim_spaces,
)
from strata.operators.keyed import latest_per_key
from strata.operators.merge import upsert

# Source column names of the landed files, in file order.
SALES_RAW_COLUMNS = ["CustomerId", "PurchaseDate", "Product", "Price"]
CUSTOMER_RAW_COLUMNS = ["Id", "FirstName", "LastName", "Email", "RegistrationDate", "State"]
PROFILE_RAW_COLUMNS = ["email", "full_name", "state", "birth_date", "phone_number"]

SALES_SILVER_COLUMNS = ["client_id", "purchase_date", "product_name", "price"]
CUSTOMER_SILVER_COLUMNS = ["client_id", "first_name", "last_name", "email", "registration_date", "state"]
PROFILE_SILVER_COLUMNS = ["email", "first_name", "last_name", "state", "birth_date", "phone_number"]
GOLD_VALUE_COLUMNS = [
    "first_name", "last_name", "email", "registration_date", "state", "birth_date", "phone_number",
]
GOLD_COLUMNS = ["client_id", *GOLD_VALUE_COLUMNS, "created_at", "updated_at"]
# Declared gold layout: column, SQL type, NOT NULL.
GOLD_DDL = [
    ("client_id", "INT", True),
    ("first_name", "VARCHAR(100)", False),
    ("last_name", "VARCHAR(100)", False),
    ("email", "VARCHAR(255)", True),
    ("registration_date", "DATE", False),
    ("state", "VARCHAR(50)", False),
    ("birth_date", "DATE", False),
    ("phone_number", "VARCHAR(50)", False),
    ("created_at", "TIMESTAMP", False),
    ("updated_at", "TIMESTAMP", False),
]


def bronze(raw: DataFrame, columns: list[str]) -> DataFrame:
    """All columns as text under their source spelling; lookup of ``columns`` is case-insensitive.

    The lookup does not depend on the session's case-sensitivity setting: a header spelled
    ``customerid`` binds to ``CustomerId``.
    """
    by_lower = {c.lower(): c for c in raw.columns}
    missing = [c for c in columns if c.lower() not in by_lower]
    if missing:
        raise ValueError(f"landed files lack the columns {missing}; found {raw.columns}")
    return raw.select(*[F.col(f"`{by_lower[c.lower()]}`").cast("string").alias(c) for c in columns])


def parse_sales(raw: DataFrame) -> DataFrame:
    """Parsed silver values of raw sale rows, with the untouched raw row kept in the ``raw`` struct.

    The raw columns go into a struct because column lookup is case-insensitive and the raw
    ``Price`` would otherwise collide with the parsed ``price``.
    """
    return raw.select(
        F.struct(*[F.col(c) for c in raw.columns]).alias("raw"),
        parse_int("CustomerId").alias("client_id"),
        parse_date_loose("PurchaseDate").alias("purchase_date"),
        trim_spaces("Product").alias("product_name"),
        parse_money("Price").alias("price"),
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Silver sales: rows with a usable customer, date and product; a NULL price keeps the row."""
    return (
        parse_sales(raw)
        .filter(F.col("client_id").isNotNull() & F.col("purchase_date").isNotNull() & F.col("product_name").isNotNull())
        .select(*SALES_SILVER_COLUMNS)
    )


def sales_reject_reason():
    """The first silver rule a parsed sale row fails, or NULL when it survives."""
    return (
        F.when(F.col("client_id").isNull(), F.lit("client_id"))
        .when(F.col("purchase_date").isNull(), F.lit("purchase_date"))
        .when(F.col("product_name").isNull(), F.lit("product_name"))
    )


def parse_customers(raw: DataFrame, *keep: str) -> DataFrame:
    """Typed customer rows from all dump rows, before choosing the current one; ``keep`` names further raw columns."""
    return raw.select(
        *keep,
        parse_int("Id").alias("client_id"),
        blank_to_null("FirstName").alias("first_name"),
        blank_to_null("LastName").alias("last_name"),
        trim_spaces("Email").alias("email"),
        parse_date_loose("RegistrationDate").alias("registration_date"),
        blank_to_null("State").alias("state"),
    )


def clean_customers(raw: DataFrame, *newest: str) -> DataFrame:
    """Silver customers: drop rows without id or e-mail, then keep the latest registration per id.

    Among equal registrations the largest values of the raw columns ``newest`` win, then those of the customer.
    """
    return update_customers(None, raw, *newest).select(*CUSTOMER_SILVER_COLUMNS)


def update_customers(current: DataFrame | None, raw: DataFrame, *newest: str) -> DataFrame:
    """Silver customers and the columns ``newest`` after another dump, given those before it.

    Taking dumps one by one chooses the same rows as cleaning all of them together, and reads each dump once.
    """
    typed = parse_customers(raw, *newest).filter(F.col("client_id").isNotNull() & F.col("email").isNotNull())
    rows = typed if current is None else typed.unionByName(current)
    return latest_per_key(rows, "client_id", "registration_date", [*newest, "email", "first_name", "last_name", "state"])


def clean_profiles(raw: DataFrame) -> DataFrame:
    """Silver profiles: trimmed contact fields, strict birth date, full name split in two."""
    first, last = split_full_name("full_name")
    return raw.select(
        trim_spaces("email").alias("email"),
        first.alias("first_name"),
        last.alias("last_name"),
        trim_spaces("state").alias("state"),
        parse_date_strict("birth_date").alias("birth_date"),
        trim_spaces("phone_number").alias("phone_number"),
    )


def profiles_by_email(profiles: DataFrame) -> DataFrame:
    """One row per lower-cased profile e-mail, flagging e-mails shared by different profiles.

    Identical profile rows count once.  ``min`` and ``max`` of the whole cleaned row per
    e-mail differ exactly when two different rows share the e-mail, so one aggregation
    (partial on every mapper) both deduplicates and detects conflicts.
    """
    values = ["first_name", "last_name", "state", "birth_date", "phone_number"]
    row = F.struct("email", *values)
    grouped = (
        profiles.filter(F.col("email").isNotNull())
        .groupBy(F.lower("email").alias("_email_key"))
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    )
    return grouped.select(
        "_email_key",
        F.when(F.col("_lo").eqNullSafe(F.col("_hi")), F.lit(1)).otherwise(F.lit(2)).alias("_profiles"),
        *[F.col(f"_hi.{c}").alias(f"p_{c}") for c in values],
    )


def enrichment_source(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Current customers enriched from profiles matched by lower-cased e-mail.

    The customer's names and state win and profiles fill gaps; birth date and phone come
    from the profile.  A customer matching two different profiles fails the job when the
    rows are computed (a ``raise_error`` filter, so no extra pass is needed).
    """
    keyed = customers.withColumn("_email_key", F.lower("email"))
    joined = keyed.join(profiles_by_email(profiles), on="_email_key", how="left")
    checked = joined.filter(
        F.when(
            F.col("_profiles") > 1,
            F.raise_error(F.concat(F.lit("customer matches several profiles: client_id="), F.col("client_id").cast("string"))),
        ).otherwise(F.lit(True))
    )
    return checked.select(
        "client_id",
        F.coalesce("first_name", "p_first_name").alias("first_name"),
        F.coalesce("last_name", "p_last_name").alias("last_name"),
        "email",
        "registration_date",
        F.coalesce("state", "p_state").alias("state"),
        F.col("p_birth_date").alias("birth_date"),
        F.col("p_phone_number").alias("phone_number"),
    )


def empty_gold(spark) -> DataFrame:
    ddl = ", ".join(f"{name} {'STRING' if sql_type.startswith('VARCHAR') else sql_type}" for name, sql_type, _ in GOLD_DDL)
    return spark.createDataFrame([], ddl)


def merge_gold(target: DataFrame, source: DataFrame, now: datetime) -> DataFrame:
    """Upsert the enrichment source into a gold snapshot by ``client_id``."""
    return upsert(target, source, "client_id", GOLD_VALUE_COLUMNS, now).select(*GOLD_COLUMNS)


def current_gold_attributes(customer_dumps: DataFrame, user_profiles: DataFrame) -> DataFrame:
    """Gold values as after a merge from an empty table, without audit stamps (for analytics)."""
    return enrichment_source(clean_customers(customer_dumps), clean_profiles(user_profiles))
