"""DuckDB statements of the retail cleaning rules, used to check the Spark jobs.

Each constant is a ``WITH`` clause body over the raw tables registered as views under
their own names (``purchases_raw``, ``customer_dumps``, ``user_profiles``); the query
oracles in ``strata.plans.retail`` are built from them.
"""

_INT = r"TRY_CAST(NULLIF(regexp_extract(trim({c}, ' '), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER)"
_LOOSE_DATE = (
    "CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST("
    "split_part(trim({c}, ' '), '-', 1) || '-' || lpad(split_part(trim({c}, ' '), '-', 2), 2, '0') || '-' || "
    "lpad(split_part(trim({c}, ' '), '-', 3), 2, '0') AS DATE) END"
)

SALES_SILVER_CTE = f"""
sales_parsed AS (
  SELECT *,
    {_INT.format(c='CustomerId')} AS client_id,
    {_LOOSE_DATE.format(c='PurchaseDate')} AS purchase_date,
    trim(Product, ' ') AS product_name,
    TRY_CAST(replace(trim(Price, ' '), '$', '') AS DECIMAL(10,2)) AS price_value
  FROM purchases_raw),
sales_silver AS (
  SELECT client_id, purchase_date, product_name, price_value AS price FROM sales_parsed
  WHERE client_id IS NOT NULL AND purchase_date IS NOT NULL AND product_name IS NOT NULL)
"""


def customers_typed_sql(*keep: str) -> str:
    """Typed rows of all customer dumps, with the raw columns ``keep`` first."""
    return f"""
customers_typed AS (
  SELECT {"".join(c + ", " for c in keep)}{_INT.format(c='Id')} AS client_id,
    NULLIF(trim(FirstName, ' '), '') AS first_name,
    NULLIF(trim(LastName, ' '), '') AS last_name,
    trim(Email, ' ') AS email,
    {_LOOSE_DATE.format(c='RegistrationDate')} AS registration_date,
    NULLIF(trim(State, ' '), '') AS state
  FROM customer_dumps)"""


CUSTOMERS_SILVER_CTE = f"""
{customers_typed_sql()},
customers_silver AS (
  SELECT client_id, first_name, last_name, email, registration_date, state FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY registration_date DESC NULLS LAST,
      email DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, state DESC NULLS LAST) AS rn
    FROM customers_typed WHERE client_id IS NOT NULL AND email IS NOT NULL) t
  WHERE rn = 1)
"""

PROFILES_SILVER_CTE = """
profiles_silver AS (
  SELECT trim(email, ' ') AS email,
    CASE WHEN full_name IS NULL THEN NULL
         WHEN len(string_split(full_name, ' ')) = 1 THEN full_name
         ELSE array_to_string(string_split(full_name, ' ')[1:len(string_split(full_name, ' ')) - 1], ' ') END AS first_name,
    CASE WHEN len(string_split(full_name, ' ')) > 1 THEN string_split(full_name, ' ')[-1] END AS last_name,
    trim(state, ' ') AS state,
    CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(birth_date AS DATE) END AS birth_date,
    trim(phone_number, ' ') AS phone_number
  FROM user_profiles)
"""

GOLD_CTE = f"""
{CUSTOMERS_SILVER_CTE},
{PROFILES_SILVER_CTE},
gold AS (
  SELECT c.client_id,
    coalesce(c.first_name, p.first_name) AS first_name,
    coalesce(c.last_name, p.last_name) AS last_name,
    c.email, c.registration_date,
    coalesce(c.state, p.state) AS state,
    p.birth_date, p.phone_number
  FROM customers_silver c
  LEFT JOIN (SELECT DISTINCT * FROM profiles_silver WHERE email IS NOT NULL) p ON lower(c.email) = lower(p.email))
"""
