"""Nutrient statistics over nested food documents.

Documents hold an array of foods, each with an array of nutrient measurements.  The job
flattens them into one fact row per food nutrient, bands and normalises the values, and
derives five reports from the facts.  Per-nutrient ranges are computed by aggregation and
joined back, never by a window partitioned on the nutrient: a window would send every row
of a popular nutrient to a single task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from strata.functions.cleaning import band, parse_date_strict
from strata.operators.joins import broadcast_if_small
from strata.session import new_work_dir
from strata.sinks.files import replace_parquet
from strata.sources.split_json import read_json_list

# Declared document layout; reading with it avoids schema inference over every file.
NUTRIENT_SCHEMA = StructType([
    StructField("nutrientName", StringType()),
    StructField("value", DoubleType()),
    StructField("unitName", StringType()),
])
FOOD_SCHEMA = StructType([
    StructField("fdcId", LongType()),
    StructField("description", StringType()),
    StructField("dataType", StringType()),
    StructField("foodCategory", StringType()),
    StructField("publishedDate", StringType()),
    StructField("foodNutrients", ArrayType(NUTRIENT_SCHEMA)),
])
DOCUMENT_SCHEMA = StructType([StructField("doc_id", LongType()), StructField("foods", ArrayType(FOOD_SCHEMA))])

# Value bands: above 50 is High, above 10 is Medium, anything else (NULL included) is Low.
LEVEL_CUTS = [(50.0, "High"), (10.0, "Medium")]
MEDIAN_ACCURACY = 50000


def read_documents(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Nested documents bound to the declared document schema.

    ``fmt="json"`` reads JSON documents: with ``multi_line`` each file holds one document (or
    an array of them) spread over many lines - such files are read whole, one task each - and
    without it every line is a document, which splits large files.
    """
    reader = spark.read.schema(DOCUMENT_SCHEMA)
    if fmt == "json":
        return reader.option("multiLine", multi_line).json(path)
    return reader.format(fmt).load(path)


def import_foods(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Import a food database, one JSON document {"foods": [...]}, as the table of foods at ``table_path``.

    The table replaces the earlier import and holds every food with its nested nutrients and its ``position`` in the
    document, from 1.  The document is read by many tasks and may be larger than the memory of any machine.
    """
    foods = read_json_list(spark, path, "foods", FOOD_SCHEMA.simpleString())
    replace_parquet(foods.select("position", "element.*"), table_path, "foods")
    return spark.read.parquet(table_path)


def food_overview(foods: DataFrame) -> DataFrame:
    """Imported foods with the number of their nutrients, and of those without a value."""
    nutrients = F.coalesce("foodNutrients", F.array().cast(FOOD_SCHEMA["foodNutrients"].dataType))
    return foods.select("position", *[f.name for f in FOOD_SCHEMA if f.name != "foodNutrients"], F.size(nutrients).alias("nutrients"),
                        F.size(F.filter(nutrients, lambda n: n["value"].isNull())).alias("unvalued"))


def flatten(documents: DataFrame) -> DataFrame:
    """One row per nutrient measurement of every food, under the report names.

    Both lists open by their declared struct fields; empty and NULL lists yield nothing.
    """
    foods = documents.select(F.inline("foods"))
    food_columns = [f.name for f in FOOD_SCHEMA if f.name != "foodNutrients"]
    measured = F.inline("foodNutrients").alias("nutrientName", "nutrientValue", "nutrientUnit")
    return foods.select(*food_columns, measured)


def measurements(documents: DataFrame) -> DataFrame:
    """Flattened nutrient rows with publication year and level band: all that the reports need."""
    return flatten(documents).select(
        "*",
        F.year(parse_date_strict("publishedDate")).alias("publicationYear"),
        band("nutrientValue", LEVEL_CUTS, "Low").alias("nutrientLevel"),
    )


def normalized(flat: DataFrame) -> DataFrame:
    """Nutrient facts: measurements with each value's place in the range of its nutrient."""
    ranges = flat.groupBy(F.col("nutrientName").alias("_name")).agg(
        F.min("nutrientValue").alias("_min"), F.max("nutrientValue").alias("_max")
    )
    # One row per nutrient name: broadcast after its size is checked, so the fact rows of a
    # popular nutrient are never shuffled into one join partition.
    ranges = broadcast_if_small(ranges)
    joined = flat.join(ranges, flat["nutrientName"].eqNullSafe(ranges["_name"]), "left")
    spread = F.col("_max") - F.col("_min")
    place = F.when(spread.isNull() | (spread == 0), F.lit(0.0)).otherwise(
        (F.col("nutrientValue") - F.col("_min")) / spread
    )
    return joined.select(
        "fdcId", "description", "dataType", "foodCategory", "publishedDate",
        "nutrientName", "nutrientValue", "nutrientUnit", "publicationYear", "nutrientLevel",
        place.alias("normalizedNutrientValue"),
    )


def facts(documents: DataFrame) -> DataFrame:
    """Flattened nutrient facts with publication year, level band and per-nutrient normalised value."""
    return normalized(measurements(documents))


def average_by_nutrient(f: DataFrame) -> DataFrame:
    return f.groupBy("nutrientName", "nutrientUnit").agg(F.avg("nutrientValue").alias("avgNutrientValue"))


def median_by_nutrient(f: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """An observed middle value per nutrient and unit; rank error at most n/accuracy."""
    return f.groupBy("nutrientName", "nutrientUnit").agg(
        F.percentile_approx("nutrientValue", 0.5, accuracy).alias("medianNutrientValue")
    )


def unique_foods_by_nutrient(f: DataFrame) -> DataFrame:
    return f.groupBy("nutrientName").agg(F.countDistinct("fdcId").alias("uniqueFoodItemCount"))


def totals_by_category(f: DataFrame) -> DataFrame:
    return f.groupBy("foodCategory", "nutrientName").agg(F.sum("nutrientValue").alias("totalNutrientValue"))


def items_per_year(f: DataFrame, distinct_foods: bool = False) -> DataFrame:
    """Food-nutrient rows per publication year (a food with five nutrients counts five).

    ``distinct_foods`` counts each food once per year instead.
    """
    count = F.countDistinct("fdcId") if distinct_foods else F.count("fdcId")
    return f.groupBy("publicationYear").agg(count.alias("foodItemCount"))


REPORTS = {
    "avg_nutrient_content": average_by_nutrient,
    "median_nutrient_value": median_by_nutrient,
    "unique_food_items_by_nutrient": unique_foods_by_nutrient,
    "total_nutrient_value_per_category": totals_by_category,
    "food_items_per_year": items_per_year,
}


def run_reports_job(spark: SparkSession, documents_path: str, out_root: str) -> DataFrame:
    """Read documents once, materialise the facts, and write the five reports as headed CSV.

    The flattened rows are written once as Parquet under ``out_root``; the facts and every
    report are derived from them.  Row counts are collected with
    ``observe`` while each report is written, without a second pass.
    """
    flat_path = f"{out_root}/measurements"
    measurements(read_documents(spark, documents_path)).write.mode("overwrite").parquet(flat_path)
    stored = spark.read.parquet(flat_path)
    normalized(stored).write.mode("overwrite").parquet(f"{out_root}/facts")
    counts = []
    for name, build in REPORTS.items():
        obs = Observation(name)
        report = build(stored).observe(obs, F.count(F.lit(1)).alias("rows"))
        report.write.mode("overwrite").option("header", True).csv(f"{out_root}/{name}")
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "report string, rows bigint")


# --------------------------------------------------------------------------- food catalogue

# CSV dialect of the catalogue.  A missing value is an empty field, empty text a pair of quotes.
CATALOG_CSV = {"header": True, "sep": ",", "quote": '"', "escape": "\\", "dateFormat": "yyyy-MM-dd",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def latest_foods(documents: DataFrame) -> DataFrame:
    """One row per food: its latest published version, and how often it appears in all documents.

    Versions without a real date come before all others; ties go to the highest document, then the later place.
    """
    foods = documents.select("doc_id", F.posexplode("foods").alias("place", "food")).filter(F.col("food.fdcId").isNotNull())
    version = F.struct(
        parse_date_strict("food.publishedDate").alias("published_date"), "doc_id", "place",
        "food.description", "food.dataType", "food.foodCategory",
        F.coalesce(F.array_size("food.foodNutrients"), F.lit(0)).alias("nutrients"),
    )
    latest = foods.groupBy(F.col("food.fdcId").alias("fdcId")).agg(F.max(version).alias("v"), F.count(F.lit(1)).alias("versions"))
    return latest.select("fdcId", "v.description", "v.dataType", "v.foodCategory", "v.published_date", "v.nutrients", "versions")


def export_catalog(foods: DataFrame, path: str) -> DataFrame:
    """Replace the CSV catalogue at ``path`` and return its rows as read back from the files."""
    foods.write.mode("overwrite").options(**CATALOG_CSV).csv(path)
    # The reader turns an empty field into ``nullValue`` and text equal to it into NULL, so that must be no real text.
    reader = foods.sparkSession.read.schema(foods.schema).options(**CATALOG_CSV, multiLine=True, nullValue=uuid.uuid4().hex)
    return reader.csv(path)


# --------------------------------------------------------------------------- registered queries


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_documents(spark, f"{tables_dir.rstrip('/')}/food_docs.parquet")


def nutrient_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact row per food nutrient with year, band and normalised value."""
    return facts(_documents(spark, tables_dir))


def nutrient_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_by_nutrient(measurements(_documents(spark, tables_dir)))


def nutrient_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return median_by_nutrient(measurements(_documents(spark, tables_dir)))


def nutrient_unique_foods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_foods_by_nutrient(measurements(_documents(spark, tables_dir)))


def nutrient_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals_by_category(measurements(_documents(spark, tables_dir)))


def nutrient_items_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_per_year(measurements(_documents(spark, tables_dir)))


def nutrient_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: documents to five CSV reports in a fresh output folder; rows per report."""
    return run_reports_job(spark, f"{tables_dir.rstrip('/')}/food_docs.parquet", new_work_dir(spark, "nutrient_reports"))


def food_catalog_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every food, exported as a CSV catalogue and read back from it."""
    return export_catalog(latest_foods(_documents(spark, tables_dir)), f"{new_work_dir(spark, 'food_catalog')}/foods")


_FACTS_SQL = """
WITH foods AS (SELECT unnest(foods) AS f FROM food_docs),
flat AS (
  SELECT f.fdcId AS fdcId, f.description AS description, f.dataType AS dataType, f.foodCategory AS foodCategory,
         f.publishedDate AS publishedDate, unnest(f.foodNutrients) AS n FROM foods),
rows_ AS (
  SELECT fdcId, description, dataType, foodCategory, publishedDate,
         n.nutrientName AS nutrientName, n.value AS nutrientValue, n.unitName AS nutrientUnit,
         CAST(year(CASE WHEN regexp_full_match(publishedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        THEN TRY_CAST(publishedDate AS DATE) END) AS INTEGER) AS publicationYear,
         CASE WHEN n.value > 50 THEN 'High' WHEN n.value > 10 THEN 'Medium' ELSE 'Low' END AS nutrientLevel
  FROM flat),
facts AS (
  SELECT r.*, CASE WHEN g.mx - g.mn IS NULL OR g.mx - g.mn = 0 THEN 0.0
                   ELSE (r.nutrientValue - g.mn) / (g.mx - g.mn) END AS normalizedNutrientValue
  FROM rows_ r LEFT JOIN (SELECT nutrientName, min(nutrientValue) AS mn, max(nutrientValue) AS mx FROM rows_ GROUP BY nutrientName) g
  ON r.nutrientName IS NOT DISTINCT FROM g.nutrientName)
"""

NUTRIENT_FACTS_SQL = _FACTS_SQL + "SELECT * FROM facts"
NUTRIENT_AVERAGE_SQL = _FACTS_SQL + (
    "SELECT nutrientName, nutrientUnit, avg(nutrientValue) AS avgNutrientValue FROM facts GROUP BY ALL"
)
NUTRIENT_UNIQUE_FOODS_SQL = _FACTS_SQL + (
    "SELECT nutrientName, count(DISTINCT fdcId) AS uniqueFoodItemCount FROM facts GROUP BY ALL"
)
NUTRIENT_CATEGORY_TOTALS_SQL = _FACTS_SQL + (
    "SELECT foodCategory, nutrientName, sum(nutrientValue) AS totalNutrientValue FROM facts GROUP BY ALL"
)
NUTRIENT_ITEMS_PER_YEAR_SQL = _FACTS_SQL + (
    "SELECT publicationYear, count(fdcId) AS foodItemCount FROM facts GROUP BY ALL"
)
# The observed value at rank ceil(n/2), which the estimate equals for groups under the accuracy.
NUTRIENT_MEDIAN_SQL = _FACTS_SQL + (
    "SELECT nutrientName, nutrientUnit, quantile_disc(nutrientValue, 0.5) AS medianNutrientValue FROM facts GROUP BY ALL"
)
FOOD_CATALOG_EXPORT_SQL = """
WITH docs AS (SELECT doc_id, foods, unnest(range(1, len(foods) + 1)) AS place FROM food_docs),
versions AS (
  SELECT doc_id, place, foods[place] AS f,
    CASE WHEN regexp_full_match(foods[place].publishedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(foods[place].publishedDate AS DATE) END AS published_date
  FROM docs WHERE foods[place].fdcId IS NOT NULL)
SELECT f.fdcId AS fdcId, f.description AS description, f.dataType AS dataType, f.foodCategory AS foodCategory, published_date,
  coalesce(len(f.foodNutrients), 0) AS nutrients, count(*) OVER (PARTITION BY f.fdcId) AS versions
FROM versions
QUALIFY row_number() OVER (PARTITION BY f.fdcId ORDER BY published_date DESC NULLS LAST, doc_id DESC, place DESC) = 1
"""
