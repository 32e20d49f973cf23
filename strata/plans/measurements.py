"""Labelled measurements: descriptive statistics, keyed sampling and the feature mart.

The mart turns the four measurements into 48 numeric features plus a label code and
one-hot flags, from one set of whole-table statistics, and is materialised through the
usual layers: a typed seed table, a staging view and the mart table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import features as fx
from strata.operators.joins import broadcast_if_small
from strata.operators.sampling import key_uniform, sample_by_key, sample_strata_by_key, split_index
from strata.operators.stats import describe, pairwise_corr_cov
from strata.session import new_work_dir, read_table

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
LABEL = "species"
KEY = "sample_id"
SEED = 42
SEED_DDL = "sample_id BIGINT, sepal_length DOUBLE, sepal_width DOUBLE, petal_length DOUBLE, petal_width DOUBLE, species STRING"


def _m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "measurements")


# --------------------------------------------------------------------------- statistics


def measurement_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each measurement column."""
    return describe(_m(spark, tables_dir), MEASURES)


def measurement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The description plus approximate quartiles (observed values, 1/10000 rank error)."""
    return describe(_m(spark, tables_dir), MEASURES, quartiles=True)


def measurement_corr_cov(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation and sample covariance of every pair, NULL measurements taken as 0."""
    return pairwise_corr_cov(_m(spark, tables_dir), MEASURES)


_DESCRIBE_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM measurements"
    for c in MEASURES
)
MEASUREMENT_DESCRIBE_SQL = _DESCRIBE_PARTS
MEASUREMENT_CORR_COV_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN stddev_samp(coalesce({a}, 0)) = 0 OR stddev_samp(coalesce({b}, 0)) = 0 THEN NULL "
    f"ELSE covar_samp(coalesce({a}, 0), coalesce({b}, 0)) / (stddev_samp(coalesce({a}, 0)) * stddev_samp(coalesce({b}, 0))) END AS corr, "
    f"covar_samp(coalesce({a}, 0), coalesce({b}, 0)) AS cov FROM measurements"
    for i, a in enumerate(MEASURES) for b in MEASURES[i + 1:]
)


# --------------------------------------------------------------------------- per-class views


def species_profile(measurements: DataFrame) -> DataFrame:
    """Per species (NULL a class of its own): rows, and count and mean of each measurement."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in MEASURES:
        aggs += [F.count(c).alias(f"{c}_count"), F.avg(c).alias(f"{c}_mean")]
    return measurements.groupBy(LABEL).agg(*aggs)


def measurement_species_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and per-measurement count and mean of every species."""
    return species_profile(_m(spark, tables_dir))


def ranked_distinct_values(df: DataFrame, group: str, column: str, n: int) -> DataFrame:
    """The ``n`` largest distinct values of ``column`` per ``group``, with their dense rank.

    The ranking runs over the distinct (group, value) pairs - one row per value, not per
    input row - and Spark keeps only each group's top ``n`` values in every map task before
    the shuffle (a partial window group limit), so a large group never lands whole in one task.
    """
    values = df.filter(F.col(column).isNotNull()).select(group, column).distinct()
    return values.withColumn(
        "_rank", F.dense_rank().over(Window.partitionBy(group).orderBy(F.desc(column)))
    ).filter(F.col("_rank") <= n)


def top_distinct_values(df: DataFrame, group: str, column: str, n: int) -> DataFrame:
    """Rows whose ``column`` is among the ``n`` largest distinct values of their ``group``."""
    ranked = ranked_distinct_values(df, group, column, n)
    # At most n values per group: broadcast after a row-count check, so a value shared by a
    # large share of the rows is never shuffled into one join partition.
    keep = broadcast_if_small(ranked.select(F.col(group).alias("_g"), F.col(column).alias("_v"), "_rank"))
    joined = df.join(keep, df[group].eqNullSafe(keep["_g"]) & (df[column] == keep["_v"]))
    return joined.select(*df.columns, F.col("_rank").cast("int").alias("value_rank"))


def measurement_top_petal_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per species, the rows with one of its three largest distinct petal lengths."""
    return top_distinct_values(_m(spark, tables_dir), LABEL, "petal_length", 3)


MEASUREMENT_SPECIES_PROFILE_SQL = "SELECT species, count(*) AS rows, " + ", ".join(
    f"count({c}) AS {c}_count, avg({c}) AS {c}_mean" for c in MEASURES
) + " FROM measurements GROUP BY species"
MEASUREMENT_TOP_PETAL_LENGTHS_SQL = """
WITH v AS (SELECT DISTINCT species, petal_length FROM measurements WHERE petal_length IS NOT NULL),
r AS (SELECT species, petal_length, dense_rank() OVER (PARTITION BY species ORDER BY petal_length DESC) AS value_rank FROM v)
SELECT m.*, CAST(r.value_rank AS INTEGER) AS value_rank FROM measurements m
JOIN r ON m.species IS NOT DISTINCT FROM r.species AND m.petal_length = r.petal_length
WHERE r.value_rank <= 3
"""


# --------------------------------------------------------------------------- keyed sampling


def measurement_sample_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About half of the rows, decided per sample id with seed 42."""
    return sample_by_key(_m(spark, tables_dir), KEY, 0.5, SEED)


def measurement_sample_stratified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A separate fraction per species; unlisted species (and NULL) get none."""
    return sample_strata_by_key(_m(spark, tables_dir), KEY, LABEL, {"amarella": 0.1, "brevicaulis": 0.5}, SEED)


def measurement_split_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part 0, 1 or 2 of each row for weights 0.3, 0.4, 0.3."""
    return _m(spark, tables_dir).select(KEY, split_index(KEY, [0.3, 0.4, 0.3], SEED).alias("split"))


def test_flag(key: str = KEY, test_share: float = 0.3, seed: int = SEED):
    return key_uniform(key, seed) < F.lit(test_share)


def measurement_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each row is test data (share 0.3, seed 42); rows sharing an id fall together."""
    return _m(spark, tables_dir).select(KEY, test_flag().alias("is_test"))


_U_SQL = "(CAST(('0x' || substr(md5('42:' || CAST(sample_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0)"
MEASUREMENT_SAMPLE_FRACTION_SQL = f"SELECT * FROM measurements WHERE {_U_SQL} < 0.5"
MEASUREMENT_SAMPLE_STRATIFIED_SQL = (
    f"SELECT * FROM measurements WHERE {_U_SQL} < "
    "CASE species WHEN 'amarella' THEN 0.1 WHEN 'brevicaulis' THEN 0.5 ELSE 0 END"
)
MEASUREMENT_SPLIT_WEIGHTED_SQL = (
    f"SELECT sample_id, CAST(CASE WHEN {_U_SQL} < 0.3 THEN 0 WHEN {_U_SQL} < 0.7 THEN 1 ELSE 2 END AS INTEGER) AS split "
    "FROM measurements"
)
MEASUREMENT_TRAIN_TEST_SPLIT_SQL = f"SELECT sample_id, {_U_SQL} < 0.3 AS is_test FROM measurements"


# --------------------------------------------------------------------------- feature mart


def feature_columns(categories: list[str]) -> list[str]:
    """Names of the 48 numeric features (the four measurements and 44 derived), in mart order."""
    names = list(MEASURES)
    for c in MEASURES:
        names += [f"{c}_quantile_bin", f"{c}_uniform_bin"]
    for c in MEASURES:
        names += [f"{c}_robust_scaled", f"{c}_max_absolute_scaled", f"{c}_max_min_max_scaled"]
    names += [f"{c}_logged" for c in MEASURES]
    names += [f"{c}_binarized" for c in MEASURES]
    names += [f"{c}_standardized" for c in MEASURES]
    for i, a in enumerate(MEASURES):
        for b in MEASURES[i + 1:]:
            names += [f"{a}_x_{b}_interaction", f"{a}_plus_{b}_interaction"]
    return names


def build_mart(staged: DataFrame, stats_source: DataFrame | None = None, flags: bool = True) -> DataFrame:
    """The mart from a staged measurement frame; statistics come from ``stats_source`` (default: itself).

    Without ``flags`` the mart has the label code but no column per label value.
    """
    source = staged if stats_source is None else stats_source
    stats = fx.fit_numeric(source, MEASURES)
    cols = [F.col(KEY), *[F.col(c) for c in MEASURES], F.col(LABEL)]
    for c in MEASURES:
        x, s = F.col(c), stats[c]
        cols += [fx.quantile_bin(x, s).alias(f"{c}_quantile_bin"), fx.uniform_bin(x, s).alias(f"{c}_uniform_bin")]
    for c in MEASURES:
        x, s = F.col(c), stats[c]
        cols += [
            fx.robust_scaled(x, s).alias(f"{c}_robust_scaled"),
            fx.max_abs_scaled(x, s).alias(f"{c}_max_absolute_scaled"),
            fx.min_max_scaled(x, s).alias(f"{c}_max_min_max_scaled"),
        ]
    cols += [fx.logged(F.col(c)).alias(f"{c}_logged") for c in MEASURES]
    cols += [fx.binarized(F.col(c), stats[c]).alias(f"{c}_binarized") for c in MEASURES]
    cols += [fx.standardized(F.col(c), stats[c]).alias(f"{c}_standardized") for c in MEASURES]
    cols += fx.interactions(MEASURES)
    cols.append(F.col("code").alias(f"{LABEL}_label_encoded"))
    if flags:
        cols += fx.one_hot(F.col(LABEL), LABEL, fx.fit_categories(source, LABEL))
    return staged.join(fx.category_codes(source, LABEL), LABEL, "left").select(*cols)


def stage(measurements: DataFrame) -> DataFrame:
    """Staging: the typed measurement columns under their model names."""
    return measurements.select(
        F.col(KEY).cast("bigint").alias(KEY),
        *[F.col(c).cast("double").alias(c) for c in MEASURES],
        F.col(LABEL).cast("string").alias(LABEL),
    )


def materialize_mart(spark: SparkSession, measurements: DataFrame, work_dir: str,
                     seed_table: str = "measurements_seed", staging_view: str = "stg_measurements",
                     mart_table: str = "measurement_features") -> DataFrame:
    """Seed table (replaced) -> staging view -> mart table (replaced); returns the mart table."""
    stage(measurements).write.mode("overwrite").option("path", f"{work_dir}/{seed_table}").saveAsTable(seed_table)
    spark.table(seed_table).createOrReplaceTempView(staging_view)
    mart = build_mart(spark.table(staging_view))
    mart.write.mode("overwrite").option("path", f"{work_dir}/{mart_table}").saveAsTable(mart_table)
    return spark.table(mart_table)


def feature_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 48-feature measurement mart with label code and one-hot flags."""
    return materialize_mart(spark, _m(spark, tables_dir), new_work_dir(spark, "feature_mart"))


def _mart_sql(categories: list[str]) -> str:
    stats = ",\n  ".join(
        f"quantile_cont({c}, [0.2, 0.4, 0.6, 0.8]) AS e_{c}, quantile_cont({c}, [0.25, 0.5, 0.75]) AS q_{c}, "
        f"min({c}) AS mn_{c}, max({c}) AS mx_{c}, max(abs({c})) AS ma_{c}, avg({c}) AS av_{c}, stddev_samp({c}) AS sd_{c}"
        for c in MEASURES
    )
    cols = ["m.sample_id", *[f"m.{c}" for c in MEASURES], "m.species"]
    for c in MEASURES:
        x = f"m.{c}"
        below = " + ".join(f"CAST({x} > e_{c}[{i}] AS INTEGER)" for i in range(1, 5))
        cols.append(f"CASE WHEN {x} IS NULL THEN NULL ELSE CAST(1 + {below} AS INTEGER) END AS {c}_quantile_bin")
        cols.append(
            f"CASE WHEN {x} IS NULL OR mx_{c} = mn_{c} THEN NULL "
            f"ELSE CAST(least(5, 1 + floor(5.0 * ({x} - mn_{c}) / (mx_{c} - mn_{c}))) AS INTEGER) END AS {c}_uniform_bin"
        )
    for c in MEASURES:
        x = f"m.{c}"
        cols.append(f"({x} - q_{c}[2]) / NULLIF(q_{c}[3] - q_{c}[1], 0) AS {c}_robust_scaled")
        cols.append(f"{x} / NULLIF(ma_{c}, 0) AS {c}_max_absolute_scaled")
        cols.append(f"({x} - mn_{c}) / NULLIF(mx_{c} - mn_{c}, 0) AS {c}_max_min_max_scaled")
    cols += [f"CASE WHEN m.{c} > 0 THEN log10(m.{c}) END AS {c}_logged" for c in MEASURES]
    cols += [
        f"CASE WHEN m.{c} IS NULL THEN NULL WHEN m.{c} >= q_{c}[2] THEN 1 ELSE 0 END AS {c}_binarized" for c in MEASURES
    ]
    cols += [f"(m.{c} - av_{c}) / NULLIF(sd_{c}, 0) AS {c}_standardized" for c in MEASURES]
    for i, a in enumerate(MEASURES):
        for b in MEASURES[i + 1:]:
            cols.append(f"m.{a} * m.{b} AS {a}_x_{b}_interaction")
            cols.append(f"m.{a} + m.{b} AS {a}_plus_{b}_interaction")
    cols.append("c.code AS species_label_encoded")
    cols += [f"CASE WHEN m.species = '{v}' THEN 1 ELSE 0 END AS is_species__{v}" for v in categories]
    select = ",\n  ".join(cols)
    return (
        f"WITH s AS (SELECT\n  {stats}\nFROM measurements),\n"
        "c AS (SELECT species, CAST(row_number() OVER (ORDER BY species) - 1 AS INTEGER) AS code "
        "FROM (SELECT DISTINCT species FROM measurements WHERE species IS NOT NULL))\n"
        f"SELECT\n  {select}\nFROM measurements m CROSS JOIN s LEFT JOIN c ON m.species = c.species"
    )


# The three species of the measurement tables, alphabetically.
MART_SPECIES = ["amarella", "brevicaulis", "corallina"]
FEATURE_MART_SQL = _mart_sql(MART_SPECIES)
