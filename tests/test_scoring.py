"""Species named by a stored forest: coverage, spelling, equal inputs and held-out accuracy."""

from pyspark.sql import functions as F

from strata.plans import measurements as meas
from strata.plans.training import species_batch_scoring
from strata.session import read_table


def test_scoring_laws(spark, sf001):
    table = read_table(spark, sf001, "measurements")
    scored = species_batch_scoring(spark, sf001).checkpoint()
    assert scored.count() == table.select("sample_id").distinct().count()
    mart = meas.build_mart(meas.stage(table), flags=False).dropDuplicates(["sample_id"])
    missing = F.greatest(*[F.col(c).isNull() for c in meas.feature_columns([])]).alias("missing")
    wrong = scored.join(mart.select("sample_id", missing), "sample_id").filter(
        (F.col("missing") != F.col("predicted_species").isNull()) | (F.col("missing") != F.col("confidence").isNull()))
    assert wrong.count() == 0
    assert {r[0] for r in scored.select("predicted_species").distinct().collect()} <= {None, *meas.MART_SPECIES}
    assert scored.filter((F.col("confidence") <= 0) | (F.col("confidence") > 1)).count() == 0
    held_out = scored.filter(meas.test_flag() & F.col("species").isNotNull() & F.col("predicted_species").isNotNull())
    assert held_out.agg(F.avg((F.col("species") == F.col("predicted_species")).cast("int"))).first()[0] >= 0.85
