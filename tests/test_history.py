"""Versions of gold profiles: changes close a version, repeats change nothing, other customers stay open."""

from datetime import date

from strata.plans.history import merge_history

SOURCE = "client_id int, first_name string, last_name string, email string, registration_date date, state string, birth_date date, phone_number string"


def test_versions_open_close_and_stay(spark, tmp_path):
    def merge(day, *rows):
        source = spark.createDataFrame([(i, "A", None, "a@example.org", date(2022, 1, 1), s, None, None) for i, s in rows], SOURCE)
        merge_history(spark, source, str(tmp_path), "history_under_test", day)
        return sorted((r.client_id, r.state, r.valid_from, r.valid_to, r.is_current) for r in spark.table("history_under_test").collect())

    assert merge("d1", (1, "Iowa"), (2, None)) == [(1, "Iowa", "d1", None, True), (2, None, "d1", None, True)]
    later = merge("d2", (1, "Utah"), (3, "Ohio"))
    assert later == [(1, "Iowa", "d1", "d2", False), (1, "Utah", "d2", None, True), (2, None, "d1", None, True), (3, "Ohio", "d2", None, True)]
    assert merge("d2", (1, "Utah"), (3, "Ohio")) == later
