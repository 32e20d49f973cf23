"""The command-line runner finds every job by name."""

import pytest

from strata.__main__ import find_job, job_names


def test_jobs_are_listed():
    names = set(job_names())
    for expected in ["top_tv_state", "nutrient_reports_job", "rental_top_actors", "feature_mart", "load_pad_files",
                     "sales_day_replace", "forest_train_report", "film_description_word_counts"]:
        assert expected in names
    assert "tv_state_report" not in names and "clean_sales" not in names


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
