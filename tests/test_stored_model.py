"""Jobs on one stored model: steps that see each other, and complete inserts."""

import datetime as dt

import pytest

from tests.duck import assert_same, connect
from vocalytics.plans import stored_model


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_script_matches_sql(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    assert_same(stored_model.run_script(spark, folder), connect(folder), stored_model.SCRIPT_SQL)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_registered_accounts_match_sql(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    assert_same(stored_model.run_register_accounts(spark, folder), connect(folder), stored_model.REGISTER_ACCOUNTS_SQL)
