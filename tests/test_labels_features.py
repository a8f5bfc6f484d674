"""Churn labels, the split of accounts, and features of the first month."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from churnlens.operators import cleaning, lifetimes

D = dt.date


def test_labels_change_at_the_third_silent_month_and_after_the_third_month_of_tenure(spark):
    clean = spark.createDataFrame(
        [(1, D(2024, 3, 1), 3), (2, D(2024, 4, 1), 3), (3, D(2024, 3, 1), 4), (4, D(2024, 1, 1), 0), (4, D(2024, 2, 1), 1),
         (5, D(2023, 12, 1), -2), (6, D(2024, 6, 1), 9)], "account_id long, activity_month date, months_active int")
    got = {r.account_id: (r.duration, r.churned, r.quick_churn) for r in lifetimes.account_lifetimes(clean).collect()}
    assert got == {1: (3, 1, 1), 2: (3, 0, 0), 3: (4, 1, 0), 4: (1, 1, 1), 5: (0, 1, 1), 6: (9, 0, 0)}


@pytest.mark.parametrize("sizes, test", [({0: 80, 1: 20}, {0: 16, 1: 4}), ({0: 7, 1: 4}, {0: 2, 1: 1}), ({0: 1}, {0: 1})])
def test_split_keeps_the_share_of_each_class(spark, sizes, test):
    rows = [(100 * k + i, k) for k, n in sizes.items() for i in range(n)]
    accounts = spark.createDataFrame(rows, "account_id long, churned int")
    split = lifetimes.stratified_split(accounts).collect()
    assert sorted((r.account_id, r.churned) for r in split) == rows
    assert {k: sum(r.churned == k and r.fold == "test" for r in split) for k in sizes} == test
    again = lifetimes.stratified_split(accounts.repartition(5)).collect()
    assert {r.account_id: r.fold for r in again} == {r.account_id: r.fold for r in split}


def test_features_come_from_the_first_month_only(spark):
    columns = "account_id long, activity_month date, total_deposit double, total_handle double, total_ngr double, brand_id string, " \
              "ben_login_id string, player_reg_product string, partner_id string, state string"
    clean = spark.createDataFrame(
        [(1, D(2024, 2, 1), 500.0, 0.0, 9.0, "B2", "app", "poker", "P2", "S2"), (1, D(2024, 1, 1), 0.0, 20.0, -3.0, "B1", None, "casino", "P1", "S1"),
         (2, D(2024, 1, 1), 1.0, 1.0, 0.0, "B1", "web", "casino", "P1", "S1")], columns)
    labels = spark.createDataFrame([(1, 1, 1), (2, 0, 0)], "account_id long, quick_churn int, churned int")
    rows = {r.account_id: r for r in lifetimes.first_month_features(clean, labels).collect()}
    first = rows[1]
    assert (first.total_deposit_log, first.has_deposit, first.has_handle) == (0.0, 0, 1)
    assert first.total_handle_log == pytest.approx(math.log(21)) and first.abs_ngr_log == pytest.approx(-math.log(4))
    assert (first.brand_id, first.ben_login_id, first.partner_id, first.quick_churn) == ("B1", None, "P1", 1)
    assert len(rows) == 2 and rows[2].churned == 0


def test_running_frequency_and_gaps_count_calendar_months(spark):
    months = [(1, D(2023, 11, 1), 0.0, 5.0), (1, D(2024, 2, 1), 5.0, 0.0), (1, D(2024, 2, 1), 1.0, 1.0), (1, D(2024, 3, 1), 1.0, 1.0), (2, D(2024, 3, 1), 0.0, 1.0)]
    active = spark.createDataFrame(months, "account_id long, activity_month date, total_deposit double, total_handle double")
    rows = cleaning.player_activity_features(active).orderBy("account_id", "activity_month", F.desc("months_since_previous")).collect()
    assert [r.activity_frequency for r in rows] == [1, 2, 2, 3, 1]
    assert [r.months_since_previous for r in rows] == [0, 3, 0, 1, 0]
    assert {(r.account_id, r.first_deposit_month, r.first_wager_month, r.first_activity_month) for r in rows} == {
        (1, D(2024, 2, 1), D(2023, 11, 1), D(2023, 11, 1)), (2, None, D(2024, 3, 1), D(2024, 3, 1))}
