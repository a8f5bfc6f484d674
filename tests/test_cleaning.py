"""Cleaning steps on hand-built rows with the boundary cases that change answers."""

import datetime as dt

import pytest

from churnlens.operators import cleaning, lifetimes
from churnlens.schemas import PLAYER_MONTHS

D = dt.date
TS = dt.datetime(2024, 1, 5)


def row(acc, month, dep=10.0, han=10.0, ngr=1.0, brand="B1", reg=D(2023, 1, 5), ftd=D(2023, 1, 6),
        qp=D(2023, 1, 7), partner="P1", state="S1"):
    return (acc, month, reg, ftd, qp, brand, "web", "casino", dep, han, ngr, partner, state, TS)


def frame(spark, rows):
    return spark.createDataFrame(rows, PLAYER_MONTHS)


def test_conflict_with_all_zero_twin_removes_whole_account(spark):
    rows = [row(1, D(2023, 1, 1)), row(1, D(2023, 1, 1), dep=0.0, han=0.0, brand="B2"), row(1, D(2023, 2, 1)),
            row(2, D(2023, 1, 1)), row(2, D(2023, 1, 1))]   # account 2: an exact repeat only
    distinct = cleaning.drop_exact_duplicates(frame(spark, rows))
    conflicts = cleaning.key_conflicts(distinct).collect()
    assert [(r.account_id, r.n_rows, r.n_brands) for r in conflicts] == [(1, 2, 2)]
    kept = cleaning.drop_conflicted_accounts(distinct).collect()
    assert [r.account_id for r in kept] == [2]


def test_inactive_rows_ignore_revenue(spark):
    rows = [row(1, D(2023, 1, 1), dep=None, han=0.0, ngr=5.0), row(1, D(2023, 2, 1), dep=float("nan"), han=3.0)]
    out = cleaning.active_rows(frame(spark, rows)).collect()
    assert len(out) == 1 and out[0].total_deposit == 0.0 and out[0].total_handle == 3.0


def test_registration_later_in_same_month_is_kept(spark):
    rows = [row(1, D(2023, 3, 1), reg=D(2023, 3, 20)), row(2, D(2023, 3, 1), reg=D(2023, 4, 2)),
            row(3, D(2023, 3, 1), reg=None)]
    kept = cleaning.drop_pre_registration(frame(spark, rows)).collect()
    assert [r.account_id for r in kept] == [1]
    flagged = {r.account_id: r.reason for r in cleaning.pre_registration_accounts(frame(spark, rows)).collect()}
    assert flagged == {2: "activity_before_registration", 3: "no_registration"}


def test_tenure_counts_calendar_months(spark):
    rows = [row(1, D(2023, 2, 1), ftd=D(2023, 1, 31), qp=None)]
    out = cleaning.months_active(frame(spark, rows)).first()
    assert out.months_active == 1


@pytest.mark.parametrize("n,cap", [(99, 99.0), (100, 99.0), (200, 198.0)])
def test_winsorize_order_statistic(spark, n, cap):
    df = spark.createDataFrame([(float(i), float(i)) for i in range(1, n + 1)], "total_deposit double, total_handle double")
    caps = {r.column_name: (r.cap, r.n_capped) for r in cleaning.winsorize_caps(df).collect()}
    assert caps["total_deposit"] == (cap, n - int(cap))


def test_imputation_fills_from_first_money_month(spark):
    rows = [row(1, D(2023, 1, 1), dep=0.0, han=5.0, ftd=None, qp=None), row(1, D(2023, 2, 1), dep=3.0, ftd=None, qp=None)]
    out = {r.activity_month: r for r in cleaning.first_date_imputation(frame(spark, rows)).collect()}
    assert out[D(2023, 1, 1)].ftd_date == D(2023, 2, 1) and out[D(2023, 1, 1)].qp_date == D(2023, 1, 1)
    assert out[D(2023, 1, 1)].ftd_imputed and out[D(2023, 1, 1)].qp_imputed


def test_clean_job_funnel_is_monotone(spark):
    rows = [row(1, D(2023, 1, 1)), row(1, D(2023, 1, 1)), row(2, D(2023, 1, 1), dep=0.0, han=0.0),
            row(3, D(2023, 1, 1), reg=None), row(4, D(2023, 1, 1), ftd=D(2023, 5, 1), qp=D(2023, 6, 1))]
    stages = cleaning.cleaning_stages(frame(spark, rows))
    counts = [r.rows for r in cleaning.cleaning_funnel(stages).orderBy("stage_order").collect()]
    assert counts == [5, 4, 4, 3, 2, 1]


def test_amounts_are_limited_at_both_tails(spark):
    values = [*map(float, range(1, 201)), float("inf"), float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "total_ngr double")
    out = [r[0] for r in cleaning.winsorize(df, ["total_ngr"]).collect()]
    assert out.count(None) == 3
    assert sorted(v for v in out if v is not None) == [3.0, 3.0, *map(float, range(3, 199)), 198.0, 198.0]


def test_missing_first_deposit_tells_lost_dates_from_none(spark):
    jan, feb = D(2023, 2, 1), D(2023, 3, 1)
    rows = [row(1, jan, dep=0.0, ftd=None), row(1, feb, ftd=None), row(2, jan, dep=0.0, ftd=None), row(3, jan, ftd=None, reg=None), row(4, jan)]
    out = {(r.account_id, r.activity_month): r.first_deposit_month for r in cleaning.missing_first_deposit(frame(spark, rows)).collect()}
    assert out == {(1, jan): feb, (1, feb): feb, (2, jan): None}


def test_three_silent_months_split_spells(spark):
    rows = [row(1, D(2023, 9, 1)), row(1, D(2023, 12, 1)), row(1, D(2024, 4, 1)), row(2, D(2024, 2, 1), ngr=None)]
    out = lifetimes.activity_spells(frame(spark, rows)).orderBy("account_id", "spell").collect()
    assert [tuple(r) for r in out] == [
        (1, 1, D(2023, 9, 1), D(2023, 12, 1), 2, None, 20.0, 2.0, 1), (1, 2, D(2024, 4, 1), D(2024, 4, 1), 1, 3, 10.0, 1.0, 0),
        (2, 1, D(2024, 2, 1), D(2024, 2, 1), 1, None, 10.0, None, 0)]


def test_cohort_curves_have_silent_months(spark):
    rows = [row(1, D(2023, 1, 1)), row(1, D(2023, 3, 1)), row(2, D(2023, 1, 1), ngr=None)]
    out = lifetimes.cohort_value_curves(frame(spark, rows)).orderBy("months_since").collect()
    assert [tuple(r)[1:] for r in out] == [(0, 2, 2, 1.0, 0.5), (1, 2, 0, 0.0, 0.5), (2, 2, 1, 1.0, 1.0)]


def test_churn_panel_knows_only_the_past(spark):
    rows = cleaning.months_active(cleaning.activity_frequency(frame(spark, [row(1, D(2023, m, 1)) for m in (1, 2, 7)])))
    out = lifetimes.monthly_churn_panel(rows).orderBy("activity_month").collect()
    assert [tuple(r)[4:] for r in out] == [
        (None, 1, 10.0, 10.0, 1.0, 0.0, 0), (1, 2, 20.0, 20.0, 2.0, 0.0, 1), (5, 2, 10.0, 10.0, 1.0, 10.0, None)]
