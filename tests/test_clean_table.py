"""The stored clean table: updates give what cleaning everything at once gives."""

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from churnlens import schemas
from churnlens.plans import clean_table as ct
from churnlens.sources import tables

UTC = dt.timezone.utc


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("cuts", [["2025-10-01"], ["2022-06-01", "2024-01-15"]])
def test_any_cut_gives_the_table_of_a_full_run(spark, scratch_dir, cuts):
    raw = tables.read_player_months(spark, data_dir("sf0.001"))
    table, want = scratch_dir + "/clean", rows_of(ct.uncapped(raw))
    ct.build_clean_table(raw.where(F.col("loaded_at") < cuts[0]), table, buckets=7)
    for start, end in zip(cuts, [*cuts[1:], "2100-01-01"]):
        so_far = raw.where(F.col("loaded_at") < end)
        ct.update_clean_table(so_far, so_far.where(F.col("loaded_at") >= start), table)
    assert rows_of(ct.read_clean_table(spark, table)) == want
    again = ct.update_clean_table(raw, raw.where(F.col("loaded_at") >= cuts[-1]), table)
    assert again.where("rows_before <> rows_after or not last_month_before <=> last_month_after").count() == 0
    assert rows_of(ct.read_clean_table(spark, table)) == want


def _month(account, month, deposit, loaded, brand="B"):
    day = dt.date(2025, month, 1)
    return (account, day, dt.date(2025, 1, 1), day, day, brand, "web", "casino", deposit, 1.0, 0.5, "P", "S", dt.datetime(2025, loaded, 5, tzinfo=UTC))


def test_update_reports_what_changed_and_leaves_others_alone(spark, scratch_dir):
    old = [_month(1, 1, 5.0, 2), _month(2, 1, 5.0, 2), _month(3, 1, 5.0, 2), _month(4, 1, 0.5, 2)]
    new = [_month(1, 2, 5.0, 6), _month(1, 2, 5.0, 6), _month(2, 1, 7.0, 6, "other"), _month(5, 3, 1.0, 6)]
    raw = spark.createDataFrame(old + new, schemas.PLAYER_MONTHS)
    table, late = scratch_dir + "/clean", F.month("loaded_at") == 6
    ct.build_clean_table(raw.where(~late), table, buckets=2)
    changed = {r.account_id: tuple(r)[1:] for r in ct.update_clean_table(raw, raw.where(late), table).collect()}
    jan, feb, mar = (dt.date(2025, m, 1) for m in (1, 2, 3))
    assert changed == {1: (2, 1, 2, jan, feb), 2: (1, 1, 0, jan, None), 5: (1, 0, 1, None, mar)}
    assert sorted(r.account_id for r in ct.read_clean_table(spark, table).collect()) == [1, 1, 3, 4, 5]
    assert ct.update_clean_table(raw, raw.limit(0), table).count() == 0


def test_an_update_that_stops_before_its_end_leaves_the_table_as_it_was(spark, scratch_dir, monkeypatch):
    raw = spark.createDataFrame([_month(1, 1, 5.0, 2), _month(1, 2, 5.0, 6)], schemas.PLAYER_MONTHS)
    table, late = scratch_dir + "/clean", F.month("loaded_at") == 6
    ct.build_clean_table(raw.where(~late), table, buckets=2)
    before = rows_of(ct.read_clean_table(spark, table))
    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", lambda *a, **k: 1 / 0)  # as if the job died after the data were written
        with pytest.raises(ZeroDivisionError):
            ct.update_clean_table(raw, raw.where(late), table)
    assert rows_of(ct.read_clean_table(spark, table)) == before
    ct.update_clean_table(raw, raw.where(late), table)
    assert ct.read_clean_table(spark, table).count() == 2


def test_an_update_copies_no_rows_of_other_accounts(spark, scratch_dir, monkeypatch):
    raw = spark.createDataFrame([_month(1, 1, 5.0, 2), _month(2, 1, 5.0, 2), _month(2, 2, 5.0, 6)], schemas.PLAYER_MONTHS)
    table, late, copied, store = scratch_dir + "/clean", F.month("loaded_at") == 6, set(), ct.materialize
    ct.build_clean_table(raw.where(~late), table, buckets=1)

    def noted(rows):
        stored = store(rows)
        copied.update(r.account_id for r in stored.select("account_id").collect())
        return stored

    monkeypatch.setattr(ct, "materialize", noted)
    ct.update_clean_table(raw, raw.where(late), table)
    assert copied == {2}
    assert sorted(r.account_id for r in ct.read_clean_table(spark, table).collect()) == [1, 2, 2]
