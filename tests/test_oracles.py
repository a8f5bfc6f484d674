"""Queries against DuckDB statements of the same results, over the sf0.01 tables."""

import duckdb
import pytest
from churnlens.plans import survival_jobs as sj

from conftest import data_dir
from helpers import frames_equal

TABLES = ["player_months", "churn_scores", "label_feed", "reference_values", "segment_configs"]


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir()}/{t}.parquet')")
    yield con
    con.close()


def _duck_frame(con, sql):
    out = con.execute(sql).df()
    for c in out.columns:
        if str(out[c].dtype).startswith("datetime64") and getattr(out[c].dt, "tz", None) is not None:
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return out


def test_kaplan_meier_matches_duckdb(spark, duck):
    life = sj.account_lifetimes(spark, data_dir()).toPandas()
    duck.register("account_lifetimes", life)
    got = sj.kaplan_meier_table(spark, data_dir()).toPandas()
    frames_equal(got, _duck_frame(duck, sj.KAPLAN_MEIER_TABLE_SQL))
