from datetime import date

import numpy as np

from clickembed.operators.sketches import (
    estimate_item_visitors,
    estimate_rolling_visitors,
)
from clickembed.plans.summaries import write_daily_summaries
from clickembed.queries import shared_sql as sql
from clickembed.queries import sizing, vocabularies
from tests.builders import make_clicks_df, view
from tests.comparison import run_sql

ROLLING_VISITORS_SQL = f"""
WITH {sql.CLICKS_CTE}
SELECT item_id, end_date, count(*) AS n_clicks, count(DISTINCT visitor_id) AS n_visitors
FROM (SELECT *, date + unnest(range(7))::INT AS end_date FROM clicks WHERE visitor_id IS NOT NULL)
WHERE end_date BETWEEN DATE '2024-05-07' AND DATE '2024-05-31' GROUP BY ALL"""


def assert_estimates_are_close(
    estimates_df, reference_sql: str, data_dir: str, *keys: str
) -> None:
    order = [(key, "ascending") for key in keys]
    estimates = estimates_df.toArrow().sort_by(order)
    expected = run_sql(reference_sql, data_dir).sort_by(order)
    assert (
        estimates.select([*keys, "n_clicks"]).to_pydict()
        == expected.select([*keys, "n_clicks"]).to_pydict()
    )
    exact_counts = expected["n_visitors"].to_numpy()
    assert (
        abs(estimates["est_visitors"].to_numpy() - exact_counts)
        <= np.maximum(0.03 * exact_counts, 1)
    ).all()


def test_visitor_estimates_are_within_tolerance(spark, larger_data_dir):
    estimates_df = sizing.approx_visitors_per_item(spark, larger_data_dir)
    assert_estimates_are_close(
        estimates_df, vocabularies.VISITORS_PER_ITEM_SQL, larger_data_dir, "item_id"
    )


def test_rolling_visitor_estimates_are_within_tolerance(spark, larger_data_dir):
    estimates_df = sizing.approx_rolling_visitors(spark, larger_data_dir)
    assert_estimates_are_close(
        estimates_df, ROLLING_VISITORS_SQL, larger_data_dir, "item_id", "end_date"
    )


def test_visitor_count_includes_empty_string_and_excludes_null(spark):
    clicks = make_clicks_df(
        spark, [view("", 1), view("", 1), view("a", 1), view(None, 1), view(None, 2)]
    )
    assert sorted(estimate_item_visitors(clicks).collect()) == [(1, 4, 2), (2, 1, 0)]


def test_rewriting_daily_summary_overwrites_only_that_day(spark, tmp_path):
    may_2 = date(2024, 5, 2)
    write_daily_summaries(
        make_clicks_df(spark, [view("a", 1), view("x", 1, date=may_2)]), str(tmp_path)
    )
    summaries = write_daily_summaries(
        make_clicks_df(spark, [view("a", 1, date=may_2)]), str(tmp_path)
    )
    assert estimate_rolling_visitors(
        summaries, "2024-05-01", may_2, days=2
    ).collect() == [(1, may_2, 2, 1)]


def test_session_length_quantiles(spark, larger_data_dir):
    sessions = f"SELECT platform, count(*) AS n FROM clicks WHERE {sql.IS_ITEM_VIEW} GROUP BY {sql.SESSION_KEY_COLUMNS}"
    table = run_sql(
        f"WITH {sql.CLICKS_CTE} SELECT platform, list(n) AS n FROM ({sessions}) GROUP BY 1",
        larger_data_dir,
    )
    lengths_by_platform = {
        row["platform"]: np.array(row["n"]) for row in table.to_pylist()
    }

    rows = sizing.approx_session_length_quantiles(spark, larger_data_dir).collect()
    assert len(rows) == len(sizing.PERMILLES) * len(lengths_by_platform)
    for row in rows:
        lengths = lengths_by_platform[row.platform]
        quantile = row.permille / 1000
        assert row.n_sessions == len(lengths) and row.est_length in lengths
        assert (
            (lengths < row.est_length).mean() - 0.0005
            <= quantile
            <= (lengths <= row.est_length).mean() + 0.0005
        )
