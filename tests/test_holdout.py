"""Saved models on later exports: equal rows for all, a user's own model, and runs that are kept once."""

from __future__ import annotations

import pytest

from tests.conftest import tables
from tests.frames import duck
from tideline.operators.features import HORIZONS
from tideline.plans.holdout import MODELS, all_forecasts, holdout_scorecard

PERSISTENCE = r"""
WITH cells AS (
    SELECT split_part(column_name, '-', 1) AS station, try_cast(trim(cell_text) AS double) AS value,
           date_trunc('hour', try_cast(replace(trim(time_text), 'T', ' ') AS timestamp)) AS hour
    FROM later_cells WHERE column_name LIKE '%-pwl'
), levels AS (
    SELECT station, hour, avg(value) AS level FROM cells WHERE hour IS NOT NULL AND NOT isnan(value) GROUP BY ALL
)
SELECT a.station, h AS horizon, count(*) AS n, sqrt(avg((b.level - a.level) ^ 2)) AS rmse
FROM levels a CROSS JOIN (SELECT unnest([1, 6, 12]) AS h) JOIN levels b ON b.station = a.station AND b.hour = a.hour + to_hours(h)
GROUP BY ALL"""


def test_models_meet_the_same_rows_and_runs_are_kept_once(spark):
    folder, last_level = tables("sf0.001"), lambda windows: windows[-1, :, 0]
    card = {(r.station, r.horizon, r.model): r for r in holdout_scorecard(spark, folder, last_level).collect()}
    want = duck(PERSISTENCE.replace("later_cells", f"'{folder}/later_cells.parquet'"), folder)
    assert len(card) == len(want) * len(MODELS)
    for r in want.itertuples():
        rows = [card[r.station, r.horizon, m] for m in MODELS]
        assert {row.n for row in rows} == {r.n}
        # The given model repeats the last level, so it is as good as persistence.
        assert rows[0].rmse == pytest.approx(r.rmse) == rows[3].rmse
        assert rows[0].skill_pct == pytest.approx(0)
    assert all(r.rmse is not None and r.validation_rmse is not None for r in card.values() if r.model != "sequence")
    kept = all_forecasts(spark, folder)
    assert kept.count() == want.n.sum() and {r.horizon for r in kept.select("horizon").distinct().collect()} == set(HORIZONS)
    holdout_scorecard(spark, folder, last_level)
    assert all_forecasts(spark, folder).count() == kept.count()
    holdout_scorecard(spark, folder)
    assert all_forecasts(spark, folder).select("run").distinct().count() == 2
