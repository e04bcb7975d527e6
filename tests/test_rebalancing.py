"""The rebalancing report equals its statement on tables large enough for
cells to hold both usually-empty and usually-full stations."""

from stationflow.jobs.reference_sql import REBALANCING_CELLS_SQL
from stationflow.jobs.reports import rebalancing_cells
from tests.compare import assert_same_rows, duck_connection, rows_of_duck


def test_rebalancing_cells_match_statement(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    con = duck_connection(data_dir)
    assert sum(rows_of_duck(con, REBALANCING_CELLS_SQL).values()) > 0
    assert_same_rows(rebalancing_cells(spark, data_dir), con, REBALANCING_CELLS_SQL)
