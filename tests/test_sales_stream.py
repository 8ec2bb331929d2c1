"""Monthly sales from arriving files equal those from whole tables, however the files are cut."""

import os
import tempfile

import pytest

from emporium.plans import marts, silver
from emporium.streaming import sales
from tests.helpers import spark_rows


def _run(spark, landing, lake):
    query = sales.start_sales_refresh(spark, landing, lake, fmt="csv", files_per_batch=3)
    query.awaitTermination()


class Landing:
    """Lands made-up rows of both exports as CSV files, in the order of the calls."""

    def __init__(self, root):
        self.folder, self.files = os.path.join(root, "landing"), 0
        for export in sales.EXPORTS:
            os.makedirs(os.path.join(self.folder, export))

    def land(self, rows, export):
        self.files += 1
        # Later files get names that sort first.
        staged = os.path.join(os.path.dirname(self.folder), f"{99 - self.files}.csv")
        rows.to_csv(staged, index=False)
        os.utime(staged, (1_700_000_000 + self.files,) * 2)
        os.rename(staged, os.path.join(self.folder, export, os.path.basename(staged)))


def _expected(spark, folder):
    return spark_rows(marts.agg_sales_by_month(spark, folder))


@pytest.mark.parametrize("lines_first", [True, False])
def test_any_cut_and_a_stop_during_an_arrival_lead_to_the_same_sales(spark, odd, monkeypatch, lines_first):
    root = tempfile.mkdtemp(prefix="sales-stream-")
    landing, lake = Landing(root), os.path.join(root, "lake")
    tables = {name: spark.read.parquet(f"{odd}/{name}.parquet").toPandas() for name in sales.EXPORTS}
    cut = lambda name, *shares: [tables[name][int(a * len(tables[name])) : int(b * len(tables[name]))] for a, b in zip((0, *shares), (*shares, 1))]
    orders, lines = cut("purchases", 0.1, 0.7), cut("order_items", 0.5, 0.55)
    early, late = (lines, orders) if lines_first else (orders, lines)
    names = ("order_items", "purchases") if lines_first else ("purchases", "order_items")

    landing.land(early[0], names[0])
    _run(spark, landing.folder, lake)
    landing.land(early[1], names[0])
    landing.land(late[0], names[1])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(sales, "_sales_change", stop)
        with pytest.raises(Exception, match="stopped"):
            _run(spark, landing.folder, lake)
    for rows, name in ((late[1], names[1]), (late[2], names[1]), (early[2], names[0]), (early[0], names[0])):
        landing.land(rows, name)
    _run(spark, landing.folder, lake)
    _run(spark, landing.folder, lake)

    assert spark_rows(sales.monthly_sales_so_far(spark, lake)) == _expected(spark, odd)
    rows = lambda name, columns: spark_rows(sales.arrived_rows(spark, lake, name, columns))
    assert rows("silver_orders", silver.ORDERS_COLUMNS) == spark_rows(silver.silver_orders(spark, odd))
    assert rows("silver_order_items", silver.ORDER_ITEMS_COLUMNS) == spark_rows(silver.silver_order_items(spark, odd))
    landed = len(tables["purchases"]) + (0 if lines_first else len(early[0]))
    assert len(rows("bronze_purchases", ["order_id"])) == landed
