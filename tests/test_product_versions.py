"""States of products in table order, against a plain loop over the same rows."""

import pytest

from emporium.operators.coerce import coerce_numbers, normalize_lower
from emporium.plans import products, silver
from emporium.sources.tables import RAW_COLUMNS, SOURCE_FILE, SOURCE_OFFSET, SOURCE_ROW, read_raw, table_order
from tests.helpers import data_dir, spark_rows

COLUMNS = RAW_COLUMNS["products"]


def _expected(table):
    typed = coerce_numbers(normalize_lower(table, ["product_category_name"]), silver.PRODUCT_NUMBERS)
    states = {}
    for row in typed.orderBy(*table_order()).select(*COLUMNS).collect():
        seen = states.setdefault(row.product_id, [])
        if not seen or seen[-1] != tuple(row):
            seen.append(tuple(row))
    return sorted(((*s, i + 1, i + 1 == len(seen)) for seen in states.values() for i, s in enumerate(seen)), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_a_plain_loop(spark, scale):
    table = read_raw(spark, data_dir(scale), "products")
    found = products.product_versions(spark, data_dir(scale))
    assert sorted(map(tuple, found.collect()), key=repr) == _expected(table)
    first = found.where("version = 1").drop("version", "is_latest")
    assert spark_rows(first) == spark_rows(silver.silver_products_untranslated(spark, data_dir(scale)).select(*COLUMNS))


@pytest.mark.parametrize("rows_together", [1, 3, 1000])
def test_returns_repeats_and_nulls_across_stretches(spark, rows_together):
    # Rows made up for the test: (product, category); white space and case make no new state.
    rows = [("p", "toys"), ("p", " Toys"), (None, None), ("p", "toys"), ("p", "art"), ("q", None), (None, None), ("p", "art"), ("p", "toys"), (None, "art")]
    raw = [(p, c, *["1"] * 7, "file", 0, i) for i, (p, c) in enumerate(rows)]
    schema = ", ".join(f"{c} string" for c in COLUMNS) + f", {SOURCE_FILE} string, {SOURCE_OFFSET} bigint, {SOURCE_ROW} bigint"
    found = products.product_versions_from(spark.createDataFrame(raw, schema), rows_together).collect()
    states = {(r.product_id, r.version): (r.product_category_name, r.is_latest) for r in found}
    assert states == {
        ("p", 1): ("toys", False), ("p", 2): ("art", False), ("p", 3): ("toys", True),
        (None, 1): (None, False), (None, 2): ("art", True), ("q", 1): (None, True),
    }
