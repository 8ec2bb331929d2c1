"""Catalog tables change all together or not at all."""

import os
import tempfile

import pytest

from emporium.sources import publish


def _stored(spark, root, **tables):
    for name, n in tables.items():
        spark.range(n).write.parquet(os.path.join(root, name))
    return {name: os.path.join(root, name) for name in tables}


@pytest.mark.parametrize("failing", ["b", None])
def test_a_failure_leaves_served_tables_as_they_were(spark, monkeypatch, failing):
    root, database = tempfile.mkdtemp(prefix="publish-"), f"served_{failing}"
    first = _stored(spark, os.path.join(root, "1"), a=1, b=2)
    second = _stored(spark, os.path.join(root, "2"), a=10, b=20, c=30)
    publish.register_stored_tables(spark, first, database, os.path.join(root, "db"))
    serve = publish._serve

    def stop_once(session, where, name, path):
        if name == failing and path == second[name]:
            raise RuntimeError("stopped")
        serve(session, where, name, path)

    monkeypatch.setattr(publish, "_serve", stop_once)
    if failing:
        with pytest.raises(RuntimeError):
            publish.register_stored_tables(spark, second, database)
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            publish.register_stored_tables(spark, {"a": second["a"], "b": root + "/none"}, database)
    else:
        publish.register_stored_tables(spark, second, database)
    rows = {r.tableName: spark.table(f"{database}.{r.tableName}").count() for r in spark.sql(f"SHOW TABLES IN {database}").where("NOT isTemporary").collect()}
    assert rows == ({"a": 1, "b": 2} if failing else {"a": 10, "b": 20, "c": 30})
