"""The command line runs loads and named queries on the current session."""

from __future__ import annotations

from reviewlake.__main__ import main
from reviewlake.sources import specs
from reviewlake.sources.store import TableStore, fresh_folder


def test_full_refresh_and_query(spark, sf0001, capsys):
    root = fresh_folder(spark, "test-cli")
    assert main(["full-refresh", "--data", sf0001, "--store", root]) == 0
    store = TableStore(spark, root)
    assert store.row_count(specs.REVIEWS_BY_PRODUCT) > 0
    out = fresh_folder(spark, "test-cli-out")
    assert main(["query", "top_reviewed_products", "--data", sf0001, "--out", out]) == 0
    assert 0 < spark.read.parquet(out).count() <= 10
    assert main(["resends", "--data", sf0001, "--store", root]) == 0
    assert "applied" in capsys.readouterr().out
