"""After customers are erased, each stored table equals its query over the remaining reviews."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlake.functions import text_to_long
from reviewlake.plans import jobs
from reviewlake.plans.erasure import erase_customers
from reviewlake.sources import specs
from reviewlake.sources.store import TableStore, fresh_folder
from reviewlake.sources.tables import RAW_REVIEW_SCHEMA, read_feed
from tests.compare import spark_rows


def test_erased_customers_leave_no_trace(spark, sf0001):
    raw, store = read_feed(spark, sf0001), TableStore(spark, fresh_folder(spark, "test-store"))
    jobs.full_refresh(raw, store)
    old = {s.name: spark_rows(store.read(s)) for s in specs.ALL_TABLES}
    top = store.read(specs.REVIEWS_BY_CUSTOMER).groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").limit(3).select("customer_id").collect()
    customers = spark.createDataFrame([(r[0],) for r in top] + [(-5,)], "customer_id long")
    report = {r.table_name: r for r in erase_customers(raw, store, customers).collect()}

    remaining = raw.where(~F.coalesce(text_to_long(F.col("customer_id")).isin([r[0] for r in top]), F.lit(False)))
    fresh = TableStore(spark, fresh_folder(spark, "test-store"))
    jobs.full_refresh(remaining, fresh)
    for spec in specs.ALL_TABLES:
        new, row = spark_rows(store.read(spec)), report[spec.name]
        assert new == spark_rows(fresh.read(spec)), spec.name
        assert (row.rows_before, row.rows_after) == (len(old[spec.name]), len(new))
        keys = [[tuple(str(r[spec.columns.index(k)]) for k in spec.key) for r in rows] for rows in (old[spec.name], new)]
        same = set(map(str, old[spec.name])) & set(map(str, new))
        assert row.rows_changed == len(set(keys[0]) & set(keys[1])) - len(same), spec.name
    # Read the files themselves, whatever the store makes of them.
    files = spark.read.parquet(store.table_dir(specs.REVIEWS_BY_PRODUCT.name))
    assert files.join(customers, "customer_id").count() == 0

    again = erase_customers(raw, store, customers).collect()
    assert all(r.rows_before == r.rows_after and r.rows_changed == 0 for r in again)


def test_few_customers_are_erased_without_dealing_out_all_reviews(spark):
    """Short lists of customers and groups go to the reviews; the reviews are not sorted to meet them."""
    # Reviews made up for this test.
    rows = [(f"R{i}", f"P{i % 3}", str(i % 4), "5", "2024-01-02", "1", "fine") for i in range(12)]
    raw, plans = spark.createDataFrame(rows, RAW_REVIEW_SCHEMA), {}

    class Watched(TableStore):
        def replace_groups(self, rows, spec, touched):
            plans[spec.name] = rows._jdf.queryExecution().toString()
            super().replace_groups(rows, spec, touched)

    store = Watched(spark, fresh_folder(spark, "test-store"))
    jobs.full_refresh(raw, store)
    erase_customers(raw, store, spark.createDataFrame([(1,)], "customer_id long"))
    assert store.read(specs.REVIEWS_BY_PRODUCT).count() == 9
    assert len(plans) == len(specs.ALL_TABLES)
    assert [name for name, plan in plans.items() if "SortMergeJoin" in plan] == []
