"""Command line for the load jobs and named queries.

Run with ``spark-submit -m``-style launchers or ``python -m reviewlake``; the
Spark session comes from the launcher's configuration.

  python -m reviewlake full-refresh --data DIR --store PATH
  python -m reviewlake full-refresh --csv FILE_OR_DIR --store PATH
  python -m reviewlake serving --data DIR --store PATH
  python -m reviewlake rollups --data DIR --store PATH
  python -m reviewlake resends --data DIR --store PATH
  python -m reviewlake uploads --data DIR --ingest PATH
  python -m reviewlake incremental --data DIR --store PATH [--cutoff 2024-01-01T00:00:00 ...]
  python -m reviewlake query NAME --data DIR [--out PATH]
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="reviewlake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("full-refresh", "serving", "rollups", "resends", "incremental"):
        p = sub.add_parser(name)
        p.add_argument("--data", help="folder holding the input tables")
        p.add_argument("--store", required=True, help="root folder of the table store")
        if name == "full-refresh":
            p.add_argument("--csv", help="a headed review CSV file or folder instead of --data")
        if name == "incremental":
            p.add_argument("--cutoff", action="append", default=[], help="arrival cut-off, ISO timestamp")
    p = sub.add_parser("uploads")
    p.add_argument("--data", required=True)
    p.add_argument("--ingest", required=True, help="root folder of the upload ingest")
    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("--data", required=True)
    p.add_argument("--out", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"reviewlake {args.command}").getOrCreate()
    from reviewlake import queries
    from reviewlake.plans import jobs
    from reviewlake.sources.store import TableStore
    from reviewlake.sources.tables import REVIEW_RESENDS, REVIEW_UPLOADS, read_feed, read_table

    if args.command == "query":
        result = getattr(queries, args.name.replace("-", "_"))(spark, args.data)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(50, truncate=False)
        return 0
    if args.command == "uploads":
        from reviewlake.plans.upload_ingest import UploadIngest

        batch = UploadIngest(spark, args.ingest).run(read_table(spark, args.data, REVIEW_UPLOADS))
        print(f"ingested batch {batch}" if batch else "no new files")
        return 0

    store = TableStore(spark, args.store)
    if args.command == "full-refresh":
        if args.csv:
            jobs.full_refresh_from_csv(spark, args.csv, store).show(truncate=False)
        else:
            jobs.full_refresh(read_feed(spark, args.data), store).show(truncate=False)
    elif args.command == "serving":
        jobs.serving_job(read_feed(spark, args.data), store).show(truncate=False)
    elif args.command == "rollups":
        jobs.rollup_job(read_feed(spark, args.data), store).show(truncate=False)
    elif args.command == "resends":
        from reviewlake.operators import detail_tables
        from reviewlake.plans.resends import apply_resends
        from reviewlake.sources import specs

        resends = read_table(spark, args.data, REVIEW_RESENDS)
        n = apply_resends(store, specs.REVIEWS_BY_PRODUCT, resends, detail_tables.PRODUCT_TABLE_PAYLOAD)
        m = apply_resends(store, specs.REVIEWS_BY_CUSTOMER, resends, detail_tables.CUSTOMER_TABLE_PAYLOAD, True)
        print(f"applied {n} batches to reviews_by_product, {m} to reviews_by_customer")
    elif args.command == "incremental":
        from reviewlake.plans.incremental import quarter_cutoffs, refresh_by_cutoffs

        feed = read_feed(spark, args.data)
        cutoffs = [dt.datetime.fromisoformat(c) for c in args.cutoff] or quarter_cutoffs(feed)
        print(refresh_by_cutoffs(store, feed, cutoffs).count(), "daily board rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
