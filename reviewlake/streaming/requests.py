"""Daily ranking requests answered as the request log streams in.

The daily count tables are built beforehand and do not change meanwhile;
their rows are positioned within each board and day once, before the
stream starts.  Each micro-batch validates its requests, quarantines the
invalid ones and answers the valid ranking requests; both outputs go to a
folder named after the micro-batch, overwritten on replay, so a restart
never repeats or loses answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.requests import answer_rankings, parse_requests, ranking_requests


def start_ranking_request_stream(
    request_stream: DataFrame, positioned_boards: DataFrame, out_root: str, checkpoint: str, trigger=None
):
    """Answer ranking requests per micro-batch against precomputed, positioned daily boards."""

    def answer(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_requests(batch).cache()
        try:
            parsed.where(~F.col("valid")).select("request_id", "route", "valid", "reason").write.mode(
                "overwrite"
            ).parquet(f"{out_root}/invalid/batch={batch_id}")
            answer_rankings(ranking_requests(parsed), positioned_boards).write.mode("overwrite").parquet(
                f"{out_root}/answers/batch={batch_id}"
            )
        finally:
            parsed.unpersist()

    writer = request_stream.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stored_boards(store) -> DataFrame:
    """The four stored daily count tables as one frame of board rows.

    Columns: board, review_date, product_id (products board only),
    customer_id (customer boards only), review_count.
    """
    from reviewlake.sources import specs

    boards = None
    for board, (spec, id_column) in specs.DAILY_TABLE_BY_BOARD.items():
        product = F.col("product_id") if id_column == "product_id" else F.lit(None).cast("string")
        customer = F.col("customer_id") if id_column == "customer_id" else F.lit(None).cast("bigint")
        rows = store.read(spec).select(
            F.lit(board).alias("board"),
            "review_date",
            product.alias("product_id"),
            customer.alias("customer_id"),
            "review_count",
        )
        boards = rows if boards is None else boards.unionByName(rows)
    return boards


def answers(spark, out_root: str) -> DataFrame:
    """Every answer row written so far."""
    from reviewlake.sources.store import HadoopFiles

    schema = "request_id bigint, position int, review_date date, product_id string, customer_id bigint, review_count bigint"
    path = f"{out_root}/answers"
    if not HadoopFiles(spark).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch bigint").parquet(path).drop("batch")
