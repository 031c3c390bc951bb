"""The table store: where the nine derived tables live between loads.

A store is a root folder on shared storage, and each table in it is one folder of
Parquet files, divided into subfolders: daily tables by the month of the review day,
all others by a hash of the lookup key.  Every write goes through Spark's own
partition overwrite, so a load rereads and rewrites only the subfolders its rows fall into:

* snapshot replace: the table holds only the new rows;
* keyed upsert: every loaded key is replaced or added, so a repeated load changes nothing;
* group replace: all rows of the named groups give way to new ones, or to none.

New files take the place of a subfolder's old ones once all of them are written, and no
earlier state is kept, so what is removed from a table is in no file of it any more.
Loads of one table must not run at the same time, and a DataFrame read before a load should not be
used after it.

Each table is laid out for its lookups: range-partitioned and sorted on its
key and clustering order within each subfolder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


@dataclass(frozen=True)
class TableSpec:
    """Schema, key and clustering order of one stored table.

    ``order`` lists ``(column, ascending)`` pairs giving the layout within a
    lookup key.  ``month_folders`` divides the table by the month of
    ``review_date``; otherwise the first lookup column is hashed into ``buckets``.  Their
    number is fixed with the first load: choose it so that a bucket is a fair amount to
    rewrite.  ``precedence`` names columns that are stored but not part of the table's
    rows; they tell which of two rows with one key is newer.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    cluster_by: tuple[str, ...]
    order: tuple[tuple[str, bool], ...]
    month_folders: bool = False
    buckets: int = 16
    precedence: tuple[StructField, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.schema.fields, *self.precedence])

    @property
    def folder_column(self) -> str:
        return "review_month" if self.month_folders else "bucket"

    def folder(self) -> Column:
        """The subfolder that a row belongs to, as text."""
        if self.month_folders:
            return F.coalesce(F.date_format("review_date", "yyyy-MM"), F.lit("none"))
        return F.format_string("b%04d", F.pmod(F.xxhash64(self.cluster_by[0]), F.lit(self.buckets)))

    def sort_columns(self) -> list[Column]:
        """The full layout order: subfolder, lookup key, then clustering order."""
        cols = [F.col(c).asc() for c in (self.folder_column, *self.cluster_by)]
        cols += [F.col(c).asc() if asc else F.col(c).desc() for c, asc in self.order]
        return cols

    def range_columns(self) -> list[Column]:
        """The layout order restricted to the subfolder and key columns.

        Range-partitioning on these both lays files out in lookup order and
        clusters every key in one partition, so a keyed merge after it needs
        no second shuffle.
        """
        cols = [F.col(c).asc() for c in (self.folder_column, *self.cluster_by) if c in (self.folder_column, *self.key)]
        cols += [F.col(c).asc() if asc else F.col(c).desc() for c, asc in self.order if c in self.key]
        named = set(self.cluster_by) | {c for c, _ in self.order}
        cols += [F.col(c).asc() for c in self.key if c not in named]
        return cols


def work_root(spark: SparkSession) -> str:
    """The shared working folder named by ``spark.checkpoint.dir``.

    In local mode, when the setting is absent, a fresh local folder is made and
    set; on a cluster the setting is required, since a machine-local folder is
    not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        import tempfile

        root = tempfile.mkdtemp(prefix="reviewlake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ready_for_checkpoints(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` writes under the shared working folder."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(work_root(spark))


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared working folder for one run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


class HadoopFiles:
    """Folder listing through Spark's Hadoop file system layer (any scheme)."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def is_file(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isFile())

    def children(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def write_text(self, path: str, text: str) -> None:
        """Write a small file whole or not at all: under a new name first, then renamed over an earlier one."""
        new, fs = self._fs(f"{path}.{uuid.uuid4().hex[:12]}.new")
        out = fs.create(new, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        hadoop = self._jvm.org.apache.hadoop.fs
        how = self._gateway.new_array(hadoop.Options.Rename, 1)
        how[0] = hadoop.Options.Rename.OVERWRITE
        files = hadoop.FileContext.getFileContext(fs.getUri(), self._conf)
        files.rename(fs.makeQualified(new), fs.makeQualified(hadoop.Path(path)), how)

    def read_text(self, path: str) -> str:
        p, fs = self._fs(path)
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


class TableStore:
    """Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark)

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- reads --------------------------------------------------------------
    def _load(self, spec: TableSpec, folders=None) -> DataFrame:
        """Stored rows with all stored columns and their subfolder; of some subfolders only if given."""
        schema = StructType(spec.stored_schema.fields).add(spec.folder_column, "string")
        if not self.files.exists(self.table_dir(spec.name)):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(self.table_dir(spec.name))
        return rows if folders is None else rows.where(F.col(spec.folder_column).isin(list(folders)))

    def read(self, spec: TableSpec) -> DataFrame:
        """The current rows of a table; an empty frame with its schema if never written."""
        return self._load(spec).select(*spec.columns)

    def read_months(self, spec: TableSpec, months) -> DataFrame:
        """Current rows of the given ``yyyy-MM`` months of a table laid out by month."""
        return self._load(spec, months).select(*spec.columns)

    def read_span(self, spec: TableSpec, first_day, last_day) -> DataFrame:
        """Rows of a daily table dated ``first_day`` to ``last_day`` (inclusive).

        Only the month folders of the span are read; the day
        predicate is pushed into Parquet row-group statistics.
        """
        if not spec.month_folders:
            raise ValueError(f"{spec.name} is not laid out by month")
        months = F.col("review_month").between(f"{first_day:%Y-%m}", f"{last_day:%Y-%m}")
        days = F.col("review_date").between(F.lit(first_day), F.lit(last_day))
        return self._load(spec).where(months & days).select(*spec.columns)

    def row_count(self, spec: TableSpec) -> int:
        return self.read(spec).count()

    # -- writes -------------------------------------------------------------
    def _write(self, df: DataFrame, spec: TableSpec, overwrite: str = "dynamic") -> None:
        """Overwrite the subfolders that ``df`` has rows for, or with ``static`` the whole table.

        ``df`` has all stored columns and is range-partitioned in the table's order.
        """
        out = df.select(*spec.stored_schema.names, spec.folder_column).sortWithinPartitions(*spec.sort_columns())
        # Most of a table is review text, which zstd stores in fewer bytes than Spark's default does.
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", overwrite).option("compression", "zstd")
        writer.partitionBy(spec.folder_column).parquet(self.table_dir(spec.name))

    def replace(self, df: DataFrame, spec: TableSpec) -> None:
        """Snapshot sink: the table becomes exactly ``df``; no earlier row survives."""
        self._write(_placed(df, spec).repartitionByRange(*spec.range_columns()), spec, "static")

    def replace_groups(self, rows: DataFrame, spec: TableSpec, touched: DataFrame) -> None:
        """Replace the stored rows of the ``touched`` groups (days, products, single keys) with ``rows``.

        ``touched`` holds one row per replaced group, with the lookup column (in daily tables
        ``review_date``) and any other group columns, none of them null.  Only the
        subfolders of touched groups are read and rewritten.
        """
        # A list of months or buckets, however many groups there are.
        folders = [r[0] for r in touched.select(spec.folder()).distinct().collect()]
        if not folders:
            return
        kept = self._load(spec, folders).join(touched, on=touched.columns, how="left_anti")
        merged = kept.unionByName(_placed(rows, spec)).repartitionByRange(*spec.range_columns()).persist(StorageLevel.DISK_ONLY)
        try:
            filled = {r[0] for r in merged.select(spec.folder_column).distinct().collect()}
            if filled:
                self._write(merged, spec)
        finally:
            merged.unpersist()
        # Where nothing is left, an empty file takes the place of the old ones.
        nothing = self.spark.createDataFrame([], spec.stored_schema)
        for folder in set(folders) - filled:
            nothing.write.mode("overwrite").parquet(f"{self.table_dir(spec.name)}/{spec.folder_column}={folder}")

    def upsert(
        self, df: DataFrame, spec: TableSpec, payload_order=None, loaded_wins: bool = True, loaded_unique: bool = False
    ) -> None:
        """Keyed upsert sink: loaded rows replace stored rows with the same key; others stay.

        Loaded rows sharing a key resolve to the greatest payload (in
        ``payload_order``, default the non-key columns in schema order).  With
        ``loaded_wins=False`` stored and loaded rows compete on the payload
        order alone (for example an arrival time placed first), so the result
        does not depend on the order loads come in.  ``loaded_unique`` promises
        one loaded row per key, so loaded rows need no collapsing first.  Only the subfolders
        that the load touches are read and rewritten.
        """
        current = None
        if self.files.exists(self.table_dir(spec.name)):
            # A list of months or buckets, however many rows are loaded.
            current = self._load(spec, [r[0] for r in df.select(spec.folder()).distinct().collect()])
        self._write(merge_by_key(current, df, spec, payload_order, loaded_wins, loaded_unique), spec)


def _placed(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """``rows`` with all stored columns, null where they lack one, and their subfolder."""
    known = set(rows.columns)
    columns = [F.col(f.name) if f.name in known else F.lit(None).cast(f.dataType).alias(f.name) for f in spec.stored_schema]
    return rows.select(*columns, spec.folder().alias(spec.folder_column))


def merge_by_key(
    current: DataFrame | None,
    loaded: DataFrame,
    spec: TableSpec,
    payload_order=None,
    loaded_wins: bool = True,
    loaded_unique: bool = False,
) -> DataFrame:
    """``current`` with every key of ``loaded`` replaced by its loaded row, and each row's subfolder.

    Loaded rows are first collapsed to one per key with a partially
    aggregated ``max(struct(payload))``, so repeated copies of one key combine
    inside each task before any shuffle, however many there are.  Then stored
    and loaded rows are tagged (stored 0, loaded 1), range-partitioned on the
    key in the table's layout order, and the greatest ``(tag, payload)`` per
    key wins: the load beats the store.  The final aggregate reuses the range
    partitioning, so the merge and the layout share one shuffle.  With
    ``loaded_unique`` the loaded rows are known to hold one row per key and
    are not collapsed.
    """
    payload = list(payload_order or [c for c in spec.columns if c not in spec.key])
    payload += [c for c in spec.stored_schema.names if c not in spec.key and c not in payload]
    key = [spec.folder_column, *spec.key]

    def greatest(rows: DataFrame, ranking: list[str]) -> DataFrame:
        rows = rows.groupBy(*key).agg(F.max(F.struct(*ranking)).alias("_w"))
        return rows.select(*key, *[F.col(f"_w.{c}").alias(c) for c in payload])

    loaded = _placed(loaded, spec)
    if not loaded_unique:
        loaded = greatest(loaded, payload)
    if current is None:
        return loaded.repartitionByRange(*spec.range_columns())
    tagged = current.withColumn("_load", F.lit(0)).unionByName(loaded.withColumn("_load", F.lit(1)))
    return greatest(tagged.repartitionByRange(*spec.range_columns()), ["_load", *payload] if loaded_wins else payload)


def json_export(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, dates as ``yyyy-MM-dd`` text and nulls kept as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").option(
        "dateFormat", "yyyy-MM-dd"
    ).json(path)
