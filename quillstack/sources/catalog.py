"""Published tables: namespaces, whole-table replacement, keyed feature tables
and tables that keep the newest version of each key.

Tables are Parquet by default and live at an explicit location under the
session's warehouse (``spark.sql.warehouse.dir``), which on a cluster is the
shared warehouse every executor can reach. Table metadata (the write note and
a declared primary key) is kept in ``TBLPROPERTIES``.

A Parquet overwrite is not atomic and keeps no history: a failure during a
write can leave a partial table. Checks that decide whether a write may
happen (key checks) therefore run before the write starts.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NOTE_PROPERTY = "quillstack.write_note"
WRITTEN_AT_PROPERTY = "quillstack.written_at"
KEY_PROPERTY = "quillstack.primary_key"
ORDER_PROPERTY = "quillstack.version_order"
STORED_PROPERTY = "quillstack.stored_in"
VERSION_COLUMN = "_version"

#: Upserts to a table after which its versions are merged into one.
MOST_VERSIONS = 20

#: Spark refuses tables with more than 100,000 buckets; far fewer already give
#: each task of a very large table its own.
MOST_BUCKETS = 20_000

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class KeyViolationError(ValueError):
    """Rows given to a keyed write hold a NULL or repeated key."""


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def qualified(namespace: str, table: str) -> str:
    return f"`{_check_name(namespace)}`.`{_check_name(table)}`"


def storage_root(spark: SparkSession) -> str:
    """Root folder of published tables: the session's warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and streaming progress.

    This is the cluster's ``spark.checkpoint.dir``, or a folder inside the
    warehouse when a session has none (a local run). The path is the same in
    every application. ``SparkContext.getCheckpointDir`` isn't: Spark puts each
    application's own checkpoints into a new subfolder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or f"{storage_root(spark)}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name not used before, in the storage that all executors share."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds a file or folder at ``path``, in whatever storage it is."""
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def input_digest(*parts: str) -> str:
    """Short stable digest naming state that belongs to one set of inputs."""
    return hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:12]


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{_check_name(namespace)}`")


def table_location(spark: SparkSession, namespace: str, table: str) -> str:
    return f"{storage_root(spark)}/{_check_name(namespace)}.db/{_check_name(table)}"


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{table}")


def _escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def set_properties(spark: SparkSession, namespace: str, table: str, props: dict[str, str]) -> None:
    body = ", ".join(f"'{_escape(k)}' = '{_escape(v)}'" for k, v in props.items())
    spark.sql(f"ALTER TABLE {qualified(namespace, table)} SET TBLPROPERTIES ({body})")


def table_properties(spark: SparkSession, namespace: str, table: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(namespace, table)}").collect()
    return {r["key"]: r["value"] for r in rows}


def _note_props(note: str) -> dict[str, str]:
    return {
        NOTE_PROPERTY: note,
        WRITTEN_AT_PROPERTY: _dt.datetime.now(_dt.timezone.utc).isoformat(timespec="seconds"),
    }


def publish(
    df: DataFrame,
    namespace: str,
    table: str,
    note: str,
    fmt: str = "parquet",
    bucket_by: Sequence[str] | None = None,
    buckets: int | None = None,
    partition_by: Sequence[str] | None = None,
    properties: dict[str, str] | None = None,
    options: dict[str, str] | None = None,
) -> str:
    """Create ``namespace`` if absent, then replace ``namespace.table`` as a whole
    with the rows of ``df`` and attach ``note`` to the write.

    The table is external at a fixed location under the warehouse, so a later
    session (or a table folder left by an earlier one) is simply replaced.
    ``df`` must not read the table it replaces; stage such results first.
    Returns the qualified table name.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    writer = (
        df.write.format(fmt)
        .mode("overwrite")
        .option("path", table_location(spark, namespace, table))
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(buckets or default_buckets(spark), *bucket_by).sortBy(*bucket_by)
    name = qualified(namespace, table)
    writer.saveAsTable(name)
    # An overwrite through saveAsTable drops earlier table properties: set them again.
    set_properties(spark, namespace, table, {**(properties or {}), **_note_props(note)})
    return name


def check_unique_key(df: DataFrame, keys: Sequence[str], allow_null: bool = False) -> None:
    """Fail when a key occurs twice or (unless ``allow_null``) is NULL.

    One aggregation with map-side combining; at most one offending key reaches
    the driver.
    """
    any_null = F.lit(False)
    for k in keys:
        if not allow_null:
            any_null = any_null | F.col(k).isNull()
    offending = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        .where(any_null | (F.col("_rows") > 1))
        .limit(1)
        .collect()
    )
    if offending:
        row = offending[0].asDict()
        raise KeyViolationError(f"key {list(keys)} is NULL or repeated, e.g. {row}")


def create_keyed_table(
    df: DataFrame,
    namespace: str,
    table: str,
    keys: Sequence[str],
    note: str,
    buckets: int | None = None,
    keys_proven: bool = False,
) -> str:
    """Create and fill a table whose ``keys`` are its declared primary key.

    Keys are checked before anything is written, so bad rows create no table.
    ``keys_proven`` skips that extra pass when the rows come straight from a
    grouping by the key with NULL keys removed, which makes them unique.
    With ``buckets``, rows are bucketed and sorted by the key: later lookups
    and joins between tables bucketed the same way need no shuffle.
    """
    if not keys_proven:
        check_unique_key(df, keys)
    return publish(
        df, namespace, table, note,
        bucket_by=list(keys) if buckets else None, buckets=buckets,
        properties={KEY_PROPERTY: ",".join(keys)},
    )


def declared_key(spark: SparkSession, namespace: str, table: str) -> list[str]:
    props = table_properties(spark, namespace, table)
    if KEY_PROPERTY not in props:
        raise ValueError(f"{namespace}.{table} declares no primary key")
    return props[KEY_PROPERTY].split(",")


def has_declared_key(spark: SparkSession, name: str, keys: Sequence[str]) -> bool:
    """Whether table ``name`` (as Spark reads it) declares just ``keys`` as its primary key."""
    props = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == KEY_PROPERTY).collect()
    return [r["value"].split(",") for r in props] == [list(keys)]


def overwrite_keyed_table(df: DataFrame, namespace: str, table: str, note: str) -> str:
    """Replace every row of an existing keyed table, keeping its declared key,
    its layout and its column order.

    The key is checked first: on a violation the earlier rows stay in place.
    """
    spark = df.sparkSession
    props = table_properties(spark, namespace, table)
    keys = declared_key(spark, namespace, table)
    check_unique_key(df, keys)
    target = spark.table(qualified(namespace, table))
    if STORED_PROPERTY in props:
        _store_versions(df.select(*target.columns), namespace, table, props, note)
        return qualified(namespace, table)
    df.select(*target.columns).write.insertInto(qualified(namespace, table), overwrite=True)
    set_properties(spark, namespace, table, {KEY_PROPERTY: ",".join(keys), **_note_props(note)})
    spark.catalog.refreshTable(f"{namespace}.{table}")
    return qualified(namespace, table)


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for keyed tables: the session's shuffle parallelism
    (``spark.sql.shuffle.partitions``), which a cluster sizes to its data, up to
    ``MOST_BUCKETS``. A table bucketed this way lines up with the shuffles of
    the jobs that read it."""
    return min(MOST_BUCKETS, max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def newest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order``; a NULL ``order`` is
    older than any value.

    Written as an aggregation (``max`` over a struct led by the ordering), not
    a window, so every task pre-aggregates its rows before the shuffle and a
    key holding a large share of all rows does not land whole in one task.
    Rows equal in key and ``order`` must be copies; among them any one is kept.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        F.col(order).isNotNull().alias("_has_order"),
        F.col(order).alias("_order"),
        *[F.col(c) for c in rest],
    )
    newest = df.groupBy(*keys).agg(F.max(packed).alias("_newest"))
    return newest.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in rest]).select(*df.columns)


def _store_versions(rows: DataFrame, namespace: str, table: str, props: dict[str, str], note: str) -> None:
    """Store ``rows`` as the first version of ``namespace.table``, then point the table's view at them.

    Two stored tables take turns, so the rows may come from the table itself, and readers
    see the earlier rows until the new ones are complete."""
    spark = rows.sparkSession
    keys, order = props[KEY_PROPERTY].split(","), props[ORDER_PROPERTY]
    stored = f"{table}_versions_b" if props.get(STORED_PROPERTY) == f"{table}_versions_a" else f"{table}_versions_a"
    name = publish(rows.withColumn(VERSION_COLUMN, F.lit(0)), namespace, stored, note, partition_by=[VERSION_COLUMN])
    rest = [f"`{c}`" for c in rows.columns if c not in keys]
    key = ", ".join(f"`{k}`" for k in keys)
    newest = ", ".join([f"`{order}` IS NOT NULL AS _has_order", f"`{order}` AS _order", *rest])
    columns = ", ".join(f"`{c}`" if c in keys else f"_newest.`{c}` AS `{c}`" for c in rows.columns)
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(namespace, table)} AS SELECT {columns} FROM "
        f"(SELECT {key}, max(struct({newest})) AS _newest FROM {name} GROUP BY {key})"
    )
    _describe_view(spark, namespace, table, {**props, STORED_PROPERTY: stored}, note)


def _describe_view(spark: SparkSession, namespace: str, table: str, props: dict[str, str], note: str) -> None:
    ours = {k: v for k, v in props.items() if k in (KEY_PROPERTY, ORDER_PROPERTY, STORED_PROPERTY)} | _note_props(note)
    body = ", ".join(f"'{_escape(k)}' = '{_escape(v)}'" for k, v in ours.items())
    spark.sql(f"ALTER VIEW {qualified(namespace, table)} SET TBLPROPERTIES ({body})")


def create_versioned_table(rows: DataFrame, namespace: str, table: str, keys: Sequence[str], note: str, order: str | None = None) -> str:
    """Create (or replace) a table that ``upsert_by_key`` can change without rewriting its rows.

    ``namespace.table`` is a view with one row for each key, the newest; its versions are stored in a
    table beside it. With ``order``, a key's newest row is that with the greatest ``order``;
    without it, the one written last, and keys must be unique in each write.
    """
    if order is None:
        check_unique_key(rows, keys, allow_null=True)
    spark = rows.sparkSession
    ensure_namespace(spark, namespace)
    props = table_properties(spark, namespace, table) if table_exists(spark, namespace, table) else {}
    _store_versions(rows, namespace, table, {**props, KEY_PROPERTY: ",".join(keys), ORDER_PROPERTY: order or VERSION_COLUMN}, note)
    return qualified(namespace, table)


def upsert_by_key(
    updates: DataFrame,
    namespace: str,
    table: str,
    keys: Sequence[str],
    note: str,
    order: str | None = None,
    seed: DataFrame | None = None,
) -> str:
    """Merge ``updates`` into ``namespace.table`` by ``keys``, inserting new keys
    and deleting nothing.

    The updates are written once, as a further version beside the stored rows,
    whose files stay as they are; readers of the table get the newest row of each
    key. Applying the same updates again changes nothing. After ``MOST_VERSIONS``
    upserts the versions are merged, so reads don't slow down. If the table does not
    exist it is first created from ``seed``.
    """
    spark = updates.sparkSession
    name = qualified(namespace, table)
    if not table_exists(spark, namespace, table):
        if seed is None:
            raise ValueError(f"{namespace}.{table} does not exist and no seed rows were given")
        create_versioned_table(seed.select(*updates.columns), namespace, table, keys, note, order)
    if order is None:
        check_unique_key(updates, keys, allow_null=True)
    props = table_properties(spark, namespace, table)
    columns = spark.table(name).columns
    last = spark.table(qualified(namespace, props[STORED_PROPERTY])).agg(F.max(VERSION_COLUMN)).first()[0] or 0
    if last >= MOST_VERSIONS:
        _store_versions(spark.table(name), namespace, table, props, note)
        props, last = table_properties(spark, namespace, table), 0
    stored = props[STORED_PROPERTY]
    updates.select(*columns, F.lit(last + 1).alias(VERSION_COLUMN)).write.insertInto(qualified(namespace, stored))
    spark.catalog.refreshTable(f"{namespace}.{stored}")
    _describe_view(spark, namespace, table, props, note)
    return name
