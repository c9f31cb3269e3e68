"""Continuous replication of every collection that shows up in a change log.

Which collections there are is found out as the stream runs. Each has its own folder of detail rows and of
changes in every batch, all written by one job per batch however many there are. ``publish`` then gives
each collection a main and a detail table in the target database.

Database and collection names are exact, but catalogs do not tell upper from lower case. A table is
therefore named by the readable part of both names and a digest of their exact spelling.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitfeed.operators import decode
from splitfeed.plans import replicate as rep
from splitfeed.plans.storage import join_path
from splitfeed.sources.change_stream import read_change_stream
from splitfeed.sources.tables import CHANGE_LOG_SCHEMA
from splitfeed.spec import DEFAULT_SPEC, CollectionSpec
from splitfeed.streaming import replication as st


def table_name() -> Column:
    """The name of a collection's main table; its detail table's ends in ``_detail``."""
    readable = F.substring(F.regexp_replace(F.lower(F.concat_ws("_", "db", "coll")), "[^a-z0-9]+", "_"), 1, 80)
    exact = F.md5(F.concat_ws(" ", F.octet_length("db").cast("string"), "db", "coll"))
    return F.concat_ws("_", readable, F.substring(exact, 1, 12))


def _stored(spark: SparkSession, replica: st.StreamReplica, table: str, spec: CollectionSpec) -> DataFrame:
    """The ``detail`` or ``changes`` rows of all collections, each message once. The schema is declared, as there may be no rows."""
    staged = rep.stage_messages(decode.decode_log(spark.createDataFrame([], CHANGE_LOG_SCHEMA), spec), spec)
    rows = rep.output_tables(staged, spec, ("db", "coll"))[table].select("*", F.lit(0).alias("batch_id"), F.lit("").alias("source"))
    return st.read_table(spark, replica, table, rows.schema)


def publish(spark: SparkSession, replica: st.StreamReplica, database: str, spec: CollectionSpec) -> DataFrame:
    """Bring the tables of ``database``, created if absent, level with the stored changes; returns all main rows.

    The main tables are written as a new version, one folder per collection, and only then do the catalog's names
    point to it, so readers never see a table half written. Detail tables read what the stream stored, less the copies of messages
    that came again, which are listed beside the version.
    """
    changes, details = (_stored(spark, replica, table, spec) for table in ("changes", "detail"))
    version = join_path(replica.root, "main", uuid.uuid4().hex)
    main = rep.current_main_rows(changes, ("db", "coll", "oid")).drop("line_no")
    main.hint("rebalance", "source").write.partitionBy("source").parquet(version)
    main = spark.read.schema(main.schema).parquet(version)
    repeated = join_path(replica.root, "repeated", uuid.uuid4().hex)
    st.lost_copies(spark, replica).write.parquet(repeated)

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    sources = [r.source for r in changes.select("source").distinct().collect()]
    stored = f"parquet.`{join_path(replica.root, 'detail')}` LEFT ANTI JOIN parquet.`{repeated}` USING (seq, batch_id)"
    for rows, table, suffix in ((main, f"parquet.`{version}`", ""), (details, stored, "_detail")):
        held = {r.source for r in rows.select("source").distinct().collect()}
        rows = rows.drop("db", "coll", "source")
        columns = ", ".join(f"`{c}`" for c in rows.columns)
        nothing = f"inline(from_json('[]', 'array<{rows.schema.simpleString()}>'))"
        for source in sources:
            found = f"{columns} FROM {table} WHERE source = '{source}'" if source in held else nothing
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{source}{suffix}` AS SELECT {found}")
    return main


def run_to_end(spark: SparkSession, path: str, root: str, database: str = "mongo", spec: CollectionSpec = DEFAULT_SPEC,
               max_files_per_trigger: int | None = None, stop_after=None) -> DataFrame:
    """Replicate every file under ``path``, going on from the checkpoint in ``root``, and publish the tables.

    Returns the main rows of all collections. Messages that cannot be replicated, or do not say which collection they
    belong to, go to one rejects table.
    """
    spec = replace(spec, db=None, coll=None)
    source = read_change_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    query = st.start_replication(spark, source, root, "splitfeed_database", spec, trigger={"availableNow": True},
                                 stop_after=stop_after, split_by={"source": table_name()})
    query.awaitTermination()
    return publish(spark, st.StreamReplica(root), database, spec)
