"""Layer namespaces (<environment>_bronze, _silver, _gold) and table publishing.

Every table is external: its files live at an explicit path under the job's
storage root, so the catalog entry can be re-pointed without touching data.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_ENVIRONMENT = "dev_finance"
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def layer_name(environment: str, layer: str) -> str:
    """The namespace of one layer of an environment, e.g. dev_finance_gold."""
    name = f"{environment}_{layer}"
    if not _NAME.match(name):
        raise ValueError(f"not a valid namespace name: {name!r}")
    return name


def ensure_layer(spark: SparkSession, environment: str, layer: str, root: str) -> str:
    """Create the namespace for one layer of an environment if missing."""
    db = layer_name(environment, layer)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root.rstrip('/')}/{db}.db'")
    return db


def _same_path(a: str, b: str) -> bool:
    return a.rstrip("/").split(":", 1)[-1] == b.rstrip("/").split(":", 1)[-1]


def bind_table(spark: SparkSession, table: str, path: str) -> None:
    """Prepare ``table`` to be an external table at ``path``.

    A catalog entry (table or view) that points elsewhere is unregistered; since
    every table here is external, that leaves its files in place.
    """
    if not spark.catalog.tableExists(table):
        return
    info = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    kind = info.where("col_name = 'Type'").first()
    if kind is not None and kind[1].strip().upper() == "VIEW":
        spark.sql(f"DROP VIEW {table}")
        return
    location = info.where("col_name = 'Location'").first()
    if location is not None and _same_path(location[1], path):
        return
    spark.sql(f"DROP TABLE {table}")


def overwrite_table(df: DataFrame, table: str, path: str) -> None:
    """Replace a table's rows and schema; the table is stored at ``path``."""
    bind_table(df.sparkSession, table, path)
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table)


def publish_table(spark: SparkSession, df: DataFrame, table: str, root: str) -> str:
    """Write ``df`` as a new version folder under ``root`` and repoint the view ``table`` at it.

    Readers of ``table`` see either the previous version or the new one, never a
    half-written table. Returns the path of the new version.
    """
    db, name = table.split(".", 1)
    version = f"{root.rstrip('/')}/{db}.db/{name}/v={uuid.uuid4().hex[:16]}"
    df.write.parquet(version)
    if spark.catalog.tableExists(table):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Type'").first()
        if kind is None or kind[1].strip().upper() != "VIEW":
            spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{version}`")
    return version
