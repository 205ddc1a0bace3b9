"""The keyed call table in a relational database, through Spark's JDBC source.

Spark enforces no keys, so uniqueness is checked by the load job before it
writes; the database's own primary key is a second guard.  Reads are split
into ``num_partitions`` ranges of a numeric column, or into the given
predicates when the key is text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Only the key gets a bounded type, which databases need for a primary key;
# the other text columns take the database's unbounded text type.
CALL_TABLE_COLUMN_TYPES = "call_id VARCHAR(64)"


def write_options(user: str | None = None, password: str | None = None, driver: str | None = None,
                  column_types: str | None = CALL_TABLE_COLUMN_TYPES, batch_size: int = 10_000) -> dict[str, str]:
    opts = {"batchsize": str(batch_size)}
    if column_types:
        opts["createTableColumnTypes"] = column_types
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver:
        opts["driver"] = driver
    return opts


def write_table(df: DataFrame, url: str, table: str, mode: str = "overwrite", **options) -> None:
    """Write ``df`` to a database table (replacing it by default)."""
    df.write.mode(mode).jdbc(url, table, properties=write_options(**options))


def read_table_by_range(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                        num_partitions: int, **options) -> DataFrame:
    """Read a table in ``num_partitions`` parallel range scans of a numeric column."""
    props = {k: v for k, v in write_options(**options, column_types=None).items() if k != "batchsize"}
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=props)


def read_table_by_predicates(spark: SparkSession, url: str, table: str, predicates: list[str],
                             **options) -> DataFrame:
    """Read a table in parallel, one scan per predicate (for text keys such as ``call_id``)."""
    props = {k: v for k, v in write_options(**options, column_types=None).items() if k != "batchsize"}
    return spark.read.jdbc(url, table, predicates=predicates, properties=props)


def prefix_predicates(column: str, alphabet: str = "0123456789") -> list[str]:
    """Predicates splitting a text key on its last character, covering every row exactly once."""
    preds = [f"SUBSTR({column}, LENGTH({column}), 1) = '{c}'" for c in alphabet]
    listed = ", ".join(f"'{c}'" for c in alphabet)
    preds.append(f"({column} IS NULL OR SUBSTR({column}, LENGTH({column}), 1) NOT IN ({listed}))")
    return preds
