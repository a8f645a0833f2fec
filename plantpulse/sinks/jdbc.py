"""Result tables in a relational database through JDBC.

Appends go straight through ``DataFrame.write.jdbc``: each task inserts its
own rows in one transaction.  An upsert first appends the batch into a
staging table and then runs one ``MERGE`` from the driver, so the target
never sees a partial batch and a key that already exists is updated rather
than breaking the unique key.  The staging table is named after the batch,
so a replayed batch merges the same rows again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_properties(user: str, password: str, driver: str = "org.postgresql.Driver") -> dict[str, str]:
    return {"user": user, "password": password, "driver": driver}


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to ``table``; the database fills its own id and write-time columns."""
    df.write.jdbc(url, table, mode="append", properties=properties)


def merge_statement(target: str, staging: str, keys: tuple[str, ...], columns: tuple[str, ...]) -> str:
    """A standard SQL ``MERGE`` of ``staging`` into ``target`` on ``keys``."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    names = ", ".join(columns)
    values = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} AS t USING {staging} AS s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})")


def staging_name(target: str, label: str) -> str:
    return f"{target}_stage_{label.replace('-', '_')}"


def _execute(df: DataFrame, url: str, properties: dict[str, str], statements: list[str]) -> None:
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        conn.commit()
    finally:
        conn.close()


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: tuple[str, ...], label: str,
                properties: dict[str, str]) -> None:
    """Merge one batch into ``table`` by ``keys`` through a staging table."""
    staging = staging_name(table, label)
    df.write.jdbc(url, staging, mode="overwrite", properties=properties)
    _execute(df, url, properties, [merge_statement(table, staging, keys, tuple(df.columns)),
                                   f"DROP TABLE {staging}"])
