"""JDBC source against an in-process Derby database (made-up rows)."""

from __future__ import annotations

import uuid

from shelfwise.sources.jdbc import jdbc_preview, jdbc_scan

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _database(spark) -> str:
    url = f"jdbc:derby:memory:shelf{uuid.uuid4().hex[:8]};create=true"
    jvm = spark.sparkContext._jvm
    jvm.java.lang.Class.forName("org.apache.derby.iapi.jdbc.AutoloadedDriver")
    conn = jvm.java.sql.DriverManager.getConnection(url)
    st = conn.createStatement()
    st.execute("CREATE TABLE store (store_id INT, store_name VARCHAR(100))")
    for i in range(1, 51):
        st.execute(f"INSERT INTO store VALUES ({i}, 'Store {i:02d}')")
    st.execute("INSERT INTO store VALUES (NULL, 'No id')")
    conn.close()
    return url.replace(";create=true", "")


def test_partitioned_scan_reads_every_row(spark):
    url = _database(spark)
    whole = jdbc_scan(spark, url, "store", properties=DRIVER)
    split = jdbc_scan(spark, url, "store", "store_id", 1, 50, 4, properties=DRIVER)
    assert split.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    assert whole.count() == 51


def test_preview_limits_in_the_database(spark):
    url = _database(spark)
    rows = jdbc_preview(spark, url, "store", "store_name", 3, properties=DRIVER).collect()
    assert [r.STORE_NAME for r in rows] == ["No id", "Store 01", "Store 02"]
