"""Exports per principal, exposed personal data, and datasets read run by run."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from quay.operators.grants import unsorted_partitions
from quay.plans.access import export_granted_tables, personal_data_exposure
from quay.streaming import new_files
from quay.streaming.new_files import read_new_files

DAY = dt.datetime(2024, 5, 1)
BUCKET = "ops-s3-west-raw"


@pytest.fixture
def lake(spark, tiny, tmp_path):
    """A folder of tables with the access statements and landed files that the test gives."""
    for name in ("nation", "region", "catalog_tables", "tenants", "naming_defaults", "tenant_configs"):
        shutil.copy(f"{tiny}/{name}.parquet", tmp_path)

    def write(statements: list[str], files: dict[str, str] | None = None) -> str:
        body = [(BUCKET, "erp/.config/access-config.txt", DAY, "\n".join(statements))]
        spark.createDataFrame(body, "bucket string, key string, modified_at timestamp, body string").write.mode("overwrite").parquet(f"{tmp_path}/control_files.parquet")
        rows = [(BUCKET, key, DAY, bytearray(text.encode())) for key, text in (files or {}).items()]
        spark.createDataFrame(rows, "bucket string, key string, modified_at timestamp, content binary").write.mode("overwrite").parquet(f"{tmp_path}/file_bodies.parquet")
        return str(tmp_path)
    return write


def test_exposed_personal_data(spark, lake):
    # names, addresses and numbers are made up for the test
    people = "id,Mail,note,ip\n" + "".join(f"{i},u{i}@example.org,n/a,10.0.0.{i}\n" for i in range(9)) + "9,n/a,,\n"
    events = '{"who": "a@example.org", "at": {"x": "b@example.org"}, "tel": "+1 555 0100 22"}\n{"who": "c@example.org", "tel": null}\n'
    root = lake(["GRANT SELECT ON test_people COLUMNS mail TO zoe", "GRANT SELECT ON test_people ROWS id = 1 TO Bob",
                 "GRANT SELECT ON test_people COLUMNS note TO eve", "GRANT INSERT ON test_people TO eve"],
                {"web/test-people/a.csv": people, "web/test_events/a.json": events})
    got = {(r.table_name, r.column_name): (r.label, r.open, r.readers) for r in personal_data_exposure(spark, root).collect()}
    assert got == {("test_people", "mail"): ("email", False, ["Bob", "zoe"]), ("test_people", "ip"): ("ip_address", False, ["Bob"]),
                   ("test_events", "who"): ("email", True, []), ("test_events", "tel"): ("phone", True, [])}


ROWS = [(1, "a", 0.1), (2, "", None), (3, None, -2.5), (4, ' "x",\n\\ y\t', 1e300), (5, "\r\n é ", 3.0)]
COLUMNS = "id bigint, name string, amount double"


@pytest.mark.parametrize("kind", ["csv", "json", "orc", "parquet"])
def test_runs_read_new_files_once(spark, tmp_path, monkeypatch, kind):
    path, state = f"{tmp_path}/erp/sales", f"{tmp_path}/state"

    def land(rows, *columns):
        (spark.createDataFrame(rows, COLUMNS).select(*columns).repartition(2).write.mode("append").option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).format(kind).save(f"{path}/year=2024"))

    def read():
        return sorted(map(tuple, read_new_files(spark, path, kind, COLUMNS, state, ("year",), bytes_per_batch=1).collect()))
    land(ROWS[:4], "id", "name", "amount")
    assert read() == [(*row, "2024", 1) for row in ROWS[:4]]
    land(ROWS[4:], "amount", "name", "id")
    land([(6, "z", 1.0)], "id")

    write, written = new_files.write_batch, []

    def stop_after_one(df, folder, batch_id):
        write(df, folder, batch_id)
        written.append(batch_id)
        if len(written) == 2:
            raise RuntimeError("stopped")
    monkeypatch.setattr(new_files, "write_batch", stop_after_one)
    with pytest.raises(Exception, match="stopped"):
        read()
    monkeypatch.setattr(new_files, "write_batch", write)
    assert read() == [(*ROWS[4], "2024", 2), (6, None, None, "2024", 2)]
    assert read() == []


def test_exports_are_written_without_sorting(spark, tmp_path):
    """A sort by principal would put all exported rows on disk a second time."""
    spark.range(3).withColumn("_principal", F.lit("ann")).write.partitionBy("_principal").saveAsTable("exports_of_test", path=f"{tmp_path}/t")
    insert = "EXPLAIN INSERT INTO exports_of_test SELECT id, concat('a', id) FROM range(3)"
    try:
        with unsorted_partitions(spark):
            assert "Sort" not in spark.sql(insert).first().plan
        assert "Sort" in spark.sql(insert).first().plan
    finally:
        spark.sql("DROP TABLE exports_of_test")
