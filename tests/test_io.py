"""Sources and sinks: CSV by header, JSON arrays, REST over a file URL, JDBC ranges, daily exports."""

import json
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from orderlake.queries.exports import export_daily_files
from orderlake.session import fresh_folder
from orderlake.sources import jdbc
from orderlake.sources.csv_files import  read_order_files, read_stock_file
from orderlake.sources.json_files import read_json_array
from orderlake.sources.rest import read_rest_json


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_order_files_are_read_by_header_name(spark):
    root = fresh_folder(spark, "test_csv")
    # made-up order files: one in the usual column order, one reordered with an extra column, one header only
    _write(f"{root}/1/orders_2026-03-01_a.csv",
           "order_id,customer_id,product_id,quantity,unit_price,discount_pct,total_amount,status,order_date,updated_at\n"
           '1,7,3,2,10.00,0,20.00," shipped, late",2026-03-01T10:00:00,2026-03-01T10:00:00\n'
           "2,,3,1,10.00,5.00,9.50,completed ,2026-03-01 11:00:00.5,\n")
    _write(f"{root}/2/orders_2026-03-02_a.csv",
           "order_id,order_date,status,customer_id,product_id,quantity,unit_price,discount_pct,total_amount,"
           "updated_at,sales_channel\n"
           "3,2026-03-02T09:00:00,processing,8,4,1,5.00,0,5.00,2026-03-02T09:00:00,web\n")
    _write(f"{root}/3/orders_2026-03-03_a.csv",
           "order_id,customer_id,product_id,quantity,unit_price,discount_pct,total_amount,order_date,updated_at\n")
    rows = {r["order_id"]: r for r in read_order_files(spark, f"{root}/*/*.csv").collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["status"] == " shipped, late" and rows[1]["file_name"] == "orders_2026-03-01_a.csv"
    assert rows[2]["customer_id"] is None and rows[2]["status"] == "completed " and rows[2]["updated_at"] is None
    assert rows[3]["customer_id"] == 8 and rows[3]["order_date"] == "2026-03-02T09:00:00"
    assert rows[3]["status"] == "processing"


HEADER = "order_id,customer_id,product_id,quantity,unit_price,discount_pct,total_amount,status,order_date,updated_at"


def test_quoted_line_breaks_do_not_end_a_record(spark):
    root = fresh_folder(spark, "test_breaks")
    names = ",".join(f'"{n}"' for n in HEADER.split(","))
    # made-up files: a byte order mark, quoted names, CRLF, doubled quotes, blank lines and line breaks in quotes
    _write(f"{root}/1/orders_2026-03-01_a.csv", "\ufeff" + names + ',"note\nhere"\r\n' + "".join(
        f'{i}.0,7.0,,2.0,1.5,0,3.00,"line ""{i}""\n\r\nend, {i}",,,"x\n{"y" * (i % 50)}\n"\r\n' for i in range(1, 400)) + "\r\n\n")
    _write(f"{root}/2/orders_2026-03-02_a.csv", HEADER + '\n900000000000000001,1,1,1,1,0,1,"plain ""status""",,\n')
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # records and even fields lie across splits
    try:
        rows = {r["order_id"]: r for r in read_order_files(spark, f"{root}/*/*.csv").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(rows) == [*range(1, 400), 900000000000000001]
    for i in range(1, 400):
        assert (rows[i]["status"], rows[i]["quantity"], rows[i]["product_id"]) == (f'line "{i}"\n\r\nend, {i}', 2, None)
    assert rows[900000000000000001]["status"] == 'plain "status"'


def test_missing_stock_file_is_an_error(spark):
    with pytest.raises(Exception):
        read_stock_file(spark, f"{fresh_folder(spark, 'test_missing')}/none.csv").count()


def test_malformed_json_fails(spark):
    target = f"{fresh_folder(spark, 'test_bad_json')}/products.json"
    _write(target, '[\n  {"product_id": 1, "price": 1.5},\n  {"product_id": \n]')
    with pytest.raises(Exception):
        read_json_array(spark, target).collect()


def test_rest_source_reads_a_file_url_and_rejects_empty(spark):
    folder = fresh_folder(spark, "test_rest")
    _write(f"{folder}/body.json", '[{"product_id": 5, "product_name": "P", "category": "C", "price": 2.125, '
                                  '"active": true}]')
    _write(f"{folder}/empty.json", "[]")
    rows = read_rest_json(spark, f"file://{folder}/body.json").collect()
    assert [(r["product_id"], r["price"]) for r in rows] == [(5, Decimal("2.125"))]
    with pytest.raises(Exception):
        read_rest_json(spark, f"file://{folder}/empty.json").collect()


def test_jdbc_ranges_lose_nothing_at_the_edges(spark):
    spark.conf.set(jdbc.CONF_PREFIX + "url", f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true")
    spark.conf.set(jdbc.CONF_PREFIX + "driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver")
    settings = jdbc.JdbcSettings.from_conf(spark)
    ids = [-5_000_000_000, 1, 2, 2, 3, 10, 11, 9_000_000_000]
    df = spark.createDataFrame([(i, f"n{i}") for i in ids], "customer_id bigint, name string")
    jdbc.replace_rows(df, settings, "CUSTOMERS_T")
    got = jdbc.read_key_ranges(spark, settings, "CUSTOMERS_T", "customer_id", num_partitions=4)
    assert sorted(r["customer_id"] for r in got.collect()) == sorted(ids)


def test_daily_export_round_trip(spark):
    from datetime import datetime

    raw = spark.createDataFrame(
        [(1, 1, 1, 1, Decimal("1.00"), Decimal("0.00"), Decimal("1.00"), " shipped", datetime(2026, 3, 1, 10, 0, 0, 5),
          datetime(2026, 3, 1, 10)),
         (2, None, 1, None, None, Decimal("5.00"), None, None, None, None)],
        "order_id bigint, customer_id bigint, product_id bigint, quantity int, unit_price decimal(12,2), "
        "discount_pct decimal(5,2), total_amount decimal(12,2), status string, order_date timestamp_ntz, "
        "updated_at timestamp_ntz")
    out = fresh_folder(spark, "test_export")
    written = export_daily_files(raw, out)
    assert sorted(p.rsplit("/", 1)[1] for p in written) == ["orders_2026-03-01.csv", "orders_unknown.csv"]
    back = read_order_files(spark, written).drop("file_name")
    typed = back.select("order_id", "customer_id", "quantity", F.col("unit_price").cast("decimal(12,2)"),
                        "status", F.col("order_date").cast("timestamp_ntz"))
    got = sorted(tuple(r) for r in typed.collect())
    assert got[0] == (1, 1, 1, Decimal("1.00"), " shipped", datetime(2026, 3, 1, 10, 0, 0, 5))
    assert got[1] == (2, None, None, None, None, None)


def test_order_files_are_read_only_once(spark, tmp_path):
    from orderlake.sources.csv_files import read_bulk_orders, read_order_files

    file = tmp_path / "orders_1.csv"  # made up for the test
    file.write_text("order_id,customer_id,product_id,quantity,unit_price,discount_pct,total_amount,status,order_date,updated_at\n"
                    '1,2,3,4,5.00,0,20.00,"sent,\nthen paid",2026-03-01T00:00:00,2026-03-01T00:00:00\n')
    scanned, bulk = read_order_files(spark, str(file)), read_bulk_orders(spark, str(file))
    file.unlink()
    assert [r["status"] for r in scanned.collect() + bulk.collect()] == ["sent,\nthen paid"] * 2
