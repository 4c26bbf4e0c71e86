import csv
import datetime
import io

import pytest
from tabsmith.jobs import shape

from conftest import duck


# Made-up file texts for the tests, with all that a CSV file may hold.
BODIES = {
    "/landing/a-b/train-0.csv": '\ufeffid,y,"na,me"\r\n007,1,"x, ""y"" z"\r\n8,,\r\n9,n/a," spaced "\r\n1,2\r\n',
    "/landing/a-b/train-1.csv": 'id,extra,y\n1,"two\nlines, ""quoted\n""",0\n\n2,"",1\n3,4,5,6\n4,last,0',
    "/landing/a-b/odd näme 50%.csv": "k\n" + "\n".join(f'"{i}\n{i}"' if i % 3 == 0 else str(i) for i in range(200)),
    "/landing/a-b/empty.csv": "",
    "/landing/a-b/header.csv": "only,a,header\n",
}


def made_up_uploads(spark, bodies):
    hour = datetime.datetime(2026, 1, 5)
    return spark.createDataFrame(
        [(n, path, hour, hour + datetime.timedelta(hours=n), len(body.encode()), body) for n, (path, body) in enumerate(bodies.items())],
        "file_id long, path string, modified_at timestamp, landed_at timestamp, size_bytes long, body string")


@pytest.fixture
def made_up_dir(spark, tmp_path):
    made_up_uploads(spark, BODIES).write.parquet(f"{tmp_path}/landing_files.parquet")
    return str(tmp_path)


def test_table_shape(spark, sf001):
    rows = {r.table_name: r for r in shape.table_shape(spark, sf001).collect()}
    con = duck(sf001)
    n = con.sql("SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM wide_train)) FROM wide_train").fetchall()[0]
    assert (rows["wide_train"].rows, rows["wide_train"].distinct_rows) == n
    assert rows["wide_train"].columns == 202
