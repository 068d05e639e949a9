import datetime as dt
import io
import json
import os
import tarfile
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.functions.records import flatten_json
from quarry.plans import tolls
from quarry.session import new_area
from quarry.sources.files import ingest_responses, read_archives, read_fixed_width, read_lines
from quarry.sources.raw import read_days, write_days


def test_archives_round_trip_into_consolidation(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/toll_file_line.parquet").collect()
    folder = tempfile.mkdtemp(prefix="archives-")
    by_archive = {}
    for r in rows:
        by_archive.setdefault(r.archive, {}).setdefault(r.member, []).append((r.line_no, r.line))
    for archive, members in by_archive.items():
        with tarfile.open(os.path.join(folder, archive), "w:gz") as tar:
            for member, lines in members.items():
                data = "\n".join(line for _, line in sorted(lines)).encode("utf-8")
                info = tarfile.TarInfo(member)
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))
    read = read_archives(spark, os.path.join(folder, "*.tgz"))
    assert sorted(tuple(r) for r in read.collect()) == sorted(tuple(r) for r in
                                                              (x.asDict().values() for x in rows))
    got = sorted(tuple(r) for r in tolls.consolidate(read).collect())
    want = sorted(tuple(r) for r in tolls.consolidate(spark.read.parquet(f"{sf0001}/toll_file_line.parquet")).collect())
    assert got == want


def test_lines_and_fixed_width(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("first line\nsecond line\n" + " " * 57 + "PTC  VC1234567\n")
    lines = read_lines(spark, os.path.join(folder, "a.txt")).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == [1, 2, 3] and lines[0].line == "first line"
    fixed = read_fixed_width(spark, os.path.join(folder, "a.txt"), {"payment": (58, 62), "code": (63, 71)}).collect()
    assert (fixed[2].payment, fixed[2].code) == ("PTC", "VC1234567")


def test_ingest_responses(spark):
    # Made-up API responses for the test.
    def fetch(req):
        return json.dumps({"id": int(req), "status": "ok" if int(req) % 2 else "late"})
    reqs = spark.createDataFrame([("1",), ("2",)], "request string")
    got = sorted(tuple(r) for r in ingest_responses(reqs, fetch, "id int, status string").collect())
    assert got == [("1", 1, "ok"), ("2", 2, "late")]


def test_files_with_differing_headers_load_once(spark, tmp_path):
    from quarry.plans.topology import load_files, read_loaded
    from quarry.sources.lake import Lake
    folder, lake = tmp_path / "drops", Lake(spark, str(tmp_path / "lake"))
    folder.mkdir()
    (folder / "a 1.csv").write_text('num,name\n007," two\nlines, ""quoted"""\n,\n007," two\nlines, ""quoted"""\n')
    assert load_files(lake, str(folder), "t") == 1
    (folder / "b[1]+%20.csv").write_text("zone,num\nZ1, 8 \n")
    (folder / "c.csv").write_text("zone,num\n,9\n")
    assert load_files(lake, str(folder), "t") == 2
    assert load_files(lake, str(folder), "t") == 0
    rows = read_loaded(lake, "t").select("source_file", "num", "name", "zone").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("a 1.csv", "007", ' two\nlines, "quoted"', None), ("a 1.csv", "007", ' two\nlines, "quoted"', None),
        ("a 1.csv", None, None, None), ("b[1]+%20.csv", " 8 ", None, "Z1"), ("c.csv", "9", None, None)], key=str)


def test_json_texts_become_columns_named_by_path(spark):
    texts = ['{"order": 1, "pizza": {"size": "L", "top": {"kind": "ham", "it\'s": [1, 2]}}}', '{"order": 2.5, "pizza": {"type": "thin"}, "note": null}',
             '{"mixed": {"a": 1}}', '{"mixed": 7}', "not json", "[1]", None, "{}"]
    rows = flatten_json(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "text")
    assert set(rows.columns) == {"id", "order", "pizza.size", "pizza.top.kind", "pizza.top.it's", "pizza.type", "note", "mixed"}
    got = {r["id"]: {k: v for k, v in r.asDict().items() if v is not None and k != "id"} for r in rows.collect()}
    assert got[0] == {"order": 1, "pizza.size": "L", "pizza.top.kind": "ham", "pizza.top.it's": [1, 2]}
    assert got[1] == {"order": 2.5, "pizza.type": "thin"} or float(got[1]["order"]) == 2.5
    assert (got[2]["mixed"], got[3]["mixed"]) == ('{"a":1}', "7") and got[4] == got[5] == got[6] == got[7] == {}
    assert flatten_json(rows.select("id", F.lit(None).cast("string").alias("text")), "text").columns == ["id"]
    with pytest.raises(ValueError, match="order"):
        flatten_json(spark.createDataFrame([(1, '{"order": 1}')], "order int, text string"), "text")


def test_only_the_wanted_day_folders_are_opened(spark):
    area = new_area(spark, "t-days")
    rows = [(k, dt.datetime(2024, 2, 27 if k < 3 else 28 if k < 5 else 1, 23, 59)) for k in range(6)] + [(9, dt.datetime(2024, 3, 2))]
    write_days(spark.createDataFrame(rows, "id int, landed timestamp"), area, "landed")
    found = read_days(spark, area, dt.date(2024, 2, 28), dt.date(2024, 3, 2))
    assert found.columns == ["landed_on", "id", "landed"]
    assert sorted((r.id, r.landed_on.isoformat()) for r in found.collect()) == [(3, "2024-02-28"), (4, "2024-02-28"), (9, "2024-03-02")]
    assert {f.split("/year=")[1].rsplit("/", 1)[0] for f in found.inputFiles()} == {"2024/month=2/day=28", "2024/month=3/day=2"}
    none = read_days(spark, area, dt.date(2023, 1, 1), dt.date(2023, 1, 2))
    assert none.columns == found.columns and none.count() == 0


def test_only_line_feeds_end_a_line_of_an_archive(spark):
    folder, text = tempfile.mkdtemp(prefix="archives-"), "one\x0ctwo\u2028three\r\n\nlast"
    with tarfile.open(os.path.join(folder, "a.tgz"), "w:gz") as tar:
        info = tarfile.TarInfo("member.txt")
        info.size = len(text.encode())
        tar.addfile(info, io.BytesIO(text.encode()))
    got = sorted((r.line_no, r.line) for r in read_archives(spark, folder).collect())
    assert got == [(1, "one\x0ctwo\u2028three"), (2, ""), (3, "last")]
