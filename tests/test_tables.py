"""Delimited, JSON and CSV inputs and the small table queries.

Names, phones and e-mail addresses here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from logtide.operators import tables
from logtide.sources.files import load_json_table, read_csv_with_header


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_pipe_lines_keep_empty_fields_quotes_and_text_null(spark):
    df = tables.students(_lines(spark, [
        "1||555-1|a@x.test", '2|Bo "B"|555-2|b@x.test', "3|null|555-3|c@x.test",
        "4|NULL||d@x.test", "5| Ann|555-5|e@x.test", "6|Ann|555-6|f@x.test|extra", "6|Ann|555-6|f@x.test|extra"]))
    rows = {r["id"]: r for r in df.collect()}
    assert rows[1]["name"] == "" and rows[4]["phone"] == ""
    assert rows[2]["name"] == 'Bo "B"'
    assert [r["id"] for r in tables.blank_names(df).collect()] == [1, 3]
    assert sorted(r["id"] for r in tables.names_starting_with(df, "A").collect()) == [6, 6]
    top = [r["name"] for r in tables.names_and_emails_first(df, 3).collect()]
    assert top == ["", " Ann", "Ann"]
    assert df.count() == 7


@pytest.mark.parametrize("bad", ["x|a|b|c", "1|a|b", "99999999999|a|b|c", " 1|a|b|c"])
def test_malformed_pipe_line_fails_the_job(spark, bad):
    with pytest.raises(Exception):
        tables.students(_lines(spark, ["1|a|b|c", bad])).select("name").collect()


def test_info_schema_from_record_equals_declared(spark):
    lines = _lines(spark, ["1,Ana Li,31", "2, Bo ,30", "2, Bo ,30", "3,Émile,45"])
    declared = tables.infos(lines)
    recorded = tables.infos(lines, from_record=True)
    assert declared.schema == recorded.schema
    assert declared.collect() == recorded.collect()
    assert [r["id"] for r in tables.older_than(declared, 30).collect()] == [1, 3]
    assert sorted(map(tuple, tables.older_than_sql(spark, declared, 30).collect())) == \
        sorted(map(tuple, tables.older_than(declared, 30).collect()))
    with pytest.raises(Exception):
        tables.infos(_lines(spark, ["1,a,x"])).collect()


def test_json_lines_infer_schema_and_set_aside_bad_lines(spark, scratch):
    folder = os.path.join(scratch, "people")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write('{"name": "Ann", "age": 30}\n{"name": " Bo", "age": null, "email": "b@x.test"}\n')
        f.write('{"name": "Cy", "address": {"city": "Oslo", "zip": "0150"}}\n{"name": "Dee", "ag\n')
        f.write('{"name": null, "age": 41}\n')
    people = tables.people_columns(load_json_table(spark, folder, f"{scratch}/t", f"{scratch}/bad"))
    assert [f.simpleString() for f in people.schema.fields] == [
        "name:string", "age:bigint", "email:string", "address:struct<city:string,zip:string>"]
    assert people.count() == 4
    assert spark.read.parquet(f"{scratch}/bad").count() == 1
    counts = {r["age"]: r["count"] for r in tables.age_counts(people).collect()}
    assert counts == {30: 1, None: 2, 41: 1}
    assert sorted((r["name"] or "", r["age2"]) for r in tables.age_plus(people).collect()
                  if r["age2"] is not None) == [("", 51), ("Ann", 40)]


def test_csv_files_each_with_a_header(spark, scratch):
    folder = os.path.join(scratch, "orders")
    os.makedirs(folder)
    for i, body in enumerate(['2,"F",10.50,2021-01-02\n1,O,,2020-05-06\n', '3,P,7.25,2022-12-31\n']):
        with open(os.path.join(folder, f"part-{i}.csv"), "w") as f:
            f.write("order_id,status,price,order_date\n" + body)
    orders = read_csv_with_header(spark, folder)
    assert [f.simpleString() for f in orders.schema.fields] == [
        "order_id:int", "status:string", "price:double", "order_date:date"]
    preview = [(r["order_id"], r["status"], r["price"]) for r in tables.preview_rows(orders, 2).collect()]
    assert preview == [(1, "O", None), (2, "F", 10.5)]
    assert orders.count() == 3
