"""Strict decoding of topic messages and clean-up of the report form.

All message values below are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from stormtally.functions.messages import decode_incidents, decode_reports, rejected
from stormtally.plans.feed import normalize_reports

MSG = "seq bigint, arrived_at timestamp, value string"


def _msgs(spark, values, station=None):
    rows = [(i, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, MSG)
    return df.withColumn("station", F.lit(station)) if station else df


def test_incident_reject_reasons(spark):
    values = ['{"id":"1","date":"d","primaryType":"T","locationDescription":"L"}', '{"id":"2"}',
              None, "{bad", "[1,2]", '"text"', '{"id":"3","extra":1}', '{"id":3}', '{"id":{"a":"b"}}',
              '{"id":null,"date":null}', '{"id":"4","date":"2024-01-01T00:00:00.000","primaryType":"T"']
    df = _msgs(spark, values)
    ok = {r.seq: r for r in decode_incidents(df).collect()}
    assert sorted(ok) == [0, 1, 9]
    assert ok[1].crime_date is None and ok[1].location_description is None
    reasons = {r.seq: r.reason for r in rejected(df, "incident").collect()}
    assert reasons == {2: "null", 3: "not_json", 4: "not_json", 5: "not_json", 6: "unknown_field",
                       7: "bad_type", 8: "bad_type", 10: "not_json"}


def test_incident_texts_in_every_layout(spark):
    full = '{"id":"1","date":"d","primaryType":"T","locationDescription":"L, {M}"}'
    good = {full: ("1", "d", "T", "L, {M}"), full.replace(":", ": ").replace('",', '", '): ("1", "d", "T", "L, {M}"),
            '{"locationDescription":"L","id":"1"}': ("1", None, None, "L"), '{"date":null,"primaryType":""}': (None, None, "", None),
            "{}": (None,) * 4, ' {"id" : "1"} ': ("1", None, None, None), r'{"id":"\"\u00e9\n","date":"é"}': ('"é\n', "é", None, None),
            '{"id":"%s"}' % ("9" * 20_000): ("9" * 20_000, None, None, None)}
    bad = ['{"id":"1","id":"2"}', '{"id":"1""date":"d"}', '{"id":"1",}', '{,"id":"1"}', '{"id":"1"', '{"id":"a\tb"}', '{"id":nul}',
           '{"id":"1","date":5}', '{"id":"1","ID":"2"}', "", "null"]
    rows = decode_incidents(_msgs(spark, [*good, *bad])).drop("arrived_at").collect()
    assert {r.seq: tuple(r)[1:] for r in rows} == dict(enumerate(good.values()))


def test_filters_do_not_parse_incidents_again(spark):
    rows = decode_incidents(_msgs(spark, ["{}"])).where("crime_date > 'a' AND id > '1'").select("id", "crime_date")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("json_tuple(") == 1 and "from_json" not in plan


def test_report_measures_and_flags(spark):
    values = ['{"temperature":"55.1","visibility":2,"clear":true,"fog":false,"rain":true}',
              '{"temperature":null,"visibility":1e1,"snow":"true"}',
              '{"temperature":75,"visibility":10.5,"clear":false,"wind":3}']
    df = _msgs(spark, values, station="1")
    rows = {r.seq: r for r in decode_reports(df).collect()}
    assert sorted(rows) == [0, 1]
    assert rows[0].temperature is None and rows[0].visibility == 2.0 and rows[0].rain and not rows[0].clear
    assert rows[1].visibility == 10.0 and rows[1].snow is False and rows[1].clear is True
    assert [r.reason for r in rejected(df, "report").collect()] == ["unknown_field"]


def test_normalize_submissions(spark):
    cols = "submission_id bigint, submitted_at timestamp, temperature string, visibility string, " \
           "fog string, rain string, snow string, hail string, thunder string, tornado string"
    rows = [(1, None, "12.5", " 1e2 ", "1", "0", "", None, " ", "off"),
            (2, None, "", "abc", None, None, None, None, None, None),
            (3, None, "75,5", "NaN", "on", None, None, None, None, None),
            (4, None, "１２", "Infinity", None, None, None, None, None, None)]
    got = {r.submission_id: r for r in normalize_reports(spark.createDataFrame(rows, cols)).collect()}
    assert (got[1].temperature, got[1].visibility) == (12.5, 100.0)
    assert (got[1].fog, got[1].rain, got[1].snow, got[1].hail, got[1].thunder, got[1].tornado) == \
        (True, True, False, False, True, True)
    assert got[1].clear is False
    assert got[2].temperature is None and got[2].visibility is None and got[2].clear is True
    assert got[3].temperature is None and got[3].visibility is None and got[3].fog is True
    assert got[4].temperature is None and got[4].visibility is None
