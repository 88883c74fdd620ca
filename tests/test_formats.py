"""Alert JSON: encoding, decoding and the round trip."""

import datetime as dt

from reelflow.operators.anomalies import encode_alerts
from reelflow.operators.feed import decode_alert_records, decode_alert_values
from reelflow.schemas import ALERT

D = dt.datetime


def test_encoding_layout(spark):
    rows = [
        (D(2024, 1, 5), D(2024, 1, 6), 'Ça "va"', 17, 2, 4.0),
        (D(2024, 1, 5), D(2024, 1, 12), None, 3, 3, 4.857142857142857),
    ]
    got = [r.value for r in encode_alerts(spark.createDataFrame(rows, ALERT)).collect()]
    assert got == [
        '{"period_start":"2024-01-05T00:00:00.000Z","period_end":"2024-01-06T00:00:00.000Z",'
        '"title":"Ça \\"va\\"","movie_id":17,"rating_count":2,"avg_rating":4.0}',
        '{"period_start":"2024-01-05T00:00:00.000Z","period_end":"2024-01-12T00:00:00.000Z",'
        '"movie_id":3,"rating_count":3,"avg_rating":4.857142857142857}',
    ]


def test_round_trip(spark):
    rows = [(D(2024, 1, 5), D(2024, 1, 6), "Alpha", 1, 2, 1 / 3), (D(1999, 12, 31), D(2000, 1, 1), None, 2, 9, 5.0)]
    df = spark.createDataFrame(rows, ALERT)
    back = decode_alert_values(encode_alerts(df)).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows, key=lambda r: r[0])


def test_decoding_is_field_by_field(spark):
    # Made-up alert messages, some deliberately cut off or mistyped.
    values = [
        '{"period_start":"2024-01-05T00:00:00.000Z","period_end":"bad","title":5,"movie_id":"17",'
        '"rating_count":2.0,"avg_rating":4,"extra":true}',
        '{"period_start":"2024-01-05T00:00:00.000Z","movie_id":17',
        '[1, 2]',
        '{"title":null,"movie_id":17,"rating_count":3,"avg_rating":2.5}',
    ]
    rows = [(None, v.encode(), "t", 0, i, D(2026, 1, 1), 0) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                          "timestamp timestamp, timestampType int")
    got = [tuple(r)[2:] for r in decode_alert_records(records).orderBy("offset").collect()]
    assert got == [
        (D(2024, 1, 5), None, None, None, None, 4.0),
        (None,) * 6,
        (None,) * 6,
        (None, None, None, 17, 3, 2.5),
    ]


def test_any_iso_instant_is_read(spark):
    # Made-up alert messages with other ways of writing the same instants.
    values = [
        '{"period_start":"2024-01-05T00:00:00Z","period_end":"2024-01-06T02:00:00+02:00","movie_id":1}',
        '{"period_start":"2024-01-05T00:00:00.123456Z","period_end":"2024-13-01T00:00:00Z","movie_id":2}',
    ]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [(r.period_start, r.period_end, r.movie_id) for r in decode_alert_values(df).collect()]
    assert got == [
        (D(2024, 1, 5), D(2024, 1, 6), 1),
        (D(2024, 1, 5, 0, 0, 0, 123456), None, 2),
    ]


def test_fields_of_another_json_type_are_null(spark):
    # Made-up messages: numbers and short dates as instants, text as a mean, text behind the object.
    good = '"period_end":"2024-01-05T00:00:00.000Z"'
    values = [
        ('{"period_start":1704412800,' + good + '}', False, True, None),
        ('{"period_start":"2024",' + good + '}', False, True, None),
        ('{"period_start":"2024-01-05",' + good + ',"avg_rating":"NaN"}', False, True, None),
        ('{"period_start":"2024-01-05T00:00:00Z",' + good + ',"avg_rating":3}', True, True, 3.0),
        ('{"period_start":"2024-01-05T01:00:00+01:00","avg_rating":2.5}', True, False, 2.5),
        ('{' + good + '} x', False, False, None), ('{' + good + '},0', False, False, None), ('7', False, False, None),
    ]
    df = spark.createDataFrame([(i, v[0]) for i, v in enumerate(values)], "i int, value string").orderBy("i")
    got = [(r.period_start is not None, r.period_end is not None, r.avg_rating) for r in decode_alert_values(df).collect()]
    assert got == [v[1:] for v in values]
