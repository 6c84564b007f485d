"""Tests for each feed's response decoding. All bodies, including malformed ones, are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from saverscope.sources.inputs import InputFolder
from saverscope.sources.responses import decode_responses
from tests.support import write_tables

REQUESTED_DATE = "2021-01-02"


def make_worldbank_page(*records: tuple[str, str], code: str = '"NG"') -> str:
    json_records = (
        f'{{"country":{{"id":{code}}},"date":{year},"value":{value}}}'
        for year, value in records
    )
    return f"[{{}},[{','.join(json_records)}]]"


# (feed, body, expected rejection reason or decoded values by period)
CASES = [
    (
        "fx_daily",
        '[{"date":"2020-12-30","rate":400},{"rate":"junk"}]',
        {REQUESTED_DATE: "400"},
    ),
    ("fx_daily", '[{"rate":"-1.0000005"}]', {REQUESTED_DATE: "-1.000001"}),
    (
        "fx_daily",
        '[{"rate":999999999999.9999994}]',
        {REQUESTED_DATE: "999999999999.999999"},
    ),
    ("fx_daily", '[{"rate":999999999999.9999995}]', "bad_value"),
    ("fx_daily", '[{"rate":1.25E-5}]', {REQUESTED_DATE: "0.000013"}),
    (
        "fx_daily",
        '[{"rate":1.23456789012345678e11}]',
        {REQUESTED_DATE: "123456789012.345678"},
    ),
    (
        "fx_daily",
        '[{"rate":9.99999999999999999e11 }]',
        {REQUESTED_DATE: "999999999999.999999"},
    ),
    ("fx_daily", f'[{{"rate":-1.0000004{"9" * 34}}}]', {REQUESTED_DATE: "-1"}),
    (
        "fx_daily",
        r'[{"note":"\" 1e5, \\","other":-0.0e1,"rate":2E+1}]',
        {REQUESTED_DATE: "20"},
    ),
    ("fx_daily", '[{"rate":01e1}]', "malformed_body"),
    ("fx_daily", '[{1e1:2,"rate":1}]', "malformed_body"),
    ("fx_daily", '[{"rate":1e1,"cut":"' + '\\"' * 50_000, "malformed_body"),
    ("fx_daily", '[{"rate":1.5},{"a":1,"a":2}]', {REQUESTED_DATE: "1.5"}),
    ("fx_daily", '[{"rate":1,"rate":2}]', {REQUESTED_DATE: "2"}),
    ("fx_daily", '[{"rate":"1e-999999999"}]', "bad_value"),
    ("fx_daily", '[{"rate":"NaN"}]', "bad_value"),
    ("fx_daily", '[{"rate":"1,5"}]', "bad_value"),
    ("fx_daily", '[{"Rate":1}]', "bad_value"),
    ("fx_daily", "[]", {}),
    ("fx_daily", '{"rate":1}', "malformed_body"),
    ("fx_daily", "[{'rate':1}]", "malformed_body"),
    ("fx_daily", '[{"rate":1}][{"rate":2}]', "malformed_body"),
    ("fx_daily", '[{"rate":1}],[{"rate":2}]', "malformed_body"),
    ("fx_daily", '[{"rate":1}]]', "malformed_body"),
    ("fx_daily", "[" * 5000, "malformed_body"),
    ("fx_daily", " ", "malformed_body"),
    ("fx_daily", None, "malformed_body"),
    ("fx_range", '[{"date":"2020-12-30","rate":400}]', {"2020-12-30": "400"}),
    ("fx_range", '[{"date":"2020-12-30T00:00","rate":1}]', "bad_period"),
    ("fx_range", '[{"date":"2021-02-29","rate":1}]', "bad_period"),
    ("fx_range", '[{"date":"2020-12-30\\n","rate":1}]', "bad_period"),
    (
        "fx_range",
        '[{"date":"2020-12-30","rate":1},{"date":"2020-12-30","rate":1}]',
        "repeated_key",
    ),
    (
        "index_daily",
        '{"success":true,"history":[{"date":"2021-01-02","value":0}]}',
        {REQUESTED_DATE: "0"},
    ),
    ("index_daily", '{"success":false,"history":[{"date":"junk"}]}', {}),
    ("index_range", '{"success":true,"history":null}', {}),
    ("index_range", '{"success":true,"history":{}}', "malformed_body"),
    ("index_range", "[]", "malformed_body"),
    (
        "gold_daily",
        '{"price_close":0.0,"close":1780,"price":1}',
        {REQUESTED_DATE: "1780"},
    ),
    ("gold_daily", '{"price_close":"0","close":1780}', {REQUESTED_DATE: "0"}),
    ("gold_daily", '{"price_close":0.001,"close":1780}', {REQUESTED_DATE: "0"}),
    ("gold_daily", '{"price_close":0e5,"close":1.78e3}', {REQUESTED_DATE: "1780"}),
    ("gold_daily", '{"price":1780,"ts":1,"ts":2}', {REQUESTED_DATE: "1780"}),
    ("gold_daily", '{"price":0}', {REQUESTED_DATE: "0"}),
    (
        "gold_daily",
        '{"meta":{"error":1},"price":1780.005}',
        {REQUESTED_DATE: "1780.01"},
    ),
    ("gold_daily", '{"error":null,"price":1780}', {}),
    ("gold_daily", '{"close":0}', {}),
    ("gold_daily", '{"close":"n/a","price":1780}', "bad_value"),
    (
        "gold_csv",
        "Date,Open,Close\n2020-11-30,,7\n2020-12-01,8,\n2020-12-02",
        {"2020-11-30": "7"},
    ),
    (
        "gold_csv",
        '\ufeff"Close",Note,Date\r\n\r\n"1",5" bar,2020-11-30\r\n',
        {"2020-11-30": "1"},
    ),
    ("gold_csv", '\nNote,Date,Close\n"a,\n""b""",2020-11-30,2', {"2020-11-30": "2"}),
    (
        "gold_csv",
        f'Note,Date,Close\n"{"x," * 50_000}",2020-11-30,3',
        {"2020-11-30": "3"},
    ),
    ("gold_csv", "Date,Close", {}),
    ("gold_csv", "Date,Close\n2020-11-30,closed", "bad_value"),
    ("gold_csv", "date,Close\n2020-11-30,1", "malformed_body"),
    ("gold_csv", "", "malformed_body"),
    (
        "inflation",
        make_worldbank_page(('"2020"', "13.2"), ('"junk"', "null")),
        {"2020": "13.2"},
    ),
    (
        "inflation",
        make_worldbank_page(("2020", "1234.123456789012345")),
        {"2020": "1234.12345678901235"},
    ),
    ("inflation", make_worldbank_page(('"2020"', "10000")), "bad_value"),
    ("inflation", make_worldbank_page(('"2020.5"', "1")), "bad_period"),
    ("inflation", make_worldbank_page(("2020", "1"), code='{"a":1}'), "missing_code"),
    ("inflation", make_worldbank_page(("2020", "1"), code='["NG"]'), "missing_code"),
    ("inflation", make_worldbank_page(("2020", "1"), code="true"), "missing_code"),
    (
        "inflation",
        make_worldbank_page(("2020", "1.234567890123456789e3")),
        {"2020": "1234.56789012345679"},
    ),
    ("deposit", make_worldbank_page(('"2020"', "1"), ('"02020"', "1")), "repeated_key"),
    ("deposit", "[{},null]", {}),
    ("deposit", '[{},"none"]', "malformed_body"),
]


@pytest.fixture(scope="module")
def decoded(spark, tmp_path_factory):
    request = {
        "base": "USD",
        "quote": "NGN",
        "country": "NG",
        "request_date": REQUESTED_DATE,
        "status": 200,
    }
    raw_responses = [
        {**request, "feed": feed, "body": body, "fetched_at": REQUESTED_DATE}
        for feed, body, _ in CASES
    ]
    input_dir = write_tables(
        tmp_path_factory.mktemp("responses"), feed_responses=raw_responses
    )
    return (
        decode_responses(InputFolder(spark, input_dir).read("feed_responses"))
        .orderBy(1)
        .collect()
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_body_is_decoded_or_rejected(decoded, number):
    response = decoded[number]
    expected = CASES[number][2]
    if isinstance(expected, str):
        assert (response.outcome, response.reason) == ("rejected", expected)
    else:
        assert response.outcome == ("accepted" if expected else "empty")
        values = {entry.period: entry.value for entry in response.entries}
        assert values == {period: Decimal(value) for period, value in expected.items()}
