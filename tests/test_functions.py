"""Test column functions against examples and Python references. All contact data is synthetic."""

import math
import random
import re
import unicodedata
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, struct

from ferrylane.functions import contacts, json_values, money, temporal, text
from ferrylane.functions.sql_names import SQL_FUNCTIONS, register_sql_functions
from ferrylane.operators.frames import alias_columns
from tests import awkward_tables
from tests.support import settings, parse_strict_json


@pytest.fixture
def apply(frame):
    """Return a helper that applies a column function to values and collects the results."""

    def evaluate(function, values, data_type="string"):
        df = frame(f"value {data_type}", *((value,) for value in values))
        return df.select(function(col("value"))).toArrow().column(0).to_pylist()

    return evaluate


EXAMPLES = [
    (
        text.word_count,
        {None: None, "  ": 0, "a": 1, " a \t b ": 2, "a\n": 2, "a\xa0b": 1},
    ),
    (text.shape, {"Ab-12 é": "AA-99 é", None: None}),
    (text.is_blank, {None: True, "": True, "  ": True, "\t": False}),
    (text.chars_above, {"ÿ": 0, "Āa😀": 2}),
    (text.folded, {" ΟΔΟΣ ": "οδος", "İ": "İ".lower(), "\tA": "\ta"}),
    (
        contacts.valid_email,
        {" A@B.Example ": "a@b.example", "a@b.example\n": None, "a@b": None},
    ),
    (
        contacts.strict_phone,
        {
            "(555) 010-0000": "+15550100000",
            "+999 1234 5678": "+99912345678",
            "064/0100000": None,
        },
    ),
    (
        contacts.lenient_phone,
        {
            "00 999 12345678": "+99912345678",
            "1 555 010 0000": "+15550100000",
            "010 0000": None,
        },
    ),
    (money.parse_quantity, {" 007 ": 7, "-1": None, "1234567890": None, "٣": None}),
    (
        money.parse_cents,
        {"7,5": 750, " 0.29 ": 29, "12": 1200, "1.234": None, "1\n": None},
    ),
    (
        money.parse_amount,
        {
            "1.234,565": Decimal("1234.57"),
            "-1.234": Decimal("-1.23"),
            "1" * 11: None,
            " 1": None,
        },
    ),
    (
        temporal.parse_shop_date,
        {
            "29.02.2020": date(2020, 2, 29),
            "29.02.2021": None,
            "today": None,
            "0000-01-01": None,
        },
    ),
]


@pytest.mark.parametrize(
    ("function", "cases"), EXAMPLES, ids=[f.__name__ for f, _ in EXAMPLES]
)
def test_column_functions_return_expected_values(apply, function, cases):
    assert apply(function, cases) == list(cases.values())


def test_parse_boolean_returns_null_for_unknown_values(apply):
    flags = apply(
        lambda v: text.parse_boolean(v, ["a", "yes"], ["i"]), [" Yes", "I", "?", None]
    )
    assert flags == [True, False, None, None]


def test_parse_address_matches_shortest_street(apply):
    values = ["A, B, 0123 C, 45678 D", "nowhere"]
    assert apply(
        lambda v: struct(*alias_columns(contacts.parse_address(v))), values
    ) == [
        {"street": "A, B", "zip": "0123", "city": "C, 45678 D"},
        {"street": None, "zip": None, "city": None},
    ]


def test_accents_are_removed_by_decomposition_only(apply):
    values = ["plain", "crème", "cre\u0300me", "øß", "ȭ", "한", "ᾂй"]
    decomposed = (unicodedata.normalize("NFD", value) for value in values)
    expected = [
        "".join(c for c in v if unicodedata.category(c)[0] != "M") for v in decomposed
    ]
    assert apply(text.without_accents, [*values, None]) == [*expected, None]


def test_float_to_money_matches_decimal_rounding_near_half_cents(apply):
    rng = random.Random(1)
    values = list(awkward_tables.FLOATS)
    for _ in range(300):
        half_cent = (rng.randrange(10 ** rng.randint(0, 12)) + 0.5) / 100
        sign = rng.choice([1, -1])
        values += [
            sign * (half_cent - ulps * math.ulp(half_cent)) for ulps in range(40)
        ]

    def compute_expected(value):
        if not abs(value) < 1e11:
            return None
        amount = Decimal(f"{value:.15g}").quantize(Decimal("0.01"), ROUND_HALF_UP)
        return amount if abs(amount) < 10**10 else None

    assert apply(money.float_to_money, values, "double") == list(
        map(compute_expected, values)
    )


def test_float_to_cents_rounds_instead_of_truncating(apply):
    values = [0.29, 0.57, 1.15, 0.125, 0.375, -0.29, 1e17, float("nan")]
    assert apply(money.float_to_cents, values, "double") == [
        29,
        57,
        115,
        12,
        38,
        -29,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "zone", ["Europe/Belgrade", "America/New_York", "Australia/Lord_Howe"]
)
def test_parse_local_timestamp_matches_zoneinfo_for_full_year(spark, apply, zone):
    times = [
        datetime(2024, 1, 1, microsecond=1) + timedelta(minutes=15 * n)
        for n in range(35_000)
    ]

    def compute_expected(time):
        before, after = (
            time.replace(tzinfo=ZoneInfo(zone), fold=n).utcoffset() for n in (0, 1)
        )
        offset = min(before, after)
        kind = (
            "normal"
            if before == after
            else "ambiguous" if before > after else "skipped"
        )
        instant = (time - offset).replace(tzinfo=timezone.utc)
        minutes = offset / timedelta(minutes=1)
        return {"instant": instant, "time_kind": kind, "offset_minutes": minutes}

    def parse_to_struct(column):
        return struct(*alias_columns(temporal.parse_local_timestamp(column, zone)))

    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        assert apply(parse_to_struct, times, "timestamp_ntz") == list(
            map(compute_expected, times)
        )


def test_json_parsing_is_strict_and_round_trips(frame):
    rng = random.Random(2)
    texts = [document for document in awkward_tables.DOCUMENTS if document]
    # Add deliberately corrupted copies of the synthetic documents.
    for document in rng.choices(texts, k=2000):
        pos = rng.randrange(len(document))
        texts.append(
            document[:pos] + rng.choice('",:[]{}0-.e\\ ') + document[pos + pos % 2 :]
        )
    parsed_df = json_values.with_parsed_json(
        frame("text string", *zip(texts)), "text", "document"
    )
    for original, serialized in parsed_df.select(
        "text", json_values.to_json_text("document")
    ).collect():
        assert parse_strict_json(serialized) == parse_strict_json(original), original


def test_parses_valid_json_exceeding_parser_limits(spark, frame):
    nested_json = '[{"a":' * 3000 + "1.50" + "}]" * 3000
    key = "é" * 50_001
    texts = [
        f'{{"type":"x","deep":{nested_json}}}',
        f'{{"type":"y","{key}":0,"type":"x","{key}":{{"{key}":1e2}}}}',
        f'{{"type":"x","deep":{nested_json.replace("1.50", "01")}}}',
        "[" * 3000,
    ]
    parsed_df = json_values.with_parsed_json(
        frame("text string", *zip(texts)), "text", "document"
    )
    nested_row, long_key_row, *malformed_rows = parsed_df.select(
        json_values.as_string(json_values.value_at("document", "$.type")),
        json_values.member_keys(json_values.members_except("document", ["type"])),
        json_values.to_json_text(json_values.members_except("document", ["type"])),
    ).collect()
    assert nested_row == ("x", ["deep"], f'{{"deep":{nested_json}}}')
    assert (*long_key_row[:2], parse_strict_json(long_key_row[2])) == (
        "x",
        [key],
        [{key: {key: ("1e2",)}}],
    )
    assert malformed_rows == [(None, None, None)] * 2
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_sql_functions_match_column_functions(spark, frame):
    register_sql_functions(spark)
    pools = ("NAMES", "EMAILS", "PHONES", "ADDRESSES", "DATES", "PRICES", "AMOUNTS")
    df = frame(
        "text string", *((v,) for pool in pools for v in getattr(awkward_tables, pool))
    )
    sql_df = df.selectExpr(*(f"{name}(text)" for name in SQL_FUNCTIONS))
    column_api_df = df.select(
        *(function(col("text")) for function in SQL_FUNCTIONS.values())
    )
    assert sql_df.collect() == column_api_df.collect()
