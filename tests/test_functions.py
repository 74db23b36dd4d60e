"""Table-driven tests for the column expressions."""

import random
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from meterhouse.functions.amounts import format_amount, parse_amount
from meterhouse.functions.dates import (
    calendar_attributes,
    date_style,
    detect_lenient_format,
    parse_bill_date,
    recover_date,
)
from meterhouse.functions.fields import parse_id, quote, split_fields, unquote
from meterhouse.functions.text import strip
from meterhouse.functions.units import block_code
from meterhouse.operators.staging import create_local_dataframe
from meterhouse.plans.cleaning.bills import parse_amounts
from tests.compare import assert_matches_sql
from tests.tables import make_bill, write_landing_tables


def evaluate_expression(spark, expression, inputs, data_type="string") -> dict:
    df = create_local_dataframe(
        spark, [(value,) for value in inputs], f"value {data_type}"
    ).repartition(2)
    return dict(df.select("value", expression(F.col("value"))).collect())


def test_parse_amount(spark):
    valid_amounts = {
        "Rp. 12.500,00": 12500,
        "12.500,00": 12500,
        "-12.500,50": -12500.5,
        "Rp. -1.234,50": -1234.5,
        "1234.5": 1234.5,
        "1234.56": 1234.56,
        "12.500": 12500,
        "1.234.567": 1234567,
        "1.234.56": 1234.56,
        "5000000": 5000000,
        "Rp 500": 500,
        "RP500": 500,
        "12.3456": 12.3456,
        "1.2345.6789": 123456789,
        "12.": 12,
        "RP. 12.500": 12500,
        "-Rp500": -500,
        "1e5": 100000,
        "0,5": 0.5,
        ".50": 0.5,
        "\xa0Rp.\xa0906,38\t": 906.38,
    }
    invalid_amounts = [
        None,
        "",
        "rp 500",
        "Rusak",
        "meteran mati",
        "N/A",
        "Tanpa Catatan",
        "1,234,567",
        "abc",
        "RP. 5000",
        "-Rp 500",
        "12d",
        "1_000",
        "inf",
        "NaN",
        "1e999",
        "-1e999",
        "Rp 500,-",
        "١٢",
        ".",
        ",",
    ]
    expected = valid_amounts | dict.fromkeys(invalid_amounts)
    assert evaluate_expression(spark, parse_amount, expected) == expected


def test_parse_amounts_matches_sql_on_random_input(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        *"0123456789",
        *"....,,-+e ",
        "000",
        "Rp",
        "Rp. ",
        "RP",
        "\t",
        "\xa0",
        "\n",
        "😀",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in range(18_000)]
    bills = [
        make_bill(n, kwh=texts[n], water=texts[-n], service=f"Rp. {texts[n]}")
        for n in range(9000)
    ]
    landing_dir = write_landing_tables(tmp_path, raw_bills=bills)
    assert_matches_sql(parse_amounts(spark, landing_dir), "parse_amounts", landing_dir)


def test_formatted_amounts_round_trip(spark):
    rng = random.Random(6)
    amounts = [
        Decimal(rng.randint(-(10**n), 10**n)) / 100
        for n in range(15)
        for _ in range(40)
    ]
    parsed = evaluate_expression(
        spark, lambda a: parse_amount(format_amount(a, True)), amounts, "decimal(15,2)"
    )
    assert parsed == {amount: float(amount) for amount in amounts}


def test_parse_bill_date(spark):
    june_5 = date(2024, 6, 5)
    expected = {
        "2024-06-05": (june_5, "iso"),
        " 2024-06-05\t": (june_5, "iso"),
        "05/06/2024": (june_5, "day_first"),
        "5/6/2024": (june_5, "day_first"),
        "1678-01-01": (date(1678, 1, 1), "iso"),
    }
    expected |= dict.fromkeys([None, "", " \xa0"], (None, "missing"))
    invalid_dates = [
        "06/25/2024",
        "2024-13-01",
        "31/02/2024",
        "2024-06-05 10:30",
        "2262-01-01",
        "2024-6-5",
    ]
    expected |= dict.fromkeys(invalid_dates, (None, "unreadable"))

    def parse_with_style(text):
        return F.struct(parse_bill_date(text), date_style(text, parse_bill_date(text)))

    assert evaluate_expression(spark, parse_with_style, expected) == expected


def test_lenient_date_parsing(spark):
    expected = {
        "05-06-2024": (date(2024, 6, 5), "dashed"),
        "2024/06/05": (date(2024, 6, 5), "slashed"),
        "20240605": (date(2024, 6, 5), "compact"),
        "2024-06-05 23:59:59": (date(2024, 6, 5), "with_time"),
        "06/25/2024": (date(2024, 6, 25), "month_first"),
        "2024-13-01": (date(2024, 1, 13), "swapped_iso"),
        **dict.fromkeys(["30/02/2024", "2024-06-05 24:00", "99991231", "2024"]),
    }

    def parse_with_format(text):
        parsed_date = recover_date(text, detect_lenient_format(text))
        return F.when(
            parsed_date.isNotNull(), F.struct(parsed_date, detect_lenient_format(text))
        )

    assert evaluate_expression(spark, parse_with_format, expected) == expected


def test_calendar_attributes(spark):
    day = date(2024, 6, 20)
    attributes = evaluate_expression(
        spark, lambda d: F.struct(*calendar_attributes(d).values()), [day], "date"
    )
    assert attributes == {day: ("June", 6, "Q2", "2024-Q2", "Thursday", 2024)}


def test_strip_removes_unicode_whitespace(spark):
    whitespace = [
        chr(code)
        for code in range(0x3001)
        if chr(code).isspace() and not 27 < code < 32
    ]
    assert set(
        evaluate_expression(
            spark, strip, [f"{ws}{ws}a b{ws}" for ws in whitespace]
        ).values()
    ) == {"a b"}


def test_block_codes(spark):
    expected = {
        1: "Blok B-1",
        10: "Blok A-10",
        249: "Blok J-249",
        251: "Bizpark-1",
        300: "Bizpark-50",
        301: "Blok K-1",
        316: "Blok K-16",
        317: "Blok L-1",
        332: "Blok L-16",
        0: None,
        333: None,
        -(2**31): None,
        None: None,
    }
    assert evaluate_expression(spark, block_code, expected, "int") == expected


def test_split_and_unquote_csv_fields(spark):
    expected = {
        "": [""],
        'a,"b,c",,"say ""hi""",': ["a", "b,c", "", 'say "hi"', ""],
        '4"2, "x,y"': ['4"2', ' "x', 'y"'],
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
        "," * 50_000: [""] * 50_001,
        **dict.fromkeys(['"', 'a,"b', '"a"b', '"a""', '"a"b"']),
    }
    assert (
        evaluate_expression(
            spark, lambda t: F.transform(split_fields(t), unquote), expected
        )
        == expected
    )


def test_quoted_fields_round_trip(spark):
    texts = ["", '"', 'a,"b"', " é "]
    parsed = evaluate_expression(
        spark, lambda text: unquote(split_fields(quote(text))[0]), texts
    )
    assert parsed == {text: text for text in texts}


def test_parse_id(spark):
    expected = {" +12 ": 12, "-007": -7, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys([str(2**63), "1.0", "1e3", "\t1", "T-1", "", None])
    assert evaluate_expression(spark, parse_id, expected) == expected
