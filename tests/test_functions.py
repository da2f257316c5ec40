"""Tests for cell parsers, measures and checksums."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from tests.support import settings
from touchline.frames import create_report_df
from touchline.functions import cells, dates, literal, measures


def evaluate_expression(
    spark, expression: str, inputs, data_type: str = "string"
) -> dict:
    df = create_report_df(spark, {"x": data_type}, [(value,) for value in inputs])
    return dict(df.selectExpr("x", expression).collect())


INTEGER_CASES = {
    **{
        "12": 12,
        " +12 ": 12,
        "0012": 12,
        "0": 0,
        "-0": 0,
        "12.5": 13,
        "-12.5": -13,
        "12.49": 12,
        "\t7\r\n": 7,
    },
    **{"2147483648": 2**31, "999999999999999.5": 10**15, "1." + "4" + "9" * 60: 1},
    **dict.fromkeys(
        [
            None,
            "",
            " ",
            "1.",
            ".5",
            "1e3",
            "1,5",
            "７",
            "+",
            "1 2",
            "0" * 16,
            "7\x00",
            "\x017",
            "7\u2028",
            "7\u00a0",
            "7d",
        ]
    ),
}
AMOUNT_CASES = {
    **{
        "1.": Decimal(1),
        ".5": Decimal("0.5"),
        "0.005": Decimal("0.01"),
        "-0": Decimal(0),
        "0.004" + "9" * 40: Decimal(0),
    },
    **{"999999999999.994": Decimal("999999999999.99")},
    **dict.fromkeys(
        [
            "-0.001",
            "-0." + "0" * 40 + "1",
            "999999999999.995",
            "1000000000000",
            ".",
            "NaN",
            "€1.5m",
        ]
    ),
}
DATE_CASES = {
    **dict.fromkeys(
        [
            "2024-02-05",
            " 2024-02-05T18:00Z",
            "2024/02/05",
            "5/2/2024",
            "05-02-2024\n18:30",
            "2024-02-051",
            "5/2/20249",
        ],
        date(2024, 2, 5),
    ),
    **{
        "0001-01-01": date(1, 1, 1),
        "10/10/1582": date(1582, 10, 10),
        "9999-12-31": date(9999, 12, 31),
    },
    **dict.fromkeys(
        [
            "2023-02-29",
            "12/31/2021",
            "2022-3-7",
            "0000-01-01",
            "1/1/0000",
            "2024-02/05",
            "5/2-2024",
            "\t2024-02-05",
        ]
    ),
}
LABEL_CASES = {
    " a ": "a",
    "NA": "NA",
    "\t": "\t",
    "\u00a0": "\u00a0",
    **dict.fromkeys([None, "", "   "], "Desconocido"),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (cells.parse_integer("x"), INTEGER_CASES),
        (cells.to_money(cells.number("x")), AMOUNT_CASES),
        (cells.parse_date("x"), DATE_CASES),
        (cells.clean_label("x"), LABEL_CASES),
    ],
    ids=["integer", "money", "date", "label"],
)
def test_cell_parsers_return_documented_values(spark, expression, expected, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(spark, expression, expected) == expected


def test_parse_integer_matches_python_on_random_text(spark):
    rng = random.Random(5)
    texts = {
        "".join(rng.choices("0015599+-. \t\x1f", k=rng.randrange(12)))
        for _ in range(6000)
    }

    def parse_integer_reference(text: str) -> int | None:
        if not re.fullmatch(r"[ \t]*[+-]?[0-9]{1,15}(\.[0-9]+)?[ \t]*", text):
            return None
        with localcontext(rounding=ROUND_HALF_UP):
            return int(Decimal(text).to_integral_value())

    assert evaluate_expression(spark, cells.parse_integer("x"), texts) == {
        text: parse_integer_reference(text) for text in texts
    }


def test_literal_escapes_quotes_and_backslashes(spark):
    text = "it's \\d '' \\"
    assert spark.sql(
        f"SELECT {literal(text)}, {literal(None)}, {literal(True)}"
    ).first() == (text, None, True)


def test_minutes_map_to_slot_labels(spark):
    expected = {
        0: "0-14",
        14: "0-14",
        15: "15-29",
        89: "75-89",
        90: "90+",
        130: "90+",
        None: "unknown",
    }
    assert (
        evaluate_expression(
            spark, measures.slot_label(measures.minute_to_slot("x")), expected, "int"
        )
        == expected
    )


def test_season_starts_on_july_first(spark):
    days = [date(2023, 6, 30), date(2023, 7, 1)]
    assert evaluate_expression(
        spark, dates.date_key_to_season(dates.to_date_key("x")), days, "date"
    ) == dict(zip(days, [2022, 2023]))
    assert evaluate_expression(
        spark, dates.date_key_to_date(dates.to_date_key("x")), days, "date"
    ) == dict(zip(days, days))


def test_ratios_round_half_up(spark):
    expected = {2000: Decimal("1.001"), 3: Decimal("667.000"), 0: None}
    assert (
        evaluate_expression(
            spark, measures.rounded_ratio("2001", "x", 9, 3), expected, "int"
        )
        == expected
    )
