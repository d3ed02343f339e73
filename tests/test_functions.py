"""Tests for column expressions against known values and Python reference implementations."""

import hashlib
import random
import re
import sys
import unicodedata
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit

from deedflow.functions import dates, display, numbers, parsing, places, text


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input, or tuple of inputs, to its expected value."""

    def assert_cases(expression, cases: dict) -> None:
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        columns = {
            f"c{index}": list(values) for index, values in enumerate(zip(*inputs))
        }
        df = spark.createDataFrame(pa.table(columns)).select(
            expression(*map(col, columns))
        )
        assert dict(zip(cases, df.toArrow()[0].to_pylist(), strict=True)) == cases

    return assert_cases


def test_decimal_parsing_rounds_half_away_from_zero(check):
    cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.004": "0",
        "1e3": "1000",
        " +.5\t": "0.5",
    }
    cases |= {
        "7.": "7",
        "12E-0001": "1.2",
        "0e50": "0",
        "1e-99999999": "0",
        "9" * 16: "9" * 16,
    }
    check(
        lambda value: parsing.parse_as(value, "decimal(18,2)"),
        {raw_value: Decimal(value) for raw_value, value in cases.items()},
    )


def test_malformed_or_overflowing_decimals_parse_to_null(check):
    malformed = [
        "1.234,56",
        "1_000",
        "",
        ".",
        "e5",
        "NaN",
        "Infinity",
        "1d",
        "١٢",
        "\x001",
        "\u00a01",
    ]
    overflowing = ["1e16", "9999999999999999.995", "1e99999999", "9" * 5000]
    check(
        lambda value: parsing.parse_as(value, "decimal(18,2)"),
        dict.fromkeys([*malformed, *overflowing, None]),
    )


def test_decimal_parsing_matches_python_on_random_strings(check):
    def reference_parse(raw_value: str) -> Decimal | None:
        try:
            value = Decimal(raw_value).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return value if abs(value) < 10_000 else None

    rng = random.Random(3)
    raw_values = [
        "".join(rng.choices("00001559..eE-+ ", k=size)) for size in [*range(9)] * 3000
    ]
    check(
        lambda value: parsing.parse_as(value, "decimal(10,6)"),
        {raw_value: reference_parse(raw_value) for raw_value in raw_values},
    )


def test_years_round_to_integers(check):
    cases = {"1998.0": 1998, "1998.5": 1999, "2e3": 2000, "x": None, "2147483648": None}
    check(parsing.parse_integer, cases)


def test_parse_date_requires_complete_year_first_dates(check):
    valid = [
        "2026-01-05 00:00:00",
        "2026/01/05",
        "2026-1-5",
        " 2026-01-05T23:59:59.25\n",
    ]
    invalid = [
        "05/01/2026",
        "2026-01",
        "2026",
        "46037",
        "2026-02-30",
        "2026-01/05",
        "2026-01-05 10:00",
    ]
    check(
        parsing.parse_date,
        dict.fromkeys(valid, date(2026, 1, 5)) | dict.fromkeys(invalid),
    )


def test_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="boolean"):
        parsing.parse_as(lit("1"), "boolean")


def test_safe_ratio_rounds_binary_float_value(check):
    cases = {
        (2.01, 2.0): 1.0,
        (100.0, 0.0): None,
        (100.0, -4.0): -25.0,
        (0.01, 50.0): 0.0,
    }
    check(numbers.safe_ratio, cases | {(1.0, None): None, (-1.0, 8.0): -0.13})


def test_percent_change(check):
    cases = {(892500, 850000): 5.0, (875000, 892500): -1.9608, (8650, 8200): 5.4878}
    check(
        numbers.percent_change,
        cases | {(8500, 8650): -1.7341, (5, 0): None, (None, 5): None},
    )


def test_whitespace_constants_match_unicode():
    characters = [chr(code) for code in range(sys.maxunicode + 1)]
    assert set(text.WHITE_SPACE) == {c for c in characters if c.isspace()}
    assert set(text.SPACE_SEPARATORS) == {
        c for c in characters if unicodedata.category(c) == "Zs"
    }


def test_clean_cell_trims_all_whitespace_and_trim_spaces_only_spaces(check):
    check(
        text.clean_cell,
        {"\x1c\u3000a \n b\u2029": "a \n b", " \t": None, "\u200b": "\u200b"},
    )
    check(text.trim_spaces, {"\u00a0 a\t ": "a\t", " ": "", None: None})


def test_split_code_label(check):
    cases = {
        "1.Compra": ["1", "Compra"],
        "012. \tPermuta": ["012", "Permuta"],
        "8.": ["8", ""],
    }
    cases |= {"1.2.X": ["1", "2.X"], "Outros": ["", "Outros"], None: [None, None]}
    check(lambda value: array(*text.split_code_label(value)), cases)


def test_surrogate_key_treats_null_as_empty_string(check):
    expected = hashlib.md5("|ç".encode()).hexdigest()
    check(
        lambda *_: text.surrogate_key("c0", "c1"),
        {(None, "ç"): expected, ("", "ç"): expected},
    )


def test_postal_key(check):
    cases = {"3423000": "03423000", "03423-000": "03423000", "123456789": "12345678"}
    check(places.postal_key, cases | {"03.423-000": "03423-00", None: "00000000"})
    check(
        lambda code: places.postal_key(code, all_matches=True),
        {"03.423-000": "03423000"},
    )


def test_default_place_normalization_replaces_only_first_matches(check):
    cases = {
        "Jd Morumbi": "JARDIM MORUMBI",
        "v madalena": "VILA MADALENA",
        "Pq São Lucas": "PARQUE SAO LUCAS",
        "Aclimação": "ACLIMACAO",
        "ACLIMAÇÃO": "ACLIMAÇAO",
        "JD A JD B JARD": "JARDIM A JD B JARDIM",
        "VL  NOVA  YORK": "VILA NOVA  YORK",
        "JD. ANGELA": "JARDIM. ANGELA",
        "CHÚ V_ V2 CHACARA": "CHACARAÚ V_ V2 CHACARA",
        "\u00a0 ": "DESCONHECIDO",
        None: "DESCONHECIDO",
    }
    check(places.normalize_place, cases)


@pytest.mark.parametrize("all_matches", [False, True])
def test_expand_abbreviations_matches_sequential_regex_substitution(check, all_matches):
    rng = random.Random(7)
    tokens = [
        *places.ABBREVIATIONS,
        " ",
        " ",
        ".",
        "Ç",
        "\n",
        "_",
        "1",
        "LONGWORD",
        "😀",
    ]

    def reference_expand(name: str) -> str:
        for abbr, full in places.ABBREVIATIONS.items():
            name = re.sub(
                rf"\b{abbr}\b", full, name, count=int(not all_matches), flags=re.ASCII
            )
        return name

    names = [
        "".join(rng.choices(tokens, k=size)) for size in [*range(12)] * 150 + [9000]
    ]
    names.append("LONGWORD " * 9000)
    check(
        lambda name: places.expand_abbreviations(name, all_matches),
        {name: reference_expand(name) for name in names},
    )


def test_complete_place_normalization_ignores_case_accents_and_whitespace(check):
    expected = "JARDIM SAUDE JARDIM CACA"
    variants = [
        "JD SAÚDE JD CAÇA",
        " jard\u00a0Sau\u0301de \t jd\u2028caça\n",
        expected,
    ]
    check(
        lambda name: places.normalize_place(name, complete=True),
        dict.fromkeys(variants, expected)
        | dict.fromkeys([None, "\u0301"], "DESCONHECIDO")
        | {"\0á": "\0A", "\0é": "\0E"},
    )


def test_parses_filing_month_from_sheet_name(check):
    invalid_cases = dict.fromkeys(["RET-2026", "jan-2026", "JAN-2026\n", "JAN-26", ""])
    check(
        dates.filing_month_number,
        {"JAN-2026": 24313, "DEZ-2025": 24312} | invalid_cases,
    )
    check(dates.month_number, {"2026-01": 24313, "0001-12": 24})


def test_seconds_between_rounds_down(check):
    noon = datetime(2026, 1, 1, 12, tzinfo=UTC)
    later = noon.replace(second=1, microsecond=999999)
    check(dates.seconds_between, {(noon, later): 1, (later, noon): -2})


def test_month_labels(check):
    check(
        display.month_label,
        {"2026-03": "Março/2026", "2025-12": "2025-12", "ALL": "ALL"},
    )
    check(lambda month: display.month_label(month, None), {"2025-12": "Dezembro/2025"})


def test_format_amount_rounds_half_to_even(check):
    cases = {1234567.5: "R$ 1,234,568", 2.5: "R$ 2", -1500.5: "R$ -1,500", None: "—"}
    check(lambda amount: display.null_to_dash(display.format_amount(amount)), cases)
    check(display.format_amount, {Decimal("2.50"): "R$ 2", Decimal("3.50"): "R$ 4"})


@pytest.mark.parametrize("digits", [1, 2])
def test_format_percent_rounds_binary_float_value(check, digits):
    changes = [step / 1000 for step in range(-3000, 3000, 5)] + [12345.675, -0.0001]
    check(
        lambda change: display.format_percent(change, digits),
        {change: f"{change:+.{digits}f}%" for change in changes} | {None: None},
    )


def test_trend_classes(check):
    check(display.trend_class, {0.0: "up", -0.0001: "down", None: "none"})


def test_format_utc_minute_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    # 02:07 falls in New York's daylight saving time gap on this date.
    timestamp = lit(datetime(2026, 3, 8, 2, 7, 59, tzinfo=UTC))
    label = session.range(1).select(display.format_utc_minute(timestamp)).first()[0]
    assert label == "08/03/2026 02:07"
