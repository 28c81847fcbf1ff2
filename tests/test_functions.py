"""Edge-case and property-based tests for column functions. Tax IDs and mojibake are synthetic."""

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarterbook.functions import amounts, periods, text
from tests.builders import make_df
from tests.compare import collect_rows

batch_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)
money_strategy = st.integers(-(10**22) + 1, 10**22 - 1).map(
    lambda cents: Decimal(cents).scaleb(-2)
)


def batches_of(strategy):
    return st.lists(strategy, min_size=40, max_size=80)


def assert_column_results(
    spark, column_fn, cases: dict, data_type: str = "string"
) -> None:
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(collect_rows(input_df.select("value", column_fn("value")))) == cases


def test_parses_brazilian_amounts(spark):
    valid = {"1.234,56": "1234.56", "1.234": "1234", " -0,505 ": "-0.51", "+7": "7"}
    invalid = [
        "abc",
        "NaN",
        "1e3",
        "R$ 5",
        ",5",
        "5,",
        "1,2,3",
        "5\n",
        "9" * 21,
        "",
        None,
    ]
    cases = {
        value: Decimal(expected) for value, expected in valid.items()
    } | dict.fromkeys(invalid)
    assert_column_results(spark, amounts.brazilian_amount, cases)


def test_parses_plain_amounts_with_decimal_point(spark):
    cases = {
        "1234.5": Decimal("1234.50"),
        "0.005": Decimal("0.01"),
        "1,5": None,
        "inf": None,
    }
    assert_column_results(spark, amounts.plain_amount, cases)


@batch_settings
@given(batches_of(money_strategy))
def test_brazilian_amounts_round_trip(spark, values):
    swap_separators = str.maketrans(",.", ".,")
    assert_column_results(
        spark,
        amounts.brazilian_amount,
        {f"{v:,.2f}".translate(swap_separators): v for v in values},
    )


def test_formats_doubles_without_scientific_notation(spark):
    cases = {
        1e7: "10000000.0",
        0.0: "0.0",
        1e-4: "0.0001",
        46881.795: "46881.795",
        None: None,
    }
    assert_column_results(spark, amounts.plain_text, cases, "double")


@batch_settings
@given(batches_of(st.tuples(money_strategy, money_strategy)))
def test_growth_pct_rounds_half_up_to_two_decimals(spark, pairs):
    def compute_expected_growth(base, amount):
        basis_points = (Fraction(amount) / Fraction(base) - 1) * 10_000
        rounded = int(abs(basis_points) + Fraction(1, 2))
        return Fraction(rounded if basis_points > 0 else -rounded, 100)

    near_ties = [
        ("200", "200.01"),
        ("200", "199.99"),
        ("2000000000.01", "2000100000.01"),
    ]
    pairs = pairs + [
        tuple(map(Decimal, pair)) for pair in [*near_ties, ("-100", "50"), ("0", "1")]
    ]
    input_df = make_df(spark, "base decimal(32,2), amount decimal(32,2)", pairs)
    for base, amount, growth in collect_rows(
        input_df.select("*", amounts.growth_pct("base", "amount"))
    ):
        assert growth == (compute_expected_growth(base, amount) if base else None)


def test_parses_period_from_file_name(spark):
    cases = {
        "1T2025.csv": (2025, 1),
        "a/x_4T2024_v2_1T2020.txt": (2024, 4),
        "15T20251.csv": (2025, 5),
        "1t2025.csv": (None, None),
        "1T2025/saldo.csv": (None, None),
    }
    assert_column_results(
        spark, lambda path: F.struct(*periods.parse_file_period(path).values()), cases
    )


def test_normalizes_state_codes(spark):
    cases = {"sp": "SP", "R.J.": "RJ", "Minas": "MI", "São": "SO"}
    cases |= dict.fromkeys(["S", "12", None])
    assert_column_results(spark, text.two_letter_state, cases)


def test_repairs_one_level_of_mojibake_and_preserves_other_text(spark):
    unchanged = ["São", "€ SÃ£o", "plain", "Ã", "í\xa0\x80", "", None]
    cases = {"SÃ£o": "São", "SÃ\x83Â£o": "SÃ£o"} | {value: value for value in unchanged}
    assert_column_results(spark, text.repair_encoding, cases)


def test_strips_unicode_whitespace(spark):
    cases = {
        "\t\xa0a \u3000b\x85\n": "a \u3000b",
        " ": "",
        "\x1fa\u200b": "\x1fa\u200b",
    }
    assert_column_results(spark, text.strip_white_space, cases)


def test_keywords_are_literal_and_ignore_ascii_case_only(spark):
    keywords = ["ASSISTENC", "a.b", "É", "(x)"]
    matching = ["não assistencial", "aSsIsTeNc", "A.B", "É", "(X)"]
    non_matching = [
        "ASSISTÊNCIA",
        "aßistenc",
        "assıstenc",
        "axb",
        "é",
        "x",
        "ssistenc",
        None,
    ]
    cases = dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False)
    assert_column_results(
        spark, lambda value: text.contains_any(value, keywords), cases
    )
