"""Test column expressions against Python's exact arithmetic, casing and formatting."""

from decimal import Decimal
from fractions import Fraction
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col

from paylens.functions import labels
from paylens.functions.arithmetic import RoundingMode, compound_growth, rounded_ratio
from paylens.functions.names import clean_district
from tests.comparison import as_tuples, round_exact


@pytest.mark.parametrize("halves", RoundingMode)
@pytest.mark.parametrize("places", [0, 1, 2, 3])
def test_rounding_is_exact(spark, halves, places):
    amounts = "0 0.01 0.25 1 2.5 20.01 20.03 999999999999.99 1249999999.99".split()
    numerators = [sign * Decimal(amount) for amount in amounts for sign in (1, -1)]
    pairs = list(product([*numerators, None], [1, 2, -2, 3, 8, 40, 10**10, 0, None]))
    df = spark.createDataFrame(pairs, "a decimal(30,2), b bigint")

    result_df = df.select(rounded_ratio("a", "b", places, halves))

    expected = [
        round_exact(Fraction(a) / b, places, halves) if a is not None and b else None
        for a, b in pairs
    ]
    # Compare reprs to also catch negative zero.
    assert [repr(value) for (value,) in as_tuples(result_df)] == list(
        map(repr, expected)
    )


def test_rounding_handles_totals_exceeding_64_bits(spark):
    large_total = "CAST('9000000000000000000000000000' AS decimal(30,2))"
    assert (
        spark.range(1)
        .select(rounded_ratio(large_total, f"{large_total} / 8", 2))
        .first()[0]
        == 8.0
    )


@pytest.mark.parametrize(
    ("last", "first", "steps", "away", "even"),
    [
        (121, 100, 2, 10.0, 10.0),
        (112345, 100000, 1, 12.35, 12.34),
        (0, 100, 3, -100.0, -100.0),
        (-50, 100, 1, None, None),
        (50, 0, 1, None, None),
        (50, 50, 0, None, None),
    ],
)
def test_compound_growth(spark, last, first, steps, away, even):
    rates = [
        compound_growth(str(last), str(first), str(steps), mode)
        for mode in RoundingMode
    ]
    assert tuple(spark.range(1).select(*rates).first()) == (away, even)


def _clean_district_names(spark, names):
    df = spark.createDataFrame([(name,) for name in names], "name string")
    return [name for (name,) in as_tuples(df.select(clean_district(col("name"))))]


def test_district_names_are_cleaned(spark):
    expected = {
        "y.s.r. district": "Y.S.R.",
        "elm-upon-oak district": "Elm-Upon-Oak",
        "Ash District 1 district": "Ash District 1",
        "d'avo-él k.l. 7th district": "D'Avo-Él K.L. 7Th",
        "TORU DISTRICT": "Toru District",
        "\xa0\tnew district  town district\n": "New  Town",
        " district": "",
        None: None,
    }
    assert _clean_district_names(spark, expected) == list(expected.values())


def test_title_case_matches_python(spark):
    rng = Random(1)
    names = [
        "".join(rng.choices("abZéÑāбΩ字ª .'-$\\7\t\n😀", k=9)) for _ in range(2000)
    ]
    assert _clean_district_names(spark, names) == [
        name.title().strip() for name in names
    ]


def test_labels_change_unit_at_thresholds(spark):
    expected = {
        999: ("Rs 999", "999", "999"),
        1_000: ("Rs 1,000", "1.0 K", "1,000"),
        99_999: ("Rs 99,999", "100.0 K", "99,999"),
        100_000: ("Rs 1.00 L", "1.00 L", "1.00 lakh"),
        -100_000: ("Rs -1.00 L", "-1.00 L", "-100,000"),
        10**7: ("Rs 1.00 Cr", "1.00 Cr", "1.00 Cr"),
        12_345 * 10**6: ("Rs 1,234.50 Cr", "1,234.50 Cr", "12.35 billion"),
    }
    df = spark.createDataFrame([(number,) for number in expected], "n bigint")
    formatters = (labels.amount_label, labels.count_label, labels.report_count_label)
    assert as_tuples(df.select(*(formatter("n") for formatter in formatters))) == list(
        expected.values()
    )


def test_labels_match_python_number_formatting(spark):
    amounts = [step * 50_000 for step in range(-400, 2_000)] + [-1, 5 * 10**9, 10**17]
    df = spark.createDataFrame(
        [(Decimal(amount),) for amount in amounts], "a decimal(20,2)"
    )
    formatters = (labels.crore_label, labels.whole_crore_label, labels.lakh_crore_label)

    actual = as_tuples(df.select(*(formatter("a") for formatter in formatters)))

    units = ((1e7, ",.2f", "Cr"), (1e7, ",.0f", "Cr"), (1e12, ",.2f", "lakh crore"))
    assert actual == [
        tuple(
            f"Rs {amount / divisor:{format_spec}} {unit}"
            for divisor, format_spec, unit in units
        )
        for amount in amounts
    ]
