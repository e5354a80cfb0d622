from datetime import datetime
from decimal import Decimal
from unicodedata import normalize

import pytest
from pyspark.sql.functions import col, lit

from orrery.functions import clock, mechanics, rules, text


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


# Input: mass, position, velocity. Expected (hand-calculated): distance, speed, energy, angular momentum.
@pytest.mark.parametrize(
    "state, expected",
    [
        (
            (5.972e24, 1.6e11, 2e10, 15e3, 28e3),
            (1.612452e11, 31764.76, 3.012874e33, 2.496296e40),
        ),
        ((2.5e30, 5e3, -2e3, 50.0, -20.0), (5385.165, 53.85165, 3.625e33, 0)),
        (
            (1.898e27, 8e11, 1.5e11, 5e3, 12e3),
            (8.139410e11, 13000, 1.60381e35, 1.67973e43),
        ),
        (
            (5.683e26, -2e11, -1.5e12, -8e3, -9e3),
            (1.513275e12, 12041.59, 4.120175e34, -5.79666e42),
        ),
    ],
)
def test_mechanics_support_values_beyond_float32_range(spark, state, expected):
    body_df = spark.createDataFrame(
        [state], ["massa_corpo", "pos_x", "pos_y", "vel_x", "vel_y"]
    )
    derived_df = body_df.select(
        mechanics.distance_from_origin(),
        mechanics.speed(),
        mechanics.kinetic_energy(),
        mechanics.angular_momentum(),
    )
    assert tuple(derived_df.first()) == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    "one, other, same",
    [
        ("Terra", "tERRA", True),
        ("Vênus", "VENUS", True),
        ("Vênus", "Ve\u0302nus", True),
        ("Việt", "VIET", True),
        ("İo", "io", True),
        ("Yıldız", "YILDIZ", True),
        ("Άρης", "ΑΡΗΣ", True),
        ("\u212bngström", "angstrom", True),
        ("ガ", "カ\u3099", True),
        ("지구", normalize("NFD", "지구"), True),
        ("கோள்", normalize("NFD", "கோள்"), True),
        ("সোম", normalize("NFD", "সোম"), True),
        ("Straße", "STRASSE", True),
        ("STRAẞE", "strasse", True),
        ("\u00b5-1", "\u039c-1", True),
        ("Ørn", "Orn", True),
        ("Vênus", "Vênus ", False),
        ("Terra", "Terra ", False),
        ("Sol´", "Sol ", False),
        ("Łódź", "LODZ", True),
        ("힣", normalize("NFD", "힣"), True),
        ("a-1", "a1", False),
        ("가", "고", False),
        ("🪐", "🌍", False),
    ],
)
@pytest.mark.parametrize("icu", ["false", "true"])
def test_collation_key_ignores_only_case_and_accents(
    spark, settings, icu, one, other, same
):
    settings({"spark.sql.icu.caseMappings.enabled": icu})
    assert evaluate(
        spark, text.collation_key(lit(one)) == text.collation_key(lit(other))
    ) == (same,)


def test_collation_key_expression_size_is_bounded(spark):
    assert len(str(text.collation_key("name"))) < 10_000


def test_parse_run_date_accepts_only_complete_valid_dates(spark):
    raw_dates = [
        "2024-02-29",
        "2024-01-05 07:08:09",
        "2024",
        "2024-02-30",
        "5/1/2024",
        "2024-01-05\n",
    ]
    parsed = evaluate(spark, *(clock.parse_run_date(lit(value)) for value in raw_dates))
    assert parsed == (
        datetime(2024, 2, 29),
        datetime(2024, 1, 5, 7, 8, 9),
        None,
        None,
        None,
        None,
    )


def test_timestamp_arithmetic_ignores_daylight_saving(spark, settings):
    settings({"spark.sql.session.timeZone": "Europe/Lisbon"})
    dst_gap_time = datetime(2024, 3, 31, 1, 30, 1)
    end_time = datetime(2024, 4, 1, 0, 30)
    timestamps_df = spark.range(1).select(
        clock.timestamp_ntz_literal(dst_gap_time).alias("moment")
    )
    assert tuple(
        timestamps_df.select(
            clock.start_of_hour(col("moment")),
            clock.age_days(end_time, "moment"),
            clock.elapsed(
                "minute", col("moment"), clock.timestamp_ntz_literal(end_time)
            ),
            clock.elapsed(
                "second", col("moment"), clock.timestamp_ntz_literal(end_time)
            ),
            clock.retention_cutoff(end_time, 7),
        ).first()
    ) == (
        datetime(2024, 3, 31, 1),
        1,
        23 * 60 - 1,
        23 * 3600 - 1,
        datetime(2024, 3, 25, 0, 30),
    )


def test_percent_rounds_half_up_and_returns_null_for_zero_total(spark):
    percentages = (
        text.percent(lit(part), lit(total))
        for part, total in [(1, 800), (3, 3), (0, 0)]
    )
    assert evaluate(spark, *percentages) == (Decimal("0.13"), Decimal("100.00"), None)


def test_message_propagates_nulls(spark):
    messages = text.message("run ", lit(2**40)), text.message("run ", lit(None))
    assert evaluate(spark, *messages) == ("run 1099511627776", None)


@pytest.mark.parametrize(
    "score, three_way, two_way",
    [
        (1, "SEM_INTERESSE", "EM_ANALISE"),
        (2, "EM_ANALISE", "EM_ANALISE"),
        (3, "EM_ANALISE", "EM_ANALISE"),
        (4, "INTERESSE_CIENTIFICO", "INTERESSE_CIENTIFICO"),
    ],
)
def test_maps_score_to_rating_status(spark, score, three_way, two_way):
    statuses = rules.rating_status(lit(score)), rules.two_way_rating_status(lit(score))
    assert evaluate(spark, *statuses) == (three_way, two_way)
