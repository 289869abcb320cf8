"""Tests for the statistical reports, using cases that can be verified by hand. All records are synthetic."""

import pytest

from quayside.plans import (
    codes,
    growth,
    ingestion,
    learning,
    markets,
    quality,
    revisions,
    surges,
)
from tests.compare import collect_sorted_rows
from tests.datasets import (
    DIESEL,
    EXAMPLE_CODES,
    HEADER,
    HORMONES,
    HORSES,
    PHONES,
    make_delivery_tables,
    make_record,
    revision,
)


def test_price_index_ignores_new_products_and_rebases_after_gap(spark, inputs):
    records = [
        make_record(2020, 100, DIESEL, kg=100),
        make_record(2020, 100, HORSES, kg=4),
        make_record(2021, 300, DIESEL, kg=300),
        make_record(2021, 300, HORSES, kg=3),
        make_record(2021, 400, PHONES, kg=1),
        make_record(2023, 50, DIESEL, kg=1),
    ]
    index_df = growth.import_price_index(spark, inputs(import_records=records))
    assert collect_sorted_rows(
        index_df, "year", "base_year", "price_index", "constant_usd"
    ) == [
        (2020, 2020, 100, 200),
        (2021, 2020, pytest.approx(200), pytest.approx(500)),
        (2023, 2023, 100, 50),
    ]


def test_shift_share_has_no_local_effect_when_state_tracks_product_growth(
    spark, inputs
):
    growing = [
        make_record(2024, 100, DIESEL, "RJ"),
        make_record(2025, 300, DIESEL, "RJ"),
    ]
    relocated = [
        make_record(2024, 100, HORSES, "MG"),
        make_record(2025, 50, HORSES, "MG"),
        make_record(2025, 50, HORSES, "SP"),
    ]
    factors_df = growth.growth_shift_share(
        spark, inputs(import_records=growing + relocated)
    )
    assert collect_sorted_rows(
        factors_df, "state", "national_factor", "mix_factor", "local_factor"
    ) == [
        ("MG", 2, 0.5, 0.5),
        ("RJ", 2, 1.5, 1),
    ]


def test_value_class_ends_at_product_exactly_on_threshold(spark, inputs):
    values = {DIESEL: 80, HORMONES: 10, PHONES: 5, None: 5}
    data_dir = inputs(
        import_records=[
            make_record(2025, value, code) for code, value in values.items()
        ]
    )
    classes = dict(
        collect_sorted_rows(
            markets.product_value_classes(spark, data_dir), "ncm_code", "value_class"
        )
    )
    assert classes == {DIESEL: "A", HORMONES: "B", PHONES: "B", None: "C"}


def test_single_shipment_surge_does_not_hold_without_largest_record(spark, inputs):
    baseline = [make_record(2024, 100, HORMONES), make_record(2024, 100, DIESEL)]
    recurring = [make_record(2025, 100, HORMONES, month=month) for month in (1, 2, 13)]
    breadth_df = surges.get_surge_breadth(
        spark,
        inputs(import_records=[*baseline, *recurring, make_record(2025, 900, DIESEL)]),
    )
    assert collect_sorted_rows(
        breadth_df, "ncm_code", "month_count", "holds_without_largest"
    ) == [
        (DIESEL, 1, False),
        (HORMONES, 2, True),
    ]


def test_backtest_counts_purchase_shifted_earlier_as_false_positive(spark, inputs):
    shifted_purchase = [
        make_record(2024, 2_000_000, DIESEL, month=6),
        make_record(2025, 2_000_000, DIESEL, month=2),
    ]
    true_surge = [
        make_record(2024, 1_000_000, month=1),
        make_record(2025, 2_000_000, month=4),
    ]
    backtest_df = surges.early_surge_backtest(
        spark, inputs(import_records=shifted_purchase + true_surge)
    )
    precisions = [
        precision
        for _, precision in collect_sorted_rows(
            backtest_df, "through_month", "precision"
        )
    ]
    assert precisions == [None, 0, 0, 0.5, 0.5, *[1] * 7]


def test_lane_survival_treats_ongoing_spells_as_censored(spark, inputs):
    spells = {
        "001": [2015, 2016],
        "002": [2020],
        "003": [2020, 2021],
        "004": [2023, 2024, 2025],
        "005": [2024, 2025],
    }
    records = [
        make_record(year, 1, country=country)
        for country, years in spells.items()
        for year in years
    ]
    survival_df = learning.lane_survival(spark, inputs(import_records=records))
    assert collect_sorted_rows(survival_df) == [
        ("SP", 1, 4, 1, 0.75),
        ("SP", 2, 2, 1, 0.375),
    ]


def test_weight_imputation_uses_longest_code_prefix_with_enough_prices(spark, inputs):
    with_weight = [make_record(2024, 100, DIESEL, kg=kg) for kg in (10, 1000)] + [
        make_record(2024, 256, PHONES, kg=1)
    ] * 2
    missing_weight = [
        make_record(2025, 64, code, kg=kg)
        for code, kg in ((DIESEL, None), ("27102000", 0), ("diesel", -1))
    ]
    imputed_df = learning.missing_weight_imputation(
        spark, inputs(import_records=with_weight + missing_weight), min_records=2
    )
    assert collect_sorted_rows(
        imputed_df, "ncm_code", "basis_digits", "estimated_kg"
    ) == [
        (DIESEL, 8, pytest.approx(64)),
        ("27102000", 4, pytest.approx(64)),
        ("diesel", 0, pytest.approx(4)),
    ]


def test_suggests_code_only_for_single_substitution_or_adjacent_swap(spark, inputs):
    wrong_digit = "30043829"
    adjacent_swap = "21701921"
    two_wrong_digits = "30043800"
    nonadjacent_swap = "17102921"
    records = [
        make_record(2025, 1, code)
        for code in (
            wrong_digit,
            adjacent_swap,
            two_wrong_digits,
            nonadjacent_swap,
            HORSES,
        )
    ]
    suggestions_df = codes.mistyped_codes(
        spark, inputs(import_records=records, ncm_codes=EXAMPLE_CODES)
    )
    assert collect_sorted_rows(suggestions_df, "ncm_code", "suggested_code") == [
        (adjacent_swap, DIESEL),
        (wrong_digit, HORMONES),
    ]


def test_feed_drift_is_one_for_recoded_column_and_zero_for_others(spark, inputs):
    records = [
        make_record(2024, 5, country="023"),
        *[make_record(2025, 5, country="23")] * 3,
    ]
    drift = dict(
        collect_sorted_rows(
            quality.feed_drift(spark, inputs(import_records=records)),
            "trait",
            "divergence",
        )
    )
    assert drift.pop("country") == 1 and set(drift.values()) == {0}


def test_uniform_first_digits_deviate_from_benfords_law(spark, inputs):
    benford = [
        make_record(2025, int(10 ** (2 + step / 100)), office="natural")
        for step in range(400)
    ]
    uniform = [
        make_record(2025, 1000 * (1 + step % 9), office="invented")
        for step in range(400)
    ]
    small_sample = [make_record(2025, 9, office="small")] * 20
    screened_df = quality.first_digit_screen(
        spark, inputs(import_records=benford + uniform + small_sample)
    )
    assert collect_sorted_rows(screened_df, "co_urf", "departs") == [
        ("invented", True),
        ("natural", False),
        ("small", None),
    ]


def test_redelivery_is_compared_by_content_with_last_valid_file(spark, inputs):
    reordered_header = '"VL_FOB";"CO_ANO";"CO_MES";"CO_NCM";"CO_PAIS";"SG_UF_NCM"'
    tables = make_delivery_tables(
        (
            1,
            2025,
            200,
            HEADER,
            [f"2025;01;{DIESEL};249;SP;{value}" for value in (10, 10, 20)],
        ),
        (2, 2025, 200, HEADER, ["2025;01"]),
        (
            3,
            2025,
            200,
            reordered_header,
            [f'"{value}";"2025";"1";"{DIESEL}";"249";"SP"' for value in (10, 25)],
        ),
    )
    assert collect_sorted_rows(
        ingestion.redelivery_changes(spark, inputs(**tables))
    ) == [(3, 2025, 1, 1, 2, 1, 40, 35)]


def test_revision_is_broken_down_by_cause(spark, inputs):
    original = [
        make_record(2024, 20),
        make_record(2024, 7, DIESEL),
        make_record(2024, 1, PHONES),
    ]
    revised = revision(
        1,
        make_record(2024, 15),
        make_record(2024, 4, HORSES),
        make_record(2024, 1, PHONES),
    )
    causes_df = revisions.revision_causes(
        spark, inputs(import_records=original, import_revisions=revised)
    )
    assert collect_sorted_rows(causes_df, "cause", "change_usd") == [
        ("corrected", -5),
        ("reported_late", 4),
        ("withdrawn", -7),
    ]
