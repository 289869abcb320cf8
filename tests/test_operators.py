"""Test column functions on edge cases, and distributed operators against pure Python references."""

from collections import deque
from itertools import accumulate

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions import codes, labels, text
from quayside.functions.delimited import split_fields, unquote
from quayside.functions.money import MILLION
from quayside.operators import gold, graph, nomenclature, silver
from quayside.operators.joins import join_lookup
from quayside.operators.ranking import rank_by_value, with_cumulative_sum
from quayside.plans import roster
from quayside.schemas import LONG, STRING, columns
from quayside.sources.tables import create_local_df
from tests.compare import collect_sorted_rows
from tests.datasets import (
    EXAMPLE_CODES,
    EXAMPLE_RECORDS,
    HORMONES,
    utc_timestamp,
    make_roster_body,
)

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


@pytest.mark.parametrize(
    ("function", "data_type", "cases"),
    [
        (
            labels.magnitude_label,
            LONG,
            {
                20_850_000_000: "20.9B",
                10**9: "1.0B",
                999_600_000: "1000M",
                2_500_000: "3M",
                1: "0M",
                0: "0",
                -3: "0",
            },
        ),
        (
            lambda dollars: labels.currency_label(dollars, MILLION),
            LONG,
            {
                250_000: "US$ 0.3M",
                349_999: "US$ 0.3M",
                350_000: "US$ 0.4M",
                2**63 - 1: "US$ 9223372036854.8M",
            },
        ),
        (
            codes.repair_code,
            STRING,
            {
                "3004.39.29": "30043929",
                " 1012100": "01012100",
                "123456789": None,
                "": None,
                "30043929\n": None,
            },
        ),
        (
            lambda description: text.contains_word(description, "óleo"),
            STRING,
            {
                "ÓLEO": True,
                "óleo-base": True,
                "petróleo": False,
                "óleos": False,
                "çoleo": False,
                "oleo_": True,
            },
        ),
    ],
    ids=["magnitude_label", "currency_label", "repair_code", "contains_word"],
)
def test_column_function(spark, function, data_type, cases):
    cases = {**cases, None: None}
    df = create_local_df(spark, [(value,) for value in cases], columns(value=data_type))
    assert dict(df.select("value", function(F.col("value"))).collect()) == cases


@few_examples
@given(
    st.lists(
        st.lists(st.text(';"a ç\r', max_size=5), min_size=1, max_size=5),
        min_size=40,
        max_size=40,
    )
)
def test_quoted_fields_round_trip(spark, rows):
    def quote_field(field: str) -> str:
        return (
            '"' + field.replace('"', '""') + '"' if set(field) & set(';" ') else field
        )

    lines = create_local_df(
        spark,
        [(";".join(map(quote_field, row)),) for row in rows],
        columns(line=STRING),
    )
    assert [
        fields
        for (fields,) in lines.select(
            F.transform(split_fields(F.col("line")), unquote)
        ).collect()
    ] == rows


@few_examples
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", None]), st.integers(1, 9) | st.integers(1, 2**62)
        ),
        min_size=30,
    )
)
def test_rank_is_one_plus_count_of_greater_values(spark, rows):
    ranked = rank_by_value(
        create_local_df(spark, rows, columns(state=STRING, value_usd=LONG)),
        ["state"],
        "rank",
    ).collect()
    assert len(ranked) == len(rows)
    for row in ranked:
        assert row.rank == 1 + sum(
            state == row.state and value > row.value_usd for state, value in rows
        )


@few_examples
@given(st.lists(st.integers(1, 9) | st.integers(1, 2**50), min_size=30, max_size=200))
def test_cumulative_sum_follows_rank_order(spark, values):
    totals = create_local_df(
        spark, enumerate(values), columns(id=LONG, value_usd=LONG)
    ).withColumn("state", F.lit("SP"))
    ranked_ids = sorted(range(len(values)), key=lambda i: -values[i])
    expected = dict(
        zip(ranked_ids, accumulate(values[i] for i in ranked_ids), strict=True)
    )
    assert (
        dict(
            collect_sorted_rows(
                with_cumulative_sum(totals, ["state"], "running", "id"), "id", "running"
            )
        )
        == expected
    )


def compute_hop_distances(
    start: int, edges: list[tuple[int, int]], terminal_nodes: set[int]
) -> dict[int, int]:
    hops, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for source, target in edges:
            if source == node and node not in terminal_nodes and target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    return hops


edge_lists = st.lists(
    st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=20, max_size=40
)
LONG_CHAIN = [(node + 1, node) for node in range(70)]


@few_examples
@given(edge_lists, st.sets(st.integers(0, 30), min_size=1, max_size=5))
@example(LONG_CHAIN, {0})
def test_shortest_hops_match_breadth_first_search(spark, edges, destinations):
    result = graph.shortest_hops(
        create_local_df(spark, edges, columns(source=LONG, target=LONG)),
        create_local_df(spark, [(node,) for node in destinations], columns(node=LONG)),
    )
    assert collect_sorted_rows(result) == sorted(
        (start, node, hops)
        for start in {source for source, _ in edges} - destinations
        for node, hops in compute_hop_distances(start, edges, destinations).items()
        if node in destinations
    )


@few_examples
@given(edge_lists)
@example(LONG_CHAIN)
def test_connected_components_match_breadth_first_search(spark, edges):
    undirected = [edge for a, b in edges if a != b for edge in ((a, b), (b, a))]
    result = graph.connected_components(
        create_local_df(spark, edges, columns(source=LONG, target=LONG))
    )
    assert collect_sorted_rows(result) == sorted(
        {
            (node, min(compute_hop_distances(node, undirected, set())))
            for node, _ in undirected
        }
    )


@pytest.mark.parametrize("null_keys_match", [False, True])
def test_salted_lookup_join_returns_expected_rows(spark, null_keys_match):
    df = spark.range(0, 300, numPartitions=6).withColumn(
        "key", F.nullif(F.col("id") % 4, F.lit(3))
    )
    lookup = create_local_df(
        spark, [(0, "zero"), (1, "one"), (None, "none")], columns(key=LONG, word=STRING)
    )
    joined = join_lookup(
        df, lookup, "key", null_keys_match=null_keys_match, broadcast_bytes=0
    )
    words = ["zero", "one", None, "none" if null_keys_match else None]
    assert collect_sorted_rows(joined, "id", "word") == [
        (i, words[i % 4]) for i in range(300)
    ]


def test_duplicate_join_key_raises_unless_uniqueness_check_is_disabled(spark):
    raw = create_local_df(spark, EXAMPLE_RECORDS, schemas.IMPORT_RECORDS)
    ncm_codes = create_local_df(
        spark, [*EXAMPLE_CODES, (HORMONES, "Zeta")], schemas.NCM_CODES
    )
    products = nomenclature.load_product_dimension(ncm_codes)
    with pytest.raises(ValueError, match="would multiply rows"):
        silver.to_silver(raw, products)

    totals = gold.product_totals(
        gold.filter_state(silver.to_silver(raw, products, check_unique=False))
    )
    ranking = gold.filter_product(gold.build_product_ranking(totals))
    assert collect_sorted_rows(ranking, "year", "ncm_description", "total_usd") == [
        (2024, "Zeta", 2.0),
        (2025, "Zeta", 16.0),
    ]


def test_default_roster_and_greeting_are_configurable(spark, inputs):
    # The crew members are fictional.
    bodies = [
        make_roster_body(("Alpha", "Ana"), number=5),
        '{"number": 2}',
        make_roster_body(),
    ]
    data_dir = inputs(
        roster_responses=[
            (response_id, utc_timestamp(2026), 200, body)
            for response_id, body in enumerate(bodies)
        ]
    )
    messages = roster.roster_messages(
        spark,
        data_dir,
        default=make_roster_body(("Beta", "Bo"), number=9),
        greeting="Hi",
    )
    assert collect_sorted_rows(messages, "response_id", "number", "message") == [
        (0, 5, "Ana is currently in space flying on the Alpha! Hi"),
        (1, 9, "Bo is currently in space flying on the Beta! Hi"),
    ]
