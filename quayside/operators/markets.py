"""Import shares and concentration by product, partner country and state."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.functions.codes import extract_chapter, is_product_code
from quayside.functions.money import to_decimal
from quayside.operators import gold
from quayside.operators.gold import PRODUCT_KEY, SERIES_KEY, STATE_YEAR_KEY
from quayside.operators.growth import previous_year_value
from quayside.operators.joins import join_on_keys
from quayside.operators.ranking import order_by_value_desc, with_cumulative_sum, top_k
from quayside.session import materialize, store

CUBE_DIMENSIONS = ["year", "state", "country_code", "chapter"]

# A cube task needs up to about 4 KB for each pre-aggregated row that it rolls up.
TOTALS_PER_TASK = 100_000


def _is_share_below(amount: Column, total: Column, threshold_pct: int) -> Column:
    return to_decimal(amount) * 100 < to_decimal(total) * threshold_pct


def top_with_rest(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products per state and year, plus one remainder row for all others, with shares.

    The remainder is the state total minus the top ``k``, so the long tail is never sorted.
    """
    top_products = top_k(
        totals, STATE_YEAR_KEY, order_by_value_desc("value_usd", "ncm_code"), k
    ).withColumn("product_count", F.lit(1))
    state_totals = totals.groupBy(*STATE_YEAR_KEY).agg(
        F.lit(k + 1).alias("position"),
        F.count("*").alias("product_count"),
        F.sum("value_usd").alias("value_usd"),
    )
    rank_window = Window.partitionBy(*STATE_YEAR_KEY).orderBy("position")
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    is_remainder = F.col("position") > k
    remainder_cols = {
        name: F.when(
            is_remainder, F.col(name) - F.sum(name).over(preceding_window)
        ).otherwise(F.col(name))
        for name in ("product_count", "value_usd")
    }
    state_usd = F.max("value_usd").over(Window.partitionBy(*STATE_YEAR_KEY))
    combined = top_products.unionByName(
        state_totals, allowMissingColumns=True
    ).withColumns({"state_usd": state_usd, **remainder_cols})
    return combined.filter(F.col("product_count") > 0).select(
        *STATE_YEAR_KEY,
        "position",
        "ncm_code",
        "product_count",
        "value_usd",
        (F.col("value_usd") / F.col("state_usd")).alias("share"),
        (F.sum("value_usd").over(rank_window) / F.col("state_usd")).alias(
            "cumulative_share"
        ),
    )


def classify_abc(totals: DataFrame, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Assign each product an ABC class within its state and year.

    Class A is the smallest set of products covering ``a_pct`` of the USD value, B the additional
    products needed to reach ``b_pct``, and C the long tail.
    """
    state_totals = totals.groupBy(*STATE_YEAR_KEY).agg(
        F.sum("value_usd").alias("state_usd")
    )
    preceding_usd = F.col("running_usd") - F.col("value_usd")
    state_usd = F.col("state_usd")
    return join_on_keys(
        with_cumulative_sum(totals, STATE_YEAR_KEY, "running_usd", "ncm_code"),
        state_totals,
        STATE_YEAR_KEY,
    ).select(
        *PRODUCT_KEY,
        "value_usd",
        (F.col("running_usd") / state_usd).alias("cumulative_share"),
        F.when(_is_share_below(preceding_usd, state_usd, a_pct), "A")
        .when(_is_share_below(preceding_usd, state_usd, b_pct), "B")
        .otherwise("C")
        .alias("value_class"),
    )


def rank_top_partners(records: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` supplier countries per state and year, with their previous-year ranks."""
    state_year_window = Window.partitionBy(*STATE_YEAR_KEY)
    ranked = gold.sum_dollars(records, *STATE_YEAR_KEY, "country_code").select(
        *STATE_YEAR_KEY,
        F.row_number()
        .over(
            state_year_window.orderBy(*order_by_value_desc("value_usd", "country_code"))
        )
        .alias("position"),
        "country_code",
        gold.in_millions(),
        (F.col("value_usd") / F.sum("value_usd").over(state_year_window)).alias(
            "share"
        ),
    )
    with_previous = ranked.withColumn(
        "previous_position", previous_year_value("position", ["state", "country_code"])
    )
    return with_previous.filter(F.col("position") <= k)


def compute_concentration(records: DataFrame, coverage_pct: int = 80) -> DataFrame:
    """Compute supplier-country concentration metrics, including the Herfindahl index, per product and year."""
    group_keys = ["year", "ncm_code"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        *order_by_value_desc("value_usd", "country_code")
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    country_totals = gold.sum_dollars(
        records.dropna(subset="country_code"), *group_keys, "country_code"
    ).withColumns(
        {
            "product_usd": F.sum("value_usd").over(unbounded_window),
            "larger_usd": F.sum("value_usd").over(rank_window) - F.col("value_usd"),
            "top_country": F.first("country_code").over(rank_window),
        }
    )
    share = F.col("value_usd") / F.col("product_usd")
    needed_for_coverage = _is_share_below(
        F.col("larger_usd"), F.col("product_usd"), coverage_pct
    )
    metrics = country_totals.groupBy(*group_keys, "top_country").agg(
        F.sum("value_usd").alias("value_usd"),
        F.count("*").cast("int").alias("country_count"),
        F.max(share).alias("top_share"),
        F.sum(share * share).alias("concentration"),
        F.count_if(needed_for_coverage)
        .cast("int")
        .alias(f"countries_for_{coverage_pct}_pct"),
    )
    return metrics.select(
        *group_keys, "value_usd", "country_count", "top_country", *metrics.columns[-3:]
    )


def compute_location_quotients(records: DataFrame) -> DataFrame:
    """Compute each heading's share of a state's imports divided by its share of national imports.

    A state has at most 10,000 four-digit headings, which bounds the size of every window partition.
    """
    valid_records = records.filter(is_product_code(F.col("ncm_code")))
    heading_totals = gold.sum_dollars(
        valid_records, *STATE_YEAR_KEY, F.substring("ncm_code", 1, 4).alias("heading")
    )
    state_totals = gold.sum_dollars(heading_totals, *STATE_YEAR_KEY).select(
        *STATE_YEAR_KEY,
        F.col("value_usd").alias("state_usd"),
        F.sum("value_usd").over(Window.partitionBy("year")).alias("year_usd"),
    )
    with_national = heading_totals.withColumn(
        "heading_usd", F.sum("value_usd").over(Window.partitionBy("year", "heading"))
    )
    shares = join_on_keys(with_national, state_totals, STATE_YEAR_KEY).select(
        *heading_totals.columns,
        (F.col("value_usd") / F.col("state_usd")).alias("state_share"),
        (F.col("heading_usd") / F.col("year_usd")).alias("national_share"),
    )
    return shares.withColumn("quotient", F.col("state_share") / F.col("national_share"))


def _expand_grouping_sets(totals: DataFrame, dimensions: list[str]) -> DataFrame:
    """Emit each row once per subset of ``dimensions``, nulling omitted ones and setting their ``rolled_up`` bits.

    Native grouping sets do the same, but Spark loses the input partitioning and shuffles all the expanded rows.
    """
    bits = {name: 1 << CUBE_DIMENSIONS[::-1].index(name) for name in dimensions}
    bitmasks = [
        sum(combination)
        for combination in itertools.product(*((0, bit) for bit in bits.values()))
    ]
    masked_cols = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in bits.items()
    }
    return totals.withColumn("rolled_up", F.explode(F.lit(bitmasks))).withColumns(
        masked_cols
    )


def build_cube(records: DataFrame, totals_per_task: int = TOTALS_PER_TASK) -> DataFrame:
    """Compute record count, USD value and distinct product count for every subset of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is a bitmask of the rolled-up dimensions. Records are pre-aggregated before they
    are expanded, and the product stays in the grouping key so that a row count gives the distinct
    product count.

    Range partitioning by code gives each task whole products from a few chapters, so it can expand them and
    roll them up to chapters before shuffling. A large chapter spans several partitions. Computing the range
    boundaries takes an extra scan, so the totals are eagerly written to the shared scratch directory.
    """
    base_dimensions = CUBE_DIMENSIONS[:-1]
    totals = store(
        gold.sum_and_count(records, *base_dimensions, "ncm_code"), "cube-totals"
    )
    num_partitions = max(
        2 * totals.sparkSession.sparkContext.defaultParallelism,
        math.ceil(totals.count() / totals_per_task),
    )
    group_keys = ["rolled_up", *base_dimensions]
    sums = [F.sum(name).alias(name) for name in ("record_count", "value_usd")]
    product_totals = (
        _expand_grouping_sets(
            totals.repartitionByRange(num_partitions, "ncm_code"), base_dimensions
        )
        .groupBy(*group_keys, "ncm_code")
        .agg(*sums)
        .withColumn("chapter", extract_chapter(F.col("ncm_code")))
    )
    cube = product_totals.groupingSets(
        [[*group_keys, "chapter"], group_keys], *group_keys, "chapter"
    ).agg(
        F.grouping("chapter").alias("chapter_rolled_up"),
        *sums,
        F.count("ncm_code").alias("product_count"),
    )
    rolled_up = F.col("rolled_up") + F.col("chapter_rolled_up")
    return cube.select(
        rolled_up.alias("rolled_up"),
        *CUBE_DIMENSIONS,
        "record_count",
        "value_usd",
        "product_count",
    )


def fit_to_margins(totals: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Estimate each total's expected value from the marginal totals by iterative proportional fitting.

    Each iteration rescales by state and product, then by year and product, then by year and state. The
    first two steps stay within one product, which has one row per state and year, and share a shuffle.
    The third spans all products, so its scaling factors are aggregated and joined back.
    """

    def scaling_factor(window: WindowSpec | None = None) -> Column:
        actual = F.sum("value_usd")
        expected = F.sum("expected_usd")
        return (
            actual.over(window) / expected.over(window) if window else actual / expected
        )

    fitted = totals.withColumn("expected_usd", F.lit(1.0))
    for _ in range(num_iterations):
        fitted = fitted.repartition("ncm_code")
        for margin_keys in (SERIES_KEY, ["year", "ncm_code"]):
            fitted = fitted.withColumn(
                "expected_usd",
                F.col("expected_usd")
                * scaling_factor(Window.partitionBy(*margin_keys)),
            )
        fitted = materialize(fitted)
        state_factors = fitted.groupBy(*STATE_YEAR_KEY).agg(
            scaling_factor().alias("factor")
        )
        fitted = join_on_keys(fitted, state_factors, STATE_YEAR_KEY).select(
            *PRODUCT_KEY,
            "value_usd",
            (F.col("expected_usd") * F.col("factor")).alias("expected_usd"),
        )
    return fitted.withColumn("lift", F.col("value_usd") / F.col("expected_usd"))
