"""Chart tables published to the lake. Paths encode each chart's parameters so that every load can rebuild it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame

from quayside import schemas
from quayside.operators import charts, gold
from quayside.session import materialize
from quayside.sources import files
from quayside.sources.lake import SilverChange, Lake
from quayside.sources.tables import Table

_RACE_PATH_TEMPLATE = "reports/state_race/top={k}"
_SERIES_PATH_TEMPLATE = "reports/product_series/state={state}/code={code}"


@dataclass(frozen=True)
class RaceChart:
    k: int = charts.RACE_SIZE

    order = ("year", "position")

    def table(self, lake: Lake) -> Table:
        return lake.table(_RACE_PATH_TEMPLATE.format(k=self.k), schemas.BAR_CHART_RACE)

    def draw(self, lake: Lake, change: SilverChange | None) -> DataFrame:
        totals_df = lake.summary(
            "gold/state_totals",
            lambda df: gold.sum_dollars(df, *gold.STATE_YEAR_KEY),
            change,
        )
        return charts.build_race_frames(totals_df, self.k)


@dataclass(frozen=True)
class SeriesChart:
    state: str = gold.DEFAULT_STATE
    code: str = gold.DEFAULT_PRODUCT

    order = ("year",)

    def table(self, lake: Lake) -> Table:
        table_path = _SERIES_PATH_TEMPLATE.format(
            state=quote(self.state, safe=""), code=quote(self.code, safe="")
        )
        return lake.table(table_path, schemas.TIME_SERIES)

    def draw(self, lake: Lake, _: SilverChange | None) -> DataFrame:
        return charts.build_series_points(
            lake.gold(self.state).read(), self.code, self.state
        )


Chart = RaceChart | SeriesChart


def _sort_chart_rows(df: DataFrame, chart: Chart) -> DataFrame:
    """Sort in a single partition, since a chart has only a few rows per year."""
    return df.coalesce(1).sortWithinPartitions(*chart.order)


def read_chart(lake: Lake, chart: Chart) -> DataFrame:
    """Return a chart's rows in display order, or an empty DataFrame if it was never published."""
    return _sort_chart_rows(chart.table(lake).read(), chart)


def publish_chart(
    lake: Lake, chart: Chart, change: SilverChange | None = None
) -> DataFrame:
    """Build and write a chart table. An empty result truncates an existing table but does not create a new one."""
    table = chart.table(lake)
    chart_df = _sort_chart_rows(chart.draw(lake, change), chart)
    if table.exists() or not (chart_df := materialize(chart_df)).isEmpty():
        table.replace(chart_df, chart.order)
    return read_chart(lake, chart)


def list_published_charts(lake: Lake) -> list[Chart]:
    def list_path_params(pattern: str) -> list[list[str]]:
        matches = (
            path.split("/")[-pattern.count("*") :]
            for path in files.glob(lake.spark, lake.path(pattern))
        )
        return [
            [unquote(segment.partition("=")[2]) for segment in segments]
            for segments in matches
        ]

    race_charts = [
        RaceChart(int(k))
        for (k,) in list_path_params(_RACE_PATH_TEMPLATE.format(k="*"))
    ]
    return race_charts + [
        SeriesChart(state, code)
        for state, code in list_path_params(
            _SERIES_PATH_TEMPLATE.format(state="*", code="*")
        )
    ]


def republish_charts(
    lake: Lake, extra_charts: Iterable[Chart] = (), change: SilverChange | None = None
) -> None:
    """Rebuild all published charts and publish any in ``extra_charts``."""
    for chart in dict.fromkeys([*list_published_charts(lake), *extra_charts]):
        publish_chart(lake, chart, change)
