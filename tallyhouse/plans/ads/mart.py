"""The ad data mart: four cleaned tables and the wide analysis table that joins them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.operators.joins import lookup_join, skew_join, rebalance_partitions
from tallyhouse.plans.ads.performance import (
    ActionCounter,
    get_ads_for_countries,
    count_actions,
)
from tallyhouse.plans.ads.trends import TREND_COUNTRY, clean_scores, count_trend_rows
from tallyhouse.sources.files import materialize

SCORE_COLUMNS = ("score", "score_null")
TREND_COLUMNS = ("country_code", "term", "week_start", *SCORE_COLUMNS)
TARGET_COUNTS = ("target_city_num", "target_region_num")
TRAFFIC_TOTALS = ("pageviews", "transactions")


@dataclass(frozen=True)
class AdMart:
    """Cleaned trends, target counts, ads with their action counts, and traffic per country.

    The analysis table, built by `integrated`, repeats every trend row for each ad and target row
    in its country, so it is far larger than its inputs. Reports can avoid building it by
    aggregating the inputs and multiplying by the fan-out factors from `with_fanout`.
    """

    trends: DataFrame
    # Counts from `count_trend_rows`, usually by score. Most reports need no other trend data.
    tallies: DataFrame
    geo: DataFrame
    ads: DataFrame
    traffic: DataFrame

    def integrated(self, geo_key: str = "country_code") -> DataFrame:
        """Build the analysis table, keeping every trend row with nulls for unmatched dimensions.

        Geo targets, traffic and ads are first joined to the few countries in the trends, so the
        trends need only one join. They are rebalanced across all tasks before that join fans out,
        because their input file size is a poor predictor of the output row count.
        """
        ads = self.ads.withColumn("country_name", col("country"))
        countries = self.countries()
        ads = materialize(ads.join(countries, "country_name", "left_semi"), "ads")
        country_targets = countries.join(
            self.geo.select(geo_key, *TARGET_COUNTS), geo_key, "left"
        )
        traffic = self.traffic.withColumnRenamed("country", "country_name")
        country_metrics = materialize(
            country_targets.join(traffic, "country_name", "left"), "countries"
        )
        # Ads can be skewed by country, and AQE cannot split the right side of a left join.
        lookup_df = skew_join(country_metrics, ads, ["country_name"], "left")
        joined_df = lookup_join(
            rebalance_partitions(self.trends),
            lookup_df,
            TREND_COUNTRY,
            "left",
            null_safe=True,
        )
        return joined_df.select(
            *TREND_COLUMNS, *TARGET_COUNTS, *self.ads.columns, *TRAFFIC_TOTALS
        )

    def countries(self) -> DataFrame:
        """Return the distinct country code and name pairs in the trends."""
        return self.tallies.select(*TREND_COUNTRY).distinct()

    def with_fanout(self, trend_groups: DataFrame) -> DataFrame:
        """Add the analysis table's join fan-out factors to grouped trend rows.

        Each trend row appears ``geo_copies`` times ``ad_copies`` times. ``ad_copies`` is null for
        countries without ads, whose rows appear once per target row. The input must include the
        country code and name.
        """
        ads_by_country = self.ads.groupBy(col("country").alias("country_name"))
        ad_fanout = ads_by_country.agg(count("*").alias("ad_copies"))
        return self._with_geo_copies(trend_groups).join(
            ad_fanout, "country_name", "left"
        )

    def trend_weights(self, columns: Sequence[str] = ()) -> DataFrame:
        """Count analysis rows per ad row, grouped by ``country`` and the given trend columns."""
        can_reuse_counts = set(columns) <= set(self.tallies.columns)
        return (
            self._with_geo_copies(
                self.tallies
                if can_reuse_counts
                else count_trend_rows(self.trends, columns)
            )
            .groupBy(col("country_name").alias("country"), *columns)
            .agg(F.sum(col("trend_rows") * col("geo_copies")).alias("weight"))
        )

    def with_trends(self, trends: DataFrame) -> AdMart:
        """Return a mart for a subset of the cleaned trends, with recomputed trend counts."""
        score_columns = [column for column in SCORE_COLUMNS if column in trends.columns]
        return replace(
            self, trends=trends, tallies=count_trend_rows(trends, score_columns)
        )

    def filtered(
        self,
        ad_id: str | None = None,
        term: str | None = None,
        country: str | None = None,
    ) -> AdMart:
        """Return a mart with the given filters pushed down to its ads and trends.

        For analysis rows that have an ad, this is equivalent to filtering the analysis table.
        """
        mart = self
        if ad_id is not None:
            mart = replace(mart, ads=mart.ads.filter(col("ad_id") == ad_id))
        for column, value in {"term": term, "country_name": country}.items():
            if value is not None:
                mart = mart.with_trends(mart.trends.filter(col(column) == value))
        return mart

    def _with_geo_copies(self, trend_groups: DataFrame) -> DataFrame:
        geo_fanout = self.geo.groupBy("country_code").agg(
            count("*").alias("geo_copies")
        )
        return trend_groups.join(geo_fanout, "country_code", "left").fillna(
            1, ["geo_copies"]
        )


def build_mart(
    raw_trends: DataFrame,
    geo: DataFrame,
    totals: DataFrame,
    logs: DataFrame,
    traffic: DataFrame,
    count_fn: ActionCounter = count_actions,
    trend_keys: Sequence[str] = ("score",),
) -> AdMart:
    """Build a mart for a single query without writing warehouse tables.

    One aggregation over the trends provides their countries and score scale. Ads from other
    countries cannot appear in the analysis table, so their log rows are not counted. Scores are
    read only if ``trend_keys`` includes ``score``.
    """
    trend_counts = materialize(count_trend_rows(raw_trends, trend_keys), "tallies")
    ads = get_ads_for_countries(totals, logs, trend_counts, count_fn)
    if "score" not in trend_keys:
        return AdMart(raw_trends.drop("score"), trend_counts, geo, ads, traffic)
    return AdMart(
        clean_scores(raw_trends, trend_counts),
        clean_scores(trend_counts, trend_counts),
        geo,
        ads,
        traffic,
    )
