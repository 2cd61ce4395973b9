"""The query catalogue, listed in publication order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paylens.catalogue import (
    categories,
    growth,
    insurance,
    overview,
    places,
    states,
    users,
)
from paylens.sources.warehouse import Source

# Pre-aggregating ``agg_transaction`` to one of these grains leaves most query results unchanged.
NATIONAL_GRAIN = ("year", "quarter", "category")
STATE_YEAR_GRAIN = ("state", "year")


@dataclass(frozen=True)
class Question:
    """A catalogue query and the grain to which a batch run may pre-aggregate its transactions."""

    answer: Callable[[SparkSession, Source], DataFrame]
    grain: tuple[str, ...] | None = None

    @property
    def name(self) -> str:
        return self.answer.__name__

    @property
    def text(self) -> str:
        return self.answer.__doc__


CATALOGUE = (
    Question(overview.totals, NATIONAL_GRAIN),
    Question(overview.avg_ticket, NATIONAL_GRAIN),
    Question(overview.yearly_totals, NATIONAL_GRAIN),
    Question(overview.quarter_profile),
    Question(overview.coverage_counts),
    Question(overview.latest_quarter, NATIONAL_GRAIN),
    Question(overview.region_value_share),
    Question(overview.txn_per_user, NATIONAL_GRAIN),
    Question(states.top_states, STATE_YEAR_GRAIN),
    Question(states.bottom_states, STATE_YEAR_GRAIN),
    Question(states.state_rank, STATE_YEAR_GRAIN),
    Question(states.state_market_share, STATE_YEAR_GRAIN),
    Question(states.state_avg_ticket, STATE_YEAR_GRAIN),
    Question(states.state_pareto, STATE_YEAR_GRAIN),
    Question(states.latest_quarter_leaders),
    Question(states.above_average_states, STATE_YEAR_GRAIN),
    Question(states.region_champions, STATE_YEAR_GRAIN),
    Question(states.fastest_states, STATE_YEAR_GRAIN),
    Question(categories.category_totals, NATIONAL_GRAIN),
    Question(categories.category_share, NATIONAL_GRAIN),
    Question(categories.category_avg_ticket, NATIONAL_GRAIN),
    Question(categories.category_share_shift, NATIONAL_GRAIN),
    Question(categories.region_top_category),
    Question(categories.category_pivot, NATIONAL_GRAIN),
    Question(categories.major_categories, NATIONAL_GRAIN),
    Question(categories.category_latest_yoy, NATIONAL_GRAIN),
    Question(growth.value_qoq, NATIONAL_GRAIN),
    Question(growth.value_yoy, NATIONAL_GRAIN),
    Question(growth.moving_average, NATIONAL_GRAIN),
    Question(growth.running_total, NATIONAL_GRAIN),
    Question(growth.peak_quarter, NATIONAL_GRAIN),
    Question(growth.seasonal_uplift, NATIONAL_GRAIN),
    Question(growth.year_share, NATIONAL_GRAIN),
    Question(growth.peak_quarter_per_year, NATIONAL_GRAIN),
    Question(growth.state_qoq),
    Question(growth.users_by_year),
    Question(growth.engagement_by_year),
    Question(growth.cagr, NATIONAL_GRAIN),
    Question(places.district_leaders),
    Question(places.top_districts_per_state),
    Question(places.district_quintile_share),
    Question(places.district_avg_ticket),
    Question(places.active_districts),
    Question(places.fastest_districts),
    Question(places.pincode_leaders),
    Question(places.top_pincodes_per_state),
    Question(places.pincode_concentration),
    Question(places.pincodes_by_users),
    Question(users.latest_users),
    Question(users.states_by_users),
    Question(users.brand_share),
    Question(users.state_engagement),
    Question(users.state_txn_per_user, STATE_YEAR_GRAIN),
    Question(users.users_qoq),
    Question(insurance.insurance_totals),
    Question(insurance.insurance_top_states),
    Question(insurance.insurance_penetration, STATE_YEAR_GRAIN),
    Question(insurance.insurance_yoy),
    Question(insurance.region_avg_premium),
    Question(insurance.insurance_top_districts),
)
