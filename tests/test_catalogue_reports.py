"""Catalogue analytics agree with their SQL statements."""

import pytest

from reelhouse.plans import analytics, catalogue
from tests.conftest import assert_same, duck

CASES = [
    (catalogue.raw_zone_curate, catalogue.RAW_ZONE_CURATE_SQL),
    (analytics.titles_by_type_and_year, analytics.TITLES_BY_TYPE_AND_YEAR_SQL),
    (analytics.titles_by_country, analytics.TITLES_BY_COUNTRY_SQL),
    (analytics.titles_by_genre, analytics.TITLES_BY_GENRE_SQL),
    (analytics.genre_pairs, analytics.GENRE_PAIRS_SQL),
    (analytics.cast_credits, analytics.CAST_CREDITS_SQL),
    (analytics.director_filmography, analytics.DIRECTOR_FILMOGRAPHY_SQL),
    (analytics.top_cast_members, analytics.TOP_CAST_MEMBERS_SQL),
    (analytics.duration_parsed, analytics.DURATION_PARSED_SQL),
    (analytics.additions_by_month, analytics.ADDITIONS_BY_MONTH_SQL),
    (analytics.catalogue_rollup, analytics.CATALOGUE_ROLLUP_SQL),
    (analytics.episode_feed_summary, analytics.EPISODE_FEED_SUMMARY_SQL),
    (analytics.description_word_index, analytics.DESCRIPTION_WORD_INDEX_SQL),
]


@pytest.mark.parametrize("plan,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_report_matches_sql(spark, request, which, plan, query):
    folder = request.getfixturevalue(which)
    assert_same(plan(spark, folder), duck(folder), query)
