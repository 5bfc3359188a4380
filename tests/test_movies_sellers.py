"""Movie and seller jobs compared with DuckDB SQL."""

import pytest

from tessera.plans import movies, sellers
from tests.compare import assert_same

CASES = [
    (movies.movie_dimension, movies.MOVIE_DIMENSION_SQL, False),
    (movies.movie_genre_bridge, movies.MOVIE_GENRE_BRIDGE_SQL, False),
    (movies.rating_user_activity, movies.RATING_USER_ACTIVITY_SQL, False),
    (movies.rating_fact, movies.RATING_FACT_SQL, False),
    (movies.tag_fact, movies.TAG_FACT_SQL, False),
    (movies.tag_word_counts, movies.TAG_WORD_COUNTS_SQL, False),
    (movies.ratings_integrity_report, movies.RATINGS_INTEGRITY_REPORT_SQL, False),
    (movies.movie_rating_skew_report, movies.MOVIE_RATING_SKEW_REPORT_SQL, False),
    (movies.top_movies_per_genre, movies.TOP_MOVIES_PER_GENRE_SQL, False),
    (movies.ratings_with_user_activity, movies.RATINGS_WITH_USER_ACTIVITY_SQL, False),
    (sellers.seller_metrics, sellers.SELLER_METRICS_SQL, False),
    (sellers.seller_contacts, sellers.SELLER_CONTACTS_SQL, False),
    (sellers.seller_identity, sellers.SELLER_IDENTITY_SQL, False),
    (sellers.seller_normalized, sellers.SELLER_NORMALIZED_SQL, False),
    (sellers.seller_scores, sellers.SELLER_SCORES_SQL, False),
    (sellers.rank_sellers, sellers.RANK_SELLERS_SQL, True),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, fn, sql, ordered):
    assert_same(fn(spark, sf_dir), duck, sql, ordered=ordered)


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, duck_odd, fn, sql, ordered):
    assert_same(fn(spark, odd_dir), duck_odd, sql, ordered=ordered)
