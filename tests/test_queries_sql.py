"""Every query with a SQL statement of its result, compared over whole tables.

The same statement runs in DuckDB over the same parquet files; the two
results must be equal as multisets (floats to six decimals).
"""

import os

import pytest

from quarry.plans import (
    book_index, browsing, flights, grades, graphs, history, network, punctuality, ratings, recommend, words)
from tests.conftest import data_root
from tests.oracle import compare

CASES = [
    (ratings.read_ratings, ratings.READ_RATINGS_SQL),
    (ratings.rating_rejects, ratings.RATING_REJECTS_SQL),
    (ratings.read_movies, ratings.READ_MOVIES_SQL),
    (ratings.movie_rejects, ratings.MOVIE_REJECTS_SQL),
    (ratings.drop_header_lines, ratings.DROP_HEADER_LINES_SQL),
    (ratings.rating_catalog_counts, ratings.RATING_CATALOG_COUNTS_SQL),
    (ratings.mean_rating_by_movie, ratings.MEAN_RATING_BY_MOVIE_SQL),
    (ratings.user_mean_rating, ratings.USER_MEAN_RATING_SQL),
    (ratings.user_history, ratings.USER_HISTORY_SQL),
    (recommend.co_ratings, recommend.CO_RATINGS_SQL),
    (recommend.user_cosine, recommend.USER_COSINE_SQL),
    (recommend.similar_user_pairs, recommend.SIMILAR_USER_PAIRS_SQL),
    (recommend.symmetric_similarities, recommend.SYMMETRIC_SIMILARITIES_SQL),
    (recommend.top_neighbors, recommend.TOP_NEIGHBORS_SQL),
    (recommend.neighbor_ratings, recommend.NEIGHBOR_RATINGS_SQL),
    (recommend.predict_ratings, recommend.PREDICT_RATINGS_SQL),
    (recommend.top_recommendations, recommend.TOP_RECOMMENDATIONS_SQL),
    (recommend.attach_titles, recommend.ATTACH_TITLES_SQL),
    (recommend.movie_recommendations, recommend.MOVIE_RECOMMENDATIONS_SQL),
    (recommend.recommend_unseen, recommend.RECOMMEND_UNSEEN_SQL),
    (recommend.recommendations_for_user, recommend.RECOMMENDATIONS_FOR_USER_SQL),
    (grades.read_students, grades.READ_STUDENTS_SQL),
    (grades.student_rejects, grades.STUDENT_REJECTS_SQL),
    (grades.grade_bands, grades.GRADE_BANDS_SQL),
    (grades.student_grade_report, grades.STUDENT_GRADE_REPORT_SQL),
    (grades.grade_distribution, grades.GRADE_DISTRIBUTION_SQL),
    (words.long_lowercase_tokens, words.LONG_LOWERCASE_TOKENS_SQL),
    (words.word_counts, words.WORD_COUNTS_SQL),
    (words.textbook_top_words, words.TEXTBOOK_TOP_WORDS_SQL),
    (words.top_words_per_book, words.TOP_WORDS_PER_BOOK_SQL),
    (browsing.webkit_visit_times, browsing.WEBKIT_VISIT_TIMES_SQL),
    (browsing.visits_in_range, browsing.VISITS_IN_RANGE_SQL),
    (browsing.visit_urls, browsing.VISIT_URLS_SQL),
    (browsing.url_domains, browsing.URL_DOMAINS_SQL),
    (browsing.weekly_domain_visits, browsing.WEEKLY_DOMAIN_VISITS_SQL),
    (browsing.weekly_top_domains, browsing.WEEKLY_TOP_DOMAINS_SQL),
    (browsing.daily_domain_visits, browsing.DAILY_DOMAIN_VISITS_SQL),
    (browsing.top_domains_per_profile, browsing.TOP_DOMAINS_PER_PROFILE_SQL),
    (browsing.browsing_sessions, browsing.BROWSING_SESSIONS_SQL),
    (browsing.domain_referrals, browsing.DOMAIN_REFERRALS_SQL),
    (words.distinctive_words_per_book, words.DISTINCTIVE_WORDS_PER_BOOK_SQL),
    (recommend.recommendation_coverage, recommend.RECOMMENDATION_COVERAGE_SQL),
    (graphs.suggested_follows, graphs.SUGGESTED_FOLLOWS_SQL),
    (graphs.route_degree_report, graphs.ROUTE_DEGREE_REPORT_SQL),
    (graphs.route_in_degrees, graphs.ROUTE_IN_DEGREES_SQL),
    (graphs.route_out_degrees, graphs.ROUTE_OUT_DEGREES_SQL),
    (graphs.route_degrees, graphs.ROUTE_DEGREES_SQL),
    (graphs.hub_airports, graphs.HUB_AIRPORTS_SQL),
    (graphs.route_pagerank, graphs.ROUTE_PAGERANK_SQL),
    (graphs.graph_integrity, graphs.GRAPH_INTEGRITY_SQL),
    (graphs.social_graph_report, graphs.SOCIAL_GRAPH_REPORT_SQL),
    (graphs.member_in_degrees, graphs.MEMBER_IN_DEGREES_SQL),
    (graphs.member_degrees, graphs.MEMBER_DEGREES_SQL),
    (graphs.count_follow_edges, graphs.COUNT_FOLLOW_EDGES_SQL),
    (graphs.member_pagerank, graphs.MEMBER_PAGERANK_SQL),
    (flights.flight_delay_regression, flights.FLIGHT_DELAY_REGRESSION_SQL),
    (flights.flight_schedule_times, flights.FLIGHT_SCHEDULE_TIMES_SQL),
    (flights.flight_delays, flights.FLIGHT_DELAYS_SQL),
    (flights.mean_delay_by_flight, flights.MEAN_DELAY_BY_FLIGHT_SQL),
    (flights.flight_split, flights.FLIGHT_SPLIT_SQL),
    (flights.flight_features, flights.FLIGHT_FEATURES_SQL),
    (flights.delay_predictions, flights.DELAY_PREDICTIONS_SQL),
    (flights.delay_model_metrics, flights.DELAY_MODEL_METRICS_SQL),
    (network.fewest_flights, network.FEWEST_FLIGHTS_SQL),
    (network.member_clustering, network.MEMBER_CLUSTERING_SQL),
    (punctuality.on_time_report, punctuality.ON_TIME_REPORT_SQL),
    (history.rating_history, history.RATING_HISTORY_SQL),
    (book_index.book_index, book_index.BOOK_INDEX_SQL),
]


def _folders():
    # The smallest scale, and a copy with nulls, repeated rows and keys when present.
    out = [os.path.join(data_root(), "sf0.001")]
    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    for candidate in (os.path.join(data_root(), "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.mark.parametrize("root", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("query,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_query_equals_sql(spark, query, sql, root):
    got, want, diff = compare(query(spark, root), root, sql)
    assert not diff, (len(got), len(want), list(diff.items())[:5])


@pytest.mark.parametrize("query,sql", [
    (recommend.movie_recommendations, recommend.MOVIE_RECOMMENDATIONS_SQL),
    (graphs.member_pagerank, graphs.MEMBER_PAGERANK_SQL),
    (flights.delay_predictions, flights.DELAY_PREDICTIONS_SQL),
], ids=["movie_recommendations", "member_pagerank", "delay_predictions"])
def test_same_result_without_adaptive_execution(spark, query, sql):
    root = os.path.join(data_root(), "sf0.001")
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got, want, diff = compare(query(spark, root), root, sql)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    assert not diff, (len(got), len(want), list(diff.items())[:5])
