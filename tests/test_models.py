"""Tests for model predictions, evaluated on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from nightkeep.models.abuse import evaluate_against_reviews
from nightkeep.operators.ranking import rank_per_key
from nightkeep.plans import learning
from nightkeep.sources.scratch import create_local_df, temporary_scratch
from nightkeep.sources.warehouse import Warehouse
from tests.messy import generate_messy_tables
from tests.support import (
    parse_ts,
    to_multiset,
    create_df,
    records,
    session_settings,
    fetch_sql_rows,
    write_tables,
)

TARGET_ROWS_SQL = """
    SELECT goods_code, category_id FROM goods WHERE goods_code IN (
        SELECT goods_code FROM goods
        WHERE (category_id > 0) IS NOT TRUE OR reg_dt >= '2023-12-24')"""
LAPSES_SQL = """
    SELECT uid, NOT bool_or(reg_dt::DATE = '2024-01-15') FROM activity WHERE uid IS NOT NULL
    GROUP BY uid HAVING bool_or(reg_dt::DATE = '2024-01-14')"""
ARTICLE_LIKES_SQL = """
    SELECT uid, content_id, min(reg_dt) < '2024-01-09' FROM content_like
    WHERE del_yn = 'N' AND uid IS NOT NULL AND reg_dt IS NOT NULL
        AND content_id IN (SELECT id FROM app_content WHERE del_yn = 'N')
    GROUP BY ALL"""


@pytest.mark.parametrize(
    "job",
    [
        learning.classify_new_goods,
        learning.predict_streak_lapse,
        learning.recommend_content,
        learning.detect_like_abuse,
    ],
)
def test_empty_input_returns_no_scores(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_classifier_meets_holdout_accuracy_threshold(spark, medium_dir, output_dir):
    rows = learning.classify_new_goods(spark, medium_dir, output_dir).collect()
    targets = fetch_sql_rows(medium_dir, TARGET_ROWS_SQL)
    assert sorted(row.goods_code for row in rows) == sorted(
        {code for code, _ in targets}
    )
    assert all(0 < row.confidence <= 1 for row in rows)
    predicted = {row.goods_code: row.predicted_category for row in rows}
    accuracy = mean(
        predicted[code] == category for code, category in targets if category
    )
    assert accuracy >= 0.8
    notes = Warehouse(spark, medium_dir, output_dir).latest("proposed_categories").notes
    assert notes["accuracy"] == pytest.approx(accuracy)


def test_target_labels_do_not_leak_into_training(spark, tmp_path):
    old_ts = parse_ts("2023-11-01")
    recent_ts = parse_ts("2023-12-24")
    goods = records(
        "goods_code goods_name category_id reg_dt sale_price",
        ("1", "green tea", 1, old_ts, 0),
        ("2", "Black Tea", 1, None, -5),
        ("3", "hot pizza", 2, old_ts, None),
        (None, "tea tea", 7, old_ts, None),
        ("tea", "mint TEA", 2, recent_ts, None),
        ("pizza", "cold pizza", 9, old_ts, None),
        ("pizza", None, None, old_ts, None),
        ("blank", None, 0, None, None),
    )
    predictions_df = learning.classify_new_goods(
        spark, write_tables(tmp_path / "some", goods=goods)
    )
    assert to_multiset(predictions_df.drop("confidence")) == to_multiset(
        [("tea", 1), ("pizza", 2), ("blank", 1)]
    )
    no_training_data_dir = write_tables(tmp_path / "none", goods=goods[3:])
    assert learning.classify_new_goods(spark, no_training_data_dir).isEmpty()


def test_lapse_forecast_meets_auc_and_calibration_thresholds(
    spark, medium_dir, output_dir
):
    forecast = dict(
        learning.predict_streak_lapse(spark, medium_dir, output_dir).collect()
    )
    has_lapsed = dict(fetch_sql_rows(medium_dir, LAPSES_SQL))
    assert forecast.keys() == has_lapsed.keys()
    lapsed_scores = [
        probability for uid, probability in forecast.items() if has_lapsed[uid]
    ]
    retained_scores = [
        probability for uid, probability in forecast.items() if not has_lapsed[uid]
    ]
    auc = mean(
        (pos > neg) + (pos == neg) / 2
        for pos in lapsed_scores
        for neg in retained_scores
    )
    assert auc >= 0.7
    assert mean(forecast.values()) == pytest.approx(mean(has_lapsed.values()), abs=0.08)
    notes = Warehouse(spark, medium_dir, output_dir).latest("lapse_forecast").notes
    assert notes["area_under_roc"] == pytest.approx(auc)


def test_frequent_posters_have_lower_lapse_risk(spark, tmp_path):
    rng = random.Random(8)
    frequent_uids = range(40)
    occasional_uids = range(40, 160)
    posts = [
        {
            "uid": uid,
            "reg_dt": parse_ts("2024-01-14 23:59:59") - timedelta(days=days_ago),
        }
        for uid in (*frequent_uids, *occasional_uids)
        for days_ago in range(40)
        if rng.random() < (0.9 if uid in frequent_uids else 0.2)
    ]
    data_dir = write_tables(tmp_path, activity=[*posts, *posts[::7], {}, {"uid": 1}])
    risk = dict(learning.predict_streak_lapse(spark, data_dir).collect())
    assert mean(risk[uid] for uid in frequent_uids if uid in risk) == pytest.approx(
        0.1, abs=0.08
    )
    assert mean(risk[uid] for uid in occasional_uids if uid in risk) == pytest.approx(
        0.8, abs=0.08
    )


def test_posts_on_or_after_forecast_date_do_not_leak_into_model(
    spark, messy_dir, tmp_path
):
    posts = generate_messy_tables(seed=1)["activity"]
    past_posts = [
        post
        for post in posts
        if post["reg_dt"] and post["reg_dt"] < parse_ts("2024-01-15")
    ]
    expected_df = learning.predict_streak_lapse(
        spark, write_tables(tmp_path, activity=past_posts)
    )
    forecast = dict(learning.predict_streak_lapse(spark, messy_dir).collect())
    assert forecast and forecast == pytest.approx(dict(expected_df.collect()))


@pytest.mark.parametrize(
    ("days", "low", "high"), [([14], 0.5, 0.5), ([12, 13, 14], 1e-6, 0.2)]
)
def test_forecast_handles_history_without_lapses(spark, tmp_path, days, low, high):
    posts = [{"uid": 1, "reg_dt": parse_ts(f"2024-01-{day} 08:00")} for day in days]
    (row,) = learning.predict_streak_lapse(
        spark, write_tables(tmp_path, activity=posts)
    ).collect()
    assert low <= row.lapse_probability <= high


@pytest.mark.parametrize(
    ("tables", "least_gain"), [("medium_dir", 2.0), ("messy_dir", 0.0)]
)
def test_recommendations_are_unseen_and_beat_popularity_baseline(
    spark, request, output_dir, tables, least_gain
):
    data_dir = request.getfixturevalue(tables)
    train_likes = defaultdict(set)
    holdout_likes = set()
    for uid, article, is_train in fetch_sql_rows(data_dir, ARTICLE_LIKES_SQL):
        if is_train:
            train_likes[uid].add(article)
        else:
            holdout_likes.add((uid, article))
    popularity = Counter(
        article for articles in train_likes.values() for article in articles
    )
    most_liked = sorted(popularity, key=lambda article: (-popularity[article], article))
    recs_by_user = defaultdict(list)
    recs_df = learning.recommend_content(spark, data_dir, output_dir)
    for uid, rank, article in sorted(recs_df.collect()):
        recs_by_user[uid].append(article)
        assert rank == len(recs_by_user[uid])

    hits = baseline_hits = 0
    assert recs_by_user.keys() <= train_likes.keys()
    for uid, seen_articles in train_likes.items():
        candidates = [article for article in most_liked if article not in seen_articles]
        assert (
            len(recs_by_user[uid])
            == len(set(recs_by_user[uid]) & set(candidates))
            == len(candidates[:10])
        )
        hits += sum((uid, article) in holdout_likes for article in recs_by_user[uid])
        baseline_hits += sum(
            (uid, article) in holdout_likes for article in candidates[:10]
        )
    assert hits >= least_gain * baseline_hits
    notes = Warehouse(spark, data_dir, output_dir).latest("recommendations").notes
    assert (notes["hits"], notes["most_liked_hits"]) == (hits, baseline_hits)


def test_recommender_learns_clusters_and_gives_heavy_user_remaining_articles(
    spark, tmp_path
):
    rng = random.Random(9)
    clusters = [range(start, start + 20) for start in (0, 20, 40)]
    likes = [
        (uid, article)
        for uid in range(600)
        for article in rng.sample(clusters[uid % 3], 8)
    ]
    likes += [(600, article) for article in range(1500)] + [
        (601, 1500),
        (601, 1501),
        (None, 1502),
    ]
    common_fields = {"del_yn": "N", "reg_dt": parse_ts("2024-01-01")}
    rows = [row | common_fields for row in records("uid content_id", *likes)]
    data_dir = write_tables(
        tmp_path,
        app_content=[{"id": article, "del_yn": "N"} for article in range(1503)],
        content_like=[*rows, *rows[::5], {}],
    )
    recs = learning.recommend_content(spark, data_dir).collect()
    assert (
        mean(row.content_id in clusters[row.uid % 3] for row in recs if row.uid < 600)
        > 0.95
    )
    assert sorted(row[1:] for row in recs if row.uid == 600) == [(1, 1500), (2, 1501)]


def test_ranks_are_consecutive_across_partitions(spark):
    df = spark.range(3000).selectExpr("id", "id % 3 AS key")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_conf), temporary_scratch(
        spark, "ranks"
    ) as scratch:
        ranked_df = rank_per_key(df, "key", [F.desc("id")], scratch)
        assert to_multiset(ranked_df) == to_multiset(
            (n, n % 3, 1000 - n // 3) for n in range(3000)
        )


def test_only_injected_bots_are_flagged(spark, tmp_path):
    # Synthetic data: 200 humans, a mass-liking bot (900) and a bot boosting one author (901).
    rng = random.Random(6)
    start = parse_ts("2024-01-01")
    posts = [(n, n % 200, start + timedelta(minutes=10 * n), "N") for n in range(1000)]

    def build_like(uid, post, delay_seconds):
        return uid, post[0], post[2] + timedelta(seconds=delay_seconds), "N"

    likes = [
        build_like(uid, post, rng.randint(60, 90_000))
        for uid in range(200)
        for post in rng.sample(posts, rng.randint(1, 60 if uid < 5 else 15))
    ]
    likes += [build_like(900, post, 1) for post in posts]
    likes += [
        build_like(901, post, 30 * n) for post in posts[7::200] for n in range(1, 80)
    ]
    follows = [(uid, rng.randrange(200), "N") for uid in range(200) for _ in range(3)]
    follows += [(900, uid, "Y") for uid in range(200)]
    likes_with_ids = [(like_id, *row) for like_id, row in enumerate(likes)]
    data_dir = write_tables(
        tmp_path,
        users=[{"uid": uid, "del_yn": "N"} for uid in [*range(200), 900]],
        activity=records("id uid reg_dt del_yn", *posts) + [{}],
        activity_like=records(
            "id uid activity_id reg_dt del_yn", *likes_with_ids, *likes_with_ids
        ),
        follow=records("uid following_uid del_yn", *follows),
    )
    scores = {
        row.uid: row for row in learning.detect_like_abuse(spark, data_dir).collect()
    }
    assert {uid for uid, row in scores.items() if row.is_suspect} == {900, 901}
    assert all(0 <= row.abuse_score < 1 for row in scores.values())
    assert {"instant_likes", "unreturned_follows"} <= set(
        scores[900].reasons.split(",")
    )
    assert {"repeat_likes", "likes_to_one_author"} <= set(
        scores[901].reasons.split(",")
    )
    mass_liker = scores[900]
    assert (mass_liker.live_likes, mass_liker.live_follows, mass_liker.n_follows) == (
        1000,
        0,
        200,
    )
    assert (scores[900].is_member, scores[901].is_member) == (True, False)


def test_every_account_that_likes_or_follows_gets_one_abuse_score(spark, messy_dir):
    accounts_sql = """
        SELECT uid FROM activity_like WHERE uid IS NOT NULL AND id IS NOT NULL
            AND activity_id IS NOT NULL
        UNION SELECT uid FROM follow WHERE uid <> following_uid"""
    scores_df = learning.detect_like_abuse(spark, messy_dir).dropna()
    assert to_multiset(scores_df.select("uid")) == to_multiset(
        fetch_sql_rows(messy_dir, accounts_sql)
    )


def test_single_review_does_not_label_account_automated(spark, empty_dir):
    scores_df = create_local_df(
        spark,
        [(uid, uid == 1, uid / 8, 10) for uid in range(1, 6)],
        "uid long, is_suspect boolean, abuse_score double, live_likes long",
    )
    first_ts = parse_ts("2024-01-01")
    second_ts = parse_ts("2024-01-02")
    reviews = records(
        "uid automated_yn reviewed_at",
        *[
            (1, "Y", first_ts),
            (1, "Y", second_ts),
            (1, "N", second_ts),
            (2, "Y", first_ts),
            (2, "Y", first_ts),
        ],
        *[(3, "N", first_ts), (4, None, first_ts), (None, "Y", first_ts)],
    )
    assert to_multiset(
        evaluate_against_reviews(scores_df, create_df(spark, "account_review", reviews))
    ) == to_multiset(
        [
            ("automated", True, 1, 0.125, 10),
            ("disputed", False, 1, 0.25, 10),
            ("human", False, 1, 0.375, 10),
            ("unreviewed", False, 2, 0.5625, 20),
        ]
    )
    assert learning.abuse_review_agreement(spark, empty_dir).isEmpty()
