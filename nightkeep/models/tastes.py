"""Article recommendations from a mixture model of reader preferences.

Each reader belongs to one cluster (the ``taste`` column), modeled as a distribution over articles.
Clusters are fitted by classification EM, seeded with the readers who liked the most popular
articles. Recommendations are the top-ranked articles in the reader's cluster. Every step is linear
in the number of likes: there is no reader-article cross join or article co-occurrence self-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightkeep.functions.flags import is_not_deleted
from nightkeep.operators.joins import lookup, prevent_broadcast
from nightkeep.operators.ranking import rank_per_key, top_per_key
from nightkeep.sources.scratch import ScratchSpace

N_CLUSTERS = 20
N_ITERATIONS = 3
# An extra cluster covering all readers, which ranks articles by total like count.
POPULARITY_CLUSTER = N_CLUSTERS
# Weight of the global distribution in each cluster, so that no article has zero probability.
SMOOTHING = 0.1


def get_article_likes(content_like: DataFrame, app_content: DataFrame) -> DataFrame:
    """Return distinct non-deleted likes of non-deleted articles with their earliest timestamp."""
    articles = (
        app_content.filter(is_not_deleted())
        .select(F.col("id").alias("content_id"))
        .distinct()
    )
    likes = (
        content_like.filter(is_not_deleted())
        .select("uid", "content_id", "reg_dt")
        .dropna()
    )
    return (
        lookup(likes, prevent_broadcast(articles), "content_id", "left_semi")
        .groupBy("uid", "content_id")
        .agg(F.min("reg_dt").alias("liked_at"))
    )


def cluster_readers(likes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one row per reader with their cluster (``taste``) and ``n_likes``."""
    most_liked = (
        likes.groupBy("content_id").count().orderBy(F.desc("count"), "content_id")
    )
    seeds = F.lit([row.content_id for row in most_liked.take(N_CLUSTERS)]).cast(
        "array<long>"
    )
    rarest_seed_index = (
        F.nullifzero(F.max(F.array_position(seeds, F.col("content_id")))) - 1
    )
    readers = scratch.save(_aggregate_readers(likes, rarest_seed_index))
    for _ in range(N_ITERATIONS):
        readers = scratch.save(_reassign_clusters(likes, readers))
    return readers


def rank_articles(
    likes: DataFrame, readers: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Rank every liked article within each cluster, including ``POPULARITY_CLUSTER``."""
    scored = _build_article_profiles(
        lookup(likes, prevent_broadcast(readers), "uid")
    ).selectExpr(
        "content_id",
        "overall",
        "posexplode(array_append(by_taste, overall)) AS (taste, in_taste)",
    )
    order_by = [F.desc("in_taste"), F.desc("overall"), "content_id"]
    return rank_per_key(scored, "taste", order_by, scratch).select(
        "taste", "rank", "content_id"
    )


def recommend(
    likes: DataFrame, readers: DataFrame, ranks: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` articles in each reader's cluster that they have not already liked.

    Only the first ``top_n + n_likes`` ranks are candidates. That range is split into pages and
    repartitioned to avoid skew from readers who like nearly every article.
    """
    page_size = 1000
    candidate_ranks = (
        readers.withColumn("last", F.col("n_likes") + top_n)
        .selectExpr(
            "uid",
            "taste",
            "last",
            f"explode(sequence(1L, last, {page_size}L)) AS first",
        )
        .repartition("uid", "first")
        .withColumn("last", F.least("last", F.col("first") + (page_size - 1)))
        .selectExpr("uid", "taste", "explode(sequence(first, last)) AS rank")
    )
    candidates = lookup(
        candidate_ranks, prevent_broadcast(ranks), ["taste", "rank"], "inner"
    )
    unseen = candidates.join(
        prevent_broadcast(likes), ["uid", "content_id"], "left_anti"
    )
    return top_per_key(unseen, "uid", ["rank"], top_n).select(
        "uid", "place", "content_id"
    )


def count_hits(recommendations: DataFrame, holdout_likes: DataFrame) -> int:
    """Count the recommendations that the reader later liked."""
    hits = recommendations.join(
        prevent_broadcast(holdout_likes), ["uid", "content_id"], "left_semi"
    )
    return hits.count()


def _aggregate_readers(likes: DataFrame, cluster: Column) -> DataFrame:
    return likes.groupBy("uid").agg(
        cluster.cast("int").alias("taste"), F.count("*").alias("n_likes")
    )


def _build_article_profiles(clustered_likes: DataFrame) -> DataFrame:
    """Count each article's likes in total (``overall``) and per reader cluster (``by_taste``)."""
    cluster_counts = ", ".join(
        f"count_if(taste = {cluster})" for cluster in range(N_CLUSTERS)
    )
    return clustered_likes.groupBy("content_id").agg(
        F.count("*").alias("overall"),
        F.expr(f"array({cluster_counts})").alias("by_taste"),
    )


def _reassign_clusters(likes: DataFrame, readers: DataFrame) -> DataFrame:
    """Assign each reader to the cluster that maximizes the likelihood of their likes.

    Counts are leave-one-out: a reader's own like is excluded from their current cluster, since
    otherwise assignments would never change.
    """
    likes_per_cluster = dict(readers.groupBy("taste").sum("n_likes").collect())
    scales = [1 / likes_per_cluster.get(cluster, 1) for cluster in range(N_CLUSTERS)]
    scales.append(SMOOTHING / max(1, sum(likes_per_cluster.values())))
    log_likelihoods = ", ".join(
        f"round(sum(ln((by_taste[{cluster}] - int(taste <=> {cluster})) * scales[{cluster}]"
        f" + overall * scales[{N_CLUSTERS}])), 6)"
        for cluster in range(N_CLUSTERS)
    )
    best_cluster = (
        f"array_position(array({log_likelihoods}), greatest({log_likelihoods})) - 1"
    )
    clustered_likes = lookup(likes, prevent_broadcast(readers), "uid")
    enriched = lookup(
        clustered_likes,
        prevent_broadcast(_build_article_profiles(clustered_likes)),
        "content_id",
    )
    return _aggregate_readers(
        enriched.withColumn("scales", F.lit(scales)), F.expr(best_cluster)
    )
