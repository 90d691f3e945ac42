"""Community-based restaurant recommendations.

Label propagation groups clients and restaurants into communities, mostly neighbourhoods: each side of
the bipartite graph in turn adopts the most common label among its neighbours. Clients are recommended
the most popular restaurants in their community. They are never compared pairwise or scored against all
restaurants, so the cost scales only with the number of subscriptions. Hot keys are spread over many tasks:
chains, clients with very many subscriptions, and the top of the global ranking, which every client joins to.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcast.operators.dedup import first_per_key, top_n_per_key
from nearcast.operators.hot_keys import HotKeys
from nearcast.operators.ordered import with_row_index
from nearcast.plans.campaigns import deduplicate_subscribers
from nearcast.scratch import materialize

_SUBSCRIPTION_KEY = ["client_id", "restaurant_id"]
_COMMUNITY_RESTAURANT_KEY = ["community", "restaurant_id"]
_COMMUNITY_RANK_KEY = ["community", "place"]
_GLOBAL_COMMUNITY = -1

# Restaurants above this multiple of the mean subscriber count span communities, so their votes are down-weighted.
_CHAIN_SIZE = 5


def recommend(
    subscriptions: DataFrame, top_n: int = 5, num_iterations: int = 3
) -> DataFrame:
    """Recommend `top_n` restaurants per client that they do not subscribe to, ranked best first in `choice`.

    `subscriptions` must hold distinct pairs. Falls back to global popularity if a community has too few candidates.
    """
    client_communities = materialize(
        detect_client_communities(subscriptions, num_iterations)
    )
    memberships = client_communities.withColumn(
        "community", F.explode(F.array("community", F.lit(_GLOBAL_COMMUNITY)))
    )
    hot_clients = HotKeys(client_communities.select("client_id", "subscriptions"))
    community_subscriptions = hot_clients.join(
        subscriptions, memberships, "client_id", spread_by="restaurant_id"
    )
    subscriber_counts = community_subscriptions.groupBy(
        *_COMMUNITY_RESTAURANT_KEY
    ).count()
    rankings = materialize(
        with_row_index(
            subscriber_counts,
            ["community"],
            [F.desc("count"), "restaurant_id"],
            "place",
        )
    )

    # A client's candidate ranks start at the top of a ranking or right after a restaurant they subscribe to.
    ranked_subscriptions = HotKeys(
        rankings.select(*_COMMUNITY_RESTAURANT_KEY, "count")
    ).join(
        community_subscriptions,
        rankings,
        _COMMUNITY_RESTAURANT_KEY,
        spread_by="client_id",
    )
    subscribed_ranks = ranked_subscriptions.where(
        F.col("place") < F.col("subscriptions") + top_n
    ).drop("restaurant_id", "count")
    start_ranks = materialize(
        memberships.withColumn("place", F.lit(-1)).unionByName(subscribed_ranks)
    )
    candidate_ranks = start_ranks.selectExpr(
        "client_id",
        "community",
        f"explode(sequence(place + 1, place + {top_n})) AS place",
    )
    candidates = (
        HotKeys(candidate_ranks.groupBy(*_COMMUNITY_RANK_KEY).count())
        .join(candidate_ranks, rankings, _COMMUNITY_RANK_KEY, spread_by="client_id")
        .join(subscriptions, _SUBSCRIPTION_KEY, "left_anti")
        .select(
            *_SUBSCRIPTION_KEY,
            (F.col("community") == _GLOBAL_COMMUNITY).alias("fallback"),
            "place",
        )
    )
    order_by = ["fallback", "place"]
    recommendations = top_n_per_key(
        first_per_key(candidates, _SUBSCRIPTION_KEY, order_by),
        ["client_id"],
        order_by,
        top_n,
        "choice",
    )
    return recommendations.select("client_id", "choice", "restaurant_id")


def detect_client_communities(
    subscriptions: DataFrame, num_iterations: int
) -> DataFrame:
    """Return each client's `community`, a non-negative label, and their number of `subscriptions`."""
    subscriber_counts = subscriptions.groupBy("restaurant_id").count()
    hot_restaurants = HotKeys(subscriber_counts)
    hot_clients = HotKeys(subscriptions.groupBy("client_id").count())
    weight = F.least(
        _CHAIN_SIZE * subscriber_counts.agg(F.avg("count")).scalar() / F.col("count"),
        F.lit(1.0),
    )
    # Integer sums are order-independent, which keeps ties, and therefore the result, deterministic.
    vote_weights = subscriber_counts.withColumn("count", F.ceil(1000 * weight))
    edges = materialize(
        hot_restaurants.join(
            subscriptions, vote_weights, "restaurant_id", spread_by="client_id"
        )
    )

    def assign_communities(
        labeled_edges: DataFrame, node_col: str, vote_weight: Column
    ) -> DataFrame:
        vote_totals = labeled_edges.groupBy(node_col, "community").agg(
            F.sum(vote_weight).alias("votes"), F.count("*").alias("subscriptions")
        )
        total_subscriptions = F.sum("subscriptions").alias("subscriptions")
        return first_per_key(
            vote_totals, [node_col], [-F.col("votes"), "community"], total_subscriptions
        ).drop("votes")

    initial_label = F.shiftrightunsigned(F.xxhash64("restaurant_id"), 1)
    clients = assign_communities(
        edges.withColumn("community", initial_label), "client_id", F.col("count")
    )
    for _ in range(num_iterations - 1):
        restaurants = assign_communities(
            hot_clients.join(edges, clients, "client_id", "restaurant_id"),
            "restaurant_id",
            F.lit(1),
        )
        clients = assign_communities(
            hot_restaurants.join(edges, restaurants, "restaurant_id", "client_id"),
            "client_id",
            F.col("count"),
        )
    return clients


def evaluate_recommendations(
    subscribers: DataFrame, top_n: int = 5, min_subscriptions: int = 3
) -> DataFrame:
    """Recommend with one subscription held out per client with at least `min_subscriptions`; `held_out` marks the hits.

    The subscription with the smallest MD5 digest of `client:restaurant` is held out, so that runs are comparable.
    """
    subscriptions = deduplicate_subscribers(subscribers)
    pair_hash = F.md5(F.concat_ws(":", *_SUBSCRIPTION_KEY))
    holdout = (
        first_per_key(
            subscriptions, ["client_id"], [pair_hash], F.count("*").alias("size")
        )
        .where(F.col("size") >= min_subscriptions)
        .select(*_SUBSCRIPTION_KEY, F.lit(True).alias("held_out"))
    )
    training = materialize(subscriptions.join(holdout, _SUBSCRIPTION_KEY, "left_anti"))
    recommendations = recommend(training, top_n)
    return (
        recommendations.join(holdout, _SUBSCRIPTION_KEY, "left")
        .select(*recommendations.columns, "held_out")
        .fillna(False)
    )
