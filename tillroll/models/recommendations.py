"""Product recommendations based on association rules between products ordered together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models.features import CUTOFF, bought_before
from tillroll.operators.cooccurrence import Baskets, find_frequent_pairs
from tillroll.operators.joins import many_to_many_join, salted_join
from tillroll.operators.ranking import number_within_groups, top_k_per_group
from tillroll.operators.reshape import union_all
from tillroll.operators.weights import tally
from tillroll.sources.shop import Source, open_shop
from tillroll.workspace import materialize

# Confidence is smoothed as if the antecedent appeared in this many extra orders without the consequent.
PRIOR_ORDERS = 10

_FIRST_PAGE_BITS = 4
_SALTED_PAGE_ROWS = 2**14


def product_recommendations(
    spark: SparkSession, source: Source, k: int = 10, cutoff: str = CUTOFF
) -> DataFrame:
    """Recommend to each customer with a purchase before ``cutoff`` the top ``k`` products they had not yet bought.

    A product's score is the highest confidence of any rule leading to it from the customer's purchases,
    and at least its support (share of all orders), so customers with no matching rules get best sellers.
    """
    shop = open_shop(spark, source)
    past_orders = shop.orders.filter(bought_before(cutoff))
    order_customers = materialize(
        past_orders.select("order_id", "customer_id").dropna().distinct()
    )
    items = salted_join(
        shop.items,
        order_customers.select("order_id").distinct(),
        "order_id",
        "left_semi",
    )
    baskets = Baskets.of(items, "order_id", "product_id")
    customer_items = many_to_many_join(
        [baskets.members, order_customers.toDF("basket", "customer_id")], "basket"
    )
    purchases = materialize(
        customer_items.select(
            "customer_id", F.col("item").alias("product_id")
        ).distinct()
    )
    return recommend_top_k(purchases, mine_association_rules(baskets), k)


def mine_association_rules(baskets: Baskets) -> DataFrame:
    """Return each rule's antecedent (``cause``), consequent (``product_id``) and ``score``.

    Rules with a null antecedent are popularity fallbacks that apply to every customer.
    """
    popularity = materialize(
        tally(baskets.members, F.col("item").alias("cause"), count="n_orders")
    )
    directed_pairs = F.stack(F.lit(2), "item_a", "item_b", "item_b", "item_a").alias(
        "cause", "product_id"
    )
    # Subtract one shared order to discount chance co-occurrence.
    confidence = (F.col("n_shared") - 1) / (F.col("n_orders") + PRIOR_ORDERS)
    pair_rules = salted_join(
        find_frequent_pairs(baskets).select(directed_pairs, "n_shared"),
        popularity,
        "cause",
    )
    fallback_rules = popularity.select(
        F.col("cause").alias("product_id"),
        (F.col("n_orders") / baskets.count).alias("score"),
    )
    return union_all(
        [
            pair_rules.select("cause", "product_id", confidence.alias("score")),
            fallback_rules,
        ]
    )


def recommend_top_k(purchases: DataFrame, rules: DataFrame, k: int) -> DataFrame:
    """Return each customer's exact top ``k`` under ``rules`` without scoring every customer-product pair.

    A customer who bought n products excludes at most n rules per antecedent, so only its top ``k + n``
    are needed. Rules are bucketed into pages that double in size, which turns that bound into a join key.
    """
    score_order = [F.desc("score"), "product_id"]
    # Every customer joins to the fallback rules, so their pages are salted. Smaller pages get more salt buckets.
    n_salts = F.when(
        F.col("cause").isNull(), F.ceil(_SALTED_PAGE_ROWS / F.pow(2, "page"))
    ).otherwise(1)
    ranked_rules = (
        number_within_groups(rules, ["cause"], score_order, "place")
        .withColumn("page", _page_for_rank(F.col("place")))
        .withColumn("lane", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    )
    rank_limits = materialize(
        purchases.groupBy("customer_id").agg((F.count("*") + k).alias("depth"))
    )
    customer_pages = (
        union_all(
            [
                salted_join(
                    purchases.withColumnRenamed("product_id", "cause"),
                    rank_limits,
                    "customer_id",
                ),
                rank_limits,
            ]
        )
        .withColumn(
            "page",
            F.explode(
                F.sequence(F.lit(_FIRST_PAGE_BITS), _page_for_rank(F.col("depth")))
            ),
        )
        .withColumn("lane", F.pmod(F.xxhash64("customer_id"), n_salts))
    )
    matched_rules = salted_join(
        customer_pages, ranked_rules, ["cause", "page", "lane"], null_safe=True
    )
    matched_rules = matched_rules.filter(F.col("place") <= F.col("depth"))
    candidates = (
        union_all(
            [matched_rules.select("customer_id", "product_id", "score"), purchases]
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), F.max(F.isnull("score")).alias("is_owned"))
        .filter(~F.col("is_owned"))
    )
    top_k = top_k_per_group(candidates, ["customer_id"], score_order, k, "position")
    return top_k.select("customer_id", "position", "product_id", "score")


def _page_for_rank(rank: Column) -> Column:
    """Return the bit length of ``rank`` as its page number; the smallest ranks share the first page."""
    return F.greatest(F.length(F.bin(rank)), F.lit(_FIRST_PAGE_BITS))
