"""Process paid subscriptions from a changelog topic, where each record is an upsert or a tombstone for its key."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearcast.functions.messages import decode_utf8
from nearcast.operators.decode import decode_json
from nearcast.operators.dedup import last_per_key
from nearcast.operators.ordered import (
    BLOCK_COLUMN,
    assign_range_blocks,
    with_exclusive_prefix_sum,
)
from nearcast.schemas import ARRIVAL_ORDER, SUBSCRIPTION_EVENT_SCHEMA


def decode_subscription_changes(records: DataFrame) -> DataFrame:
    """Decode keyed records, keeping parseable subscriptions and tombstones (null values, flagged as `deleted`)."""
    keyed_records = records.where(F.col("msg_key").isNotNull())
    is_tombstone = F.col("msg_value").isNull().alias("deleted")
    return (
        decode_json(
            keyed_records,
            SUBSCRIPTION_EVENT_SCHEMA,
            keep=["msg_key", is_tombstone, *ARRIVAL_ORDER],
        )
        .where(F.col("deleted") | F.col("subscription_id").isNotNull())
        .select("msg_key", *SUBSCRIPTION_EVENT_SCHEMA.names, "deleted", *ARRIVAL_ORDER)
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per key. Tombstones are retained so an out-of-order change cannot restore a deleted key."""
    return last_per_key(changes, ["msg_key"], ARRIVAL_ORDER)


def get_active_subscriptions(latest_state: DataFrame) -> DataFrame:
    return latest_state.where(~F.col("deleted")).select(
        decode_utf8("msg_key").alias("msg_key"),
        *SUBSCRIPTION_EVENT_SCHEMA.names,
        F.col("msg_timestamp").alias("updated_at")
    )


def summarize_prices(active_subscriptions: DataFrame) -> DataFrame:
    """Compute the count, total, range and exact median of prices per trimmed, uppercased currency.

    Spark's built-in median collects all of a currency's prices in one task. Instead, this ranks
    them across tasks and selects only the middle one or two.
    """
    price = F.col("price")
    priced_count = F.col("priced")
    cheaper_count = F.col("cheaper")
    currency = F.translate(F.trim("currency"), ascii_lowercase, ascii_uppercase).alias(
        "currency"
    )
    price_counts = active_subscriptions.groupBy(currency, price).agg(
        F.count("*").alias("subscriptions"), F.count(price).alias("priced")
    )
    ranked = with_exclusive_prefix_sum(
        price_counts, ["currency"], ["price"], priced_count, "cheaper"
    )
    currency_counts = ranked.groupBy(F.col("currency").alias("of_currency")).agg(
        F.sum(priced_count).alias("size")
    )
    median_ranks = [F.shiftright(F.col("size") - 1, 1), F.shiftright("size", 1)]
    lower_median, upper_median = (
        F.max(
            F.when(
                (cheaper_count <= rank) & (rank < cheaper_count + priced_count), price
            )
        )
        for rank in median_ranks
    )
    return (
        ranked.join(currency_counts, F.col("currency").eqNullSafe(F.col("of_currency")))
        .groupBy("currency")
        .agg(
            F.sum("subscriptions").alias("subscriptions"),
            F.sum(priced_count).alias("priced"),
            F.sum(price * priced_count).alias("total_price"),
            F.min(price).alias("min_price"),
            (lower_median / 2 + upper_median / 2).alias("median_price"),
            F.max(price).alias("max_price"),
        )
    )


def build_price_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per subscription, with one version per period of unchanged price and currency.

    Periods are first computed within equal-sized blocks. For subscriptions spanning multiple blocks,
    they are then merged across block boundaries using one summary row per block.
    """
    terms = F.col("terms")
    events = (
        decode_json(records, SUBSCRIPTION_EVENT_SCHEMA, keep=ARRIVAL_ORDER)
        .dropna(subset=["subscription_id", "price"])
        .select(
            "subscription_id",
            F.struct("price", "currency").alias("terms"),
            *ARRIVAL_ORDER
        )
    )
    block_window = Window.partitionBy("subscription_id", BLOCK_COLUMN)
    arrival_window = block_window.orderBy(*ARRIVAL_ORDER)
    block_periods = (
        assign_range_blocks(events, ["subscription_id", *ARRIVAL_ORDER])
        .withColumn("changed", ~terms.eqNullSafe(F.lag(terms).over(arrival_window)))
        .withColumn("piece", F.count_if("changed").over(arrival_window))
        .groupBy("subscription_id", BLOCK_COLUMN, "piece", terms)
        .agg(F.min("msg_timestamp").alias("valid_from"), F.count("*").alias("records"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(block_window.orderBy("piece"))
        )
    )

    subscription_window = Window.partitionBy("subscription_id").orderBy(BLOCK_COLUMN)
    continues_previous_period = (
        F.col("first_terms")
        .eqNullSafe(F.lag("last_terms").over(subscription_window))
        .cast("int")
    )
    block_boundaries = (
        block_periods.groupBy("subscription_id", BLOCK_COLUMN)
        .agg(
            F.count("*").alias("pieces"),
            F.min_by(terms, "piece").alias("first_terms"),
            F.max_by(terms, "piece").alias("last_terms"),
            F.min("valid_from").alias("block_from"),
        )
        .withColumn("new_periods", F.col("pieces") - continues_previous_period)
        .select(
            "subscription_id",
            BLOCK_COLUMN,
            (F.sum("new_periods").over(subscription_window) - F.col("pieces")).alias(
                "version_shift"
            ),
            F.lead("block_from").over(subscription_window).alias("next_block_from"),
        )
    )
    version = (F.col("piece") + F.col("version_shift")).cast("int").alias("version")
    return (
        block_periods.join(block_boundaries, ["subscription_id", BLOCK_COLUMN])
        .groupBy(
            "subscription_id",
            version,
            terms["price"].alias("price"),
            terms["currency"].alias("currency"),
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "next_block_from"), BLOCK_COLUMN).alias(
                "valid_to"
            ),
            F.sum("records").alias("records"),
        )
    )
