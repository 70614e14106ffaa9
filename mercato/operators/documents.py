"""Nested documents for the document store: customer profiles, product catalog
entries and reviews, with activity histories and free-form specifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.dates import midnight_utc
from mercato.functions.text import blank_to_null, trim_text
from mercato.operators.maintenance import rating_means
from mercato.schemas import ACTIVITY_EVENT
from mercato.sources.feeds import POSITION

ACTIVITY_LIST = "array<struct<timestamp:timestamp,action:string,product_id:bigint,category:string>>"


def _empty_activity() -> Column:
    return F.array().cast(ACTIVITY_LIST)


def _preferences(channel: Column, interests: Column) -> Column:
    return F.struct(channel.cast("string").alias("comm_channel"),
                    interests.cast("array<string>").alias("interests"))


def customer_documents(customers: DataFrame) -> DataFrame:
    """One profile document per customer, with empty activity and preferences."""
    return customers.select(
        F.col("customer_id").alias("customer_id_sql"),
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        "email",
        F.struct("city", "state", blank_to_null(trim_text("zipcode")).alias("zip")).alias("location"),
        midnight_utc("registration_date").alias("registration_date"),
        _empty_activity().alias("recent_activity_log"),
        _preferences(F.lit(None), F.array()).alias("customer_preferences"),
        F.create_map().cast("map<string,string>").alias("social_media_handles"),
    )


# Placeholder specifications written at migration time; the wording is free.
SPECIFICATIONS_PLACEHOLDER = '{"note": "Specifications to be added"}'


def product_documents(products: DataFrame, categories: DataFrame, reviews: DataFrame) -> DataFrame:
    """One catalog document per product; unknown categories read 'Uncategorized'."""
    rating = rating_means(reviews)
    return (
        products.join(categories, "category_id", "left")
        .join(rating, "product_id", "left")
        .select(
            F.col("product_id").alias("product_id_sql"),
            F.col("product_name").alias("name"),
            F.col("price").cast("double").alias("price"),
            F.coalesce("category_name", F.lit("Uncategorized")).alias("category"),
            F.when(F.col("current_rating") != 0, F.col("current_rating").cast("double"))
            .alias("sql_current_rating"),
            F.parse_json(F.lit(SPECIFICATIONS_PLACEHOLDER)).alias("specifications"),
        )
    )


def review_documents(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        F.col("review_id").alias("review_id_sql"),
        F.col("product_id").alias("product_id_sql"),
        F.col("customer_id").alias("customer_id_sql"),
        F.col("rating").cast("double").alias("rating"),
        "review_text",
        midnight_utc("review_date").alias("review_date"),
        F.array().cast("array<string>").alias("media_attachments"),
        F.lit(0).alias("upvotes"),
    )


def _event(ts: str = "event_time") -> Column:
    return F.struct(
        F.col(ts).alias("timestamp"), "action", "product_id", "category"
    ).cast(ACTIVITY_EVENT)


def known_events(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """Activity of existing customers, each event_id once."""
    return (
        activity.where(F.col("customer_id").isNotNull())
        .drop(POSITION)
        .distinct()
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )


def customer_activity_profile(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Every customer's full activity in time order and the categories they showed interest in.

    Events are gathered with ``collect_list``, which Spark aggregates partially
    on the map side, then sorted by (event_time, event_id).
    """
    events = known_events(activity, customers)
    per_customer = events.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("event_time", "event_id", "action", "product_id",
                                             "category"))).alias("_events"),
        F.array_sort(F.collect_set("category")).alias("_interests"),
    )
    log = F.transform(F.col("_events"), lambda e: F.struct(
        e["event_time"].alias("timestamp"), e["action"].alias("action"),
        e["product_id"].alias("product_id"), e["category"].alias("category")))
    return customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        F.col("customer_id").alias("customer_id_sql"),
        F.coalesce(log.cast(ACTIVITY_LIST), _empty_activity()).alias("recent_activity_log"),
        _preferences(F.lit("email"), F.coalesce("_interests", F.array())).alias("customer_preferences"),
    )


def bring_activity(profiles: DataFrame, activity: DataFrame) -> DataFrame:
    """``profiles`` with the activity and preferences of ``activity``; profiles it does not name stay as they are."""
    fields = ["recent_activity_log", "customer_preferences"]
    new = activity.select("customer_id_sql", F.struct(*fields).alias("_new"))
    return profiles.join(new, "customer_id_sql", "left").withColumns({
        f: F.when(F.col("_new").isNotNull(), F.col("_new")[f]).otherwise(F.col(f)) for f in fields}).drop("_new")


def first_arrivals(activity: DataFrame) -> DataFrame:
    """Each event_id once, at the place it first arrived."""
    w = Window.partitionBy("event_id").orderBy(POSITION)
    return activity.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def append_events(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Profiles with ``events`` appended to their activity in arrival order.

    ``events`` carries customer_id, the event fields and an ordering column
    ``_order``; events of customers without a profile are dropped.
    """
    batch = events.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_order"), _event().alias("e")))).alias("_new")
    )
    joined = profiles.join(
        batch.withColumnRenamed("customer_id", "customer_id_sql"), "customer_id_sql", "left"
    )
    appended = F.concat(
        F.coalesce("recent_activity_log", _empty_activity()),
        F.coalesce(F.transform("_new", lambda x: x["e"]), _empty_activity()),
    )
    return joined.withColumn("recent_activity_log", appended).drop("_new")


def append_activity(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Whole profiles of customer_documents with every known event appended in arrival order."""
    events = (
        first_arrivals(activity.where(F.col("customer_id").isNotNull()))
        .withColumn("_order", F.col(POSITION))
    )
    return append_events(customer_documents(customers), events)


def profiles_by_state(documents: DataFrame) -> DataFrame:
    return (
        documents.groupBy(F.col("location.state").alias("state"))
        .agg(F.count(F.lit(1)).alias("profiles"))
        .orderBy(F.desc("profiles"), F.asc("state"))
    )


def specification_patches(products: DataFrame) -> DataFrame:
    """Free-form specification objects derived from each product's own data.

    Shapes differ: described products get text facts, the others price facts.
    """
    described = F.col("product_description").isNotNull() & (F.col("product_description") != "")
    words = F.size(F.split(F.col("product_description"), r"\s+"))
    text_spec = F.to_json(F.struct(
        F.lit("described").alias("kind"),
        words.alias("description_words"),
        (F.length("product_description") > 1000).alias("long_description"),
    ))
    price_spec = F.to_json(F.struct(
        F.lit("priced").alias("kind"),
        F.col("price").cast("double").alias("list_price"),
        F.when(F.col("price") < 50, "budget").when(F.col("price") < 500, "standard")
        .otherwise("premium").alias("price_band"),
    ))
    return products.select(
        "product_id",
        F.parse_json(F.when(described, text_spec).otherwise(price_spec)).alias("specifications"),
    )


def set_specifications(documents: DataFrame, patches: DataFrame) -> DataFrame:
    """Catalog documents with whole specification objects replaced by key."""
    p = patches.select(F.col("product_id").alias("product_id_sql"),
                       F.col("specifications").alias("_spec"))
    return documents.join(p, "product_id_sql", "left").withColumn(
        "specifications", F.coalesce("_spec", "specifications")
    ).drop("_spec")


def find_documents(documents: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Documents whose ``key`` is among the values of ``keys`` (a one-column DataFrame)."""
    k = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
    return documents.join(k, key, "left_semi")
