"""Explicit schemas of the raw inputs, the core tables and the documents."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 2)

# Raw feeds, one row per line sent, exactly as the loader receives them.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "shop_categories": T.StructType([
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
    ]),
    "shop_suppliers": T.StructType([
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("contact_email", T.StringType()),
    ]),
    "shop_products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("category_id", T.LongType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("product_description", T.StringType()),
    ]),
    "shop_customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zipcode", T.StringType()),
    ]),
    "shop_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("total_amount", MONEY),
    ]),
    "shop_order_items": T.StructType([
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", MONEY),
    ]),
    "shop_reviews": T.StructType([
        T.StructField("review_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("rating", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("review_date", T.DateType()),
    ]),
}

FEED_NAMES = list(FEED_SCHEMAS)

# Core table name of each feed: the feed name without the 'shop_' prefix.
CORE_NAME = {feed: feed[len("shop_"):] for feed in FEED_NAMES}

CORE_SCHEMAS: dict[str, T.StructType] = {
    "categories": FEED_SCHEMAS["shop_categories"],
    "suppliers": FEED_SCHEMAS["shop_suppliers"],
    "products": FEED_SCHEMAS["shop_products"],
    "customers": FEED_SCHEMAS["shop_customers"],
    "orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("total_amount", MONEY),
    ]),
    "order_items": FEED_SCHEMAS["shop_order_items"],
    "reviews": T.StructType([
        T.StructField("review_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("review_date", T.DateType()),
    ]),
}

CHANGE_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("row_key", T.LongType()),
    T.StructField("before_json", T.StringType()),
    T.StructField("after_json", T.StringType()),
])

PRODUCT_PAYLOAD = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("price", MONEY),
])
CUSTOMER_PAYLOAD = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("first_name", "last_name", "email", "city", "state", "zipcode")
])
REVIEW_PAYLOAD = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("rating", RATING),
    T.StructField("review_text", T.StringType()),
    T.StructField("review_date", T.DateType()),
])

SYNC_QUEUE = T.StructType([
    T.StructField("queue_id", T.LongType()),
    T.StructField("queue_name", T.StringType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("sync_status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("product", PRODUCT_PAYLOAD),
    T.StructField("customer", CUSTOMER_PAYLOAD),
    T.StructField("review", REVIEW_PAYLOAD),
])

CUSTOMER_ACTIVITY = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("search_text", T.StringType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("user_host", T.StringType()),
    T.StructField("command_type", T.StringType()),
    T.StructField("argument", T.StringType()),
])

SEARCH_VECTORS = T.StructType([
    T.StructField("vector_id", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

INPUT_SCHEMAS: dict[str, T.StructType] = {
    **FEED_SCHEMAS,
    "change_log": CHANGE_LOG,
    "sync_queue": SYNC_QUEUE,
    "customer_activity": CUSTOMER_ACTIVITY,
    "access_log": ACCESS_LOG,
    "search_vectors": SEARCH_VECTORS,
}

# Nested documents.
ACTIVITY_EVENT = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category", T.StringType()),
])
LOCATION = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
])
PREFERENCES = T.StructType([
    T.StructField("comm_channel", T.StringType()),
    T.StructField("interests", T.ArrayType(T.StringType())),
])
CUSTOMER_DOCUMENT = T.StructType([
    T.StructField("customer_id_sql", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("location", LOCATION),
    T.StructField("registration_date", T.TimestampType()),
    T.StructField("recent_activity_log", T.ArrayType(ACTIVITY_EVENT)),
    T.StructField("customer_preferences", PREFERENCES),
    T.StructField("social_media_handles", T.MapType(T.StringType(), T.StringType())),
])
