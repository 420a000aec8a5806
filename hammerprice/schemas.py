"""Declared schemas of every table the library reads or writes."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ITEM_REF = _schema(("id", IntegerType()), ("rand", IntegerType()), ("seed", LongType()))

# One row per listing entry of a landed auction-house snapshot document.
SNAPSHOT_ENTRIES = _schema(
    ("doc_id", LongType()),
    ("house_id", IntegerType()),
    ("snapshot_ts", TimestampType()),
    ("landed_ts", TimestampType()),
    ("id", LongType()),
    ("item", ITEM_REF),
    ("bid", LongType()),
    ("buyout", LongType()),
    ("quantity", IntegerType()),
    ("time_left", StringType()),
)

# A snapshot response as it lands: the service's JSON text beside what is known of the request.
RAW_SNAPSHOTS = _schema(
    ("doc_id", LongType()),
    ("house_id", IntegerType()),
    ("snapshot_ts", TimestampType()),
    ("landed_ts", TimestampType()),
    ("body", StringType()),
)

# Stored listings, frozen at their first sighting.
AUCTIONS = _schema(
    ("auction_id", LongType()),
    ("item_id", IntegerType()),
    ("bid_gold", IntegerType()),
    ("bid_silver", IntegerType()),
    ("buyout_gold", IntegerType()),
    ("buyout_silver", IntegerType()),
    ("quantity", IntegerType()),
    ("time_left", StringType()),
    ("rand", IntegerType()),
    ("seed", LongType()),
    ("first_seen", TimestampType()),
    ("house_id", IntegerType()),
)

# Append-only sighting log: one row per listing per poll.
SIGHTINGS = _schema(("auction_id", LongType()), ("snapshot_ts", TimestampType()))

ITEM_CATALOG = _schema(
    ("item_id", IntegerType()),
    ("name", StringType()),
    ("quality", StringType()),
    ("level", IntegerType()),
    ("required_level", IntegerType()),
    ("item_class", StringType()),
    ("item_subclass", StringType()),
    ("purchase_price_gold", IntegerType()),
    ("purchase_price_silver", IntegerType()),
    ("sell_price_gold", IntegerType()),
    ("sell_price_silver", IntegerType()),
    ("max_count", IntegerType()),
    ("is_equippable", BooleanType()),
    ("is_stackable", BooleanType()),
)

# Raw item lookups as landed: HTTP status and the response body text.
ITEM_DOCS = _schema(
    ("doc_id", LongType()),
    ("item_id", IntegerType()),
    ("fetched_ts", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

# The JSON body of a successful item lookup (only the fields the catalog keeps).
_NAMED = _schema(("name", StringType()))
ITEM_DOCUMENT_BODY = _schema(
    ("id", IntegerType()),
    ("name", StringType()),
    ("quality", _NAMED),
    ("level", IntegerType()),
    ("required_level", IntegerType()),
    ("item_class", _NAMED),
    ("item_subclass", _NAMED),
    ("purchase_price", LongType()),
    ("sell_price", LongType()),
    ("max_count", IntegerType()),
    ("is_equippable", BooleanType()),
    ("is_stackable", BooleanType()),
)

PRICE_REQUESTS = _schema(
    ("request_id", LongType()),
    ("house_id", IntegerType()),
    ("item_id", IntegerType()),
    ("quantity", IntegerType()),
)

# Price requests with the time each was made.
DATED_REQUESTS = StructType([*PRICE_REQUESTS.fields, StructField("requested_ts", TimestampType())])

# Dated requests as priced for the predictions file.
PRICED_REQUESTS = StructType(
    [
        *DATED_REQUESTS.fields,
        *_schema(
            ("snapshot_ts", TimestampType()),
            ("historical_price", DoubleType()),
            ("median_competitor_price", DoubleType()),
            ("lowest_competitor_price", DoubleType()),
            ("item_name", StringType()),
            ("quality", StringType()),
            ("item_class", StringType()),
            ("recommended_unit_price", DoubleType()),
            ("recommended_total_price", DoubleType()),
        ).fields,
    ]
)

# The listing history that feeds all analysis (27 columns).
LISTING_HISTORY = _schema(
    ("auction_id", LongType()),
    ("house_id", IntegerType()),
    ("item_id", IntegerType()),
    ("bid_price", DoubleType()),
    ("buyout_price", DoubleType()),
    ("quantity", IntegerType()),
    ("time_left", StringType()),
    ("rand", IntegerType()),
    ("seed", LongType()),
    ("first_seen_year", IntegerType()),
    ("first_seen_month", IntegerType()),
    ("first_seen_day", IntegerType()),
    ("first_seen_hour", IntegerType()),
    ("times_seen", LongType()),
    ("item_name", StringType()),
    ("quality", StringType()),
    ("level", IntegerType()),
    ("required_level", IntegerType()),
    ("item_class", StringType()),
    ("item_subclass", StringType()),
    ("purchase_price_gold", IntegerType()),
    ("purchase_price_silver", IntegerType()),
    ("sell_price_gold", IntegerType()),
    ("sell_price_silver", IntegerType()),
    ("max_count", IntegerType()),
    ("is_equippable", BooleanType()),
    ("is_stackable", BooleanType()),
)

# Model features, in the order the models expect them.
PRICE_FEATURES = [
    "quantity",
    "historical_price",
    "median_competitor_price",
    "lowest_competitor_price",
]
