"""Column lists and Spark schemas of the datasets the jobs exchange."""

from pyspark.sql import types as T

# Columns of one outcome record, in the order the API documents them.
OUTCOME_COLUMNS = [
    "animal_id", "name", "datetime", "monthyear", "date_of_birth", "outcome_type",
    "animal_type", "sex_upon_outcome", "age_upon_outcome", "breed", "color",
]

OUTCOMES_RAW = T.StructType([T.StructField(c, T.StringType()) for c in OUTCOME_COLUMNS])

# Header of the listing CSV file.
LISTING_CSV_COLUMNS = [
    "fuelType", "rating", "renterTripsTaken", "reviewCount", "city", "Country", "state",
    "latitude", "longitude", "owner_id", "type", "daily_rate", "make", "model", "year",
    "airport_city",
]

LISTING_DOUBLE_COLUMNS = ["rating", "latitude", "longitude", "daily_rate"]
LISTING_INT_COLUMNS = ["renterTripsTaken", "reviewCount", "year"]
LISTING_BIGINT_COLUMNS = ["owner_id"]
# Numeric columns in header order; the order of reported failing fields.
LISTING_NUMERIC_COLUMNS = [
    c for c in LISTING_CSV_COLUMNS
    if c in LISTING_DOUBLE_COLUMNS + LISTING_INT_COLUMNS + LISTING_BIGINT_COLUMNS
]
LISTING_TEXT_COLUMNS = [c for c in LISTING_CSV_COLUMNS if c not in LISTING_NUMERIC_COLUMNS]


def _listing_type(c: str) -> T.DataType:
    if c in LISTING_DOUBLE_COLUMNS:
        return T.DoubleType()
    if c in LISTING_INT_COLUMNS:
        return T.IntegerType()
    if c in LISTING_BIGINT_COLUMNS:
        return T.LongType()
    return T.StringType()


LISTING_TYPED = T.StructType([T.StructField(c, _listing_type(c)) for c in LISTING_CSV_COLUMNS])

LISTING_MESSAGE = T.StructType([
    T.StructField("fuelType", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("renterTripsTaken", T.IntegerType()),
    T.StructField("reviewCount", T.IntegerType()),
    T.StructField("location", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("owner", T.StructType([T.StructField("owner_id", T.LongType())])),
    T.StructField("vehicle", T.StructType([
        T.StructField("daily_rate", T.DoubleType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ])),
    T.StructField("airport_city", T.StringType()),
])

CAR_RENTAL_DATA = T.StructType([
    T.StructField("fueltype", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rentertripstaken", T.IntegerType()),
    T.StructField("reviewcount", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("daily_rate", T.DoubleType()),
    T.StructField("make", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("airport_city", T.StringType()),
])

# A message topic as a log reader returns it (the Kafka source's columns).
TOPIC = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

QUARANTINE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

FCT_OUTCOMES = T.StructType([
    T.StructField("animal_id", T.StringType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("outcome_type_id", T.IntegerType()),
    T.StructField("is_fixed", T.BooleanType()),
])

DIM_OUTCOME_TYPES = T.StructType([
    T.StructField("outcome_type", T.StringType()),
    T.StructField("outcome_type_id", T.IntegerType()),
])
