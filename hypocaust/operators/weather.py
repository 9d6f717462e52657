"""Parse weather service responses into outside temperature observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.keys import MAX_EPOCH, OBSERVATION_KEY

ZERO_CELSIUS_IN_KELVIN = 273.15

# Schema of the fields read from a response: the temperature in kelvin and the observation time.
DOCUMENT_FIELDS = "main STRUCT<temp DOUBLE>, dt BIGINT"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add `epoch`, `curt` (hundredths of a degree) and `reason` (null for valid documents)."""
    # The JSON parser stops after the first value and ignores trailing text. To detect that, wrap
    # the body in an array with a sentinel, and accept it only if the sentinel is the next element.
    sentinel = F.xxhash64("body")
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(',{"_end":'), sentinel.cast("string"), F.lit("}]")
    )
    items = F.from_json(
        wrapped_body,
        f"ARRAY<STRUCT<{DOCUMENT_FIELDS}, _end BIGINT>>",
        _STRICT_JSON_OPTIONS,
    )
    document = F.get("_items", 0)
    kelvin = document["main"]["temp"]
    epoch = document["dt"]
    curt = F.round((kelvin - ZERO_CELSIUS_IN_KELVIN) * 100).try_cast("int")
    reason = (
        F.when(~F.get("_items", 1)["_end"].eqNullSafe(sentinel), "not_json")
        .when(kelvin.isNull(), "no_temperature")
        .when(curt.isNull(), "bad_temperature")
        .when(epoch.isNull(), "no_time")
        .when(~epoch.between(0, MAX_EPOCH), "bad_time")
    )
    # The explode blocks predicate pushdown, so each body is parsed once rather than once per check.
    return (
        documents.withColumn("_items", F.explode(F.array(items)))
        .withColumns({"epoch": epoch, "curt": curt, "reason": reason})
        .drop("_items")
    )


def extract_observations(parsed: DataFrame) -> DataFrame:
    """Return the observation and fetch metadata of each valid parsed document."""
    file_name = F.col("file_name") if "file_name" in parsed.columns else F.lit("")
    return parsed.filter(F.isnull("reason")).select(
        "location_id",
        "epoch",
        "curt",
        "fetched_at",
        file_name.alias("file_name"),
        "fetch_id",
    )


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """Keep the latest fetch per location and observation time, as the service revises its data."""
    return (
        fetches.groupBy("location_id", "epoch")
        .agg(
            F.max(F.struct("fetched_at", "file_name", "fetch_id", "curt")).alias(
                "_latest"
            )
        )
        .select("location_id", "epoch", "_latest.*")
    )


def merge_observations(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert `fetched` into `stored`; `origin` marks each row as kept, inserted or replaced."""
    updates = fetched.select("location_id", "epoch", F.col("curt").alias("_fetched"))
    origin = (
        F.when(F.isnull("_fetched"), "kept")
        .when(F.isnull("curt"), "inserted")
        .otherwise("replaced")
    )
    return stored.join(updates, ["location_id", "epoch"], "full").select(
        "location_id",
        observation_key().alias("rowkey"),
        "epoch",
        F.coalesce("_fetched", "curt").alias("curt"),
        origin.alias("origin"),
    )


def encode_observations(observations: DataFrame) -> DataFrame:
    """Convert observations to the storage schema, where the row key and temperature are strings."""
    row_key = observation_key().alias("rowkey")
    temperature = F.col("curt").cast("string")
    return observations.select("location_id", row_key, temperature)


def observation_key() -> Column:
    """Build an observation's row key from its `epoch` column."""
    return OBSERVATION_KEY.build(rev=MAX_EPOCH - F.col("epoch"))
