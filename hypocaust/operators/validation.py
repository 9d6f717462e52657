"""Find row keys and cells in the raw stores that cannot be decoded."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.cells import number
from hypocaust.functions.keys import (
    CATALOG_KEY,
    OBSERVATION_KEY,
    READING_KEY,
    RUN_KEY,
    KeyLayout,
)
from hypocaust.sources import schemas
from hypocaust.sources.tables import TableSpec


@dataclass(frozen=True)
class ValidationRules:
    """Key format, type and nullability rules for the rows of one store."""

    table: TableSpec
    key: KeyLayout
    numbers: Mapping[str, str]
    may_be_null: tuple[str, ...] = ()
    catalog_keys: tuple[str, ...] = ()


READING_RULES = ValidationRules(
    schemas.SENSOR_VALUES, READING_KEY, schemas.READING_NUMERIC_TYPES
)
RUN_RULES = ValidationRules(
    schemas.SCENARIO_RUNS,
    RUN_KEY,
    schemas.RUN_NUMERIC_TYPES,
    may_be_null=("score",),
    catalog_keys=("scenariokey",),
)
QUEUE_RULES = ValidationRules(
    schemas.RUN_QUEUE, RUN_KEY, schemas.QUEUE_NUMERIC_TYPES, may_be_null=("vepoch",)
)
CATALOG_RULES = ValidationRules(
    schemas.SCENARIO_CATALOG, CATALOG_KEY, schemas.CATALOG_NUMERIC_TYPES
)
OBSERVATION_RULES = ValidationRules(
    schemas.OUTSIDE_TEMP, OBSERVATION_KEY, {"curt": "int"}
)


def find_validation_errors(raw_df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return each raw row once per invalid field, with `store`, `field`, `reason` and `raw_text`.

    A row with a malformed key is reported as a single error; its cells are not validated.
    """
    reasons = {
        col_name: _error_reason(
            col_name,
            number(col_name, data_type).isNull(),
            "not_a_number",
            col_name in rules.may_be_null,
        )
        for col_name, data_type in rules.numbers.items()
    }
    for col_name in rules.catalog_keys:
        reasons[col_name] = _error_reason(
            col_name, ~CATALOG_KEY.matches(col_name), "bad_key", False
        )
    cell_errors = [
        _error_struct(col_name, reason, F.col(col_name))
        for col_name, reason in reasons.items()
    ]
    key_error = _error_struct("rowkey", F.lit("bad_key"), F.lit(None).cast("string"))
    has_valid_key = rules.key.matches()
    errors = F.when(has_valid_key, F.array(*cell_errors)).otherwise(F.array(key_error))
    return (
        raw_df.filter(~has_valid_key | F.coalesce(*reasons.values()).isNotNull())
        .select("*", F.lit(rules.table.name).alias("store"), F.inline(errors))
        .filter(F.isnotnull("reason"))
    )


def _error_reason(
    col_name: str, is_invalid: Column, error_code: str, nullable: bool
) -> Column:
    return F.when(F.isnull(col_name), None if nullable else "missing").when(
        is_invalid, error_code
    )


def _error_struct(field: str, reason: Column, raw_text: Column) -> Column:
    return F.struct(
        F.lit(field).alias("field"), reason.alias("reason"), raw_text.alias("raw_text")
    )
