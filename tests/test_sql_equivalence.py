"""Test that each plan with an equivalent SQL query returns the same rows and schema."""

import re

import pyarrow as pa
import pytest

from hypocaust.plans import all_plans

pytestmark = pytest.mark.side_by_side


def columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


@pytest.mark.parametrize("name", all_plans())
def test_plan_handles_empty_tables(spark, make_warehouse, name):
    returns_preset_centres = name == "fleet_centres_refined"
    assert (
        all_plans()[name](spark, make_warehouse().folder).isEmpty()
        != returns_preset_centres
    )
