"""Raw table schemas. Most are exports of a key-value store that holds every cell as a string."""

from hypocaust.sources.tables import TableSpec

# A scenario's six control values: burner minutes for each ten-minute slot of the hour.
CONTROLS = tuple(f"run{slot}" for slot in range(6))

SENSOR_VALUES = TableSpec(
    "sensor_values",
    "rowkey STRING, cd STRING, sender STRING, written_at TIMESTAMP",
    key=("rowkey",),
)
SCENARIO_RUNS = TableSpec(
    "scenario_runs",
    "rowkey STRING, scenariokey STRING, settemp STRING, outtempdif STRING, tempdif STRING, "
    "score STRING, written_at TIMESTAMP",
    key=("rowkey",),
)
RUN_QUEUE = TableSpec(
    "run_queue", "rowkey STRING, cd STRING, vepoch STRING", key=("rowkey",)
)
SCENARIO_CATALOG = TableSpec(
    "scenario_catalog",
    "rowkey STRING, grp STRING, score STRING, outtempdif STRING, tempdif STRING, iepoch STRING, "
    + ", ".join(f"{control} STRING" for control in CONTROLS),
    key=("rowkey",),
)
CATALOG_CELLS = TableSpec(
    "catalog_cells",
    "rowkey STRING, family STRING, qualifier STRING, cell STRING, cell_time TIMESTAMP",
    key=("rowkey", "family", "qualifier", "cell_time"),
)
CELL_CHANGES = TableSpec(
    "cell_changes",
    "change_id BIGINT, store STRING, rowkey STRING, op STRING, qualifier STRING, cell STRING, "
    "changed_at TIMESTAMP",
    key=("change_id",),
)
WEATHER_DOCS = TableSpec(
    "weather_docs",
    "fetch_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP, body STRING",
    key=("fetch_id",),
)
OUTSIDE_TEMP = TableSpec(
    "outside_temp",
    "location_id BIGINT, rowkey STRING, curt STRING",
    key=("location_id", "rowkey"),
)
HUBS = TableSpec("hubs", "hub STRING, location_id BIGINT", key=("hub",))
PRESET_CENTRES = TableSpec(
    "preset_centres",
    "cluster_id BIGINT, outtempdif DOUBLE, tempdif DOUBLE",
    key=("cluster_id",),
)

RAW_TABLES = (
    SENSOR_VALUES,
    SCENARIO_RUNS,
    RUN_QUEUE,
    SCENARIO_CATALOG,
    CATALOG_CELLS,
    CELL_CHANGES,
    WEATHER_DOCS,
    OUTSIDE_TEMP,
    HUBS,
    PRESET_CENTRES,
)

# Columns that the store's change log can update.
RUN_CELLS = ("scenariokey", "settemp", "outtempdif", "tempdif", "score")
QUEUE_CELLS = ("cd", "vepoch")
LOGGED_CELLS = {SCENARIO_RUNS: RUN_CELLS, RUN_QUEUE: QUEUE_CELLS}

# Numeric columns and the SQL type that their values must fit in.
READING_NUMERIC_TYPES = {"cd": "int"}
RUN_NUMERIC_TYPES = {
    "settemp": "int",
    "outtempdif": "int",
    "tempdif": "int",
    "score": "bigint",
}
QUEUE_NUMERIC_TYPES = {"vepoch": "bigint"}
CATALOG_NUMERIC_TYPES = {
    "score": "bigint",
    "outtempdif": "int",
    "tempdif": "int",
    "iepoch": "bigint",
}
