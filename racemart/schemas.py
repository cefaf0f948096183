"""Declared columns and rules of the nine warehouse tables."""

from __future__ import annotations

from racemart.operators.constraints import TableSpec

DIM_DATE = TableSpec(
    "dim_date",
    (("date_key", "bigint"), ("full_date", "date"), ("day", "smallint"), ("month", "smallint"),
     ("month_name", "string"), ("quarter", "smallint"), ("year", "smallint"), ("decade", "smallint"),
     ("is_weekend", "boolean")),
    not_null=("full_date", "day", "month", "month_name", "quarter", "year", "decade", "is_weekend"),
    max_length={"month_name": 20},
    unique=("full_date",),
    key="date_key",
)

DIM_CIRCUIT = TableSpec(
    "dim_circuit",
    (("circuit_key", "bigint"), ("circuit_id", "bigint"), ("circuit_ref", "string"), ("circuit_name", "string"),
     ("location", "string"), ("country", "string"), ("latitude", "decimal(9,6)"), ("longitude", "decimal(9,6)"),
     ("altitude_m", "int"), ("url", "string")),
    not_null=("circuit_id", "circuit_ref", "circuit_name"),
    max_length={"circuit_ref": 50, "circuit_name": 100, "location": 100, "country": 100, "url": 255},
    unique=("circuit_id",),
    key="circuit_key",
)

DIM_DRIVER = TableSpec(
    "dim_driver",
    (("driver_key", "bigint"), ("driver_id", "bigint"), ("driver_ref", "string"), ("driver_number", "string"),
     ("driver_code", "string"), ("full_name", "string"), ("date_of_birth", "date"), ("nationality", "string"),
     ("url", "string")),
    not_null=("driver_id", "driver_ref", "full_name"),
    max_length={"driver_ref": 50, "driver_number": 10, "driver_code": 5, "full_name": 100, "nationality": 60,
                "url": 255},
    unique=("driver_id",),
    key="driver_key",
)

DIM_CONSTRUCTOR = TableSpec(
    "dim_constructor",
    (("constructor_key", "bigint"), ("constructor_id", "bigint"), ("constructor_ref", "string"),
     ("constructor_name", "string"), ("nationality", "string"), ("url", "string")),
    not_null=("constructor_id", "constructor_ref", "constructor_name"),
    max_length={"constructor_ref": 50, "constructor_name": 100, "nationality": 60, "url": 255},
    unique=("constructor_id",),
    key="constructor_key",
)

DIM_STATUS = TableSpec(
    "dim_status",
    (("status_key", "bigint"), ("status_id", "bigint"), ("status", "string"), ("status_group", "string")),
    not_null=("status_id", "status", "status_group"),
    max_length={"status": 60, "status_group": 30},
    unique=("status_id",),
    key="status_key",
)

DIM_RACE = TableSpec(
    "dim_race",
    (("race_key", "bigint"), ("race_id", "bigint"), ("year", "smallint"), ("round", "smallint"),
     ("race_name", "string"), ("date_key", "bigint"), ("circuit_key", "bigint"), ("fp1_date", "date"),
     ("fp2_date", "date"), ("fp3_date", "date"), ("quali_date", "date"), ("sprint_date", "date")),
    not_null=("race_id", "year", "round", "race_name"),
    max_length={"race_name": 100},
    unique=("race_id",),
    key="race_key",
)

FACT_RACE_RESULTS = TableSpec(
    "fact_race_results",
    (("result_key", "bigint"), ("race_key", "bigint"), ("driver_key", "bigint"), ("constructor_key", "bigint"),
     ("status_key", "bigint"), ("date_key", "bigint"), ("result_id", "bigint"), ("grid_position", "smallint"),
     ("finish_position", "smallint"), ("position_order", "smallint"), ("position_text", "string"),
     ("points", "decimal(5,2)"), ("laps_completed", "smallint"), ("race_time_ms", "bigint"),
     ("fastest_lap", "smallint"), ("fastest_lap_rank", "smallint"), ("fastest_lap_time_s", "decimal(10,4)"),
     ("fastest_lap_speed", "decimal(8,3)")),
    not_null=("race_key", "driver_key", "constructor_key", "status_key", "date_key", "result_id"),
    max_length={"position_text": 6},
    unique=("result_id",),
    key="result_key",
)
RESULT_FLAGS = ("is_podium", "is_winner", "is_points_finish", "finished_race")

FACT_QUALIFYING = TableSpec(
    "fact_qualifying",
    (("qualify_key", "bigint"), ("qualify_id", "bigint"), ("race_key", "bigint"), ("driver_key", "bigint"),
     ("constructor_key", "bigint"), ("date_key", "bigint"), ("quali_position", "smallint"),
     ("q1_time_s", "decimal(10,4)"), ("q2_time_s", "decimal(10,4)"), ("q3_time_s", "decimal(10,4)")),
    not_null=("qualify_id", "race_key", "driver_key", "constructor_key", "date_key"),
    unique=("qualify_id",),
    key="qualify_key",
)

FACT_PIT_STOPS = TableSpec(
    "fact_pit_stops",
    (("pitstop_key", "bigint"), ("race_key", "bigint"), ("driver_key", "bigint"), ("date_key", "bigint"),
     ("stop_number", "smallint"), ("lap_number", "smallint"), ("pit_time_of_day", "string"),
     ("pit_duration_s", "decimal(8,4)"), ("pit_duration_ms", "bigint")),
    not_null=("race_key", "driver_key", "date_key", "stop_number", "lap_number"),
    key="pitstop_key",
)

#: Loaded on demand, beside the tables of a build.
FACT_LAP_TIMES = TableSpec(
    "fact_lap_times",
    (("laptime_key", "bigint"), ("race_key", "bigint"), ("driver_key", "bigint"), ("date_key", "bigint"),
     ("lap_number", "smallint"), ("lap_position", "smallint"), ("lap_time_s", "decimal(10,4)"), ("lap_time_ms", "bigint")),
    not_null=("race_key", "driver_key", "date_key", "lap_number"),
    key="laptime_key",
)

WAREHOUSE_TABLES = (
    DIM_DATE, DIM_CIRCUIT, DIM_DRIVER, DIM_CONSTRUCTOR, DIM_STATUS, DIM_RACE,
    FACT_RACE_RESULTS, FACT_QUALIFYING, FACT_PIT_STOPS,
)
SPECS = {s.name: s for s in WAREHOUSE_TABLES}
