"""Explicit schemas for all input tables. Schemas are never inferred from files.

Times are in seconds unless the column name ends in ``_ms``.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

_INTEGER = LongType()
_REAL = DoubleType()
_TEXT = StringType()
_FLAG = BooleanType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    schema = StructType()
    for name, data_type in columns.items():
        schema.add(name, data_type)
    return schema


SCHEMAS = {
    "drivers": _build_schema(id=_INTEGER, carno=_INTEGER, initials=_TEXT, name=_TEXT),
    "races": _build_schema(
        id=_INTEGER,
        date=_TEXT,
        season=_INTEGER,
        location=_TEXT,
        availablecompounds=_TEXT,
        comment=_TEXT,
        nolaps=_INTEGER,
        nolapsplanned=_INTEGER,
        tracklength=_REAL,
    ),
    # Lap time, race time and tyre age remain strings until cleaning, because the sources contain malformed values.
    "laps": _build_schema(
        race_id=_INTEGER,
        lapno=_INTEGER,
        position=_INTEGER,
        driver_id=_INTEGER,
        laptime=_TEXT,
        racetime=_TEXT,
        gap=_REAL,
        interval=_REAL,
        compound=_TEXT,
        tireage=_TEXT,
        pitintime=_TEXT,
        pitstopduration=_REAL,
        nextcompound=_TEXT,
        startlapprog_vsc=_REAL,
        endlapprog_vsc=_REAL,
        age_vsc=_REAL,
        startlapprog_sc=_REAL,
        endlapprog_sc=_REAL,
        age_sc=_REAL,
    ),
    "starterfields": _build_schema(
        race_id=_INTEGER,
        driver_id=_INTEGER,
        team=_TEXT,
        teamcolor=_TEXT,
        enginemanufacturer=_TEXT,
        gridposition=_INTEGER,
        status=_TEXT,
        resultposition=_INTEGER,
        completedlaps=_INTEGER,
        speedtrap=_REAL,
    ),
    "qualifyings": _build_schema(
        race_id=_INTEGER,
        position=_INTEGER,
        driver_id=_INTEGER,
        q1laptime=_REAL,
        q2laptime=_REAL,
        q3laptime=_REAL,
        speedtrap=_REAL,
    ),
    "fcyphases": _build_schema(
        id=_INTEGER,
        race_id=_INTEGER,
        startracetime=_REAL,
        endracetime=_REAL,
        startraceprog=_REAL,
        endraceprog=_REAL,
        startlap=_INTEGER,
        endlap=_INTEGER,
        type=_TEXT,
    ),
    "retirements": _build_schema(
        season=_INTEGER, driver_id=_INTEGER, accidents=_INTEGER, failures=_INTEGER
    ),
    "lap_feed": _build_schema(
        msg_id=_INTEGER,
        race_id=_INTEGER,
        driver_id=_INTEGER,
        lapno=_INTEGER,
        laptime_ms=_INTEGER,
        compound=_TEXT,
        pitstopduration=_REAL,
        nextcompound=_TEXT,
        withdrawn=_FLAG,
        crossed_at=_INSTANT,
        received_at=_INSTANT,
    ),
    "lap_amendments": _build_schema(
        amend_id=_INTEGER,
        issued_at=_INSTANT,
        op=_TEXT,
        race_id=_INTEGER,
        lapno=_INTEGER,
        position=_INTEGER,
        driver_id=_INTEGER,
        laptime=_TEXT,
        compound=_TEXT,
        tireage=_TEXT,
        pitstopduration=_REAL,
    ),
    "stint_plans": _build_schema(
        race_id=_INTEGER,
        driver_id=_INTEGER,
        plan_no=_INTEGER,
        stint_no=_INTEGER,
        compound=_TEXT,
        total_laps=_INTEGER,
        base_pace=_REAL,
        deg_rate=_REAL,
        pit_loss=_REAL,
    ),
    "race_requests": _build_schema(
        request_id=_INTEGER, season=_INTEGER, location_like=_TEXT, driver_code=_TEXT
    ),
    "race_rulings": _build_schema(
        ruling_id=_INTEGER,
        race_id=_INTEGER,
        driver_id=_INTEGER,
        ruling=_TEXT,
        laps=_INTEGER,
    ),
    "guest_laps": _build_schema(
        race_id=_INTEGER,
        driver_id=_INTEGER,
        lapno=_INTEGER,
        laptime=_TEXT,
        compound=_TEXT,
        tireage=_TEXT,
        pitstopduration=_REAL,
    ),
}

# The tables in a timing database file, and their primary keys.
DATABASE_KEYS = {
    "drivers": ["id"],
    "races": ["id"],
    "laps": ["race_id", "lapno", "position"],
    "starterfields": ["race_id", "driver_id"],
    "qualifyings": ["race_id", "position"],
    "fcyphases": ["id"],
    "retirements": ["season", "driver_id"],
}
DATABASE_TABLES = tuple(DATABASE_KEYS)

# Each table's foreign keys, and the parent table that each foreign key references.
FOREIGN_KEYS = {
    "laps": ("race_id", "driver_id"),
    "starterfields": ("race_id", "driver_id"),
    "qualifyings": ("race_id", "driver_id"),
    "fcyphases": ("race_id",),
    "retirements": ("driver_id",),
}
PARENT_TABLES = {"race_id": "races", "driver_id": "drivers"}
