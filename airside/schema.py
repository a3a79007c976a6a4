"""Column and constraint definitions for all tables.

Parquet does not enforce constraints, so readers, loaders, integrity checks and deletes all rely on
these definitions. In column names, "strip" means runway.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from airside import vocabulary as V

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampType()
POINT = StructType([StructField("latitude", DOUBLE), StructField("longitude", DOUBLE)])


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        required: Whether the column is NOT NULL.
        required_for: Request kinds for which the column must be non-null.
        required_with: The column must be non-null when any of these columns is non-null.
        allowed: Allowed non-null values. Empty means unrestricted.
        references: Parent table of the foreign key. Non-null values must match its primary key.
        cascades: Whether deleting the parent row cascades to this row. Otherwise the delete is rejected.
        defaults_to_now: Whether to default to the load time when incoming rows omit the column.
    """

    name: str
    data_type: DataType
    required: bool = False
    required_for: tuple[str, ...] = ()
    required_with: tuple[str, ...] = ()
    allowed: tuple[str, ...] = ()
    references: str | None = None
    cascades: bool = False
    defaults_to_now: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition: fields, primary key and named unique constraints.

    If ``starts_empty`` is set, the first job that writes to the table creates it. Otherwise it must already exist.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    unique: Mapping[str, tuple[str, ...]]
    starts_empty: bool

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return [field.name for field in self.fields]

    @property
    def struct(self) -> StructType:
        """The Spark schema. All columns are nullable so that invalid rows can be read and reported."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def foreign_keys(self) -> list[Field]:
        """The fields that reference another table."""
        return [field for field in self.fields if field.references]

    @property
    def unique_keys(self) -> dict[str, tuple[str, ...]]:
        """The primary key and unique constraints, keyed by constraint name."""
        return {"primary_key": self.key, **self.unique}


def _table(
    name: str,
    *fields: Field,
    key: tuple[str, ...] = (),
    unique: Mapping[str, tuple[str, ...]] | None = None,
    starts_empty: bool = False,
) -> Table:
    """Build a table definition. The primary key defaults to the first field unless ``key`` is given."""
    return Table(name, fields, key or (fields[0].name,), unique or {}, starts_empty)


_LOOKUP_TABLE_DEFS = (
    _table(
        "employee_position",
        Field("position_id", INT, required=True),
        Field("name", TEXT, required=True, allowed=V.POSITION_NAMES),
        unique={"name": ("name",)},
        starts_empty=True,
    ),
    _table(
        "duty",
        Field("code", TEXT, required=True, allowed=V.DUTY_CODES),
        Field("name", TEXT, required=True),
        starts_empty=True,
    ),
    _table(
        "position_duty",
        Field(
            "position_id",
            INT,
            required=True,
            references="employee_position",
            cascades=True,
        ),
        Field(
            "duty_code",
            TEXT,
            required=True,
            allowed=V.DUTY_CODES,
            references="duty",
            cascades=True,
        ),
        key=("position_id", "duty_code"),
        starts_empty=True,
    ),
)

_CORE_TABLE_DEFS = (
    _table(
        "airport",
        Field("airport_id", LONG, required=True),
        Field("air_name", TEXT, required=True),
        Field("coordinates", POINT, required=True),
        Field("altitude", INT, required=True),
        Field("radius", INT, required=True),
        Field("city", TEXT, required=True),
        Field("country", TEXT, required=True),
    ),
    _table(
        "runway",
        Field("strip_id", LONG, required=True),
        Field("airport_id", LONG, required=True, references="airport"),
        Field("coordinates", POINT, required=True),
        Field("status", TEXT, required=True, allowed=V.RUNWAY_STATUSES),
    ),
    _table(
        "plane",
        Field("plane_id", LONG, required=True),
        Field("coordinates", POINT, required=True),
        Field("altitude", INT),
        Field("width", INT, required=True),
        Field("plane_length", INT, required=True),
        Field("height", INT, required=True),
        Field("plane_state", TEXT, required=True, allowed=V.PLANE_STATES),
        Field("base_airport_id", LONG, references="airport"),
    ),
    _table(
        "employee",
        Field("employee_id", LONG, required=True),
        Field("employee_name", TEXT, required=True),
        Field("airport_id", LONG, references="airport"),
        Field("age", INT),
        Field("getting_started", DATE),
        Field("position_id", INT, references="employee_position"),
    ),
    _table(
        "flight",
        Field("code_flight", LONG, required=True),
        Field("plane_id", LONG, references="plane"),
        Field("employee_id", LONG, required=True, references="employee"),
        Field("strip_take_off_id", LONG, references="runway"),
        Field("strip_landing_id", LONG, references="runway"),
        Field("take_off_airport_id", LONG, references="airport"),
        Field("landing_airport_id", LONG, references="airport"),
        Field("take_off_time", TIME),
        Field("landing_time", TIME),
        Field("planed_take_off_time", TIME),
        Field("planed_landing_time", TIME),
        Field("actual_take_off_time", TIME),
        Field("actual_landing_time", TIME),
    ),
    _table(
        "status_log",
        Field("note_id", LONG, required=True),
        Field("plane_id", LONG, references="plane"),
        Field("employee_id", LONG, references="employee"),
        Field("change_time", TIME, required=True, defaults_to_now=True),
        Field("status", TEXT, required=True, allowed=V.PLANE_STATES),
    ),
    _table(
        "mechanical_check",
        Field("check_id", LONG, required=True),
        Field("plane_id", LONG, required=True, references="plane"),
        Field("note_id", LONG, required=True, references="status_log"),
        Field("checking_start", TIME, required=True),
        Field("checking_end", TIME, required=True),
    ),
    _table(
        "strip_log",
        Field("note_number", LONG, required=True),
        Field("plane_id", LONG, references="plane"),
        Field("strip_id", LONG, references="runway"),
        Field("airport_id", LONG, references="airport"),
        Field("planes_number", INT),
        Field("destination_time", TIME),
        Field("let_go_time", TIME),
    ),
    _table(
        "dispatcher_responsibility",
        Field("responsibility_id", LONG, required=True),
        Field("dispatcher_id", LONG, required=True, references="employee"),
        Field("plane_id", LONG, required=True, references="plane"),
        Field("airport_id", LONG, required=True, references="airport"),
        Field("start_time", TIME, required=True, defaults_to_now=True),
        Field("end_time", TIME),
        starts_empty=True,
    ),
)

_LOADED_TABLE_DEFS = (
    _table(
        "hangar",
        Field("hangar_id", LONG, required=True),
        Field("airport_id", LONG, required=True, references="airport"),
        Field("height", INT),
        Field("width", INT),
        Field("hangar_length", INT),
        Field("coordinates", POINT, required=True),
        starts_empty=True,
    ),
    _table(
        "plane_position",
        Field("ttime", TIME, required=True),
        Field("coordinates", POINT, required=True),
        Field("plane_id", LONG, required=True, references="plane"),
        Field("direction", INT, required=True),
        Field("pitch", INT, required=True),
        Field("speed", INT, required=True),
        key=("ttime", "coordinates"),
        starts_empty=True,
    ),
    _table(
        "flight_ticket",
        Field("ticket_code", LONG, required=True),
        Field("code_flight", LONG, references="flight"),
        starts_empty=True,
    ),
    _table(
        "passenger",
        Field("passenger_id", LONG, required=True),
        Field("ticket_code", LONG, references="flight_ticket"),
        Field("passenger_name", TEXT, required=True),
        Field("age", INT),
        Field("passport", LONG, required=True),
        Field("citizenship_country", TEXT, required=True),
        Field("time_issuance", DATE, required=True),
        Field("department_code", TEXT, required=True),
        Field("issued_by", TEXT, required=True),
        unique={"passport": ("passport",)},
        starts_empty=True,
    ),
)

# A booking row in which all of these columns are null is a ticket without a passenger.
PASSENGER_COLUMNS = (
    "passenger_name",
    "age",
    "passport",
    "citizenship_country",
    "time_issuance",
    "department_code",
    "issued_by",
)

# Feeds are unvalidated and have at-least-once delivery. The primary key is a sequence number in arrival
# order, and the other constraints are validation rules that a row must pass to be loaded.
_FEED_TABLE_DEFS = (
    _table(
        "plane_update",
        Field("seq", LONG, required=True),
        Field("plane_id", LONG, required=True, references="plane"),
        Field("event_time", TIME, required=True),
        Field("coordinates", POINT, required=True),
        Field("altitude", INT),
        Field("set_state", TEXT, allowed=V.PLANE_STATES),
        Field("direction", INT, required=True),
        Field("pitch", INT, required=True),
        Field("speed", INT, required=True),
        unique={"position_key": ("event_time", "coordinates")},
    ),
    _table(
        "ops_request",
        Field("request_id", LONG, required=True),
        Field("requested_at", TIME, required=True),
        Field("kind", TEXT, required=True),
        Field(
            "plane_id", LONG, required_for=(V.DISPATCHER_REQUEST,), references="plane"
        ),
        Field(
            "airport_id",
            LONG,
            required_for=(V.DISPATCHER_REQUEST, V.RUNWAY_UPDATE),
            references="airport",
        ),
        Field("runway_mode", TEXT, allowed=V.RUNWAY_MODES),
        Field("strip_id", LONG, required_for=(V.RUNWAY_UPDATE,), references="runway"),
        Field("coordinates", POINT, required_for=(V.RUNWAY_UPDATE,)),
        Field(
            "status", TEXT, required_for=(V.RUNWAY_UPDATE,), allowed=V.RUNWAY_STATUSES
        ),
        Field("employee_id", LONG, references="employee"),
        Field("employee_name", TEXT, required_for=(V.HIRE,)),
        Field("air_name", TEXT),
        Field("position_name", TEXT, allowed=V.POSITION_NAMES),
    ),
    _table(
        "booking",
        Field("line_id", LONG, required=True),
        Field("booked_at", TIME, required=True),
        Field("ticket_code", LONG, required=True),
        Field("code_flight", LONG, references="flight"),
        Field("passenger_name", TEXT, required_with=PASSENGER_COLUMNS),
        Field("age", INT),
        Field("passport", LONG, required_with=PASSENGER_COLUMNS),
        Field("citizenship_country", TEXT, required_with=PASSENGER_COLUMNS),
        Field("time_issuance", DATE, required_with=PASSENGER_COLUMNS),
        Field("department_code", TEXT, required_with=PASSENGER_COLUMNS),
        Field("issued_by", TEXT, required_with=PASSENGER_COLUMNS),
        unique={"ticket_code": ("ticket_code",), "passport": ("passport",)},
    ),
)

# State that incremental and streaming jobs persist between runs or micro-batches.
_DERIVED_TABLE_DEFS = (
    _table(
        "plane_progress",
        Field("plane_id", LONG),
        Field("updates_applied", LONG),
        Field("late_updates", LONG),
        Field("arrivals", LONG),
        Field("last_event_time", TIME),
        starts_empty=True,
    ),
    _table(
        "first_landing",
        Field("plane_id", LONG),
        Field("code_flight", LONG),
        Field("planed_landing_time", TIME),
        Field("landing_airport_id", LONG),
    ),
    _table(
        "first_takeoff",
        Field("plane_id", LONG),
        Field("code_flight", LONG),
        Field("planed_take_off_time", TIME),
        Field("strip_take_off_id", LONG),
        Field("strip_landing_id", LONG),
    ),
    _table(
        "released_runway",
        Field("strip_id", LONG),
        Field("releases", LONG),
        Field("status_before", TEXT),
        starts_empty=True,
    ),
    _table(
        "delivery_decision",
        Field("delivery", INT),
        Field("seq", LONG),
        Field("decision", TEXT),
        Field("action", TEXT),
        Field("plane_id", LONG),
        Field("event_time", TIME),
        Field("strip_id", LONG),
        Field("note_id", LONG),
        Field("merge", INT),
        key=("seq", "decision", "merge"),
        starts_empty=True,
    ),
    _table(
        "monthly_utilization",
        Field("plane_id", LONG),
        Field("flight_month", DATE),
        Field("flights_num", LONG),
        Field("flight_micros", DecimalType(30, 0)),
        Field("last_take_off", TIME),
        key=("plane_id", "flight_month"),
        starts_empty=True,
    ),
    _table(
        "dispatcher_load",
        Field("dispatcher_id", LONG),
        Field("airport_id", LONG),
        Field("load", LONG),
    ),
    _table(
        "runway_load",
        Field("strip_id", LONG),
        Field("runway_mode", TEXT),
        Field("airport_id", LONG),
        Field("load", LONG),
        key=("strip_id", "runway_mode"),
    ),
    _table(
        "latest_position",
        Field("plane_id", LONG),
        Field("seq", LONG),
        Field("event_time", TIME),
        Field("latitude", DOUBLE),
        Field("longitude", DOUBLE),
        Field("altitude", INT),
        Field("direction", INT),
        Field("speed", INT),
        starts_empty=True,
    ),
    _table(
        "hourly_movements",
        Field("strip_id", LONG),
        Field("hour_start", TIME),
        Field("airport_id", LONG),
        Field("takeoffs", LONG),
        Field("landings", LONG),
        Field("last_event", TIME),
        key=("strip_id", "hour_start"),
        starts_empty=True,
    ),
    _table(
        "counted_movement",
        Field("code_flight", LONG),
        Field("runway_mode", TEXT),
        Field("strip_id", LONG),
        Field("time", TIME),
        key=("code_flight", "runway_mode"),
        starts_empty=True,
    ),
    _table(
        "flight_version",
        Field("code_flight", LONG),
        Field("revision", LONG),
        starts_empty=True,
    ),
    _table(
        "flight_status_count",
        Field("airport_id", LONG),
        Field("flight_date", DATE),
        Field("flight_status", TEXT),
        Field("flights", LONG),
        Field("last_movement", TIME),
        key=("flight_date", "airport_id", "flight_status"),
        starts_empty=True,
    ),
    _table(
        "track_session",
        Field("plane_id", LONG),
        Field("session_start", TIME),
        Field("session_end", TIME),
        Field("reports", LONG),
        Field("max_altitude", INT),
        key=("plane_id", "session_start"),
        starts_empty=True,
    ),
    _table(
        "climb_out",
        Field("seq", LONG),
        Field("plane_id", LONG),
        Field("event_time", TIME),
        starts_empty=True,
    ),
    _table(
        "takeoff_confirmation",
        Field("request_id", LONG),
        Field("plane_id", LONG),
        Field("requested_at", TIME),
        Field("seq", LONG),
        Field("confirmed_at", TIME),
        Field("wait_minutes", DOUBLE),
        starts_empty=True,
    ),
)

TABLES = {
    table.name: table
    for table in (
        *_LOOKUP_TABLE_DEFS,
        *_CORE_TABLE_DEFS,
        *_LOADED_TABLE_DEFS,
        *_FEED_TABLE_DEFS,
        *_DERIVED_TABLE_DEFS,
    )
}

# A change feed of full flight records. The highest revision of each flight is the current one.
TABLES["flight_revision"] = _table(
    "flight_revision",
    *TABLES["flight"].fields,
    Field("revision", LONG, required=True),
    key=("code_flight", "revision"),
)

LOOKUP_TABLES = tuple(table.name for table in _LOOKUP_TABLE_DEFS)
CORE_TABLES = tuple(table.name for table in _CORE_TABLE_DEFS)
DATABASE_TABLES = tuple(
    table.name
    for table in (*_LOOKUP_TABLE_DEFS, *_CORE_TABLE_DEFS, *_LOADED_TABLE_DEFS)
)
FEED_TABLES = tuple(table.name for table in _FEED_TABLE_DEFS)


def get_referencing_fields(parent_table: str) -> list[tuple[str, Field]]:
    """Return (table name, field) for each foreign key that references ``parent_table``. Feeds are excluded."""
    return [
        (name, field)
        for name in DATABASE_TABLES
        for field in TABLES[name].foreign_keys
        if field.references == parent_table
    ]


def group_by_dependency_level(table_names: Iterable[str]) -> Iterator[list[str]]:
    """Yield tables in topological levels, each referencing only earlier levels or tables outside ``table_names``."""
    selected = set(table_names)
    sorter = TopologicalSorter(
        {
            name: selected & {field.references for field in TABLES[name].foreign_keys}
            for name in selected
        }
    )
    sorter.prepare()
    while level := sorter.get_ready():
        yield sorted(level)
        sorter.done(*level)
