"""Schema definitions and validation for the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Short names for the trip columns that most jobs use.
START = "trip_start_timestamp"
END = "trip_end_timestamp"
PICKUP_AREA = "pickup_community_area"
DROPOFF_AREA = "dropoff_community_area"
PICKUP_TRACT = "pickup_census_tract"
DROPOFF_TRACT = "dropoff_census_tract"


class SchemaMismatch(ValueError):
    """Raised when an expected column is missing from a table or has the wrong data type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIPS_SCHEMA = _build_schema(
    unique_key=StringType(),
    taxi_id=StringType(),
    trip_start_timestamp=TimestampNTZType(),
    trip_end_timestamp=TimestampNTZType(),
    trip_seconds=LongType(),
    trip_miles=DoubleType(),
    pickup_census_tract=LongType(),
    dropoff_census_tract=LongType(),
    pickup_community_area=LongType(),
    dropoff_community_area=LongType(),
    fare=DoubleType(),
    tips=DoubleType(),
    tolls=DoubleType(),
    extras=DoubleType(),
    trip_total=DoubleType(),
    payment_type=StringType(),
    company=StringType(),
    pickup_latitude=DoubleType(),
    pickup_longitude=DoubleType(),
    pickup_location=StringType(),
    dropoff_latitude=DoubleType(),
    dropoff_longitude=DoubleType(),
    dropoff_location=StringType(),
)
TRIP_UPDATES_SCHEMA = StructType(
    _build_schema(
        update_id=LongType(), received_at=TimestampNTZType(), is_deleted=BooleanType()
    ).fields
    + TRIPS_SCHEMA.fields
)
HOLIDAYS_SCHEMA = _build_schema(holiday_date=DateType(), holiday_name=StringType())

TABLE_SCHEMAS = {
    "taxi_trips": TRIPS_SCHEMA,
    "trip_updates": TRIP_UPDATES_SCHEMA,
    "trip_csv_lines": _build_schema(
        line_id=LongType(), file_name=StringType(), line=StringType()
    ),
    "holidays": HOLIDAYS_SCHEMA,
    "holiday_csv_lines": _build_schema(line_id=LongType(), line=StringType()),
    "community_areas": _build_schema(
        community_area=LongType(),
        area_name=StringType(),
        district=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
    ),
    "pilot_taxis": _build_schema(
        taxi_id=StringType(), pilot_group=StringType(), enrolled_on=DateType()
    ),
}


def require_schema(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise SchemaMismatch listing every missing column and type mismatch. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatch(
            f"{table_name} does not match its declared schema: {'; '.join(errors)}"
        )
