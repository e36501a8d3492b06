"""The listing schema and the column groups shared across jobs."""

# The 66 fields of a listing export with their types, in file order.
LISTING_DDL = """
    vin string, back_legroom string, bed string, bed_height string, bed_length string,
    body_type string, cabin string, city string, city_fuel_economy double,
    combine_fuel_economy double, daysonmarket bigint, dealer_zip string, description string,
    engine_cylinders string, engine_displacement double, engine_type string,
    exterior_color string, fleet boolean, frame_damaged boolean, franchise_dealer boolean,
    franchise_make string, front_legroom string, fuel_tank_volume string, fuel_type string,
    has_accidents boolean, height string, highway_fuel_economy double, horsepower double,
    interior_color string, iscab boolean, is_certified boolean, is_cpo boolean, is_new boolean,
    is_oemcpo boolean, latitude double, length string, listed_date string, listing_color string,
    listing_id bigint, longitude double, main_picture_url string, major_options string,
    make_name string, maximum_seating string, mileage double, model_name string,
    owner_count bigint, power string, price double, salvage boolean, savings_amount double,
    seller_rating double, sp_id string, sp_name string, theft_title boolean, torque string,
    transmission string, transmission_display string, trimid string, trim_name string,
    vehicle_damage_category string, wheel_system string, wheel_system_display string,
    wheelbase string, width string, year int
"""

LISTING_TYPES: dict[str, str] = dict(field.split() for field in LISTING_DDL.split(","))
LISTING_COLUMNS = tuple(LISTING_TYPES)
RAW_LISTING_DDL = ", ".join(f"{name} string" for name in LISTING_COLUMNS)

# The two column names that are not lowercase in the export header.
EXPORT_COLUMN_NAMES = {"iscab": "isCab", "trimid": "trimId"}

# Prefix that identifies the header line of an export.
HEADER_PREFIX = "vin,back_legroom,"

MODEL_KEYS = ("make_name", "model_name")

# Vehicles in a cohort share a make, model and model year, so their prices are comparable.
COHORT_KEYS = (*MODEL_KEYS, "year")


def field_positions(*names: str) -> dict[str, int]:
    """Map listing columns to their zero-based positions in a CSV record."""
    return {name: LISTING_COLUMNS.index(name) for name in names}
