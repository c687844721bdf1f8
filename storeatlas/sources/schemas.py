"""Explicit schemas for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
STRING, TIMESTAMP = StringType(), TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _feed_schema(coord_type: DataType) -> StructType:
    return _build_schema(
        id=BIGINT,
        name=STRING,
        latitude=coord_type,
        longitude=coord_type,
        source_loaded_at=TIMESTAMP,
    )


TH_FEED_SCHEMA = _feed_schema(DOUBLE)
GI_FEED_SCHEMA = _feed_schema(DecimalType(38, 18))

FEED_UPDATES_SCHEMA = _build_schema(
    update_id=BIGINT,
    source_system=STRING,
    id=BIGINT,
    name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    changed_at=TIMESTAMP,
    source_loaded_at=TIMESTAMP,
)

COMMUNES_SCHEMA = _build_schema(
    code_insee=STRING,
    nom_standard=STRING,
    code_postal=STRING,
    dep_code=STRING,
    dep_nom=STRING,
    reg_code=STRING,
    reg_nom=STRING,
    latitude_centre=DOUBLE,
    longitude_centre=DOUBLE,
)

COMMUNE_FILE_SCHEMA = _build_schema(line_no=BIGINT, csv_line=STRING)

DIMENSION_SCHEMA = _build_schema(
    magasin_key=STRING,
    magasin_id=STRING,
    nom_magasin=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    source_system=STRING,
    commune_nom=STRING,
    code_postal=STRING,
    dep_nom=STRING,
    reg_nom=STRING,
    coords_dans_plage_france=BOOLEAN,
    match_fiable=BOOLEAN,
    coords_correction_requise=BOOLEAN,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BOOLEAN,
)

PAIR_REVIEWS_SCHEMA = _build_schema(
    review_id=BIGINT,
    th_id=BIGINT,
    gi_id=BIGINT,
    same_store=BOOLEAN,
    reviewed_at=TIMESTAMP,
)

COMMUNE_REVIEWS_SCHEMA = _build_schema(
    review_id=BIGINT,
    source_system=STRING,
    id=BIGINT,
    code_insee=STRING,
    is_correct=BOOLEAN,
    reviewed_at=TIMESTAMP,
)

INPUT_SCHEMAS = {
    "th_magasins": TH_FEED_SCHEMA,
    "gi_magasins": GI_FEED_SCHEMA,
    "feed_updates": FEED_UPDATES_SCHEMA,
    "communes": COMMUNES_SCHEMA,
    "commune_file": COMMUNE_FILE_SCHEMA,
    "dim_magasin": DIMENSION_SCHEMA,
    "pair_reviews": PAIR_REVIEWS_SCHEMA,
    "commune_reviews": COMMUNE_REVIEWS_SCHEMA,
}
