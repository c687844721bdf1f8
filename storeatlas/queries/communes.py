"""Jobs and reports for the commune reference data and its yearly editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeatlas.plans import maintenance
from storeatlas.queries import read_communes, read_dimension
from storeatlas.session import materialize
from storeatlas.sources.inputs import Inputs
from storeatlas.sources.warehouse import Warehouse
from storeatlas.stores import communes


def clean_communes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the communes that have coordinates, deduplicated by commune code."""
    return communes.clean_commune_list(Inputs(spark, input_dir).table("communes"))


def load_commune_file(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the commune file into a typed table, quarantining malformed lines."""
    lines = Inputs(spark, input_dir).table("commune_file")
    return maintenance.load_communes(lines, Warehouse(spark, output_dir))


def upsert_commune_edition(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the commune file into the stored communes and report the changes."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    return maintenance.upsert_communes(inputs.table("commune_file"), inputs, warehouse)


def commune_edition_impact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find current stores whose nearest commune would change with the new edition."""
    old_communes = communes.clean_commune_list(
        read_communes(spark, input_dir, output_dir)
    )
    new_communes = materialize(
        maintenance.clean_edition(Inputs(spark, input_dir).table("commune_file"))
    )
    return communes.stores_changing_commune(
        read_dimension(spark, input_dir, output_dir), old_communes, new_communes
    )
