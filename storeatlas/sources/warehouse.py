"""The output warehouse: table definitions, partitioning and column descriptions."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from storeatlas.functions.numbers import floor_div
from storeatlas.functions.timeline import DAY, period_number
from storeatlas.session import new_work_dir
from storeatlas.sources.files import Location
from storeatlas.sources.tables import Table, TableSpec

# The dimension's two `is_current` partitions.
CURRENT_VERSIONS = ("true",)
CLOSED_VERSIONS = ("false",)


def _bucket_partitioning(*columns: str) -> dict[str, str]:
    return {"bucket": f"pmod(xxhash64({', '.join(columns)}), {{buckets}})"}


def _week_partitioning(timestamp_expr: str) -> dict[str, str]:
    return {"week": period_number(timestamp_expr, 7 * DAY)}


TABLES = (
    TableSpec(
        "validated",
        "One row per feed store, with its position graded against a commune and corrected.",
        partition_by=["source_system"],
        cluster_by=["code_insee_from_name"],
    ),
    TableSpec(
        "deduplicated",
        "Golden records for shops that both feeds list, and the stores that only one does.",
        partition_by=["source_system", "is_merged_record"],
    ),
    TableSpec(
        "enriched", "Deduplicated stores with the commune that best fits their name."
    ),
    TableSpec(
        "dimension",
        "Every version of every store, with the period in which it was valid.",
        key=["magasin_key"],
        partition_by=["is_current"],
        cluster_by=["source_system", "magasin_id"],
    ),
    TableSpec(
        "dimension_archive",
        "Versions closed long ago, moved out of the dimension.",
        key=["magasin_key"],
    ),
    TableSpec(
        "consolidation_audit",
        "Versions as they were before consolidation changed them.",
    ),
    TableSpec(
        "version_origins",
        "The feed records behind each version, as declared in the run that opened it.",
        key=["magasin_key"],
        derived={"run": "unix_micros(valid_from)"},
        cluster_by=["magasin_key"],
    ),
    TableSpec(
        "review_queue", "Doubtful pairs, positions and communes that await a verdict."
    ),
    TableSpec(
        "current_stores",
        "The current versions of the dimension, for day-to-day queries.",
        partition_by=["source_folder"],
        cluster_by=["source_system", "magasin_id"],
    ),
    TableSpec("check_verdicts", "The outcome of each data check in the latest run."),
    TableSpec(
        "commune_edition", "The accepted lines of the latest commune file, typed."
    ),
    TableSpec(
        "commune_edition_rejects", "The malformed lines of the latest commune file."
    ),
    TableSpec(
        "communes",
        "One located row per commune code, retired communes included.",
        key=["code_insee"],
    ),
    TableSpec(
        "staged_updates", "Complete delivered records, each once, with position flags."
    ),
    TableSpec(
        "quarantined_updates", "Delivered records that lack a name or a coordinate."
    ),
    TableSpec(
        "validated_updates",
        "Delivered records with their position graded and corrected.",
    ),
    TableSpec(
        "store_state",
        "The latest located record of each store.",
        key=["source_system", "magasin_id"],
        derived=_bucket_partitioning("source_system", "magasin_id"),
    ),
    TableSpec(
        "exact_survivors",
        "The surviving record for each normalised name and rounded position.",
        key=["name_key", "lat_key", "lon_key"],
        derived=_bucket_partitioning("name_key", "lat_key", "lon_key"),
    ),
    TableSpec(
        "hourly_quality",
        "Counts of faulty records per feed and hour.",
        key=["source_system", "hour_start"],
        derived=_week_partitioning("hour_start"),
    ),
    TableSpec("feed_loads", "Each feed's first and last load in every half day."),
    TableSpec("feed_silences", "Periods in which a feed loaded nothing for too long."),
    TableSpec(
        "store_records",
        "The records from which store_history is derived.",
        derived=_bucket_partitioning("source_system", "magasin_id")
        | _week_partitioning("changed_at"),
    ),
    TableSpec(
        "store_history",
        "Versions of each feed store, dated by when its records were made.",
        key=["source_system", "magasin_id", "valid_from"],
        derived=_bucket_partitioning("source_system", "magasin_id")
        | _week_partitioning("coalesce(valid_to, TIMESTAMP '9999-12-31T00:00:00Z')"),
    ),
    TableSpec(
        "daily_store_history",
        "Versions of each feed store, as daily runs would see them.",
    ),
    TableSpec(
        "store_sightings",
        "When each store was first and last sent in each state, by day.",
        derived={"day": floor_div("min_micros", DAY)},
    ),
    TableSpec(
        "cross_feed_matches",
        "Stores that both feeds sent at about the same time as the same shop.",
        key=["th_id", "gi_id"],
        derived=_bucket_partitioning("th_id", "gi_id"),
    ),
    TableSpec(
        "model_quality",
        "How well each model does on data it was not trained on.",
        key=["model", "metric"],
    ),
)

COLUMN_DESCRIPTIONS = {
    "magasin_key": "Identifies one version of one store.",
    "magasin_id": "The store's number in its feed, or the hash that names a merged store.",
    "nom_magasin": "The store's name, as a feed spells it.",
    "source_system": "The feed the store comes from; with magasin_id it identifies the store.",
    "latitude": "Degrees north.",
    "longitude": "Degrees east.",
    "loaded_at": "The time of the run that read the store.",
    "latitude_originale": "Degrees north, as the feed declares them.",
    "longitude_originale": "Degrees east, as the feed declares them.",
    "latitude_corrigee": "Degrees north after correction.",
    "longitude_corrigee": "Degrees east after correction.",
    "coords_dans_plage_france": "The position lies in the mainland box.",
    "coords_arrondies": "A coordinate has suspiciously few decimals.",
    "coords_incoherentes": "Name and position point to different communes.",
    "coords_corrigees": "The position was moved to its commune's centre.",
    "coords_correction_requise": "The position is too far from the matched commune to be right.",
    "ville_extraite": "The city read from the store's name.",
    "code_insee_from_name": "Code of the commune that best fits that city.",
    "commune_nom_from_name": "Name of the commune that best fits that city.",
    "dep_code_from_name": "Department of the commune that best fits that city.",
    "code_insee_from_gps": "Code of the commune nearest to the declared position.",
    "commune_nom_from_gps": "Name of the commune nearest to the declared position.",
    "similarity_ville_commune": "How alike the city and its commune's name are, from 0 to 1.",
    "distance_gps_vs_commune": "Km from the declared position to the centre of that commune.",
    "niveau_anomalie_gps": "Gravity of that distance: OK, MINEURE, MAJEURE or CRITIQUE.",
    "sources_merged": "The feeds that list the store.",
    "is_merged_record": "The row was merged from stores of both feeds.",
    "merge_name_similarity": "Mean name similarity of the merged pairs.",
    "merge_distance_km": "Mean distance within the merged pairs.",
    "original_th_id": "The TH ids behind the row, joined by commas.",
    "original_gi_id": "The GI ids behind the row, joined by commas.",
    "matched_code_insee": "Code of the commune that best fits the whole store name.",
    "similarity_score": "How alike the store's and that commune's names are, from 0 to 1.",
    "distance_km": "Km from the store to that commune's centre.",
    "match_fiable": "That commune is both alike enough and near enough to be trusted.",
    "commune_nom": "Name of the matched commune.",
    "commune_latitude": "Degrees north of the matched commune's centre.",
    "commune_longitude": "Degrees east of the matched commune's centre.",
    "code_insee": "The commune's official code.",
    "nom_standard": "The commune's official name.",
    "code_postal": "The commune's postal code.",
    "dep_code": "Code of the commune's department.",
    "dep_nom": "Name of the commune's department.",
    "reg_code": "Code of the commune's region.",
    "reg_nom": "Name of the commune's region.",
    "latitude_centre": "Degrees north of the commune's centre.",
    "longitude_centre": "Degrees east of the commune's centre.",
    "is_retired": "The commune is missing from the latest edition.",
    "valid_from": "When the version took effect, included.",
    "valid_to": "When the version ended, excluded; null while it is open.",
    "is_current": "The version is the store's present one.",
    "update_id": "The delivered record's number.",
    "changed_at": "When the source made the record.",
}


class Warehouse:
    """Tables, models and streaming checkpoints under `folder`, a new work directory by default."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_work_dir(spark)
        self._tables = {
            spec.name: Table(spark, self.folder, spec, COLUMN_DESCRIPTIONS)
            for spec in TABLES
        }

    def __getitem__(self, name: str) -> Table:
        return self._tables[name]

    def checkpoint_path(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.folder}/_streams/{job_name}"

    @contextmanager
    def new_model_folder(self, model_name: str) -> Iterator[str]:
        """Yield a directory for a new model version, and mark it complete if the block succeeds."""
        model_dir = f"{self.folder}/_models/{model_name}/{time.time_ns()}"
        yield model_dir
        Location(self.spark, f"{model_dir}/complete").publish_text("")

    def model_folder(self, model_name: str) -> str:
        """Return the directory of a model's latest complete version."""
        markers = Location(
            self.spark, f"{self.folder}/_models/{model_name}/*/complete"
        ).matches()
        if not markers:
            raise FileNotFoundError(
                f"no model {model_name} has been saved in {self.folder}"
            )
        return markers[-1].removesuffix("/complete")

    def register_views(self) -> list[str]:
        """Register every existing table as a temporary view and return the view names."""
        table_names = [name for name, table in self._tables.items() if table.exists()]
        for name in table_names:
            self[name].read().createOrReplaceTempView(name)
        return table_names
