"""Resolve many-to-many duplicate pairs into clusters or a one-to-one crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeatlas.functions.keys import id_list
from storeatlas.functions.numbers import millionths
from storeatlas.functions.sql import exprs, struct
from storeatlas.operators.assignment import assign_greedily
from storeatlas.operators.components import connected_components
from storeatlas.operators.skew import lookup
from storeatlas.session import materialize
from storeatlas.stores.duplicates import PAIR_METRIC_COLUMNS, ProfileLinks
from storeatlas.stores.merging import ORIGINAL_ID_COLUMNS
from storeatlas.stores.staging import SOURCE_RANK, STORE_KEY

CLUSTER_ID = "min(magasin_id) FILTER (WHERE source_system = 'TH') AS cluster_id"


def _clustered_stores(duplicates: ProfileLinks) -> DataFrame:
    components = connected_components(
        duplicates.links.selectExpr("th.profile", "gi.profile")
    )
    return lookup(
        duplicates.members,
        components.toDF("profile", "component"),
        ["profile"],
        "inner",
    )


def assign_clusters(duplicates: ProfileLinks) -> DataFrame:
    """Assign each paired store to a cluster, identified by the cluster's smallest TH id."""
    stores = materialize(
        _clustered_stores(duplicates).selectExpr(*STORE_KEY, "component")
    )
    clusters = stores.groupBy("component").agg(
        *exprs(CLUSTER_ID, "count(*) AS cluster_size")
    )
    return lookup(stores, clusters, ["component"]).drop("component")


def merge_clusters(duplicates: ProfileLinks) -> DataFrame:
    """Build one golden record per cluster from its longest name and most reliable position."""

    def min_struct_expr(sort_expr: str, *columns: str) -> str:
        return f"min({struct([sort_expr, SOURCE_RANK, 'magasin_id', *columns])})"

    return (
        _clustered_stores(duplicates)
        .groupBy("component")
        .agg(
            *exprs(
                CLUSTER_ID,
                f"{min_struct_expr('-length(name)', 'name')}.name AS nom_magasin",
                f"{min_struct_expr('doubt', 'latitude', 'longitude', 'source_system')} AS best",
                *(
                    f"{id_list(source)} AS {column}"
                    for source, column in ORIGINAL_ID_COLUMNS.items()
                ),
            )
        )
        .selectExpr(
            "cluster_id",
            "nom_magasin",
            "best.latitude",
            "best.longitude",
            "best.source_system",
            *ORIGINAL_ID_COLUMNS.values(),
        )
    )


def match_one_to_one(duplicates: ProfileLinks) -> DataFrame:
    """Greedily match each store at most once, by highest similarity and then shortest distance."""
    dissimilarity_expr = f"(1000000 - {millionths('name_similarity')})"
    links = duplicates.links.selectExpr(
        "th.profile AS left_group",
        "gi.profile AS right_group",
        f"{dissimilarity_expr} * {10**9}L + {millionths('distance_km')} AS grade",
        *PAIR_METRIC_COLUMNS,
    )
    members = duplicates.members.selectExpr(
        "profile AS member_group", "magasin_id AS id"
    )
    return assign_greedily(materialize(links), members).selectExpr(
        "left_id AS th_id", "right_id AS gi_id", *PAIR_METRIC_COLUMNS
    )
