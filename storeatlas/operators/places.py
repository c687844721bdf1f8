"""Match rows against a reference table of places, by distance or by name.

The table size is checked once. Small tables are broadcast and larger ones use shuffle joins, with
identical results. When matching by name, rows with the same text share one search.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeatlas.functions.geo import EARTH_RADIUS_KM, POSITION, Position, haversine_km
from storeatlas.functions.sql import literal, struct
from storeatlas.functions.text import (
    similarity,
    similarity_input,
    prepared_similarity,
    extract_words,
)
from storeatlas.operators.grid import MARGIN_KM, cell_id_expr, explode_cells_in_radius
from storeatlas.operators.name_search import (
    shortlists_by_broadcast,
    build_sharded_shortlists,
)
from storeatlas.operators.skew import (
    MAX_BROADCAST_ROWS,
    collect_if_small,
    lookup,
    repartition_by_range,
)
from storeatlas.session import materialize, task_count

# The initial nearest-neighbor radius holds about one place if places are spread over this area.
TYPICAL_AREA_KM2 = 1_000_000
RADIUS_GROWTH = 5


class PlaceMatcher:
    """Matches rows with `latitude` and `longitude` to places with a name and a position.

    Matches are structs of the place's columns. Ties are broken by the sort order of these structs.
    """

    def __init__(
        self,
        places: DataFrame,
        name: str,
        position: Position,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ):
        self._name = f"place.{name}"
        self._position = position.of("place")
        self._max_rows = max_broadcast_rows
        self._entries = places.selectExpr(
            "struct(*) AS place", f"{similarity_input(name)} AS spelling"
        )
        self._local = collect_if_small(self._entries, max_broadcast_rows)
        if self._local is None:
            self._entries = materialize(self._entries.distinct())
            self._count = self._entries.count()
        else:
            # Coalesce the small table to one partition so that derived tables need no shuffle.
            self._entries = materialize(self._entries).coalesce(1)
            self._count = self._local.num_rows

    @property
    def km(self) -> str:
        """SQL expression for the distance in km from a row to the `place` struct."""
        return haversine_km(POSITION, self._position)

    def scored(self, text: str) -> str:
        """Return SQL that scores `place` as (unlikeness, km, place), so the best match sorts first.

        `unlikeness` is the negated similarity between the place name and `text`.
        """
        neg_similarity = f"-{similarity(text, self._name)} AS unlikeness"
        return struct([neg_similarity, f"{self.km} AS km", "place AS place"])

    def best(self, places: str, text: str, threshold: float) -> str:
        """Return SQL for the best `scored` of `places` with similarity > `threshold`, or null."""
        exceeds_threshold = f"-c.unlikeness > {literal(threshold)}"
        return f"array_min(filter(transform({places}, place -> {self.scored(text)}), c -> {exceeds_threshold}))"

    def with_best_by_name(
        self,
        rows: DataFrame,
        output_col: str,
        text: str,
        threshold: float,
        fallback_radius_km: float = 0.0,
        settled_above: float | None = None,
    ) -> DataFrame:
        """Add `output_col`, the `best` match among all places for the expression `text`.

        A null `text` gives null. Rows with no name match fall back to the best `scored` place
        strictly within `fallback_radius_km`. Setting `settled_above` makes the result approximate:
        the search stops early if a text mentions a place whose similarity exceeds that value.
        `rows` is read twice, so it should be materialized.
        """
        name_matches = self._with_shortlist(
            rows, text, threshold, settled_above
        ).selectExpr(
            *rows.columns,
            "spelling",
            f"{self.best('shortlist', text, threshold)} AS {output_col}",
        )
        if not fallback_radius_km:
            return name_matches.drop("spelling")
        is_unmatched = f"{output_col} IS NULL AND spelling.folded IS NOT NULL"
        joined, nearby_expr = self._with_nearby(
            name_matches, fallback_radius_km, is_unmatched, "spelling"
        )
        neg_similarity = (
            f"-{prepared_similarity('spelling', 'c.entry.spelling')} AS unlikeness"
        )
        scored = struct([neg_similarity, "c.km AS km", "c.entry.place AS place"])
        best_nearby = f"array_min(transform({nearby_expr}, c -> {scored}))"
        return joined.selectExpr(
            *rows.columns, f"coalesce({output_col}, {best_nearby}) AS {output_col}"
        )

    def with_places_around(
        self,
        rows: DataFrame,
        output_col: str,
        radius_km: float,
        condition: str = "true",
        item: str = "place",
    ) -> DataFrame:
        """Add `output_col`, an array of all places within `radius_km` and possibly some beyond it.

        The array is null if there are no such places or the row does not satisfy `condition`.
        """
        cell_km = 2 * radius_km
        places_by_cell = (
            explode_cells_in_radius(self._entries, self._position, radius_km, cell_km)
            .groupBy(F.expr("cell AS _cell"))
            .agg(F.expr(f"collect_list({item}) AS {output_col}"))
        )
        # Each place maps to at most eight cells, so the number of places bounds this table's size.
        places_by_cell = self._joinable(places_by_cell)
        join_condition = F.expr(
            f"_cell = {cell_id_expr(POSITION, cell_km)} AND ({condition})"
        )
        return rows.join(places_by_cell, join_condition, "left").drop("_cell")

    def with_nearest(
        self, rows: DataFrame, output_col: str, max_km: float
    ) -> DataFrame:
        """Add `output_col`, the nearest place strictly within `max_km` as (km, place), or null.

        The radius expands in steps, and each step searches only for rows that are still unmatched.
        """
        spacing = math.sqrt(TYPICAL_AREA_KM2 / math.pi / max(self._count, 1))
        radii = [max_km]
        while radii[-1] > 2 * spacing:
            radii.append(radii[-1] / RADIUS_GROWTH)

        columns, prev_match = rows.columns, "NULL"
        for radius in reversed(radii):
            joined, nearby_expr = self._with_nearby(
                rows, radius, f"{prev_match} IS NULL"
            )
            to_match = "c -> struct(c.km AS km, c.entry.place AS place)"
            nearest = f"array_min(transform({nearby_expr}, {to_match}))"
            rows = joined.selectExpr(
                *columns, f"coalesce({prev_match}, {nearest}) AS {output_col}"
            )
            prev_match = output_col
        return rows

    def _with_nearby(
        self, rows: DataFrame, radius_km: float, condition: str, *extra_cols: str
    ) -> tuple[DataFrame, str]:
        """Return the joined rows and SQL for their (km, entry) pairs strictly within the radius.

        A bounding-box prefilter prunes most places at a fraction of the cost of computing distances.
        """
        arc = (radius_km + MARGIN_KM) / EARTH_RADIUS_KM
        position = self._position.of("entry")
        lon_scale = f"greatest(cos(radians(latitude)), {math.sin(arc)}D)"
        max_lon_delta = f"degrees(asin({math.sin(arc)}D / {lon_scale}))"
        in_bbox = (
            f"abs({position.latitude} - latitude) < {math.degrees(arc)}D AND (_east >= 90"
            f" OR abs(pmod({position.longitude} - longitude + 180, 360) - 180) <= _east)"
        )
        add_distance = (
            f"entry -> struct({haversine_km(POSITION, position)} AS km, entry AS entry)"
        )
        entry = struct(["place", *extra_cols])
        joined = self.with_places_around(rows, "_around", radius_km, condition, entry)
        return (
            joined.selectExpr("*", f"{max_lon_delta} AS _east"),
            f"filter(transform(filter(_around, entry -> {in_bbox}), {add_distance}),"
            f" c -> c.km < {literal(radius_km)})",
        )

    def _joinable(self, table: DataFrame) -> DataFrame:
        """Broadcast `table` (a few rows per place) if there are few places, else materialize it."""
        return materialize(table) if self._local is None else F.broadcast(table)

    def _with_namesakes(self, texts: DataFrame) -> DataFrame:
        """Add `shortlist`: the places whose name equals the text, ignoring case, or null."""
        places_by_name = self._joinable(
            self._entries.groupBy(F.expr(f"upper({self._name}) AS _name")).agg(
                F.expr("collect_set(place) AS shortlist")
            )
        )
        return texts.join(
            places_by_name, F.expr("spelling.folded = _name"), "left"
        ).drop("_name")

    def _with_places_named(self, texts: DataFrame, threshold: float) -> DataFrame:
        """Add `shortlist`: places above `threshold` whose longest word is in the text, or null."""
        longest = f"array_max(transform({extract_words(self._name)}, w -> struct(length(w), w AS word)))"
        places_by_word = self._entries.selectExpr(
            "place", "spelling AS name", f"{longest}.word AS longest"
        )
        word_expr = (
            f"explode_outer(array_distinct({extract_words('spelling.folded')})) AS word"
        )
        join_condition = f"word = longest AND {prepared_similarity('spelling', 'name')} > {literal(threshold)}"
        return (
            texts.selectExpr("spelling", word_expr)
            .join(self._joinable(places_by_word), F.expr(join_condition), "left")
            .groupBy("spelling")
            .agg(F.expr("collect_list(place) AS named"))
            .selectExpr("spelling", "if(size(named) > 0, named, NULL) AS shortlist")
        )

    def _with_shortlist(
        self, rows: DataFrame, text: str, threshold: float, settled_above: float | None
    ) -> DataFrame:
        """Add the `spelling` of `text` and a `shortlist` of the most similarly named places.

        Shortlists are larger than their rows, so where possible they are computed in place to
        avoid shuffling them.
        """
        spelling_expr = f"{similarity_input(text)} AS spelling"
        if self._local is not None and settled_above is None:
            prematched = self._with_namesakes(
                repartition_by_range(rows, f"upper({text})").selectExpr(
                    "*", spelling_expr
                )
            )
            return shortlists_by_broadcast(
                prematched, self._entries, self._local, threshold
            )
        queries = rows.selectExpr("*", spelling_expr)
        texts = (
            queries.select("spelling").filter("spelling.folded IS NOT NULL").distinct()
        )
        return lookup(
            queries, self._shortlists(texts, threshold, settled_above), ["spelling"]
        )

    def _shortlists(
        self, texts: DataFrame, threshold: float, settled_above: float | None
    ) -> DataFrame:
        """Build each text's shortlist with a hash join, falling back to fuzzy search."""
        # Distinct texts hash evenly, and all later steps preserve this partitioning. Repeat the key,
        # or Spark would reuse the shuffle from `distinct` and coalesce its partitions by size.
        texts = texts.repartition(
            task_count(texts.sparkSession), "spelling", "spelling"
        )
        if settled_above is None:
            prematched = self._with_namesakes(texts)
        else:
            prematched = self._with_places_named(texts, max(threshold, settled_above))
        if self._local is not None:
            return shortlists_by_broadcast(
                prematched, self._entries, self._local, threshold
            )
        unmatched = prematched.filter("shortlist IS NULL").select("spelling")
        num_shards = math.ceil(self._count / self._max_rows)
        fuzzy_matches = build_sharded_shortlists(
            unmatched, self._entries, num_shards, threshold
        )
        return prematched.filter("shortlist IS NOT NULL").union(fuzzy_matches)
