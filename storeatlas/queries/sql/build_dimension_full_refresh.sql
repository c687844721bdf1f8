SELECT
    md5(concat_ws('-', magasin_id, source_system, '2025-11-10 06:00:00')) AS magasin_key,
    magasin_id, nom_magasin, latitude, longitude, source_system, commune_nom, code_postal, dep_nom,
    reg_nom, coords_dans_plage_france, match_fiable, coords_correction_requise,
    run_time() AS valid_from, NULL::TIMESTAMPTZ AS valid_to, true AS is_current
FROM enrich_stores
