WITH records AS MATERIALIZED (SELECT *, spelling(nom_magasin) AS spelt FROM complete_records),
near AS MATERIALIZED (
    SELECT th, gi
    FROM records th
    JOIN records gi ON gi.latitude BETWEEN th.latitude - 0.005 AND th.latitude + 0.005
    WHERE th.source_system = 'TH' AND gi.source_system = 'GI'
        AND abs(epoch_us(th.changed_at) - epoch_us(gi.changed_at)) <= 24 * 3600e6
        AND haversine(th.latitude, th.longitude, gi.latitude, gi.longitude) <= 0.5
)
SELECT
    th.magasin_id AS th_id, gi.magasin_id AS gi_id,
    min(greatest(th.changed_at, gi.changed_at)) AS first_matched_at
FROM near
WHERE similarity(th.spelt, gi.spelt) >= 0.85
GROUP BY ALL
