SELECT * FROM dim_magasin WHERE is_current
