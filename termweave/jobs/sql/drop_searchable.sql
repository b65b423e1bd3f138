SELECT track_id, name, city, country, active, length_km FROM tracks
