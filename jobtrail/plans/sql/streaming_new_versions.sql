WITH {observations}
SELECT content_hash, min(dt) AS first_seen_dt, count(*) AS sightings FROM obs GROUP BY content_hash
