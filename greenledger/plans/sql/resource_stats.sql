-- uses: resource_stats
SELECT * FROM resource_stats
