-- uses: dim_region
SELECT * FROM dim_region
