-- uses: dim_service
SELECT * FROM dim_service
