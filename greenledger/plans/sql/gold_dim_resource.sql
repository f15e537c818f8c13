-- uses: dim_resource
SELECT * FROM dim_resource
