-- uses: recommendations
SELECT * FROM recommendations
