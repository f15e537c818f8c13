-- uses: features
SELECT * FROM features
