-- uses: split
SELECT * FROM split
