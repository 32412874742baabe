-- uses: flat_records
SELECT * FROM flat_records
