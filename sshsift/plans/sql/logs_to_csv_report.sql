-- uses: logins = parsed_logins, flat_records
SELECT * FROM flat_records
