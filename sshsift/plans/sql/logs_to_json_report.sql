-- uses: logins = parsed_logins, alert_records
SELECT * FROM alert_records
