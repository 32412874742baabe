-- uses: alert_records
SELECT * FROM alert_records
