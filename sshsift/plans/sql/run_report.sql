-- uses: run_record
SELECT * FROM run_record
