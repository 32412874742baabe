-- uses: settings = gate_settings, run_record
SELECT *, (alerts > 0)::INT AS exit_code FROM run_record
