-- uses: failed
SELECT * FROM failed QUALIFY max(burst_size) OVER (PARTITION BY source_ip) < 5
