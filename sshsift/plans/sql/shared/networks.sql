-- uses: containment
SELECT * FROM containment JOIN network_ranges USING (cidr)
QUALIFY prefix_length = max(prefix_length) OVER (PARTITION BY source_ip)
