-- uses: address_bits
SELECT a.written AS source_ip, r.written AS cidr, r.prefix_length
FROM address_bits a JOIN address_bits r ON a.is_ipv6 = r.is_ipv6 AND starts_with(a.bits, r.bits)
WHERE a.prefix_length IS NULL AND r.prefix_length IS NOT NULL
