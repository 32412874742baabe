-- uses: clocks
SELECT * FROM clocks
