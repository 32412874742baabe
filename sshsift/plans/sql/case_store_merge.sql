-- uses: latest_closures
SELECT * FROM latest_closures
