-- uses: activity
SELECT * FROM activity
