-- uses: summary_list
SELECT * FROM summary_list
