-- uses: logins = parsed_logins, summary_list
SELECT * FROM summary_list
