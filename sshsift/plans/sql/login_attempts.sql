-- uses: lines = stored_lines, attempts
SELECT source_file, line_number, status, auth_method, username, address_text, port_text
FROM attempts WHERE is_basic
