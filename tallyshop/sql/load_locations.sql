-- Locations file lines split at commas, each field stripped of spaces, tabs, CR and LF.
SELECT trim(split_part(line, ',', 1), ' ' || chr(9) || chr(13) || chr(10)) AS name_upper,
       trim(split_part(line, ',', 2), ' ' || chr(9) || chr(13) || chr(10)) AS name,
       trim(split_part(line, ',', 3), ' ' || chr(9) || chr(13) || chr(10)) AS location
FROM location_lines
