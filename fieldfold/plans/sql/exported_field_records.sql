SELECT * FROM $usable_lines
