-- uses: landing
SELECT delivery, file_name, line_no, coalesce(fault, 'bad_date') AS reason, line_text
FROM landed
WHERE fault IS NOT NULL OR day IS NULL
