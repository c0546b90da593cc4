-- uses: logs
SELECT value_prop,
       first(value_prop) OVER (alike ORDER BY count(*) DESC, value_prop) AS usual_spelling,
       count(*) AS records, count(*) / sum(count(*)) OVER alike AS share
FROM logged
WHERE value_prop IS NOT NULL
GROUP BY value_prop
WINDOW alike AS (PARTITION BY lower(nfc_normalize(trim(value_prop, ' '))))
QUALIFY value_prop <> usual_spelling
