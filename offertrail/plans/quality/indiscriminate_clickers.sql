-- uses: logs
SELECT user_id, count(*) AS chances, count(*) FILTER (clicks > 0) AS taken,
       taken / chances AS click_rate
FROM daily
WHERE views > 0
GROUP BY user_id
HAVING chances >= 10 AND 2 * taken >= chances
