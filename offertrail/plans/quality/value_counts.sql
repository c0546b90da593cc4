SELECT user_id, count(*) AS frequency, rank() OVER (ORDER BY count(*) DESC) AS frequency_rank
FROM prints
GROUP BY user_id
