WITH RECURSIVE visits AS (
  SELECT DISTINCT user_id, session_id FROM user_events
), links AS (
  SELECT DISTINCT a.user_id AS one, b.user_id AS other
  FROM visits a JOIN visits b USING (session_id) WHERE session_id <> '' AND a.user_id <> b.user_id
), reached(user_id, origin) AS (
  SELECT user_id, user_id FROM visits
  UNION SELECT other, origin FROM reached JOIN links ON one = user_id WHERE origin < other
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY user_id
