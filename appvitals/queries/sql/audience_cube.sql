SELECT event_date,
    ['gender,age,os', 'gender,age', 'gender,os', 'gender', 'age,os', 'age', 'os', 'all'][grouping(gender, age, os) + 1]
        AS grouped_by,
    gender, age, os, count(DISTINCT user_id) AS users,
    count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
    count(*) FILTER (service = 'message') AS messages
FROM (${user_history}) GROUP BY event_date, CUBE (gender, age, os)
