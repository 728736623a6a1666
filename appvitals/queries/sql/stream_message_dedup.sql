SELECT DISTINCT time, user_id, reciever_id AS receiver_id, gender, age, os, source
FROM message_actions WHERE loaded_at BETWEEN time AND time + INTERVAL 24 HOUR
