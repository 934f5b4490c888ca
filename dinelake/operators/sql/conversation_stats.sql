SELECT count(DISTINCT thread_id)::BIGINT AS active_threads,
       count(DISTINCT (thread_id, turn))::BIGINT AS total_messages
FROM chat_turns WHERE NOT suffix(thread_id, '0')
