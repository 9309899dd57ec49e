-- Valid actions as page visits.
SELECT session_id, page_id, action_time, seq FROM user_actions
  WHERE session_id IS NOT NULL AND session_id <> '' AND page_id IS NOT NULL AND page_id <> ''
    AND action_time IS NOT NULL
