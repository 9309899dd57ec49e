-- The action table, every row unchanged.
SELECT * FROM user_actions
